"""Per-stock trend and seasonality forecasts, based on Taylor and Letham (2018), "Forecasting at Scale".

A stock's close is modelled as a piecewise-linear trend with weekly and yearly seasonality, either additive
or multiplicative. Spark reduces the history to daily bars, appends future dates and partitions the data by
stock; each task then solves one small regression per stock.
"""

from collections.abc import Mapping
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.dates import add_business_days
from marketloom.operators.bars import stock_date_window
from marketloom.runtime.session import register_pickle_by_value, get_task_count
from marketloom.schemas import DOUBLE, build_schema

register_pickle_by_value(__name__)

COMPONENTS = ("trend", "weekly", "yearly")
FORECAST_COLUMNS = ("stock", "ds", "is_future", "y", "yhat", "yhat_lower", "yhat_upper")

# Maximum number of evenly spaced trend changepoints, and the leading fraction of the history they cover.
MAX_BENDS, BEND_RANGE = 25, 0.8
# Yearly seasonality is a Fourier series of this order, enabled once the history spans two years.
YEAR_DAYS = 365.25
YEARLY_ORDER = 10
YEARLY_MIN_DAYS = 730
# Prior scale of the linear trend, with closes scaled by their max absolute value and time by the history length.
TREND_PRIOR_SCALE = 5.0
# Under a random walk, 1% of harmonics have a squared amplitude above this multiple of their variance.
NOISE_POWER_THRESHOLD = 9.2
_RANDOM_WALK_BARS = 5
_INITIAL_CHANGEPOINT_PRIOR = 1.0
_ITERATIONS = 8
_MIN_VARIANCE = 1e-12


class ForecastConfig(NamedTuple):
    """Forecast settings: seasonality mode, changepoint prior scale (`flexibility`) and interval coverage.

    `season_prior` is the prior scale of all seasonal terms, estimated by default from each stock's training closes.
    """

    multiplicative: bool = False
    flexibility: float = 0.05
    interval: float = 0.8
    season_prior: float | None = None


def _advance_date(start_date: Column, steps: Column, freq: str) -> Column:
    if freq not in ("D", "B"):
        raise ValueError(
            f"freq must be 'D' for calendar days or 'B' for business days, not {freq!r}"
        )
    return (
        F.date_add(start_date, steps)
        if freq == "D"
        else add_business_days(start_date, steps)
    )


def make_future_frame(prices: DataFrame, horizons: Mapping[str, int]) -> DataFrame:
    """Return historical trade dates (step 0) and future dates (steps 1 and up) per stock and horizon.

    `horizons` gives the number of steps for calendar days ("D"), business days ("B") or both.
    """
    trade_dates = prices.select("stock", F.col("trade_date").alias("ds")).distinct()
    history = trade_dates.select(
        "stock",
        F.explode(F.lit(list(horizons))).alias("freq"),
        "ds",
        F.lit(0).alias("step_no"),
    )

    def build_future_steps(freq: str) -> Column:
        def build_step(step_no: Column) -> Column:
            ds = _advance_date(F.col("last_date"), step_no, freq)
            return F.struct(
                F.lit(freq).alias("freq"), ds.alias("ds"), step_no.alias("step_no")
            )

        return F.transform(
            F.slice(F.sequence(F.lit(0), F.lit(horizons[freq])), 2, horizons[freq]),
            build_step,
        )

    last_dates = prices.groupBy("stock").agg(F.max("trade_date").alias("last_date"))
    return history.unionByName(
        last_dates.select(
            "stock", F.inline(F.concat(*map(build_future_steps, horizons)))
        )
    )


def _build_design_matrices(days: np.ndarray, num_observed: int) -> list[np.ndarray]:
    """Build the trend, weekly and yearly design matrices. The first `num_observed` days have a close."""
    history_days = days[num_observed - 1] - days[0]
    t = (days - days[0]) / history_days
    last_changepoint_index = int(num_observed * BEND_RANGE) - 1
    changepoints = t[
        np.linspace(
            0, last_changepoint_index, min(MAX_BENDS, last_changepoint_index) + 1
        )
        .round()
        .astype(int)
    ]
    weekday_dummies = np.eye(7)[days % 7]
    fourier_order = YEARLY_ORDER if history_days >= YEARLY_MIN_DAYS else 0
    angles = np.outer(days * (2 * np.pi / YEAR_DAYS), np.arange(1, fourier_order + 1))
    return [
        np.column_stack([np.ones_like(t), np.maximum(t[:, None] - changepoints, 0)]),
        weekday_dummies - weekday_dummies[:num_observed].mean(axis=0),
        np.hstack([np.sin(angles), np.cos(angles)]),
    ]


def _estimate_seasonality_priors(
    bases: list[np.ndarray], y: np.ndarray, days_per_bar: float, config: ForecastConfig
) -> np.ndarray:
    """Estimate each seasonal term's prior scale from its magnitude in an initial fit without changepoints.

    A random walk in prices can resemble low-frequency seasonality, so a yearly harmonic only contributes the
    power in excess of what the random walk in the stock's residuals would produce by chance.
    """
    trend_basis, weekly_basis, yearly_basis = bases
    if config.season_prior is not None:
        return np.full(
            weekly_basis.shape[1] + yearly_basis.shape[1], config.season_prior
        )
    design = np.hstack([trend_basis[:, :2], weekly_basis, yearly_basis])
    beta = np.linalg.solve(
        design.T @ design + 1e-6 * np.eye(design.shape[1]), design.T @ y
    )
    residuals, (_, weekly_coefs, yearly_coefs) = y - design @ beta, np.split(
        beta, [2, 2 + weekly_basis.shape[1]]
    )
    one_step_variance, multi_step_variance = (
        np.sum((residuals[lag:] - residuals[:-lag]) ** 2) / len(y)
        for lag in (1, _RANDOM_WALK_BARS)
    )
    random_walk_variance = max(multi_step_variance - one_step_variance, 0) / (
        _RANDOM_WALK_BARS - 1
    )
    power = np.sum(yearly_coefs.reshape(2, -1) ** 2, axis=0)
    frequency = 2 * np.pi * days_per_bar / YEAR_DAYS * np.arange(1, len(power) + 1)
    excess_power = np.maximum(
        power
        - NOISE_POWER_THRESHOLD * 2 * random_walk_variance / (len(y) * frequency**2),
        0,
    )
    variances = np.concatenate(
        [
            np.full(len(weekly_coefs), np.mean(weekly_coefs**2)),
            np.tile(excess_power / 2, 2),
        ]
    )
    level = (np.abs(y).mean() or 1.0) if config.multiplicative else 1.0
    return np.minimum(
        np.sqrt(variances + one_step_variance / len(y) + _MIN_VARIANCE) / level, 1
    )


def _fit_posterior(
    trend_basis: np.ndarray,
    seasonal_basis: np.ndarray,
    y: np.ndarray,
    season_priors: np.ndarray,
    config: ForecastConfig,
) -> tuple:
    """Return the mean and covariance of the coefficients' joint Gaussian posterior, and the residuals.

    Gauss-Newton steps alternate with variational updates of the noise variance and the changepoints' Laplace prior.
    """
    num_trend_terms = trend_basis.shape[1]

    def compute_residuals(beta: np.ndarray) -> np.ndarray:
        trend = trend_basis @ beta[:num_trend_terms]
        return (
            y
            - trend
            - (trend if config.multiplicative else 1)
            * (seasonal_basis @ beta[num_trend_terms:])
        )

    # Starting with a weak changepoint prior and tightening it converges much faster than the reverse.
    precision = (
        np.append(
            np.repeat(
                [TREND_PRIOR_SCALE, _INITIAL_CHANGEPOINT_PRIOR],
                [2, num_trend_terms - 2],
            ),
            season_priors,
        )
        ** -2.0
    )
    beta = np.zeros(len(precision))
    beta[:2] = np.linalg.lstsq(trend_basis[:, :2], y)[0]
    residuals = compute_residuals(beta)
    noise_variance = max(residuals @ residuals / len(y), _MIN_VARIANCE)
    jacobian = np.hstack([trend_basis, seasonal_basis])
    gram = jacobian.T @ jacobian
    for _ in range(_ITERATIONS):
        if config.multiplicative:
            seasonal_factor, trend = (
                1 + seasonal_basis @ beta[num_trend_terms:],
                trend_basis @ beta[:num_trend_terms],
            )
            jacobian = np.hstack(
                [
                    trend_basis * seasonal_factor[:, None],
                    seasonal_basis * trend[:, None],
                ]
            )
            gram = jacobian.T @ jacobian
        covariance = np.linalg.inv(gram / noise_variance + np.diag(precision))
        beta += covariance @ (
            jacobian.T @ residuals / noise_variance - precision * beta
        )
        residuals = compute_residuals(beta)
        noise_variance = max(
            (residuals @ residuals + np.sum(gram * covariance)) / len(y), _MIN_VARIANCE
        )
        precision[2:num_trend_terms] = 1 / (
            config.flexibility
            * np.sqrt(beta**2 + np.abs(covariance.diagonal()))[2:num_trend_terms]
        )
    return beta, covariance, residuals


def _fit_stock(series: pa.Table, config: ForecastConfig) -> pa.Table:
    """Fit one stock and return its components, their standard deviations and the residual spread."""
    series = series.sort_by("ds")
    days = series["ds"].cast(pa.int32()).to_numpy()
    closes = series["y"].drop_null().to_numpy()
    num_observed = len(closes)
    scale = np.abs(closes).max() or 1.0
    bases = _build_design_matrices(days, num_observed)
    train_bases = [basis[:num_observed] for basis in bases]
    y = closes / scale
    priors = _estimate_seasonality_priors(
        train_bases, y, (days[num_observed - 1] - days[0]) / (num_observed - 1), config
    )
    beta, covariance, residuals = _fit_posterior(
        train_bases[0], np.hstack(train_bases[1:]), y, priors, config
    )
    estimates, coef_slice = {}, slice(0, 0)
    for name, basis in zip(COMPONENTS, bases):
        coef_slice = slice(coef_slice.stop, coef_slice.stop + basis.shape[1])
        component_scale = 1.0 if config.multiplicative and name != "trend" else scale
        estimates[name] = component_scale * (basis @ beta[coef_slice])
        estimates[f"{name}_sd"] = component_scale * np.sqrt(
            np.abs(np.vecdot(basis @ covariance[coef_slice, coef_slice], basis))
        )
    # Assume future changepoints have the same frequency and magnitude as historical ones.
    scaled_horizon = np.maximum(days - days[num_observed - 1], 0) / (
        days[num_observed - 1] - days[0]
    )
    slope_changes = beta[2 : bases[0].shape[1]]
    estimates["trend_sd"] = np.hypot(
        estimates["trend_sd"],
        scale * np.sqrt(slope_changes @ slope_changes * scaled_horizon**3 / 3),
    )
    estimates["scatter"] = np.full(
        len(days), scale * np.quantile(np.abs(residuals), config.interval)
    )
    estimates["wander_sd"] = scale * np.sqrt(
        residuals[-1] ** 2 + np.sum(np.diff(residuals) ** 2) * scaled_horizon
    )
    estimates["last_close"] = np.full(len(days), closes[-1])
    return pa.table(dict(zip(series.column_names, series.columns)) | estimates)


def _build_forecast_input(
    bars: DataFrame, periods: int | Column, freq: str
) -> DataFrame:
    """Return the historical closes and future dates for every stock with at least two closes."""
    trade_date = F.col("trade_date")
    step = F.col("step")
    is_first, is_last = (
        shift(trade_date).over(stock_date_window()).isNull()
        for shift in (F.lag, F.lead)
    )
    return (
        bars.dropna(subset="close_price")
        .repartition(get_task_count(bars.sparkSession), "stock")
        .withColumns(
            {
                "is_alone": is_first & is_last,
                "steps": F.when(is_last, periods).otherwise(0),
            }
        )
        .filter(~F.col("is_alone"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "steps")))
        .select(
            "stock",
            F.when(step == 0, trade_date)
            .otherwise(_advance_date(trade_date, step, freq))
            .alias("ds"),
            (step > 0).alias("is_future"),
            F.when(step == 0, F.col("close_price")).alias("y"),
        )
    )


def _interval_columns(name: str, margin: Column) -> list[Column]:
    value = F.col(name)
    return [
        value,
        (value - margin).alias(f"{name}_lower"),
        (value + margin).alias(f"{name}_upper"),
    ]


def forecast(
    bars: DataFrame,
    periods: int | Column = 60,
    freq: str = "D",
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Fit each stock with at least two closes and forecast `periods` days, with `periods` evaluated on its last bar.

    Returns `FORECAST_COLUMNS`, the stock's `last_close`, and each of `COMPONENTS` with a `_lower` and
    `_upper` bound. In-sample, the `yhat` interval covers a `config.interval` fraction of the closes. For
    future dates it widens to account for trend uncertainty and random-walk deviation from the trend.
    """
    forecast_input = _build_forecast_input(bars, periods, freq)
    estimate_columns = [
        *COMPONENTS,
        *(f"{name}_sd" for name in COMPONENTS),
        "scatter",
        "wander_sd",
        "last_close",
    ]

    def fit(series: pa.Table) -> pa.Table:
        return _fit_stock(series, config)

    fitted = forecast_input.groupBy("stock").applyInArrow(
        fit,
        build_schema(forecast_input.schema, **dict.fromkeys(estimate_columns, DOUBLE)),
    )
    trend = F.col("trend")
    seasonality = F.col("weekly") + F.col("yearly")
    z = NormalDist().inv_cdf((1 + config.interval) / 2)
    future_margin = F.when(
        F.col("is_future"), z * F.hypot("trend_sd", "wander_sd")
    ).otherwise(0.0)
    return fitted.withColumn(
        "yhat",
        trend * (1 + seasonality) if config.multiplicative else trend + seasonality,
    ).select(
        *forecast_input.columns,
        *_interval_columns("yhat", F.hypot("scatter", future_margin)),
        *(
            column
            for name in COMPONENTS
            for column in _interval_columns(name, z * F.col(f"{name}_sd"))
        ),
        "last_close",
    )


def compute_holdout_errors(forecasts: DataFrame, holdout_bars: DataFrame) -> DataFrame:
    """Compute relative errors on holdout closes for the forecast and a naive last-close baseline."""
    actual = F.col("actual_close")
    actuals = holdout_bars.filter(F.col("close_price") > 0).select(
        "stock",
        F.col("trade_date").alias("ds"),
        F.col("close_price").alias("actual_close"),
    )
    return (
        forecasts.filter("is_future")
        .join(actuals, ["stock", "ds"])
        .select(
            "stock",
            "ds",
            actual,
            F.col("last_close").alias("naive_close"),
            (F.abs(F.col("last_close") - actual) / actual).alias("naive_error"),
            "yhat",
            (F.abs(F.col("yhat") - actual) / actual).alias("forecast_error"),
            actual.between(F.col("yhat_lower"), F.col("yhat_upper")).alias(
                "in_interval"
            ),
        )
    )
