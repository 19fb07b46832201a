import numpy as np
import pandas as pd
import pytest

from marketloom.operators import forecast as model
from marketloom.operators.bars import daily_closes
from marketloom.operators.forecast import (
    COMPONENTS,
    ForecastConfig,
    forecast,
    make_future_frame,
)
from marketloom.plans import forecasts, forecasts_sql
from marketloom.plans.study import FORECAST_CUTOFF
from tests import markets
from tests.compare import assert_matches_sql, assert_tables_equal
from tests.rows import make_bar, as_date, make_prices_df, make_series, values

SAMPLED_SEASON_PRIOR = 0.01
BOTH_MODES = pytest.mark.parametrize("multiplicative", [False, True])


def fit(spark, days, closes, multiplicative, periods=60, **config_overrides):
    closes_df = daily_closes(
        make_prices_df(
            spark, [make_bar("A", int(day), close) for day, close in zip(days, closes)]
        )
    )
    result = forecast(
        closes_df, periods, "D", ForecastConfig(multiplicative, **config_overrides)
    ).toPandas()
    return result.sort_values("ds", ignore_index=True)


def test_future_frame_supports_only_daily_and_business_day_frequencies(spark):
    prices_df = make_prices_df(spark, [make_bar("A", 4, None), make_bar("A", 4, None)])
    assert values(make_future_frame(prices_df, {"D": 2}), "step_no", "ds") == [
        (0, as_date(4)),
        (1, as_date(5)),
        (2, as_date(6)),
    ]
    assert values(make_future_frame(prices_df, {"B": 2}), "step_no", "ds") == [
        (0, as_date(4)),
        (1, as_date(7)),
        (2, as_date(8)),
    ]
    with pytest.raises(ValueError):
        make_future_frame(prices_df, {"W": 2})


@BOTH_MODES
def test_recovers_known_trend_and_seasonality(spark, multiplicative):
    days = np.arange(1160)
    scale = 1 / 200 if multiplicative else 1
    trend = 100 + 0.2 * days - 0.15 * np.maximum(days - 490, 0)
    weekly = scale * np.array([3, -1, -1, 0, 1, -1, -1])[days % 7]
    yearly = scale * 6 * np.sin(2 * np.pi * days / 365.25)
    y_true = (
        trend * (1 + weekly + yearly) if multiplicative else trend + weekly + yearly
    )
    result = fit(
        spark,
        days[:1100],
        (y_true + np.random.default_rng(1).normal(0, 0.5, 1160))[:1100],
        multiplicative,
    )
    np.testing.assert_allclose(result.trend, trend, atol=0.7)
    np.testing.assert_allclose(result.weekly, weekly, atol=0.2 * scale)
    np.testing.assert_allclose(result.yearly, yearly, atol=0.5 * scale)
    np.testing.assert_allclose(result.yhat[1100:], y_true[1100:], atol=0.7)
    assert np.all(np.diff((result.yhat_upper - result.yhat_lower)[1099:]) > 0)


WEEKDAYS = np.flatnonzero(np.arange(770) % 7 < 5)
YEAR_WAVE = np.sin(2 * np.pi * WEEKDAYS / 365.25)


def fit_many(spark, all_closes, multiplicative):
    bars_per_stock = (
        [make_bar(f"S{n:02}", int(day), close) for day, close in zip(WEEKDAYS, ys)]
        for n, ys in enumerate(all_closes)
    )
    forecast_df = forecast(
        daily_closes(make_prices_df(spark, *bars_per_stock)),
        0,
        "D",
        ForecastConfig(multiplicative),
    )
    return forecast_df.toPandas().sort_values(["stock", "ds"], ignore_index=True)


@BOTH_MODES
@pytest.mark.parametrize(
    "bend_scale, lowest, highest", [(7.0, 0.65, 0.9), (0.0, 0.8, 1.0)]
)
def test_recovers_strong_yearly_seasonality_with_expected_coverage(
    spark, multiplicative, bend_scale, lowest, highest
):
    """The 80% interval slightly undercovers when changepoints follow the prior, and overcovers for a linear trend."""
    rng = np.random.default_rng(2)
    hinge_basis = np.maximum(WEEKDAYS / 770 - np.linspace(0.03, 0.8, 25)[:, None], 0)
    noise = rng.normal(0, 1, (40, len(WEEKDAYS)))
    scale = 1 if multiplicative else 100
    trend = 100 + 0.02 * WEEKDAYS + rng.laplace(0, bend_scale, (40, 25)) @ hinge_basis
    result = fit_many(
        spark,
        trend + 0.3 * YEAR_WAVE * (trend if multiplicative else 100) + noise,
        multiplicative,
    )
    true_yearly = np.tile(0.3 * scale * YEAR_WAVE, len(noise))
    assert np.abs(result.yearly - true_yearly).max() < 0.03 * scale
    assert (
        lowest
        <= pd.Series(true_yearly)
        .between(result.yearly_lower, result.yearly_upper)
        .mean()
        <= highest
    )


def test_random_walks_rarely_produce_spurious_seasonality(spark):
    walks = 100 * np.exp(
        np.random.default_rng(3).normal(0, 0.015, (40, len(WEEKDAYS))).cumsum(axis=1)
    )
    assert fit_many(spark, walks, True).groupby("stock").yearly.std().median() < 0.02


@BOTH_MODES
def test_edge_case_series_produce_finite_forecasts_within_bounds(spark, multiplicative):
    rng = np.random.default_rng(4)
    closes = {
        "two": [1.0, 2.0],
        "three": [5.0, 50.0, 5.0],
        "flat": [7.0] * 800,
        "zero": [0.0] * 40,
        "around zero": list(rng.normal(size=800)),
        "jump": [1.0] * 790 + [1e6] * 10,
        "spikes": list(1e-3 + 1e4 * (rng.random(800) < 0.01)),
    }
    prices_df = make_prices_df(
        spark,
        *(make_series(name, ys) for name, ys in closes.items()),
        make_series("one", [1.0, None]),
    )
    result = forecast(
        daily_closes(prices_df), 30, "B", ForecastConfig(multiplicative)
    ).toPandas()
    assert result.groupby("stock").size().to_dict() == {
        name: len(ys) + 30 for name, ys in closes.items()
    }
    for name in ("yhat", *COMPONENTS):
        assert np.isfinite(result[[name, f"{name}_lower", f"{name}_upper"]]).all(
            axis=None
        )
        assert (
            result[name].between(result[f"{name}_lower"], result[f"{name}_upper"]).all()
        )
    np.testing.assert_allclose(result[result.stock == "flat"].yhat, 7, atol=1e-6)
    for _, history in result[~result.is_future].groupby("stock"):
        assert ((history.y - history.yhat) ** 2).mean() <= history.y.var(
            ddof=0
        ) * 1.01 + 1e-9


def sample_components(y, multiplicative, rng):
    """Yield Gibbs samples of the trend and weekly seasonality of a 251-day series (Park and Casella 2008)."""
    days = np.arange(251)
    trend_features = np.column_stack(
        [
            np.ones(251),
            np.maximum(days[:, None] - np.linspace(0, 199, 26).round(), 0) / 250,
        ]
    )
    weekly_features = np.eye(7)[days % 7] - np.eye(7)[days % 7].mean(axis=0)
    trend_precision = np.repeat([model.TREND_PRIOR_SCALE, 1.0], [2, 25]) ** -2.0
    noise_variance, rate, weekly = 1e-4, 1 / ForecastConfig().flexibility, np.zeros(251)

    def sample_coefficients(design, target, precision):
        covariance = np.linalg.inv(
            design.T @ design / noise_variance + np.diag(precision)
        )
        mean = covariance @ design.T @ target / noise_variance
        return mean + np.linalg.cholesky(covariance) @ rng.normal(size=len(mean))

    for _ in range(3000):
        design_and_target = (
            (trend_features * (1 + weekly[:, None]), y)
            if multiplicative
            else (trend_features, y - weekly)
        )
        beta = sample_coefficients(*design_and_target, trend_precision)
        trend = trend_features @ beta
        seasonal_scale = trend if multiplicative else np.ones(251)
        weekly = weekly_features @ sample_coefficients(
            weekly_features * seasonal_scale[:, None],
            y - trend,
            np.full(7, SAMPLED_SEASON_PRIOR**-2),
        )
        noise_variance = np.sum(
            (y - trend - seasonal_scale * weekly) ** 2
        ) / rng.chisquare(251)
        trend_precision[2:] = rng.wald(rate / np.abs(beta[2:]), rate**2)
        yield trend, weekly


@BOTH_MODES
def test_component_intervals_match_sampled_posterior(spark, multiplicative):
    rng = np.random.default_rng(7)
    days = np.arange(251)
    y = 60 + 0.1 * days + 0.05 * np.maximum(days - 120, 0) + rng.normal(0, 1, len(days))
    trend_draws, weekly_draws = map(
        np.array, zip(*sample_components(y / y.max(), multiplicative, rng))
    )
    result = fit(
        spark, days, y, multiplicative, periods=0, season_prior=SAMPLED_SEASON_PRIOR
    )
    for name, draws in {
        "trend": trend_draws * y.max(),
        "weekly": weekly_draws * (1 if multiplicative else y.max()),
    }.items():
        lower, upper = np.quantile(draws[200:], [0.1, 0.9], axis=0)
        assert np.all(np.abs(result[f"{name}_lower"] - lower) < 0.25 * (upper - lower))
        assert np.all(np.abs(result[f"{name}_upper"] - upper) < 0.25 * (upper - lower))


def test_intervals_contain_index_member_forecast_components(spark, unruly_market):
    intervals_df = forecasts.forecast_component_intervals(spark, unruly_market)
    columns = ["stock", "ds", *COMPONENTS]
    components_df = forecasts.forecast_components(spark, unruly_market).where(
        "season_mode = 'multiplicative'"
    )
    assert_tables_equal(
        intervals_df.select(columns).toArrow(), components_df.select(columns).toArrow()
    )
    result = intervals_df.toPandas()
    assert all(
        result[name].between(result[f"{name}_lower"], result[f"{name}_upper"]).all()
        for name in COMPONENTS
    )


@pytest.mark.parametrize(
    "report, periods",
    [(forecasts.forecast_additive, 60), (forecasts.forecast_multiplicative, 90)],
)
def test_fit_outperforms_linear_baseline_with_calibrated_intervals(
    spark, sample_market, report, periods
):
    result = report(spark, sample_market).toPandas()
    assert (result[result.is_future].groupby("stock").ds.nunique() == periods).all()
    history = (
        result[~result.is_future]
        .groupby("stock")
        .filter(lambda group: len(group) >= 100 and group.y.nunique() > 1)
    )
    assert (
        0.75 <= history.y.between(history.yhat_lower, history.yhat_upper).mean() <= 0.85
    )
    sse_ratios = []
    for _, group in history.groupby("stock"):
        days = (pd.to_datetime(group.ds) - pd.Timestamp("2021-01-01")).dt.days
        sse_ratios.append(
            ((group.y - group.yhat) ** 2).sum()
            / np.polyfit(days, group.y, 1, full=True)[1][0]
        )
    assert np.median(sse_ratios) <= 0.3


def test_training_data_includes_every_close(spark, unruly_market):
    training_df = (
        forecasts.forecast_additive(spark, unruly_market)
        .where("NOT is_future")
        .select("stock", "ds", "y")
    )
    query = (
        f"{forecasts_sql.FORECAST_INPUT} QUALIFY count(*) OVER (PARTITION BY stock) > 1"
    )
    assert_matches_sql(training_df, query, unruly_market)


def test_components_reconstruct_forecast(spark, unruly_market):
    result = (
        forecasts.forecast_components(spark, unruly_market).toPandas().sort_values("ds")
    )
    for (mode, _), group in result.groupby(["season_mode", "stock"]):
        seasonality = group.weekly + group.yearly
        days = np.array([day.toordinal() for day in group.ds])
        np.testing.assert_allclose(
            group.yhat,
            group.trend + seasonality * (1 if mode == "additive" else group.trend),
        )
        assert group.weekly.groupby(days % 7).agg(np.ptp).max() < 1e-12
        num_observed = (~group.is_future).sum()
        assert days[num_observed - 1] - days[0] >= 730 or (group.yearly == 0).all()
        changepoints = (
            np.flatnonzero(np.abs(np.diff(np.diff(group.trend) / np.diff(days))) > 1e-9)
            + 1
        )
        assert len(changepoints) <= 25 and np.all(
            changepoints + 1 <= 0.8 * num_observed
        )


def test_holdout_error_is_comparable_to_naive_baseline(spark, sample_market):
    errors = forecasts.forecast_holdout(spark, sample_market).toPandas()
    assert errors.stock.nunique() >= 10 and errors.ds.min() >= FORECAST_CUTOFF
    assert errors.forecast_error.median() <= 2 * errors.naive_error.median()
    assert errors.in_interval.mean() >= 0.65


def test_bars_on_or_after_cutoff_do_not_leak_into_forecast(
    spark, unruly_market, tmp_path
):
    tables = markets.unruly_market(seed=1)
    tables["price_history"] = [
        row
        for row in tables["price_history"][::-1]
        if row["trade_date"] < FORECAST_CUTOFF
    ]
    pre_cutoff_forecast_df = forecasts.forecast_multiplicative(
        spark, markets.write_market(tmp_path, **tables)
    )
    assert_tables_equal(
        pre_cutoff_forecast_df.toArrow(),
        forecasts.forecast_multiplicative(spark, unruly_market).toArrow(),
    )
