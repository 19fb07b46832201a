"""Forecast-based analyses: per-stock model selection and a watchlist combining history and forecasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.dates import day
from marketloom.operators.consensus import overlay_consensus
from marketloom.operators.filters import filter_dates
from marketloom.operators.forecast import (
    ForecastConfig,
    forecast,
    compute_holdout_errors,
)
from marketloom.operators.shaping import union_all
from marketloom.operators.smoothing import smooth_series

SEASONALITY_MODES = {
    "additive": ForecastConfig(),
    "multiplicative": ForecastConfig(multiplicative=True),
}


def cross_validate(
    closes: DataFrame,
    cutoffs: Sequence[date],
    candidates: Mapping[str, ForecastConfig] = SEASONALITY_MODES,
    horizon_months: int = 3,
    min_bars: int = 100,
) -> DataFrame:
    """Train each candidate on each stock's stored daily closes before each cutoff and evaluate on the months after.

    `cv_error` is a candidate's mean relative error across a stock's cutoffs, and `naive_error` is the same metric
    for a last-close baseline. `is_chosen` flags the candidate with the lowest `cv_error`, breaking ties by name.
    """

    def evaluate_fold(name: str, cutoff: date) -> DataFrame:
        history = filter_dates(closes, end=cutoff, end_inclusive=False)
        num_bars = F.count("close_price").over(Window.partitionBy("stock"))
        training = history.withColumn("length", num_bars).filter(
            F.col("length") >= min_bars
        )
        periods = (
            F.datediff(F.add_months(day(cutoff), horizon_months), "trade_date") - 1
        )
        errors = compute_holdout_errors(
            forecast(training, periods, "D", candidates[name]),
            filter_dates(closes, cutoff),
        )
        return errors.withColumns({"season_mode": F.lit(name), "cutoff": day(cutoff)})

    candidate_window = Window.partitionBy("stock", "season_mode")
    scored = union_all(
        *(evaluate_fold(name, cutoff) for name in candidates for cutoff in cutoffs)
    ).select(
        *(
            "stock",
            "season_mode",
            "cutoff",
            "ds",
            "actual_close",
            "naive_close",
            "yhat",
        ),
        F.avg("forecast_error").over(candidate_window).alias("cv_error"),
        F.avg("naive_error").over(candidate_window).alias("naive_error"),
    )
    best_candidate = F.min(F.struct("cv_error", "season_mode")).over(
        Window.partitionBy("stock")
    )
    return scored.withColumn(
        "is_chosen", F.col("season_mode") == best_candidate["season_mode"]
    )


def build_watchlist(
    closes: DataFrame, consensus: DataFrame, span: float = 0.2, periods: int = 60
) -> DataFrame:
    """Combine stored daily closes with their smoothed values, monthly consensus and forecast."""
    smoothed = smooth_series(
        closes, ["stock"], "trade_date", "close_price", "smooth_close", span
    )
    history = overlay_consensus(smoothed, consensus).withColumnRenamed(
        "trade_date", "ds"
    )
    joined = history.join(forecast(closes, periods), ["stock", "ds"], "full").fillna(
        False, subset="is_future"
    )
    history_cols = ("close_price", "smooth_close", "num_firms", "grade_cat")
    return joined.select(
        "stock", "ds", "is_future", *history_cols, "yhat", "yhat_lower", "yhat_upper"
    )
