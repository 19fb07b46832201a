"""Price forecasts, their components and their accuracy."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import forecast, studies
from marketloom.operators.bars import daily_closes
from marketloom.operators.consensus import monthly_consensus
from marketloom.operators.filters import filter_dates, filter_stocks
from marketloom.operators.forecast import COMPONENTS, FORECAST_COLUMNS
from marketloom.operators.joins import get_index_member_bars
from marketloom.operators.shaping import union_with_labels
from marketloom.operators.skew import materialize_lookup
from marketloom.plans.study import FORECAST_CUTOFF, STUDY_START, VALIDATION_CUTOFFS
from marketloom.runtime.scratch import materialize
from marketloom.sources import tables
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store

CALENDAR_DAYS_AHEAD, BUSINESS_DAYS_AHEAD = 60, 90


def _forecast_all_stocks(
    data: Inputs,
    start: date = STUDY_START,
    periods: int = CALENDAR_DAYS_AHEAD,
    stocks: Sequence[str] | None = None,
) -> DataFrame:
    return forecast.forecast(
        daily_closes(filter_stocks(filter_dates(data.prices, start), stocks)),
        periods,
        "D",
    )


def _get_member_closes(
    data: Inputs, cutoff: date, stocks: Sequence[str] | None
) -> DataFrame:
    training_prices = filter_stocks(
        filter_dates(data.prices, end=cutoff, end_inclusive=False), stocks
    )
    return (
        get_index_member_bars(
            data.members, training_prices, "open_price", "close_price"
        )
        .dropna()
        .drop("open_price")
    )


def _forecast_index_members(
    data: Inputs,
    cutoff: date = FORECAST_CUTOFF,
    periods: int = BUSINESS_DAYS_AHEAD,
    stocks: Sequence[str] | None = None,
) -> DataFrame:
    return forecast.forecast(
        _get_member_closes(data, cutoff, stocks),
        periods,
        "B",
        forecast.ForecastConfig(multiplicative=True),
    )


def forecast_input(
    spark: SparkSession, data_dir: str, start: date = STUDY_START
) -> DataFrame:
    """Return training data with the `ds` and `y` columns forecasting libraries expect, for use with other models."""
    closes = daily_closes(filter_dates(Inputs(spark, data_dir).prices, start)).dropna()
    return closes.withColumnsRenamed({"trade_date": "ds", "close_price": "y"})


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two forecast calendars per stock, extending its history by 60 calendar days or 90 business days."""
    return forecast.make_future_frame(
        Inputs(spark, data_dir).prices,
        {"D": CALENDAR_DAYS_AHEAD, "B": BUSINESS_DAYS_AHEAD},
    )


def forecast_additive(
    spark: SparkSession,
    data_dir: str,
    start: date = STUDY_START,
    periods: int = CALENDAR_DAYS_AHEAD,
    stocks: Sequence[str] | None = None,
) -> DataFrame:
    """Forecast each stock's closing price by calendar day, with additive seasonality and 80% intervals."""
    return _forecast_all_stocks(Inputs(spark, data_dir), start, periods, stocks).select(
        *FORECAST_COLUMNS
    )


def forecast_multiplicative(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_CUTOFF,
    periods: int = BUSINESS_DAYS_AHEAD,
    stocks: Sequence[str] | None = None,
) -> DataFrame:
    """Forecast index members' closing prices by business day from the cutoff, with multiplicative seasonality."""
    return _forecast_index_members(
        Inputs(spark, data_dir), cutoff, periods, stocks
    ).select(*FORECAST_COLUMNS)


def forecast_components(
    spark: SparkSession, data_dir: str, stocks: Sequence[str] | None = None
) -> DataFrame:
    """Decompose the additive and multiplicative forecasts into trend, weekly and yearly components."""
    data = Inputs(spark, data_dir)
    forecasts = {
        "additive": _forecast_all_stocks(data, stocks=stocks),
        "multiplicative": _forecast_index_members(data, stocks=stocks),
    }
    return union_with_labels("season_mode", forecasts).select(
        "season_mode", "stock", "ds", "is_future", *COMPONENTS, "yhat"
    )


def forecast_component_intervals(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return 80% intervals for index members' trend and seasonal components, from the model's joint posterior."""
    interval_cols = [
        f"{component}{suffix}"
        for component in COMPONENTS
        for suffix in ("", "_lower", "_upper")
    ]
    return _forecast_index_members(Inputs(spark, data_dir), cutoff).select(
        "stock", "ds", "is_future", *interval_cols
    )


def forecast_holdout(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Evaluate forecasts made at the cutoff against holdout closing prices and a naive last-close baseline."""
    data = Inputs(spark, data_dir)
    return forecast.compute_holdout_errors(
        _forecast_index_members(data, cutoff),
        daily_closes(filter_dates(data.prices, cutoff)),
    )


def forecast_model_selection(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = VALIDATION_CUTOFFS,
    stocks: Sequence[str] | None = None,
) -> DataFrame:
    """Select each index member's seasonality mode by rolling-origin cross-validation, excluding the holdout period."""
    closes = materialize(
        _get_member_closes(Inputs(spark, data_dir), FORECAST_CUTOFF, stocks)
    )
    cv_results = materialize(studies.cross_validate(closes, cutoffs))
    selected_models = (
        cv_results.filter("is_chosen")
        .select(tables.MODEL_CHOICES.schema.names)
        .distinct()
    )
    Store.temporary(spark).write(tables.MODEL_CHOICES, selected_models)
    return cv_results


def watchlist_study(
    spark: SparkSession,
    data_dir: str,
    stocks: Sequence[str] | None = None,
    members_only: bool = True,
) -> DataFrame:
    """Return closing prices, smoothed prices, consensus and forecasts for the given stocks.

    If `stocks` is None, use the index members, or all stocks when `members_only` is False.
    """
    data = Inputs(spark, data_dir)
    prices = filter_stocks(filter_dates(data.prices, STUDY_START), stocks)
    ratings = filter_stocks(data.ratings, stocks)
    closes = daily_closes(prices)
    if stocks is None and members_only:
        closes = get_index_member_bars(data.members, prices, "close_price")
        ratings = ratings.join(
            materialize_lookup(data.members.toDF("stock").distinct()),
            "stock",
            "left_semi",
        )
    return studies.build_watchlist(materialize(closes), monthly_consensus(ratings))
