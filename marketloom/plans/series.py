"""Price series plans: row numbering, indicators, smoothing and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numeric import round_half_even
from marketloom.jobs import research
from marketloom.market import TREND_DAYS
from marketloom.operators import bars, correlation, indicators
from marketloom.operators.filters import (
    filter_dates,
    filter_stocks,
    filter_boundary_dates,
    filter_trailing_from_latest,
)
from marketloom.operators.joins import get_index_member_bars
from marketloom.operators.peers import find_nearest_peers
from marketloom.operators.profiling import table_summary
from marketloom.operators.shaping import unpivot_measures
from marketloom.operators.skew import StockSplit
from marketloom.operators.smoothing import smooth_series
from marketloom.plans.study import BENCHMARK, STUDY_START
from marketloom.sources import tables
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store


def _load_prices(
    spark: SparkSession, data_dir: str, start: date, stocks: Sequence[str] | None = None
) -> DataFrame:
    return filter_stocks(filter_dates(Inputs(spark, data_dir).prices, start), stocks)


def price_snapshot(
    spark: SparkSession, data_dir: str, start: date = STUDY_START
) -> DataFrame:
    """Snapshot the price history and return summary statistics for the snapshot."""
    with Inputs(spark, data_dir).in_catalog("price_history") as table_name:
        return table_summary(
            research.snapshot_prices(Store.temporary(spark), table_name, start)
        )


def trading_day_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored row a chronological row number and trading day rank within its stock."""
    columns = ["trade_date", "refresh_date", "close_price"]
    prices = Inputs(spark, data_dir).prices.select("stock", *columns)
    return (
        bars.number_rows(StockSplit.of(prices))
        .rows()
        .select("stock", "date_order", "day_order", *columns)
    )


def series_edges(
    spark: SparkSession, data_dir: str, head: int = 1, tail: int = 10
) -> DataFrame:
    """Return the first `head` and last `tail` daily bars for each stock."""
    return bars.get_head_and_tail_bars(
        bars.daily_closes(Inputs(spark, data_dir).prices), head, tail
    )


def extreme_date_closes(
    spark: SparkSession, data_dir: str, start: date = STUDY_START
) -> DataFrame:
    """Return the closes on the first and last dates of the period, with rounded values for chart labels."""
    boundary_bars = bars.deduplicate_bars(
        filter_boundary_dates(_load_prices(spark, data_dir, start)),
        "is_first",
        "is_last",
        "close_price",
    )
    return boundary_bars.withColumn(
        "close_rounded", round_half_even(F.col("close_price"))
    )


def recent_closes(
    spark: SparkSession, data_dir: str, days: int = TREND_DAYS
) -> DataFrame:
    """Return daily closes for the trailing `days` days, measured from the latest trade date in the history."""
    return bars.daily_closes(
        filter_trailing_from_latest(Inputs(spark, data_dir).prices, days)
    )


def period_growth(
    spark: SparkSession, data_dir: str, start: date = STUDY_START
) -> DataFrame:
    """Compute each stock's growth rate between its first and last close of the period."""
    return indicators.period_growth(
        bars.daily_closes(_load_prices(spark, data_dir, start))
    )


def price_indicators(
    spark: SparkSession, data_dir: str, start: date = STUDY_START
) -> DataFrame:
    """Read or build the table of daily closes with 30-bar moving average, daily return and recent mean return."""
    table = research.indicators_table(Inputs(spark, data_dir), start)
    return table.stored() or Store.temporary(spark).save(
        tables.PRICE_INDICATORS, table.compute()
    )


def moving_average_series(
    spark: SparkSession,
    data_dir: str,
    start: date = STUDY_START,
    stocks: Sequence[str] | None = None,
) -> DataFrame:
    """Return each stock's close and 30-bar moving average in long format, as separate chart series."""
    moving_averages = indicators.moving_average(
        bars.deduplicate_bars(
            _load_prices(spark, data_dir, start, stocks), "se", "close_price"
        )
    )
    return unpivot_measures(
        moving_averages.withColumnRenamed("close_price", "close"),
        ["stock", "trade_date", "se"],
        ["close", "close_m30_avg"],
        "series_type",
        "series_value",
    )


def smooth_prices(
    spark: SparkSession,
    data_dir: str,
    start: date = STUDY_START,
    span: float = 0.2,
    stocks: Sequence[str] | None = None,
) -> DataFrame:
    """Smooth each stock's closing prices using local regression."""
    closes = bars.daily_closes(_load_prices(spark, data_dir, start, stocks))
    return smooth_series(
        closes, ["stock"], "trade_date", "close_price", "smooth_close", span
    )


def benchmark_corr(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = BENCHMARK,
    start: date = STUDY_START,
) -> DataFrame:
    """Compute each stock's correlation with the benchmark, aligning the series by row position."""
    return correlation.benchmark_corr(_load_prices(spark, data_dir, start), benchmark)


def benchmark_corr_by_date(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = BENCHMARK,
    start: date = STUDY_START,
) -> DataFrame:
    """Compute each stock's correlation with the benchmark, aligning the series by trade date."""
    return correlation.benchmark_corr_by_date(
        _load_prices(spark, data_dir, start), benchmark
    )


def correlated_peers(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = BENCHMARK,
    start: date = STUDY_START,
) -> DataFrame:
    """Return the 25 stocks most correlated with the benchmark, with company details."""
    correlations = benchmark_corr(spark, data_dir, benchmark, start)
    return correlation.top_correlated_peers(
        correlations, Inputs(spark, data_dir).tickers
    )


def index_peers(
    spark: SparkSession, data_dir: str, start: date = STUDY_START
) -> DataFrame:
    """For each index member, return the 25 other members most correlated with it."""
    return find_nearest_peers(
        get_index_member_bars(
            Inputs(spark, data_dir).members,
            _load_prices(spark, data_dir, start),
            "close_price",
        )
    )
