"""Data quality audits of the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.dates import format_iso_date, is_weekday, market_clock
from marketloom.operators import anomalies, distribution, profiling
from marketloom.operators.bars import daily_closes
from marketloom.operators.filters import filter_dates
from marketloom.operators.shaping import unpivot_measures, union_with_labels
from marketloom.operators.skew import StockSplit
from marketloom.plans.study import STUDY_START
from marketloom.schemas import PRICE_COLUMNS
from marketloom.sources.feed import normalize_feed, get_listed_stocks
from marketloom.sources.inputs import Inputs

# The expected unique key of each table.
INTENDED_KEYS = {
    "price_history": ("stock", "trade_date"),
    "price_feed": ("symbol", "trade_date"),
    "analyst_ratings": ("stock", "recom_date", "firm"),
    "tickers": ("symbol",),
    "index_members": ("symbol",),
}


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stock's history: row count, date range, price range, and null or negative opens."""
    return profiling.stock_coverage(Inputs(spark, data_dir).prices)


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and stocks per trading day to detect incomplete or duplicate loads."""
    coverage = profiling.daily_coverage(Inputs(spark, data_dir).prices)
    return coverage.select(
        "trade_date",
        format_iso_date(F.col("trade_date")).alias("date_text"),
        *coverage.columns[1:],
    )


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stocks per trading day and exchange, as a cheap completeness check on a very large history."""
    return profiling.approx_daily_coverage(Inputs(spark, data_dir).prices)


def exchange_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each exchange's listed symbols with the stocks whose prices were loaded."""
    inputs = Inputs(spark, data_dir)
    return profiling.exchange_coverage(inputs.prices, inputs.tickers)


def rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise analyst coverage per stock: rating count, firm count and date range."""
    return profiling.rating_coverage(Inputs(spark, data_dir).ratings)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the columns of the stored tables that contain nulls."""
    inputs = Inputs(spark, data_dir)
    table_names = ("price_history", "tickers", "analyst_ratings")
    return union_with_labels(
        "table_name",
        {name: profiling.null_profile(inputs.table(name)) for name in table_names},
    )


def rows_without_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored price rows with a null open, which are excluded from backtests and forecasts."""
    return Inputs(spark, data_dir).prices.filter(F.col("open_price").isNull())


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest trade date for each load date, in the market time zone."""
    load_day = market_clock(F.col("refresh_date")).cast("date")
    prices = Inputs(spark, data_dir).prices
    by_day = prices.groupBy(
        load_day.alias("load_day"), is_weekday(load_day).alias("is_weekday")
    )
    return by_day.agg(
        F.count("*").alias("num_records"),
        F.max("trade_date").alias("latest_trade_date"),
    )


def negative_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative values and affected stocks for each numeric column of the price history."""
    return profiling.negative_profile(Inputs(spark, data_dir).prices)


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table has one row per intended key."""
    inputs = Inputs(spark, data_dir)
    checks = {
        name: profiling.check_grain(inputs.table(name), keys)
        for name, keys in INTENDED_KEYS.items()
    }
    return union_with_labels("table_name", checks)


def duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that would be stored more than once if the feed were appended without deduplication."""
    inputs = Inputs(spark, data_dir)
    staged = (
        StockSplit.of(normalize_feed(inputs.feed))
        .join(get_listed_stocks(inputs.tickers))
        .rows()
    )
    return profiling.find_duplicate_rows(inputs.prices, staged)


def missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps to backfill in each stock's series: consecutive trading days with no row."""
    return anomalies.find_missing_bars(Inputs(spark, data_dir).prices)


def price_jumps(spark: SparkSession, data_dir: str, factor: float = 1.8) -> DataFrame:
    """Detect day-over-day price jumps large enough to suggest unadjusted splits or bad ticks."""
    return anomalies.detect_price_jumps(
        daily_closes(Inputs(spark, data_dir).prices), factor
    )


def price_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of closes, volumes and dates over the full history."""
    values = distribution.unpivot_for_describe(
        Inputs(spark, data_dir).prices, ["close_price", "volume", "trade_date"]
    )
    return distribution.describe(values, ["column_name"], "value")


def approx_price_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles of each price column and of volume in a single pass."""
    values = distribution.unpivot_for_describe(
        Inputs(spark, data_dir).prices, [*PRICE_COLUMNS, "volume"]
    )
    return distribution.approx_quartiles(values, ["column_name"], "value", rank_error)


def history_length_histogram(
    spark: SparkSession, data_dir: str, start: date = STUDY_START, bins: int = 30
) -> DataFrame:
    """Build histograms of stock history length, measured in rows and in distinct dates."""
    coverage = profiling.stock_coverage(
        filter_dates(Inputs(spark, data_dir).prices, start)
    )
    lengths = unpivot_measures(
        coverage, [], ["num_records", "num_dates"], "measure", "length"
    )
    return distribution.histogram(
        lengths, ["measure"], "length", bins
    ).withColumnRenamed("num_records", "num_stocks")
