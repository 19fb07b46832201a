"""Store table definitions: schemas, write modes and partitioning."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions.dates import to_utc_timestamp_ntz
from marketloom.market import in_utc
from marketloom.sources.store import WriteMode, Table

_RUN_FORMAT = "%Y%m%d%H%M%S"


def _partition_by_month(column: str) -> Callable[[], Column]:
    return lambda: F.year(column) * 100 + F.month(column)


def month_partition(day: date) -> int:
    """Return the monthly partition value for `day`, e.g. 202203."""
    return day.year * 100 + day.month


def _partition_by_run() -> Column:
    utc_timestamp = to_utc_timestamp_ntz(F.col("model_date"))
    partition = F.lit(0).cast("bigint")
    for extract_field in (F.year, F.month, F.day, F.hour, F.minute, F.second):
        partition = partition * 100 + extract_field(utc_timestamp)
    return partition


def get_run_partition(run_time: datetime) -> int:
    """Return the partition value for a trend run: its UTC time to the second, e.g. 20220305013000."""
    return int(in_utc(run_time).strftime(_RUN_FORMAT))


def run_day(partition: int) -> date:
    """Return the UTC date of a trend run partition."""
    return datetime.strptime(str(partition), _RUN_FORMAT).date()


TICKERS = Table("tickers", schemas.TICKERS)
PRICE_STAGE = Table("price_stage", schemas.PRICE_HISTORY)
PRICES = Table(
    "prices", schemas.PRICE_HISTORY, WriteMode.APPEND, _partition_by_month("trade_date")
)
MERGED_PRICES = Table(
    "merged_prices",
    schemas.MERGED_PRICES,
    WriteMode.REPLACE_PARTITIONS,
    _partition_by_month("trade_date"),
)
LOAD_LOG_STAGE = Table("load_log_stage", schemas.LOAD_LOG)
LOAD_LOG = Table("load_log", schemas.LOAD_LOG, WriteMode.APPEND)

ATTRIBUTES_STAGE = Table("attributes_stage", schemas.ATTRIBUTES)
ATTRIBUTES = Table("attributes", schemas.ATTRIBUTES)
RATINGS_STAGE = Table("ratings_stage", schemas.RATINGS)
RATINGS = Table("ratings", schemas.RATINGS)
RATING_HISTORY = Table(
    "rating_history", schemas.RATINGS, WriteMode.APPEND, lambda: F.year("recom_date")
)
HOLDERS_STAGE = Table("holders_stage", schemas.HOLDERS)
HOLDERS = Table("holders", schemas.HOLDERS)

CLEAN_PRICES = Table("clean_prices", schemas.CLEAN_PRICES)
TREND_RUNS = Table(
    "trend_runs", schemas.TREND_RUNS, WriteMode.REPLACE_PARTITIONS, _partition_by_run
)

PRICE_SNAPSHOT = Table("price_snapshot", schemas.PRICE_HISTORY)
PRICE_INDICATORS = Table("price_indicators", schemas.PRICE_INDICATORS)
HISTORY_FITS = Table("history_fits", schemas.HISTORY_FITS)
PRICE_PANEL = Table("price_panel", schemas.PRICE_PANEL)
RATING_WINDOWS = Table("rating_windows", schemas.RATING_WINDOWS)
RATING_OUTCOMES = Table("rating_outcomes", schemas.RATING_OUTCOMES)
MONTHLY_CONSENSUS = Table("monthly_consensus", schemas.CONSENSUS)
MODEL_CHOICES = Table("model_choices", schemas.MODEL_CHOICES)
DASHBOARD = Table("dashboard", schemas.DASHBOARD)

FEED_TALLIES = Table(
    "feed_tallies",
    schemas.FEED_PARTIAL_AGGREGATES,
    WriteMode.APPEND,
    _partition_by_month("trade_date"),
)
RATING_TALLIES = Table(
    "rating_tallies",
    schemas.RATING_PARTIAL_AGGREGATES,
    WriteMode.APPEND,
    lambda: F.year("recom_month"),
)
CONSENSUS = Table(
    "consensus",
    schemas.CONSENSUS,
    WriteMode.REPLACE_PARTITIONS,
    _partition_by_month("recom_month"),
)
FEED_COMPLETENESS = Table(
    "feed_completeness",
    schemas.FEED_COMPLETENESS,
    WriteMode.REPLACE_PARTITIONS,
    _partition_by_month("trade_date"),
)

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)
