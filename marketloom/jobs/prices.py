"""Load landed bars into the price history.

The history is append-only and appends are atomic. Each load determines what is new from the history itself, so
loads are idempotent: a rerun neither drops nor duplicates bars.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.market import EXCHANGES, market_date
from marketloom.operators.bars import BAR_KEY, upsert_bars
from marketloom.operators.filters import filter_dates, filter_on_dates
from marketloom.operators.profiling import count_distinct_by_group
from marketloom.operators.shaping import latest_per_key, add_batch_metadata, union_all
from marketloom.runtime.scratch import materialized
from marketloom.sources import tables
from marketloom.sources.feed import ingest_prices
from marketloom.sources.store import Store

log = logging.getLogger(__name__)

IMPORT_LABEL = "import"
# Up to this many months, writing one file per month per task is cheaper than repartitioning by month.
FEW_MONTHS = 12


class LoadStatus(StrEnum):
    UP_TO_DATE = "up_to_date"
    NOT_WEEKDAY = "not_weekday"
    NO_DATA = "no_data"
    LOADED = "loaded"


@dataclass(frozen=True)
class LoadReport:
    status: LoadStatus
    mark: date | None
    rows_appended: int = 0


def initialize_history(store: Store, prices: DataFrame) -> None:
    """Import existing prices into the history, unless already imported. The input need not be sorted."""
    if IMPORT_LABEL in store.labels(tables.PRICES):
        log.info("The history has been imported before")
    else:
        store.write(tables.PRICES, prices, IMPORT_LABEL)
        log.info("Imported the history into %s", store.root)


def read_history(
    store: Store, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read stored prices from `start` to `end`, pruning month partitions before file listing."""
    first_month = tables.month_partition(start or date.min)
    last_month = tables.month_partition(end or date.max)
    months = [
        month
        for month in store.partitions(tables.PRICES)
        if first_month <= month <= last_month
    ]
    return filter_dates(store.read(tables.PRICES, months), start, end)


def read_appended_rows(store: Store) -> DataFrame:
    """Read the rows appended since the initial history import."""
    return store.read(tables.PRICES, except_label=IMPORT_LABEL)


def get_high_water_mark(store: Store) -> date | None:
    """Return the latest stored trade date, or None if the history is empty. Scans only the latest partition."""
    latest_partition = store.partitions(tables.PRICES)[-1:]
    return (
        store.read(tables.PRICES, latest_partition).agg(F.max("trade_date")).first()[0]
    )


def get_skip_reason(
    run_time: datetime, high_water_mark: date | None
) -> LoadStatus | None:
    """Return the reason to skip the load at `run_time`, or None if new bars may be available."""
    today = market_date(run_time)
    if high_water_mark and today <= high_water_mark:
        return LoadStatus.UP_TO_DATE
    return LoadStatus.NOT_WEEKDAY if today.weekday() > 4 else None


def incremental_load(
    store: Store, feed: DataFrame, tickers: DataFrame, run_time: datetime
) -> LoadReport:
    """Stage the landed bars that are newer than the high-water mark, and append them to the history.

    Late-arriving bars dated on or before the high-water mark are skipped; `append_new_bars` loads those.
    """
    high_water_mark = get_high_water_mark(store)
    status = get_skip_reason(run_time, high_water_mark)
    staged_count = 0
    if status is None:
        with materialized(
            store.spark,
            ingest_prices(
                feed,
                tickers,
                start=high_water_mark and high_water_mark + timedelta(days=1),
            ),
        ) as bars:
            if staged_count := bars.count():
                staged_bars = store.save(
                    tables.PRICE_STAGE, add_batch_metadata(bars, run_time)
                )
                store.write(
                    tables.PRICES, staged_bars, clustered=high_water_mark is not None
                )
        status = LoadStatus.LOADED if staged_count else LoadStatus.NO_DATA
    log.info("Price load after %s: %s, %d rows", high_water_mark, status, staged_count)
    return LoadReport(status, high_water_mark, staged_count)


def collect_trade_dates(bars: DataFrame) -> list[date]:
    return [
        trade_date for (trade_date,) in bars.select("trade_date").distinct().collect()
    ]


def find_new_bars(store: Store, bars: DataFrame, dates: Collection[date]) -> DataFrame:
    """Anti-join `bars` with the history on stock and date. Reads only `dates`, which must cover all of `bars`."""
    existing_bars = filter_on_dates(
        store.read(tables.PRICES, set(map(tables.month_partition, dates))), dates
    )
    return bars.join(
        existing_bars.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_anti"
    )


def append_new_bars(store: Store, bars: DataFrame) -> None:
    """Append the bars that are missing from the history, regardless of the high-water mark."""
    with materialized(store.spark, bars) as incoming_bars:
        dates = collect_trade_dates(incoming_bars)
        months = set(map(tables.month_partition, dates))
        store.write(
            tables.PRICES,
            find_new_bars(store, incoming_bars, dates),
            clustered=len(months) <= FEW_MONTHS,
        )


def backfill(
    store: Store,
    feed: DataFrame,
    tickers: DataFrame,
    run_time: datetime,
    exchanges: Sequence[str] = EXCHANGES,
    start: date | None = None,
) -> dict[str, int]:
    """Backfill landed bars for `exchanges` from `start` onward, and return the stock count per exchange."""
    append_new_bars(
        store,
        add_batch_metadata(ingest_prices(feed, tickers, exchanges, start), run_time),
    )
    exchange_prices = read_history(store).filter(F.col("se").isin(*exchanges))
    stock_counts = dict(
        count_distinct_by_group(
            exchange_prices, ["se"], "stock", "num_stocks"
        ).collect()
    )
    log.info("Stocks in the history after the backfill: %s", stock_counts)
    return stock_counts


def _find_pending_upserts(prices: DataFrame, merged_prices: DataFrame) -> DataFrame:
    """Return the (stock, date) keys that are missing or stale in the merged table."""
    versions = union_all(
        prices.select(*BAR_KEY, F.col("refresh_date").alias("stored")),
        merged_prices.select(*BAR_KEY, F.col("refresh_date").alias("merged")),
    )
    latest_versions = versions.groupBy(*BAR_KEY).agg(
        F.max("stored").alias("stored"), F.max("merged").alias("merged")
    )
    return latest_versions.filter(
        F.col("merged").isNull() | (F.col("stored") > F.col("merged"))
    )


def merge_feed(
    store: Store, prices: DataFrame, feed: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Upsert `prices` and the landed bars into the merged history by stock and date, and return the full table.

    After the first merge, only month partitions with new data from either source are rewritten.
    """
    table = tables.MERGED_PRICES
    bars = ingest_prices(feed, tickers)
    if not store.is_written(table):
        return store.save(table, upsert_bars(prices, bars))
    with materialized(store.spark, bars) as incoming_bars:
        stale_partitions = table.partitions_of(
            _find_pending_upserts(prices, store.read(table))
        )
        affected_partitions = stale_partitions | table.partitions_of(incoming_bars)
        latest_prices = latest_per_key(
            prices.filter(table.partition().isin(*stale_partitions)),
            BAR_KEY,
            "refresh_date",
        )
        existing_bars = upsert_bars(
            store.read(table, affected_partitions).select(incoming_bars.columns),
            latest_prices,
        ).select(incoming_bars.columns)
        store.write(table, upsert_bars(existing_bars, incoming_bars))
    unchanged_bars = store.read(
        table, set(store.partitions(table)) - affected_partitions
    )
    return store.read(table, affected_partitions).unionByName(
        unchanged_bars.withColumn("merge_action", F.lit("kept"))
    )
