"""Deduplicate and upsert daily bars, and number each stock's rows chronologically."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketloom.operators.shaping import latest_per_key
from marketloom.operators.skew import SPLITS_PER_TASK, StockSplit, fits_broadcast
from marketloom.runtime.scratch import materialize
from marketloom.runtime.session import get_task_count

BAR_KEY = ("stock", "trade_date")
COPIES_PER_CHUNK = 10_000


def stock_date_window() -> WindowSpec:
    """Return a per-stock window ordered by date. Use only on daily bars, where one row per day bounds partition size."""
    return Window.partitionBy("stock").orderBy("trade_date")


def deduplicate_bars(prices: DataFrame, *columns: str) -> DataFrame:
    """Return one row per stock and trade date, with `columns` from the most recently loaded row."""
    versions = prices.select(*BAR_KEY, *dict.fromkeys([*columns, "refresh_date"]))
    return latest_per_key(versions, BAR_KEY, "refresh_date").select(*BAR_KEY, *columns)


def get_daily_bars_for_stocks(
    stocks: DataFrame,
    prices: DataFrame,
    *columns: str,
    per_stock: Callable[[DataFrame], DataFrame] = lambda bars: bars,
) -> DataFrame:
    """Return the daily bars for `stocks`, a materialized table that may contain duplicates.

    A small stock list is broadcast to filter rows before the shuffle. A large one is joined after deduplication.
    Either way, the task count scales with the row count, and the `per_stock` transform runs in the same tasks.
    """
    distinct_stocks = stocks.select("stock").distinct()
    if fits_broadcast(stocks.count()):
        by_stock = StockSplit.of(
            prices.join(F.broadcast(distinct_stocks), "stock", "left_semi")
        ).gathered()
        return by_stock.apply(lambda df: per_stock(deduplicate_bars(df, *columns)))
    by_stock = StockSplit.of(prices).gathered()
    return by_stock.apply(
        lambda df: per_stock(
            deduplicate_bars(df, *columns).join(distinct_stocks, "stock", "left_semi")
        )
    )


def daily_closes(prices: DataFrame) -> DataFrame:
    """Return deduplicated daily bars with only the close price."""
    return deduplicate_bars(prices, "close_price")


def upsert_bars(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming bars, which must be unique per stock and date. The later load wins; ties keep the existing row.

    `merge_action` records whether a row was 'inserted', 'updated' or 'kept'. The join reuses the shuffle that
    deduplicates the existing rows, so the history is shuffled only once.
    """
    values = F.struct(*(name for name in existing.columns if name not in BAR_KEY))
    old, new = F.col("old"), F.col("new")
    joined = (
        latest_per_key(existing, BAR_KEY, "refresh_date")
        .select(*BAR_KEY, values.alias("old"))
        .join(incoming.select(*BAR_KEY, values.alias("new")), list(BAR_KEY), "full")
    )
    keep_existing = new.isNull() | (old["refresh_date"] >= new["refresh_date"])
    action = (
        F.when(keep_existing, "kept")
        .when(old.isNull(), "inserted")
        .otherwise("updated")
    )
    merged = joined.select(
        *BAR_KEY,
        F.when(keep_existing, old).otherwise(new).alias("bar"),
        action.alias("merge_action"),
    )
    return merged.select("*", "bar.*").select(*existing.columns, "merge_action")


def number_rows(prices: StockSplit) -> StockSplit:
    """Add the per-stock row number as `date_order` and the dense rank of the trade date as `day_order`.

    Rows are ordered by trade date and then load time. Duplicate rows get consecutive numbers.
    """
    load_order_window = Window.partitionBy("stock").orderBy(
        "trade_date", "refresh_date"
    )
    numbered = prices.ordinary.withColumn(
        "date_order", F.row_number().over(load_order_window).cast("bigint")
    )
    numbered = numbered.withColumn(
        "day_order", F.dense_rank().over(stock_date_window()).cast("bigint")
    )
    if prices.hot is None:
        return StockSplit(numbered)
    return replace(prices, ordinary=numbered, hot=_number_skewed_rows(prices.hot))


def _number_skewed_rows(df: DataFrame) -> DataFrame:
    """Number the rows of skewed stocks that are too large for one task.

    Duplicates are collapsed into a count, then rows are range-partitioned into equal-sized slices, even if load
    times are tightly clustered. Each slice is numbered independently, offset by the cumulative size of earlier slices.
    """
    slice_key = [*BAR_KEY, "slice"]
    versions = materialize(
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .repartitionByRange(
            SPLITS_PER_TASK * get_task_count(df.sparkSession), *BAR_KEY, "refresh_date"
        )
        .withColumn("slice", F.spark_partition_id())
    )
    stock_window = Window.partitionBy("stock").orderBy("trade_date", "slice")
    slice_offsets = (
        versions.groupBy(*slice_key)
        .agg(F.sum("copies").alias("size"))
        .select(
            *slice_key,
            (F.sum("size").over(stock_window) - F.col("size")).alias("rows_before"),
            F.dense_rank().over(stock_date_window()).cast("bigint").alias("day_order"),
        )
    )
    slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy("refresh_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_order = F.col("last_order")
    first_order = F.col("first_order")
    chunks = (
        versions.join(slice_offsets, slice_key)
        .withColumn(
            "last_order", F.col("rows_before") + F.sum("copies").over(slice_window)
        )
        .withColumn(
            "first_order",
            F.explode(
                F.sequence(
                    last_order - F.col("copies") + 1,
                    last_order,
                    F.lit(COPIES_PER_CHUNK),
                )
            ),
        )
        .repartition(get_task_count(df.sparkSession), "stock", "first_order")
    )
    row_numbers = F.explode(
        F.sequence(first_order, F.least(first_order + COPIES_PER_CHUNK - 1, last_order))
    )
    return chunks.select(*df.columns, row_numbers.alias("date_order"), "day_order")


def get_head_and_tail_bars(bars: DataFrame, head: int = 1, tail: int = 1) -> DataFrame:
    """Return each stock's first `head` and last `tail` daily bars, numbered from both ends."""
    from_start = F.row_number().over(stock_date_window()).cast("bigint")
    num_bars = F.count("*").over(Window.partitionBy("stock"))
    numbered = bars.withColumns(
        {"from_start": from_start, "from_end": num_bars - from_start + 1}
    )
    return numbered.filter((F.col("from_start") <= head) | (F.col("from_end") <= tail))
