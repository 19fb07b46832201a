"""Data skew handling and size limits for broadcast joins.

Aggregations need no skew handling because they reduce rows before the shuffle. Neither do daily bars, which
are limited to one row per stock and day. Joins and windows over raw rows do: a frequently polled or widely
rated stock can account for a third of a table.

Operations that hold about one entry per row in memory also need more partitions as the table grows. Adaptive
query execution only coalesces their partitions, based on compressed size, so they are sized by row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.runtime.scratch import materialize
from marketloom.runtime.session import get_task_count

# Forty years of daily bars. A stock with fewer rows fits easily in one task.
MIN_HOT_ROWS = 10_000
# Several splits per task smooth out the imbalance from hash partitioning.
SPLITS_PER_TASK = 4
MAX_BROADCAST_ROWS = 200_000
# Grouping and sorting this many price rows takes a few hundred megabytes.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class HotStocks:
    """Each hot `stock` with its salt bucket count (`pieces`). `bound` is an upper bound on the number of stocks."""

    rows: DataFrame
    bound: int

    def small(self, lookup: DataFrame) -> DataFrame:
        """Broadcast a table with at most one row per hot stock, if `bound` is within the broadcast limit."""
        return broadcast_if_small(lookup, self.bound)

    def filter(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.small(self.rows.select("stock")), "stock", how).select(
            rows.columns
        )

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.small(self.rows), "stock", "left").fillna(
            1, subset="pieces"
        )


def _get_total_and_hot_stocks(
    counts: DataFrame, hot_rows: int | None
) -> tuple[int, HotStocks | None]:
    total, max_count = counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    max_splits = SPLITS_PER_TASK * get_task_count(counts.sparkSession)
    hot_rows = hot_rows or max(MIN_HOT_ROWS, math.ceil(total / max_splits))
    if max_count <= hot_rows:
        return total, None
    num_splits = (
        F.least(F.ceil(F.col("count") / hot_rows), F.lit(max_splits))
        .cast("int")
        .alias("pieces")
    )
    return total, HotStocks(
        counts.filter(F.col("count") > hot_rows).select("stock", num_splits),
        total // hot_rows,
    )


def _count_rows_per_stock(rows: DataFrame) -> DataFrame:
    return materialize(rows.groupBy("stock").count())


def find_hot_stocks(counts: DataFrame, hot_rows: int | None = None) -> HotStocks | None:
    """Find stocks with more than `hot_rows` rows, given a materialized `count` per stock.

    The threshold defaults to a quarter of the average rows per task, with a minimum of `MIN_HOT_ROWS`.
    """
    return _get_total_and_hot_stocks(counts, hot_rows)[1]


def hot_stocks(rows: DataFrame, hot_rows: int | None = None) -> HotStocks | None:
    """Count rows per stock and apply `find_hot_stocks`. Reads only the `stock` column."""
    return find_hot_stocks(_count_rows_per_stock(rows), hot_rows)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot: HotStocks | None,
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the `hot` stocks to spread their rows across tasks.

    The salt is a hash of the row, so it is deterministic across task retries. A sort-merge join is forced because
    both sides grow with the market and compress so well that Spark would broadcast them too readily.
    `partitions` sets the partition count, for joins that cost more than their input size suggests.
    """

    def sort_merge_join(
        left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        if partitions:
            left = left.repartition(partitions, *keys)
            right = right.repartition(partitions, *keys)
        return left.join(right.hint("merge"), keys, how)

    if hot is None:
        return sort_merge_join(rows, lookup, list(on))
    salted = hot.with_pieces(rows).select(
        *rows.columns, F.pmod(F.hash(*rows.columns), "pieces").alias("salt")
    )
    salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("salt")
    replicated_lookup = hot.with_pieces(lookup).select(*lookup.columns, salts)
    return sort_merge_join(salted, replicated_lookup, [*on, "salt"]).drop("salt")


@dataclass(frozen=True)
class StockSplit:
    """A DataFrame split into rows of non-skewed (`ordinary`) stocks and rows of `hot` stocks, if any."""

    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_stocks: HotStocks | None = None
    row_count: int = 0

    @classmethod
    def of(cls, rows: DataFrame, hot_rows: int | None = None) -> StockSplit:
        total, hot = _get_total_and_hot_stocks(_count_rows_per_stock(rows), hot_rows)
        return replace(cls.at(rows, hot), row_count=total)

    @classmethod
    def at(cls, rows: DataFrame, hot: HotStocks | None) -> StockSplit:
        return (
            cls(hot.filter(rows, "left_anti"), hot.filter(rows, "left_semi"), hot)
            if hot
            else cls(rows)
        )

    def join(self, per_stock: DataFrame, how: str = "inner") -> StockSplit:
        """Join a table with one row per stock, broadcasting the hot stocks' matches to avoid shuffling hot rows."""
        ordinary = self.ordinary.join(per_stock, "stock", how)
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        hot_lookup = self.hot_stocks.small(
            self.hot_stocks.filter(per_stock, "left_semi")
        )
        return replace(
            self, ordinary=ordinary, hot=self.hot.join(hot_lookup, "stock", how)
        )

    def tasks(self, rows_per_task: int | None = None) -> int:
        """Return the task count for the rows counted by `of`, as a multiple of the core count to avoid idle cores."""
        num_cores = self.ordinary.sparkSession.sparkContext.defaultParallelism
        return num_cores * max(
            1,
            math.ceil(self.row_count / (num_cores * (rows_per_task or ROWS_PER_TASK))),
        )

    def gathered(self, keys: Sequence[str] = ("stock",)) -> StockSplit:
        """Repartition non-skewed rows into `tasks()` partitions so later operations on `keys` share one shuffle."""
        return replace(self, ordinary=self.ordinary.repartition(self.tasks(), *keys))

    def apply(self, per_stock: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a transformation that handles each stock independently to both parts, and union the results."""
        result = per_stock(self.ordinary)
        return result if self.hot is None else result.unionByName(per_stock(self.hot))

    def rows(self) -> DataFrame:
        return self.apply(lambda df: df)


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with `row_count` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the limit. Larger tables are left to a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(row_count) else rows


def materialize_lookup(group_stats: DataFrame) -> DataFrame:
    """Materialize per-group aggregates and broadcast them if small, for joining back to a few very large groups."""
    materialized = materialize(group_stats)
    return broadcast_if_small(materialized, materialized.count())
