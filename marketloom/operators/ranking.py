"""Ranking, top-k and pagination. Every sort order should end with a unique column to break ties."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.numeric import round_score
from marketloom.runtime.literals import literal_table
from marketloom.runtime.scratch import materialize
from marketloom.schemas import BIGINT, INT, build_schema

PAGE_SIZE = 10
# Maximum number of top rows to rank in a single task.
MAX_TOP_ROWS = 100


def score_desc_order(score_col: str, tie_breaker: str = "stock") -> list[Column]:
    """Return the sort order for ranking by a fitted score: descending, nulls last."""
    return [round_score(F.col(score_col)).desc_nulls_last(), F.col(tie_breaker).asc()]


def sort_rows(
    df: DataFrame, keys: Sequence[str], ascending: Sequence[bool]
) -> DataFrame:
    """Sort by several keys, with nulls last in either direction."""
    sort_fns = (
        F.asc_nulls_last if is_ascending else F.desc_nulls_last
        for is_ascending in ascending
    )
    return df.orderBy(
        *(sort_fn(key) for key, sort_fn in zip(keys, sort_fns, strict=True))
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows, numbered by `rank_no`. Each task emits only its local top `k`."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "*"
    )


def rank_rows(
    df: DataFrame, order: Sequence[Column], rank_type: str = "bigint"
) -> DataFrame:
    """Add a global 1-based `rank_no` without moving all rows to a single partition.

    Rows are globally sorted and materialized with their position within each partition. Only per-partition
    statistics are collected, to offset each partition by the number of preceding rows.
    """
    indexed = materialize(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("sort_range"),
            F.monotonically_increasing_id().alias("position"),
        )
    )
    partition_stats = sorted(
        indexed.groupBy("sort_range").agg(F.min("position"), F.count("*")).collect()
    )
    first_ranks = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = literal_table(
        df.sparkSession,
        [
            (partition_id, first_rank - start)
            for (partition_id, start, _), first_rank in zip(
                partition_stats, first_ranks
            )
        ],
        build_schema(sort_range=INT, shift=BIGINT),
    )
    rank = (F.col("position") + F.col("shift")).cast(rank_type)
    return indexed.join(F.broadcast(offsets), "sort_range").select(
        rank.alias("rank_no"), *df.columns
    )


def page_number(rank: Column, page_size: int = PAGE_SIZE) -> Column:
    """Return the 1-based page number for a rank."""
    return F.floor((rank - 1) / page_size) + 1


def page(
    df: DataFrame, order: Sequence[Column], number: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return page `number` (1-based) of the sorted rows. Early pages use top-k to avoid ranking every row."""
    ranked = (
        top_k(df, order, number * page_size)
        if number * page_size <= MAX_TOP_ROWS
        else rank_rows(df, order)
    )
    rank = F.col("rank_no").cast("bigint")
    return ranked.withColumn("rank_no", rank).filter(
        page_number(rank, page_size) == number
    )
