"""Transformations that change a table's schema or grain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from marketloom.functions.dates import instant

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def normalize_headers(rows: DataFrame, separator: str = "") -> DataFrame:
    """Remove percent signs from column names and replace inner whitespace with `separator`."""
    return rows.toDF(
        *(separator.join(name.replace("%", "").split()) for name in rows.columns)
    )


def add_batch_metadata(
    rows: DataFrame, run_time: datetime, stamp: str = "refresh_date", **tags
) -> DataFrame:
    """Add `tags` as literal columns and `run_time` as the load timestamp."""
    return rows.withColumns(
        {name: F.lit(value) for name, value in tags.items()}
        | {stamp: instant(run_time)}
    )


def drop_empty_columns(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop all-null columns, except those in `keep`. Runs one aggregation."""
    non_null_counts = rows.agg(*(F.count(rows[name]) for name in rows.columns)).first()
    return rows.select(
        [
            name
            for name, count in zip(rows.columns, non_null_counts)
            if count or name in keep
        ]
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        *(df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def unpivot_measures(
    rows: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot `measures` into `name_col` and `value_col`, one row per input row and measure. Nulls are kept."""
    return rows.unpivot(list(id_cols), list(measures), name_col, value_col)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: str, highest: bool
) -> DataFrame:
    """Keep the row with the highest or lowest `order` for each key.

    Fixed-width columns use a hash aggregate. Strings would force a slow sort aggregate, so they use `row_number`
    instead, which Spark also limits to one row per key in each task before the shuffle.
    """
    value_fields = [field for field in rows.schema if field.name not in keys]
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields):
        agg_fn = F.max_by if highest else F.min_by
        deduplicated = rows.groupBy(*keys).agg(
            *(agg_fn(field.name, order).alias(field.name) for field in value_fields)
        )
    else:
        window = Window.partitionBy(*keys).orderBy(
            F.desc(order) if highest else F.asc(order)
        )
        deduplicated = rows.withColumn(
            "version_no", F.row_number().over(window)
        ).filter(F.col("version_no") == 1)
    return deduplicated.select(rows.columns)


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest `order` for each key. Tied rows must be exact duplicates.

    Each task deduplicates its rows before the shuffle, so key skew is not a concern.
    """
    return _deduplicate_by_key(rows, keys, order, highest=True)


def earliest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest `order` for each key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(rows, keys, order, highest=False)
