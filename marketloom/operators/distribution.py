"""Per-group distribution statistics: exact and approximate quartiles, histograms and box plots.

Spark's exact `percentile` collects a group's values in one task. This module finds quartiles by iterative
refinement instead: values are counted in ordered buckets, and only buckets that contain a target rank are
subdivided. The number of buckets per task is bounded regardless of group size.

Rows with a null key are dropped, and NaN and infinite values are treated as missing. The exact functions scan
their input two to four times, so pass them a materialized table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from marketloom.functions.numeric import finite_or_null
from marketloom.operators.skew import materialize_lookup, broadcast_if_small
from marketloom.runtime.scratch import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
BUCKETS_PER_DOUBLING = 32
MAX_SUB_BUCKETS = 1 << 18
SKETCH_GROUPS = 256
# Lower bound on the base-2 exponent of any positive double.
_LOWEST_EXPONENT = -1075


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in `value`. Bucket width grows with magnitude."""
    bucket_id = F.ceil((F.log2(F.abs(value)) - _LOWEST_EXPONENT) * BUCKETS_PER_DOUBLING)
    return F.when(value > 0, bucket_id).when(value < 0, -bucket_id).when(value == 0, 0)


def _quantile_position(quantile: float) -> Column:
    return (F.col("total") - 1) * quantile


def _contains_rank(rank: Column) -> Column:
    return (F.col("before") <= rank) & (rank < F.col("before") + F.col("size"))


def _filter_quartile_ranges(ranges: DataFrame) -> DataFrame:
    """Keep ranges containing a rank adjacent to a quartile. Each has `size` sorted values from offset `before`."""
    ranks = (
        round_fn(_quantile_position(quantile))
        for quantile in QUARTILES.values()
        for round_fn in (F.floor, F.ceil)
    )
    return ranges.filter(reduce(or_, map(_contains_rank, ranks)))


def _range_aggs() -> list[Column]:
    return [
        F.count("value").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _split_ranges(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str], max_sub_buckets: int
) -> DataFrame:
    """Split each range by distinct value, or into equal-width sub-buckets if its size exceeds `max_sub_buckets`."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    sub_bucket = F.when(F.col("size") <= max_sub_buckets, value).otherwise(
        F.floor(F.try_divide(value - low, high - low) * max_sub_buckets)
    )
    sub_buckets = (
        values.join(ranges, [*keys, "cell"])
        .filter(value.between(low, high))
        .groupBy(*keys, "cell", "total", "before", sub_bucket.alias("piece"))
        .agg(*_range_aggs())
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*keys, "before").orderBy("low")
    )
    return _filter_quartile_ranges(
        sub_buckets.withColumn(
            "before", F.col("before") + cumulative_count - F.col("size")
        ).drop("piece")
    )


def _compute_exact_quartiles(
    values: DataFrame, buckets: DataFrame, keys: Sequence[str], max_sub_buckets: int
) -> DataFrame:
    ranges = _filter_quartile_ranges(buckets).select(
        *keys, "cell", "total", "before", "size", "low", "high"
    )
    while True:
        unresolved_size = F.when(F.col("low") < F.col("high"), F.col("size"))
        num_ranges, max_unresolved_size = ranges.agg(
            F.count("*"), F.max(unresolved_size)
        ).first()
        if max_unresolved_size is None:
            break
        ranges = _split_ranges(
            values, broadcast_if_small(ranges, num_ranges), keys, max_sub_buckets
        )
        if max_unresolved_size <= max_sub_buckets:
            break
        ranges = materialize(ranges)

    def interpolate_quantile(quantile: float) -> Column:
        position = _quantile_position(quantile)
        lower, upper = (
            F.max(F.when(_contains_rank(round_fn(position)), F.col("low")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + F.max(position - F.floor(position)) * (upper - lower)

    return ranges.groupBy(*keys).agg(
        *(
            interpolate_quantile(quantile).alias(name)
            for name, quantile in QUARTILES.items()
        )
    )


def _select_numeric_values(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    return df.dropna(subset=list(keys)).select(
        *keys, finite_or_null(F.col(column).cast("double")).alias("value")
    )


def describe(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    max_sub_buckets: int = MAX_SUB_BUCKETS,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact interpolated quartiles per key."""
    values = _select_numeric_values(df, keys, column).withColumn(
        "cell", _log_bucket(F.col("value"))
    )
    group_window = Window.partitionBy(*keys)
    size = F.col("size")
    buckets = materialize(
        values.groupBy(*keys, "cell")
        .agg(
            *_range_aggs(),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
        )
        .withColumns(
            {
                "before": F.sum(size).over(group_window.orderBy("cell")) - size,
                "total": F.sum(size).over(group_window),
                "group_mean": F.try_divide(
                    F.sum(size * F.col("mean")).over(group_window),
                    F.sum(size).over(group_window),
                ),
            }
        )
    )
    sum_of_squares = F.sum(
        size * (F.col("variance") + (F.col("mean") - F.col("group_mean")) ** 2)
    )
    moments = buckets.groupBy(*keys).agg(
        F.sum(size).alias("num_values"),
        F.max("group_mean").alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(size) - 1)).alias("std_value"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
    return moments.join(
        _compute_exact_quartiles(values, buckets, keys, max_sub_buckets),
        list(keys),
        "left",
    ).select(
        *keys,
        "num_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approx_quartiles(
    df: DataFrame, keys: Sequence[str], column: str, rank_error: float
) -> DataFrame:
    """Compute the count, min, max and quartiles (within `rank_error` of their true rank) per key in one pass.

    To avoid merging every sketch in a single task, sketches are merged in `SKETCH_GROUPS` groups that each emit
    evenly spaced quantiles. The sketches use a quarter of the error budget, and the spacing uses half.
    """
    num_quantiles = math.ceil(1 / rank_error)
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    values = _select_numeric_values(df, keys, column).withColumn(
        "sketch_group", F.spark_partition_id() % SKETCH_GROUPS
    )
    summaries = values.groupBy(*keys, "sketch_group").agg(
        F.count("value").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.percentile_approx("value", probabilities, 4 * num_quantiles).alias("points"),
    )
    points = summaries.select(
        *keys, "size", "low", "high", F.explode_outer("points").alias("point")
    )
    estimates = F.percentile("point", list(QUARTILES.values()), F.col("size"))
    return points.groupBy(*keys).agg(
        F.call_function("div", F.sum("size"), F.lit(num_quantiles)).alias("num_values"),
        F.min("low").alias("min_value"),
        *(estimates[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max("high").alias("max_value"),
    )


def boxplot_stats(
    df: DataFrame, keys: Sequence[str], column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers (furthest values within `iqr_multiplier` IQRs of the box) and outlier counts per key."""
    quartiles = materialize_lookup(describe(df, keys, column).select(*keys, *QUARTILES))
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = value.between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    stats = (
        _select_numeric_values(df, keys, column)
        .dropna()
        .join(quartiles, list(keys))
        .groupBy(*keys, *QUARTILES)
        .agg(
            F.count("*").alias("num_values"),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("num_outliers"),
        )
    )
    return stats.select(
        *keys, "num_values", "whisker_low", *QUARTILES, "whisker_high", "num_outliers"
    )


def density_by_group(
    df: DataFrame, keys: Sequence[str], column: str, width: float
) -> DataFrame:
    """Compute the density of each non-empty bin of the given `width`, per key. Bin 0 starts at zero."""
    bin_no = F.floor(F.col("value") / width).alias("bin_no")
    bins = (
        _select_numeric_values(df, keys, column)
        .dropna()
        .groupBy(*keys, bin_no)
        .agg(F.count("*").alias("num_records"))
    )
    group_size = F.sum("num_records").over(Window.partitionBy(*keys))
    return bins.select(
        *keys,
        "bin_no",
        (F.col("bin_no") * width).alias("bin_start"),
        "num_records",
        (F.col("num_records") / (width * group_size)).alias("density"),
    )


def histogram(
    df: DataFrame, keys: Sequence[str], column: str, bins: int = 30
) -> DataFrame:
    """Count values in `bins` equal-width bins between each key's min and max, including empty bins."""
    value_counts = materialize(
        _select_numeric_values(df, keys, column)
        .dropna()
        .groupBy(*keys, "value")
        .count()
    )
    low = F.col("low")
    span = F.col("span")
    bin_no = F.col("bin_no")
    ranges = materialize_lookup(
        value_counts.groupBy(*keys).agg(
            F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
        )
    )
    scaled_offset = bins * (F.col("value") - low)
    if isinstance(df.schema[column].dataType, IntegralType):
        bin_index = F.call_function(
            "div", scaled_offset.cast("bigint"), span.cast("bigint")
        )
    else:
        bin_index = F.floor(scaled_offset / span)
    assigned_bin = (
        F.when(span > 0, F.least(bin_index + 1, F.lit(bins))).otherwise(1).cast("int")
    )
    binned_counts = value_counts.join(ranges, list(keys)).select(
        *keys, low, span, assigned_bin.alias("bin_no"), "count"
    )
    all_bins = F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin_no")
    zero_counts = ranges.select("*", all_bins, F.lit(0).alias("count"))
    totals = (
        binned_counts.unionByName(zero_counts)
        .groupBy(*keys, low, span, bin_no)
        .agg(F.sum("count").alias("num_records"))
    )
    return totals.select(
        *keys,
        bin_no,
        (low + (bin_no - 1) * span / bins).alias("bin_start"),
        (low + bin_no * span / bins).alias("bin_end"),
        "num_records",
    )


def unpivot_for_describe(
    df: DataFrame, columns: Sequence[str], variable_column: str = "column_name"
) -> DataFrame:
    """Unpivot columns into `variable_column` and `value` to describe them together. Dates become epoch days.

    Each column is padded with one null value so that it is reported even if the table is empty.
    """
    dtypes = dict(df.dtypes)
    numeric_columns = [
        (F.unix_date(c) if dtypes[c] == "date" else F.col(c)).cast("double").alias(c)
        for c in columns
    ]
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    padded = df.select(*numeric_columns).unionByName(null_row, allowMissingColumns=True)
    return padded.unpivot([], list(columns), variable_column, "value")
