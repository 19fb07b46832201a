"""Significance tests for differences in group means: one-way ANOVA and Tukey's HSD.

Both need only each group's size, mean and variance. Groups are limited to the given `levels`, so a test's
summary statistics fit in one small array regardless of row count. `by` runs one test per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.statistics import f_test_p_value, has_variation
from marketloom.functions.studentized_range import range_critical_value, range_tail


def _sum_over_groups(term: Callable[[Column], Column]) -> Column:
    return F.aggregate("groups", F.lit(0.0), lambda acc, group: acc + term(group))


def _aggregate_group_stats(
    df: DataFrame,
    value_col: str,
    group_col: str,
    levels: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Return one row per test with sorted group statistics and the within-group sum of squares."""
    sum_sq = F.when(
        has_variation(F.col(value_col)), F.var_pop(value_col) * F.count("*")
    ).otherwise(0.0)
    group_stats = (
        df.filter(F.col(group_col).isin(*levels))
        .dropna(subset=[value_col, *by])
        .groupBy(*by, F.col(group_col).alias("level"))
        .agg(
            F.count("*").alias("n"),
            F.avg(value_col).alias("mean"),
            sum_sq.alias("squares"),
        )
    )
    summaries = group_stats.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("level", "n", "mean"))).alias("groups"),
        F.count("*").cast("int").alias("num_groups"),
        F.sum("n").alias("num_values"),
        (F.sum("n") - F.count("*")).alias("df_within"),
        F.sum("squares").alias("ss_within"),
    )
    pooled_variance = F.when(
        F.col("ss_within") > 0, F.try_divide("ss_within", "df_within")
    )
    return summaries.filter(F.col("num_groups") > 0).withColumn(
        "pooled_variance", pooled_variance
    )


def anova(
    df: DataFrame,
    value_col: str,
    group_col: str,
    levels: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a one-way ANOVA F-test. F and p are null if there is only one group or no within-group variance."""
    grand_mean = _sum_over_groups(lambda g: g["n"] * g["mean"]) / F.col("num_values")
    summaries = _aggregate_group_stats(
        df, value_col, group_col, levels, by
    ).withColumns(
        {
            "df_between": (F.col("num_groups") - 1).cast("bigint"),
            "ss_between": _sum_over_groups(
                lambda g: g["n"] * (g["mean"] - grand_mean) ** 2
            ),
        }
    )
    ss_between = F.col("ss_between")
    ss_within = F.col("ss_within")
    return summaries.select(
        *by,
        "num_groups",
        "num_values",
        "df_between",
        "df_within",
        ss_between,
        ss_within,
        (F.try_divide(ss_between, "df_between") / F.col("pooled_variance")).alias(
            "f_value"
        ),
        F.when(
            ss_within > 0,
            f_test_p_value(
                ss_between, ss_within, F.col("df_between"), F.col("df_within")
            ),
        ).alias("p_value"),
    )


def tukey_hsd(
    df: DataFrame,
    value_col: str,
    group_col: str,
    levels: Sequence[str],
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Return the mean difference, adjusted p-value and confidence interval for each pair of observed groups.

    Unequal group sizes are handled as in Kramer (1956).
    """
    index_pairs = combinations(range(len(levels)), 2)
    contrasts = F.array(
        *(
            F.struct(F.get("groups", i).alias("a"), F.get("groups", j).alias("b"))
            for i, j in index_pairs
        )
    )
    pairs = (
        _aggregate_group_stats(df, value_col, group_col, levels, by)
        .select("*", F.inline(contrasts))
        .dropna(subset="b")
    )
    mean_diff = F.col("b.mean") - F.col("a.mean")
    std_error = F.sqrt(
        F.col("pooled_variance") / 2 * (1 / F.col("a.n") + 1 / F.col("b.n"))
    )
    shape_params = F.col("num_groups"), F.col("df_within")
    q_value = F.abs(mean_diff) / std_error
    margin = std_error * range_critical_value(F.lit(alpha), *shape_params)
    return pairs.select(
        *by,
        F.col("a.level").alias("group_1"),
        F.col("b.level").alias("group_2"),
        F.col("a.n").alias("n_1"),
        F.col("b.n").alias("n_2"),
        mean_diff.alias("mean_diff"),
        q_value.alias("q_value"),
        range_tail(q_value, *shape_params).alias("p_adj"),
        (mean_diff - margin).alias("ci_lower"),
        (mean_diff + margin).alias("ci_upper"),
    ).withColumn("rejected", F.col("p_adj") < alpha)
