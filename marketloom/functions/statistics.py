"""Correlation and p-values for t-tests and F-tests, all evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`] to guard against rounding error. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def has_variation(value: Column) -> Column:
    """Check whether a group's values differ. Exact, unlike variance, which can be slightly nonzero for constants."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of a group's non-null pairs; null if either column is constant."""
    both_not_null = x.isNotNull() & y.isNotNull()
    pearson_r = F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    )
    return F.when(
        has_variation(F.when(both_not_null, x))
        & has_variation(F.when(both_not_null, y)),
        clamp(pearson_r, -1.0, 1.0),
    )


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularized incomplete beta function using Spark's bundled Commons Math."""
    method = F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta")
    return F.reflect(*method, clamp(x, 0.0, 1.0), a, b).cast("double")


def f_test_p_value(
    ss_model: Column, ss_residual: Column, df_model: Column, df_residual: Column
) -> Column:
    """Compute the upper-tail F-test p-value from the explained and residual sums of squares."""
    ss_total = ss_model + ss_residual
    a = df_model / 2.0
    b = df_residual / 2.0
    # When almost no variance is explained, ss_residual / ss_total rounds to 1, so use the complementary tail.
    p_value = F.when(
        ss_model * b < ss_residual * a, 1 - _incomplete_beta(ss_model / ss_total, a, b)
    ).otherwise(_incomplete_beta(ss_residual / ss_total, b, a))
    return F.when((ss_total > 0) & (df_model > 0) & (df_residual > 0), p_value)


def slope_p_value(r_squared: Column, points: Column) -> Column:
    """Compute the two-sided t-test p-value of a regression slope; null for fewer than three points."""
    return f_test_p_value(r_squared, 1 - r_squared, F.lit(1), points - 2)
