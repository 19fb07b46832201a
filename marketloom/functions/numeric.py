"""Numeric parsing, rounding and growth rates. Missing values are null, never NaN, and no function raises."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "1d", "0x1p3" and "NaN", which are not valid numbers in a listing.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
SCORE_DECIMALS = 9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above all numbers, so it would pass threshold filters."""
    return F.when(F.abs(value) < math.inf, value)


def clean_numeric(text: Column, strip_chars: str = "") -> Column:
    """Parse a decimal number after removing the characters in `strip_chars`; null if invalid."""
    stripped = F.translate(text, strip_chars, "")
    return finite_or_null(
        F.when(stripped.rlike(_DECIMAL_PATTERN), stripped.try_cast("double"))
    )


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round half to even in binary floating point: 1.015 gives 1.01, whereas `bround` gives 1.02."""
    scale = 10.0**digits
    return F.rint(value * scale) / scale + 0.0  # Adding zero normalizes -0.0 to 0.0.


def round_score(score: Column) -> Column:
    """Round a fitted score to remove floating-point noise, so rankings don't depend on partitioning."""
    return F.round(score, SCORE_DECIMALS)


def growth_rate(start: Column, end: Column) -> Column:
    """Compute the relative change from `start` to `end`; null if `start` is zero."""
    return F.try_divide(end - start, start)


def holding_return(start: Column, end: Column) -> Column:
    """Compute the holding period return; null unless `start` is positive and `end` is non-negative."""
    return F.when((start > 0) & (end >= 0), growth_rate(start, end))


def weighted_coef(r_squared: Column, slope: Column) -> Column:
    """Compute the ranking score: the regression slope weighted by R-squared."""
    return r_squared * slope


def rise_flag(growth: Column) -> Column:
    """Return 1 if growth is positive, otherwise 0 (including for null)."""
    return F.when(growth > 0, 1).otherwise(0)


def fall_flag(growth: Column) -> Column:
    """Return 1 if growth is negative, otherwise 0 (including for null)."""
    return F.when(growth < 0, 1).otherwise(0)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))
