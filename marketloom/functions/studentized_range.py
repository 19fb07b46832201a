"""The studentized range distribution for Tukey's test. Spark has no built-in implementation."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

_GRID_STEP = 1 / 512
_GRID_LIMIT = 8
_SCALE_NODES = 801


def _normal_range_tail(groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Return grid points and upper-tail probabilities for the range of `groups` standard normal samples."""
    z = np.arange(-_GRID_LIMIT, 3 * _GRID_LIMIT, _GRID_STEP)
    cdf = np.array([math.erfc(-value / math.sqrt(2)) / 2 for value in z])
    offsets = np.arange(len(z) // 2)
    min_indices = offsets[::64]
    prob_within_range = (cdf[min_indices + offsets[:, None]] - cdf[min_indices]) ** (
        groups - 1
    )
    density = np.exp(-z[min_indices] ** 2 / 2)
    return offsets * _GRID_STEP, np.clip(
        1 - groups * prob_within_range @ density / density.sum(), 0, 1
    )


def _scale_quadrature(df: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature nodes and weights for a standard deviation estimated with `df` degrees of freedom."""
    spread = 6 / math.sqrt(df)
    log_scale = np.linspace(-spread - 18 / df, spread, _SCALE_NODES)
    weights = np.exp(df * (log_scale - np.expm1(2 * log_scale) / 2))
    return np.exp(log_scale), weights / weights.sum()


def _tail_probability(q: float, normal_range: tuple, nodes: tuple) -> float:
    scales, weights = nodes
    return min(1.0, float(np.interp(q * scales, *normal_range, right=0.0) @ weights))


def _critical_value(alpha: float, normal_range: tuple, nodes: tuple) -> float:
    low, high = 1e-6, 1e9
    for _ in range(40):
        mid = math.sqrt(low * high)
        low, high = (
            (mid, high)
            if _tail_probability(mid, normal_range, nodes) > alpha
            else (low, mid)
        )
    return high


def _evaluate_as_udf(func, value: Column, groups: Column, df: Column) -> Column:
    """Apply `func` in a pandas UDF, once per distinct input row in each batch. Null inputs return null."""

    @F.pandas_udf("double")
    def studentized_range(
        values: pd.Series, group_counts: pd.Series, dofs: pd.Series
    ) -> pd.Series:
        is_valid = values.notna() & (group_counts > 1) & (dofs > 0)
        rows = list(zip(values[is_valid], group_counts[is_valid], dofs[is_valid]))
        range_tails = {
            count: _normal_range_tail(count) for count in set(group_counts[is_valid])
        }
        results = {
            row: func(row[0], range_tails[row[1]], _scale_quadrature(row[2]))
            for row in set(rows)
        }
        result_series = pd.Series(
            [results[row] for row in rows], index=values.index[is_valid], dtype=float
        )
        return result_series.reindex(values.index)

    return studentized_range(value, groups, df)


def range_tail(q: Column, groups: Column, df: Column) -> Column:
    """Return the probability that the studentized range of `groups` means exceeds `q`, accurate to about 1e-6."""
    return _evaluate_as_udf(_tail_probability, q, groups, df)


def range_critical_value(alpha: Column, groups: Column, df: Column) -> Column:
    """Return the critical value of the studentized range at significance level `alpha`."""
    return _evaluate_as_udf(_critical_value, alpha, groups, df)
