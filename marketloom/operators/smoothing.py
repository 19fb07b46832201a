"""LOESS smoothing (Cleveland 1979) of many time series in parallel."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.runtime.session import register_pickle_by_value, get_task_count
from marketloom.schemas import DOUBLE, build_schema

register_pickle_by_value(__name__)

# Points are smoothed in batches of about this many weights so the working set fits in the CPU cache.
_WEIGHTS_PER_BATCH = 1 << 14


def _fit_loess(x: np.ndarray, y: np.ndarray, window_size: int) -> np.ndarray:
    """Fit a tricube-weighted local linear regression at each point. `x` must be strictly increasing."""
    if window_size < 3:
        return y
    # The nearest neighbors form a contiguous window, which advances once a point passes its midpoint.
    starts = np.searchsorted((x[:-window_size] + x[window_size:]) / 2, x)
    x_windows = sliding_window_view(x, window_size)
    y_windows = sliding_window_view(y, window_size)
    fitted = np.empty_like(y)
    batch_size = max(1, _WEIGHTS_PER_BATCH // window_size)
    for batch_start in range(0, len(x), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        dx = x_windows[starts[batch]] - x[batch, None]
        dy = y_windows[starts[batch]] - y[batch, None]
        distance = np.abs(dx) / np.maximum(-dx[:, :1], dx[:, -1:])
        tricube_base = 1 - distance * distance * distance
        weight = tricube_base * tricube_base * tricube_base
        moment = weight * dx
        s0 = weight.sum(axis=1)
        s1 = moment.sum(axis=1)
        s2 = np.vecdot(moment, dx)
        determinant = s0 * s2 - s1 * s1
        numerator = s2 * np.vecdot(weight, dy) - s1 * np.vecdot(moment, dy)
        fitted[batch] = y[batch] + np.divide(
            numerator, determinant, out=np.zeros_like(s0), where=determinant > 0
        )
    return fitted


def smooth_series(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    output_col: str,
    span: float | Column = 0.2,
) -> DataFrame:
    """Add the LOESS-smoothed `value_col` as `output_col`, dropping rows with a null date or value.

    `span` is the fraction of a series used for each local fit, and may be a column that is constant within each
    series. Each series must have one row per date and is smoothed in a single task.
    """

    def smooth_group(series: pa.Table) -> pa.Table:
        series = series.sort_by(date_col)
        window_size = math.ceil(Fraction(str(series["span"][0].as_py())) * len(series))
        x = series[date_col].cast(pa.int32()).to_numpy().astype(float)
        fitted = _fit_loess(
            x, series[value_col].to_numpy().astype(float), min(window_size, len(series))
        )
        return series.drop_columns("span").append_column(output_col, pa.array(fitted))

    points = df.dropna(subset=[date_col, value_col])
    series = points.withColumn("span", F.lit(span)).repartition(
        get_task_count(df.sparkSession), *keys
    )
    return series.groupBy(*keys).applyInArrow(
        smooth_group, build_schema(points.schema, **{output_col: DOUBLE})
    )
