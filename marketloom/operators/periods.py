"""Date range lookups on daily bars, without a range join.

Each stock's bars are collected into one row, which stays small because there is at most one bar per day. An
index stores the number of bars before each calendar day. After an equi-join on stock, any period takes two
lookups and a slice, so its cost is independent of both the period length and the history length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_series(
    bars: DataFrame, keys: Sequence[str] = ("stock",), partitions: int | None = None
) -> DataFrame:
    """Return one row per key with date-sorted `bars` and their index. Expects at most one bar per key and date.

    Input already partitioned by stock into the same number of `partitions` is not shuffled again.
    """
    partition_args = (partitions, "stock") if partitions else ("stock",)
    bar = F.struct(
        "trade_date",
        *(name for name in bars.columns if name not in (*keys, "trade_date")),
    )
    # Repartition first: partial aggregation doesn't reduce the data size for collect_list.
    series = (
        bars.repartition(*partition_args)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(bar)).alias("bars"))
    )

    def build_index_entries(bar: Column, index: Column) -> Column:
        gap_days = F.datediff(bar["trade_date"], F.get("bars", index - 1)["trade_date"])
        return F.array_repeat(index, F.coalesce(gap_days, F.lit(1)))

    return series.withColumn(
        "bars_before", F.flatten(F.transform("bars", build_index_entries))
    )


def _count_bars_before(day: Column) -> Column:
    offset = F.greatest(F.datediff(day, F.get("bars", 0)["trade_date"]), F.lit(0))
    return F.coalesce(F.get("bars_before", offset), F.size("bars"))


@dataclass(frozen=True)
class Period:
    """A slice of a packed series from `first_day` to `last_day`, inclusive."""

    first_day: Column
    last_day: Column

    def _bounds(self) -> tuple[Column, Column]:
        return _count_bars_before(self.first_day), _count_bars_before(
            F.date_add(self.last_day, 1)
        )

    def has_bars(self) -> Column:
        start, stop = self._bounds()
        return start < stop

    def first_bar(self) -> Column:
        """Return the first bar in the period. Only valid where `has_bars` is true."""
        return F.get("bars", self._bounds()[0])

    def last_bar(self) -> Column:
        """Return the last bar in the period. Only valid where `has_bars` is true."""
        return F.get("bars", self._bounds()[1] - 1)

    def bars(self) -> Column:
        start, stop = self._bounds()
        return F.slice("bars", start + 1, F.greatest(stop - start, F.lit(0)))
