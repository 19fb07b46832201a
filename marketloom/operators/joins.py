"""Joins to the ticker table, to the index and to the next trading day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.bars import get_daily_bars_for_stocks
from marketloom.operators.shaping import union_all


def enrich_with_tickers(
    df: DataFrame, tickers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join company details, which are null for stocks missing from the ticker table.

    The ticker table grows with the market, so Spark decides whether to broadcast it based on its size.
    """
    return df.join(
        tickers.select(F.col("symbol").alias("stock"), *columns), "stock", "left"
    )


def get_index_member_bars(
    members: DataFrame, prices: DataFrame, *columns: str
) -> DataFrame:
    """Return the daily bars of the index members. Duplicate members do not produce duplicate bars."""
    return get_daily_bars_for_stocks(
        members.select(F.col("symbol").alias("stock")), prices, *columns
    )


def snap_to_trading_day(
    events: DataFrame, bars: DataFrame, date_column: str
) -> DataFrame:
    """As-of join each event to its stock's first daily bar on or after `date_column`, with nulls if there is none.

    Events and bars are unioned into one timeline per stock to avoid comparing each event with every bar. Both
    inputs are expected to have at most one row per stock and day.
    """
    bar_columns = [name for name in bars.columns if name != "stock"]
    timeline = union_all(
        bars.select(
            "stock",
            F.col("trade_date").alias("day"),
            F.struct(*bar_columns).alias("bar"),
        ),
        events.select(
            "stock",
            F.col(date_column).alias("day"),
            F.struct(*events.columns).alias("event"),
        ),
    )
    backfill_window = (
        Window.partitionBy("stock")
        .orderBy(F.desc_nulls_first("day"), F.col("bar").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    backfilled = timeline.withColumn(
        "bar", F.last("bar", ignorenulls=True).over(backfill_window)
    )
    return backfilled.filter(F.col("event").isNotNull()).select("event.*", "bar.*")
