"""Detect price series anomalies that distort trends but pass the null and negative price checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numeric import null_as_false
from marketloom.operators.bars import BAR_KEY, stock_date_window


def build_trading_calendar(prices: DataFrame) -> DataFrame:
    """Return the distinct trade dates with a zero-based `session_no`. Bounded to one row per calendar day."""
    dates = (
        prices.select("trade_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("trade_date")).alias("dates"))
    )
    return dates.select(F.posexplode("dates").alias("session_no", "trade_date"))


def find_missing_bars(prices: DataFrame) -> DataFrame:
    """Return one row per gap in a stock's series, with the surrounding dates and the number of missing trading days.

    Trends use a stock's row number as the time axis, so a gap overstates the slope across it.
    """
    sessions = (
        prices.select(*BAR_KEY)
        .distinct()
        .join(F.broadcast(build_trading_calendar(prices)), "trade_date")
    )
    intervals = sessions.select(
        "stock",
        F.lag("trade_date").over(stock_date_window()).alias("last_before"),
        F.col("trade_date").alias("first_after"),
        (F.col("session_no") - F.lag("session_no").over(stock_date_window()) - 1).alias(
            "days_missing"
        ),
    )
    return intervals.filter(F.col("days_missing") > 0)


def detect_price_jumps(bars: DataFrame, min_ratio: float = 1.8) -> DataFrame:
    """Find closes that rise or fall by a factor of at least `min_ratio` from the previous positive close.

    A jump that persists to the next bar is probably an unadjusted split. One that reverts is probably a bad
    tick, and the reversal is not reported separately. `lasts` is null on a stock's latest bar.
    """

    def is_jump(a: str, b: str) -> Column:
        return F.greatest(F.col(a) / F.col(b), F.col(b) / F.col(a)) >= min_ratio

    lag_offsets = {"older_close": 2, "previous_close": 1, "next_close": -1}
    closes = bars.filter(F.col("close_price") > 0).withColumns(
        {
            name: F.lag("close_price", offset).over(stock_date_window())
            for name, offset in lag_offsets.items()
        }
    )
    is_reversal = null_as_false(
        is_jump("older_close", "previous_close")
        & ~is_jump("older_close", "close_price")
    )
    return closes.filter(
        is_jump("previous_close", "close_price") & ~is_reversal
    ).select(
        *BAR_KEY,
        "previous_close",
        "close_price",
        (F.col("close_price") / F.col("previous_close")).alias("ratio"),
        is_jump("previous_close", "next_close").alias("lasts"),
    )
