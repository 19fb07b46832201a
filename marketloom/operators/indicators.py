"""Moving averages, returns and growth over daily bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.numeric import growth_rate
from marketloom.operators.bars import stock_date_window

RECENT_BARS = 30


def moving_average(
    bars: DataFrame, length: int = RECENT_BARS, min_periods: int = 1
) -> DataFrame:
    """Add `close_m<length>_avg`: the mean close of the last `length` bars, given at least `min_periods` closes."""
    rolling_window = stock_date_window().rowsBetween(1 - length, Window.currentRow)
    mean = F.avg("close_price").over(rolling_window)
    if min_periods > 1:
        mean = F.when(F.count("close_price").over(rolling_window) >= min_periods, mean)
    return bars.withColumn(f"close_m{length}_avg", mean)


def pct_change(bars: DataFrame, pad: bool = True) -> DataFrame:
    """Add the return since the previous bar. With `pad`, missing closes are forward-filled."""
    close = F.col("close_price")
    previous_close = F.lag(close).over(stock_date_window())
    if pad:
        previous_close = F.last(close, ignorenulls=True).over(
            stock_date_window().rowsBetween(Window.unboundedPreceding, -1)
        )
        close = F.coalesce(close, previous_close)
    return bars.withColumn("pct_change", F.try_divide(close, previous_close) - 1)


def _recent_return(length: int) -> Column:
    return F.when(
        F.lead("trade_date", length).over(stock_date_window()).isNull(),
        F.col("pct_change"),
    )


def recent_mean_return(returns: DataFrame, length: int = RECENT_BARS) -> DataFrame:
    """Add the mean `pct_change` of each stock's last `length` bars to all its rows."""
    mean = F.avg("recent_mean_return").over(Window.partitionBy("stock"))
    return returns.withColumn("recent_mean_return", _recent_return(length)).withColumn(
        "recent_mean_return", mean
    )


def price_indicators(bars: DataFrame) -> DataFrame:
    """Add the moving average, daily return and recent mean return to daily bars."""
    return recent_mean_return(pct_change(moving_average(bars)))


def momentum(bars: DataFrame, length: int = RECENT_BARS) -> DataFrame:
    """Return one row per stock with its `recent_mean_return`."""
    recent_returns = pct_change(bars).select(
        "stock", _recent_return(length).alias("recent")
    )
    return recent_returns.groupBy("stock").agg(
        F.avg("recent").alias("recent_mean_return")
    )


def period_growth(bars: DataFrame) -> DataFrame:
    """Compute each stock's growth rate from its first close to its last."""
    endpoints = (
        bars.dropna(subset="close_price")
        .groupBy("stock")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.min_by("close_price", "trade_date").alias("first_close"),
            F.max_by("close_price", "trade_date").alias("last_close"),
        )
    )
    return endpoints.withColumn(
        "growth_rate", growth_rate(F.col("first_close"), F.col("last_close"))
    )
