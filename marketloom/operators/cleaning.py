"""Completeness check and cleaning rules that select the rows and stocks eligible for the trend model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions.dates import day
from marketloom.market import TREND_DAYS
from marketloom.operators.bars import number_rows
from marketloom.operators.filters import latest_date, filter_trailing_days
from marketloom.operators.joins import enrich_with_tickers
from marketloom.operators.skew import StockSplit, fits_broadcast, find_hot_stocks
from marketloom.runtime.scratch import materialize

# A fully loaded trading day has more rows than this.
PRODUCTION_MIN_ROWS = 5000
COMPANY_DETAILS = ("company_name", "country", "ipo_year", "sector", "industry")


def check_completeness(
    prices: DataFrame, thresholds: Sequence[int] = (PRODUCTION_MIN_ROWS,)
) -> DataFrame:
    """Check whether the latest trade date's row count, before any cleaning, exceeds each threshold."""
    latest_stats = prices.filter(F.col("trade_date") == latest_date(prices)).agg(
        F.max("trade_date").alias("latest_date"),
        F.count("*").alias("num_rows"),
        F.count_distinct("stock").alias("num_stocks"),
    )
    min_rows = F.explode(F.lit(list(thresholds)).cast("array<bigint>")).alias(
        "min_rows"
    )
    return latest_stats.select(min_rows, "*").withColumn(
        "passed", F.col("num_rows") > F.col("min_rows")
    )


def _compute_stock_stats(prices: DataFrame) -> DataFrame:
    """Compute each stock's row count, last trade date and lowest close."""
    return prices.groupBy("stock").agg(
        F.count("*").alias("count"),
        F.max("trade_date").alias("last_date"),
        F.min("close_price").alias("lowest_close"),
    )


def _exclude_stocks(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Remove all rows of the given stocks. A small list (the usual case) is broadcast to avoid shuffling prices."""
    excluded_stocks = materialize(stocks.select("stock"))
    if fits_broadcast(excluded_stocks.count()):
        filtered = prices.join(F.broadcast(excluded_stocks), "stock", "left_anti")
    else:
        filtered = StockSplit.of(prices).join(excluded_stocks, "left_anti").rows()
    return filtered.select(prices.columns)


def drop_negative_stocks(prices: DataFrame) -> DataFrame:
    """Remove all rows of stocks that have any negative close."""
    return _exclude_stocks(
        prices, _compute_stock_stats(prices.filter(F.col("close_price") < 0))
    )


def keep_active_stocks(prices: DataFrame) -> DataFrame:
    """Keep the stocks that have a row on the table's latest date."""
    return _exclude_stocks(
        prices,
        _compute_stock_stats(prices).filter(F.col("last_date") < latest_date(prices)),
    )


def drop_stale_stocks(prices: DataFrame, cutoff: date) -> DataFrame:
    """Remove the stocks whose last row is before `cutoff`."""
    return _exclude_stocks(
        prices, _compute_stock_stats(prices).filter(F.col("last_date") < day(cutoff))
    )


def _exclusion_reason(stock_stats: DataFrame) -> Column:
    """Return the reason a stock with complete rows is excluded from the model, or null if it is eligible."""
    is_negative = F.col("lowest_close") < 0
    active_date = latest_date(stock_stats.filter(~is_negative), "last_date")
    return F.when(is_negative, "negative_close").when(
        F.col("last_date") < active_date, "inactive"
    )


def _select_eligible_stocks(stock_stats: DataFrame) -> DataFrame:
    return stock_stats.filter(_exclusion_reason(stock_stats).isNull()).select("stock")


def clean_prices(
    window_prices: DataFrame, tickers: DataFrame, hot_rows: int | None = None
) -> DataFrame:
    """Clean a window of prices for the trend model, adding row numbers and company details.

    Drops rows with nulls, then stocks with a negative close, then stocks with no row on the latest remaining
    date. One per-stock aggregation drives both stock filters and hot key detection, so the price rows are
    joined only once.
    """
    complete_rows = window_prices.dropna()
    stock_stats = materialize(_compute_stock_stats(complete_rows))
    eligible_stocks = enrich_with_tickers(
        _select_eligible_stocks(stock_stats), tickers, COMPANY_DETAILS
    )
    eligible_prices = StockSplit.at(
        complete_rows, find_hot_stocks(stock_stats, hot_rows)
    ).join(eligible_stocks)
    return number_rows(eligible_prices).rows().select(schemas.CLEAN_PRICES.names)


@dataclass(frozen=True)
class Census:
    """Per-date row counts and per-stock statistics, materialized from a single scan of a price window."""

    days: DataFrame
    stocks: DataFrame

    @classmethod
    def of(cls, window_prices: DataFrame) -> Census:
        is_complete = reduce(and_, map(F.isnotnull, window_prices.columns))
        flagged = window_prices.withColumn(
            "complete_date", F.when(is_complete, F.col("trade_date"))
        )
        stats = materialize(
            flagged.groupingSets(
                [["trade_date"], ["stock"]], "trade_date", "stock"
            ).agg(
                F.count("*").alias("count"),
                F.max("complete_date").alias("last_date"),
                F.min(
                    F.when(F.col("complete_date").isNotNull(), F.col("close_price"))
                ).alias("lowest_close"),
            )
        )
        return cls(
            stats.select("trade_date", "count").dropna(),
            stats.drop("trade_date").dropna(),
        )

    def eligible(self) -> DataFrame:
        """Return the stocks that `clean_prices` keeps."""
        return _select_eligible_stocks(self.stocks)


def find_excluded_stocks(
    prices: DataFrame, as_of: date, days: int = TREND_DAYS
) -> DataFrame:
    """Return the stocks that `clean_prices` excludes from this window, each with the first applicable reason."""
    window_prices = filter_trailing_days(prices, as_of, days)
    stock_stats = _compute_stock_stats(window_prices.dropna())
    eligibility = stock_stats.select(
        "stock",
        F.col("count").alias("complete_rows"),
        _exclusion_reason(stock_stats).alias("flaw"),
    )
    row_counts = window_prices.groupBy("stock").agg(F.count("*").alias("window_rows"))
    stocks = (
        _compute_stock_stats(prices)
        .join(row_counts, "stock", "left")
        .join(eligibility, "stock", "left")
    )
    reason = (
        F.when(F.col("window_rows").isNull(), "no_recent_rows")
        .when(F.col("complete_rows").isNull(), "only_nulls")
        .otherwise(F.col("flaw"))
    )
    return stocks.filter(reason.isNotNull()).select(
        "stock",
        reason.alias("reason"),
        "last_date",
        F.zeroifnull("window_rows").alias("window_rows"),
    )
