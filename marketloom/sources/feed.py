"""Transform raw price feed downloads into price history rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numeric import finite_or_null
from marketloom.market import EXCHANGES
from marketloom.operators.filters import filter_dates
from marketloom.operators.shaping import earliest_per_key, latest_per_key
from marketloom.schemas import PRICE_COLUMNS, PRICE_HISTORY


def get_listed_stocks(
    tickers: DataFrame, exchanges: Sequence[str] = EXCHANGES
) -> DataFrame:
    """Return `stock` and `se` for the symbols listed on the given exchanges."""
    return tickers.filter(F.col("se").isin(*exchanges)).select(
        F.col("symbol").alias("stock"), "se"
    )


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Drop rows with no trade date, rename columns to match the history, and set NaN and infinite prices to null."""
    return feed.filter(F.col("trade_date").isNotNull()).select(
        F.col("symbol").alias("stock"),
        "trade_date",
        *(finite_or_null(F.col(name)).alias(name) for name in PRICE_COLUMNS),
        "volume",
        F.col("fetched_at").alias("refresh_date"),
    )


def ingest_prices(
    feed: DataFrame,
    tickers: DataFrame,
    exchanges: Sequence[str] = EXCHANGES,
    start: date | None = None,
    take_revisions: bool = True,
) -> DataFrame:
    """Return one bar per listed stock and date from `start` onward, with the download time as `refresh_date`.

    Keeps the latest download, or the earliest if `take_revisions` is False. The feed is deduplicated before
    the join so that frequently polled symbols do not cause skew.
    """
    deduplicate = latest_per_key if take_revisions else earliest_per_key
    bars = deduplicate(
        filter_dates(normalize_feed(feed), start),
        ["stock", "trade_date"],
        "refresh_date",
    )
    return bars.join(get_listed_stocks(tickers, exchanges), "stock").select(
        PRICE_HISTORY.names
    )
