"""Plans that run the streaming jobs by replaying a stored table through a landing directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.jobs.prices import read_appended_rows, initialize_history
from marketloom.jobs.trend import read_runs
from marketloom.plans.study import SMALL_MARKET_MIN_ROWS
from marketloom.sources import tables
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store
from marketloom.streaming import prices, summaries
from marketloom.streaming.landing import DEFAULT_REPLAY_BATCHES, replay


def _replay_feed(
    data: Inputs, start: Callable[[DataFrame], StreamingQuery], deliveries: int
) -> None:
    replay(data.feed, F.unix_seconds("fetched_at"), start, deliveries)


def stream_price_load(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Return the bars appended by a streaming load. Each new bar is appended exactly once, even if it arrives late."""
    data = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    initialize_history(store, data.prices)
    _replay_feed(
        data,
        lambda feed: prices.stream_price_load(store, feed, data.tickers),
        deliveries,
    )
    return read_appended_rows(store)


def price_history_compaction(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Return the price history after streaming loads, compaction and an idempotent reload of the feed."""
    data = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    initialize_history(store, data.prices)
    _replay_feed(
        data,
        lambda feed: prices.stream_price_load(store, feed, data.tickers),
        deliveries,
    )
    store.compact(tables.PRICES)
    prices.load_batch(store, data.feed, data.tickers)
    return store.read(tables.PRICES)


def stream_trend_refresh(
    spark: SparkSession,
    data_dir: str,
    min_rows: int = SMALL_MARKET_MIN_ROWS,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Return the current trend run after the final streaming load."""
    data = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    initialize_history(store, data.prices)
    _replay_feed(
        data,
        lambda feed: prices.stream_trend_refresh(store, feed, data.tickers, min_rows),
        deliveries,
    )
    window = prices.get_current_window(store)
    return read_runs(store, [window] if window else [])


def stream_feed_completeness(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Count the received and late-arriving symbols for each trading day."""
    store = Store.temporary(spark)
    _replay_feed(
        Inputs(spark, data_dir),
        lambda feed: summaries.stream_feed_completeness(store, feed),
        deliveries,
    )
    return store.read(tables.FEED_COMPLETENESS)


def stream_monthly_consensus(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Stream all ratings and return the resulting consensus table."""
    store = Store.temporary(spark)
    rating_day = F.unix_date(F.col("recom_date").cast("date"))
    ratings = Inputs(spark, data_dir).ratings
    replay(
        ratings,
        rating_day,
        lambda stream: summaries.stream_monthly_consensus(store, stream),
        deliveries,
    )
    return store.read(tables.CONSENSUS)
