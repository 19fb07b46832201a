"""Streaming jobs that ingest prices and refit the trend model after each micro-batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketloom.jobs.prices import append_new_bars, get_high_water_mark, read_history
from marketloom.jobs.trend import run_trend
from marketloom.market import TrendWindow, trend_window
from marketloom.operators.cleaning import PRODUCTION_MIN_ROWS
from marketloom.sources.feed import ingest_prices
from marketloom.sources.store import Store
from marketloom.sources.tables import PRICES, TREND_RUNS
from marketloom.streaming.landing import start_stream


def load_batch(store: Store, batch_df: DataFrame, tickers: DataFrame) -> None:
    """For listed symbols, append the earliest download of each bar not already in the price history."""
    append_new_bars(store, ingest_prices(batch_df, tickers, take_revisions=False))


def stream_price_load(
    store: Store,
    feed: DataFrame,
    tickers: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each bar on first arrival, however late. Existing bars are never updated.

    Bars are deduplicated against the stored history, so the stream is stateless and needs no watermark.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_batch(store, batch_df, tickers)

    return start_stream(
        feed, store, "price_load", process_batch, [PRICES], trigger_interval
    )


def get_current_window(store: Store) -> TrendWindow | None:
    """Return the trend window for the nightly run after the latest stored trade date, if there is one."""
    high_water_mark = get_high_water_mark(store)
    return high_water_mark and trend_window(high_water_mark + timedelta(days=1))


def stream_trend_refresh(
    store: Store,
    feed: DataFrame,
    tickers: DataFrame,
    min_rows: int = PRODUCTION_MIN_ROWS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load prices as in `stream_price_load`, and write a trend run for the current window after each batch."""

    def load_and_refit(batch_df: DataFrame, _: int) -> None:
        load_batch(store, batch_df, tickers)
        if window := get_current_window(store):
            run_trend(
                store,
                read_history(store, window.first_day, window.last_day),
                tickers,
                [window],
                min_rows,
            )

    return start_stream(
        feed,
        store,
        "trend_refresh",
        load_and_refit,
        [PRICES, TREND_RUNS],
        trigger_interval,
    )
