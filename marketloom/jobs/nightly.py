"""Nightly job: load prices, then refresh the provider tables and run the trend model."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from marketloom.jobs import provider, research
from marketloom.jobs.prices import incremental_load, read_history
from marketloom.jobs.ratings import merge_ratings
from marketloom.jobs.trend import fit_clean_window, save_clean_window
from marketloom.market import in_utc, trend_window
from marketloom.operators.cleaning import PRODUCTION_MIN_ROWS
from marketloom.operators.profiling import table_size
from marketloom.operators.shaping import union_with_labels
from marketloom.runtime.session import run_concurrently
from marketloom.sources import tables
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store

NIGHTLY_TABLES = (
    tables.PRICE_STAGE,
    tables.PRICES,
    tables.ATTRIBUTES,
    tables.RATINGS,
    tables.HOLDERS,
    tables.CLEAN_PRICES,
    tables.TREND_RUNS,
)


def load_ratings(store: Store, inputs: Inputs, run_time: datetime) -> DataFrame:
    """Refresh the provider's recent ratings and return the merged rating history."""
    provider.RATINGS.refresh(
        store, inputs.table(provider.RATINGS.input_name), inputs.tickers, run_time
    )
    return merge_ratings(store, inputs.ratings)


def refresh_analyst_research(inputs: Inputs, run_time: datetime) -> None:
    """Load nightly prices and ratings, then refresh the stored consensus and rating outcomes."""
    store, spark = inputs.store, inputs.spark
    load_prices = partial(
        incremental_load, store, inputs.feed, inputs.tickers, run_time
    )
    run_concurrently(spark, load_prices, partial(load_ratings, store, inputs, run_time))
    run_concurrently(
        spark,
        research.consensus_table(inputs).refresh,
        research.outcomes_table(inputs).refresh,
    )


def run_night(
    store: Store,
    inputs: Inputs,
    run_time: datetime,
    min_rows: int = PRODUCTION_MIN_ROWS,
) -> None:
    """Run the nightly update. If interrupted at any point, rerun it with the same `run_time`."""
    tickers = inputs.tickers
    incremental_load(store, inputs.feed, tickers, run_time)

    def run_trend_model() -> None:
        window = trend_window(in_utc(run_time).date(), run_time)
        prices = read_history(store, window.first_day, window.last_day)
        if save_clean_window(store, prices, tickers, window, min_rows):
            fit_clean_window(store, window)

    refresh_tasks = (
        partial(table.refresh, store, inputs.table(table.input_name), tickers, run_time)
        for table in (provider.ATTRIBUTES, provider.HOLDERS)
    )
    run_concurrently(
        store.spark,
        run_trend_model,
        partial(load_ratings, store, inputs, run_time),
        *refresh_tasks,
    )


def get_table_sizes(store: Store) -> DataFrame:
    """Return row and stock counts for each table maintained by the nightly job."""
    return union_with_labels(
        "table_name",
        {table.name: table_size(store.read(table)) for table in NIGHTLY_TABLES},
    )
