"""Run the trend model on windows that pass the completeness check, and store the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from marketloom.market import TrendWindow
from marketloom.operators.cleaning import PRODUCTION_MIN_ROWS, Census, clean_prices
from marketloom.operators.trend import (
    trend_report,
    build_trend_reports,
    build_trend_run,
    filter_to_window_range,
)
from marketloom.sources import tables
from marketloom.sources.store import Store

log = logging.getLogger(__name__)


def filter_complete_windows(
    day_counts: DataFrame, windows: Sequence[TrendWindow], min_rows: int
) -> list[TrendWindow]:
    """Return the windows whose latest trade date has more than `min_rows` rows, and log a warning for the rest.

    Collects one count per calendar day to the driver and reuses the counts for all windows.
    """
    counts_by_date = dict(day_counts.collect())
    complete_windows = []
    for window in windows:
        latest_date = max(
            (
                day
                for day in counts_by_date
                if window.first_day <= day <= window.last_day
            ),
            default=None,
        )
        n_rows = counts_by_date.get(latest_date, 0)
        if n_rows > min_rows:
            complete_windows.append(window)
        else:
            log.warning(
                "No run at %s: the latest date, %s, has only %d rows",
                window.model_date,
                latest_date,
                n_rows,
            )
    return complete_windows


def _label(window: TrendWindow) -> str:
    return f"run-{tables.get_run_partition(window.model_date)}"


def _store_run(store: Store, run: DataFrame, window: TrendWindow) -> None:
    store.write(tables.TREND_RUNS, run, clustered=True)
    log.info("Stored the trend run of %s", window.model_date)


def save_clean_window(
    store: Store,
    prices: DataFrame,
    tickers: DataFrame,
    window: TrendWindow,
    min_rows: int = PRODUCTION_MIN_ROWS,
) -> bool:
    """Overwrite the cleaned prices if the window passes the completeness check, and return whether it passed."""
    window_prices = filter_to_window_range(prices, [window])
    is_complete = bool(
        filter_complete_windows(
            window_prices.groupBy("trade_date").count(), [window], min_rows
        )
    )
    if is_complete:
        store.write(
            tables.CLEAN_PRICES, clean_prices(window_prices, tickers), _label(window)
        )
    return is_complete


def fit_clean_window(store: Store, window: TrendWindow) -> None:
    """Fit the saved window and store the run. Reject a window saved by another run, as stale data would look current."""
    if store.labels(tables.CLEAN_PRICES)[-1:] != [_label(window)]:
        raise FileNotFoundError(
            f"The saved window is not the one of {window.model_date}."
        )
    _store_run(
        store, trend_report(store.read(tables.CLEAN_PRICES), window.model_date), window
    )


def run_trend(
    store: Store,
    prices: DataFrame,
    tickers: DataFrame,
    windows: Sequence[TrendWindow],
    min_rows: int = PRODUCTION_MIN_ROWS,
) -> DataFrame:
    """Store one run per window that passes the completeness check, and return those runs.

    Each window overwrites any existing run with the same `model_date`, or clears it if the check fails.
    Other runs are unchanged.
    """
    if not windows:
        return read_runs(store, [])
    window_prices = filter_to_window_range(prices, windows)
    stats = Census.of(window_prices)
    complete_windows = filter_complete_windows(
        stats.days, sorted(set(windows)), min_rows
    )
    rerun_partitions = {
        tables.get_run_partition(window.model_date) for window in windows
    } & set(store.partitions(tables.TREND_RUNS))
    if complete_windows and len(windows) == 1:
        _store_run(
            store,
            build_trend_run(
                window_prices, stats, tickers, complete_windows[0].model_date
            ),
            complete_windows[0],
        )
    elif complete_windows or rerun_partitions:
        runs = (
            build_trend_reports(prices, tickers, complete_windows)
            if complete_windows
            else read_runs(store, [])
        )
        store.write(tables.TREND_RUNS, runs, replacing=rerun_partitions)
        log.info("Stored %d of %d trend runs", len(complete_windows), len(windows))
    return read_runs(store, complete_windows)


def read_runs(store: Store, windows: Sequence[TrendWindow]) -> DataFrame:
    """Read the stored runs for the given windows."""
    partitions = {tables.get_run_partition(window.model_date) for window in windows}
    return store.read(tables.TREND_RUNS, partitions)


def read_latest_run(store: Store, run_date: date | None = None) -> DataFrame:
    """Read only the latest run's partition, optionally limited to runs on `run_date` (UTC)."""
    partitions = [
        partition
        for partition in store.partitions(tables.TREND_RUNS)
        if run_date in (None, tables.run_day(partition))
    ]
    return store.read(tables.TREND_RUNS, partitions[-1:])
