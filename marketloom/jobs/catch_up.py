"""Replay multiple nightly price loads in a single batch.

A run depends on earlier runs only through the high-water mark. The marks are therefore computed first, from the
latest trade date that had landed by each run time, and the bars for all runs are then loaded in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions.dates import day, instant
from marketloom.jobs.prices import (
    LoadStatus,
    get_high_water_mark,
    read_history,
    get_skip_reason,
    collect_trade_dates,
    find_new_bars,
)
from marketloom.market import in_utc, market_date
from marketloom.operators.bars import BAR_KEY
from marketloom.runtime.literals import literal_table
from marketloom.runtime.scratch import materialize
from marketloom.sources import tables
from marketloom.sources.feed import ingest_prices
from marketloom.sources.store import Store


def _count_below(boundaries: Iterable[Column], value: Column) -> Column:
    return F.size(F.filter(F.array(*boundaries), lambda boundary: boundary < value))


def _assign_arrival_nights(
    feed: DataFrame, tickers: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Return each landed bar's key with `night`, the index of the first run at or after its arrival."""
    original_bars = ingest_prices(feed, tickers, take_revisions=False)
    run_index = _count_below(map(instant, run_times), F.col("refresh_date"))
    return original_bars.select(*BAR_KEY, run_index.alias("night")).filter(
        F.col("night") < len(run_times)
    )


def _replay_high_water_mark(
    run_times: Sequence[datetime],
    initial_mark: date | None,
    max_date_by_run: dict[int, date],
) -> tuple[list[LoadStatus], list[date | None]]:
    """Return each run's status, and the high-water marks before each run and after the last."""
    statuses = []
    high_water_marks = [initial_mark]
    max_date = initial_mark
    for index, run_time in enumerate(run_times):
        max_date = max(
            filter(None, [max_date, max_date_by_run.get(index)]), default=None
        )
        data_status = (
            LoadStatus.NO_DATA
            if max_date == high_water_marks[-1]
            else LoadStatus.LOADED
        )
        statuses.append(get_skip_reason(run_time, high_water_marks[-1]) or data_status)
        high_water_marks.append(
            max_date if statuses[-1] is LoadStatus.LOADED else high_water_marks[-1]
        )
    return statuses, high_water_marks


def _count_per_night(
    bars: DataFrame, run_index: Column, run_times: Sequence[datetime]
) -> list[int]:
    counts = dict(bars.groupBy(run_index).count().collect())
    return [counts.get(index, 0) for index in range(len(run_times))]


def _load_nights(
    store: Store, feed: DataFrame, tickers: DataFrame, run_times: Sequence[datetime]
) -> None:
    """Stage the load log, append the bars, then publish the log."""
    arrivals = materialize(_assign_arrival_nights(feed, tickers, run_times))
    max_date_by_run = dict(arrivals.groupBy("night").agg(F.max("trade_date")).collect())
    statuses, high_water_marks = _replay_high_water_mark(
        run_times, get_high_water_mark(store), max_date_by_run
    )

    # A trade date is loaded by the last run whose starting high-water mark precedes it; -1 means no run loads it.
    load_run_index = (
        _count_below(
            (day(mark or date.min) for mark in high_water_marks), F.col("trade_date")
        )
        - 1
    )
    is_on_time = F.col("night") <= load_run_index
    appended_counts = _count_per_night(
        arrivals.filter(is_on_time), load_run_index, run_times
    )
    late_bars = find_new_bars(
        store, arrivals.filter(~is_on_time), collect_trade_dates(arrivals)
    )
    missed_counts = _count_per_night(late_bars, F.col("night"), run_times)
    log_entries = zip(
        run_times,
        map(market_date, run_times),
        high_water_marks,
        map(str, statuses),
        appended_counts,
        accumulate(missed_counts),
    )
    staged_log = store.save(
        tables.LOAD_LOG_STAGE, literal_table(store.spark, log_entries, schemas.LOAD_LOG)
    )

    loaded_at = F.get(F.array(*map(instant, run_times)), load_run_index)
    bars = ingest_prices(feed.filter(F.col("fetched_at") <= loaded_at), tickers)
    store.write(
        tables.PRICES,
        bars.withColumn("refresh_date", loaded_at),
        clustered=high_water_marks[0] is not None,
    )
    store.write(tables.LOAD_LOG, staged_log)


def _recover_interrupted_run(store: Store) -> None:
    """Publish the staged load log if its bars were committed to the history. Otherwise its runs stay pending."""
    unpublished_log = store.read(tables.LOAD_LOG_STAGE).join(
        store.read(tables.LOAD_LOG), "run_time", "left_anti"
    )
    loads = (
        unpublished_log.filter(F.col("rows_appended") > 0)
        .toArrow()
        .sort_by("run_time")
        .to_pylist()
    )
    if loads:
        bars_after_mark = read_history(
            store, loads[-1]["mark"] and loads[-1]["mark"] + timedelta(days=1)
        )
        if not bars_after_mark.filter(
            F.col("refresh_date") == instant(loads[-1]["run_time"])
        ).isEmpty():
            store.write(tables.LOAD_LOG, unpublished_log)


def catch_up(
    store: Store, feed: DataFrame, tickers: DataFrame, run_times: Iterable[datetime]
) -> DataFrame:
    """Update the history as if `incremental_load` had run at each run time on the data available by then.

    Returns the load log for these runs. `bars_missed` counts late-arriving bars that were not stored because the
    high-water mark had already reached their date. Runs that are already logged are skipped.
    """
    _recover_interrupted_run(store)
    requested_runs = set(map(in_utc, run_times))
    logged_runs = (
        store.read(tables.LOAD_LOG).select("run_time").toArrow()["run_time"].to_pylist()
    )
    if pending_runs := sorted(requested_runs.difference(logged_runs)):
        _load_nights(store, feed, tickers, pending_runs)
    return store.read(tables.LOAD_LOG).filter(
        F.col("run_time").isin([instant(run_time) for run_time in requested_runs])
    )
