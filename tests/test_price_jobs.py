from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketloom.functions.dates import instant
from marketloom.jobs import nightly
from marketloom.jobs.catch_up import catch_up
from marketloom.jobs.prices import (
    LoadStatus,
    backfill,
    incremental_load,
    read_appended_rows,
    merge_feed,
    read_history,
    initialize_history,
)
from marketloom.market import run_times
from marketloom.plans.study import LOAD_TIME
from marketloom.sources import tables
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store
from tests.rows import (
    at,
    make_bar,
    index_by,
    make_feed_row,
    make_feed_df,
    as_date,
    make_prices_df,
    make_series,
    make_ticker,
    make_tickers_df,
    values,
)


def nightly_run_time(day):
    return at(day + 1, 1, 30)


@pytest.fixture
def tickers(spark):
    return make_tickers_df(
        spark, "A", make_ticker("B", se="NASDAQ"), make_ticker("C", se="AMEX")
    )


@pytest.fixture
def history(spark, store):
    """Return a store seeded with Monday and Tuesday bars for stock A."""
    initialize_history(store, make_prices_df(spark, make_series("A", [1.0, 2.0])))
    return store


def test_incremental_load_appends_only_listed_stocks_after_watermark(
    spark, history, tickers
):
    feed = make_feed_df(
        spark,
        [
            make_feed_row("B", 1, 9.0, at(3)),
            make_feed_row("A", 2, 3.0, at(3)),
            make_feed_row("A", 2, float("nan"), at(3, 1)),
            make_feed_row("B", 2, -4.0, at(3)),
            make_feed_row("B", 2, -4.0, at(3)),
            make_feed_row("B", None, None, at(3)),
            *(make_feed_row(symbol, 2, 5.0, at(3)) for symbol in ("a", "A ", "C")),
        ],
    )
    report = incremental_load(history, feed, tickers, nightly_run_time(2))
    assert (report.status, report.mark, report.rows_appended) == (
        LoadStatus.LOADED,
        as_date(1),
        2,
    )
    expected = [
        ("A", "NYSE", None, nightly_run_time(2)),
        ("B", "NASDAQ", -4.0, nightly_run_time(2)),
    ]
    assert (
        values(
            read_appended_rows(history), "stock", "se", "close_price", "refresh_date"
        )
        == expected
    )
    assert (
        incremental_load(history, feed, tickers, nightly_run_time(2)).status
        is LoadStatus.UP_TO_DATE
    )
    assert (
        incremental_load(history, feed, tickers, nightly_run_time(3)).status
        is LoadStatus.NO_DATA
    )
    assert (
        read_history(history).count(),
        history.read(tables.PRICE_STAGE).count(),
    ) == (4, 2)


def test_weekday_check_uses_new_york_time(spark, history, tickers):
    feed = make_feed_df(spark, [make_feed_row("A", 4, 3.0, at(5))])
    assert (
        incremental_load(history, feed, tickers, nightly_run_time(6)).status
        is LoadStatus.NOT_WEEKDAY
    )
    assert (
        incremental_load(history, feed, tickers, nightly_run_time(4)).status
        is LoadStatus.LOADED
    )


def test_incremental_load_appends_all_bars_when_history_is_empty(spark, store, tickers):
    report = incremental_load(
        store,
        make_feed_df(spark, [make_feed_row("A", -400, 3.0, at(1))]),
        tickers,
        nightly_run_time(0),
    )
    assert (report.mark, report.rows_appended) == (None, 1)


def test_initialize_history_imports_once_even_after_incremental_load(
    spark, store, tickers
):
    incremental_load(
        store,
        make_feed_df(spark, [make_feed_row("A", 2, 3.0, at(3))]),
        tickers,
        nightly_run_time(2),
    )
    for _ in range(2):
        initialize_history(store, make_prices_df(spark, make_series("A", [1.0, 2.0])))
        assert values(read_history(store), "close_price") == [1.0, 2.0, 3.0]


def test_retry_after_interrupted_append_loads_each_bar_once(spark, history, tickers):
    feed = make_feed_df(
        spark, [make_feed_row("A", 2, 3.0, at(3)), make_feed_row("B", 2, 4.0, at(3))]
    )
    incremental_load(history, feed, tickers, nightly_run_time(2))
    max(Path(history.root).glob("prices/*/_SUCCESS")).unlink()
    assert (
        incremental_load(history, feed, tickers, nightly_run_time(2)).status
        is LoadStatus.LOADED
    )
    assert values(read_history(history), "close_price") == [1.0, 2.0, 3.0, 4.0]


def test_backfill_filters_by_exchange_and_start_date_and_is_idempotent(
    spark, store, tickers
):
    feed = make_feed_df(
        spark,
        [
            make_feed_row(symbol, day, 1.0, at(9))
            for symbol in "ABC"
            for day in range(3)
        ],
    )
    assert backfill(store, feed, tickers, at(9), ["NASDAQ"], start=as_date(1)) == {
        "NASDAQ": 1
    }
    assert read_history(store).count() == 2
    for _ in range(2):
        assert backfill(store, feed, tickers, at(10)) == {"NASDAQ": 1, "NYSE": 1}
        assert read_history(store).count() == 6


def test_date_range_prunes_month_partitions(spark, store):
    initialize_history(
        store, make_prices_df(spark, [make_bar("A", day, 1.0) for day in (0, 40, 70)])
    )
    february = read_history(store, date(2022, 2, 10), date(2022, 2, 20))
    assert february.count() == len(february.inputFiles()) == 1


def test_partial_and_interrupted_catch_up_matches_nightly_loads(
    spark, history, tickers, tmp_path
):
    feed = make_feed_df(
        spark,
        [
            make_feed_row("A", 1, 2.5, at(3)),
            make_feed_row("B", 1, 1.0, at(3)),
            make_feed_row("A", 2, 3.0, nightly_run_time(2)),
            make_feed_row("A", 2, 3.5, at(4)),
            make_feed_row("B", 2, 4.0, at(4)),
            make_feed_row("A", 4, 5.0, at(6)),
            make_feed_row("A", 4, 5.5, at(7)),
            make_feed_row("B", 9, 6.0, at(9)),
            make_feed_row("A", 9, 7.0, at(10)),
            make_feed_row("A", 11, 8.0, at(30)),
        ],
    )
    schedule = run_times(as_date(2), as_date(11))
    sequential_store = Store(spark, str(tmp_path / "one_by_one"))
    initialize_history(sequential_store, read_history(history))
    reports = [
        incremental_load(
            sequential_store,
            feed.filter(F.col("fetched_at") <= instant(run_time)),
            tickers,
            run_time,
        )
        for run_time in schedule
    ]
    catch_up(history, feed, tickers, schedule[:3])
    catch_up(history, feed, tickers, schedule)
    max(Path(history.root).glob("load_log/*/_SUCCESS")).unlink()
    for _ in range(2):
        log = catch_up(history, feed, tickers, schedule)
        expected = [
            (run_time, r.mark, r.status, r.rows_appended)
            for run_time, r in zip(schedule, reports)
        ]
        assert values(log, "run_time", "mark", "status", "rows_appended") == expected
        assert [missed for _, missed in values(log, "run_time", "bars_missed")] == [
            0,
            1,
            2,
            2,
            2,
            2,
            2,
            2,
            3,
            3,
        ]
        assert values(read_history(history)) == values(read_history(sequential_store))
        assert values(history.read(tables.LOAD_LOG)) == values(log)


def test_merge_upserts_late_bars_and_corrections(spark, store, tickers):
    prices = make_prices_df(
        spark,
        make_series("A", [1.0, 2.0]) * 2,
        [make_bar("A", 0, 0.5, loaded=20), make_bar("A", -40, 7.0)],
    )
    same_timestamp_row = make_feed_row("A", 0, 9.0, at(0, 23))
    feed = make_feed_df(
        spark,
        [
            same_timestamp_row,
            make_feed_row("A", 1, None, at(5)),
            make_feed_row("B", 0, 3.0, at(5)),
        ],
    )
    merged = merge_feed(store, prices, feed, tickers)
    assert values(merged, "stock", "trade_date", "close_price", "merge_action") == [
        ("A", as_date(-40), 7.0, "kept"),
        ("A", as_date(0), 1.0, "kept"),
        ("A", as_date(1), None, "updated"),
        ("B", as_date(0), 3.0, "inserted"),
    ]
    remerged = merge_feed(store, prices, feed, tickers)
    assert values(remerged.drop("merge_action")) == values(merged.drop("merge_action"))
    assert set(values(remerged, "merge_action")) == {"kept"}


def test_merge_preserves_rows_loaded_since_previous_merge(spark, store, tickers):
    prices = make_prices_df(
        spark, make_series("A", [1.0, 2.0]), [make_bar("A", -40, 0.5)]
    )
    merge_feed(
        store, prices, make_feed_df(spark, [make_feed_row("A", 2, 3.0, at(3))]), tickers
    )
    prices = prices.union(
        make_prices_df(
            spark, make_series("A", [4.0, 5.0], 3), [make_bar("A", -40, 0.7, loaded=99)]
        )
    )
    merged = merge_feed(
        store,
        prices,
        make_feed_df(spark, [make_feed_row("A", 70, 8.0, at(71))]),
        tickers,
    )
    assert values(merged, "close_price") == [0.7, 1.0, 2.0, 3.0, 4.0, 5.0, 8.0]


@pytest.mark.parametrize("last_write", ["load_log_stage", "prices"])
def test_catch_up_resumed_with_longer_schedule_matches_uninterrupted_log(
    spark, history, tickers, monkeypatch, last_write
):
    feed = make_feed_df(
        spark, [make_feed_row("A", day, 1.0, at(day + 1)) for day in (2, 3, 4)]
    )
    schedule = run_times(as_date(3), as_date(5))
    original_write = Store.write

    def write_then_interrupt(self, table, *args, **options):
        original_write(self, table, *args, **options)
        if table.name == last_write:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "write", write_then_interrupt)
        catch_up(history, feed, tickers, schedule[:2])
    log = catch_up(history, feed, tickers, schedule)
    assert values(log, "mark", "status", "rows_appended") == [
        (as_date(day), "loaded", 1) for day in (1, 2, 3)
    ]
    assert values(read_appended_rows(history), "refresh_date") == schedule


def test_unordered_history_is_imported_as_one_file_per_month(spark, store):
    initialize_history(
        store, make_prices_df(spark, make_series("A", [1.0] * 50)).repartition(6)
    )
    assert len(read_history(store).inputFiles()) == 2


@pytest.fixture(scope="module")
def undisturbed_night(spark, tiny_market):
    inputs = Inputs(spark, tiny_market)
    store = Store.temporary(spark)
    initialize_history(store, inputs.prices)
    nightly.run_night(store, inputs, LOAD_TIME, min_rows=5)
    return {table.name: values(store.read(table)) for table in nightly.NIGHTLY_TABLES}


@pytest.mark.parametrize(
    "last_write",
    ["price_stage", "prices", "ratings_stage", "clean_prices", "trend_runs"],
)
def test_restarted_nightly_run_matches_uninterrupted_run(
    spark, store, tiny_market, undisturbed_night, monkeypatch, last_write
):
    inputs = Inputs(spark, tiny_market)
    original_write = Store.write
    initialize_history(store, inputs.prices)

    def write_then_interrupt(self, table, *args, **options):
        original_write(self, table, *args, **options)
        if table.name == last_write:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "write", write_then_interrupt)
        nightly.run_night(store, inputs, LOAD_TIME, min_rows=5)
    nightly.run_night(store, inputs, LOAD_TIME, min_rows=5)
    assert all(undisturbed_night.values())
    assert {
        table.name: values(store.read(table)) for table in nightly.NIGHTLY_TABLES
    } == undisturbed_night


def test_failed_quality_check_skips_only_trend_model(spark, store, tiny_market):
    inputs = Inputs(spark, tiny_market)
    initialize_history(store, inputs.prices)
    nightly.run_night(store, inputs, LOAD_TIME)
    sizes = index_by(nightly.get_table_sizes(store), "table_name")
    assert {name for name, size in sizes.items() if size["num_rows"] == 0} == {
        "clean_prices",
        "trend_runs",
    }
