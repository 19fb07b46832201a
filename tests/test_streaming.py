import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketloom import schemas
from marketloom.jobs.prices import read_appended_rows, initialize_history
from marketloom.operators.consensus import monthly_consensus
from marketloom.plans import streams, streams_sql
from marketloom.sources import tables
from marketloom.sources.store import MAX_UNCOMPACTED_WRITES, Store
from marketloom.streaming import summaries
from marketloom.streaming.landing import read_landing
from marketloom.streaming.prices import stream_price_load, stream_trend_refresh
from marketloom.streaming.summaries import (
    stream_feed_completeness,
    stream_monthly_consensus,
)
from tests.compare import assert_matches_sql
from tests.rows import (
    at,
    make_feed_row,
    make_feed_df,
    as_date,
    make_prices_df,
    make_rating,
    make_ratings_df,
    make_series,
    make_tickers_df,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Append rows to the landing directory and run a query, optionally crashing once between write and checkpoint."""
    landing_dir = str(tmp_path / "landing")
    original_write = Store.write

    def append_and_run(df, start_query, crash_after=None):
        def write_then_crash(self, table, *args, **kwargs):
            original_write(self, table, *args, **kwargs)
            if table is crash_after:
                raise InterruptedError

        df.write.mode("append").parquet(landing_dir)
        if crash_after:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Store, "write", write_then_crash)
                start_query(
                    read_landing(spark, landing_dir, df.schema)
                ).awaitTermination()
        start_query(read_landing(spark, landing_dir, df.schema)).awaitTermination()

    return append_and_run


def test_bars_are_appended_exactly_once_across_crashes_and_redeliveries(
    spark, store, deliver
):
    initialize_history(
        store, make_prices_df(spark, make_series("A", [None], first_day=5))
    )

    def start_query(feed):
        return stream_price_load(store, feed, make_tickers_df(spark, "A"))

    first_batch = [
        make_feed_row("A", 5, 5.0, at(7)),
        make_feed_row("A", 6, 6.0, at(7)),
        make_feed_row("A", 6, 6.5, at(7, 1)),
    ]
    deliver(make_feed_df(spark, first_batch), start_query, crash_after=tables.PRICES)
    deliver(
        make_feed_df(
            spark,
            [
                *first_batch,
                make_feed_row("A", 6, 6.9, at(8)),
                make_feed_row("A", -90, 1.0, at(8)),
            ],
        ),
        start_query,
    )
    assert values(
        read_appended_rows(store), "trade_date", "close_price", "refresh_date"
    ) == [
        (as_date(-90), 1.0, at(8)),
        (as_date(6), 6.0, at(7)),
    ]


def test_later_batch_overwrites_same_nightly_run(spark, store, deliver):
    def start_query(feed):
        return stream_trend_refresh(
            store, feed, make_tickers_df(spark, *"ABC"), min_rows=1
        )

    deliver(
        make_feed_df(spark, [make_feed_row(name, 0, 1.0, at(1)) for name in "AB"]),
        start_query,
        crash_after=tables.TREND_RUNS,
    )
    deliver(make_feed_df(spark, [make_feed_row("C", 0, 1.0, at(1, 1))]), start_query)
    deliver(make_feed_df(spark, [make_feed_row("A", 1, 2.0, at(2))]), start_query)
    assert values(store.read(tables.TREND_RUNS), "model_date", "stock") == [
        (at(1, 1, 30), name) for name in "ABC"
    ]


def test_out_of_order_download_clears_late_symbol(spark, store, deliver):
    def start_query(feed):
        return stream_feed_completeness(store, feed)

    late_rows = [
        make_feed_row("A", 0, 1.0, at(1, 5)),
        make_feed_row("a", 0, 1.0, at(3)),
        make_feed_row("A", None, None, at(1)),
    ]
    deliver(make_feed_df(spark, late_rows), start_query)
    assert values(store.read(tables.FEED_COMPLETENESS)) == [
        (as_date(0), 2, 2, 2, at(1, 5), at(3))
    ]
    deliver(
        make_feed_df(spark, [make_feed_row("A", 0, 1.0, at(1, 4, 59))]),
        start_query,
        crash_after=tables.FEED_COMPLETENESS,
    )
    assert values(store.read(tables.FEED_COMPLETENESS)) == [
        (as_date(0), 3, 2, 1, at(1, 4, 59), at(3))
    ]


def test_late_arriving_rating_updates_its_event_month(spark, store, deliver):
    def start_query(ratings):
        return stream_monthly_consensus(store, ratings)

    initial_rows = [
        make_rating("A", 20, "Buy"),
        make_rating("B", 20, "Buy"),
        make_rating("A", 50, "Hold", firm=None),
    ]
    late_rows = [
        make_rating("A", 1, "Sell"),
        make_rating("A", 1, "Sell"),
        make_rating("A", 2, None, firm="Other"),
    ]
    deliver(make_ratings_df(spark, initial_rows), start_query)
    deliver(
        make_ratings_df(spark, late_rows), start_query, crash_after=tables.CONSENSUS
    )
    assert values(store.read(tables.CONSENSUS)) == values(
        monthly_consensus(make_ratings_df(spark, initial_rows + late_rows))
    )


def test_summaries_need_no_state_store_python_udfs_or_conf_changes(
    spark, store, deliver, capsys
):
    initial_conf = spark.conf.getAll
    deliver(
        make_ratings_df(spark, [make_rating("A", 0, "Buy")]),
        lambda ratings: stream_monthly_consensus(store, ratings),
    )
    assert (
        not Path(store.root, "checkpoints/consensus/state").exists()
        and spark.conf.getAll == initial_conf
    )
    ratings = make_ratings_df(spark, [make_rating("A", 0, "Buy")])
    feed = make_feed_df(spark, [make_feed_row("A", 0, 1.0, at(1))])
    for summary, df in ((summaries.CONSENSUS, ratings), (summaries.COMPLETENESS, feed)):
        summary.summarise(summary.tally(df)).explain()
        assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_many_micro_batches_clean_up_scratch_and_compact_output(spark, store, tmp_path):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i in range(30):
        pq.write_table(
            make_feed_df(spark, [make_feed_row(f"S{i}", 0, 1.0, at(1))]).toArrow(),
            landing_dir / f"{i}.parquet",
        )
    initial_paths = set(scratch_dir.iterdir())
    tickers = make_tickers_df(spark, *(f"S{i}" for i in range(30)))
    feed = read_landing(spark, str(landing_dir), schemas.PRICE_FEED, files_per_batch=1)
    stream_trend_refresh(store, feed, tickers, min_rows=27).awaitTermination()
    assert set(scratch_dir.iterdir()) == initial_paths
    assert (
        store.read(tables.PRICES).count() == store.read(tables.TREND_RUNS).count() == 30
    )
    assert len(store.read(tables.PRICES).inputFiles()) <= MAX_UNCOMPACTED_WRITES


@pytest.mark.parametrize("deliveries", [1, 6])
def test_price_load_is_independent_of_batch_boundaries(
    spark, unruly_market, deliveries
):
    loaded_df = streams.stream_price_load(spark, unruly_market, deliveries)
    assert_matches_sql(loaded_df, streams_sql.NEW_BARS, unruly_market)
