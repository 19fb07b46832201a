"""Test that task count grows with table size while task size stays bounded. All symbols and prices are synthetic."""

import uuid

import pytest
from pyspark.sql import functions as F

from marketloom.jobs import research
from marketloom.operators import outcomes, screens, skew
from marketloom.operators.profiling import find_duplicate_rows
from marketloom.operators.trend import history_fits
from marketloom.plans import audits, backtest, consensus, portfolios
from marketloom.sources.inputs import Inputs
from tests.compare import assert_matches_sql
from tests.rows import (
    make_bar,
    make_prices_df,
    make_rating,
    make_ratings_df,
    make_series,
    make_tickers_df,
    values,
)
from tests.statements import STATEMENTS

TASK_ROWS = 200
FITTED_REPORTS = [
    portfolios.long_trend_ranking,
    portfolios.history_trend_fits,
    portfolios.fractional_portfolio,
    portfolios.whole_share_portfolio,
    portfolios.long_trend_significance,
    portfolios.fit_distribution,
    portfolios.top_sector_mix,
]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", TASK_ROWS, raising=False)


def assert_correct_with_small_tasks(spark, report, market):
    """Assert the report matches its reference SQL and a stage runs at least one task per `TASK_ROWS` prices since 2020."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert_matches_sql(report(spark, market), STATEMENTS[report], market)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    max_tasks = max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )
    assert (
        max_tasks * TASK_ROWS
        >= Inputs(spark, market).prices.filter("year(trade_date) >= 2020").count()
    )


def max_rows_per_file(df):
    return df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("report", FITTED_REPORTS, ids=lambda report: report.__name__)
def test_long_term_trend_fits_have_bounded_task_size(
    spark, unruly_market, small_tasks, report
):
    assert_correct_with_small_tasks(spark, report, unruly_market)


def assert_recent_returns_in_small_tasks(
    spark, monkeypatch, build_portfolio, first_close
):
    """Assert no task computes returns for over a third of 60 stocks that gain 1% a day, one of which is a hot key."""
    original_momentum = screens.momentum
    stocks_per_task = []

    def momentum_spy(bars):
        momentum_df = original_momentum(bars)
        stocks_per_task.extend(
            values(momentum_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return momentum_df

    monkeypatch.setattr(screens, "momentum", momentum_spy)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    stocks = [f"S{n}" for n in range(60)]
    closes = [first_close * 1.01**n for n in range(100)]
    prices = make_prices_df(
        spark, *(make_series(stock, closes) for stock in [*stocks, *["S0"] * 9])
    )
    portfolio_df = build_portfolio(
        history_fits(prices, make_tickers_df(spark, *stocks)), prices
    )
    assert values(portfolio_df, "recent_mean_return") == pytest.approx([0.01] * 60)
    assert sum(stocks_per_task) == 60 and max(stocks_per_task) <= 20


def test_recent_returns_below_broadcast_limit_have_bounded_task_size(
    spark, small_tasks, monkeypatch
):
    assert_recent_returns_in_small_tasks(
        spark, monkeypatch, screens.fractional_portfolio, 200.0
    )


def test_recent_returns_above_broadcast_limit_have_bounded_task_size(
    spark, small_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    assert_recent_returns_in_small_tasks(
        spark, monkeypatch, screens.whole_share_portfolio, 20.0
    )


def test_indicator_refresh_has_bounded_task_size(
    spark, unruly_market, small_tasks, tmp_path
):
    indicators_df = research.indicators_table(
        Inputs(spark, unruly_market, str(tmp_path)), None
    ).refresh()
    assert max_rows_per_file(indicators_df) < indicators_df.count() / 3


def test_duplicate_bar_audit_has_bounded_task_size(
    spark, unruly_market, small_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1_000)
    assert_correct_with_small_tasks(spark, audits.duplicate_bars, unruly_market)


def test_hot_key_duplicates_are_counted_across_input_partitions(spark):
    skewed_df = spark.range(30_000, numPartitions=6).crossJoin(
        F.broadcast(make_prices_df(spark, [make_bar("A", 0, None)]))
    )
    history = skewed_df.drop("id").unionByName(
        make_prices_df(spark, make_series("B", [1.0, 2.0]))
    )
    stage = make_prices_df(
        spark,
        make_series("A", [None, 5.0]),
        [make_bar("B", 0, 1.0, loaded=40), make_bar("B", 1, 2.5)],
    )
    actual = values(
        find_duplicate_rows(history, stage),
        "stock",
        "close_price",
        "in_history",
        "in_stage",
        "num_copies",
    )
    assert actual == [("A", None, 30_000, 1, 30_001), ("B", 1.0, 1, 1, 2)]


def test_finds_duplicates_in_tables_without_stock_column(spark):
    duplicates_df = find_duplicate_rows(
        make_tickers_df(spark, "A", "B"), make_tickers_df(spark, "B", "C")
    )
    assert values(duplicates_df, "symbol", "num_copies") == [("B", 2)]


def test_rating_window_write_has_bounded_task_size(
    spark, unruly_market, small_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1_000)
    monkeypatch.setattr(outcomes, "RATINGS_PER_TASK", 100, raising=False)
    windows = backtest.rating_price_window(spark, unruly_market)
    assert_matches_sql(windows, STATEMENTS[backtest.rating_price_window], unruly_market)
    assert max_rows_per_file(windows) < windows.count() / 3


def test_holding_period_join_shuffles_prices_once(spark, capsys):
    prices = make_prices_df(spark, make_series("A", [1.0, 2.0]))
    ratings = make_ratings_df(spark, [make_rating("A", 0, "Buy")])
    windows = outcomes.join_holding_period_bars(ratings, prices)
    windows.explain("formatted")
    shuffles = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if ") Exchange\nInput" in node
    ]
    assert sum("open_price" in node for node in shuffles) == 1
    assert values(windows, "close_price") == [1.0, 2.0]


def test_consensus_overlay_has_bounded_task_size(
    spark, unruly_market, small_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1_000)
    overlay = consensus.consensus_overlay(spark, unruly_market)
    assert_matches_sql(overlay, STATEMENTS[consensus.consensus_overlay], unruly_market)
    assert max_rows_per_file(overlay.filter("stock != 'ZORQ'")) <= TASK_ROWS
