"""Tests for query plan structure and for code paths triggered only by large or skewed data."""

import logging
import re

import pytest
from pyspark.sql import functions as F

from marketloom.market import past_trend_windows
from marketloom.operators import peers, skew
from marketloom.operators.bars import COPIES_PER_CHUNK, deduplicate_bars, number_rows
from marketloom.operators.cleaning import Census, clean_prices
from marketloom.operators.consensus import ratings_in_months
from marketloom.operators.distribution import approx_quartiles
from marketloom.operators.filters import filter_trailing_days
from marketloom.operators.outcomes import rating_outcomes, join_holding_period_bars
from marketloom.operators.ranking import page, rank_rows, sort_rows
from marketloom.operators.skew import StockSplit, hot_stocks, salted_join
from marketloom.operators.trend import (
    fit_by_trading_day,
    trend_report,
    build_trend_reports,
    build_trend_run,
)
from marketloom.plans import (
    audits,
    backtest,
    consensus,
    dashboard,
    portfolios,
    series,
    trend,
)
from marketloom.plans.study import AS_OF, FIRST_RUN, LOAD_TIME
from marketloom.sources.inputs import Inputs
from tests.compare import assert_matches_sql, assert_tables_equal
from tests.rows import make_bar, make_prices_df, values
from tests.statements import STATEMENTS


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_share(df):
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


NUMBERED_COLUMNS = [
    "stock",
    "date_order",
    "day_order",
    "trade_date",
    "refresh_date",
    "close_price",
]
SKEWED_STOCK_CASES = {
    "numbering": (
        lambda inputs: number_rows(StockSplit.of(inputs.prices, 300))
        .rows()
        .select(NUMBERED_COLUMNS),
        series.trading_day_order,
    ),
    "cleaning": (
        lambda inputs: clean_prices(
            filter_trailing_days(inputs.prices, AS_OF), inputs.tickers, hot_rows=45
        ).drop("day_order"),
        trend.clean_price_window,
    ),
    "windows": (
        lambda inputs: join_holding_period_bars(inputs.ratings, inputs.prices, 1, 100),
        backtest.rating_price_window,
    ),
    "outcomes": (
        lambda inputs: rating_outcomes(inputs.ratings, inputs.prices, 1, 100),
        backtest.rating_outcomes,
    ),
    "months": (
        lambda inputs: ratings_in_months(inputs.ratings, "Buy", 100),
        consensus.ratings_in_buy_months,
    ),
    "runs": (
        lambda inputs: build_trend_reports(
            inputs.prices, inputs.tickers, past_trend_windows(FIRST_RUN, AS_OF), 170
        ),
        trend.trend_run_backfill,
    ),
}


@pytest.mark.parametrize("case", SKEWED_STOCK_CASES)
def test_skew_handling_preserves_results(spark, unruly_market, as_if_large, case):
    build, report = SKEWED_STOCK_CASES[case]
    assert_matches_sql(
        build(Inputs(spark, unruly_market)), STATEMENTS[report], unruly_market
    )


def test_skew_handling_preserves_long_run_fits(spark, unruly_market):
    prices = Inputs(spark, unruly_market).prices
    assert_tables_equal(
        fit_by_trading_day(prices, hot_rows=300).toArrow(),
        fit_by_trading_day(prices).toArrow(),
    )


@pytest.mark.parametrize(
    "report",
    [
        portfolios.index_growth,
        portfolios.whole_share_portfolio,
        backtest.firm_boxplot,
        series.index_peers,
        trend.active_stock_prices,
    ],
    ids=lambda report: report.__name__,
)
def test_disabling_broadcast_preserves_results(
    spark, unruly_market, as_if_large, monkeypatch, report
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(report(spark, unruly_market), STATEMENTS[report], unruly_market)


def test_heavily_duplicated_row_is_numbered_across_multiple_tasks(spark, as_if_large):
    copies = 12 * COPIES_PER_CHUNK + 1
    repeats = F.when(F.col("close_price") == 2, copies).otherwise(1)
    distinct_prices = make_prices_df(
        spark,
        [
            make_bar("A", 0, 1.0, loaded=20),
            make_bar("A", 0, 2.0),
            make_bar("A", 1, 3.0),
        ],
    )
    prices = distinct_prices.select(
        "*", F.explode(F.array_repeat(F.lit(0), repeats))
    ).drop("col")
    numbered = number_rows(StockSplit.of(prices)).rows()
    ranges = numbered.groupBy("close_price", "day_order").agg(
        F.min("date_order").alias("first"),
        F.max("date_order").alias("last"),
        F.count_distinct("date_order").alias("n"),
    )
    assert values(ranges) == [
        (1, 1, 1, 1, 1),
        (2, 1, 2, copies + 1, copies),
        (3, 2, copies + 2, copies + 2, 1),
    ]
    assert largest_partition_share(numbered) < 0.4


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(20_000).withColumn(
        "stock", (F.col("id") % 2 * (F.col("id") % 1000)).cast("string")
    )
    lookup = spark.range(900).select(
        F.col("id").cast("string").alias("stock"), F.col("id").alias("detail")
    )
    hot_keys = hot_stocks(df, hot_rows=100)
    assert values(hot_keys.rows, "stock") == ["0"]
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert values(salted_join(df, lookup, ["stock"], hot_keys, how)) == values(
            df.join(lookup, "stock", how)
        )
    assert largest_partition_share(df.join(lookup, "stock")) > 0.5
    assert largest_partition_share(salted_join(df, lookup, ["stock"], hot_keys)) < 0.25


def test_ranks_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(3000).withColumn(
        "score", F.when(F.col("id") % 3 > 0, F.col("id") % 7)
    )
    ranked = rank_rows(df, [F.desc_nulls_last("score"), F.asc("id")])
    sorted_ids = [
        row.id for row in sort_rows(df, ["score", "id"], [False, True]).collect()
    ]
    assert values(ranked, "rank_no", "id") == list(enumerate(sorted_ids, 1))
    assert len(ranked.inputFiles()) == 8


def test_lookup_above_row_limit_is_not_broadcast(
    spark, as_if_large, monkeypatch, capsys
):
    df = spark.range(100)
    assert "BroadcastHashJoin" in get_query_plan(
        df.join(skew.materialize_lookup(spark.range(10)), "id"), capsys
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 9)
    assert "Broadcast" not in get_query_plan(
        df.join(skew.materialize_lookup(spark.range(10)), "id"), capsys
    )


def test_trend_model_avoids_python_udfs_and_pushes_down_date_filter(
    spark, tiny_market, as_if_large, capsys
):
    inputs = Inputs(spark, tiny_market)
    plan = get_query_plan(
        trend_report(
            clean_prices(filter_trailing_days(inputs.prices, AS_OF), inputs.tickers),
            LOAD_TIME,
        ),
        capsys,
    )
    assert not re.search("Python|Arrow|Broadcast|Cartesian", plan)
    price_scans = re.findall(r"price_history.parquet\]\nPushedFilters: (.*)", plan)
    assert price_scans and all(
        "GreaterThanOrEqual(trade_date,2021-12-10)" in scan for scan in price_scans
    )


@pytest.mark.parametrize(
    "report",
    [
        backtest.accuracy_by_exchange,
        backtest.firm_anova,
        consensus.snap_to_trading_day,
        series.moving_average_series,
    ],
    ids=lambda report: report.__name__,
)
def test_plan_avoids_single_partition_broadcast_and_cross_join(
    spark, tiny_market, as_if_large, capsys, report
):
    plan = get_query_plan(report(spark, tiny_market), capsys)
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python|high_price", plan)


@pytest.mark.parametrize(
    "column, reduction",
    [("close_price", "partial_max_by"), ("se", "row_number(), 1, Partial")],
)
def test_deduplicate_bars_reduces_rows_before_shuffle(
    spark, tiny_market, capsys, column, reduction
):
    assert reduction in get_query_plan(
        deduplicate_bars(Inputs(spark, tiny_market).prices, column), capsys
    )


def test_report_filters_are_pushed_down_to_ratings_scan(spark, tiny_market, capsys):
    assert "GreaterThanOrEqual(recom_date,2021-01-01" in get_query_plan(
        backtest.most_bought(spark, tiny_market), capsys
    )
    assert "EqualTo(to_grade,Sell)" in get_query_plan(
        backtest.sell_accuracy_by_firm(spark, tiny_market), capsys
    )


def test_many_hot_keys_are_split_without_inlining_them_in_plan(spark, capsys):
    df = spark.range(60_000).withColumn("stock", (F.col("id") % 20_000).cast("string"))
    hot_keys = hot_stocks(df, hot_rows=2)
    joined = salted_join(df, df.select("stock").distinct(), ["stock"], hot_keys)
    assert (
        hot_keys.rows.filter("pieces = 2").count() == 20_000
        and len(get_query_plan(joined, capsys)) < 20_000
    )
    assert joined.count() == StockSplit.at(df, hot_keys).hot.count() == 60_000


def test_hot_key_threshold_is_relative_to_task_size(spark):
    sizes = spark.range(1_000).select(
        F.col("id").cast("string").alias("stock"), F.lit(50_000).alias("count")
    )
    assert skew.find_hot_stocks(sizes) is None
    assert values(
        skew.find_hot_stocks(sizes.union(spark.sql("SELECT 'big', 25000000"))).rows,
        "stock",
    ) == ["big"]


def test_many_versions_within_one_second_are_numbered_in_slices(spark):
    versions = make_prices_df(spark, [make_bar("A", 0, 1.0)]).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(20_000))).alias("n")
    )
    numbered = number_rows(
        StockSplit.of(versions.withColumn("refresh_date", F.timestamp_micros("n")))
    ).hot
    assert numbered.filter("date_order = n").count() == 20_000
    assert (
        max(
            values(
                spark.read.parquet(*numbered.inputFiles()).groupBy("slice").count(),
                "count",
            )
        )
        < 2_000
    )


def test_trend_run_scans_once_after_stats_and_excludes_company_name_from_sort(
    spark, unruly_market, monkeypatch, capsys
):
    inputs = Inputs(spark, unruly_market)
    recent_prices = filter_trailing_days(inputs.prices, AS_OF)
    plan = get_query_plan(
        build_trend_run(
            recent_prices, Census.of(recent_prices), inputs.tickers, LOAD_TIME
        ),
        capsys,
    )
    assert plan.count("price_history.parquet") == 1 and not re.search(
        r"\) Window\n.*company_name", plan
    )
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 45)
    assert_matches_sql(
        trend.trend_report(spark, unruly_market),
        STATEMENTS[trend.trend_report],
        unruly_market,
    )


@pytest.mark.parametrize(
    "report",
    [dashboard.screener_backtest, backtest.grade_anova],
    ids=lambda r: r.__name__,
)
def test_packed_series_are_not_broadcast_with_auto_broadcast_enabled(
    spark, tiny_market, capsys, report
):
    result = report(spark, tiny_market)
    result.collect()
    assert not re.search(
        r"\) BroadcastExchange\nInput.*bars_before", get_query_plan(result, capsys)
    )


@pytest.mark.parametrize(
    "report", [audits.approx_price_quartiles, backtest.approx_growth_quartiles]
)
def test_approx_quartiles_preserve_scan_parallelism(spark, tiny_market, capsys, report):
    assert ") Coalesce" not in get_query_plan(report(spark, tiny_market), capsys)


def test_approx_quartiles_stay_within_rank_error_on_uneven_sorted_partitions(spark):
    df = spark.range(0, 1_000, numPartitions=20).union(
        spark.range(1_000, 100_000, numPartitions=3)
    )
    result = approx_quartiles(
        df.withColumn("key", F.lit(0)), ["key"], "id", 0.001
    ).first()
    assert result.num_values == 100_000 and result[3:6] == pytest.approx(
        (25_000, 50_000, 75_000), abs=100
    )


def test_deep_pagination_avoids_single_partition(spark, capsys):
    page_df = page(spark.range(5_000), [F.desc("id")], number=400)
    assert not re.search("TakeOrdered|SinglePartition", get_query_plan(page_df, capsys))
    assert values(page_df) == [(rank, 5_000 - rank) for rank in range(3_991, 4_001)]


def test_peer_search_uses_few_blocks_for_large_index(spark):
    two_year_series = spark.range(100_000).select(
        F.array_repeat("id", 530).alias("days")
    )
    assert peers._block_count(two_year_series, peers.BLOCK_BARS) < 8


def test_rating_outcomes_logs_distinct_rating_count(spark, tiny_market, caplog):
    with caplog.at_level(logging.INFO, "marketloom"):
        backtest.rating_outcomes(spark, tiny_market)
    distinct_ratings = (
        Inputs(spark, tiny_market)
        .ratings.select("stock", "recom_date", "firm", "to_grade")
        .dropna()
        .distinct()
    )
    assert f"for {distinct_ratings.count()} distinct ratings" in caplog.text
