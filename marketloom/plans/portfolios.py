"""Long-term trends and the rankings and portfolios derived from them."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.jobs import research
from marketloom.jobs.prices import incremental_load
from marketloom.operators import screens
from marketloom.operators.distribution import unpivot_for_describe, describe
from marketloom.operators.filters import filter_dates
from marketloom.operators.indicators import period_growth
from marketloom.operators.joins import enrich_with_tickers, get_index_member_bars
from marketloom.operators.ranking import score_desc_order, rank_rows, top_k
from marketloom.operators.trend import fit_long_term_trends, with_p_values
from marketloom.plans.study import (
    INDEX_GROWTH_END,
    INDEX_GROWTH_START,
    LOAD_TIME,
    STALE_BEFORE,
    STUDY_START,
)
from marketloom.plans.trial import create_sandbox_inputs
from marketloom.runtime.scratch import materialize
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store


def _get_history_fits(data: Inputs, start: date) -> DataFrame:
    return research.fits_table(data, start).rows()


def _get_price_series(data: Inputs, start: date) -> DataFrame:
    return research.indicators_table(data, start).stored() or filter_dates(
        data.prices, start
    )


def history_trend_fits(
    spark: SparkSession, data_dir: str, start: date = STUDY_START
) -> DataFrame:
    """Export the trend fits for each stock's raw price history as CSV and read them back."""
    return research.export_csv(
        Store.temporary(spark),
        "history_fits",
        _get_history_fits(Inputs(spark, data_dir), start),
    )


def long_trend_ranking(
    spark: SparkSession,
    data_dir: str,
    start: date = STUDY_START,
    stale_before: date = STALE_BEFORE,
) -> DataFrame:
    """Rank active stocks by long-term trend: the top 15 by score and the top 10 rising stocks by R-squared."""
    data = Inputs(spark, data_dir)
    metric_cols = [
        "r_squared",
        "coef",
        "wt_coef",
        "start_price",
        "end_price",
        "num_records",
    ]
    fits = materialize(
        fit_long_term_trends(filter_dates(data.prices, start), stale_before).select(
            "stock", *metric_cols
        )
    )
    rankings = enrich_with_tickers(
        screens.build_top_lists(fits, by_score=15, by_fit=10),
        data.tickers,
        ["company_name"],
    )
    return rankings.select(
        "list_name", "rank_no", "stock", "company_name", *metric_cols
    )


def long_trend_significance(
    spark: SparkSession,
    data_dir: str,
    start: date = STUDY_START,
    stale_before: date = STALE_BEFORE,
) -> DataFrame:
    """Compute the p-value of each active stock's long-term trend slope."""
    fits = fit_long_term_trends(
        filter_dates(Inputs(spark, data_dir).prices, start), stale_before
    )
    return with_p_values(fits).select(
        "stock", "r_squared", "coef", "num_records", "p_values"
    )


def whole_share_portfolio(
    spark: SparkSession, data_dir: str, start: date = STUDY_START
) -> DataFrame:
    """Select steadily rising stocks priced at 200 or less and flag those with positive recent returns."""
    data = Inputs(spark, data_dir)
    return screens.whole_share_portfolio(
        _get_history_fits(data, start), _get_price_series(data, start)
    )


def fractional_portfolio(
    spark: SparkSession, data_dir: str, start: date = STUDY_START
) -> DataFrame:
    """Select stocks priced at 200 or more with a steady trend and positive recent returns."""
    data = Inputs(spark, data_dir)
    return screens.fractional_portfolio(
        _get_history_fits(data, start), _get_price_series(data, start)
    )


def portfolio_research_run(
    spark: SparkSession,
    data_dir: str,
    start: date = STUDY_START,
    run_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Build both portfolios before and after a nightly price load, refreshing the stored fits and indicators."""
    sandbox = create_sandbox_inputs(spark, data_dir)
    before = research.run_portfolio_study(sandbox, start).select(
        F.lit(1).alias("run_no"), "*"
    )
    incremental_load(sandbox.store, sandbox.feed, sandbox.tickers, run_time)
    return before.unionByName(
        research.run_portfolio_study(sandbox, start).withColumn("run_no", F.lit(2))
    )


def top_sector_mix(
    spark: SparkSession, data_dir: str, start: date = STUDY_START, k: int = 25
) -> DataFrame:
    """Count stocks per sector among the top `k` by long-term trend score."""
    top_stocks = top_k(
        screens.long_enough(_get_history_fits(Inputs(spark, data_dir), start)),
        score_desc_order("wt_coef"),
        k,
    )
    return screens.count_by_category(top_stocks, ["sector"])


def fit_distribution(
    spark: SparkSession, data_dir: str, start: date = STUDY_START
) -> DataFrame:
    """Compute summary statistics for R-squared and slope across stocks with sufficient history."""
    metric_cols = ["r_squared", "coef"]
    fits = materialize(
        screens.long_enough(_get_history_fits(Inputs(spark, data_dir), start)).select(
            metric_cols
        )
    )
    return describe(
        unpivot_for_describe(fits, metric_cols, "measure"), ["measure"], "value"
    )


def index_growth(
    spark: SparkSession,
    data_dir: str,
    start: date = INDEX_GROWTH_START,
    before: date = INDEX_GROWTH_END,
) -> DataFrame:
    """Rank index members by price growth."""
    data = Inputs(spark, data_dir)
    prices = filter_dates(data.prices, start, before, end_inclusive=False)
    growth = period_growth(
        get_index_member_bars(
            data.members, prices, "open_price", "close_price"
        ).dropna()
    )
    return rank_rows(growth, [growth["growth_rate"].desc_nulls_last(), growth["stock"]])
