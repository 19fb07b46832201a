"""Reports on analyst grades and the monthly consensus."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.dates import date_parts, day
from marketloom.functions.grades import GRADES_BY_SCORE, grade_score
from marketloom.jobs import nightly, research
from marketloom.operators import consensus, joins
from marketloom.operators.bars import daily_closes
from marketloom.operators.filters import filter_stocks
from marketloom.operators.profiling import count_distinct_by_group, value_counts
from marketloom.plans.study import LOAD_TIME, STUDY_START
from marketloom.plans.trial import create_sandbox_inputs
from marketloom.sources.database import scan_table
from marketloom.sources.inputs import Inputs


def grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per grade and add each grade's score. A null score indicates an unmapped grade."""
    counts = value_counts(Inputs(spark, data_dir).ratings, "to_grade")
    return counts.select(
        "to_grade", grade_score(F.col("to_grade")).alias("grade_score"), "num_records"
    )


def unscored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings with an unmapped grade, to help extend the score mapping."""
    known_grades = [grade for grades in GRADES_BY_SCORE.values() for grade in grades]
    return Inputs(spark, data_dir).ratings.filter(~F.col("to_grade").isin(known_grades))


def ratings_extract(
    spark: SparkSession, data_dir: str, start: date = STUDY_START
) -> DataFrame:
    """Read the study period's ratings from the ratings table by its catalog name."""
    with Inputs(spark, data_dir).in_catalog("analyst_ratings") as table_name:
        return scan_table(spark, table_name, F.col("recom_date") >= day(start))


def firms_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct firms issuing ratings each month, to show when coverage becomes broad enough to use."""
    firm_dates = Inputs(spark, data_dir).ratings.select(
        "firm", date_parts(F.col("recom_date")).alias("given")
    )
    return count_distinct_by_group(
        firm_dates.select("firm", "given.*"), ["year", "month"], "firm", "num_firms"
    )


def monthly_consensus(
    spark: SparkSession, data_dir: str, stocks: Sequence[str] | None = None
) -> DataFrame:
    """Return each stock's monthly analyst consensus: Buy, Neutral or Sell."""
    return filter_stocks(
        research.consensus_table(Inputs(spark, data_dir)).rows(), stocks
    )


def ratings_in_buy_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual ratings that make up each Buy consensus."""
    return consensus.ratings_in_months(Inputs(spark, data_dir).ratings, "Buy")


def consensus_overlay(
    spark: SparkSession, data_dir: str, stocks: Sequence[str] | None = None
) -> DataFrame:
    """Return daily closes with each month's consensus joined on the date of its first rating."""
    inputs = Inputs(spark, data_dir)
    return research.build_validated_overlay(
        filter_stocks(inputs.prices, stocks), filter_stocks(inputs.ratings, stocks)
    )


def unmatched_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consensus rows that the overlay drops because their date has no matching bar."""
    unmatched = consensus.find_unmatched_consensus(
        monthly_consensus(spark, data_dir), Inputs(spark, data_dir).prices
    )
    return unmatched.select(
        "stock", "recom_month", "min_recomms_date", "num_firms", "grade_cat"
    )


def snap_to_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each monthly consensus forward to its stock's next trading day so weekends and gaps don't drop rows."""
    consensus_df = monthly_consensus(spark, data_dir).select(
        "stock", "recom_month", "min_recomms_date", "grade_cat"
    )
    snapped = joins.snap_to_trading_day(
        consensus_df, daily_closes(Inputs(spark, data_dir).prices), "min_recomms_date"
    )
    return snapped.select(
        *consensus_df.columns,
        F.col("trade_date").alias("snapped_date"),
        F.datediff("trade_date", "min_recomms_date").alias("days_moved"),
        "close_price",
    )


def consensus_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the monthly consensus against the next month's price move."""
    closes = daily_closes(Inputs(spark, data_dir).prices)
    return consensus.backtest_consensus(monthly_consensus(spark, data_dir), closes)


def analyst_research_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return each month's consensus before and after a nightly load of ratings and prices, with its outcomes."""
    inputs = create_sandbox_inputs(spark, data_dir)
    nightly.refresh_analyst_research(inputs, run_time)
    updated_consensus = research.consensus_table(inputs).stored()
    outcomes = research.outcomes_table(inputs).stored()
    return consensus.consensus_with_outcomes(
        updated_consensus, monthly_consensus(spark, data_dir), outcomes
    )
