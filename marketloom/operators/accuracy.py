"""Analyst rating accuracy reports by grade, firm, exchange, stock and month.

All reports read rating outcomes. An outcome with null growth counts as a rating and as a miss.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.dates import month_start
from marketloom.functions.grades import MAIN_GRADES, SELL_GRADES
from marketloom.functions.numeric import fall_flag, rise_flag
from marketloom.operators.distribution import describe
from marketloom.operators.filters import filter_dates
from marketloom.operators.ranking import rank_rows, top_k


def _growth_rise_flag() -> Column:
    return rise_flag(F.col("growth_rate"))


def _growth_fall_flag() -> Column:
    return fall_flag(F.col("growth_rate"))


def _hit_rate_aggs(
    hit_flag: Column, total_col: str, hits_col: str, rate_col: str
) -> list[Column]:
    """Build row count, hit count and hit rate aggregates for a 0/1 flag, aliased to the given names."""
    return [
        F.count("*").alias(total_col),
        F.sum(hit_flag).alias(hits_col),
        (F.sum(hit_flag) / F.count("*")).alias(rate_col),
    ]


def filter_by_grades(
    outcomes: DataFrame, grades: Sequence[str] = MAIN_GRADES
) -> DataFrame:
    """Keep the outcomes whose grade exactly matches one of `grades`."""
    return outcomes.filter(F.col("to_grade").isin(*grades))


def accuracy_by_grade(outcomes: DataFrame, min_ratings: int = 100) -> DataFrame:
    """Compute the rise rate of each grade with at least `min_ratings` ratings, ranked most common first."""
    grade_stats = outcomes.groupBy("to_grade").agg(
        *_hit_rate_aggs(_growth_rise_flag(), "num_recommends", "num_rises", "rise_rate")
    )
    common_grades = grade_stats.filter(F.col("num_recommends") >= min_ratings)
    return rank_rows(
        common_grades, [F.desc("num_recommends"), F.asc("to_grade")], "int"
    )


def buy_accuracy_by_firm(outcomes: DataFrame, count_threshold: int = 100) -> DataFrame:
    """Rank firms with more than `count_threshold` Buy ratings by subsequent rise rate."""
    rate_aggs = _hit_rate_aggs(
        _growth_rise_flag(), "num_recommends", "num_rises", "rise_rate"
    )
    firm_stats = filter_by_grades(outcomes, ["Buy"]).groupBy("firm").agg(*rate_aggs)
    return rank_rows(
        firm_stats.filter(F.col("num_recommends") > count_threshold),
        [F.desc("rise_rate"), F.asc("firm")],
        "int",
    )


def sell_accuracy_by_firm(
    outcomes: DataFrame, min_ratings: int = 30, k: int = 20
) -> DataFrame:
    """Return the top `k` firms by fall rate after a Sell, among those with at least `min_ratings` Sell ratings."""
    rate_aggs = _hit_rate_aggs(
        _growth_fall_flag(), "num_recommends", "num_falls", "fall_rate"
    )
    firm_stats = filter_by_grades(outcomes, ["Sell"]).groupBy("firm").agg(*rate_aggs)
    return top_k(
        firm_stats.filter(F.col("num_recommends") >= min_ratings),
        [F.desc("fall_rate"), F.asc("firm")],
        k,
    )


def firm_scorecard(outcomes: DataFrame) -> DataFrame:
    """Compute rise rate and growth distribution per firm and main grade. Scans `outcomes` more than once."""
    keys = ["firm", "to_grade"]
    main_outcomes = filter_by_grades(outcomes)
    rates = main_outcomes.groupBy(*keys).agg(
        *_hit_rate_aggs(_growth_rise_flag(), "num_recommends", "num_rises", "rise_rate")
    )
    return rates.drop("num_rises").join(
        describe(main_outcomes, keys, "growth_rate"), keys
    )


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, total_col: str
) -> DataFrame:
    """Add the per-key sum of `value_col` as `total_col`. Intended for aggregated data with few rows per key."""
    return df.withColumn(total_col, F.sum(value_col).over(Window.partitionBy(*keys)))


def accuracy_by_exchange(outcomes: DataFrame, min_total: int = 200) -> DataFrame:
    """Compute rise rate and mean growth per exchange, for each grade with at least `min_total` outcomes overall."""
    exchange_stats = outcomes.groupBy("to_grade", "se").agg(
        *_hit_rate_aggs(_growth_rise_flag(), "num_records", "num_rises", "rise_rate"),
        F.avg("growth_rate").alias("avg_growth_rate"),
    )
    return with_group_total(
        exchange_stats, ["to_grade"], "num_records", "grade_total"
    ).filter(F.col("grade_total") >= min_total)


def _top_stocks_by_grades(
    outcomes: DataFrame, year: int, grades: Sequence[str], side: str, k: int
) -> DataFrame:
    hits_col = f"{side}_records"
    rate_col = f"{side}_rate"
    year_outcomes = filter_dates(
        outcomes, date(year, 1, 1), date(year, 12, 31), column="recom_date"
    )
    grade_flag = F.col("to_grade").isin(*grades).cast("int")
    stock_stats = year_outcomes.groupBy("stock").agg(
        *_hit_rate_aggs(grade_flag, "total_records", hits_col, rate_col)
    )
    return top_k(
        stock_stats.select("stock", hits_col, "total_records", rate_col),
        [F.desc(hits_col), F.asc("stock")],
        k,
    )


def top_buy_rated_stocks(outcomes: DataFrame, year: int, k: int = 25) -> DataFrame:
    """Return the `k` stocks with the most Buy ratings in a year."""
    return _top_stocks_by_grades(outcomes, year, ["Buy"], "buy", k)


def top_sell_rated_stocks(outcomes: DataFrame, year: int, k: int = 20) -> DataFrame:
    """Return the `k` stocks with the most sell ratings (any of `SELL_GRADES`) in a year."""
    return _top_stocks_by_grades(outcomes, year, SELL_GRADES, "sell", k)


def monthly_accuracy(outcomes: DataFrame) -> DataFrame:
    """Compute monthly hit rates, where a hit is a rise after a Buy or a fall after a Sell."""
    hit_flag = F.when(F.col("to_grade") == "Buy", _growth_rise_flag()).otherwise(
        _growth_fall_flag()
    )
    return (
        filter_by_grades(outcomes, ["Buy", "Sell"])
        .groupBy("to_grade", month_start(F.col("recom_date")).alias("recom_month"))
        .agg(*_hit_rate_aggs(hit_flag, "num_records", "num_hits", "hit_rate"))
    )
