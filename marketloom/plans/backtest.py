"""Analyst rating backtest reports: outcomes, accuracy, distributions and significance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.grades import MAIN_GRADES
from marketloom.jobs import research
from marketloom.operators import accuracy, distribution, outcomes
from marketloom.operators.filters import filter_dates
from marketloom.operators.significance import anova, tukey_hsd
from marketloom.operators.smoothing import smooth_series
from marketloom.plans.study import RATING_YEAR
from marketloom.runtime.scratch import materialize
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store

# Growth above this is almost always an unadjusted split and would distort the chart scale.
MAX_CHARTED_GROWTH = 5
_GRADE_PAIR_RENAMES = {"group_1": "grade_1", "group_2": "grade_2"}


def _load_outcomes(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Load the stored outcomes table if it is up to date; otherwise compute outcomes, optionally for one year."""
    inputs = Inputs(spark, data_dir)
    if stored := research.outcomes_table(inputs).stored():
        return stored
    if year is None:
        return outcomes.rating_outcomes(inputs.ratings, inputs.prices)
    ratings = filter_dates(
        inputs.ratings, date(year, 1, 1), date(year, 12, 31), column="recom_date"
    )
    return outcomes.rating_outcomes(
        ratings, filter_dates(inputs.prices, date(year, 1, 1), date(year + 1, 1, 31))
    )


def _load_chart_growth(
    spark: SparkSession, data_dir: str, *keys: str, limit: float = MAX_CHARTED_GROWTH
) -> DataFrame:
    main_outcomes = accuracy.filter_by_grades(_load_outcomes(spark, data_dir))
    return main_outcomes.filter(F.col("growth_rate") <= limit).select(
        *keys, "to_grade", "growth_rate"
    )


def rating_price_window(
    spark: SparkSession, data_dir: str, months: int = 1
) -> DataFrame:
    """Join each rating to its stock's daily bars in the holding period and return the stored table."""
    inputs = Inputs(spark, data_dir)
    return research.refresh_rating_windows(
        Store.temporary(spark), inputs.ratings, inputs.prices, months
    )


def rating_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock's growth over the month after each rating and return the stored table."""
    inputs = Inputs(spark, data_dir)
    return research.refresh_outcomes(
        Store.temporary(spark), inputs.ratings, inputs.prices
    )


def accuracy_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the price rose in the month after each common grade."""
    return accuracy.accuracy_by_grade(_load_outcomes(spark, data_dir))


def buy_accuracy_by_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank analyst firms by how often the price rose after their Buy ratings."""
    return accuracy.buy_accuracy_by_firm(_load_outcomes(spark, data_dir))


def sell_accuracy_by_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 firms by how often the price fell after their Sell ratings."""
    return accuracy.sell_accuracy_by_firm(_load_outcomes(spark, data_dir))


def firm_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's rise rate and growth distribution after its Buy, Neutral, Hold and Sell ratings."""
    main_outcomes = accuracy.filter_by_grades(_load_outcomes(spark, data_dir))
    return accuracy.firm_scorecard(
        materialize(main_outcomes.select("firm", "to_grade", "growth_rate"))
    )


def accuracy_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outcomes of each common grade across exchanges."""
    return accuracy.accuracy_by_exchange(_load_outcomes(spark, data_dir))


def most_bought(
    spark: SparkSession, data_dir: str, year: int = RATING_YEAR
) -> DataFrame:
    """Return the 25 stocks with the most Buy ratings in a year."""
    return accuracy.top_buy_rated_stocks(_load_outcomes(spark, data_dir, year), year)


def most_sold(spark: SparkSession, data_dir: str, year: int = RATING_YEAR) -> DataFrame:
    """Return the 20 stocks with the most Sell, Underweight and Underperform ratings in a year."""
    return accuracy.top_sell_rated_stocks(_load_outcomes(spark, data_dir, year), year)


def monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly hit rates of Buy and Sell ratings."""
    return accuracy.monthly_accuracy(_load_outcomes(spark, data_dir))


def smooth_monthly_accuracy(
    spark: SparkSession, data_dir: str, buy_span: float = 0.2, sell_span: float = 0.3
) -> DataFrame:
    """Smooth the monthly hit rates. Sell ratings are rarer, so they use a wider span."""
    span = F.when(F.col("to_grade") == "Buy", buy_span).otherwise(sell_span)
    monthly_rates = monthly_accuracy(spark, data_dir).drop("num_hits")
    return smooth_series(
        monthly_rates, ["to_grade"], "recom_month", "hit_rate", "smooth_rate", span
    )


def grade_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of post-rating growth across Buy, Neutral, Hold and Sell."""
    return anova(
        _load_outcomes(spark, data_dir), "growth_rate", "to_grade", MAIN_GRADES
    )


def firm_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of post-rating growth across Buy, Neutral, Hold and Sell for each firm."""
    return anova(
        _load_outcomes(spark, data_dir),
        "growth_rate",
        "to_grade",
        MAIN_GRADES,
        by=["firm"],
    )


def grade_tukey(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Compare post-rating growth between pairs of grades using Tukey's HSD test."""
    pairs = tukey_hsd(
        _load_outcomes(spark, data_dir),
        "growth_rate",
        "to_grade",
        MAIN_GRADES,
        alpha=alpha,
    )
    return pairs.withColumnsRenamed(_GRADE_PAIR_RENAMES)


def firm_tukey(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Compare post-rating growth between pairs of grades for each firm using Tukey's HSD test."""
    pairs = tukey_hsd(
        _load_outcomes(spark, data_dir),
        "growth_rate",
        "to_grade",
        MAIN_GRADES,
        ["firm"],
        alpha,
    )
    return pairs.withColumnsRenamed(_GRADE_PAIR_RENAMES)


def _describe_growth_by(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    growth = materialize(_load_outcomes(spark, data_dir).select(key, "growth_rate"))
    return distribution.describe(growth, [key], "growth_rate")


def growth_by_grade(
    spark: SparkSession, data_dir: str, more_than: int = 100
) -> DataFrame:
    """Compute summary statistics of one-month growth after each common grade."""
    return _describe_growth_by(spark, data_dir, "to_grade").filter(
        F.col("num_values") > more_than
    )


def growth_by_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate summary statistics for positive and non-positive post-rating growth."""
    return _describe_growth_by(spark, data_dir, "pos_growth")


def growth_density(
    spark: SparkSession, data_dir: str, width: float = 0.02
) -> DataFrame:
    """Compute the density of one-month growth after Buy, Neutral, Hold and Sell ratings."""
    return distribution.density_by_group(
        _load_chart_growth(spark, data_dir), ["to_grade"], "growth_rate", width
    )


def growth_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of one-month growth after Buy, Neutral, Hold and Sell ratings."""
    return distribution.boxplot_stats(
        materialize(_load_chart_growth(spark, data_dir)), ["to_grade"], "growth_rate"
    )


def firm_boxplot(
    spark: SparkSession, data_dir: str, max_growth: float = MAX_CHARTED_GROWTH
) -> DataFrame:
    """Compute box plot statistics per firm and grade for growth up to `max_growth` (`inf` for no limit)."""
    growth = materialize(_load_chart_growth(spark, data_dir, "firm", limit=max_growth))
    return distribution.boxplot_stats(growth, ["firm", "to_grade"], "growth_rate")


def approx_growth_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute approximate growth quartiles per firm and grade in a single pass."""
    valid_outcomes = _load_outcomes(spark, data_dir).dropna(subset="growth_rate")
    quartiles = distribution.approx_quartiles(
        valid_outcomes, ["firm", "to_grade"], "growth_rate", rank_error
    )
    return quartiles.drop("min_value", "max_value")
