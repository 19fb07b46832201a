"""Compute each stock's monthly analyst consensus and compare it with prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions.dates import month_start
from marketloom.functions.grades import consensus_label, grade_score
from marketloom.functions.numeric import holding_return, null_as_false
from marketloom.operators.skew import hot_stocks, salted_join

CONSENSUS_KEY = ("stock", "recom_month")
# With fewer firms, the sample is too small to chart or backtest a consensus.
MIN_FIRMS = 3


def score_ratings(ratings: DataFrame) -> DataFrame:
    """Return ratings with their month and numeric grade score."""
    return ratings.select(
        "stock",
        month_start(F.col("recom_date")).alias("recom_month"),
        "recom_date",
        "firm",
        "to_grade",
        grade_score(F.col("to_grade")).alias("grade_score"),
    )


def aggregate_months(scored_ratings: DataFrame, weight: Column) -> DataFrame:
    """Aggregate scored ratings into a monthly consensus, counting each row `weight` times.

    An unscored grade counts as a rating, which lowers the positive share, but is excluded from the mean.
    """
    score, weight = F.col("grade_score"), weight.cast("bigint")

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    monthly_stats = scored_ratings.groupBy(*CONSENSUS_KEY).agg(
        F.min("recom_date").cast("date").alias("min_recomms_date"),
        F.sum(weight).alias("num_recomms"),
        F.count_distinct("firm").alias("num_firms"),
        weighted_count_if(score > 0).alias("pos_recomms"),
        weighted_count_if(score < 0).alias("neg_recomms"),
        F.try_divide(F.sum(score * weight), weighted_count_if(score.isNotNull())).alias(
            "grade_average"
        ),
    )
    return monthly_stats.withColumns(
        {
            "pos_recomms_perc": F.col("pos_recomms") / F.col("num_recomms"),
            "grade_cat": consensus_label(F.col("grade_average")),
        }
    ).select(schemas.CONSENSUS.names)


def monthly_consensus(ratings: DataFrame) -> DataFrame:
    """Return rating counts, the mean score and a Buy, Neutral or Sell label for each stock and month."""
    return aggregate_months(score_ratings(ratings), F.lit(1))


def ratings_in_months(
    ratings: DataFrame, label: str = "Buy", hot_rows: int | None = None
) -> DataFrame:
    """Return all ratings from the stock-months whose consensus matches `label`."""
    matching_months = (
        monthly_consensus(ratings)
        .filter(F.col("grade_cat") == label)
        .select(*CONSENSUS_KEY)
    )
    # Include the input partition id in the salt so that even exact duplicates are spread across tasks.
    scored_ratings = score_ratings(ratings).withColumn("origin", F.spark_partition_id())
    return salted_join(
        scored_ratings,
        matching_months,
        CONSENSUS_KEY,
        hot_stocks(ratings, hot_rows),
        "left_semi",
    ).drop("origin")


def _with_trade_date(consensus: DataFrame) -> DataFrame:
    return consensus.withColumn("trade_date", F.col("min_recomms_date"))


def overlay_consensus(
    bars: DataFrame, consensus: DataFrame, min_firms: int = MIN_FIRMS
) -> DataFrame:
    """Left join daily bars to each month's consensus on the date of its first rating."""
    markers = _with_trade_date(consensus).select(
        "stock", "trade_date", "num_recomms", "num_firms", "grade_average", "grade_cat"
    )
    overlay = bars.join(markers, ["stock", "trade_date"], "left")
    return overlay.withColumn(
        "show_marker", null_as_false(F.col("num_firms") >= min_firms)
    )


def find_unmatched_consensus(consensus: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the consensus rows that `overlay_consensus` drops because the stock has no bar on that date."""
    trading_days = prices.select("stock", "trade_date").distinct()
    return (
        _with_trade_date(consensus)
        .join(trading_days, ["stock", "trade_date"], "left_anti")
        .drop("trade_date")
    )


def next_month_growth(bars: DataFrame) -> DataFrame:
    """Compute each stock's return from the last close of `month` to the last close of the next calendar month."""
    month_ends = (
        bars.dropna(subset="close_price")
        .groupBy("stock", month_start(F.col("trade_date")).alias("month"))
        .agg(F.max_by("close_price", "trade_date").alias("close_price"))
    )
    month_window = Window.partitionBy("stock").orderBy("month")
    is_consecutive = F.lead("month").over(month_window) == F.add_months("month", 1)
    growth = holding_return(
        F.col("close_price"), F.lead("close_price").over(month_window)
    )
    return month_ends.select(
        "stock", "month", F.when(is_consecutive, growth).alias("growth")
    )


def backtest_consensus(
    consensus: DataFrame, bars: DataFrame, min_firms: int = MIN_FIRMS
) -> DataFrame:
    """Summarize next-month returns for each consensus label."""
    forward_returns = next_month_growth(bars).withColumnRenamed("month", "recom_month")
    growth = F.col("growth")
    joined = consensus.filter(F.col("num_firms") >= min_firms).join(
        forward_returns, list(CONSENSUS_KEY), "left"
    )
    return joined.groupBy("grade_cat").agg(
        F.count("*").alias("num_months"),
        F.count(growth).alias("num_measured"),
        F.count_if(growth > 0).alias("num_rises"),
        F.count_if(growth < 0).alias("num_falls"),
        F.try_divide(F.count_if(growth > 0), F.count(growth)).alias("rise_rate"),
        F.avg(growth).alias("avg_growth_rate"),
    )


def consensus_with_outcomes(
    consensus: DataFrame, previous: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Join each stock-month's consensus to its label in the `previous` consensus and its aggregated rating outcomes."""
    outcome_stats = outcomes.groupBy(
        "stock", month_start(F.col("recom_date")).alias("recom_month")
    ).agg(
        F.count("*").alias("num_outcomes"),
        F.count_if(F.col("growth_rate") > 0).alias("num_rises"),
        F.avg("growth_rate").alias("avg_growth_rate"),
    )
    return (
        consensus.select(
            *CONSENSUS_KEY, "num_recomms", "num_firms", "grade_average", "grade_cat"
        )
        .join(
            previous.select(
                *CONSENSUS_KEY, F.col("grade_cat").alias("previous_grade_cat")
            ),
            [*CONSENSUS_KEY],
            "left",
        )
        .join(outcome_stats, [*CONSENSUS_KEY], "left")
        .fillna(0, subset=["num_outcomes", "num_rises"])
    )
