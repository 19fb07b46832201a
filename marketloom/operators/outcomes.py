"""Stock price performance over the holding period of each analyst rating."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions.numeric import holding_return, rise_flag
from marketloom.operators.bars import deduplicate_bars
from marketloom.operators.periods import Period, pack_series
from marketloom.operators.skew import SPLITS_PER_TASK, StockSplit, salted_join

RATING_KEY = ("stock", "recom_date", "firm", "to_grade")
# About two million rows per task, at one month of bars per rating.
RATINGS_PER_TASK = 100_000


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings. Those with a null key field, such as firm or grade, cannot be evaluated and are dropped."""
    return ratings.select(*RATING_KEY).dropna().distinct()


def _holding_period() -> Period:
    return Period(F.col("recom_date").cast("date"), F.col("recom_end_date"))


def _join_holding_period_series(
    ratings: DataFrame,
    series: DataFrame,
    months: int,
    hot_rows: int | None,
    tally: Observation | None = None,
) -> DataFrame:
    """Join each rating to every series of its stock that has a bar in the holding period."""
    period = _holding_period()
    distinct_ratings = deduplicate_ratings(ratings)
    if tally:
        distinct_ratings = distinct_ratings.observe(
            tally, F.count("*").alias("num_ratings")
        )
    skew_split = StockSplit.of(ratings, hot_rows or RATINGS_PER_TASK // SPLITS_PER_TASK)
    return (
        salted_join(
            distinct_ratings,
            series,
            ["stock"],
            skew_split.hot_stocks,
            partitions=skew_split.tasks(RATINGS_PER_TASK),
        )
        .withColumn("recom_end_date", F.add_months(period.first_day, months))
        .filter(period.has_bars())
        .withColumns(
            {
                "period_start": period.first_bar()["trade_date"],
                "period_end": period.last_bar()["trade_date"],
            }
        )
    )


def _get_bars_with_open(prices: DataFrame) -> DataFrame:
    return deduplicate_bars(prices, "se", "open_price", "close_price").dropna(
        subset="open_price"
    )


def _pack_bars_with_open(
    prices: DataFrame, keys: Sequence[str], without: Sequence[str] = ()
) -> DataFrame:
    """Pack the bars that have an open price. For non-skewed stocks, deduplication and packing share one shuffle."""
    skew_split = StockSplit.of(prices).gathered()
    return skew_split.apply(
        lambda df: pack_series(
            _get_bars_with_open(df).drop(*without), keys, skew_split.tasks()
        )
    )


def join_holding_period_bars(
    ratings: DataFrame, prices: DataFrame, months: int = 1, hot_rows: int | None = None
) -> DataFrame:
    """Join each rating to every daily bar in its holding period."""
    joined = _join_holding_period_series(
        ratings, _pack_bars_with_open(prices, ["stock"]), months, hot_rows
    )
    trading_period = Period(F.col("period_start"), F.col("period_end"))
    return joined.select("*", F.inline(trading_period.bars())).select(
        schemas.RATING_WINDOWS.names
    )


def rating_outcomes(
    ratings: DataFrame,
    prices: DataFrame,
    months: int = 1,
    hot_rows: int | None = None,
    tally: Observation | None = None,
) -> DataFrame:
    """Compute each rating's return from the first to the last bar of its holding period, per exchange.

    The optional `tally` observation records the number of distinct ratings as `num_ratings`.
    """
    period = _holding_period()
    return (
        _join_holding_period_series(
            ratings,
            _pack_bars_with_open(prices, ["stock", "se"], without=["open_price"]),
            months,
            hot_rows,
            tally,
        )
        .withColumns(
            {
                "start_price": period.first_bar()["close_price"],
                "end_price": period.last_bar()["close_price"],
            }
        )
        .withColumn(
            "growth_rate", holding_return(F.col("start_price"), F.col("end_price"))
        )
        .withColumn("pos_growth", rise_flag(F.col("growth_rate")))
        .select(schemas.RATING_OUTCOMES.names)
    )
