"""Correlate each stock's close prices with a benchmark.

The benchmark series has at most one bar per calendar day, which bounds the broadcast size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numeric import round_score
from marketloom.functions.statistics import correlation
from marketloom.operators.bars import stock_date_window, daily_closes
from marketloom.operators.filters import latest_date
from marketloom.operators.joins import enrich_with_tickers
from marketloom.operators.ranking import score_desc_order, top_k
from marketloom.runtime.scratch import materialize


def _join_benchmark(bars: DataFrame, benchmark: str, join_key: str) -> DataFrame:
    benchmark_closes = bars.filter(F.col("stock") == benchmark).select(
        join_key, F.col("close_price").alias("benchmark_close")
    )
    return bars.join(F.broadcast(benchmark_closes), join_key, "left")


def _correlation_aggs() -> list:
    close = F.col("close_price")
    benchmark_close = F.col("benchmark_close")
    return [
        correlation(close, benchmark_close).alias("close_corr"),
        F.regr_count(close, benchmark_close).alias("num_pairs"),
    ]


def benchmark_corr(prices: DataFrame, benchmark: str) -> DataFrame:
    """Correlate each stock with the benchmark, aligning daily bars by position rather than date.

    This misaligns dates for stocks that listed late or have gaps; `benchmark_corr_by_date` avoids that.
    """
    numbered = daily_closes(prices).withColumn(
        "position", F.row_number().over(stock_date_window())
    )
    stock_stats = (
        _join_benchmark(numbered, benchmark, "position")
        .groupBy("stock")
        .agg(
            *_correlation_aggs(),
            F.max("trade_date").alias("last_date"),
            F.max_by("close_price", "trade_date").alias("last_close"),
            F.count("*").alias("num_records"),
        )
    )
    materialized_stats = materialize(stock_stats)
    peer_stats = materialized_stats.filter(F.col("stock") != benchmark)
    return peer_stats.withColumn(
        "max_date", latest_date(materialized_stats, "last_date")
    ).select(
        "stock",
        "close_corr",
        "num_pairs",
        F.when(F.col("last_date") == F.col("max_date"), F.col("last_close")).alias(
            "latest_close"
        ),
        "max_date",
        "num_records",
    )


def benchmark_corr_by_date(prices: DataFrame, benchmark: str) -> DataFrame:
    """Correlate each stock with the benchmark over the days on which both have a close."""
    is_paired = F.col("close_price").isNotNull() & F.col("benchmark_close").isNotNull()
    paired_date = F.when(is_paired, F.col("trade_date"))
    peer_bars = _join_benchmark(daily_closes(prices), benchmark, "trade_date").filter(
        F.col("stock") != benchmark
    )
    return peer_bars.groupBy("stock").agg(
        *_correlation_aggs(),
        F.min(paired_date).alias("first_date"),
        F.max(paired_date).alias("last_date"),
    )


def top_correlated_peers(
    correlations: DataFrame, tickers: DataFrame, k: int = 25
) -> DataFrame:
    """Return the top `k` rows of `benchmark_corr` with company details, excluding perfect correlations as duplicates."""
    detail_columns = ["company_name", "sector", "industry", "se"]
    top_peers = top_k(
        correlations.filter(round_score(F.col("close_corr")) < 1),
        score_desc_order("close_corr"),
        k,
    )
    return enrich_with_tickers(top_peers, tickers, detail_columns).select(
        "rank_no", "stock", "close_corr", "latest_close", "num_records", *detail_columns
    )
