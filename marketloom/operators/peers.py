"""Exact top-k correlated peers for each stock, without materializing a row per pair.

Stocks are hashed into blocks sized to fit in a task, and each pair of blocks forms one tile of the correlation
matrix. A task processes its tile in subtiles, each computed with a few matrix products, and keeps only a running
top `k` per stock. Each series is shuffled once per block, and memory per task is bounded.
"""

import math
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.numeric import SCORE_DECIMALS
from marketloom.functions.statistics import has_variation
from marketloom.operators.ranking import score_desc_order
from marketloom.runtime.scratch import materialize
from marketloom.runtime.session import register_pickle_by_value, get_task_count

register_pickle_by_value(__name__)

# About 100 MB: 16,000 stocks with two years of closes.
BLOCK_BARS = 1 << 23
SUBTILE_STOCKS = 1024
_MIN_BLOCK_STOCKS = 8
# If a pair's centered sum of squares over its overlapping days is at most this fraction of the raw sum of
# squares, the matrix formula loses precision to catastrophic cancellation.
_CONDITIONING_THRESHOLD = 1e-4


def _build_close_matrix(series: pa.Table) -> np.ndarray:
    """Build a stock-by-date matrix of close prices, with NaN for missing values."""
    days = series["days"].combine_chunks()
    unique_days, col_idx = np.unique(days.flatten().to_numpy(), return_inverse=True)
    row_idx = np.repeat(np.arange(len(series)), days.value_lengths().to_numpy())
    closes = np.full((len(series), len(unique_days)), np.nan)
    closes[row_idx, col_idx] = series["closes"].combine_chunks().flatten().to_numpy()
    return closes


def _correlate_directly(x: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate `x` with each of `others`, centering each pair on its overlap. Return NaN if either is constant."""
    overlap = ~np.isnan(x + others)
    deviations = []
    for values in (np.where(overlap, x, np.nan), np.where(overlap, others, np.nan)):
        shifted = values - np.nanmin(values, axis=1, keepdims=True)
        deviations.append(
            np.nan_to_num(shifted - np.nanmean(shifted, axis=1, keepdims=True))
        )
    dx, dy = deviations
    return (dx * dy).sum(axis=1) / np.sqrt(
        (dx * dx).sum(axis=1) * (dy * dy).sum(axis=1)
    )


def _correlate_blocks(
    left: np.ndarray, right: np.ndarray, min_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise correlations (NaN if undefined) and overlapping day counts between two blocks."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x, y = (
        np.nan_to_num(block - np.nanmean(block, axis=1, keepdims=True))
        for block in (left, right)
    )
    num_pairs = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sxx = sum_sq_x - sum_x**2 / num_pairs
        syy = sum_sq_y - sum_y**2 / num_pairs
        corr = np.where(
            num_pairs >= min_pairs,
            (x @ y.T - sum_x * sum_y / num_pairs) / np.sqrt(sxx * syy),
            np.nan,
        )
        ill_conditioned = (sxx <= _CONDITIONING_THRESHOLD * sum_sq_x) | (
            syy <= _CONDITIONING_THRESHOLD * sum_sq_y
        )
        ill_conditioned &= num_pairs >= min_pairs
        for row in np.flatnonzero(ill_conditioned.any(axis=1)):
            corr[row, ill_conditioned[row]] = _correlate_directly(
                left[row], right[ill_conditioned[row]]
            )
    return np.clip(corr, -1, 1), num_pairs.astype(np.int64)


class _TopKPeers:
    """Running top `k` peers for each row of a tile, with their correlations and overlapping day counts."""

    def __init__(self, stocks: int, k: int) -> None:
        self.peers = np.zeros((stocks, k), np.int64)
        self.pairs = np.zeros((stocks, k), np.int64)
        self.corr = np.full((stocks, k), np.nan)

    def offer(
        self,
        rows: np.ndarray,
        peers: np.ndarray,
        corr: np.ndarray,
        num_pairs: np.ndarray,
    ) -> None:
        """Merge candidates into the top `k`. Peers arrive in ascending order, so a stable sort breaks ties."""
        score = np.round(np.hstack([self.corr[rows], corr]), SCORE_DECIMALS)
        top_idx = np.argsort(
            np.where(score < 1, -score, np.inf), axis=1, kind="stable"
        )[:, : self.corr.shape[1]]
        for top, new in (
            (self.peers, np.broadcast_to(peers, corr.shape)),
            (self.corr, corr),
            (self.pairs, num_pairs),
        ):
            top[rows] = np.take_along_axis(np.hstack([top[rows], new]), top_idx, axis=1)


def _search_tile(
    tile: pa.Table, k: int, min_pairs: int, subtile_stocks: int
) -> pa.Table:
    """Find each stock's top `k` peers in a tile, using the same correlation for both directions of a pair."""
    tile, top = tile.sort_by("stock"), _TopKPeers(len(tile), k)

    def split_block(block: pa.Scalar) -> list[np.ndarray]:
        rows = np.flatnonzero(tile["block"].to_numpy() == block.as_py())
        return [
            rows[start : start + subtile_stocks]
            for start in range(0, len(rows), subtile_stocks)
        ]

    low, high = tile["low"][0], tile["high"][0]
    subtiles = (
        combinations_with_replacement(split_block(low), 2)
        if low == high
        else product(split_block(low), split_block(high))
    )
    for left, right in subtiles:
        closes = _build_close_matrix(tile.take(np.concatenate([left, right])))
        corr, num_pairs = _correlate_blocks(
            closes[: len(left)], closes[len(left) :], min_pairs
        )
        if left is right:
            corr = (corr + corr.T) / 2
            np.fill_diagonal(corr, np.nan)
        else:
            top.offer(right, left, corr.T, num_pairs.T)
        top.offer(left, right, corr, num_pairs)
    valid_idx = np.nonzero(~np.isnan(top.corr))
    stocks = tile["stock"]
    columns = [
        stocks.take(valid_idx[0]),
        stocks.take(top.peers[valid_idx]),
        top.corr[valid_idx],
        top.pairs[valid_idx],
    ]
    return pa.table(columns, names=["stock", "peer", "close_corr", "num_pairs"])


def _block_count(series: DataFrame, block_bars: int) -> int:
    """Return a block count that bounds tile size and gives every core a tile, unless the blocks would be tiny."""
    num_stocks, num_bars = (
        series.agg(F.count("*"), F.sum(F.size("days"))).fillna(0).first()
    )
    min_blocks = min(
        math.isqrt(2 * series.sparkSession.sparkContext.defaultParallelism),
        num_stocks // _MIN_BLOCK_STOCKS,
    )
    return max(1, min_blocks, math.ceil(num_bars / block_bars))


def _pack_eligible_series(bars: DataFrame, min_pairs: int) -> DataFrame:
    """Collect `days` and `closes` arrays for each non-constant stock with at least `min_pairs` closes."""
    bar = F.struct(F.unix_date("trade_date").alias("day"), "close_price")
    return (
        bars.dropna(subset="close_price")
        .repartition("stock")
        .groupBy("stock")
        .agg(
            F.collect_list(bar).alias("bars"),
            has_variation(F.col("close_price")).alias("moves"),
        )
        .filter((F.size("bars") >= min_pairs) & F.col("moves"))
        .select(
            "stock",
            F.col("bars.day").alias("days"),
            F.col("bars.close_price").alias("closes"),
        )
    )


def find_nearest_peers(
    bars: DataFrame,
    k: int = 25,
    min_pairs: int = 100,
    block_bars: int = BLOCK_BARS,
    subtile_stocks: int = SUBTILE_STOCKS,
) -> DataFrame:
    """Return each stock's top `k` peers by close price correlation over their overlapping days.

    A peer needs at least `min_pairs` overlapping days. Perfectly correlated series are excluded as duplicates.
    """
    series = materialize(_pack_eligible_series(bars, min_pairs))
    num_blocks = _block_count(series, block_bars)
    low = F.least("block", "other")
    high = F.greatest("block", "other")
    tiles = (
        series.withColumn("block", F.pmod(F.hash("stock"), F.lit(num_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {
                "low": low,
                "high": high,
                "tile": (high * (high + 1) / 2 + low).cast("int"),
            }
        )
        .repartitionById(
            min(
                num_blocks * (num_blocks + 1) // 2,
                4 * get_task_count(bars.sparkSession),
            ),
            "tile",
        )
    )

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, min_pairs, subtile_stocks)

    candidates = tiles.groupBy("tile").applyInArrow(
        find_candidates,
        "stock string, peer string, close_corr double, num_pairs bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("stock").orderBy(*score_desc_order("close_corr", "peer"))
    )
    ranked = candidates.select(
        "stock", "peer", rank.alias("rank_no"), "close_corr", "num_pairs"
    )
    return ranked.filter(F.col("rank_no") <= k)
