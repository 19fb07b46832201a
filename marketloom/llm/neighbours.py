"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet 2012).

A learned rotation (iterative quantisation, Gong and Lazebnik 2011) maps vectors to binary codes. Each code is
split into m substrings, with one hash table per substring. Codes within r bits of each other have a substring
within r / m bits, so probing the tables finds every code within the Hamming radius. The candidate vectors are
then re-ranked by exact distance.

The index is hash-partitioned by id into segments of bounded size, so no bucket exceeds a segment even under heavy
skew, such as a third of the rows sharing one vector. Queries run against the segments in blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from marketloom.llm.frames import uniform_hash, stored
from marketloom.runtime.session import get_task_count

SUBSTRING_BITS = 16
CODE_BITS = 128
ROTATION_STEPS = 30
MAX_TRAINING_ROWS = 10_000
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.98
# Size limits for a segment or query block, in vector components and in rows.
BLOCK_VALUES = 1 << 21
BLOCK_ROWS = 1 << SUBSTRING_BITS
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, hamming int"


@dataclass(frozen=True)
class Rotation:
    centre: np.ndarray
    matrix: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int) -> Rotation:
        """Fit the rotation by alternating sign quantisation with orthogonal Procrustes updates."""
        centre = sample.sum(axis=0) / max(len(sample), 1)
        centred = sample - centre
        centred /= np.maximum(
            np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(float).tiny
        )
        initial_matrix = np.random.default_rng(0).normal(size=(sample.shape[1], bits))
        matrix = initial_matrix
        for _ in range(ROTATION_STEPS):
            # Regularise with the random initial matrix to fix directions that a small sample leaves undetermined.
            u, _, vt = np.linalg.svd(
                centred.T @ np.sign(centred @ matrix) + 1e-6 * initial_matrix,
                full_matrices=False,
            )
            matrix = u @ vt
        return cls(centre, matrix)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of 16-bit substrings."""
        return np.packbits((vectors - self.centre) @ self.matrix > 0, axis=1).view(
            np.uint16
        )


def _bucket_ids(codes: np.ndarray) -> np.ndarray:
    """Map substrings to bucket ids that are unique across all hash tables."""
    return codes + (np.arange(codes.shape[-1]) << SUBSTRING_BITS)


def build_hash_tables(codes: np.ndarray) -> np.ndarray:
    """Build the hash tables as a flat array of row indices ordered by bucket id."""
    return np.argsort(codes.T, axis=1, kind="stable").astype(np.int32).ravel()


class MultiIndexSearcher:
    """Finds all codes in a segment within a Hamming radius of a query code."""

    def __init__(self, codes: np.ndarray, rows: np.ndarray, radius: int) -> None:
        self._codes = codes
        self._rows = rows
        self._radius = radius
        n_tables = codes.shape[1]
        masks = np.arange(1 << SUBSTRING_BITS)
        bucket_sizes = np.bincount(
            _bucket_ids(codes).ravel(), minlength=n_tables << SUBSTRING_BITS
        )
        self._starts = lengths_to_offsets(bucket_sizes)
        self._is_filled = bucket_sizes > 0
        # No match is missed: a code outside every table's probe radius differs in at least radius + 1 bits.
        flip_masks = [
            masks[np.bitwise_count(masks) <= (radius - table) // n_tables]
            for table in range(n_tables)
        ]
        self._flips = np.concatenate(flip_masks)
        self._flips_per_table = list(map(len, flip_masks))

    def within(self, query_code: np.ndarray) -> np.ndarray:
        probes = np.repeat(_bucket_ids(query_code), self._flips_per_table) ^ self._flips
        buckets = probes[self._is_filled[probes]]
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._rows[
                concat_ranges(
                    self._starts[buckets],
                    self._starts[buckets + 1] - self._starts[buckets],
                )
            ]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            _hamming_distances(self._codes[candidates], query_code) <= self._radius
        ]


def _hamming_distances(codes: np.ndarray, query_code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ query_code).sum(axis=1, dtype=np.int32)


@dataclass(frozen=True)
class VectorIndex:
    """A search index. `segments` is materialised with one row per segment; `radius` is the search radius in bits."""

    rotation: Rotation
    segments: DataFrame
    n_segments: int
    radius: int

    @property
    def dimensions(self) -> int:
        return self.rotation.matrix.shape[0]

    @property
    def bits(self) -> int:
        return self.rotation.matrix.shape[1]


def _is_valid_vector() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(
        _is_valid_vector() & (F.size("embedding") == dimensions)
    )
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return stored(by_id.agg(F.max("embedding").alias("embedding")))


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _block_count(n_rows: int, dimensions: int) -> int:
    return max(
        math.ceil(n_rows * dimensions / BLOCK_VALUES), math.ceil(n_rows / BLOCK_ROWS), 1
    )


def _build_segments(rows: DataFrame, rotation: Rotation, n_segments: int) -> DataFrame:
    def pack_segment(group: pa.Table) -> pa.Table:
        codes = rotation.codes(_to_matrix(group["embedding"], len(rotation.centre)))
        values = group["embedding"].combine_chunks().flatten()
        return pa.table(
            {
                "segment": group["segment"][:1],
                "ids": to_list_array(group["vec_id"].combine_chunks(), [len(group)]),
                "vectors": to_list_array(values, [len(values)]),
                "codes": [codes.tobytes()],
                "tables": [build_hash_tables(codes).tobytes()],
            }
        )

    vector_type = rows.schema["embedding"].dataType.simpleString()
    by_segment = rows.withColumn(
        "segment", F.pmod(F.hash("vec_id"), F.lit(n_segments))
    ).groupBy("segment")
    schema = f"segment int, ids array<bigint>, vectors {vector_type}, codes binary, tables binary"
    return by_segment.applyInArrow(pack_segment, schema)


def _find_nearest(
    index: VectorIndex, queries: DataFrame, k: int, radius: int | None
) -> DataFrame:
    """Find the k nearest neighbours within `radius` (unbounded if None) for valid, materialised `queries`."""
    rotation = index.rotation
    dimensions = index.dimensions

    def search_segment(segment: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            (
                np.empty(0, np.int64),
                np.empty(0, np.int64),
                np.empty(0),
                np.empty(0, np.int32),
            )
        ]
        if len(segment) and len(block):
            ids = segment["ids"][0].values.to_numpy()
            vectors = _to_matrix(segment["vectors"], dimensions)
            codes = np.frombuffer(segment["codes"][0].as_py(), np.uint16).reshape(
                len(ids), -1
            )
            tables = np.frombuffer(segment["tables"][0].as_py(), np.int32)
            searcher = (
                None if radius is None else MultiIndexSearcher(codes, tables, radius)
            )
            query_vectors = _to_matrix(block["embedding"], dimensions)
            for query_id, vector, code in zip(
                block["vec_id"].to_numpy(), query_vectors, rotation.codes(query_vectors)
            ):
                rows = searcher.within(code) if searcher else np.arange(len(ids))
                rows = rows[ids[rows] != query_id]
                distances = np.sqrt(np.square(vectors[rows] - vector).sum(axis=1))
                top_k = np.lexsort([ids[rows], distances])[:k]
                rows = rows[top_k]
                results.append(
                    (
                        np.full(len(rows), query_id),
                        ids[rows],
                        distances[top_k],
                        _hamming_distances(codes[rows], code),
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))),
            ["query_id", "vec_id", "score", "hamming"],
        )

    def replicate_and_group(rows: DataFrame, column_name: str, n_copies: int):
        replicated = rows.withColumn(
            column_name, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        return replicated.repartition(
            get_task_count(rows.sparkSession), "segment", "block"
        ).groupBy("segment", "block")

    n_blocks = _block_count(queries.count(), dimensions)
    blocks = queries.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(n_blocks)))
    cogrouped = replicate_and_group(index.segments, "block", n_blocks).cogroup(
        replicate_and_group(blocks, "segment", index.n_segments)
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    ranked = cogrouped.applyInArrow(search_segment, _SEARCH_RESULT_SCHEMA).select(
        "query_id", rank, "vec_id", "score", "hamming"
    )
    return ranked.filter(F.col("rank") <= k)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = TARGET_RECALL,
    bits: int = CODE_BITS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> VectorIndex:
    """Build an index over all valid (`vec_id`, `embedding`) rows.

    A valid row has a non-null id and a finite, non-zero vector of the most common length with no null elements.
    Rows are deduplicated by id, keeping the maximum vector. The rotation is fitted on at most `max_training_rows`
    rows. Up to `CALIBRATION_QUERIES` of those are then searched exhaustively to select the smallest radius that
    achieves `target_recall` on their true k nearest neighbours.
    """
    if bits <= 0 or bits % SUBSTRING_BITS:
        raise ValueError(
            f"A code must consist of whole substrings of {SUBSTRING_BITS} bits."
        )
    spark = vectors.sparkSession
    dimensions = (
        vectors.filter(_is_valid_vector())
        .agg(F.mode(F.size("embedding"), deterministic=True))
        .first()[0]
        or 1
    )
    rows = _filter_valid_vectors(vectors, dimensions)
    n_rows = rows.count()
    sampled_rows = rows.filter(
        uniform_hash("vec_id") * n_rows < 2 * max_training_rows
    ).orderBy(uniform_hash("vec_id"), "vec_id")
    sample = sampled_rows.limit(max_training_rows).toArrow()
    rotation = Rotation.fit(_to_matrix(sample["embedding"], dimensions), bits)
    n_segments = max(
        _block_count(n_rows, dimensions), spark.sparkContext.defaultParallelism
    )
    index = VectorIndex(
        rotation, stored(_build_segments(rows, rotation, n_segments)), n_segments, bits
    )
    ground_truth = _find_nearest(
        index, spark.createDataFrame(sample[:CALIBRATION_QUERIES], rows.schema), k, None
    )
    distances = ground_truth.select("hamming").toArrow()[0].to_numpy()
    return (
        replace(
            index, radius=int(np.quantile(distances, target_recall, method="higher"))
        )
        if len(distances)
        else index
    )


def search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find the approximate k nearest neighbours of each valid query.

    Returns `query_id`, `rank` (1-based), `vec_id`, `score` and `hamming`. `score` is the double-precision
    Euclidean distance, with ties broken by ascending id. The row with the query's own id is excluded. Queries
    with fewer than k results are retried with a larger radius until it covers all rows.
    """
    pending = _filter_valid_vectors(queries, index.dimensions)
    radius = index.radius
    results = []
    while True:
        neighbours = stored(_find_nearest(index, pending, k, radius))
        completed_ids = neighbours.filter(F.col("rank") == k).select("query_id")
        pending = stored(
            pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if radius >= index.bits or pending.isEmpty():
            return reduce(DataFrame.unionByName, results, neighbours)
        results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
        radius = max(2 * radius, index.bits // 4)


def exact_search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Run a brute-force version of `search`, comparing every query with every row in blocks."""
    return _find_nearest(
        index, _filter_valid_vectors(queries, index.dimensions), k, None
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in `results`, or 1 if `ground_truth` is empty."""
    hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]
