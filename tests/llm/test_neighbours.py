import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.llm import queries
from marketloom.llm.neighbours import (
    MultiIndexSearcher,
    Rotation,
    build_hash_tables,
    build_index,
    exact_search,
    recall,
    search,
)


def make_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<float>"
    )
    return vectors_df.withColumns(
        dict.fromkeys(["segment", "block", "rank", "score"], F.lit("clash"))
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9, 26, 64])
def test_probing_finds_all_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    bits = rng.random((3_000, 64)) < rng.random((3_000, 1)) ** 2
    codes = np.packbits(bits, axis=1).view(np.uint16)
    searcher = MultiIndexSearcher(codes, build_hash_tables(codes), radius)
    for row in range(20):
        assert (
            searcher.within(codes[row]).tolist()
            == np.flatnonzero((bits != bits[row]).sum(axis=1) <= radius).tolist()
        )


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(0)
    true_rotation, random_rotation = (
        np.linalg.qr(rng.normal(size=(16, 16)))[0] for _ in range(2)
    )
    sample = rng.choice([-1.0, 1.0], size=(2_000, 16)) @ true_rotation
    learned_rotation = Rotation.fit(sample, 16).matrix
    np.testing.assert_allclose(
        learned_rotation @ learned_rotation.T, np.eye(16), atol=1e-9
    )
    assert (
        np.abs(sample @ learned_rotation).mean()
        > 1.03 * np.abs(sample @ random_rotation).mean()
    )


def test_clustered_vectors_need_small_radius_despite_duplicates(spark):
    rng = np.random.default_rng(1)
    points = (
        5
        + rng.normal(size=(60, 24))[np.arange(3_000) % 59]
        + 0.1 * rng.normal(size=(3_000, 24))
    )
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, max_training_rows=1_000)
    query_df = vectors_df.where("vec_id % 20 = 0")
    assert (
        index.radius < 32
        and recall(search(index, query_df), exact_search(index, query_df)) >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (4, [1.0, 2.0]),
        (-3, [1.0, -2.0]),
        (5, [-2.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 100), (None, [1.0, 0.0])]
    )
    index = replace(build_index(vectors_df), radius=0)
    actual = (
        search(index, vectors_df.where("vec_id = 0 OR vec_id >= 100"))
        .drop("hamming")
        .collect()
    )
    assert sorted(actual) == [(0, 1, 9, 0), (0, 2, -3, 2), (0, 3, 4, 2), (0, 4, 5, 5)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert search(build_index(vectors_df), vectors_df).collect() == []


def test_recall_and_distances_on_sample_embeddings(spark, data_root):
    embeddings = (
        queries.read_table(spark, f"{data_root}/sf0.1", "embeddings")
        .orderBy("vec_id")
        .toPandas()
    )
    points = np.stack(embeddings.embedding).astype(float)
    ids = embeddings.vec_id.to_numpy()
    results = (
        queries.nearest_embeddings(spark, f"{data_root}/sf0.1")
        .orderBy("rank")
        .toPandas()
    )
    recalls = []
    for row in np.flatnonzero(ids % 100 == 0):
        neighbours = results[results.query_id == ids[row]]
        distances = np.linalg.norm(points - points[row], axis=1)
        assert (
            neighbours["rank"].tolist() == list(range(1, 11))
            and neighbours.score.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            neighbours.score,
            distances[np.searchsorted(ids, neighbours.vec_id)],
            rtol=1e-12,
        )
        recalls.append(
            np.isin(neighbours.vec_id, ids[np.argsort(distances)[1:11]]).mean()
        )
    assert np.mean(recalls) >= 0.9
