import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from marketloom.llm import components, queries
from marketloom.llm.components import connected_components
from marketloom.llm.hamming_join import find_spanning_edges
from marketloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from marketloom.operators import skew
from tests.llm.corpora import make_docs_df, sort_rows, prose


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(edges):
    groups = {}
    for a, b in edges:
        if b not in groups.get(a, ()):
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, groups.values()))


def find_close_pairs(fingerprints, max_distance):
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def reference_groups(rows):
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    for group in find_connected_components(find_close_pairs(fingerprints, 4)):
        min_doc_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        yield [(rows[n][0], f"{fingerprints[n]:016x}", min_doc_id) for n in group]


def make_clustered_fingerprints(seed, n_centres, cluster_size, max_flips):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_centres))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for _ in centres * cluster_size
    )
    return np.unique(
        np.array(
            [centre ^ mask for centre, mask in zip(centres * cluster_size, flip_masks)],
            np.uint64,
        )
    )


def assert_components_match_brute_force(spark, fingerprints, max_distance, **options):
    signed = fingerprints.view(np.int64).tolist()
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})),
        max_distance,
        **options,
    ).collect()
    assert find_connected_components(edges) == find_connected_components(
        (signed[a], signed[b])
        for a, b in find_close_pairs(fingerprints, max_distance)
        if a < b
    )
    return edges


@pytest.mark.parametrize("max_distance", [0, 1, 4, 6])
def test_connects_all_pairs_within_max_distance(spark, max_distance):
    assert_components_match_brute_force(
        spark, make_clustered_fingerprints(max_distance, 1_500, 2, 4), max_distance
    )


def test_splitting_oversized_nodes_in_spark_preserves_connectivity(spark):
    assert_components_match_brute_force(
        spark, make_clustered_fingerprints(0, 1, 120, 7), 4, max_pair_rows=35
    )


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    fingerprints = make_clustered_fingerprints(0, 0, 3_000, 2)
    assert len(assert_components_match_brute_force(spark, fingerprints, 4)) < 5 * len(
        fingerprints
    )


def test_connected_components_handles_chain_star_and_loops(spark):
    chain = random.Random(0).sample(range(1_000, 2_000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300)),
        (-1, -2),
        (-2, -1),
    ]
    actual = connected_components(
        spark.createDataFrame([*edges, (7_000, 7_000)], "a bigint, b bigint")
    ).collect()
    assert (
        find_connected_components(actual) == find_connected_components(edges)
        and len(actual) == 423
        and len({row.component for row in actual}) == 3
    )


def count_jobs_for_chain(spark, length):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        actual = connected_components(
            spark.range(length - 1).selectExpr("id AS a", "id + 1 AS b")
        ).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        sorted(row.node for row in actual) == list(range(length))
        and len({row.component for row in actual}) == 1
    )
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_job_count_does_not_grow_with_chain_length(spark):
    assert count_jobs_for_chain(spark, 2_000) <= count_jobs_for_chain(spark, 10) < 25


@pytest.mark.parametrize("remaining_edges", [0, 8])
def test_connected_components_above_task_and_broadcast_limits(
    spark, monkeypatch, remaining_edges
):
    monkeypatch.setattr(components, "MAX_REMAINING_EDGES", remaining_edges)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 20)
    chain = [f"n{n}" for n in random.Random(1).sample(range(100), 30)]
    edges = [*zip(chain, chain[1:]), *(("hub", f"leaf{n}") for n in range(20))]
    actual = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    assert (
        find_connected_components(actual) == find_connected_components(edges)
        and len(actual) == 51
        and len({row.component for row in actual}) == 2
    )


@pytest.fixture(scope="module")
def rows(odd):
    words = prose(7, 3_000).split()
    near_duplicates = [
        (200 - n, " ".join(words[: 3_000 - 12 * n]).upper()) for n in range(25)
    ]
    return [
        *odd,
        *near_duplicates,
        *((n, prose(8, 30)) for n in range(300, 340)),
        (None, prose(8, 30)),
    ]


def test_groups_edge_case_rows_and_transitive_near_duplicates(spark, rows):
    expected = list(reference_groups(rows))
    assert any(len({row[1] for row in group}) > 3 for group in expected)
    assert sort_rows(
        find_near_duplicate_groups(make_docs_df(spark, rows)).collect()
    ) == sort_rows(sum(expected, []))


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = make_docs_df(spark, rows)
    deduplicated = drop_near_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    assert sort_rows(row[:1] for row in deduplicated) == sort_rows(
        group[0][2:] for group in reference_groups(rows)
    )


def test_deduplication_shuffles_text_column_once(spark, as_if_large, capsys):
    drop_near_duplicates(make_docs_df(spark, [(n, "text") for n in range(5)])).explain(
        "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput.* text#", capsys.readouterr().out)) == 1


def test_empty_input_produces_empty_output(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_sample_corpus_groups_match_reference(spark, sample_corpus):
    rows = (
        queries.read_table(spark, sample_corpus, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.near_duplicate_groups(spark, sample_corpus).collect()
    assert sorted(actual) == sorted(sum(reference_groups(rows), []))
