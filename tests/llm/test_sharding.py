from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketloom.llm import queries, sharding
from marketloom.llm.sharding import (
    find_document,
    plan_shards,
    read_directory,
    read_shards,
    write_shards,
)
from tests.llm.corpora import make_docs_df, sort_rows, prose


def reference_split(rows, max_bytes, shard=1, depth=0):
    size = sum(size for _, size in rows)
    if size <= max_bytes or len({address for address, _ in rows}) == 1:
        return [(shard, depth, len(rows), size)] if rows else []
    children = {2 * shard: [], 2 * shard + 1: []}
    for row in rows:
        children[row[0] >> (sharding.HASH_BITS - depth - 1)].append(row)
    return [
        leaf
        for child, child_rows in children.items()
        for leaf in reference_split(child_rows, max_bytes, child, depth + 1)
    ]


def get_leaf_shards(directory):
    return sorted(tuple(row.values()) for row in directory.to_pylist())


def test_splits_only_oversized_buckets(spark, odd):
    duplicate_id_rows = [(7, prose(n, 20)) for n in range(100)]
    docs = make_docs_df(
        spark,
        [*odd, *duplicate_id_rows, *((n, prose(n, n % 50)) for n in range(100, 400))],
    )
    sizes = docs.select(sharding.address(), sharding.document_bytes()).collect()
    actual = get_leaf_shards(plan_shards(docs, 2_000))
    assert actual == sorted(reference_split(sizes, 2_000))
    assert [count for _, _, count, size in actual if size > 2_000] == [1]


def test_bucket_at_size_limit_is_not_split(spark):
    docs = make_docs_df(spark, [(1, "é"), (2, None)])
    assert (
        get_leaf_shards(plan_shards(docs, 18)) == [(1, 0, 2, 18)]
        and len(plan_shards(docs, 17)) == 2
    )


def test_adding_documents_splits_only_overflowing_shards(spark):
    rows = [(n, prose(n, 30)) for n in range(330)]
    before, after = (
        set(plan_shards(make_docs_df(spark, input_rows), 4_000)["shard"].to_pylist())
        for input_rows in (rows[:300], rows)
    )
    assert before & after and all(
        any(shard >> shift in before for shift in range(9)) for shard in after
    )


def test_edge_case_rows_are_written_once_and_retrievable_by_id(spark, odd_docs, folder):
    write_shards(odd_docs, folder, 1_000)
    written_rows = read_shards(spark, folder).collect()
    assert sort_rows(row[:-1] for row in written_rows) == sort_rows(odd_docs.collect())
    doc_counts = dict(
        read_directory(spark, folder).select("shard", "shard_docs").collect()
    )
    assert Counter(row.shard_ for row in written_rows) == doc_counts
    assert len(list(Path(folder).glob("shards/*/*.parquet"))) == len(doc_counts)
    for doc_id, count in {3: 2, 4: 2, -5: 1, 12_345: 0}.items():
        assert find_document(spark, folder, doc_id).count() == count


def test_empty_input_produces_no_shards(spark, no_docs, folder):
    write_shards(no_docs, folder)
    assert (
        read_shards(spark, folder).count() == read_directory(spark, folder).count() == 0
    )


def test_rejects_plan_exceeding_max_shards(odd_docs, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_SHARDS", 4)
    with pytest.raises(ValueError, match="more than 4 shards"):
        plan_shards(odd_docs, 100)


def test_sample_corpus_shards_are_within_size_limit(spark, sample_corpus):
    assignments_df = queries.document_shards(spark, sample_corpus, max_bytes=200_000)
    shard_stats_df = assignments_df.groupBy("shard", "shard_docs", "shard_bytes").agg(
        F.count_distinct("doc_id"), F.sum("n_bytes")
    )
    assert all(
        row[1:3] == row[3:] and row.shard_bytes <= 200_000
        for row in shard_stats_df.collect()
    )
    assert (
        assignments_df.count()
        == queries.read_table(spark, sample_corpus, "documents").count()
    )
