import random
import re

import numpy as np
import pytest

from marketloom.llm import decontamination, queries, queries_sql
from marketloom.llm.decontamination import drop_contaminated, find_overlaps, winnow
from marketloom.operators import skew
from tests.compare import assert_tables_equal
from tests.llm.corpora import make_docs_df, sort_rows, prose, run_sql


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_overlaps_brute_force(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words, positions, matched_ids = split_words(text), set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    positions.update(range(start, start + size))
                    matched_ids |= item_ids
        spans = zip(
            sorted(i for i in positions if i - 1 not in positions),
            sorted(i + 1 for i in positions if i + 1 not in positions),
        )
        yield doc_id, len(words), len(positions), list(spans), sorted(
            map(str, matched_ids - {None})
        )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def assert_matches_brute_force(spark, rows, items, window=10, gram=6):
    overlaps = find_overlaps(
        make_docs_df(spark, rows), make_benchmark_df(spark, items), window, gram
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in overlaps]
    assert sort_rows(actual) == sort_rows(
        find_overlaps_brute_force(rows, items, window)
    )


def test_winnow_covers_every_window_and_drops_most_ngrams():
    hashes = np.random.default_rng(0).integers(2**63, size=10_000).astype(np.uint64)
    positions, _ = winnow(hashes, np.ones(10_000, bool), window=10, gram=6)
    assert np.diff(positions).max() <= 5 and len(positions) == pytest.approx(
        10_000 / 3, rel=0.05
    )


@pytest.mark.parametrize("window, gram", [(10, 6), (10, 1), (7, 7)])
def test_overlaps_match_brute_force_on_two_word_vocabulary(spark, window, gram):
    rng = random.Random(gram)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 40)))) for i in range(300)]
    items = [(i, " ".join(rng.choices("ab", k=rng.randint(6, 16)))) for i in range(12)]
    assert_matches_brute_force(spark, rows, items, window, gram)


def make_edge_case_items():
    long_passage = " ".join(prose(99, 200_000).split()[150_000:150_060])
    texts = [
        prose(3, 26).upper(),
        long_passage,
        "ONE",
        "no-id",
        "same " * 30,
        "GRÖSSE",
        "Größe İstanbul",
        None,
        "?!",
    ]
    return [*enumerate(texts, 5), (5, "another text"), (10, "one"), (None, "12 345")]


def test_overlaps_match_brute_force_on_edge_cases(spark, odd):
    assert_matches_brute_force(spark, odd, make_edge_case_items())


def test_overlaps_match_brute_force_when_benchmark_exceeds_broadcast_and_filter_limits(
    spark, odd, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    assert_matches_brute_force(spark, odd, make_edge_case_items())


def test_drop_contaminated_requires_ten_word_overlap(spark):
    words = [f"w{n}" for n in range(30)]
    rows = [
        (1, " ".join(words[3:12])),
        (1, "(" + "-".join(words[3:13]).upper()),
        (None, None),
        (None, None),
    ]
    docs_df = make_docs_df(spark, rows)
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(0, " ".join(words))])
    )
    assert clean_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(
        [rows[0], *rows[2:]]
    )


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, [], [(1, "one")])
    assert_matches_brute_force(spark, [(1, "one")], [])


def test_benchmark_overlaps_match_reference_sql(spark, sample_corpus):
    actual = queries.benchmark_overlaps(spark, sample_corpus).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_tables_equal(actual, run_sql(queries_sql.BENCHMARK_OVERLAPS, sample_corpus))
