import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import elias_fano, language_model, queries, queries_sql
from marketloom.llm.ngram_trie import CODE_VALUES, quantise
from tests.compare import assert_tables_equal
from tests.llm.corpora import make_docs_df, prose, run_sql

END_TOKEN = b""


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), max_size=300),
    st.lists(st.integers(0, 2**50), max_size=9),
)
def test_elias_fano_round_trips_values_and_finds_successors(gaps, extra_targets):
    values = np.cumsum(gaps, dtype=np.int64)
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    indices, is_equal = encoded.successor(targets)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(100_000 * 300, size=100_000))
    assert 8 * elias_fano.encode(values).nbytes / len(values) < math.log2(300) + 5


def test_quantisation_error_is_smallest_for_high_probabilities():
    probabilities = np.geomspace(1e-15, 1, 10_000)
    errors = np.abs(np.log10(CODE_VALUES[quantise(probabilities)] / probabilities))
    assert errors.max() < 0.07 and errors[probabilities > 0.1].max() < 0.02


class ReferenceModel:
    """Dictionary-based n-gram model with the same smoothing. `stored` is applied to values the tries would quantise."""

    def __init__(
        self,
        texts,
        order,
        stored=lambda value: CODE_VALUES[quantise(value)],
        discount=0.9,
    ):
        self.order = order
        self.stored = stored
        self.discount = discount
        self.counts = Counter(
            ngram[n:]
            for text in texts
            for ngram in self.grams(text)
            for n in range(len(ngram) - 1)
        )
        self.totals = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.kinds = Counter(ngram[:-1] for ngram in self.counts)
        self.ends = Counter(ngram[1] for ngram in self.counts if len(ngram) == 2)
        self.mass = self.ends.total() + 0.5 * (len(self.ends) + 1)

    def grams(self, text):
        tokens = (END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN)
        return [
            tokens[max(stop - self.order, 0) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return self.stored((self.ends[ngram[0]] + 0.5) / self.mass)
        if not (total := self.totals[ngram[:-1]]):
            return self.probability(ngram[1:])
        discounted_prob = (
            self.stored((self.counts[ngram] - self.discount) / total)
            if self.counts[ngram]
            else 0
        )
        return discounted_prob + self.stored(
            self.discount * self.kinds[ngram[:-1]] / total
        ) * self.probability(ngram[1:])

    def score(self, text):
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in Counter(self.grams(text)).items()
        )


def make_small_vocab_texts(seed, vocab):
    rng = random.Random(seed)
    return [" ".join(rng.choices(vocab, k=rng.randint(0, 9))) for _ in range(80)]


def test_smoothed_probabilities_sum_to_one_in_every_context():
    reference = ReferenceModel(make_small_vocab_texts(0, "abcde"), 3, stored=float)
    for context in [
        (END_TOKEN,),
        (END_TOKEN, b"a"),
        (b"a", b"b"),
        (b"new", b"b"),
        (b"a", b"new"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.ends, b"new"]
        ) == pytest.approx(1)


def assert_scores_match_reference(reference, docs, model, **options):
    actual = language_model.score(docs, model, **options).collect()
    expected = sorted(
        (repr(row.doc_id), reference.score(row.text)) for row in docs.collect()
    )
    assert sorted((repr(row.doc_id), row.score) for row in actual) == [
        (doc_id, pytest.approx(score)) for doc_id, score in expected
    ]


@pytest.mark.parametrize("order", [2, 3, 5])
def test_sharded_model_scores_match_reference(spark, folder, order):
    train_texts = make_small_vocab_texts(1, "abcdE")
    unseen_texts = make_small_vocab_texts(2, "aBcdexy")
    language_model.train(
        make_docs_df(spark, enumerate(train_texts)),
        folder,
        order,
        tokens_per_shard=12,
        parcel_bytes=1,
    )
    model = language_model.load(spark, folder)
    assert (
        model.shards - len(model.empty_shards)
        == len(list(Path(folder, "tries").iterdir()))
        > 8
    )
    assert_scores_match_reference(
        ReferenceModel(train_texts, order),
        make_docs_df(spark, enumerate(train_texts + unseen_texts), 5),
        model,
    )


def test_edge_case_scores_match_reference(spark, odd, odd_docs, folder):
    train_rows = [*odd[::2], (0, prose(99, 3_000)), (0, prose(99, 3_000))]
    model = language_model.train(make_docs_df(spark, train_rows), folder)
    assert_scores_match_reference(
        ReferenceModel([text for _, text in train_rows], 3), odd_docs, model
    )


@pytest.mark.parametrize("training", [[], [None, ""]])
def test_trains_on_corpus_without_words(spark, no_docs, folder, training):
    model = language_model.train(make_docs_df(spark, enumerate(training)), folder)
    assert language_model.score(no_docs, model).collect() == []
    assert_scores_match_reference(
        ReferenceModel(training, 3),
        make_docs_df(spark, [(1, None), (2, "two words")]),
        model,
    )


def test_rejects_non_empty_output_directory(no_docs, tmp_path):
    (tmp_path / "tries").mkdir()
    with pytest.raises(FileExistsError):
        language_model.train(no_docs, str(tmp_path))


def test_sample_corpus_scores_match_sql_and_beat_unigram_baseline(spark, sample_corpus):
    scores = queries.language_model_scores(spark, sample_corpus).toArrow()
    assert_tables_equal(
        scores.drop_columns("score"), run_sql(queries_sql.UNIGRAM_SCORES, sample_corpus)
    )
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out.score > held_out.base_score).mean() > 0.9
