import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketloom.llm import quality, queries
from marketloom.llm.quality_signals import QualitySignals
from tests.llm.corpora import make_docs_df, prose

# Transformations that turn synthetic prose into low-quality text.
CORRUPTIONS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(words[:2] * 40),
)


def make_low_quality_text(seed):
    return CORRUPTIONS[seed % len(CORRUPTIONS)](prose(seed, 90).split())


def test_estimates_accuracies_from_vote_agreement_alone():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    labels = rng.choice([-1, 1], size=(40_000, 1))
    votes = np.where(rng.random((40_000, 5)) < true_accuracies, labels, -labels) * (
        rng.random((40_000, 5)) < 0.7
    )
    estimates = quality.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    np.testing.assert_allclose(estimates, true_accuracies, atol=0.015)
    is_positive = labels[:, 0] > 0
    assert np.mean(
        (quality.posterior(votes, estimates) > 0.5) == is_positive
    ) > np.mean((votes.sum(axis=1) > 0) == is_positive)


def test_quality_signals_are_computed_per_text():
    signals = QualitySignals(
        pa.array(["a b c a b c", "", "a b c", "THE ## x!!"])
    ).measures()
    assert signals.words.tolist() == [6, 0, 3, 3]
    assert signals.repeats.tolist() == pytest.approx([1 / 6, 0, 0, 0])
    ratios = signals.capitals[3], signals.symbols[3], signals.stacked_marks[3]
    assert ratios == pytest.approx((3 / 8, 2 / 8, 2 / 3))


@pytest.fixture(scope="module")
def model(spark):
    return quality.train(
        make_docs_df(
            spark,
            [
                (n, make_low_quality_text(n) if n % 5 == 0 else prose(n, 3 + n))
                for n in range(300)
            ],
        )
    )


def test_drops_only_low_quality_texts_from_unseen_data(spark, model):
    docs = make_docs_df(
        spark,
        [
            (n, make_low_quality_text(n) if n < 1_040 else prose(n, n - 1_036, "de"))
            for n in range(1_000, 1_100)
        ],
    )
    filtered_df = quality.drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == list(range(1_040, 1_100))


def test_conflicting_labelling_function_is_downweighted(model):
    assert model.accuracies["very_short"] < 0.6 < 0.9 < model.accuracies["many_symbols"]


def test_edge_case_scores_depend_only_on_text(odd, odd_docs):
    scores = odd_docs.select(
        "text", quality.quality_score(quality.train(odd_docs))
    ).collect()
    assert len(scores) == len(odd) and len(set(scores)) == len(
        {text for _, text in odd}
    )
    assert [dict(scores)[text] for text in (None, "", " \t\n ")] == [0, 0, 0]
    assert all(
        dict(scores)[text] > 0.5
        for text in [*(text for _, text in odd[:20]), prose(99, 200_000)]
    )


def test_model_is_independent_of_partitioning_and_row_order(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 5 == 0 else prose(n, 60))
        for n in range(100)
    ]
    base_model = quality.train(make_docs_df(spark, rows, 1), 50)
    reordered_model = quality.train(make_docs_df(spark, rows[::-1], 4), 50)
    assert base_model.accuracies == reordered_model.accuracies and np.array_equal(
        base_model.weights, reordered_model.weights
    )


def test_model_trained_on_empty_input_keeps_texts_with_words(spark, no_docs):
    model = quality.train(no_docs)
    assert quality.drop_low_quality(no_docs, model).count() == 0
    assert (
        quality.drop_low_quality(
            make_docs_df(spark, [(1, "word"), (2, "")]), model
        ).count()
        == 1
    )


def test_predictions_agree_with_unseen_manual_labels(spark, sample_corpus):
    labels_df = queries.read_table(spark, sample_corpus, "labels")
    scored_df = queries.quality_scores(spark, sample_corpus).join(labels_df, "doc_id")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
