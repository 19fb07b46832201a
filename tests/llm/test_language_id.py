import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketloom.llm import language_id, queries
from marketloom.llm.language_id import (
    TrainingConfig,
    drop_unidentified,
    identify_language,
)
from tests.llm.corpora import SYLLABLES, make_docs_df, prose

FAST_TRAINING = TrainingConfig(steps=40)


def make_labelled_rows(seeds, n_words=40):
    return [
        (seed, prose(seed, n_words, lang), lang) for seed in seeds for lang in SYLLABLES
    ]


def predict_languages(docs, model):
    return docs.select(
        "text", F.col("lang").alias("truth"), identify_language(model).alias("guess")
    ).select("*", "guess.*")


@pytest.fixture(scope="module")
def model(spark, odd):
    return language_id.train(
        make_docs_df(spark, [*make_labelled_rows(range(60)), *odd, (0, "123", "xx")]),
        FAST_TRAINING,
    )


def test_identifies_unseen_short_texts_regardless_of_case(spark, model):
    rows = [
        (n, text.upper() if n % 2 else text, lang)
        for n, text, lang in make_labelled_rows(range(100, 200), 6)
    ]
    predictions = predict_languages(make_docs_df(spark, rows), model).toPandas()
    assert model.languages == ("de", "en", "fr")
    assert (
        predictions.lang == predictions.truth
    ).mean() >= 0.99 and predictions.accepted.mean() >= 0.97


def test_unknown_scripts_get_known_label_but_are_rejected(spark, model):
    docs = make_docs_df(
        spark,
        enumerate(
            [
                "совсем другой язык без знакомых слов " * 9,
                "まったく別の言語の文章",
                prose(0, 30),
            ]
        ),
    )
    assert {row.lang for row in predict_languages(docs, model).collect()} <= set(
        model.languages
    )
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns and [
        row.doc_id for row in identified_df.collect()
    ] == [2]


def test_handles_edge_case_rows(odd, odd_docs, model):
    predictions = predict_languages(odd_docs, model).collect()
    assert len(predictions) == len(odd) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.text for row in predictions if row.guess == ("und", 0, False)} == {
        None,
        "",
        " \t\n ",
        "12 345 !!",
    }
    assert max(predictions, key=lambda row: len(row.text or "")).lang == "en"


def test_learns_rare_languages_despite_duplicated_majority_class(spark):
    rows = [*[(0, prose(0, 40), "en")] * 3_000, *make_labelled_rows(range(8))]
    config = TrainingConfig(max_docs=18, steps=40)
    base_model, reordered_model = (
        language_id.train(docs, config)
        for docs in (make_docs_df(spark, rows), make_docs_df(spark, rows[::-1], 1))
    )
    assert np.array_equal(base_model.bucket_logits, reordered_model.bucket_logits)
    assert all(
        row.lang == row.truth
        for row in predict_languages(
            make_docs_df(spark, make_labelled_rows([50])), base_model
        ).collect()
    )


def test_calibration_peak_memory_is_bounded(model):
    texts = pa.array(
        [
            [b"word%d" % (1_000 * text_index + n) for n in range(1_000)]
            for text_index in range(300)
        ]
    )
    tracemalloc.start()
    try:
        language_id._calibrate(model, texts, np.arange(len(texts)) % 3, FAST_TRAINING)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 << 20


def test_model_without_labels_rejects_only_texts_without_letters(spark, no_docs):
    model = language_id.train(no_docs)
    assert drop_unidentified(no_docs, model).count() == 0
    identified_df = drop_unidentified(
        make_docs_df(spark, [(1, "word"), (2, "12")]), model
    )
    assert [row.text for row in identified_df.collect()] == ["word"]


def test_identifies_held_out_sample_documents(spark, sample_corpus):
    docs = queries.read_table(spark, sample_corpus, "documents")
    predictions = (
        queries.document_languages(spark, sample_corpus).join(docs, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == docs.count() and 0.28 < predictions.held_out.mean() < 0.38
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.99 and held_out.accepted.mean() >= 0.99


def test_scores_are_calibrated_on_single_words(spark, sample_corpus):
    docs = queries.read_table(spark, sample_corpus, "documents")
    is_held_out = queries.is_held_out(3)
    words_df = docs.where(is_held_out).select(
        "lang", F.explode(F.slice(F.split("text", " "), 20, 9)).alias("text")
    )
    predictions = predict_languages(
        words_df, language_id.train(docs.where(~is_held_out))
    ).toPandas()
    for score_bin in (
        predictions[predictions.score < 0.8],
        predictions[predictions.score >= 0.8],
    ):
        assert (score_bin.lang == score_bin.truth).mean() == pytest.approx(
            score_bin.score.mean(), abs=0.1
        )
