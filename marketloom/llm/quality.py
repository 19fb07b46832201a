"""Weakly supervised document quality classifier (based on Ratner et al. 2016).

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates their
accuracies from their agreement, and the resulting soft labels train a logistic regression on hashed features.
That model can also score documents on which every labelling function abstains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import (
    to_list_array,
    segment_ids,
    releasing_memory,
    segment_sums,
)
from marketloom.llm.frames import clean_text, uniform_hash
from marketloom.llm.quality_signals import FEATURE_BUCKETS, LABELLERS, QualitySignals
from marketloom.llm.texts import list_lengths, iter_row_blocks, split_text_blocks

MIN_SCORE = 0.5
MAX_TRAINING_DOCS = 5_000
# Each labelling function has a prior of 8 correct votes out of 10. Its accuracy is clipped to at least chance level.
PRIOR_RIGHT, PRIOR_VOTES = 8, 10
ACCURACY_RANGE = (0.5, 0.999)
EM_STEPS = 100
GRADIENT_STEPS = 120
LEARNING_RATE = 4.0
MOMENTUM = 0.9


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each text is good, assuming independent labelling errors and ignoring abstentions."""
    return _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labelling function accuracies by EM over distinct vote patterns, weighted by `counts`."""
    accuracies = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(EM_STEPS):
        prob_good = posterior(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * prob_good + (votes < 0) * (1 - prob_good)
        )
        accuracies = np.clip(
            (expected_correct + PRIOR_RIGHT) / (counts @ (votes != 0) + PRIOR_VOTES),
            *ACCURACY_RANGE,
        )
    return accuracies


@dataclass(frozen=True)
class QualityModel:
    """Estimated accuracy per labelling function and logistic regression weight per hash bucket."""

    accuracies: dict[str, float]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        signals = QualitySignals(texts)
        weight_sums = segment_sums(
            self.weights[signals.features()].sum(axis=0), signals.lengths
        )
        return _sigmoid(weight_sums / np.maximum(signals.lengths, 1)) * (
            signals.lengths > 0
        )


def _compute_vote_lists(signals: QualitySignals) -> pa.ListArray:
    return to_list_array(
        signals.votes().ravel(), np.full(len(signals.lengths), len(LABELLERS))
    )


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELLERS))
    )


def _apply_labellers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_row_blocks(batches):
        yield pa.record_batch(
            {
                "draw": block["draw"],
                "votes": _compute_vote_lists(QualitySignals(block["text"])),
            }
        )


def _extract_votes_and_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's votes and its sparse feature vector, normalised by word count."""
    for block in iter_row_blocks(batches):
        signals = QualitySignals(block["text"])
        keys, counts = np.unique(
            segment_ids(signals.lengths) * FEATURE_BUCKETS + signals.features(),
            return_counts=True,
        )
        text_indices, buckets = np.divmod(keys, FEATURE_BUCKETS)
        sizes = np.bincount(text_indices, minlength=len(block))
        yield pa.record_batch(
            {
                "draw": block["draw"],
                "votes": _compute_vote_lists(signals),
                "buckets": to_list_array(buckets.astype(np.int32), sizes),
                "shares": to_list_array(
                    (counts / signals.lengths[text_indices]).astype(np.float32), sizes
                ),
            }
        )


def _fit_scorer(examples: pa.Table, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to confidence-weighted soft labels, using gradient descent with momentum."""
    sizes = list_lengths(examples["buckets"].combine_chunks())
    buckets, values = (
        examples[name].combine_chunks().flatten().to_numpy()
        for name in ("buckets", "shares")
    )
    buckets = buckets.astype(np.intp)
    confidence = np.abs(2 * labels - 1)
    weights = np.zeros(FEATURE_BUCKETS)
    velocity = np.zeros(FEATURE_BUCKETS)
    for _ in range(GRADIENT_STEPS):
        errors = (
            _sigmoid(segment_sums(weights[buckets] * values, sizes)) - labels
        ) * confidence
        gradient = np.bincount(
            buckets, np.repeat(errors, sizes) * values, FEATURE_BUCKETS
        ) / max(confidence.sum(), 1)
        velocity = MOMENTUM * velocity - LEARNING_RATE * gradient
        weights += velocity
    return weights.astype(np.float32)


@releasing_memory()
def train(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Train a quality model using only the `text` column.

    Accuracies are estimated from the votes of all rows, aggregated to one count per vote pattern. The scorer is
    fitted on a hash-based sample of at most `max_docs` distinct texts. If every labelling function abstains on
    every text, the model scores any text that contains words as 0.5.
    """
    texts = docs.select(clean_text().alias("text")).withColumn(
        "draw", uniform_hash("text")
    )
    patterns = (
        texts.mapInArrow(_apply_labellers, "draw double, votes array<tinyint>")
        .groupBy("votes")
        .agg(F.count("*").alias("rows"), F.approx_count_distinct("draw").alias("texts"))
        .toArrow()
    )
    votes, order = np.unique(_vote_matrix(patterns), axis=0, return_index=True)
    accuracies = estimate_accuracies(votes, patterns["rows"].to_numpy()[order])
    sample = texts.filter(
        F.col("draw") < max_docs / max(patterns["texts"].to_numpy().sum().item(), 1)
    ).distinct()
    schema = (
        "draw double, votes array<tinyint>, buckets array<int>, shares array<float>"
    )
    examples = (
        sample.mapInArrow(_extract_votes_and_features, schema)
        .orderBy("draw")
        .limit(max_docs)
        .toArrow()
    )
    weights = _fit_scorer(examples, posterior(_vote_matrix(examples), accuracies))
    return QualityModel(dict(zip(LABELLERS, accuracies.tolist())), weights)


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that a whole text is good quality. Null texts and texts without words score 0."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.scores(block) for block in split_text_blocks(texts)])
        )

    return F.arrow_udf(score_batch, "double")(clean_text(text))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least `min_score`, preserving all columns. A row's score depends only on its text."""
    return docs.filter(quality_score(model) >= min_score)
