"""Language identification using mean-pooled embeddings of hashed subwords (based on Joulin et al. 2017).

The embeddings and a linear softmax classifier are trained jointly with stochastic gradient descent. Held-out
texts are then used to calibrate the probabilities and the confidence threshold below which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    segment_sums,
    chunk_ranges,
)
from marketloom.llm.frames import clean_text, uniform_hash
from marketloom.llm.texts import (
    build_byte_mask,
    dictionary_encode_words,
    list_lengths,
    to_byte_buffers,
    split_words,
    split_text_blocks,
)

UNDETERMINED = "und"
SUBWORD_BYTES = (2, 3, 4, 5)
BUCKET_BITS = 18
MAX_EXCERPT_WORDS = 24
CALIBRATION_BLOCK_WORDS = 1 << 14
_WORD_BYTES = build_byte_mask(rb"[a-z\x80-\xFF]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Padding bucket for subwords that would extend past the end of their word. Its embedding stays zero.
_NO_SUBWORD = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and calibration settings.

    `max_docs` and `max_bytes` limit the labelled sample and are split evenly across languages.

    The rejection threshold is chosen so that at most a `false_rejections` fraction of the correctly classified
    calibration texts fall below it, then clipped to `threshold_range`.
    """

    max_docs: int = 8_000
    max_bytes: int = 16 << 20
    dimensions: int = 16
    steps: int = 300
    batch_size: int = 256
    learning_rate: float = 1.0
    false_rejections: float = 0.002
    threshold_range: tuple[float, float] = (0.55, 0.8)
    seed: int = 0


def _words(texts: pa.Array) -> pa.ListArray:
    return split_words(pc.utf8_lower(texts), _WORD_BYTES)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword hash buckets and the byte length of each `<word>`.

    The bucket array has one row per subword length and one column per byte position.
    """
    data, offsets = to_byte_buffers(pc.binary_join_element_wise(b"<", words, b">", b""))
    byte_lengths = np.diff(offsets)
    remaining_bytes = np.repeat(offsets[1:], byte_lengths) - np.arange(len(data))
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = (
        (byte_windows & np.uint64(256**n - 1)) * _HASH_MULTIPLIER
        >> np.uint64(64 - BUCKET_BITS)
        for n in SUBWORD_BYTES
    )
    return (
        np.stack(
            [
                buckets.view(np.int64) * (remaining_bytes >= n)
                for n, buckets in zip(SUBWORD_BYTES, hashes)
            ]
        ),
        byte_lengths,
    )


def _mean_pool_subwords(weights: np.ndarray, texts: pa.ListArray) -> np.ndarray:
    """Average the subword vectors of each text. `weights` has one column per hash bucket."""
    (words, word_ids), lengths = dictionary_encode_words(texts.flatten()), list_lengths(
        texts
    )
    buckets, byte_lengths = _hash_subwords(words)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(
            segment_sums(values.sum(axis=0), byte_lengths)[word_ids], lengths
        )

    counts = np.maximum(sum_per_text(buckets != _NO_SUBWORD), 1)
    return np.stack([sum_per_text(row[buckets]) / counts for row in weights], axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier.

    Mean pooling and the output layer are both linear, so `bucket_logits` stores the precomputed product of the
    output weights and the embeddings.

    The logits of an n-word text are scaled by `sharpness * n / (n + half_length)`, since an average over few
    words is less reliable.
    """

    languages: tuple[str, ...]
    bucket_logits: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0
    threshold: float = 0.0

    def calibrated(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * lengths / (lengths + self.half_length))[:, None]
        )

    def probabilities(self, texts: pa.ListArray) -> np.ndarray:
        return self.calibrated(
            _mean_pool_subwords(self.bucket_logits, texts), list_lengths(texts)
        )


def _sample_excerpts(
    texts: pa.ListArray, count: int, rng: np.random.Generator
) -> tuple[pa.ListArray, np.ndarray]:
    """Sample short word spans at random positions and return them with the indices of their source texts.

    Excerpts are much harder to classify than full texts.
    """
    lengths = list_lengths(texts)
    source_indices = rng.integers(len(texts), size=count)
    span_lengths = np.minimum(
        np.rint(MAX_EXCERPT_WORDS ** rng.random(count)).astype(np.int64),
        lengths[source_indices],
    )
    starts = lengths_to_offsets(lengths)[source_indices] + rng.integers(
        lengths[source_indices] - span_lengths + 1
    )
    return (
        to_list_array(
            texts.flatten().take(concat_ranges(starts, span_lengths)), span_lengths
        ),
        source_indices,
    )


def _fit_bucket_logits(
    texts: pa.ListArray, labels: np.ndarray, n_languages: int, training: TrainingConfig
) -> np.ndarray:
    """Train the embeddings and output layer with SGD and return the per-bucket logits.

    Embeddings are zero-initialized, so subwords unseen in training contribute nothing to any language's logit.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((training.dimensions, 1 << BUCKET_BITS), np.float32)
    output_weights = rng.normal(size=(n_languages, training.dimensions)) / np.sqrt(
        training.dimensions
    )
    for learning_rate in np.linspace(
        training.learning_rate, 0, training.steps, endpoint=False
    ):
        batch, source_indices = _sample_excerpts(texts, training.batch_size, rng)
        buckets_by_byte, byte_lengths = _hash_subwords(batch.flatten())
        is_subword = buckets_by_byte.T != _NO_SUBWORD
        counts = segment_sums(
            is_subword.sum(axis=1),
            segment_sums(byte_lengths, list_lengths(batch), np.int64),
            np.int64,
        )
        buckets, divisor = buckets_by_byte.T[is_subword], np.maximum(counts, 1)
        hidden = (
            np.stack([segment_sums(row[buckets], counts) for row in embeddings])
            / divisor
        )
        errors = (
            _softmax((output_weights @ hidden).T)
            - np.eye(n_languages)[labels[source_indices]]
        )
        for row, gradient in zip(embeddings, (errors @ output_weights).T / divisor):
            np.subtract.at(
                row,
                buckets,
                np.repeat((learning_rate * gradient).astype(np.float32), counts),
            )
        output_weights -= learning_rate * (hidden @ errors).T / training.batch_size
    return output_weights.astype(np.float32) @ embeddings


def _calibrate(
    model: LanguageIdentifier,
    texts: pa.ListArray,
    labels: np.ndarray,
    training: TrainingConfig,
) -> LanguageIdentifier:
    excerpts, source_indices = _sample_excerpts(
        texts, 4 * len(texts) + 500, np.random.default_rng(training.seed + 1)
    )
    examples = pa.concat_arrays([texts, excerpts])
    true_labels = np.append(labels, labels[source_indices])
    lengths = list_lengths(examples)
    chunks = chunk_ranges(lengths, CALIBRATION_BLOCK_WORDS)
    logits = np.vstack(
        [
            _mean_pool_subwords(model.bucket_logits, examples[start:stop])
            for start, stop in chunks
        ]
    )
    # Label smoothing (Platt 1999) keeps the scale finite when every example is classified correctly.
    targets = (np.eye(len(model.languages))[true_labels] * len(true_labels) + 1) / (
        len(true_labels) + len(model.languages)
    )
    grid = product(np.geomspace(0.25, 8, 21).tolist(), (0.25, 1.0, 2.0, 4.0, 8.0))
    model = max(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in grid
        ),
        key=lambda candidate: (
            targets * np.log(candidate.calibrated(logits, lengths) + 1e-12)
        ).sum(),
    )
    full_text_probs = model.calibrated(logits, lengths)[: len(texts)]
    correct_scores = np.sort(
        full_text_probs.max(axis=1)[full_text_probs.argmax(axis=1) == labels]
    )
    threshold = (
        correct_scores[int(training.false_rejections * len(correct_scores))]
        if len(correct_scores)
        else 0
    )
    return replace(
        model, threshold=float(np.clip(threshold, *training.threshold_range))
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_labelled_docs(docs: DataFrame, training: TrainingConfig) -> pa.Table:
    """Sample distinct texts by hash, stratified by language, up to each language's document and byte quota."""
    labelled_df = (
        docs.select(
            F.col("lang").cast("string").alias("lang"), clean_text().alias("text")
        )
        .filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
        .withColumn("draw", uniform_hash("text"))
    )
    counts_df = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    language_counts = counts_df.limit(training.max_docs + 1).toArrow()
    if len(language_counts) > training.max_docs:
        raise ValueError("There are more languages than the sample may have documents.")
    max_docs, max_bytes = (
        limit // max(len(language_counts), 1)
        for limit in (training.max_docs, training.max_bytes)
    )
    candidates_df = labelled_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(language_counts)), "lang"
    )
    candidates_df = candidates_df.filter(
        F.col("draw") * F.col("texts") < 1.25 * max_docs + 20
    ).distinct()
    language_window = Window.partitionBy("lang").orderBy("draw", "text")
    ranked_df = candidates_df.filter(F.octet_length("text") <= max_bytes).withColumns(
        {
            "number": F.row_number().over(language_window),
            "bytes": F.sum(F.octet_length("text")).over(language_window),
        }
    )
    sample_df = ranked_df.filter(
        (F.col("number") <= max_docs) & (F.col("bytes") <= max_bytes)
    )
    return (
        sample_df.select("lang", "number", "text")
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )


@releasing_memory()
def train(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train on rows with a `lang` and a `text` containing a letter, holding out every fifth text for calibration.

    If there are no such rows, the model labels every text as undetermined but accepts any that contains a letter.
    """
    sample = _sample_labelled_docs(docs, training)
    if not len(sample):
        return LanguageIdentifier((), np.zeros((0, 0), np.float32))
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = pa.concat_arrays(
        [_words(chunk) for chunk in split_text_blocks(sample["text"].combine_chunks())]
    )
    holdout_mask = sample["number"].to_numpy() % 5 == 0
    logits = _fit_bucket_logits(
        texts.filter(~holdout_mask), labels[~holdout_mask], len(languages), training
    )
    calibration_mask = holdout_mask if holdout_mask.any() else ~holdout_mask
    return _calibrate(
        LanguageIdentifier(tuple(languages), logits),
        texts.filter(calibration_mask),
        labels[calibration_mask],
        training,
    )


def identify_language(model: LanguageIdentifier, text: Column | str = "text") -> Column:
    """Return a struct with the full text's most likely `lang`, its probability `score` and an `accepted` flag.

    A text that is null or contains no letters is undetermined, scores 0 and is rejected. Ties between languages
    are broken alphabetically.
    """

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = np.vstack(
            [model.probabilities(_words(chunk)) for chunk in split_text_blocks(texts)]
        )
        top_languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return pa.record_batch(
            {"lang": top_languages, "score": probabilities.max(axis=1)}
        ).to_struct_array()

    text = clean_text(text)
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
    )
    prediction = (
        F.arrow_udf(predict, "lang string, score double")(text)
        if model.languages
        else undetermined
    )
    result = prediction.withField("accepted", prediction["score"] >= model.threshold)
    return F.when(_has_letter(text), result).otherwise(
        undetermined.withField("accepted", F.lit(False))
    )


def drop_unidentified(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Keep only the rows whose text `identify_language` accepts, leaving all columns unchanged."""
    return docs.filter(identify_language(model)["accepted"])
