"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken 2003).

In each window of words, the k-gram with the smallest hash is selected as a fingerprint. Identical windows select
the same k-gram, so joining document and benchmark fingerprints finds every shared window. Each match is
then extended word by word in both directions, which also rules out hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.arrays import to_list_array, segment_ids, concat_ranges, mix_hash64
from marketloom.llm.frames import (
    clean_text,
    row_key,
    salted_join,
    stored,
    unique_column_name,
)
from marketloom.llm.texts import (
    build_byte_mask,
    dictionary_encode_words,
    hash_words,
    list_lengths,
    iter_row_blocks,
    split_words,
)
from marketloom.operators.skew import broadcast_if_small, fits_broadcast

WINDOW_WORDS = 10
GRAM_WORDS = 6
# Digits, lowercase ASCII letters and all non-ASCII bytes.
WORD_BYTES = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
FILTER_BITS_PER_HASH = 256
MAX_FILTER_BITS = 1 << 28
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_FINGERPRINT_SCHEMA = "n_words bigint, prints array<struct<hash:bigint, window:int, position:bigint, context:array<string>>>"


@dataclass(frozen=True)
class _BloomFilter:
    """A size-bounded Bloom filter. Purely an optimization that drops non-matching fingerprints before the join."""

    words: np.ndarray

    @classmethod
    def of(cls, prints: DataFrame, count: int) -> _BloomFilter:
        n_bits = min(
            1 << (FILTER_BITS_PER_HASH * (count + 1)).bit_length(), MAX_FILTER_BITS
        )
        hash_halves = F.array(F.col("hash"), F.shiftrightunsigned("hash", 32))
        bits = prints.select(F.explode(hash_halves).alias("half")).select(
            F.col("half").bitwiseAND(n_bits - 1).alias("bit")
        )
        nonzero_words = (
            bits.groupBy(F.shiftright("bit", 6))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bits = np.stack([hashes, hashes >> 32]) & (64 * len(self.words) - 1)
        return (self.words[bits >> 6] >> (bits & 63) & 1).all(axis=0)


def winnow(
    hashes: np.ndarray, is_window_start: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams with the minimum hash in at least one window, including ties."""
    n_windows = max(len(hashes) - window + 1, 0)
    n_grams = max(len(hashes) - gram + 1, 0)
    grams = np.full(n_grams, window, np.uint64)
    for offset in range(gram):
        grams *= _HASH_BASE
        grams += hashes[offset : offset + n_grams]
    shifted = [
        grams[offset : offset + n_windows] for offset in range(window - gram + 1)
    ]
    min_hashes = np.minimum.reduce(shifted)
    is_selected = np.zeros(n_grams, bool)
    for offset, candidates in enumerate(shifted):
        is_selected[offset : offset + n_windows] |= (
            candidates == min_hashes
        ) & is_window_start[:n_windows]
    positions = np.flatnonzero(is_selected)
    return positions, mix_hash64(grams[positions]).view(np.int64)


def _fingerprint_batches(
    grams: Mapping[int, int],
    wanted: _BloomFilter | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fingerprint texts for each window length in `grams`, attaching the context words an enclosing window could cover.

    Document fingerprints are prefiltered with the Bloom filter `wanted`. If it is None, the texts are treated as
    benchmark items, and each uses only the longest window length that fits.
    """
    for block in iter_row_blocks(batches):
        words = split_words(pc.ascii_lower(block["text"]), WORD_BYTES)
        lengths, (vocabulary, word_ids) = list_lengths(words), dictionary_encode_words(
            words.flatten()
        )
        hashes = hash_words(vocabulary)[word_ids]
        text_ids = segment_ids(lengths)
        positions = concat_ranges(0, lengths)
        remaining, results = lengths[text_ids] - positions, []
        for window, gram in grams.items():
            is_window_start = remaining >= window
            if wanted is None and window < max(grams):
                is_window_start &= lengths[text_ids] == window
            starts, prints = winnow(hashes, is_window_start, window, gram)
            if wanted is not None:
                starts, prints = np.compress(
                    wanted.may_hold(prints), [starts, prints], axis=1
                )
            offsets = np.arange(gram - window, window)
            out_of_bounds = (offsets < -positions[starts, None]) | (
                offsets >= remaining[starts, None]
            )
            context = words.values.take(
                pa.array(
                    (starts[:, None] + offsets * ~out_of_bounds).ravel(),
                    mask=out_of_bounds.ravel(),
                )
            )
            fields = {
                "hash": prints,
                "window": np.full(len(starts), window, np.int32),
                "position": positions[starts],
                "context": to_list_array(
                    context.cast(pa.string()), np.full(len(starts), len(offsets))
                ),
            }
            results.append(
                (text_ids[starts], pa.record_batch(fields).to_struct_array())
            )
        row_indices = np.concatenate([row_indices for row_indices, _ in results])
        sorted_fingerprints = pa.concat_arrays([prints for _, prints in results]).take(
            np.argsort(row_indices, kind="stable")
        )
        fingerprint_lists = to_list_array(
            sorted_fingerprints, np.bincount(row_indices, minlength=len(block))
        )
        yield pa.record_batch(
            {"key": block["key"], "n_words": lengths, "prints": fingerprint_lists}
        )


def _common_prefix_length(same: Column) -> Column:
    return F.array_position(F.array_append(same, False), False) - 1


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each matched k-gram in both directions while the words match, and keep spans at least one window long."""
    same = F.zip_with(
        "context",
        "item_context",
        lambda doc_word, item_word: F.coalesce(doc_word == item_word, F.lit(False)),
    )
    left_context_size = F.size("same") - F.col("window")
    spans = matches.withColumn("same", same).select(
        "key",
        "item_ids",
        "window",
        (
            F.col("position")
            - _common_prefix_length(F.reverse(F.slice("same", 1, left_context_size)))
        ).alias("start"),
        (
            F.col("position")
            + _common_prefix_length(
                F.slice("same", left_context_size + 1, F.col("window"))
            )
        ).alias("stop"),
    )
    return spans.filter(F.col("stop") - F.col("start") >= F.col("window")).drop(
        "window"
    )


def _find_matching_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `n_words`, and the spans [`start`, `stop`) that match the benchmark's `item_ids`."""
    if not 1 <= gram_words <= window_words:
        raise ValueError(
            "A k-gram must have at least one word, and no more than a window."
        )
    grams = {window: min(gram_words, window) for window in range(1, window_words + 1)}
    items = benchmark.select(
        F.col("item_id").cast("string").alias("key"), clean_text().alias("text")
    )
    item_fingerprints = stored(
        items.mapInArrow(
            partial(_fingerprint_batches, grams, None),
            f"key string, {_FINGERPRINT_SCHEMA}",
        )
        .select("key", F.inline("prints"))
        .groupBy(
            "hash",
            F.col("window").alias("item_window"),
            F.col("context").alias("item_context"),
        )
        .agg(F.sort_array(F.collect_set("key")).alias("item_ids"))
    )
    counts = {window_words: 0} | dict(
        item_fingerprints.groupBy("item_window").count().collect()
    )
    n_fingerprints = sum(counts.values())
    scan = partial(
        _fingerprint_batches,
        {window: grams[window] for window in counts},
        _BloomFilter.of(item_fingerprints, n_fingerprints),
    )
    texts = docs.select(row_key().alias("key"), clean_text().alias("text"))
    doc_fingerprints = stored(
        texts.mapInArrow(
            scan, f"key struct<doc_id:bigint, text_hash:bigint>, {_FINGERPRINT_SCHEMA}"
        )
    )
    probes = doc_fingerprints.select("key", F.inline("prints"))
    if fits_broadcast(n_fingerprints):
        matches = probes.join(F.broadcast(item_fingerprints), "hash")
    else:
        matches = salted_join(probes, item_fingerprints, "hash", spread_by="key")
    return doc_fingerprints.drop("prints"), _extend_matches(
        matches.filter(F.col("window") == F.col("item_window"))
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find each document's overlap with a benchmark that has `item_id` and `text` columns.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Returns `doc_id`,
    `n_words`, `n_hit` (the number of words in matching windows), `spans` (their merged word ranges, from `start` to
    `stop` exclusive) and `item_ids` (sorted as strings). `gram_words` affects only performance.

    Null text is treated as empty in both inputs. Duplicate rows each get a result. Duplicate item ids are listed
    once, and an item with a null id counts toward matches but is omitted from `item_ids`.
    """
    word_counts, hits = _find_matching_spans(docs, benchmark, window_words, gram_words)
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = F.array_sort(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    merged_spans = (
        hits.distinct()
        .withColumn("after_gap", F.col("start") > previous_max_stop)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), item_ids)
    )
    overlaps = merged_spans.groupBy("key").agg(
        F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        item_ids,
    )
    return word_counts.join(overlaps, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop documents that overlap the benchmark, as defined by `find_overlaps`, preserving all input columns."""
    key = unique_column_name(docs, "key")
    contaminated = stored(
        _find_matching_spans(docs, benchmark, window_words, gram_words)[1]
        .select("key")
        .distinct()
    ).toDF(key)
    excluded_keys = broadcast_if_small(contaminated, contaminated.count())
    return (
        docs.withColumn(key, row_key()).join(excluded_keys, key, "left_anti").drop(key)
    )
