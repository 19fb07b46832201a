"""Distributed training and scoring for a word n-gram model too large for a single machine.

The model uses interpolated absolute discounting with a Kneser-Ney unigram base. The vocabulary is stored as a
table and the n-grams as compact tries (`ngram_trie`), sharded by a hash of the first two words to avoid skew from
frequent words. Nothing is pruned, and neither part is ever collected or broadcast: each document chunk sends its
distinct n-grams to the shards for lookup and gets back two bytes per n-gram and order.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.arrays import (
    distinct_rows,
    lengths_to_offsets,
    pack_integers,
    compress_byte_planes,
    concat_ranges,
    run_start_mask,
    mix_hash64,
    segment_sums,
    unpack_integers,
    decompress_byte_planes,
)
from marketloom.llm.frames import id_and_text, staged, stored, write_table
from marketloom.llm.ngram_trie import (
    CERTAIN,
    CODE_VALUES,
    Trie,
    unseen_ngram_codes,
    build_levels,
    quantise,
    write_trie,
)
from marketloom.llm.parcels import (
    DocumentChunk,
    iter_rows,
    join_lexicon,
    pack_chunks,
    attach_lookup_results,
    word_counts,
    unpack_word_values,
)
from marketloom.llm.texts import split_words
from marketloom.operators.ranking import rank_rows
from marketloom.runtime import folders
from marketloom.runtime.scratch import scratch_scope
from marketloom.runtime.session import get_task_count

# End-of-text token id, also used as the context of a document's first word.
END_TOKEN_ID = 0
# Additive smoothing pseudocount for every unigram, including the unknown word.
PRIOR_COUNT = 0.5
TOKENS_PER_SHARD = 1 << 20
CHUNK_BYTES = 12 << 20
_MESSAGE_SCHEMA = "parcel bigint, shard int, packed array<binary>"


@dataclass(frozen=True)
class NgramModel:
    """Metadata for a trained model. The vocabulary and tries are stored in `folder`.

    Word ids are assigned from 1 in descending count order, so counts are run-length encoded: the run starting at
    `run_ids[i]` has count `run_counts[i]`. A corpus of N tokens has at most sqrt(2N) runs.
    """

    folder: str
    order: int
    discount: float
    n_tokens: int
    n_words: int
    run_ids: list[int]
    run_counts: list[int]
    shards: int
    n_bigrams: int = 0
    empty_shards: Sequence[int] = ()

    @property
    def unknown_id(self) -> int:
        return self.n_words + 1

    def trie_path(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard:08d}.arrow"

    def counts(self, word_ids: np.ndarray) -> np.ndarray:
        return np.array(self.run_counts)[
            np.searchsorted(self.run_ids, word_ids, "right") - 1
        ]

    def smoothed(self, counts: np.ndarray, total: int) -> np.ndarray:
        """Return `counts / total` with additive smoothing over all distinct tokens and the unknown word."""
        return (counts + PRIOR_COUNT) / (
            total + PRIOR_COUNT * (self.n_words + (self.n_tokens > 0) + 1)
        )

    def shard_of(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        hashes = mix_hash64(
            mix_hash64(first_ids).view(np.int64) + second_ids
        ) >> np.uint64(32)
        return (hashes * np.uint64(self.shards) >> np.uint64(32)).astype(
            np.min_scalar_type(self.shards)
        )


def _build_token_chunks(docs: DataFrame, parcel_bytes: int) -> DataFrame:
    return pack_chunks(
        id_and_text(docs),
        lambda texts: split_words(pc.ascii_lower(texts)),
        parcel_bytes,
    )


class _ChunkNgrams:
    """A chunk's tokens and the n-gram starting at each token's predecessor, grouped by shard."""

    def __init__(self, row: pa.StructScalar, model: NgramModel) -> None:
        chunk = DocumentChunk.unpack(row)
        self.docs = chunk.rows
        self.lengths = chunk.lengths + 1
        word_ids = np.append(
            END_TOKEN_ID, unpack_word_values(row, "word_id", model.unknown_id)
        )
        self.ids, self.entries, local_ids = np.unique(
            word_ids, return_index=True, return_inverse=True
        )
        self.tokens = np.insert(
            local_ids[1:].astype(np.int32)[chunk.occurrences],
            np.cumsum(chunk.lengths),
            END_TOKEN_ID,
        )
        columns = [np.roll(self.tokens, 1), self.tokens]
        while len(columns) < model.order:
            columns.append(
                np.where(
                    columns[-1] == END_TOKEN_ID, END_TOKEN_ID, np.roll(columns[-1], -1)
                )
            )
        unique_indices, self.places = distinct_rows(columns)
        self._distinct = [column[unique_indices] for column in columns]
        self._shards = model.shard_of(
            self.ids[self._distinct[0]], self.ids[self._distinct[1]]
        )
        self.by_shard = np.argsort(self._shards, kind="stable")

    def messages(self, chunk_id: int, *extra_columns: np.ndarray) -> pa.RecordBatch:
        """Return one row per shard, with its distinct n-grams packed by column, followed by `extra_columns`."""
        shard_starts = np.flatnonzero(run_start_mask(self._shards[self.by_shard]))
        packed = []
        for indices in np.split(self.by_shard, shard_starts[1:]):
            first_ids, *rest = (self.ids[column[indices]] for column in self._distinct)
            columns = [
                np.diff(first_ids, prepend=0),
                *rest,
                *(column[indices] for column in extra_columns),
            ]
            packed.append([pack_integers(column) for column in columns])
        shards = self._shards[self.by_shard[shard_starts]].astype(np.int32)
        return pa.record_batch(
            {
                "parcel": np.full(len(shards), chunk_id),
                "shard": shards,
                "packed": packed,
            }
        )


def _decode_message(message: pa.StructScalar) -> list[np.ndarray]:
    deltas, *rest = map(unpack_integers, message["packed"].as_py())
    return [np.cumsum(deltas), *rest]


def _emit_ngram_messages(
    model: NgramModel, counted: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_messages(row: pa.StructScalar) -> pa.RecordBatch:
        ngrams = _ChunkNgrams(row, model)
        return ngrams.messages(
            row["parcel"].as_py(), *([np.bincount(ngrams.places)] if counted else [])
        )

    return map(build_messages, iter_rows(batches))


def _merge_ngram_counts(partial_counts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum partial n-gram counts into one sorted table. Clears `partial_counts` in place."""
    *ngrams, counts = map(np.concatenate, zip(*partial_counts))
    partial_counts.clear()
    unique_indices, inverse = distinct_rows(ngrams)
    return [
        *(column[unique_indices] for column in ngrams),
        np.bincount(inverse, counts).astype(np.int64),
    ]


def _build_tries(messages: DataFrame, model: NgramModel) -> DataFrame:
    """Write each shard's trie and return, per shard, how many distinct bigrams begin and end with each word."""

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts, n_unmerged = [], 0
        for message in iter_rows(batches):
            partial_counts.append(_decode_message(message))
            n_unmerged += len(partial_counts[-1][0])
            # Merge periodically so that n-grams repeated across chunks don't accumulate in memory.
            if n_unmerged > max(2 * TOKENS_PER_SHARD, len(partial_counts[0][0])):
                partial_counts = [_merge_ngram_counts(partial_counts)]
                n_unmerged = 0
        *ngrams, counts = _merge_ngram_counts(partial_counts)
        write_trie(
            build_levels(ngrams, counts, model.counts(ngrams[0]), model.discount),
            model.trie_path(key[0].as_py()),
        )
        is_new_bigram = run_start_mask(ngrams[0]) | run_start_mask(ngrams[1])
        word_ids, inverse = np.unique(
            [ngrams[0][is_new_bigram], ngrams[1][is_new_bigram]], return_inverse=True
        )
        begin_counts, end_counts = (
            np.bincount(indices, minlength=len(word_ids))
            for indices in inverse.reshape(2, -1)
        )
        shards = pa.repeat(key[0], len(word_ids))
        yield pa.record_batch(
            {
                "shard": shards,
                "word_id": word_ids,
                "begins": begin_counts,
                "ends": end_counts,
            }
        )

    by_shard = messages.repartition(
        max(model.shards, get_task_count(messages.sparkSession)), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(
        build_shard, "shard int, word_id bigint, begins bigint, ends bigint"
    )


def _write_vocabulary(
    indexed_words: DataFrame, bigram_stats: DataFrame, model: NgramModel
) -> None:
    """Write each word's id, unigram probability and back-off weight. The end token is stored as an empty string."""

    def encode_probability(continuation_counts: pa.Array) -> pa.Array:
        return pa.array(
            quantise(model.smoothed(continuation_counts.to_numpy(), model.n_bigrams)),
            pa.int16(),
        )

    def encode_backoff(successor_ratio: pa.Array) -> pa.Array:
        return pa.array(
            quantise(model.discount * successor_ratio.to_numpy()), pa.int16()
        )

    totals = bigram_stats.groupBy("word_id").agg(
        F.sum("begins").alias("begins"), F.sum("ends").alias("ends")
    )
    count = F.coalesce("count", F.lit(model.run_counts[END_TOKEN_ID]))
    vocabulary = totals.join(indexed_words, "word_id", "left").select(
        F.coalesce("word", F.lit("")).alias("word"),
        "word_id",
        F.arrow_udf(encode_probability, "smallint")("ends").alias("probability"),
        F.arrow_udf(encode_backoff, "smallint")(F.col("begins") / count).alias(
            "backoff"
        ),
    )
    write_table(vocabulary, f"{model.folder}/vocabulary")


def train(
    docs: DataFrame,
    model_dir: str,
    order: int = 3,
    discount: float = 0.9,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    parcel_bytes: int = CHUNK_BYTES,
) -> NgramModel:
    """Count all n-grams in `docs` and write the model to a new directory accessible to all executors.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per row. Null text is
    treated as empty, and duplicate rows are counted each time. With empty input, every token gets probability 1.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "The order must be at least 2, and the discount between 0 and 1."
        )
    spark = docs.sparkSession
    if folders.glob_paths(spark, f"{model_dir}/*"):
        raise FileExistsError(f"{model_dir} is not empty.")
    with scratch_scope(spark):
        chunks = stored(_build_token_chunks(docs, parcel_bytes))
        n_docs = chunks.agg(F.sum(F.size("rows"))).first()[0] or 0
        ranked_words = rank_rows(
            stored(word_counts(chunks)), [F.desc("count"), F.asc("word")]
        )
        indexed_words = ranked_words.withColumnRenamed("rank_no", "word_id")
        runs = sorted(
            indexed_words.groupBy("count")
            .agg(F.min("word_id"), F.count("*"))
            .collect(),
            reverse=True,
        )
        n_words = sum(size for _, _, size in runs)
        n_tokens = n_docs + sum(count * size for count, _, size in runs)
        model = NgramModel(
            model_dir,
            order,
            discount,
            n_tokens,
            n_words,
            run_ids=[END_TOKEN_ID, *(first_id for _, first_id, _ in runs), n_words + 1],
            run_counts=[n_docs, *(count for count, _, _ in runs), 0],
            shards=max(
                math.ceil(n_tokens / tokens_per_shard),
                spark.sparkContext.defaultParallelism,
            ),
        )
        encoded = attach_lookup_results(
            chunks, stored(join_lexicon(chunks, indexed_words.drop("count")))
        )
        bigram_stats = stored(
            _build_tries(
                encoded.mapInArrow(
                    partial(_emit_ngram_messages, model, True), _MESSAGE_SCHEMA
                ),
                model,
            )
        )
        bigrams_per_shard = dict(
            bigram_stats.groupBy("shard").agg(F.sum("ends")).collect()
        )
        empty_shards = [
            shard for shard in range(model.shards) if shard not in bigrams_per_shard
        ]
        model = replace(
            model, n_bigrams=sum(bigrams_per_shard.values()), empty_shards=empty_shards
        )
        _write_vocabulary(indexed_words, bigram_stats, model)
    spark.createDataFrame(pa.table({"value": [json.dumps(asdict(model))]})).write.text(
        f"{model_dir}/description"
    )
    return model


def load(spark: SparkSession, model_dir: str) -> NgramModel:
    """Load a model written by `train`. Metadata is written last, so a partially written model fails to load."""
    return NgramModel(
        **json.loads(spark.read.text(f"{model_dir}/description").first()[0])
        | {"folder": model_dir}
    )


def _lookup_ngrams(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard, trie = None, None
    for batch in batches:
        packed_codes = []
        for shard, messages in groupby(
            iter_rows([batch]), lambda message: message["shard"].as_py()
        ):
            if shard != current_shard:
                current_shard = shard
                trie = (
                    None
                    if shard in model.empty_shards
                    else Trie(model.trie_path(shard))
                )
            for ngrams in map(_decode_message, messages):
                codes = (
                    trie.codes(ngrams)
                    if trie
                    else unseen_ngram_codes(model.order, len(ngrams[0]))
                )
                packed_codes.append(
                    compress_byte_planes(codes.reshape(-1, len(ngrams[0])))
                )
        yield batch.drop_columns("packed").append_column(
            "codes", pa.array(packed_codes, pa.binary())
        )


def _score_chunk(
    model: NgramModel, end_codes: tuple[int, int], row: pa.StructScalar
) -> pa.RecordBatch:
    ngrams = _ChunkNgrams(row, model)
    shard_codes = [
        decompress_byte_planes(packed).reshape(model.order - 1, 2, -1)
        for packed in row["codes"].as_py()
    ]
    codes = unseen_ngram_codes(model.order, len(ngrams.by_shard))
    codes[:, :, ngrams.by_shard] = np.concatenate(shard_codes, axis=2)

    def decode_word_values(
        column_name: str, end_code: int, unknown_code: int
    ) -> np.ndarray:
        return CODE_VALUES[
            np.append(end_code, unpack_word_values(row, column_name, unknown_code))[
                ngrams.entries
            ]
        ]

    probability = decode_word_values("probability", end_codes[0], _unknown_code(model))[
        ngrams.tokens
    ]
    probability *= decode_word_values("backoff", end_codes[1], CERTAIN)[
        np.roll(ngrams.tokens, 1)
    ]
    probability += CODE_VALUES[codes[0, 0][ngrams.places]]
    for lag in range(1, model.order - 1):
        probability_codes, backoff_codes = np.roll(
            codes[lag][:, ngrams.places], lag, axis=1
        )
        short_context_indices = concat_ranges(
            lengths_to_offsets(ngrams.lengths)[:-1], np.minimum(ngrams.lengths, lag)
        )
        (
            probability_codes[short_context_indices],
            backoff_codes[short_context_indices],
        ) = unseen_ngram_codes(2, 1)[0]
        probability *= CODE_VALUES[backoff_codes]
        probability += CODE_VALUES[probability_codes]

    counts = model.counts(ngrams.ids)
    unigram_log_probs = np.log10(model.smoothed(counts, model.n_tokens))
    return pa.record_batch(
        {
            "doc_id": ngrams.docs["doc_id"],
            "n_tokens": ngrams.lengths,
            "n_known": segment_sums(
                (counts > 0)[ngrams.tokens], ngrams.lengths, np.int64
            ),
            "base_score": segment_sums(
                unigram_log_probs[ngrams.tokens], ngrams.lengths
            ),
            "score": segment_sums(np.log10(probability), ngrams.lengths),
        }
    )


def _unknown_code(model: NgramModel) -> int:
    return int(quantise(model.smoothed(np.zeros(1), model.n_bigrams))[0])


def score(
    docs: DataFrame, model: NgramModel, parcel_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

    `score` is the log10 probability of the whole text under the model, and `base_score` is a unigram baseline.
    Null or empty text is scored as a single end token. Duplicate rows and rows with a null id are scored
    normally, and the result doesn't depend on how the model or the input is partitioned.
    """
    spark = docs.sparkSession
    vocabulary = spark.read.parquet(f"{model.folder}/vocabulary")
    end_codes = (
        vocabulary.filter(F.col("word_id") == END_TOKEN_ID)
        .select("probability", "backoff")
        .first()
    )
    with staged(
        _build_token_chunks(docs, parcel_bytes).drop("counts")
    ) as packed, staged(join_lexicon(packed, vocabulary)) as entries:
        chunks = stored(attach_lookup_results(packed, entries))
    requests = chunks.drop("probability", "backoff").mapInArrow(
        partial(_emit_ngram_messages, model, False), _MESSAGE_SCHEMA
    )
    by_shard = requests.repartition(
        get_task_count(spark), "shard"
    ).sortWithinPartitions("shard")
    responses = stored(
        by_shard.mapInArrow(
            partial(_lookup_ngrams, model), "parcel bigint, shard int, codes binary"
        )
    )
    sorted_codes = F.sort_array(F.collect_list(F.struct("shard", "codes")))["codes"]
    score_chunk = partial(_score_chunk, model, tuple(end_codes or (CERTAIN, CERTAIN)))
    return attach_lookup_results(
        chunks, responses.groupBy("parcel").agg(sorted_codes.alias("codes"))
    ).mapInArrow(
        lambda batches: map(score_chunk, iter_rows(batches)),
        "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double",
    )
