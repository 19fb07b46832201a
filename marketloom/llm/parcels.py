"""Join values to every word in a corpus without shuffling one row per occurrence.

A chunk holds several megabytes of whole documents, dictionary-encoded as their distinct words plus a word index
per occurrence. Only the distinct words are joined, so even the most frequent word adds just one row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from marketloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_integers,
    segment_sums,
    chunk_ranges,
    unpack_integers,
)
from marketloom.llm.texts import list_lengths, iter_row_blocks, estimate_row_bytes
from marketloom.schemas import build_schema

CHUNK_BYTES = 32 << 20
WORDS_PER_BATCH = 1 << 18

Splitter = Callable[[pa.Array], pa.ListArray]


class DocumentChunk(NamedTuple):
    """Dictionary-encoded documents: all columns except `text`, lengths in words, and concatenated word indices."""

    rows: pa.RecordBatch
    lengths: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def unpack(cls, row: pa.StructScalar) -> DocumentChunk:
        """Deserialise a row produced by `pack_chunks`."""
        return cls(
            pa.RecordBatch.from_struct_array(row["rows"].values),
            unpack_integers(row["lengths"].as_py()),
            unpack_integers(row["occurrences"].as_py(), np.int32),
        )

    def spell(
        self, word_tokens: pa.ListArray
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Expand words into token ids, yielding batches of (rows, concatenated token ids, token count per row)."""
        offsets = lengths_to_offsets(self.lengths)
        tokens_per_word = list_lengths(word_tokens)
        for start, stop in chunk_ranges(self.lengths + 1, WORDS_PER_BATCH):
            word_indices = self.occurrences[offsets[start] : offsets[stop]]
            counts = segment_sums(
                tokens_per_word[word_indices], self.lengths[start:stop], np.int64
            )
            yield self.rows.slice(start, stop - start), word_tokens.take(
                word_indices
            ).flatten().to_numpy(), counts


def _finalize_chunk(
    rows: list[pa.RecordBatch], words: list[pa.ListArray]
) -> tuple[DocumentChunk, pa.Array]:
    lengths = np.concatenate([list_lengths(block) for block in words])
    encoded = (
        pa.chunked_array([block.flatten() for block in words])
        .dictionary_encode()
        .chunks
    )
    words.clear()
    indices = np.concatenate(
        [np.empty(0, np.int32), *(block.indices.to_numpy() for block in encoded)]
    )
    chunk = DocumentChunk(pa.concat_batches(rows), lengths, indices)
    dictionary = encoded[-1].dictionary if encoded else []
    rows.clear()
    encoded.clear()
    # Python workers are reused across tasks, so release this memory for later stages.
    pa.default_memory_pool().release_unused()
    return chunk, pa.array(dictionary, pa.string())


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    splitter: Splitter,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[tuple[DocumentChunk, pa.Array]]:
    """Group a partition's rows into chunks in input order, yielding each chunk with its distinct words."""
    rows, words, buffered_bytes = [], [], 0
    for block in iter_row_blocks(batches):
        # `take` makes a copy, so the input batch and its text column can be freed.
        rows.append(block.drop_columns("text").take(np.arange(len(block))))
        words.append(splitter(block["text"]))
        buffered_bytes += estimate_row_bytes(block["text"]).sum()
        if buffered_bytes >= chunk_bytes:
            buffered_bytes = 0
            yield _finalize_chunk(rows, words)
    if rows:
        yield _finalize_chunk(rows, words)


def pack_chunks(
    docs: DataFrame, splitter: Splitter, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per chunk: its id (`parcel`), the serialised `DocumentChunk`, its `words` and their `counts`.

    Materialise the result before use, since the chunks depend on the input partitioning.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words in iter_chunks(batches, splitter, chunk_bytes):
            counts = np.zeros(len(words), np.int64)
            np.add.at(counts, chunk.occurrences, 1)
            # Assign small indices to frequent words for better compression.
            order = np.argsort(-counts, kind="stable")
            yield pa.record_batch(
                {
                    "rows": to_list_array(
                        chunk.rows.to_struct_array(), [len(chunk.rows)]
                    ),
                    "lengths": [pack_integers(chunk.lengths)],
                    "occurrences": [
                        pack_integers(
                            np.argsort(order).astype(np.int32)[chunk.occurrences]
                        )
                    ],
                    "words": to_list_array(words.take(order), [len(words)]),
                    "counts": to_list_array(counts[order], [len(words)]),
                }
            )

    schema = (
        StructType()
        .add("rows", ArrayType(docs.drop("text").schema.toNullable()))
        .add("lengths", BinaryType())
        .add("occurrences", BinaryType())
        .add("words", ArrayType(StringType()))
        .add("counts", ArrayType(LongType()))
    )
    return docs.mapInArrow(pack_partition, schema).withColumn(
        "parcel", F.monotonically_increasing_id()
    )


def word_counts(chunks: DataFrame) -> DataFrame:
    """Return each distinct `word` with its total `count` across all chunks."""
    exploded = chunks.select(
        F.inline(F.arrays_zip("words", "counts")).alias("word", "count")
    )
    return exploded.groupBy("word").agg(F.sum("count").alias("count"))


def _pack_column(column: pa.Array) -> list[bytes]:
    if pa.types.is_list(column.type):
        return [
            pack_integers(list_lengths(column)),
            pack_integers(column.flatten().to_numpy()),
        ]
    return [
        pack_integers(part.to_numpy(zero_copy_only=False))
        for part in (column.is_valid(), column.drop_null())
    ]


def join_lexicon(chunks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per chunk with its words' packed lexicon values (non-negative integers or arrays of them)."""
    value_columns = lexicon.drop("word").columns

    def pack_entries(entries: pa.Table) -> pa.Table:
        sorted_entries = entries.select(value_columns).take(
            np.argsort(entries["word_no"].to_numpy())
        )
        packed = {
            name: [_pack_column(sorted_entries[name].combine_chunks())]
            for name in value_columns
        }
        return pa.table({"parcel": entries["parcel"][:1], **packed})

    words = chunks.select("parcel", F.posexplode("words").alias("word_no", "word"))
    schema = build_schema(
        parcel=LongType(), **dict.fromkeys(value_columns, ArrayType(BinaryType()))
    )
    return (
        words.join(lexicon.hint("merge"), "word", "left")
        .drop("word")
        .groupBy("parcel")
        .applyInArrow(pack_entries, schema)
    )


def unpack_word_lists(
    row: pa.StructScalar, column_name: str, dtype: type = np.int32
) -> pa.ListArray:
    """Unpack an array column from `join_lexicon` by word index. Words missing from the lexicon get empty lists."""
    lengths, values = (
        row[column_name].as_py() or [pack_integers(np.empty(0, dtype))] * 2
    )
    return to_list_array(unpack_integers(values, dtype), unpack_integers(lengths))


def unpack_word_values(
    row: pa.StructScalar, column_name: str, default: int
) -> np.ndarray:
    """Unpack a scalar column from `join_lexicon` by word index, using `default` for missing words."""
    lists = unpack_word_lists(row, column_name, np.int64)
    values = np.full(len(lists), default)
    values[list_lengths(lists) > 0] = lists.values
    return values


def attach_lookup_results(chunks: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Left-join each chunk to its row of lookup results, dropping `words` and `counts`."""
    return chunks.drop("words", "counts").join(
        lookup_results.hint("merge"), "parcel", "left"
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()
