"""Store token ids in Parquet list columns, laid out for selective reads.

A token folder contains `tokens`, whose files and rows are sorted by ascending `doc_id`, and `parts`, which records
each file's offset in the global token stream. Row groups and pages are kept small and every page is indexed,
so a filter on ids or positions decodes few pages, and metadata-only reads never touch the id lists.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketloom.llm.arrays import to_list_array, lengths_to_offsets
from marketloom.llm.frames import id_and_text
from marketloom.llm.parcels import Splitter, iter_chunks
from marketloom.llm.texts import (
    build_byte_mask,
    split_at_word_starts,
    to_byte_buffers,
    split_text_blocks,
)
from marketloom.operators.skew import broadcast_if_small

TOKENS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
)
PARTS_SCHEMA = "part int, part_start bigint, part_tokens bigint"
ENCODE_BLOCK_BYTES = 128 << 10

_BLANK = build_byte_mask(rb"[ \n]")
# Bytes that cannot start a Unicode whitespace character.
_VISIBLE = build_byte_mask(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_LETTER = build_byte_mask(rb"[A-Za-z]")
_PUNCTUATION = build_byte_mask(rb"[!-/:-@\[-`{-~]")
# Latin and Cyrillic letters with an optional leading space.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# Byte-to-character mapping of a byte-level vocabulary: printable bytes map to themselves, the rest to U+0100 onwards.
_PRINTABLE = build_byte_mask(rb"[!-~\xA1-\xAC\xAE-\xFF]")
_BYTE_CHARACTERS = np.where(
    _PRINTABLE, np.arange(256), 0xFF + np.cumsum(~_PRINTABLE)
).astype("<u2")


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings for token files. `encoding` applies to the id lists: 'dictionary' or 'delta'."""

    encoding: str = "dictionary"
    text_bytes_per_file: int = 64 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}.")
        return {
            "compression": "zstd",
            # Version 2 delta-encodes the integer columns that have no dictionary.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
        }


def _uses_only_byte_level_pattern(config: dict) -> bool:
    """Return whether the byte-level regex alone determines how ordinary text is pre-tokenized."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            token["content"].isalpha() or {" ", "\n"} & set(token["content"])
            for token in added_tokens
        )
    )


def _make_word_splitter(config: dict) -> Splitter:
    """Build a splitter that uses only guaranteed token boundaries, so each distinct word is encoded once.

    The byte-level regex always starts a token at the last space or newline before a visible character, and at
    punctuation after a letter. Other tokenizers have no known safe boundaries, so texts are left unsplit.
    """
    is_byte_level = _uses_only_byte_level_pattern(config)
    added_tokens = config.get("added_tokens", [])
    added_token_mask = np.isin(
        np.arange(256),
        list("".join(token["content"] for token in added_tokens).encode()),
    )
    # The tokenizer extracts added tokens first, so the whitespace before one must not be split.
    visible_mask = _VISIBLE & ~np.isin(
        np.arange(256), [token["content"].encode()[0] for token in added_tokens]
    )
    punctuation_mask = _PUNCTUATION & ~added_token_mask

    def mark_word_starts(data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data), bool)
        if is_byte_level:
            codes = data.astype(np.intp)
            is_start[:-1] = _BLANK[codes[:-1]] & visible_mask[codes[1:]]
            is_start[1:] |= _LETTER[codes[:-1]] & punctuation_mask[codes[1:]]
        return is_start

    return lambda texts: split_at_word_starts(texts, mark_word_starts)


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, is_byte_level: bool
) -> pa.ListArray:
    """Encode words as token ids. A plain word is a single pre-token, so it takes a fast path straight to the model."""
    tokenize = tokenizer.model.tokenize
    get_id = attrgetter("id")

    def encode_block(block: pa.Array) -> pa.ListArray:
        is_plain = (
            pc.match_substring_regex(block, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & is_byte_level
        )
        fallback_encodings = iter(
            tokenizer.encode_batch_fast(
                block.filter(~is_plain).to_pylist(), add_special_tokens=False
            )
        )
        data, offsets = to_byte_buffers(block)
        byte_chars = _BYTE_CHARACTERS[data].tobytes().decode("utf-16-le")
        ids = [
            (
                list(map(get_id, tokenize(byte_chars[start:stop])))
                if plain
                else next(fallback_encodings).ids
            )
            for plain, (start, stop) in zip(
                is_plain.tolist(), pairwise(offsets.tolist())
            )
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.fromiter(map(len, ids), np.int64),
        )

    return pa.concat_arrays(
        [encode_block(block) for block in split_text_blocks(words, ENCODE_BLOCK_BYTES)]
    )


def _tokenize(docs: DataFrame, tokenizer_json: str, eos_id: int) -> DataFrame:
    """Replace `text` with its token ids and their `offset` within the partition."""
    config = json.loads(tokenizer_json)
    splitter = _make_word_splitter(config)
    is_byte_level = _uses_only_byte_level_pattern(config)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        next_offset = 0
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for chunk, words in iter_chunks(batches, splitter):
            for rows, ids, counts in chunk.spell(
                _encode_words(tokenizer, words, is_byte_level)
            ):
                ids_with_eos = np.insert(ids, np.cumsum(counts), eos_id)
                offsets = next_offset + lengths_to_offsets(counts + 1)
                token_columns = {
                    "offset": offsets[:-1],
                    "n_tokens": counts + 1,
                    "ids": to_list_array(ids_with_eos, counts + 1),
                }
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "part": rows["part"], **token_columns}
                )
                next_offset = offsets[-1]

    return docs.mapInArrow(tokenize_partition, TOKENS_SCHEMA)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Encode every text with a `tokenizers` file, append `eos_id`, and write a new token folder.

    A null or empty text encodes to just the EOS id. Every row is written: null `doc_id`s sort first, and
    duplicate `doc_id`s are ordered by text hash. Empty input produces a folder that reads back empty.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_files = max(
        math.ceil(text_bytes / layout.text_bytes_per_file),
        spark.sparkContext.defaultParallelism,
    )
    # The hash lets the rows of a skewed `doc_id` spread across several files.
    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokens = _tokenize(
        sorted_texts.withColumn("part", F.spark_partition_id()), tokenizer_json, eos_id
    )
    tokens.write.options(**layout.options()).parquet(f"{folder}/tokens")

    part_sizes = (
        _read_token_rows(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
        "part_tokens"
    )
    part_sizes.select(
        "part", part_start.alias("part_start"), "part_tokens"
    ).write.parquet(f"{folder}/parts")


def _read_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{folder}/tokens")


def _read_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/parts")


def _with_global_offsets(tokens: DataFrame, parts: DataFrame) -> DataFrame:
    joined = tokens.join(broadcast_if_small(parts, parts.count()), "part")
    return joined.select(
        "doc_id",
        (F.col("part_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    Supports predicate pushdown on `doc_id` and column pruning.
    """
    return _with_global_offsets(
        _read_token_rows(spark, folder), _read_parts(spark, folder)
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the range [`start`, `stop`) of the global token stream as `doc_id`, `start` and `ids`."""
    part_start = F.col("part_start")
    parts = _read_parts(spark, folder).filter(
        (part_start < stop) & (part_start + F.col("part_tokens") > start)
    )
    first, last = parts.agg(
        F.min(F.struct("part", part_start)), F.max(F.struct("part", part_start))
    ).first()
    predicate = F.lit(False)
    if first and start < stop:
        before_stop = (F.col("part") < last.part) | (
            F.col("offset") < stop - last.part_start
        )
        predicate = F.col("part").between(first.part, last.part) & before_stop
    docs = _with_global_offsets(
        _read_token_rows(spark, folder).filter(predicate), parts
    ).filter(F.col("start") + F.col("n_tokens") > start)
    slice_start = F.greatest("start", F.lit(start))
    slice_length = (
        F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
    )
    ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), slice_length.cast("int")
    )
    return docs.select("doc_id", slice_start.alias("start"), ids.alias("ids"))
