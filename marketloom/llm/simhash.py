"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and a similarity join on binary tries."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.components import connected_components
from marketloom.llm.frames import (
    clean_text,
    row_key,
    salted_join,
    stored,
    unique_column_name,
)
from marketloom.llm.hamming_join import find_spanning_edges

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SHINGLES_PER_BLOCK = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while block := b"".join(islice(hashes, SHINGLES_PER_BLOCK)):
        bit_counts += (
            np.unpackbits(np.frombuffer(block, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(block) // 8
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's SimHash as a bigint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. Null texts and texts without words get the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return F.arrow_udf(fingerprint_batch, "bigint")(clean_text(text).cast("binary"))


def _first(key: Column) -> Column:
    """Return the row key with the smallest id, ordering nulls last and breaking ties by text hash."""
    return F.min(F.struct(key["doc_id"].isNull().alias("has_no_id"), key.alias("key")))[
        "key"
    ]


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stored(
        docs.select(
            row_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` row key and `component`, deduplicating before the join."""
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(_first(F.col("key")).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    clusters = distinct.join(components, "fingerprint", "left")
    return clusters.withColumn("component", F.coalesce("component", "fingerprint"))


def _select_representatives(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("component").agg(
        _first(F.col("first")).alias("representative")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, hexadecimal `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Null and empty texts share the fingerprint 0, so they are grouped together. Duplicate rows
    are preserved. Rows with a null id are linked normally; `component_id` is null only if all ids in the group are.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = stored(_cluster_fingerprints(fingerprints, max_distance))
    groups = salted_join(
        clusters.drop("first"),
        _select_representatives(clusters),
        "component",
        spread_by="fingerprint",
    )
    return salted_join(fingerprints, groups, "fingerprint", spread_by="key").select(
        "key.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("representative.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`, preserving all columns.

    Ties between rows with the same id and text are broken by the smallest hash of the other columns.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy")
    representatives = stored(
        _select_representatives(
            _cluster_fingerprints(
                _compute_fingerprints(docs, shingle_words), max_distance
            )
        ).drop("component")
    )
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.xxhash64(metadata_json))
    )
    # A string join key and an inner join let the window and the join share a single shuffle of the texts.
    ranked = docs.withColumn(key_col, row_key().cast("string")).withColumn(
        rank_col, row_number
    )
    representative_keys = representatives.select(
        F.col("representative").cast("string").alias(key_col)
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(representative_keys, key_col)
        .drop(key_col, rank_col)
    )
