"""Queries that run the corpus operators with production parameters on a directory of `<table>.parquet` tables."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import (
    decontamination,
    html_extraction,
    language_id,
    language_model,
    neighbours,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    token_files,
)
from marketloom.llm.piece_model import PieceModel, load_piece_model
from marketloom.runtime.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return load_piece_model(tokenizer_path(PIECE_TOKENIZER, tokenizer_dir))


def is_held_out(n_folds: int) -> Column:
    """Flag one in `n_folds` documents as held out from training, by id hash. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extractor = html_extraction.train(html_extraction.bootstrap_labels(spark, pages))
    texts = pages.select(
        "page_id", "url", html_extraction.main_text(extractor).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def _checksums(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<i4", copy=False)
    offsets = ids.offsets.to_pylist()
    return pa.array(
        np.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            np.int64,
        )
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files and read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark)
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), folder, tokenizer, END_OF_DOCUMENT
    )
    checksum = F.arrow_udf(_checksums, "bigint")("ids")
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the weakly supervised quality classifier and flag whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", quality.quality_score(quality.train(docs)).alias("score")
    )
    return scored.withColumn("keep", F.col("score") >= quality.MIN_SCORE)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document covered by benchmark 10-grams, and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(3)
    prediction = language_id.identify_language(
        language_id.train(docs.filter(~held_out))
    )
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.accepted",
    )


def document_shards(
    spark: SparkSession, data_dir: str, max_bytes: int = sharding.MAX_SHARD_BYTES
) -> DataFrame:
    """Write the documents to shards and read back each document's shard assignment."""
    folder = create_scratch_folder(spark)
    sharding.write_shards(read_table(spark, data_dir, "documents"), folder, max_bytes)
    docs = sharding.read_shards(spark, folder)
    assigned = docs.select(
        "doc_id",
        F.col(docs.columns[-1]).alias("shard"),
        sharding.document_bytes().alias("n_bytes"),
    )
    with_shard_stats = assigned.join(
        F.broadcast(sharding.read_directory(spark, folder)), "shard"
    )
    limit = F.lit(max_bytes).cast("bigint").alias("max_bytes")
    return with_shard_stats.select(
        "doc_id", "shard", "depth", "n_bytes", "shard_docs", "shard_bytes", limit
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the `k` nearest neighbours of every hundredth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors, k),
        vectors.filter(F.col("vec_id") % 100 == 0),
        k,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(5)
    model = language_model.train(docs.filter(~held_out), create_scratch_folder(spark))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return sentence_pieces.encode(
        read_table(spark, data_dir, "documents"),
        load_default_piece_model(tokenizer_dir),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
