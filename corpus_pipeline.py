"""Corpus preprocessing pipeline: filter by quality and language, deduplicate, decontaminate and tokenize.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Stages that train a model
fit it on their input documents. Filter stages preserve all input columns. Every stage returns an empty DataFrame
for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm import (
    decontamination,
    language_id,
    quality,
    sentence_pieces,
    simhash,
)
from marketloom.llm.frames import stored
from marketloom.llm.queries import load_default_piece_model, read_table
from marketloom.runtime.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the weak-label classifier rejects, including null and blank texts. A score of 0.5 passes."""
    return quality.drop_low_quality(docs, quality.train(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or no identifiable language. A null `lang` only excludes a row from training."""
    return language_id.drop_unidentified(docs, language_id.train(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id (nulls last). Identical rows are kept once."""
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the `benchmark` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece `ids` (none for null text) and flag whether it round-trips."""
    return sentence_pieces.encode(docs, load_default_piece_model())


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
