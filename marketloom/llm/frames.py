"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.runtime.folders import TemporaryFolder
from marketloom.runtime.scratch import create_scratch_folder
from marketloom.runtime.session import get_task_count

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, so the Parquet writer must check the page size from the first row.
_TABLE_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}
_SAMPLING_BUCKETS = 1 << 40


def clean_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and malformed UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the cleaned `text`, the two columns that the operators read."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), clean_text().alias("text")
    )


def row_key() -> Column:
    """Build a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(clean_text()).alias("text_hash"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already sets this option."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def write_table(rows: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write a Parquet table and read it back. Shuffle files are cleaned up as soon as the write finishes."""
    spark = rows.sparkSession
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_TABLE_OPTIONS).parquet(path, mode)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Compute rows once into a table under `spark.checkpoint.dir`, where they outlive lost executors."""
    return write_table(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame like `stored`, and delete its files when the context exits."""
    folder = TemporaryFolder(
        rows.sparkSession, create_scratch_folder(rows.sparkSession)
    )
    try:
        yield write_table(rows, f"{folder.path}/rows")
    finally:
        folder.discard()


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a deterministic value in [0, 1), for sampling that is independent of partitioning."""
    return F.pmod(F.xxhash64(*columns), F.lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a lookup table with one row per key, using salting to handle skewed join keys.

    Rows are salted by `spread_by`, and each lookup row is replicated only for the salts that occur with its key.
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(get_task_count(rows.sparkSession)))
    )
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")
