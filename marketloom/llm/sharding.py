"""Sharding by extendible hashing (Fagin et al. 1979).

A bucket holds the rows whose hash starts with its prefix, and splits on the next bit only if it exceeds the byte
limit. Adding documents therefore splits only the shards that overflow, and a document can be looked up by id
alone. A shard id is its hash prefix with a leading 1 bit: shard n splits into 2n and 2n + 1.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.llm.arrays import run_start_mask
from marketloom.llm.frames import clean_text, staged, unique_column_name
from marketloom.runtime.session import get_task_count

MAX_SHARD_BYTES = 64 << 20
# The directory is held in memory and broadcast, at eight bytes per shard.
MAX_SHARDS = 1 << 22
ID_BYTES = 8
# The high hash bits come from the id and the low bits from the text, so rows with the same id can still be split.
ID_BITS, TEXT_BITS = 40, 22
HASH_BITS = ID_BITS + TEXT_BITS
SHARD_DIRECTORY_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "depth": pa.int32(),
        "shard_docs": pa.int64(),
        "shard_bytes": pa.int64(),
    }
)


def document_bytes() -> Column:
    """Return a row's size in bytes, counting its UTF-8 text and its id."""
    return F.octet_length(clean_text()).cast("bigint") + ID_BYTES


def _id_bits(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id.cast("bigint")), 64 - ID_BITS) + (
        1 << ID_BITS
    )


def address() -> Column:
    """Return a row's hash with a leading 1 bit, which is its bucket id at maximum depth."""
    text_bits = F.shiftrightunsigned(F.xxhash64(clean_text()), 64 - TEXT_BITS)
    return F.shiftleft(_id_bits(F.col("doc_id")), TEXT_BITS) + text_bits


def _hash_prefix(full_address: Column | str, depth: int) -> Column:
    return F.shiftright(full_address, HASH_BITS - depth)


def _collect_bucket_stats(
    doc_sizes: DataFrame, buckets: np.ndarray, depth: int, target_depth: int
) -> np.ndarray:
    """Collect statistics for the descendants of `buckets` at `target_depth`, sorted by bucket id.

    The result has one row each for bucket id, document count, total bytes, minimum address and maximum address.
    """
    parents = F.broadcast(
        doc_sizes.sparkSession.createDataFrame(pa.table({"parent": buckets}))
    )
    matched = doc_sizes.join(
        parents, _hash_prefix("address", depth) == F.col("parent"), "left_semi"
    )
    grouped = matched.groupBy(_hash_prefix("address", target_depth).alias("cell"))
    stats = (
        grouped.agg(F.count("*"), F.sum("n_bytes"), F.min("address"), F.max("address"))
        .toArrow()
        .sort_by("cell")
    )
    return np.stack([column.to_numpy() for column in stats.columns])


def _finalize_buckets(
    stats: np.ndarray, depth: int, max_bytes: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the buckets at `depth` that fit the limit or cannot split, and the descendant statistics of the rest."""
    _, doc_counts, byte_counts, min_addresses, max_addresses = stats
    buckets = min_addresses >> (HASH_BITS - depth)
    starts = np.flatnonzero(run_start_mask(buckets))
    total_bytes = np.add.reduceat(byte_counts, starts)
    is_final = (total_bytes <= max_bytes) | (
        min_addresses[starts] == np.maximum.reduceat(max_addresses, starts)
    )
    columns = [
        buckets[starts],
        np.full(len(starts), depth),
        np.add.reduceat(doc_counts, starts),
        total_bytes,
    ]
    needs_split = np.repeat(~is_final, np.diff(starts, append=len(buckets)))
    return (
        pa.record_batch(
            [column[is_final] for column in columns], SHARD_DIRECTORY_SCHEMA
        ),
        stats[:, needs_split],
    )


def plan_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> pa.Table:
    """Build the shard directory: each non-empty `shard` with its `depth` in bits, `shard_docs` and `shard_bytes`.

    A shard can exceed the limit only if it holds a single row, or duplicates with the same id and text, since
    their hashes are identical. Each Spark pass aggregates sizes several bits ahead, so a few passes suffice.
    """
    shards = []
    with staged(
        docs.select(address().alias("address"), document_bytes().alias("n_bytes"))
    ) as doc_sizes:
        min_shards = math.ceil(
            (doc_sizes.agg(F.sum("n_bytes")).first()[0] or 0) / max_bytes
        )
        oversized, depth = np.ones(1, np.int64), 0
        while len(oversized):
            if max(min_shards, sum(map(len, shards)) + len(oversized)) > MAX_SHARDS:
                raise ValueError(
                    f"A limit of {max_bytes} bytes would give more than {MAX_SHARDS} shards."
                )
            lookahead_bits = max(
                (max(2 * min_shards, 1 << 14) // len(oversized)).bit_length() - 1, 1
            )
            target_depth = min(depth + lookahead_bits, HASH_BITS)
            stats = _collect_bucket_stats(doc_sizes, oversized, depth, target_depth)
            for level in range(depth, target_depth + 1):
                finalized, stats = _finalize_buckets(stats, level, max_bytes)
                shards.append(finalized)
            oversized, depth = stats[0], target_depth
    return pa.Table.from_batches(shards, SHARD_DIRECTORY_SCHEMA).combine_chunks()


def assign_shards(
    docs: DataFrame, directory: pa.Table, column: str = "shard"
) -> DataFrame:
    """Add each row's shard id as a new column. The directory must have been planned from the same rows."""
    depths = np.unique(directory["depth"]).tolist() or [0]
    shards = F.broadcast(
        docs.sparkSession.createDataFrame(directory.select(["shard"])).toDF(column)
    )
    candidates = F.explode(F.array(*(_hash_prefix(column, depth) for depth in depths)))
    exploded = docs.withColumn(column, address()).withColumn(column, candidates)
    return exploded.join(shards, exploded[column] == shards[column], "left_semi")


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = MAX_SHARD_BYTES
) -> None:
    """Write all rows and columns to a new folder as one Parquet file per shard, then write the shard `directory`.

    Null texts are treated as empty, and all null ids hash to the same value. Duplicate rows are preserved.
    The shard column is named `shard`, with underscores appended if that collides with an existing column.
    """
    spark = docs.sparkSession
    directory = plan_shards(docs, max_bytes)
    column = unique_column_name(docs, "shard")
    assigned = assign_shards(docs, directory, column)
    partitioned = assigned.repartition(
        max(len(directory), get_task_count(spark)), column
    )
    partitioned.sortWithinPartitions(column, "doc_id").write.parquet(
        f"{folder}/shards", None, column, "zstd"
    )
    spark.createDataFrame(directory).write.parquet(f"{folder}/directory")
    spark.createDataFrame(pa.table({"value": [assigned.schema.toDDL()]})).write.text(
        f"{folder}/schema"
    )


def read_directory(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/directory")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sharded documents, with the shard id as the last column."""
    schema = StructType.fromDDL(
        spark.read.text(f"{folder}/schema", wholetext=True).first()[0]
    )
    return spark.read.schema(schema).parquet(f"{folder}/shards")


def find_document(spark: SparkSession, folder: str, doc_id: int) -> DataFrame:
    """Return the rows matching `doc_id`, using the shard directory to prune partitions."""
    min_address = F.shiftleft(_id_bits(F.lit(doc_id)), TEXT_BITS)
    max_address = min_address + (1 << TEXT_BITS) - 1
    bounds = (
        F.call_function("shiftright", bound, HASH_BITS - F.col("depth"))
        for bound in (min_address, max_address)
    )
    shards = [
        row.shard
        for row in read_directory(spark, folder)
        .filter(F.col("shard").between(*bounds))
        .collect()
    ]
    docs = read_shards(spark, folder)
    return docs.filter(
        F.col(docs.columns[-1]).isin(shards) & (F.col("doc_id") == doc_id)
    )
