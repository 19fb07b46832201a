"""Helpers for streaming from a landing folder and replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketloom.runtime.scratch import create_scratch_folder, scratch_scope
from marketloom.sources.store import Store, Table

DEFAULT_REPLAY_BATCHES = 3


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream, oldest first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_tables: Sequence[Table],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch and its ID to `batch_handler`, checkpointing in the store.

    The stream stops after processing all available data unless `trigger_interval` is set, e.g. "5 minutes".
    The last batch may be reprocessed after a restart, so `batch_handler` must be idempotent. After each batch,
    its scratch tables are removed and any fragmented `output_tables` are compacted.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            batch_handler(batch_df, batch_id)
        for table in output_tables:
            store.compact_if_fragmented(table)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/checkpoints/{name}"
    )
    return writer.foreachBatch(run_batch).trigger(**trigger).start()


def replay(
    df: DataFrame,
    arrival: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Replay `df` unchanged through a streaming job, ordered by the numeric `arrival` column.

    Rows are written to a landing folder in batches of similar size. After each batch, `start_query` is called
    with the landing stream, and the job resumes from its checkpoint and processes all available data.
    """
    spark = df.sparkSession
    landing_folder = create_scratch_folder(spark)
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )[:-1]
    for lower, upper in pairwise(
        [float("-inf"), *sorted(set(boundaries)), float("inf")]
    ):
        df.filter((arrival > F.lit(lower)) & (arrival <= F.lit(upper))).write.mode(
            "append"
        ).parquet(landing_folder)
        start_query(read_landing(spark, landing_folder, df.schema)).awaitTermination()
