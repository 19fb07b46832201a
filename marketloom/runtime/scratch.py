"""Working folders under `spark.checkpoint.dir`, where intermediate results outlive lost executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marketloom.runtime.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch directory path, cleaned up by the enclosing `scratch_scope` or at application exit."""
    scope_dir = _SCOPE.get()
    return (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else TemporaryFolder(spark, _get_scratch_root(spark)).path
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created inside the block. Intended for long-running jobs."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _SCOPE.set(folder.path)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        folder.discard()


def _materialize_to(path: str, rows: DataFrame, spark: SparkSession) -> DataFrame:
    rows.write.parquet(f"{path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{path}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a scratch table to truncate lineage and give Spark accurate size statistics."""
    return _materialize_to(
        create_scratch_folder(rows.sparkSession), rows, rows.sparkSession
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the table on exit, so long-running jobs do not accumulate scratch data.

    The table is read through `spark` because a streaming micro-batch's session has adaptive query execution disabled.
    """
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    try:
        yield _materialize_to(folder.path, rows, spark)
    finally:
        folder.discard()
