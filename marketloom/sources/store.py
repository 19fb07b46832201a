"""A Parquet table store with atomic commits, so jobs can be safely stopped and restarted.

Every write goes to a new numbered folder, `<store>/<table>/<number>.<label>.<attempt>/`, and is committed only
once Spark writes its `_SUCCESS` marker. Partial writes are therefore invisible to readers, a job may read the
table it is overwriting, and nothing is ever deleted. Each table supports only one writer at a time.

A compaction's marker holds a manifest of the folders still in use, so reads don't replay earlier writes.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from enum import Enum
from posixpath import basename, dirname, relpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.runtime import folders
from marketloom.runtime.literals import literal_table
from marketloom.runtime.scratch import create_scratch_folder

PARTITION_COLUMN = "part"
COMPACTED_LABEL = "compacted"
# A table is considered fragmented after this many writes since the last compaction.
MAX_UNCOMPACTED_WRITES = 16
_MARKER, _REPLACED = "_SUCCESS", "_REPLACED"


class WriteMode(Enum):
    """How a write affects a table's existing rows."""

    APPEND = "append"
    REPLACE = "replace"
    REPLACE_PARTITIONS = "replace partitions"


@dataclass(frozen=True)
class Table:
    """A table definition. `partition` returns the partition expression, an integer that increases with time."""

    name: str
    schema: StructType
    mode: WriteMode = WriteMode.REPLACE
    partition: Callable[[], Column] | None = None

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the partitions that `rows` would be written to."""
        return {
            partition
            for (partition,) in rows.select(self.partition()).distinct().collect()
        }


def _parse_write_number(write: str) -> int:
    return int(basename(write).split(".")[0])


def _next_write_number(committed_writes: list[str]) -> int:
    return max(map(_parse_write_number, committed_writes), default=0) + 1


def _parse_write_label(write: str) -> str:
    return basename(write).split(".")[1]


def _parse_partition(folder: str) -> int:
    return int(basename(folder).removeprefix(f"{PARTITION_COLUMN}="))


def _write_files(
    table: Table, rows: DataFrame, folder: str, clustered: bool, marked: bool
) -> None:
    rows = rows.to(StructType([table.schema[name] for name in rows.columns]))
    if table.partition:
        rows = rows.withColumn(PARTITION_COLUMN, table.partition())
        rows = rows if clustered else rows.hint("rebalance", PARTITION_COLUMN)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", marked
    )
    writer.parquet(folder, "append", PARTITION_COLUMN if table.partition else None)


@dataclass
class _TableSnapshot:
    """A table's current state: its data folders, write labels and version (the last write that changed it)."""

    folders: list[str] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)
    version: str = ""


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark))

    def write(
        self,
        table: Table,
        rows: DataFrame,
        label: str = "write",
        clustered: bool = False,
        replacing: Collection[int] = (),
    ) -> None:
        """Write rows using the table's write mode. Columns are matched by name; omitted ones read back as null.

        Rows are first rebalanced into a few well-sized files per partition. Set `clustered` to skip that
        shuffle when each task's rows already span few partitions. Partitions in `replacing` are overwritten
        even if they receive no new rows.
        """
        folder = self._new_folder(table, label)
        if replacing:
            folders.write_text_atomic(
                self.spark, f"{folder}/{_REPLACED}", json.dumps(sorted(replacing))
            )
        _write_files(table, rows, folder, clustered, marked=True)

    def compact(self, table: Table) -> None:
        """Rewrite partitions that span multiple folders, so reads don't slow down as writes accumulate.

        The compaction is committed only after the row counts of the new and old files are verified to match.
        """
        if not table.partition:
            raise ValueError(f"{table.name} has no partitions to compact.")
        snapshot = self._contents(table)
        folder = self._new_folder(table, COMPACTED_LABEL)
        fragmented = {
            partition
            for partition, count in Counter(
                map(_parse_partition, snapshot.folders)
            ).items()
            if count > 1
        }
        rows = self.read(table, fragmented)
        _write_files(table, rows, folder, clustered=False, marked=False)
        compacted_paths = folders.glob_paths(
            self.spark, f"{folder}/{PARTITION_COLUMN}=*"
        )
        if self._rows_in(table, compacted_paths).count() != rows.count():
            raise RuntimeError(
                f"Compacting {table.name} would have changed its number of rows."
            )
        unchanged_paths = [
            path
            for path in snapshot.folders
            if _parse_partition(path) not in fragmented
        ]
        snapshot.folders = [
            relpath(path, dirname(dirname(path)))
            for path in unchanged_paths + compacted_paths
        ]
        snapshot.labels = list(
            {label.partition("-")[0]: label for label in snapshot.labels}.values()
        )
        folders.write_text_atomic(
            self.spark, f"{folder}/{_MARKER}", json.dumps(asdict(snapshot))
        )

    def compact_if_fragmented(self, table: Table) -> None:
        if len(self._live_writes(table)) > MAX_UNCOMPACTED_WRITES:
            self.compact(table)

    def read(
        self,
        table: Table,
        partitions: Collection[int] | None = None,
        except_label: str | None = None,
    ) -> DataFrame:
        """Read the table's current snapshot, optionally limited to `partitions`. An unwritten table is empty.

        `except_label` excludes writes with that label, unless they have since been compacted.
        """
        paths = self._contents(table, except_label).folders
        if partitions is not None:
            paths = [
                folder for folder in paths if _parse_partition(folder) in partitions
            ]
        return self._rows_in(table, paths)

    def save(self, table: Table, rows: DataFrame, label: str = "write") -> DataFrame:
        """Write rows and return the updated table."""
        self.write(table, rows, label)
        return self.read(table)

    def labels(self, table: Table) -> list[str]:
        """Return the table's write labels. For `kind-number` labels, compaction keeps the latest of each kind."""
        return self._contents(table).labels

    def version(self, table: Table) -> str:
        """Return a version string that changes on every write, but not on compaction."""
        return self._contents(table).version

    def is_written(self, table: Table) -> bool:
        return bool(self._live_writes(table))

    def partitions(self, table: Table) -> list[int]:
        """Return the non-empty partitions, oldest first."""
        return sorted(set(map(_parse_partition, self._contents(table).folders)))

    def superseded(self, table: Table) -> list[str]:
        """List overwritten and abandoned writes for a retention policy to expire. Excludes in-progress writes."""
        live_writes = self._live_writes(table)
        data_paths = self._contents(table).folders
        retained = {
            *live_writes[-1:],
            *(map(dirname, data_paths) if table.partition else data_paths),
        }
        retained |= {
            write
            for write in live_writes
            if _parse_write_label(write) == COMPACTED_LABEL or self._replaced_by(write)
        }
        candidates = [
            write
            for write in self._writes(table)
            if _parse_write_number(write) < _next_write_number(live_writes)
        ]
        return [write for write in candidates if write not in retained]

    def export_path(self, name: str) -> str:
        """Return a unique path for an export."""
        return f"{self.root}/exports/{name}.{uuid.uuid4().hex[:8]}"

    def _new_folder(self, table: Table, label: str) -> str:
        return f"{self.root}/{table.name}/{_next_write_number(self._live_writes(table)):010d}.{label}.{uuid.uuid4().hex[:8]}"

    def _rows_in(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return literal_table(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _writes(self, table: Table) -> list[str]:
        return folders.glob_paths(self.spark, f"{self.root}/{table.name}/[0-9]*")

    def _live_writes(self, table: Table) -> list[str]:
        """Return the committed writes, starting from the latest full overwrite or compaction."""
        live_writes = []
        for write in reversed(self._writes(table)):
            if folders.exists(self.spark, f"{write}/{_MARKER}"):
                live_writes.insert(0, write)
                if (
                    table.mode is WriteMode.REPLACE
                    or _parse_write_label(write) == COMPACTED_LABEL
                ):
                    break
        return live_writes

    def _replaced_by(self, write: str) -> set[int]:
        path = f"{write}/{_REPLACED}"
        return (
            set(json.loads(folders.read_text(self.spark, path)))
            if folders.exists(self.spark, path)
            else set()
        )

    def _contents(
        self, table: Table, except_label: str | None = None
    ) -> _TableSnapshot:
        snapshot = _TableSnapshot()
        for write in self._live_writes(table):
            if _parse_write_label(write) == COMPACTED_LABEL:
                snapshot = _TableSnapshot(
                    **json.loads(folders.read_text(self.spark, f"{write}/{_MARKER}"))
                )
                snapshot.folders = [
                    f"{dirname(write)}/{folder}" for folder in snapshot.folders
                ]
            elif _parse_write_label(write) != except_label:
                added_paths = (
                    folders.glob_paths(self.spark, f"{write}/{PARTITION_COLUMN}=*")
                    if table.partition
                    else [write]
                )
                if table.mode is WriteMode.REPLACE_PARTITIONS:
                    replaced = self._replaced_by(write).union(
                        map(_parse_partition, added_paths)
                    )
                    snapshot.folders = [
                        folder
                        for folder in snapshot.folders
                        if _parse_partition(folder) not in replaced
                    ]
                snapshot = _TableSnapshot(
                    snapshot.folders + added_paths,
                    [*snapshot.labels, _parse_write_label(write)],
                    basename(write),
                )
        return snapshot
