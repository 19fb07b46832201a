"""Access to Spark catalog tables and JDBC databases."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession


def scan_table(
    spark: SparkSession, table_name: str, predicate: Column | str | None = None
) -> DataFrame:
    """Read a catalog table or view with an optional predicate, which Spark pushes down to the source."""
    df = spark.table(table_name)
    return df if predicate is None else df.filter(predicate)


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed over JDBC. The driver JAR must be on the cluster's classpath."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_rows: int = 1000

    def options(self, table: str) -> dict[str, str]:
        """Return the Spark JDBC options for `table`."""
        return {
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
            "fetchsize": str(self.batch_rows),
            "batchsize": str(self.batch_rows),
        }

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str,
        lower_bound: date | int,
        upper_bound: date | int,
    ) -> DataFrame:
        """Read a full table in parallel. The bounds only determine partition ranges and do not filter rows."""
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }
        return (
            spark.read.format("jdbc")
            .options(**self.options(table), **partition_options)
            .load()
        )

    def write(self, rows: DataFrame, table: str, mode: str = "append") -> None:
        """Insert rows in batches using the given Spark save mode."""
        rows.write.format("jdbc").options(**self.options(table)).mode(mode).save()
