"""CSV and JSON Lines exports that round-trip losslessly. Exports never overwrite an existing path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180: quotes are escaped by doubling; backslashes and leading or trailing whitespace are preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# ISO 8601 with microsecond precision; Spark's default formats truncate to milliseconds.
ISO_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Unquoted empty fields are always read as null. A Unicode noncharacter as nullValue keeps "" an empty string.
_NULL_SENTINEL = chr(0xFDD0)


def write_csv(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> None:
    """Write CSV with a header, partitioned by the `split_by` columns."""
    df.write.options(header=True, **CSV_DIALECT, **ISO_FORMATS).partitionBy(
        *split_by
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with a header, inferring the schema if none is given.

    Quoted fields may contain line breaks, so files are not splittable and reads are only parallel across files.
    """
    reader = spark.read.options(
        header=True, multiLine=True, **CSV_DIALECT, **ISO_FORMATS
    )
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, nullValue=_NULL_SENTINEL
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines with ISO 8601 dates and explicit nulls."""
    df.write.options(ignoreNullFields=False, **ISO_FORMATS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines export, failing on malformed records instead of returning nulls."""
    return spark.read.options(mode="FAILFAST", **ISO_FORMATS).json(path, schema=schema)
