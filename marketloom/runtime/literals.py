"""Small literal tables built from job parameters, such as a run calendar."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame embedded in the query plan, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def literal_array(rows: Iterable[Sequence], schema: StructType) -> Column:
    """Build a constant array of structs, sent to the JVM as one JSON literal rather than field by field."""
    rows_json = json.dumps(
        [dict(zip(schema.names, row)) for row in rows],
        default=lambda value: value.isoformat(),
    )
    return F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
