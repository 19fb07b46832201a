"""Helpers for comparing Spark results with DuckDB reference queries."""

import duckdb
import numpy as np
import pyarrow as pa

from marketloom.sources.inputs import INPUT_SCHEMAS


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def _sort_rows(table):
    """Sort by non-floating-point columns first, so rounding differences don't reorder the rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_tables_equal(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_array_equal(
                actual_col.is_null(),
                expected_col.is_null(),
                err_msg=f"nulls of {field.name}",
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=tolerance, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            np.testing.assert_array_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), err_msg=field.name
            )


def assert_matches_sql(df, query, data_dir, tolerance=1e-9):
    assert_tables_equal(df.toArrow(), run_sql(query, data_dir), tolerance)
