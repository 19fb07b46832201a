"""Built-in reports and job runs over a directory of input tables.

Every public function here takes `(spark, data_dir)` and returns a DataFrame. Functions that run a job use a
temporary store. Each companion `_sql` module defines equivalent DuckDB reference queries for the tests.
"""
