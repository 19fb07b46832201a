"""Sandbox copy of a market dataset for running jobs without modifying the original store."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketloom.jobs.prices import IMPORT_LABEL, initialize_history
from marketloom.runtime.scratch import create_scratch_folder
from marketloom.sources import tables
from marketloom.sources.inputs import Inputs


def create_sandbox_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Return inputs backed by a temporary store seeded with the current prices, tickers and ratings."""
    source = Inputs(spark, data_dir)
    sandbox = Inputs(spark, data_dir, create_scratch_folder(spark))
    initialize_history(sandbox.store, source.prices)
    for table in filter(
        source.store.is_written, (tables.TICKERS, tables.RATING_HISTORY)
    ):
        sandbox.store.write(table, source.store.read(table), IMPORT_LABEL)
    return sandbox
