"""Rebuild the attributes, ratings and holders tables from provider responses."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row

from marketloom.operators.profiling import table_size
from marketloom.operators.shaping import drop_empty_columns
from marketloom.sources import payloads, tables
from marketloom.sources.store import Store, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProviderTable:
    """A table overwritten via a staging table, so a failed load can be retried without reparsing the responses."""

    input_name: str
    parse: Callable[[DataFrame, DataFrame, datetime], DataFrame]
    stage: Table
    target: Table
    drops_empty_columns: bool = False

    def pull(
        self, store: Store, responses: DataFrame, tickers: DataFrame, run_time: datetime
    ) -> None:
        """Parse the provider responses into the staging table."""
        store.write(self.stage, self.parse(responses, tickers, run_time))

    def load(self, store: Store) -> Row:
        """Overwrite the target table with the staged rows, and return its `num_rows` and `num_stocks`."""
        if not store.is_written(self.stage):
            raise FileNotFoundError(f"Nothing has been staged in {self.stage.name}.")
        staged_df = store.read(self.stage)
        output_df = (
            drop_empty_columns(staged_df, keep=["stock"])
            if self.drops_empty_columns
            else staged_df
        )
        counts = table_size(store.save(self.target, output_df)).first()
        log.info(
            "Replaced %s: %d stocks, %d records",
            self.target.name,
            counts.num_stocks,
            counts.num_rows,
        )
        return counts

    def refresh(
        self, store: Store, responses: DataFrame, tickers: DataFrame, run_time: datetime
    ) -> Row:
        """Stage the parsed responses, then load them into the target table."""
        self.pull(store, responses, tickers, run_time)
        return self.load(store)


ATTRIBUTES = ProviderTable(
    "quote_payloads",
    payloads.ingest_attributes,
    tables.ATTRIBUTES_STAGE,
    tables.ATTRIBUTES,
)
RATINGS = ProviderTable(
    "rating_payloads", payloads.ingest_ratings, tables.RATINGS_STAGE, tables.RATINGS
)
HOLDERS = ProviderTable(
    "holder_payloads",
    payloads.ingest_holders,
    tables.HOLDERS_STAGE,
    tables.HOLDERS,
    drops_empty_columns=True,
)
