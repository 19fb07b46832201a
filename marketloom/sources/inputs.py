"""Input tables for a market dataset."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketloom import schemas
from marketloom.runtime import folders
from marketloom.sources import tables
from marketloom.sources.store import Store

INPUT_SCHEMAS = {
    "price_history": schemas.PRICE_HISTORY,
    "price_feed": schemas.PRICE_FEED,
    "tickers": schemas.TICKERS,
    "listing_lines": schemas.LISTING_LINES,
    "quote_payloads": schemas.PAYLOADS,
    "rating_payloads": schemas.PAYLOADS,
    "holder_payloads": schemas.PAYLOADS,
    "analyst_ratings": schemas.RATINGS,
    "index_members": schemas.INDEX_MEMBERS,
}
# Seed inputs, used only until a job writes the corresponding store table.
_STORE_TABLE_BY_INPUT = {
    "price_history": tables.PRICES,
    "tickers": tables.TICKERS,
    "analyst_ratings": tables.RATING_HISTORY,
}


@dataclass(frozen=True)
class Inputs:
    """A market data folder with one Parquet file or directory, `<name>.parquet`, per input table.

    Jobs write their tables to the `store` subfolder unless `store_folder` overrides the location.
    """

    spark: SparkSession
    folder: str
    store_folder: str | None = None

    @property
    def store(self) -> Store:
        return Store(self.spark, self.store_folder or f"{self.folder}/store")

    def delivered(self, name: str) -> DataFrame:
        """Read an input table directly from its source Parquet path."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table from the store if it has been written, otherwise from its source path."""
        if name in _STORE_TABLE_BY_INPUT and self.store.is_written(
            _STORE_TABLE_BY_INPUT[name]
        ):
            return self.store.read(_STORE_TABLE_BY_INPUT[name])
        return self.delivered(name)

    def version(self, name: str) -> str:
        """Return a version string that changes whenever the data returned by `table` changes."""
        store_version = name in _STORE_TABLE_BY_INPUT and self.store.version(
            _STORE_TABLE_BY_INPUT[name]
        )
        return store_version or folders.get_fingerprint(
            self.spark, f"{self.folder}/{name}.parquet"
        )

    @contextmanager
    def in_catalog(self, name: str) -> Iterator[str]:
        """Register an input table as a temporary view, for jobs that reference their source by name."""
        view_name = f"{name}_{uuid.uuid4().hex}"
        self.table(name).createTempView(view_name)
        try:
            yield view_name
        finally:
            self.spark.catalog.dropTempView(view_name)

    @property
    def prices(self) -> DataFrame:
        return self.table("price_history")

    @property
    def feed(self) -> DataFrame:
        return self.table("price_feed")

    @property
    def tickers(self) -> DataFrame:
        return self.table("tickers")

    @property
    def ratings(self) -> DataFrame:
        return self.table("analyst_ratings")

    @property
    def members(self) -> DataFrame:
        return self.table("index_members")
