"""Rebuild the ticker table from exchange listings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from marketloom.jobs.checks import require_equal
from marketloom.operators.profiling import check_grain
from marketloom.runtime.scratch import materialize
from marketloom.sources import tables
from marketloom.sources.files import read_csv, write_csv
from marketloom.sources.listings import MIN_MARKET_CAP, build_ticker_universe
from marketloom.sources.store import Store

log = logging.getLogger(__name__)


def refresh_tickers(
    store: Store, listing_lines: DataFrame, min_market_cap: float = MIN_MARKET_CAP
) -> DataFrame:
    """Export the listed companies as CSV, per exchange and combined, and load the combined list.

    The table is loaded from the export to keep the two consistent. Other jobs use the symbol as a join key, so
    duplicate symbols fail validation and leave the existing table unchanged.
    """
    companies = materialize(build_ticker_universe(listing_lines, min_market_cap))
    export_path = store.export_path("tickers")
    write_csv(companies, f"{export_path}/by_exchange", split_by=["se"])
    write_csv(companies, f"{export_path}/combined")
    combined = read_csv(store.spark, f"{export_path}/combined", tables.TICKERS.schema)
    grain = check_grain(combined, ["symbol"]).first()
    require_equal(grain.num_rows, grain.num_keys, "ticker rows, one per symbol")
    log.info("Exported %d tickers to %s", grain.num_rows, export_path)
    return store.save(tables.TICKERS, combined)
