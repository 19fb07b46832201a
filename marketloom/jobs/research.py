"""Materialized tables and exports that analysts and the dashboard read frequently."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketloom.functions.dates import day
from marketloom.jobs.checks import require_equal
from marketloom.jobs.trend import read_latest_run
from marketloom.operators import screens
from marketloom.operators.bars import BAR_KEY, daily_closes
from marketloom.operators.consensus import monthly_consensus, overlay_consensus
from marketloom.operators.dashboard import price_panel, build_stock_table
from marketloom.operators.filters import filter_dates, latest_date
from marketloom.operators.indicators import price_indicators
from marketloom.operators.outcomes import rating_outcomes, join_holding_period_bars
from marketloom.operators.shaping import union_with_labels
from marketloom.operators.skew import StockSplit
from marketloom.operators.trend import history_fits
from marketloom.runtime.scratch import materialize
from marketloom.runtime.session import run_concurrently
from marketloom.sources import tables
from marketloom.sources.database import scan_table
from marketloom.sources.files import read_csv, read_json, write_csv, write_json
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store, Table

log = logging.getLogger(__name__)


def export_csv(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Export a DataFrame as CSV and read the export back."""
    path = store.export_path(name)
    write_csv(df, path)
    log.info("Exported %s to %s", name, path)
    return read_csv(store.spark, path, df.schema)


def export_json(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Export a DataFrame as JSON Lines and read the export back."""
    path = store.export_path(name)
    write_json(df, path)
    log.info("Exported %s to %s", name, path)
    return read_json(store.spark, path, df.schema)


def snapshot_prices(store: Store, table_name: str, start: date) -> DataFrame:
    """Overwrite the price snapshot with the rows of a catalog table dated `start` or later."""
    recent_prices = scan_table(
        store.spark, table_name, F.col("trade_date") >= day(start)
    )
    return store.save(tables.PRICE_SNAPSHOT, recent_prices)


def save_panel(store: Store, panel: DataFrame, label: str = "write") -> DataFrame:
    """Overwrite the dashboard's price panel, clustered by stock so that single-stock reads can use data skipping."""
    clustered = panel.repartitionByRange("stock").sortWithinPartitions(
        "stock", "trade_date"
    )
    return store.save(tables.PRICE_PANEL, clustered, label)


def refresh_rating_windows(
    store: Store, ratings: DataFrame, prices: DataFrame, months: int = 1
) -> DataFrame:
    """Overwrite the table that joins each rating to the bars in its holding period."""
    return store.save(
        tables.RATING_WINDOWS, join_holding_period_bars(ratings, prices, months)
    )


def refresh_outcomes(
    store: Store, ratings: DataFrame, prices: DataFrame, label: str = "write"
) -> DataFrame:
    """Overwrite the outcomes table and log its row count alongside the number of distinct ratings.

    The counts can differ when a rating has no prices or its stock changed exchange during the holding period.
    """
    observation = Observation()
    outcomes = store.save(
        tables.RATING_OUTCOMES,
        rating_outcomes(ratings, prices, tally=observation),
        label,
    )
    # Read the metrics only for a non-empty result: Spark optimizes the observation out of an empty plan.
    if n_outcomes := outcomes.count():
        log.info(
            "Stored %d outcomes for %d distinct ratings",
            n_outcomes,
            observation.get["num_ratings"],
        )
    else:
        log.warning("No rating has prices in its holding period")
    return outcomes


def build_validated_overlay(prices: DataFrame, ratings: DataFrame) -> DataFrame:
    """Enrich daily closes with the monthly consensus and validate that the bar count is unchanged."""
    by_bar = StockSplit.of(prices).gathered(BAR_KEY)
    consensus = monthly_consensus(ratings)
    bars = by_bar.apply(daily_closes)
    enriched = by_bar.apply(lambda df: overlay_consensus(daily_closes(df), consensus))
    overlay, expected_count = run_concurrently(
        prices.sparkSession, lambda: materialize(enriched), bars.count
    )
    require_equal(overlay.count(), expected_count, "bars after the overlay")
    return overlay


@dataclass(frozen=True)
class DerivedTable:
    """A table derived from input tables, whose materialized copy is used only while it is up to date.

    Staleness is detected through the copy's label, a hash of the parameter and the source table versions.
    """

    inputs: Inputs
    table: Table
    sources: Sequence[str]
    compute: Callable[[], DataFrame]
    parameter: date | None = None
    save: Callable[[str], DataFrame] | None = None

    def _label(self) -> str:
        cache_key = repr([self.parameter, *map(self.inputs.version, self.sources)])
        return f"from-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"

    def stored(self) -> DataFrame | None:
        """Return the materialized copy, or None if it is missing or stale."""
        labels = self.inputs.store.labels(self.table)
        return (
            self.inputs.store.read(self.table)
            if labels and labels[-1] == self._label()
            else None
        )

    def rows(self) -> DataFrame:
        """Return the materialized copy if it is up to date, otherwise recompute without writing to the store."""
        return self.stored() or self.compute()

    def refresh(self) -> DataFrame:
        """Return the materialized copy, rebuilding it first if it is missing or stale."""
        if current := self.stored():
            return current
        label = self._label()
        return (
            self.save(label)
            if self.save
            else self.inputs.store.save(self.table, self.compute(), label)
        )


def fits_table(inputs: Inputs, start: date | None) -> DerivedTable:
    """Define the table of trends fitted to each stock's price history from `start` onward."""

    def compute() -> DataFrame:
        return history_fits(filter_dates(inputs.prices, start), inputs.tickers)

    return DerivedTable(
        inputs, tables.HISTORY_FITS, ["price_history", "tickers"], compute, start
    )


def indicators_table(inputs: Inputs, start: date | None) -> DerivedTable:
    """Define the table of daily closes, moving averages and returns from `start` onward."""

    def compute() -> DataFrame:
        by_stock = StockSplit.of(filter_dates(inputs.prices, start)).gathered()
        return by_stock.apply(lambda prices: price_indicators(daily_closes(prices)))

    return DerivedTable(
        inputs, tables.PRICE_INDICATORS, ["price_history"], compute, start
    )


def panel_table(inputs: Inputs, as_of: date) -> DerivedTable:
    """Define the dashboard's price panel table."""

    def compute() -> DataFrame:
        return price_panel(inputs.prices, as_of)

    def save(label: str) -> DataFrame:
        return save_panel(inputs.store, compute(), label)

    return DerivedTable(
        inputs, tables.PRICE_PANEL, ["price_history"], compute, as_of, save
    )


def consensus_table(inputs: Inputs) -> DerivedTable:
    """Define the monthly consensus table over the full rating history."""
    return DerivedTable(
        inputs,
        tables.MONTHLY_CONSENSUS,
        ["analyst_ratings"],
        lambda: monthly_consensus(inputs.ratings),
    )


def outcomes_table(inputs: Inputs) -> DerivedTable:
    """Define the outcomes table over the full rating history."""
    return DerivedTable(
        inputs,
        tables.RATING_OUTCOMES,
        ["analyst_ratings", "price_history"],
        compute=lambda: rating_outcomes(inputs.ratings, inputs.prices),
        save=lambda label: refresh_outcomes(
            inputs.store, inputs.ratings, inputs.prices, label
        ),
    )


def run_portfolio_study(inputs: Inputs, start: date | None) -> DataFrame:
    """Refresh the fits and indicators tables, then build the whole-share and fractional portfolios from them."""
    refreshed = run_concurrently(
        inputs.spark,
        fits_table(inputs, start).refresh,
        indicators_table(inputs, start).refresh,
    )
    portfolios = {
        "whole_share": screens.whole_share_portfolio(*refreshed),
        "fractional": screens.fractional_portfolio(*refreshed),
    }
    prices_through = latest_date(inputs.prices).alias("prices_through")
    return (
        union_with_labels("list_name", portfolios)
        .drop("has_momentum")
        .select(prices_through, "*")
    )


def publish_dashboard(inputs: Inputs, as_of: date) -> DataFrame:
    """Refresh the dashboard's price panel and stock table using only stored tables, and return the stock table."""
    store = inputs.store
    panel, consensus = run_concurrently(
        inputs.spark,
        panel_table(inputs, as_of).refresh,
        consensus_table(inputs).refresh,
    )
    stock_details = store.read(tables.ATTRIBUTES), store.read(tables.HOLDERS)
    published = store.save(
        tables.DASHBOARD,
        build_stock_table(read_latest_run(store), panel, consensus, *stock_details),
    )
    freshness = (
        published.agg(F.max("model_date")).select(latest_date(panel), "*").first()
    )
    log.info(
        "Published the dashboard with prices through %s and the model of %s", *freshness
    )
    return published
