"""Plans that run each ingestion job once against a new store."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketloom.jobs import nightly, prices, provider
from marketloom.jobs.catch_up import catch_up
from marketloom.jobs.tickers import refresh_tickers
from marketloom.market import run_times
from marketloom.operators import filters, profiling
from marketloom.operators.shaping import union_with_labels
from marketloom.plans.study import AS_OF, LOAD_DAY, LOAD_TIME, SMALL_MARKET_MIN_ROWS
from marketloom.sources import listings, payloads
from marketloom.sources.files import read_csv, write_csv
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ticker table from exchange listings, keeping companies with a market cap of at least one million."""
    return refresh_tickers(
        Store.temporary(spark), Inputs(spark, data_dir).table("listing_lines")
    )


def ticker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current and rebuilt ticker tables so changes can be reviewed before they affect downstream loads."""
    data = Inputs(spark, data_dir)
    return profiling.diff_tickers(
        data.tickers, listings.build_ticker_universe(data.table("listing_lines"))
    )


def tickers_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the ticker table through CSV, inferring types as a consumer without the schema would."""
    tickers = Inputs(spark, data_dir).tickers
    path = Store.temporary(spark).export_path("tickers")
    write_csv(tickers, path)
    inferred_df = read_csv(spark, path)
    return inferred_df.select(
        *(inferred_df[field.name].cast(field.dataType) for field in tickers.schema)
    )


def sample_tickers(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of symbols for a trial load."""
    return filters.sample_tickers(
        Inputs(spark, data_dir).tickers.select("symbol", "company_name", "se"),
        size,
        seed,
    )


def price_backfill(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = LOAD_TIME,
    start: date | None = None,
) -> DataFrame:
    """Backfill a new price history from the landed bars of all listed symbols."""
    data = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    prices.backfill(store, data.feed, data.tickers, run_time, start=start)
    return prices.read_history(store)


def daily_price_load(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Incrementally load bars newer than the price history's watermark and return the appended rows."""
    data = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    prices.initialize_history(store, data.prices)
    prices.incremental_load(store, data.feed, data.tickers, run_time)
    return prices.read_appended_rows(store)


def nightly_load_replay(
    spark: SparkSession, data_dir: str, first: date = AS_OF, last: date = LOAD_DAY
) -> DataFrame:
    """Replay missed nightly loads and return a log of statuses, appended row counts and missed late-arriving bars."""
    data = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    prices.initialize_history(store, data.prices)
    return catch_up(store, data.feed, data.tickers, run_times(first, last))


def price_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the price history by stock and date, including late-arriving bars and corrections."""
    data = Inputs(spark, data_dir)
    return prices.merge_feed(
        Store.temporary(spark), data.prices, data.feed, data.tickers
    )


def _refresh_and_read(
    table: provider.ProviderTable, data: Inputs, run_time: datetime
) -> DataFrame:
    store = Store.temporary(data.spark)
    table.refresh(store, data.table(table.input_name), data.tickers, run_time)
    return store.read(table.target)


def attributes_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Rebuild company names, current prices and analyst price targets from quote responses."""
    return _refresh_and_read(provider.ATTRIBUTES, Inputs(spark, data_dir), run_time)


def ratings_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Rebuild the ratings table from each stock's list of ratings."""
    return _refresh_and_read(provider.RATINGS, Inputs(spark, data_dir), run_time)


def ratings_history_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Merge deduplicated new ratings from the nightly load into the history, preserving all existing rows."""
    return nightly.load_ratings(
        Store.temporary(spark), Inputs(spark, data_dir), run_time
    )


def holders_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Rebuild the institutional holders table from each stock's list of holders."""
    return _refresh_and_read(provider.HOLDERS, Inputs(spark, data_dir), run_time)


def holder_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in holder responses and identify those that are always null."""
    data = Inputs(spark, data_dir)
    return payloads.profile_fields(data.table("holder_payloads"), data.tickers)


def unanswered_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed symbols that a refresh skips because they have no valid response, so they can be retried."""
    data = Inputs(spark, data_dir)
    readers = {
        "quote": payloads.usable_quotes,
        "rating": payloads.usable_lists,
        "holder": payloads.usable_lists,
    }

    def find_missing_symbols(kind: str) -> DataFrame:
        responses = data.table(f"{kind}_payloads")
        return payloads.find_missing_responses(
            responses, readers[kind](responses), data.tickers
        )

    return union_with_labels(
        "kind", {kind: find_missing_symbols(kind) for kind in readers}
    )


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = LOAD_TIME,
    min_rows: int = SMALL_MARKET_MIN_ROWS,
) -> DataFrame:
    """Run the full nightly pipeline and return the size of each table."""
    data = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    prices.initialize_history(store, data.prices)
    nightly.run_night(store, data, run_time, min_rows)
    return nightly.get_table_sizes(store)
