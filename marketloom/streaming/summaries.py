"""Incremental aggregations: price feed completeness and monthly analyst consensus.

Late data must always be counted, which rules out a watermark, and without one streaming state is unbounded.
These jobs are therefore stateless. Each micro-batch is reduced to partial aggregates that are appended to a
store table, and only the summary rows affected by the batch are recomputed from those aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions.dates import market_clock
from marketloom.operators.consensus import (
    CONSENSUS_KEY,
    aggregate_months,
    score_ratings,
)
from marketloom.operators.filters import filter_on_dates
from marketloom.operators.skew import materialize_lookup
from marketloom.runtime.scratch import materialized
from marketloom.sources import tables
from marketloom.sources.store import Store, Table
from marketloom.streaming.landing import start_stream


@dataclass(frozen=True)
class IncrementalSummary:
    """A summary `table`, unique on `keys` (the last is a date), built from the partial aggregates in `tallies`."""

    table: Table
    keys: Sequence[str]
    tallies: Table
    tally: Callable[[DataFrame], DataFrame]
    summarise: Callable[[DataFrame], DataFrame]

    def add(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the summary. Its ID is stored with its partial aggregates, so retries are idempotent."""
        label, keys = f"batch-{batch_id}", list(self.keys)
        with materialized(store.spark, self.tally(batch_df)) as batch_agg_df:
            if label not in store.labels(self.tallies):
                store.write(self.tallies, batch_agg_df, label)
            affected_keys_df = materialize_lookup(batch_agg_df.select(keys).distinct())
            dates = [
                day for (day,) in batch_agg_df.select(keys[-1]).distinct().collect()
            ]
            partial_agg_df = filter_on_dates(
                store.read(self.tallies, self.tallies.partitions_of(batch_agg_df)),
                dates,
                keys[-1],
            )
            unchanged_df = store.read(
                self.table, self.table.partitions_of(batch_agg_df)
            ).join(affected_keys_df, keys, "left_anti")
            store.write(
                self.table,
                self.summarise(
                    partial_agg_df.join(affected_keys_df, keys, "left_semi")
                ).unionByName(unchanged_df),
            )

    def start(
        self, store: Store, stream_df: DataFrame, trigger_interval: str | None
    ) -> StreamingQuery:
        output_tables = [self.tallies, self.table]
        return start_stream(
            stream_df,
            store,
            self.table.name,
            lambda *args: self.add(store, *args),
            output_tables,
            trigger_interval,
        )


def tally_downloads(feed: DataFrame) -> DataFrame:
    """Compute the row count and the first and last fetch times per trade date and symbol."""
    return (
        feed.dropna(subset="trade_date")
        .groupBy("trade_date", "symbol")
        .agg(
            F.count("*").alias("num_rows"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )


def feed_completeness(tallies: DataFrame) -> DataFrame:
    """Count rows, symbols and late symbols (first fetched after that date in market time) per trade date."""
    num_rows = F.sum("num_rows").alias("num_rows")
    fetch_range = F.min("first_fetch").alias("first_fetch"), F.max("last_fetch").alias(
        "last_fetch"
    )
    is_late = market_clock(F.col("first_fetch")).cast("date") > F.col("trade_date")
    per_symbol_df = tallies.groupBy("trade_date", "symbol").agg(num_rows, *fetch_range)
    return per_symbol_df.groupBy("trade_date").agg(
        num_rows,
        F.count("symbol").alias("num_symbols"),
        F.count_if(is_late).alias("num_late"),
        *fetch_range,
    )


def tally_ratings(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and earliest rating time per stock, month, firm and score."""
    grouped = score_ratings(ratings).groupBy(*CONSENSUS_KEY, "firm", "grade_score")
    return grouped.agg(
        F.min("recom_date").alias("recom_date"), F.count("*").alias("num_ratings")
    )


def tallied_consensus(tallies: DataFrame) -> DataFrame:
    return aggregate_months(tallies, F.col("num_ratings"))


COMPLETENESS = IncrementalSummary(
    tables.FEED_COMPLETENESS,
    ["trade_date"],
    tables.FEED_TALLIES,
    tally_downloads,
    feed_completeness,
)
CONSENSUS = IncrementalSummary(
    tables.CONSENSUS,
    CONSENSUS_KEY,
    tables.RATING_TALLIES,
    tally_ratings,
    tallied_consensus,
)


def stream_feed_completeness(
    store: Store, feed: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that incrementally updates the `feed_completeness` table."""
    return COMPLETENESS.start(store, feed, trigger_interval)


def stream_monthly_consensus(
    store: Store, ratings: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that incrementally updates the `consensus` table."""
    return CONSENSUS.start(store, ratings, trigger_interval)
