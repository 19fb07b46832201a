"""Maintain the analyst rating history. The provider's nightly feed contains only recent ratings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.jobs.prices import IMPORT_LABEL
from marketloom.operators.outcomes import RATING_KEY
from marketloom.operators.shaping import earliest_per_key
from marketloom.runtime.scratch import materialize
from marketloom.sources import tables
from marketloom.sources.store import Store

log = logging.getLogger(__name__)


def find_new_ratings(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the deduplicated incoming ratings that are not in the history, using null-safe key comparison.

    Among duplicates, keep the first row ordered by `from_grade` and then `rating_action`, with nulls last.
    """
    rating_key = F.struct(*RATING_KEY).alias("rating")
    sort_key = F.struct(
        F.isnull("from_grade"), "from_grade", F.isnull("rating_action"), "rating_action"
    )
    deduplicated = earliest_per_key(
        incoming.select("*", rating_key, sort_key.alias("preference")),
        ["rating"],
        "preference",
    )
    return deduplicated.join(
        history.select(rating_key).distinct(), "rating", "left_anti"
    ).select(incoming.columns)


def merge_ratings(store: Store, initial_history: DataFrame) -> DataFrame:
    """Append new rows from the refreshed ratings table to the history, seeded with `initial_history` on the first run.

    Returns the full history, with `merge_action` set to 'kept' or 'inserted'. Existing rows are never updated.
    """
    table = tables.RATING_HISTORY
    if not store.is_written(table):
        store.write(table, initial_history, IMPORT_LABEL)
    incoming = store.read(tables.RATINGS)
    existing = store.read(table)
    new = materialize(
        find_new_ratings(incoming, store.read(table, table.partitions_of(incoming)))
    )
    if n_inserted := new.count():
        store.write(table, new)
    log.info("Added %d ratings to the history", n_inserted)
    return existing.withColumn("merge_action", F.lit("kept")).unionByName(
        new.withColumn("merge_action", F.lit("inserted"))
    )
