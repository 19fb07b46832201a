"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import union_components
from marketloom.llm.frames import salted_join, stored
from marketloom.operators.skew import fits_broadcast

# A task unites this many edges in a few megabytes.
MAX_REMAINING_EDGES = 50_000


def _distinct_edges(links: DataFrame) -> DataFrame:
    ordered = links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stored(ordered.filter(F.col("a") != F.col("b")).distinct())


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """For each node, the first of itself and its neighbours.

    The first step goes by value, which settles stars around their smallest node at once. Later steps shuffle
    the order, so that a chain of any length is halved each time.
    """

    def priority(node: Column) -> Column:
        return F.xxhash64(node, F.lit(step)) if step else node

    a, b = F.col("a"), F.col("b")
    first = F.when(priority(a) < priority(b), a).otherwise(b)
    offers = edges.select(F.explode(F.array(a, b)).alias("node"), first.alias("leader"))
    return stored(
        offers.groupBy("node").agg(
            F.min_by("leader", priority(F.col("leader"))).alias("leader")
        )
    )


def _join_nodes(
    rows: DataFrame, per_node: DataFrame, n_edges: int, key: str, spread_by: str
) -> DataFrame:
    """Left-join a table that has at most one row for each end of `n_edges` edges."""
    if fits_broadcast(2 * n_edges):
        return rows.join(F.broadcast(per_node), key, "left")
    return salted_join(rows, per_node, key, spread_by, "left")


def _contract_edges(edges: DataFrame, leaders: DataFrame, n_edges: int) -> DataFrame:
    for end, other in (("a", "b"), ("b", "a")):
        edges = _join_nodes(
            edges, leaders.toDF(end, f"leader_{end}"), n_edges, end, spread_by=other
        )
    return _distinct_edges(
        edges.select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b"))
    )


def _union_remaining_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if received := list(batches):
        ends = pa.concat_arrays(pa.concat_batches(received).columns).dictionary_encode()
        roots = union_components(
            np.arange(len(ends.dictionary)), ends.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch(
            {"node": ends.dictionary, "component": ends.dictionary.take(roots)}
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Give every `node` that the links `a`-`b` join to another a `component`, which is one of its group's nodes.

    Each step is stored, and none gathers a component or a node's neighbours in one place. A step costs the same
    jobs however few edges it gets, so a remainder of at most `MAX_REMAINING_EDGES` is united in a task instead.
    """
    edges, steps = _distinct_edges(links), []
    while (n_edges := edges.count()) > (MAX_REMAINING_EDGES if steps else 0):
        leaders = _select_leaders(edges, len(steps))
        steps.append((leaders, n_edges))
        edges = _contract_edges(edges, leaders, n_edges)
    components = edges.toDF("node", "component")
    if n_edges:
        components = stored(
            edges.coalesce(1).mapInArrow(_union_remaining_edges, components.schema)
        )
    for leaders, n_edges in reversed(steps):
        later = _join_nodes(
            leaders,
            components.toDF("leader", "component"),
            n_edges,
            "leader",
            spread_by="node",
        )
        components = stored(
            later.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return components
