"""Self-join of 64-bit fingerprints by Hamming distance, using binary tries.

The traversal expands pairs of trie nodes, accumulates their bit mismatches, and prunes a pair as soon as it
exceeds the error budget for its depth.

Split the bits into k + 1 cyclic blocks. If two fingerprints differ in at most k bits then, by the cycle lemma,
there is a starting block from which the first j blocks contain fewer than j mismatches, for every j. One trie is
therefore traversed per starting block, with a budget that starts at 0 and grows by 1 per block. No pair is missed,
and the dense upper levels of the tries, where a constant budget would prune nothing, are cheap to traverse.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import lengths_to_offsets, run_start_mask, union_components
from marketloom.llm.frames import stored
from marketloom.operators.skew import broadcast_if_small
from marketloom.runtime.session import get_task_count

BITS = 64
MAX_PAIR_ROWS = 20_000
ROWS_PER_TASK = 100_000
BITS_PER_STEP = 4
PAIRS_PER_CHUNK = 1 << 15
_NODE_PAIR_COLUMNS = ["trie", "depth", "left", "right"]


def error_budget(depth: int, max_distance: int) -> int:
    """Return the number of mismatches allowed in the first `depth` bits of a trie."""
    return (depth * (max_distance + 1) - 1) // BITS


def _root_depth(max_distance: int) -> int:
    return BITS // (max_distance + 1)


def find_leaf_pairs(
    keys: np.ndarray, node_pairs: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse node pairs depth first, in chunks, and yield matching leaf pairs as indices into `keys`.

    A node is a range of sorted, distinct keys. `node_pairs` has one column (start, stop, start, stop) per pair.
    """
    zero_prefix_counts: dict[int, np.ndarray] = {}
    stack = [
        (
            _root_depth(max_distance),
            np.vstack([node_pairs, np.zeros_like(node_pairs[0])]).astype(np.int32),
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaves = pairs[[0, 2]].compress(is_leaf_pair & (pairs[0] != pairs[2]), axis=1)
        yield leaves[
            :, np.bitwise_count(keys[leaves[0]] ^ keys[leaves[1]]) <= max_distance
        ]
        if is_leaf_pair.all():
            continue
        if depth not in zero_prefix_counts:
            zero_prefix_counts[depth] = lengths_to_offsets(
                keys & np.uint64(1 << (BITS - 1 - depth)) == 0
            ).astype(np.int32)
        a_start, a_stop, b_start, b_stop, mismatches = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        a_split = (
            a_start
            + zero_prefix_counts[depth][a_stop]
            - zero_prefix_counts[depth][a_start]
        )
        b_split = (
            b_start
            + zero_prefix_counts[depth][b_stop]
            - zero_prefix_counts[depth][b_start]
        )
        children = np.hstack(
            [
                (a_start, a_split, b_start, b_split, mismatches),
                (a_split, a_stop, b_split, b_stop, mismatches),
                (a_start, a_split, b_split, b_stop, mismatches + 1),
                (a_split, a_stop, b_start, b_split, mismatches + 1),
            ]
        )
        is_valid_pair = (
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[0] <= children[2])
        )
        children = children.compress(
            is_valid_pair & (children[4] <= error_budget(depth + 1, max_distance)),
            axis=1,
        )
        chunk_starts = range(0, children.shape[1], PAIRS_PER_CHUNK)
        stack += [
            (depth + 1, children[:, start : start + PAIRS_PER_CHUNK])
            for start in chunk_starts
        ]


def _link_node_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    input_batches = list(batches)
    if not input_batches:
        return
    table = pa.Table.from_batches(input_batches)
    columns = {name: table[name].to_numpy() for name in table.column_names}
    is_pair_start = np.logical_or.reduce(
        [run_start_mask(columns[name]) for name in _NODE_PAIR_COLUMNS]
    )
    node_offsets = np.append(
        np.flatnonzero(is_pair_start | run_start_mask(columns["node"])), len(table)
    )
    left = np.flatnonzero(is_pair_start[node_offsets[:-1]])
    right = np.append(left[1:], len(node_offsets) - 1) - 1
    node_pairs = np.stack(
        [
            node_offsets[left],
            node_offsets[left + 1],
            node_offsets[right],
            node_offsets[right + 1],
        ]
    )
    fingerprints, fingerprint_indices = np.unique(
        columns["fingerprint"], return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for leaves in find_leaf_pairs(
        columns["key"].view(np.uint64), node_pairs, max_distance
    ):
        roots = union_components(roots, fingerprint_indices[leaves])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    yield pa.record_batch(
        {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
    )


def _node_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", BITS - depth)


def _node_pairs_at_depth(
    entries_df: DataFrame, depth: int, partner: Column
) -> DataFrame:
    node = _node_prefix(depth)
    pair_columns = {
        "depth": F.lit(depth),
        "left": F.least(node, partner),
        "right": F.greatest(node, partner),
    }
    return entries_df.withColumns({"node": node, **pair_columns}).select(
        *_NODE_PAIR_COLUMNS, "node", "key", "fingerprint"
    )


def _expand_node_pairs(
    pairs_df: DataFrame, depth: int, next_depth: int, max_distance: int
) -> DataFrame:
    """Expand node pairs into the descendant pairs at `next_depth` that are within the error budget."""
    children_df = stored(
        pairs_df.select(
            "trie",
            F.col("node").alias("partner"),
            _node_prefix(next_depth).alias("child"),
        ).distinct()
    )
    with_partner_df = pairs_df.withColumn(
        "partner", F.col("left").bitwiseXOR(F.col("right")).bitwiseXOR(F.col("node"))
    )
    joined_df = with_partner_df.join(
        broadcast_if_small(children_df, children_df.count()), ["trie", "partner"]
    )
    mismatches = F.bit_count(_node_prefix(next_depth).bitwiseXOR(F.col("child")))
    return stored(
        _node_pairs_at_depth(
            joined_df.filter(mismatches <= error_budget(next_depth, max_distance)),
            next_depth,
            F.col("child"),
        )
    )


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, max_pair_rows: int = MAX_PAIR_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance` bits.

    The input must be materialized and have a distinct `fingerprint` column. Each task returns a spanning forest
    rather than every pair in a dense cluster.

    Node pairs with more than `max_pair_rows` fingerprints are repeatedly expanded in Spark, so no task receives
    an unbounded group.
    """
    if not 0 <= max_distance < BITS or max_pair_rows < 2:
        raise ValueError(
            f"The distance must be below {BITS}, and a node pair needs room for two fingerprints."
        )
    rotations = [
        BITS * block // (max_distance + 1) for block in range(max_distance + 1)
    ]
    keys = [
        F.shiftleft("fingerprint", n).bitwiseOR(
            F.shiftrightunsigned("fingerprint", BITS - n)
        )
        for n in rotations
    ]
    depth = _root_depth(max_distance)
    small_pair_dfs = []
    n_rows = 0
    entries_df = fingerprints_df.select(
        "fingerprint", F.posexplode(F.array(keys)).alias("trie", "key")
    )
    pairs_df = _node_pairs_at_depth(entries_df, depth, _node_prefix(depth))
    while True:
        n_rows += pairs_df.count()
        skewed_keys_df = stored(
            pairs_df.groupBy(_NODE_PAIR_COLUMNS)
            .count()
            .filter(F.col("count") > max_pair_rows)
        )
        if not (n_skewed := skewed_keys_df.count()):
            break
        small_pair_dfs.append(
            pairs_df.join(
                broadcast_if_small(skewed_keys_df, n_skewed),
                _NODE_PAIR_COLUMNS,
                "left_anti",
            )
        )
        skewed_pairs_df = pairs_df.join(
            broadcast_if_small(skewed_keys_df, n_skewed),
            _NODE_PAIR_COLUMNS,
            "left_semi",
        )
        next_depth = min(depth + BITS_PER_STEP, BITS)
        pairs_df = _expand_node_pairs(skewed_pairs_df, depth, next_depth, max_distance)
        depth = next_depth
    n_partitions = max(
        get_task_count(fingerprints_df.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)
    )
    partitioned_df = reduce(
        DataFrame.unionByName, small_pair_dfs, pairs_df
    ).repartition(n_partitions, *_NODE_PAIR_COLUMNS)
    sorted_df = partitioned_df.sortWithinPartitions(*_NODE_PAIR_COLUMNS, "node", "key")
    return sorted_df.mapInArrow(
        partial(_link_node_pairs, max_distance), "a bigint, b bigint"
    )
