"""An n-gram model shard, stored as an Elias-Fano trie (Pibiri and Venturini 2017) in an Arrow file.

Level n holds the last word of each n-gram, grouped by context. `pointers` holds the start offset of each group.
A group's word ids are offset by the end of the previous group, which makes the whole level one ascending
sequence. Probabilities and back-off weights are quantised to one byte each.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from marketloom.llm import elias_fano
from marketloom.llm.arrays import to_list_array, run_start_mask
from marketloom.llm.elias_fano import EliasFano

CERTAIN, IMPOSSIBLE = 0, 255
_CODES_PER_UNIT = 64
# Dequantisation table. Resolution is highest near 1, where the most frequently used probabilities and weights lie.
CODE_VALUES = np.append(10.0 ** -((np.arange(IMPOSSIBLE) / _CODES_PER_UNIT) ** 2), 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the nearest one-byte code."""
    codes = np.rint(_CODES_PER_UNIT * np.sqrt(np.abs(np.log10(probabilities))))
    return np.minimum(codes, IMPOSSIBLE - 1).astype(np.uint8)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    )


def build_levels(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    discount: float,
) -> pa.Table:
    """Build trie levels from sorted, distinct n-grams of the highest order, given as one column per position.

    All n-grams with the same first two words must be in the same shard. N-grams that share only the first word
    span multiple shards, so `first_word_counts` supplies that word's global count for each row.
    """
    levels, empty_codes = [], np.empty(0, np.uint8)
    is_new_prefix = np.zeros(len(counts), bool)
    contexts = np.zeros(1, np.int64)
    context_counts = None
    for depth, column in enumerate(ngrams):
        is_new_prefix |= run_start_mask(column)
        nodes = np.flatnonzero(is_new_prefix)
        pointers = np.append(np.searchsorted(nodes, contexts), len(nodes))
        word_ids = column[nodes]
        fan_out = np.diff(pointers)
        spans = word_ids[pointers[1:] - 1] + 1
        node_counts = (
            np.add.reduceat(counts, nodes) if depth else first_word_counts[nodes]
        )
        level = {
            "pointers": elias_fano.encode(pointers),
            "words": elias_fano.encode(
                word_ids + np.repeat(np.cumsum(spans) - spans, fan_out)
            ),
            "probability": (
                quantise((node_counts - discount) / np.repeat(context_counts, fan_out))
                if depth
                else empty_codes
            ),
            "backoff": (
                quantise(discount * fan_out / context_counts) if depth else empty_codes
            ),
        }
        levels.append(
            pa.record_batch(
                {
                    name: to_list_array(values, [len(values)])
                    for name, values in level.items()
                }
            )
        )
        contexts, context_counts = nodes, node_counts
    return pa.Table.from_batches(levels)


def write_trie(levels: pa.Table, path: str) -> None:
    """Write a shard to a temporary file and rename it, so retries and failures never leave a partial file at `path`."""
    file_system, target_path = _resolve_filesystem(path)
    temp_path = f"{target_path}.{uuid.uuid4().hex}"
    file_system.create_dir(target_path.rpartition("/")[0])
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, levels.schema
    ) as writer:
        writer.write_table(levels)
    file_system.move(temp_path, target_path)


class _TrieLevel:
    def __init__(self, stored: pa.RecordBatch) -> None:
        pointers, words, self.probability, self.backoff = (
            column.values.to_numpy() for column in stored.columns
        )
        self.pointers = EliasFano(pointers)
        self.words = EliasFano(words)

    def children(self, contexts: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (context, word) pair, or -1. Consecutive duplicates are looked up once."""
        is_new_context = run_start_mask(contexts)
        is_new_pair = is_new_context | run_start_mask(word_ids)
        lookup_indices = np.flatnonzero(is_new_pair)
        distinct_contexts = contexts[is_new_context]
        start = self.pointers[distinct_contexts]
        stop = self.pointers[distinct_contexts + 1]
        base = np.where(start > 0, self.words[np.maximum(start - 1, 0)] + 1, 0)
        context_indices = np.cumsum(is_new_context[lookup_indices]) - 1
        positions, is_match = self.words.successor(
            base[context_indices] + word_ids[lookup_indices]
        )
        return np.where(is_match & (positions < stop[context_indices]), positions, -1)[
            np.cumsum(is_new_pair) - 1
        ]


class Trie:
    """A shard's trie, memory-mapped on a local filesystem and otherwise read into memory."""

    def __init__(self, path: str) -> None:
        file_system, resolved_path = _resolve_filesystem(path)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        reader = pa.ipc.open_file(
            pa.memory_map(resolved_path)
            if is_local
            else file_system.open_input_file(resolved_path)
        )
        self._levels = [
            _TrieLevel(reader.get_batch(depth))
            for depth in range(reader.num_record_batches)
        ]

    def codes(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Look up each n-gram's probability and back-off codes. See `unseen_ngram_codes` for the array layout."""
        codes = unseen_ngram_codes(len(ngrams), len(ngrams[0]))
        rows = np.arange(len(ngrams[0]))
        nodes = np.zeros(len(ngrams[0]), np.int64)
        for depth, level in enumerate(self._levels):
            children = level.children(nodes, ngrams[depth][rows])
            matched = np.flatnonzero(children >= 0)
            if depth:
                codes[depth - 1, 0, rows[matched]] = level.probability[
                    children[matched]
                ]
                codes[depth - 1, 1, rows] = level.backoff[nodes]
            rows, nodes = rows[matched], children[matched]
        return codes


def unseen_ngram_codes(order: int, count: int) -> np.ndarray:
    """Return the default codes for unseen n-grams: probability 0 and back-off weight 1.

    For the first n words of n-gram i, `[n - 2, 0, i]` encodes the discounted probability of the last word given
    its context, and `[n - 2, 1, i]` encodes the back-off weight from that context to the next shorter one.
    """
    return np.tile(np.array([[IMPOSSIBLE], [CERTAIN]], np.uint8), (order - 1, 1, count))
