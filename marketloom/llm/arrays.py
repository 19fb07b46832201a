"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import zstandard


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release unused Arrow memory on exit. The pool would otherwise retain it for the life of the process."""
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    ranges = np.repeat(starts - offsets[:-1], lengths)
    ranges += np.arange(offsets[-1])
    return ranges


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    sums = np.zeros(len(lengths), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return sums


def chunk_ranges(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Group items into consecutive index ranges of roughly `target_size` each, without splitting any item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in sorted order, and the inverse indices. Values must be non-negative integers."""
    key = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 2**63:
            key = distinct_rows([key])[1].astype(np.int64)
        key *= radix
        key += column
    order = np.argsort(key)
    is_first = run_start_mask(key[order])
    inverse = np.empty(len(key), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], inverse


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest in which each node points directly to the smallest node in its component."""
    while (edge_roots := roots[edges]).size and (
        is_unmerged := edge_roots[0] != edge_roots[1]
    ).any():
        edges = edge_roots[:, is_unmerged]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits using the SplitMix64 finalizer constants."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def compress_byte_planes(planes: np.ndarray) -> bytes:
    """Compress a byte matrix with few rows, entropy-coding each row (byte plane) separately."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    chunks = [bytes([len(planes)])]
    for plane in planes:
        chunks += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def decompress_byte_planes(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping bytes of equal significance into byte planes."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return compress_byte_planes(
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T[:byte_width]
    )


def unpack_integers(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    planes = decompress_byte_planes(packed)
    values = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view(dtype).ravel()
