"""Split Arrow text columns into words without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketloom.llm.arrays import to_list_array, lengths_to_offsets, chunk_ranges

BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 16


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which of the 256 byte values match a regex."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")


def estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES


def split_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> list[pa.Array]:
    """Group whole texts into blocks of about `block_bytes` to bound downstream memory usage."""
    return [
        texts[start:stop]
        for start, stop in chunk_ranges(estimate_row_bytes(texts), block_bytes)
    ] or [texts]


def iter_row_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks by the size of their `text` column, like `split_text_blocks`."""
    for batch in batches:
        for start, stop in chunk_ranges(estimate_row_bytes(batch["text"]), BLOCK_BYTES):
            yield batch.slice(start, stop - start)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets into that buffer."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `to_byte_buffers`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray = NOT_SPACE
) -> pa.ListArray:
    """Split each text into maximal runs of bytes in `word_byte_mask`, as a list of binary values."""
    data, offsets = to_byte_buffers(texts)
    in_word = word_byte_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = from_byte_buffers(data[in_word], lengths_to_offsets(ends - starts + 1))
    return to_list_array(words, np.diff(np.searchsorted(starts, offsets)))


def split_at_word_starts(
    texts: pa.Array, mark_word_starts: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each text before the bytes flagged by `mark_word_starts`. Unlike `split_words`, this keeps every byte."""
    data, offsets = to_byte_buffers(texts)
    is_boundary = np.append(mark_word_starts(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        from_byte_buffers(data, boundaries),
        np.diff(np.searchsorted(boundaries, offsets)),
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct words and each word's index into it."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )
