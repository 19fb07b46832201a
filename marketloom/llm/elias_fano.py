"""Elias-Fano encoding of non-decreasing sequences, with vectorized search directly on the encoded data.

A value's low bits are stored verbatim. Its high part `h` sets bit `h + index` of a bit vector, so the n-th set bit
locates the n-th value and the n-th zero bit marks the end of the values whose high part is n.
"""

from __future__ import annotations

import numpy as np

from marketloom.llm.arrays import lengths_to_offsets, run_start_mask

_HEADER_WORDS = 3
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# Lookup table: entry [8 * byte + n] is the position of the byte's n-th set bit.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


def _pack_bit_fields(
    values: np.ndarray, positions: np.ndarray, n_bits: int
) -> np.ndarray:
    """Pack values into 64-bit words at the given bit positions. Positions must ascend and fields must not overlap."""
    words = np.zeros(n_bits // 64 + 2, np.uint64)
    word_indices = positions >> 6
    shifts = (positions & 63).astype(np.uint64)
    starts = np.flatnonzero(run_start_mask(word_indices))
    words[word_indices[starts]] = np.bitwise_or.reduceat(values << shifts, starts)
    words[word_indices[starts] + 1] |= np.bitwise_or.reduceat(
        values >> np.uint64(1) >> (np.uint64(63) - shifts), starts
    )
    return words


def encode(values: np.ndarray) -> np.ndarray:
    """Encode values as a header, high bits, a rank directory (ones and zeros before each high word) and low bits."""
    count = len(values)
    max_value = int(values[-1]) if len(values) else 0
    low_width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
    indices = np.arange(count)
    high = _pack_bit_fields(
        np.ones(count, np.uint64),
        (values >> low_width) + indices,
        (max_value >> low_width) + count,
    )
    low = _pack_bit_fields(
        (values & ((1 << low_width) - 1)).astype(np.uint64),
        indices * low_width,
        count * low_width,
    )
    ones = lengths_to_offsets(np.bitwise_count(high))[:-1]
    directory = (
        np.concatenate([ones, 64 * np.arange(len(high)) - ones])
        .astype(np.uint32)
        .view(np.uint64)
    )
    return np.concatenate(
        [np.array([count, low_width, len(high)], np.uint64), high, directory, low]
    )


def _nth_set_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Find the n-th set bit by broadword selection (Vigna 2008), comparing all eight cumulative byte popcounts at once."""
    cumulative_counts = (
        np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
    )
    shift = np.bitwise_count(
        (n * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - cumulative_counts & _BYTE_MSB_MASK
    ) * np.uint64(8)
    rank_in_byte = n - (cumulative_counts << np.uint64(8) >> shift & np.uint64(255))
    lookup_index = (words >> shift & np.uint64(255)) * np.uint64(8) + rank_in_byte
    return shift.view(np.int64) + _SELECT_IN_BYTE[lookup_index.view(np.int64)]


class EliasFano:
    """A zero-copy view of an encoded sequence. Values are decoded on demand, so the buffer can be memory-mapped."""

    def __init__(self, words: np.ndarray) -> None:
        self.count, self._width, n_high_words = words[:_HEADER_WORDS].tolist()
        self._high, directory, self._low = np.split(
            words[_HEADER_WORDS:], [n_high_words, 2 * n_high_words]
        )
        self._ones, self._zeros = directory.view(np.uint32).reshape(2, n_high_words)

    def _select(self, n: np.ndarray, ones: bool) -> np.ndarray:
        ranks = self._ones if ones else self._zeros
        n = n.astype(np.uint32)
        word_indices = np.searchsorted(ranks, n, "right") - 1
        words = self._high[word_indices] if ones else ~self._high[word_indices]
        return 64 * word_indices + _nth_set_bit(
            words, (n - ranks[word_indices]).astype(np.uint64)
        )

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        positions = indices * self._width
        word_indices = positions >> 6
        shifts = (positions & 63).view(np.uint64)
        fields = self._low[word_indices] >> shifts | self._low[1:][
            word_indices
        ] << np.uint64(1) << (np.uint64(63) - shifts)
        return fields.view(np.int64) & ((1 << self._width) - 1)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices
        ) << self._width | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (`count` if none), and whether it is an exact match."""
        high = np.minimum(targets >> self._width, 64 * len(self._high) - self.count - 1)
        low = targets & ((1 << self._width) - 1)
        stop = self._select(high, ones=False) - high
        indices = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        )
        active = np.flatnonzero(indices < stop)
        left, right = indices[active], stop[active]
        while len(active):
            middle = (left + right) >> 1
            is_less = self._low_bits(middle) < low[active]
            left = left + is_less * (middle + 1 - left)
            right = middle + is_less * (right - middle)
            indices[active] = left
            unresolved = np.flatnonzero(left < right)
            active = active[unresolved]
            left = left[unresolved]
            right = right[unresolved]
        return indices, (indices < stop) & (self._low_bits(indices) == low)
