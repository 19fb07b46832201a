"""Inputs to the quality classifier: heuristic labelling function votes and hashed word features."""

from __future__ import annotations

from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.arrays import segment_ids, concat_ranges, mix_hash64, segment_sums
from marketloom.llm.texts import (
    build_byte_mask,
    dictionary_encode_words,
    hash_words,
    list_lengths,
    to_byte_buffers,
    split_words,
)

GOOD, BAD = 1, -1
FEATURE_BUCKETS = 1 << 16

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from
    der die das und ist nicht den von zu mit sich des auf für im dem ein eine
    le la les de et un une du est que qui dans pour pas au en
    el los las y del se por con no para al lo
""".split()

# Each labelling function votes on texts that match its predicate and abstains otherwise.
LABELLERS: dict[str, tuple[int, Callable[[SimpleNamespace], np.ndarray]]] = {
    "many_symbols": (BAD, lambda stats: stats.symbols > 0.08),
    "few_letters": (BAD, lambda stats: (stats.letters < 0.7) & (stats.words >= 20)),
    "shouting": (BAD, lambda stats: (stats.capitals > 0.45) & (stats.words >= 3)),
    "stacked_marks": (BAD, lambda stats: stats.stacked_marks > 0.25),
    "few_plain_words": (
        BAD,
        lambda stats: (stats.plain_words < 0.65) & (stats.words >= 10),
    ),
    "no_stop_words": (
        BAD,
        lambda stats: (stats.stop_words < 0.02) & (stats.words >= 40),
    ),
    "stuttering": (BAD, lambda stats: stats.stutters > 0.3),
    "looping": (BAD, lambda stats: stats.repeats > 0.7),
    "very_short": (BAD, lambda stats: stats.words < 15),
    "run_on": (BAD, lambda stats: (stats.full_stops < 0.01) & (stats.words >= 40)),
    "long_enough": (GOOD, lambda stats: stats.words >= 50),
    "flowing_prose": (
        GOOD,
        lambda stats: (stats.stop_words > 0.1)
        & (stats.repeats < 0.4)
        & (stats.symbols < 0.04),
    ),
    "sentences": (
        GOOD,
        lambda stats: (stats.full_stops > 0.02)
        & (stats.plain_words > 0.8)
        & (stats.stutters < 0.1),
    ),
    "varied_words": (
        GOOD,
        lambda stats: (stats.letters > 0.85)
        & (stats.repeats < 0.3)
        & (stats.plain_words > 0.8),
    ),
}

_LETTER = build_byte_mask(rb"[A-Za-z\x80-\xFF]")
_CAPITAL = build_byte_mask(rb"[A-Z]")
_SYMBOL = build_byte_mask(rb"[#$%&*+<=>@\\^_|~{}]")
# Word shape lookup table: letters and digits map to their character class, and other bytes map to themselves.
_CHAR_SHAPE = np.select(
    [_CAPITAL, _LETTER, build_byte_mask(rb"\d")],
    [ord("A"), ord("a"), ord("0")],
    np.arange(256),
)


class QualitySignals:
    """Quality signals for a block of non-null texts. Word-level properties are computed once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts)
        self.lengths = list_lengths(words)
        self._words, self._numbers = dictionary_encode_words(words.flatten())
        self._bytes, offsets = to_byte_buffers(self._words)
        self._sizes = np.diff(offsets)
        shape_offsets = (
            offsets[:-1],
            np.maximum(offsets[1:] - 2, offsets[:-1]),
            offsets[1:] - 1,
        )
        self._first, self._before_last, self._last = (
            _CHAR_SHAPE[self._bytes[indices]] for indices in shape_offsets
        )
        self._gaps = self._repeat_gaps()

    def _repeat_gaps(self) -> np.ndarray:
        """Return, for each word, the distance in words to the previous occurrence of the trigram ending there.

        The distance is 0 if the text has no earlier occurrence. A word that repeats the previous word gets 1.
        """
        trigram_hashes = segment_ids(self.lengths)
        for lag in range(3):
            trigram_hashes = mix_hash64(trigram_hashes).view(np.int64) + np.roll(
                self._numbers, lag
            )
        positions = np.flatnonzero(concat_ranges(0, self.lengths) >= 2)
        # Pack the position into the low bits so that a single sort orders by trigram, then by position.
        position_bits = len(trigram_hashes).bit_length()
        keys = np.sort(trigram_hashes[positions] << position_bits | positions)
        repeat_indices = np.flatnonzero(
            keys[1:] >> position_bits == keys[:-1] >> position_bits
        )
        gaps = np.zeros(len(trigram_hashes), np.int64)
        gaps[keys[repeat_indices + 1] & ((1 << position_bits) - 1)] = (
            keys[repeat_indices + 1] - keys[repeat_indices]
        )
        gaps[positions[self._numbers[positions] == self._numbers[positions - 1]]] = 1
        return gaps

    def _share_of_words(self, word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, self.lengths) / np.maximum(self.lengths, 1)

    def measures(self) -> SimpleNamespace:
        """Return each text's word count (`words`) and the byte and word ratios used by the labelling functions."""
        letters, capitals, symbols = (
            segment_sums(mask[self._bytes], self._sizes)
            for mask in (_LETTER, _CAPITAL, _SYMBOL)
        )
        has_repeated_punct = (
            (self._sizes > 1)
            & (self._last == self._before_last)
            & ~np.isin(self._last, list(b"Aa0"))
        )
        lowercase_words = pc.ascii_lower(self._words.cast(pa.string()))
        word_flags = {
            "stop_words": pc.is_in(lowercase_words, pa.array(STOP_WORDS)).to_numpy(
                zero_copy_only=False
            ),
            "stacked_marks": has_repeated_punct,
            "full_stops": self._last == ord("."),
            "plain_words": (letters > 0) & (symbols == 0) & ~has_repeated_punct,
        }
        byte_counts = {"letters": letters, "capitals": capitals, "symbols": symbols}
        mean_bytes = np.maximum(self._share_of_words(self._sizes[self._numbers]), 1)
        return SimpleNamespace(
            words=self.lengths,
            repeats=self._share_of_words(self._gaps > 0),
            stutters=self._share_of_words((self._gaps > 0) & (self._gaps <= 3)),
            **{
                name: self._share_of_words(flags[self._numbers])
                for name, flags in word_flags.items()
            },
            **{
                name: self._share_of_words(counts[self._numbers]) / mean_bytes
                for name, counts in byte_counts.items()
            },
        )

    def votes(self) -> np.ndarray:
        """Return a matrix of GOOD, BAD or 0 (abstain), with a row per text and a column per labelling function."""
        stats = self.measures()
        return np.stack(
            [vote * predicate(stats) for vote, predicate in LABELLERS.values()], axis=1
        ).astype(np.int8)

    def features(self) -> np.ndarray:
        """Return the feature hash buckets for each word's text, shape and repeat distance."""
        shapes = self._first << 16 | self._before_last << 8 | self._last
        word_buckets, shapes, gap_buckets = (
            (hashes % np.uint64(FEATURE_BUCKETS)).astype(np.int32)
            for hashes in (
                hash_words(self._words),
                mix_hash64(shapes),
                mix_hash64(np.arange(64)),
            )
        )
        return np.stack(
            [
                word_buckets[self._numbers],
                shapes[self._numbers],
                gap_buckets[np.frexp(self._gaps)[1]],
            ]
        )
