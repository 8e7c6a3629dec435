"""Removes repeated word sequences, found by backward search in a compressed FM-index per shard.

The index is the Burrows-Wheeler transform of a shard's words, stored in a bit-packed wavelet tree. The shard's
passages are streamed through it from right to left to compute their *matching statistics*: for each word, the
length of the longest sequence starting there that also occurs elsewhere (Ohlebusch, Gog and Kügel, 2010).
A repeated interval starts at each word whose match length reaches the window size.

:mod:`tickloom.llm.repeats` partitions the documents so that identical windows land in the same shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.batches import binary_array, sizes_to_offsets
from tickloom.llm.repeats import RepeatSearch, WordSequences, remove_repeats
from tickloom.llm.suffixes import build_suffix_array, add_terminators


class WaveletTree:
    """Answers rank queries using about one bit per symbol per level. A level's nodes share a bit vector, zeros first."""

    def __init__(self, symbols: np.ndarray) -> None:
        alphabet = np.arange(symbols.max() + 1)
        self._levels = []
        for shift in reversed(range(int(alphabet[-1]).bit_length())):
            bits = (symbols >> shift & 1).astype(bool)
            words = np.packbits(
                np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
            ).view("<u8")
            ones_before = sizes_to_offsets(np.bitwise_count(words))
            self._levels.append(
                (
                    shift,
                    words,
                    ones_before.astype(np.int32),
                    len(bits) - ones_before[-1],
                )
            )
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))
        self._leaves = self._descend(alphabet, np.zeros_like(alphabet))

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, words, ones_before, zeros in self._levels:
            word_idx = positions >> 6
            ones = ones_before[1:].take(word_idx) - np.bitwise_count(
                words.take(word_idx) >> (positions & 63).view(np.uint64)
            )
            positions = positions - ones
            positions += (symbols >> shift & 1) * (zeros + ones - positions)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaves[symbols]


def _find_nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """For each positive value, find the index of the nearest smaller one in ``direction``. Both ends must be zero."""
    nearest = np.arange(len(values))
    pending = np.flatnonzero(values)
    nearest[pending] += direction
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class FmIndex:
    """An FM-index over strings for matches of up to ``max_length`` symbols. It stores no text or suffix array."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, max_length: int
    ) -> None:
        text = add_terminators(symbols, offsets)
        suffix_array = build_suffix_array(text)
        bwt = np.maximum(text - (len(offsets) - 2), 0)[suffix_array - 1]
        self._tree = WaveletTree(bwt)
        self._smaller = sizes_to_offsets(np.bincount(bwt))
        self._rows, self._depth = len(text), max_length

        # The longest common prefix (LCP) array lets a failed match fall back to its parent interval.
        self._common = np.zeros(len(text) + 1, np.min_scalar_type(max_length))
        rows = np.arange(1, len(text))
        for step in range(max_length):
            rows = rows[
                text[suffix_array[rows] + step] == text[suffix_array[rows - 1] + step]
            ]
            self._common[rows] = step + 1
        self._wider = np.stack(
            [_find_nearest_smaller(self._common, direction) for direction in (-1, 1)]
        ).astype(np.int32)
        self._wider[:, self._common == 0] = [[0], [len(text)]]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """For each query position, return the length of the longest match occurring at least ``min_counts`` times.

        All strings are processed in lockstep. Each step extends a match by the preceding symbol or shortens it.
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts, positions = offsets[:-1], offsets[1:] - 1
        lengths, intervals = np.zeros(len(positions), np.int64), np.repeat(
            [[0], [self._rows]], len(positions), 1
        )
        while (active := positions >= starts).any():
            starts, positions, min_counts, lengths, intervals = (
                array[..., active]
                for array in (starts, positions, min_counts, lengths, intervals)
            )
            prev_symbols = symbols[positions] + 1
            extended = self._smaller[prev_symbols] + self._tree.rank(
                prev_symbols, intervals
            )
            found = extended[1] - extended[0] >= min_counts
            should_advance = found | (lengths == 0)
            boundary = np.where(
                self._common[intervals[0]] >= self._common[intervals[1]], *intervals
            )
            intervals = np.where(found, extended, self._wider[:, boundary])
            statistics[positions] = lengths = np.where(
                found, lengths + 1, self._common[boundary]
            )
            positions = positions - should_advance
        return np.minimum(statistics, self._depth)


def repeated_starts(
    passages: WordSequences, copies: np.ndarray, window: int
) -> np.ndarray:
    """Flag each word that starts a ``window``-word sequence occurring at least twice, counting passage copies."""
    symbols = (
        binary_array(passages.data, passages.bounds)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    index = FmIndex(symbols, passages.offsets, window)
    # A passage always matches itself in the index, which only counts as a repeat if it has multiple copies.
    return (
        index.matching_statistics(symbols, passages.offsets, np.where(copies > 1, 1, 2))
        >= window
    )


def remove_repeated_words(
    docs: DataFrame, text: str = "text", window: int = 35, shard_words: int = 1 << 17
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also occurs at another position.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``, ``n_removed``,
    ``spans`` (the maximal removed word ranges, end exclusive) and ``kept`` (the remaining words joined by single
    spaces). Other columns pass through unless they have one of these names.

    All occurrences are removed, including the first. Matches may overlap or occur within one document, but never
    span documents. Null text has no words, and text shorter than the window keeps all its words. Duplicate rows
    count as repeats. A task holds whole documents in memory, plus one index of about ``shard_words`` words at a time.
    """
    search = RepeatSearch(WordSequences, window, repeated_starts, shard_words)
    deduplicated = remove_repeats(
        docs, text, search, ["n_words", "n_removed", "spans", "kept"]
    )
    return deduplicated.withColumn("kept", col("kept").cast("string"))
