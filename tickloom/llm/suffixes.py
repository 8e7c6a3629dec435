"""Suffix array construction for a small string collection, used to build a shard's Burrows-Wheeler transform.

A collection of m strings is stored as one symbol array. String i ends with the unique terminator i, and data
symbols start at m. As a result, terminators sort first, all suffixes are distinct, and no match spans two strings.
"""

from __future__ import annotations

import numpy as np


def add_terminators(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append a unique terminator to each string delimited by ``offsets``, shifting the symbols to make room."""
    num_strings = len(offsets) - 1
    return np.insert(
        symbols.astype(np.int64) + num_strings, offsets[1:], np.arange(num_strings)
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(text)
    symbol_bits = int(text.max()).bit_length() or 1
    depth = 63 // symbol_bits
    padded = np.concatenate((text, np.zeros(depth, np.int64)))
    keys = text.copy()
    for step in range(1, depth):
        keys <<= symbol_bits
        keys |= padded[step : step + size]
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    tied = positions = np.arange(size)
    while len(tied):
        sort_order = keys.argsort()
        tied, keys = tied[sort_order], keys[sort_order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        suffix_array[positions], ranks[tied] = tied, np.maximum.accumulate(
            positions * is_boundary[:-1]
        )
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = ranks[tied] * size + ranks[tied + depth]
        depth *= 2
    return suffix_array
