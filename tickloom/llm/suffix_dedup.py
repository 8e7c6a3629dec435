"""Removes repeated byte strings, found by merging the Burrows-Wheeler transforms (BWTs) of shards.

Each shard's suffixes are sorted once, independently. After that only the BWTs are used. Their *interleave*,
which maps each row of the merged BWT to its source shard, is refined until it is correct for the first
``window`` bytes of every suffix (Holt and McMillan, 2014). Here each pass doubles that depth instead of adding
one byte. The pass in which two adjacent rows diverge yields their longest common prefix, or LCP (Egidi and
Manzini, 2017). A run of adjacent rows that share a full window is a repeated interval.

:mod:`tickloom.llm.repeats` co-locates shards that may share a window in the same task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tickloom.llm.batches import sizes_to_offsets, concat_ranges
from tickloom.llm.repeats import ByteSequences, RepeatSearch, remove_repeats
from tickloom.llm.suffixes import build_suffix_array, add_terminators

_SHARDS_PER_MERGE = 4


def build_shard_bwt(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' BWT and suffix array. The BWT encodes a terminator as 0 and byte b as 1 + b."""
    text = add_terminators(data, offsets)
    suffix_array = build_suffix_array(text)
    return (
        np.maximum(text - (len(offsets) - 2), 0).astype(np.uint16)[suffix_array - 1],
        suffix_array,
    )


def merge_bwts(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleave of the BWTs, sorted to ``depth`` bytes, and its LCP array.

    Rows are numbered consecutively across all BWTs. LCP values are exact up to ``depth``.
    """
    # A stable sort of a BWT's symbols gives each row's first byte and the row of the suffix one byte later.
    offsets = sizes_to_offsets(np.array([len(bwt) for bwt in bwts]))
    successor = np.concatenate(
        [offset + bwt.argsort(kind="stable") for offset, bwt in zip(offsets, bwts)]
    )
    first_symbols = np.concatenate(bwts)[successor]
    size = len(successor)
    terminators = np.flatnonzero(first_symbols == 0)
    successor[terminators] = terminators

    interleave = first_symbols.argsort(kind="stable")
    is_boundary = np.concatenate(([True], np.diff(first_symbols[interleave]) > 0))
    is_boundary[: len(terminators)] = True
    lcp = np.where(is_boundary, 0, depth)
    # Level k holds each row's block among the merged rows at depth 2**k, and the row 2**k bytes later.
    levels: list[tuple[np.ndarray, np.ndarray]] = []
    while (sorted_depth := 1 << len(levels)) < depth:
        block_ids = np.empty(size, np.int64)
        block_ids[interleave] = np.cumsum(is_boundary)
        # Each shard's keys are already sorted, so this stable sort only merges one run per shard.
        keys = block_ids << 32 | block_ids[successor]
        interleave = keys.argsort(kind="stable")
        keys = keys[interleave]
        new_boundaries = np.flatnonzero((keys[1:] != keys[:-1]) > is_boundary[1:]) + 1
        is_boundary[new_boundaries] = True
        lcp[new_boundaries] = sorted_depth + _common_prefix_lengths(
            successor[interleave[new_boundaries - 1]],
            successor[interleave[new_boundaries]],
            levels,
        )
        levels.append((block_ids.astype(np.int32), successor))
        successor = successor[successor]
    return interleave, np.minimum(lcp, depth)


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, levels: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the LCP length of each pair of rows, assuming it is less than twice the depth of the deepest level."""
    lengths = np.zeros(len(left), np.int64)
    for level, (block_ids, successor) in reversed(list(enumerate(levels))):
        matches = np.flatnonzero(block_ids[left] == block_ids[right])
        lengths[matches] += 1 << level
        left[matches], right[matches] = (
            successor[left[matches]],
            successor[right[matches]],
        )
    return lengths


def repeated_starts(
    passages: ByteSequences, copies: np.ndarray, window: int
) -> np.ndarray:
    """Flag each byte that starts a ``window``-byte sequence occurring at least twice, counting passage copies."""
    sizes = np.diff(passages.offsets)
    sentinel = len(passages.data)
    bwts, source_positions = [], []
    for shard in range(min(_SHARDS_PER_MERGE, len(sizes))):
        shard_slice = slice(shard, len(sizes), _SHARDS_PER_MERGE)
        positions = concat_ranges(passages.offsets[shard_slice], sizes[shard_slice])
        offsets = sizes_to_offsets(sizes[shard_slice])
        bwt, suffix_array = build_shard_bwt(passages.data[positions], offsets)
        bwts.append(bwt)
        source_positions.append(
            np.insert(positions, offsets[1:], sentinel)[suffix_array]
        )
    interleave, lcp = merge_bwts(bwts, window)
    positions = np.concatenate(source_positions)[interleave]

    weights = np.append(
        np.repeat(np.minimum(copies, 2).astype(np.int8), sizes), np.int8(0)
    )
    tail_sizes = np.minimum(sizes, window - 1)
    weights[concat_ranges(passages.offsets[1:] - tail_sizes, tail_sizes)] = 0
    interval_ids = np.cumsum(lcp < window)
    repeated = np.zeros(sentinel + 1, bool)
    repeated[positions] = (np.bincount(interval_ids, weights[positions]) > 1)[
        interval_ids
    ]
    return repeated[:-1]


def remove_repeated_bytes(
    docs: DataFrame, text: str = "text", window: int = 200, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte sequence that also occurs at another position.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte ranges, end exclusive) and ``kept``,
    which is binary because a span may split a multi-byte character. Other columns pass through unless they have
    one of these names.

    All occurrences are removed, including the first. Matches may overlap or occur within one document, but never
    span documents. Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows
    count as repeats. A task holds whole documents in memory, plus about ``shard_bytes`` of passages per merge.
    """
    search = RepeatSearch(ByteSequences, window, repeated_starts, shard_bytes)
    return remove_repeats(docs, text, search, ["n_bytes", "n_removed", "spans", "kept"])
