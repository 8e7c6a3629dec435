r"""Vectorized pre-tokenization: splits texts into the pieces that byte-level BPE encodes independently.

Equivalent to matching the standard GPT-2 pattern, but processes a whole batch of texts at once::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import functools
import re
from itertools import pairwise

import numpy as np
from tokenizers import Regex, normalizers

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@functools.cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the Unicode version of ``tokenizers``, since that library defines the tokenizer file format.
    """
    code_points = np.concatenate(
        (np.arange(0xD800), np.arange(0xE000, 0x110000))
    ).astype("<u4")
    class_table = np.full(0x110000, OTHER, np.uint8)
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        class_filter = normalizers.Replace(Regex(negated_pattern), "")
        for chunk in np.array_split(code_points, 32):
            members = class_filter.normalize_str(chunk.tobytes().decode("utf-32-le"))
            class_table[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return class_table


def _byte_classes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to. ``data`` must be valid UTF-8."""
    byte_classes = class_table[:256].take(data)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        positions = lead_positions[widths == width]
        code_points = data[positions].astype(np.int32) & (0x7F >> width)
        for step in range(1, width):
            code_points = code_points << 6 | data[positions + step] & 0x3F
        byte_classes[positions[:, None] + np.arange(width)] = class_table[code_points][
            :, None
        ]
    return byte_classes


def piece_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    class_table: np.ndarray,
    added_token_pattern: re.Pattern | None,
) -> np.ndarray:
    """Return the piece boundaries for the texts at ``offsets``. Each ``added_token_pattern`` match is one piece."""
    raw = data.tobytes()
    added_token_spans = []
    if added_token_pattern and added_token_pattern.search(raw):
        added_token_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in added_token_pattern.finditer(raw, start, end)
        ]
    padded = np.frombuffer(raw + b"\0\0", np.uint8)
    is_hard_boundary = np.zeros(len(padded), bool)
    is_hard_boundary[offsets] = is_hard_boundary[
        np.array(added_token_spans, np.int64).ravel()
    ] = True

    byte_classes = _byte_classes(data, class_table)
    is_start = is_hard_boundary.copy()
    is_inner_start = is_start[1 : len(data)]
    is_inner_start |= byte_classes[1:] != byte_classes[:-1]
    # Split off the last whitespace character before other text. If it is an ASCII space, attach it to that text.
    is_last_whitespace = (
        (byte_classes[:-1] == SPACE) & is_inner_start & ~is_hard_boundary[1 : len(data)]
    )
    is_prefix_space = is_last_whitespace & (data[:-1] == 0x20)
    is_inner_start &= ~is_prefix_space
    is_start[: len(is_prefix_space)] |= is_prefix_space
    other_whitespace_positions = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
    while (is_continuation := data[other_whitespace_positions] & 0xC0 == 0x80).any():
        other_whitespace_positions -= is_continuation
    is_start[other_whitespace_positions] = True

    apostrophe_positions = np.flatnonzero((padded == ord("'")) & is_start)
    for suffix in CONTRACTIONS:
        positions = apostrophe_positions
        for step, byte in enumerate(suffix, 1):
            positions = positions[
                (padded[positions + step] == byte) & ~is_hard_boundary[positions + step]
            ]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    for start, end in added_token_spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start)
