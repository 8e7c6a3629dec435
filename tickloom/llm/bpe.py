"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding the
pair's bytes gives the same two tokens. Merges therefore never need to be replayed. The encoder takes the
longest Aho-Corasick match at the current position, tries shorter ones until one is compatible with the
previous token, and backtracks if none is. Failed positions are never revisited, so it runs in linear time.

Encoding and decoding are narrow transformations with no shuffle. Only the fixed-size vocabulary is broadcast.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, struct

from tickloom.llm.batches import (
    make_arrow_udf,
    binary_array,
    byte_view,
    sizes_to_offsets,
)
from tickloom.llm.pretokenizer import character_classes, piece_offsets
from tickloom.llm.staging import column, with_struct_fields

_SLICE_BYTES = 6 << 20
# Per-task cache limits for encoded pieces and for token pair compatibility results.
_KNOWN_PIECES = 300_000
_KNOWN_PAIRS = 300_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables, indexed by token id. Bytes are stored as Latin-1 strings for the automaton."""

    spellings: list[str]
    added: dict[str, int]
    merges: dict[tuple[int, int], int]
    # The (rank, left token, right token) of the merge that produces each token; rank is -1 for single bytes.
    origins: list[tuple[int, int, int]]
    # The longest token that is a proper prefix of each token, or -1.
    shorter: list[int]
    # Matches reversed tokens, so a backward scan gives the tokens that start at each position.
    automaton: ahocorasick.Automaton
    classes: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer's JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Truncation and padding are ignored. Anything but plain byte-level BPE raises ``ValueError``.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        encoding="utf-8",
    ) as file:
        description = json.load(file)
    _validate_byte_level_bpe(description)
    ids = description["model"]["vocab"]
    byte_decoder = _byte_alphabet()
    added = {
        token["content"].encode().decode("latin-1"): token["id"]
        for token in description["added_tokens"]
    }
    id_to_token = {i: token.translate(byte_decoder) for token, i in ids.items()} | {
        i: token for token, i in added.items()
    }
    token_strs = [id_to_token.get(i, "") for i in range(max(id_to_token) + 1)]

    merges = {}
    origins = [(-1, -1, -1)] * len(token_strs)
    reachable = {
        chr(byte): ids[chr(codepoint)] for codepoint, byte in byte_decoder.items()
    }
    for rank, merge in enumerate(description["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        pair, token = (ids[left], ids[right]), ids[left + right]
        # Skip merges whose two tokens can never be adjacent, as they never produce a token.
        if all(token_strs[i] in reachable for i in pair) and _is_compatible_pair(
            *pair, merges, origins
        ):
            merges[pair], origins[token], reachable[token_strs[token]] = (
                rank,
                (rank, *pair),
                token,
            )

    automaton = ahocorasick.Automaton()
    longest_prefix = [-1] * len(token_strs)
    for token_str, token in reachable.items():
        automaton.add_word(token_str[::-1], token)
        prefixes = (token_str[:size] for size in range(len(token_str) - 1, 0, -1))
        longest_prefix[token] = next(
            (reachable[prefix] for prefix in prefixes if prefix in reachable), -1
        )
    automaton.make_automaton()
    return Vocabulary(
        token_strs,
        added,
        merges,
        origins,
        longest_prefix,
        automaton,
        character_classes(),
    )


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported = [
        description.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(key)
        for key in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    ]
    unsupported += [
        token.get(key)
        for token in description["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> dict[int, int]:
    """Map a tokenizer file's code points to bytes. Printable bytes keep their value; the rest start at 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _is_compatible_pair(left: int, right: int, merges: dict, origins: list) -> bool:
    """Check that no merge across the token boundary precedes the tokens' own merges, by undoing those in reverse."""
    rank_limit = float("inf")
    while merges.get((left, right), rank_limit) >= rank_limit:
        left_rank, _, left_suffix = origins[left]
        right_rank, right_prefix, _ = origins[right]
        if left_rank > right_rank:
            rank_limit, left = left_rank, left_suffix
        elif right_rank >= 0:
            # Rank ties go to the leftmost merge, which here is the one across the boundary.
            rank_limit, right = right_rank + 1, right_prefix
        else:
            return True
    return False


class Codec:
    """Encodes and decodes Arrow arrays within one task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._sizes = [len(token_str) for token_str in vocabulary.spellings]
        token_bytes = np.frombuffer(
            "".join(vocabulary.spellings).encode("latin-1"), np.uint8
        )
        self._offset_table = binary_array(
            token_bytes, sizes_to_offsets(np.array(self._sizes))
        )
        added_pattern = "|".join(
            map(re.escape, sorted(vocabulary.added, key=len, reverse=True))
        )
        self._added = (
            re.compile(added_pattern.encode("latin-1")) if added_pattern else None
        )
        self._pairs: dict[int, bool] = {}
        self._pieces = pa.array([], pa.large_binary())
        self._piece_ids = pa.array([], _TOKEN_IDS_TYPE)

    def _encode_piece(self, piece: str) -> list[int]:
        vocabulary = self._vocabulary
        sizes = self._sizes
        cache = self._pairs
        if piece in vocabulary.added:
            return [vocabulary.added[piece]]
        # Positions are indexed from the end. The automaton reports the longest match first at each position.
        longest_match = [-1] * len(piece)
        for pos, token in vocabulary.automaton.iter(piece[::-1]):
            if longest_match[pos] < 0:
                longest_match[pos] = token
        longest_prefix = vocabulary.shorter
        vocab_size = len(sizes)
        tokens = []
        failed_positions = set()
        pos = len(piece) - 1
        token = longest_match[pos]
        while pos >= 0:
            next_pos = pos - sizes[token]
            is_valid = next_pos not in failed_positions
            if (
                is_valid
                and tokens
                and (is_valid := cache.get(key := tokens[-1] * vocab_size + token))
                is None
            ):
                if len(cache) >= _KNOWN_PAIRS:
                    cache.clear()
                is_valid = cache[key] = _is_compatible_pair(
                    tokens[-1], token, vocabulary.merges, vocabulary.origins
                )
            if is_valid:
                tokens.append(token)
                pos, token = next_pos, longest_match[next_pos]
                continue
            while longest_prefix[token] < 0:
                failed_positions.add(pos)
                token = tokens.pop()
                pos += sizes[token]
            token = longest_prefix[token]
        return tokens

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece, using a per-task cache of recently seen pieces."""
        cache_idx = pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        is_miss = cache_idx < 0
        encoded = (
            self._encode_piece(piece.decode("latin-1"))
            for piece in pieces.filter(is_miss).to_pylist()
        )
        is_unused = np.ones(len(self._pieces), bool)
        is_unused[cache_idx[~is_miss]] = False
        cache_idx[is_miss] = len(self._pieces) + np.arange(is_miss.sum())
        ids = pa.concat_arrays(
            [self._piece_ids, pa.array(encoded, _TOKEN_IDS_TYPE)]
        ).take(cache_idx)
        self._pieces = pa.concat_arrays([pieces, self._pieces.filter(is_unused)])[
            :_KNOWN_PIECES
        ]
        self._piece_ids = pa.concat_arrays([ids, self._piece_ids.filter(is_unused)])[
            :_KNOWN_PIECES
        ]
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = byte_view(texts)
        piece_bounds = piece_offsets(
            data, offsets, self._vocabulary.classes, self._added
        )
        pieces = binary_array(data, piece_bounds).dictionary_encode()
        ids = self._encode_distinct(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(piece_bounds, offsets)), ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids, or each packed binary value, to text."""
        if pa.types.is_list(ids.type):
            flat_ids = ids.flatten().fill_null(-1).to_numpy()
            rows = np.split(
                flat_ids, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
            )[:-1]
        else:
            rows = (
                np.frombuffer(value.as_buffer(), "<u4", len(value.as_buffer()) // 4)
                for value in ids.fill_null(b"")
            )
        token_arrays = (
            self._offset_table.take(row[(row >= 0) & (row < len(self._sizes))])
            for row in rows
        )
        return pa.array(
            [
                byte_view(tokens)[0].tobytes().decode(errors="replace").encode()
                for tokens in token_arrays
            ],
            pa.string(),
        )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    data = ids.values.to_numpy().astype("<i4", copy=False).view(np.uint8)
    return binary_array(data, 4 * ids.offsets.to_numpy().astype(np.int64)).cast(
        pa.binary()
    )


def _make_codec_udf(
    df: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[Codec, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def make_batch_func() -> Callable[[pa.Array], pa.Array]:
        codec = Codec(Vocabulary(**broadcast_vocab.value))
        return lambda batch: func(codec, batch)

    return make_arrow_udf(make_batch_func, return_type, _SLICE_BYTES)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the BPE encoding of each full text, without adding special tokens.

    Null or empty text produces no tokens, and a special token's string in the text is encoded as that token.
    Invalid UTF-8 is replaced with U+FFFD. All rows and other columns are preserved; an existing ``token_ids``
    column is overwritten.
    """
    encode_udf = _make_codec_udf(docs, vocabulary, Codec.encode, "array<int>")
    return with_struct_fields(
        docs, struct(encode_udf(make_valid_utf8(column(text)))), "token_ids"
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text decoded from an array of ids or from packed ids, including special tokens.

    Null decodes to an empty string. Null and unknown ids are skipped, and a truncated character becomes U+FFFD.
    """
    decode_udf = _make_codec_udf(df, vocabulary, Codec.decode, "string")
    return with_struct_fields(df, struct(decode_udf(column(ids))), "decoded")


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass, adding ``packed_ids`` and ``decoded``.

    The ids are packed as little-endian unsigned 32-bit integers, the layout that training data loaders memory-map.
    """

    def encode_and_decode(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [_pack_token_ids(ids), codec.decode(ids)], ["packed_ids", "decoded"]
        )

    round_trip_udf = _make_codec_udf(
        docs, vocabulary, encode_and_decode, "packed_ids binary, decoded string"
    )
    return with_struct_fields(
        docs, round_trip_udf(make_valid_utf8(column(text))), "packed_ids", "decoded"
    )
