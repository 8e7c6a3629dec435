"""Tests that the backtracking BPE encoder and the decoder match the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, collect_sorted, with_conflicting_columns
from tests.support import read_input_table
from tickloom.llm import bpe, queries

FRAGMENTS = [
    *"'stredlvm a1.\n\t\r\x1c\x85\xa0　é中²😀́",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
    "ing",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_ids(tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_for_arbitrary_batches(codec, library, texts):
    assert codec.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(library, texts)


def test_encode_backtracks_on_concatenated_tokens_and_long_runs(vocabulary, library):
    rng = random.Random(0)
    words = [
        token for token in vocabulary.spellings if token.isascii() and token.isalpha()
    ]
    texts = ["".join(rng.choices(words, k=6)) for _ in range(5_000)]
    texts += [
        unit * count
        for unit in ("a", "ab", "0", "=", ".", "-", "\n", " ", "ÃÂ")
        for count in (*range(1, 70), 20_001)
    ]
    assert bpe.Codec(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(library, texts)


def test_encode_matches_reference_across_unicode_planes(vocabulary, library):
    texts = [
        "".join(f"a{chr(codepoint)}'s1" for codepoint in range(start, start + 0x800, 7))
        for start in range(0, 0xD800, 0x800)
    ]
    texts.append(
        "".join(f" {chr(codepoint)}'s" for codepoint in range(0xE000, 0x34000, 5))
    )
    assert bpe.Codec(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(library, texts)


def test_cache_eviction_does_not_affect_encoding(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "_KNOWN_PIECES", 3)
    monkeypatch.setattr(bpe, "_KNOWN_PAIRS", 2)
    codec = bpe.Codec(vocabulary)
    for text in (
        "one unbelievably tokenisable line",
        " line of tokenisable text",
        "",
        "one more line",
    ):
        assert codec.encode(pa.array([text])).to_pylist() == reference_token_ids(
            library, [text]
        )


def test_round_trip_handles_edge_cases_and_preserves_other_columns(
    spark, vocabulary, library
):
    texts = [
        None,
        "",
        "it's <|endoftext|> done ",
        "same",
        "same",
        "long wörd " * 100_000,
    ]
    encoded = bpe.encode(
        with_conflicting_columns(
            documents(spark, texts), "Token_Ids", "decoded", "a.b"
        ),
        vocabulary,
    )
    rows = collect_sorted(bpe.decode(encoded, vocabulary))
    assert [row.token_ids for row in rows] == reference_token_ids(library, texts)
    assert [(row.decoded, row["a.b"]) for row in rows] == [
        (text or "", "decoy") for text in texts
    ]
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_decode_matches_reference_for_truncated_utf8_and_unknown_ids(codec, library):
    id_lists = [
        [47249],
        [64, 99_999, 50_256],
        [],
        *np.random.default_rng(0).integers(0, 256, (200, 6)).tolist(),
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    decoded = codec.decode(
        pa.array([*id_lists, None, [None, -1, 64]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [*expected, "", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_reports_token_id_and_text_digests(spark, tiny_dir, library):
    texts = (
        read_input_table(tiny_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    expected = [
        (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for text, ids in zip(texts, reference_token_ids(library, texts))
    ]
    assert [
        row[1:] for row in collect_sorted(queries.bpe_round_trip(spark, tiny_dir))
    ] == expected
