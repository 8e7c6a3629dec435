"""Tests that byte- and word-level substring deduplication match a brute-force count of every window."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SKEW_JOIN_CONF,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_input_table
from tests.support import settings as session_settings
from tickloom.llm import queries, repeats, substring_dedup, suffix_dedup
from tickloom.llm.batches import byte_view
from tickloom.llm.repeats import ByteSequences, RepeatSearch, WordSequences

STRINGS = st.lists(
    st.text("ab\0", min_size=1, max_size=24).map(str.encode), min_size=1, max_size=7
)
property_test_settings = settings(max_examples=150, deadline=None, database=None)


def repeated_window_starts(sequences, window: int) -> list[list[bool]]:
    counts = Counter(
        sequence[i : i + window]
        for sequence in sequences
        for i in range(len(sequence) - window + 1)
    )
    return [
        [counts[sequence[i : i + window]] > 1 for i in range(len(sequence))]
        for sequence in sequences
    ]


def brute_force_remove_repeats(sequences, window: int) -> list[tuple]:
    """Return (length, number of units removed, removed spans, remaining units) for each sequence."""
    results = []
    for sequence, start_mask in zip(
        sequences, repeated_window_starts(sequences, window)
    ):
        removed_mask = np.zeros(len(sequence), bool)
        for start in np.flatnonzero(start_mask):
            removed_mask[start : start + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(sequence)), removed_mask.__getitem__
            )
            if is_removed
        ]
        remaining = [
            unit for unit, is_removed in zip(sequence, removed_mask) if not is_removed
        ]
        results.append(
            (
                len(sequence),
                removed_mask.sum(),
                [(run[0], run[-1] + 1) for run in runs],
                remaining,
            )
        )
    return results


def plain_bytes(texts, window: int) -> list[tuple]:
    return [
        (*stats, bytes(remaining))
        for *stats, remaining in brute_force_remove_repeats(
            [(text or "").encode() for text in texts], window
        )
    ]


def plain_words(texts, window: int) -> list[tuple]:
    sequences = [tuple((text or "").encode().split()) for text in texts]
    return [
        (*stats, b" ".join(remaining).decode())
        for *stats, remaining in brute_force_remove_repeats(sequences, window)
    ]


@property_test_settings
@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 20))
def test_merge_bwts_returns_suffix_order_and_lcp_array(shards, depth):
    bwts, suffixes = [], []
    for strings in shards:
        bwt, suffix_array = suffix_dedup.build_shard_bwt(*byte_view(pa.array(strings)))
        shard_suffixes = [
            string[start:][:depth]
            for string in strings
            for start in range(len(string) + 1)
        ]
        bwts.append(bwt)
        suffixes += [shard_suffixes[i] for i in suffix_array]
    interleave, lcp = suffix_dedup.merge_bwts(bwts, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


@property_test_settings
@given(STRINGS, st.integers(1, 20), st.integers(1, 3))
def test_matching_statistics_returns_longest_match_lengths(strings, depth, min_count):
    counts = Counter(
        text[start:end]
        for text in strings
        for start in range(len(text))
        for end in range(start + 1, len(text) + 1)
    )
    expected = [
        sum(
            counts[text[start:end]] >= min_count
            for end in range(start + 1, min(start + depth, len(text)) + 1)
        )
        for text in strings
        for start in range(len(text))
    ]
    symbols, offsets = byte_view(pa.array(strings))
    index = substring_dedup.FmIndex(symbols, offsets, depth)
    assert (
        index.matching_statistics(
            symbols.astype(int), offsets, np.full(len(strings), min_count)
        ).tolist()
        == expected
    )


@property_test_settings
@given(STRINGS, st.integers(1, 9))
def test_both_indexes_find_repeated_windows_and_account_for_duplicates(strings, window):
    copy_counts = np.array([2] + [1] * (len(strings) - 1))
    expected = sum(repeated_window_starts([*strings, strings[0]], window)[:-1], [])
    spaced_texts = [" ".join(string.decode()) for string in strings]
    assert (
        suffix_dedup.repeated_starts(
            ByteSequences(pa.array(strings)), copy_counts, window
        ).tolist()
        == expected
    )
    assert (
        substring_dedup.repeated_starts(
            WordSequences(pa.array(spaced_texts)), copy_counts, window
        ).tolist()
        == expected
    )


@property_test_settings
@given(
    st.lists(st.none() | st.text("ab \n", max_size=40), min_size=1),
    st.integers(1, 9),
    st.integers(0, 8),
)
def test_each_window_maps_to_one_passage_and_equal_windows_share_anchor(
    texts, ngram_size, extra_length
):
    window = ngram_size + extra_length
    batch = pa.record_batch(
        {
            "key": range(len(texts)),
            "copies": [1] * len(texts),
            "text": pa.array(texts, pa.string()),
        }
    )
    for sequence_cls, split in ((ByteSequences, tuple), (WordSequences, str.split)):
        with mock.patch.object(repeats, "_SLICE_BYTES", 16):
            passages = (
                RepeatSearch(sequence_cls, window, None, 1)
                .anchor(batch, ngram_size)
                .to_pylist()
            )
        sequences = [tuple(split(text or "")) for text in texts]
        assignments = [
            (p["key"], p["start"] + offset, p["anchor"])
            for p in passages
            for offset in range(p["windows"])
        ]
        assert [assignment[:2] for assignment in assignments] == [
            (key, start)
            for key, sequence in enumerate(sequences)
            for start in range(len(sequence) - window + 1)
        ]
        window_anchor_counts = Counter(
            (sequences[key][start : start + window], anchor)
            for key, start, anchor in assignments
        )
        assert len(window_anchor_counts) == len(dict(list(window_anchor_counts)))
        for (_, anchor), count in window_anchor_counts.items():
            assert (
                count == 1
                or sum(p["sightings"] for p in passages if p["anchor"] == anchor) > 1
            )


def make_edge_case_texts() -> list[str | None]:
    """Generate duplicates, periodic texts, a passage shared by a third of the rows, and a text split over two rows."""
    rng = random.Random(0)
    passage = generate_text("de", 25, 0)
    texts = [
        None,
        "",
        " \n",
        "short",
        "short",
        "x" * 3_000,
        "na " * 500,
        "é" * 30,
        *[generate_text("ru", 40, 0)] * 30,
    ]
    texts += [
        passage.replace(" ", "\t \n"),
        passage.upper(),
        f"{generate_text('es', 20, 1)} - {generate_text('es', 20, 1)}",
    ]
    texts += [
        f"{generate_text('en', rng.randrange(15), seed)} {passage} {generate_text('nl', rng.randrange(15), seed)}"
        for seed in range(70)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    unique_text = generate_text("pt", 8, 5)
    return [
        *texts,
        unique_text,
        unique_text[: len(unique_text) // 2],
        unique_text[len(unique_text) // 2 :],
        " ".join(map(str, range(100_000))) + passage,
    ]


@pytest.mark.parametrize(
    "remove, plain, window",
    [
        (suffix_dedup.remove_repeated_bytes, plain_bytes, 29),
        (substring_dedup.remove_repeated_words, plain_words, 8),
    ],
)
class TestRemoval:
    def test_handles_edge_cases_when_small_shards_repartition_hot_anchors(
        self, spark, remove, plain, window
    ):
        texts = make_edge_case_texts()
        docs = with_conflicting_columns(
            documents(spark, texts), "key", "runs", "text_key", "kept", "SPANS"
        )
        with session_settings(spark, SKEW_JOIN_CONF):
            rows = collect_sorted(remove(docs, "text", window, 3 * window))
        assert [row[-4:] for row in rows] == plain(texts, window)
        assert {(row.key, row.runs, row.text_key) for row in rows} == {("decoy",) * 3}

    def test_treats_identical_rows_with_null_ids_as_duplicates(
        self, spark, remove, plain, window
    ):
        texts = [generate_text("en", 20, 0)] * 2
        docs = spark.createDataFrame(
            [(None, text) for text in texts], "doc_id long, text string"
        )
        assert [row[-4:] for row in remove(docs, window=window).collect()] == plain(
            texts, window
        )

    @pytest.mark.parametrize("texts", [[], [None, ""]])
    def test_handles_empty_input_and_null_or_empty_text(
        self, spark, remove, plain, window, texts
    ):
        assert [row[-4:] for row in remove(documents(spark, texts)).collect()] == plain(
            texts, window
        )


def test_jobs_report_removal_stats_per_document(spark, tiny_dir):
    texts = (
        read_input_table(tiny_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    expected_byte_stats = [
        (length, n_removed, len(spans), hashlib.sha256(remaining).hexdigest())
        for length, n_removed, spans, remaining in plain_bytes(texts, 200)
    ]
    expected_word_stats = [
        (length, n_removed, hashlib.sha256(remaining.encode()).hexdigest())
        for length, n_removed, _, remaining in plain_words(texts, 35)
    ]
    assert [
        row[1:] for row in collect_sorted(queries.suffix_array_dedup(spark, tiny_dir))
    ] == expected_byte_stats
    assert [
        row[1:] for row in collect_sorted(queries.word_substring_dedup(spark, tiny_dir))
    ] == expected_word_stats
