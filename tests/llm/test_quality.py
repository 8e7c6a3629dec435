"""Tests that quality counts match a reference, and that divergence filters drop low-quality text but keep prose."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_input_table, index_by_key
from tickloom.llm import queries
from tickloom.llm.quality import assess_quality, jensen_shannon_distance

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\n",
    "a",
    "a a a",
    "a a a a",
    "a b c\na b c\n\n \n \na b c\r",
    "😀\xa0é\x0b<#>|\x1c",
    "w " * 50,
]
LOW_QUALITY_CASES = {
    "shouting": (generate_text("en", 300, -1).upper(), "en", "char_divergence"),
    "symbols": (
        generate_text("en", 300, -2).replace(" ", "### "),
        "en",
        "char_divergence",
    ),
    "no common words": (
        " ".join(
            word for word in generate_text("en", 600, -3).split() if len(word) > 6
        ),
        "en",
        "word_divergence",
    ),
    "another language": (generate_text("es", 300, -4), "de", "word_divergence"),
    "too short to compare": (generate_text("es", 60, -5), "de", None),
    "no reference": (generate_text("ru", 300, -6).upper(), "ru", None),
    "no language": (generate_text("de", 300, -7), None, None),
    "loop": (generate_text("en", 12, -8) * 20, "en", "repetitive"),
    "49 words": (generate_text("en", 49, -9), "en", "too_short"),
    "very long": (generate_text("en", 150_000, -10), "en", None),
}
LANGS = ["en", "de"] * 40
# About a third of the English rows duplicate one low-quality text, which must not skew the reference distribution.
TEXTS = (
    [generate_text(lang, 50 + 9 * seed, seed) for seed, lang in enumerate(LANGS)]
    + [LOW_QUALITY_CASES["shouting"][0]] * 20
    + EDGE_CASE_TEXTS
)


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def rows(spark):
    texts, langs, _ = zip(*LOW_QUALITY_CASES.values())
    docs = documents(
        spark, [*TEXTS, *texts], [*LANGS, *["en"] * (len(TEXTS) - len(LANGS)), *langs]
    )
    return collect_sorted(
        assess_quality(
            with_conflicting_columns(docs, "kept", "common", "n_words", "id")
        )
    )


def test_counts_match_reference(rows):
    assert [row[1:7] for row in rows] == [
        reference_counts(text)
        for text in [*TEXTS, *(case[0] for case in LOW_QUALITY_CASES.values())]
    ]
    assert all(
        row.kept == (row.reason is None) and not (row.kept and row.base_failed)
        for row in rows
    )


def test_keeps_prose_and_rejects_low_quality_text_with_expected_reason(rows):
    assert all(row.kept for row in rows[: len(LANGS)])
    rows_by_case = dict(zip(LOW_QUALITY_CASES, rows[len(TEXTS) :]))
    assert {name: row.reason for name, row in rows_by_case.items()} == {
        name: case[2] for name, case in LOW_QUALITY_CASES.items()
    }
    assert (
        rows_by_case["too short to compare"].word_distance
        is rows_by_case["no reference"].char_distance
        is None
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1, 3], [10, 30]),
        ([5, 0], [0, 2]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        (None, [1]),
    ]
    df = spark.createDataFrame(pairs, "a array<int>, b array<int>")
    distances = [
        row[0]
        for row in df.select(jensen_shannon_distance(col("a"), col("b"))).collect()
    ]
    assert distances == [0, 1, pytest.approx(0.557923, abs=1e-6), None, None]


@pytest.mark.parametrize("n_rows", [0, 2])
def test_handles_empty_or_all_null_input(spark, n_rows):
    docs = spark.createDataFrame(
        [(None, None, None)] * n_rows, "doc_id long, text string, lang string"
    )
    assert (
        assess_quality(docs).collect()
        == [(None, 0, 0, 0, 0, 0, True, False, None, None, "too_short")] * n_rows
    )


def test_job_agrees_with_quality_labels(spark, small_dir):
    rows = queries.quality_divergence(spark, small_dir).collect()
    docs = index_by_key(read_input_table(small_dir, "documents"), "doc_id")
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: reference_counts(doc["text"]) for doc_id, doc in docs.items()
    }
    labels = index_by_key(read_input_table(small_dir, "labels"), "doc_id")
    outcomes = [
        (labels[row.doc_id]["quality"], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    pass_rates = {
        quality: np.mean([is_kept for label, is_kept in outcomes if label == quality])
        for quality in (0, 1)
    }
    assert pass_rates[0] < 0.15 and pass_rates[1] > 0.99
