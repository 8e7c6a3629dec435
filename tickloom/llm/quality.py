"""Quality filters that compare each document with a per-language reference, using only built-in DataFrame functions.

Each document is profiled with two histograms: character classes, and the language's most common words. Each
is compared with the language's reference by Jensen-Shannon distance. The first detects symbol noise and
excessive upper case; the second detects menus, lists and keyword spam.

A reference holds the median share of each bin across the corpus, making it robust to junk or a heavily duplicated
text. Texts are read twice and never shuffled; all other steps use one narrow row per document.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_size,
    char,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    find_in_set,
    flatten,
    isnull,
    least,
    length,
    lit,
    log2,
    ltrim,
    octet_length,
    percentile,
    posexplode,
    regexp_replace,
    replace,
    rint,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.staging import column, bind_once, materialize, with_struct_fields
from tickloom.operators.joins import join_lookup

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Upper case, numbers and punctuation. The other bins are whitespace, lower-case or caseless letters, and a catch-all.
_RARER_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:'"()\-‘’“”«»。、，""")
_SYMBOLS = "#*$%&|<>"
# Short function words indicate prose on any topic, whereas the frequency of longer words depends on the topic.
_MAX_FUNCTION_WORD_LENGTH = 4
# Documents are weighted by length in a reference, capped at this many characters or words.
_FULL_WEIGHT = 2_000
_POSITION_MASK = 0x7FFFFFFF


@dataclass(frozen=True)
class DivergenceRule:
    """Rejects a histogram with at least ``min_length`` items that is more than ``max_distance`` from its reference."""

    max_distance: float
    min_length: int
    # Number of correlated items, such as the digits of a number, that count as one independent sample.
    burst: int = 1

    def limit(self, counts: Column) -> Column:
        """Return ``max_distance``, widened by twice the divergence expected from sampling noise at this sample size."""
        sampling_divergence = try_divide(
            self.burst * (F.size(counts) - 1), 8 * math.log(2) * _array_sum(counts)
        )
        return sqrt(self.max_distance**2 + 2 * sampling_divergence)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A language's reference requires ``min_reference_docs`` documents that pass the base rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    characters: DivergenceRule = DivergenceRule(
        max_distance=0.17, min_length=200, burst=6
    )
    words: DivergenceRule = DivergenceRule(max_distance=0.25, min_length=100)
    common_words: int = 24
    min_reference_docs: int = 10

    def __post_init__(self) -> None:
        if not 1 <= self.common_words <= 255:
            raise ValueError("A histogram takes 1 to 255 common words")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the distance (0 to 1) between two histograms of any scale. Null if either is null or all zero."""

    def normalize(counts: Column) -> Column:
        return bind_once(
            _array_sum(counts),
            lambda total: transform(counts, lambda count: try_divide(count, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        normalize(left), normalize(right), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return sqrt(F.abs(_array_sum(terms)) / 2)


def _split_words(text: Column) -> Column:
    """Split on ASCII whitespace. Normalizing it to spaces first lets the split avoid regex matching."""
    has_other_whitespace = (
        text.contains("\t")
        | text.contains("\v")
        | text.contains("\f")
        | text.contains("\r")
    )
    normalized = when(has_other_whitespace, regexp_replace(text, r"[\x09-\x0D]", " "))
    return array_remove(
        split(normalized.otherwise(replace(text, lit("\n"), lit(" "))), " "), ""
    )


def _window_hashes(words: Column) -> Column:
    """Pack the hash and position of each 3-word window into a long, sorted so that equal hashes are adjacent."""
    packed = transform(
        sequence(lit(0), F.size(words) - 3),
        lambda pos: shiftleft(xxhash64(words[pos], words[pos + 1], words[pos + 2]), 32)
        + pos,
    )
    return when(F.size(words) > 3, sort_array(packed))


def _compare_adjacent(
    sorted_values: Column, compare: Callable[[Column, Column], Column]
) -> Column:
    return zip_with(
        sorted_values, F.slice(sorted_values, 2, F.size(sorted_values)), compare
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by repeated 3-word windows. Hash matches are verified against the actual words."""

    def pack_positions_if_same_hash(left: Column, right: Column) -> Column:
        packed = shiftleft(left, 32) + right.bitwiseAND(_POSITION_MASK)
        return when(shiftright(left, 32) == shiftright(right, 32), packed).otherwise(-1)

    def extract_window(pos: Column) -> Column:
        return struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("window"),
            pos.alias("at"),
        )

    def get_positions_if_equal(left: Column, right: Column) -> Column:
        positions = (side["at"] + step for side in (left, right) for step in range(3))
        return when(left["window"] == right["window"], array(*positions)).otherwise(
            array()
        )

    pairs = array_remove(
        _compare_adjacent(hashes, pack_positions_if_same_hash), lit(-1).cast("long")
    )
    candidate_positions = flatten(
        transform(
            pairs,
            lambda pair: array(shiftright(pair, 32), pair.bitwiseAND(_POSITION_MASK)),
        )
    )
    candidate_windows = sort_array(
        transform(
            array_distinct(candidate_positions.cast("array<int>")), extract_window
        )
    )
    covered_positions = flatten(
        bind_once(
            candidate_windows,
            lambda windows: _compare_adjacent(windows, get_positions_if_equal),
        )
    )
    return coalesce(array_size(array_distinct(covered_positions)), lit(0))


def _count_chars(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _word_histogram(words: Column, common_words: Column) -> Column:
    """Count the occurrences of each of ``common_words``, with a final bin for all other words."""

    def lookup_ranks(vocabulary_csv: Column, max_bytes: Column) -> Column:
        short_words = F.filter(words, lambda word: octet_length(word) <= max_bytes)
        return array_remove(
            transform(short_words, lambda word: find_in_set(word, vocabulary_csv)), 0
        )

    def count_ranks(encoded_ranks: Column) -> Column:
        counts = transform(
            common_words,
            lambda _, index: length(encoded_ranks)
            - length(replace(encoded_ranks, char(index + 1))),
        )
        return array_append(counts, F.size(words) - length(encoded_ranks))

    max_bytes = array_max(transform(common_words, lambda word: octet_length(word)))
    ranks = bind_once(
        array_join(common_words, ","),
        lambda vocabulary_csv: bind_once(
            max_bytes, lambda size: lookup_ranks(vocabulary_csv, size)
        ),
    )
    # Encode each occurrence as one character so that string functions can do the counting.
    return bind_once(
        concat_ws("", transform(ranks, lambda rank: char(rank))), count_ranks
    )


def _compute_profiles(texts: DataFrame) -> DataFrame:
    """Compute the count metrics and the ``char`` and ``word`` histograms for each text."""
    text, words, rare_chars, word_chars = map(
        col, ("text", "words", "rare", "word_chars")
    )
    # Strip the two most frequent classes first so the remaining patterns scan much less text.
    stripped = regexp_replace(text, f"[{string.ascii_lowercase} ]++", "")
    parts = struct(
        _split_words(text),
        regexp_replace(stripped, r"[\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""),
    )
    derived = struct(_window_hashes(words), length(concat_ws("", words)))
    nonblank_lines = F.filter(
        split(text, "\n"), lambda line: ltrim(line, lit(" \t\v\f\r")) != ""
    )
    counts = (
        F.size(words),
        word_chars,
        _count_chars(rare_chars, _SYMBOLS),
        bind_once(
            nonblank_lines, lambda lines: F.size(lines) - F.size(array_distinct(lines))
        ),
        _count_repeated_words(words, col("hashes")),
    )
    char_histogram = array(
        length(text) - word_chars,
        word_chars - length(rare_chars),
        *(_count_chars(rare_chars, char_class) for char_class in _RARER_CLASSES),
        length(regexp_replace(rare_chars, f"[{''.join(_RARER_CLASSES)}]+", "")),
    )
    return with_struct_fields(
        with_struct_fields(texts, parts, "words", "rare"),
        derived,
        "hashes",
        "word_chars",
    ).select(
        "id",
        "lang",
        *(count.cast("long").alias(name) for name, count in zip(COUNT_COLUMNS, counts)),
        char_histogram.alias("char"),
        _word_histogram(words, col("common")).alias("word"),
    )


def _find_common_words(texts: DataFrame, top_k: int) -> DataFrame:
    """Return each language's ``top_k`` short alphabetic words by document frequency, breaking ties by sort order."""
    short_words = F.filter(
        _split_words(col("text")),
        lambda word: length(word) <= _MAX_FUNCTION_WORD_LENGTH,
    )
    doc_words = texts.where(col("lang") != "").select(
        "lang", explode(array_distinct(short_words)).alias("word")
    )
    doc_frequencies = doc_words.groupBy("lang", "word").count()
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    # Spark applies the rank limit per task before the shuffle, so no task receives a language's entire vocabulary.
    top_words = (
        doc_frequencies.where(col("word").rlike(r"^[\p{L}\p{M}]+\z"))
        .withColumn("rank", rank)
        .where(f"rank <= {top_k}")
    )
    return top_words.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "word")))["word"].alias("common")
    )


def _compute_reference_histogram(
    profiles: DataFrame, histogram_col: str, min_docs: int
) -> DataFrame:
    """Compute the weighted median share of each bin per language. Shares are rounded to bound their cardinality."""
    medians = (
        with_struct_fields(profiles, struct(_array_sum(col(histogram_col))), "length")
        .where("length > 0")
        .select("lang", "length", posexplode(histogram_col).alias("bin", "count"))
        .groupBy(
            "lang", "bin", rint(col("count") * 10_000.0 / col("length")).alias("share")
        )
        .agg(
            F.sum(least("length", lit(_FULL_WEIGHT)).cast("long")).alias("weight"),
            F.count("*").alias("docs"),
        )
        .groupBy("lang", "bin")
        .agg(
            percentile("share", 0.5, col("weight")).alias("share"),
            F.sum("docs").alias("docs"),
        )
    )
    shares = sort_array(collect_list(struct("bin", "share")))["share"]
    return (
        medians.where(col("docs") >= min_docs)
        .groupBy("lang")
        .agg(shares.alias(f"usual_{histogram_col}"))
    )


def assess_quality(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``key_col``, count metrics, ``base_failed``, ``kept``, both distances and rejection ``reason``.

    The base rules reject texts with too few words (including null and empty texts) or too many words in repeated
    3-word windows. A distance is null, and its rule is skipped, if the text is shorter than the rule's minimum or
    the language has no reference. Rows with a null or empty language form one group and are compared by characters
    only. A distance equal to the limit passes. Duplicate rows are preserved. No other columns are read.
    """
    content, language = (
        coalesce(column(name).cast("string"), lit("")) for name in (text_col, lang_col)
    )
    texts = docs.select(
        column(key_col).alias("id"), language.alias("lang"), content.alias("text")
    )
    texts = join_lookup(
        texts,
        materialize(_find_common_words(texts, rules.common_words)),
        ["lang"],
        "left",
    )
    profiles = materialize(_compute_profiles(texts))

    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    scored = profiles
    reason = when(too_short, "too_short").when(repetitive, "repetitive")
    for name, rule in (("char", rules.characters), ("word", rules.words)):
        counts = col(name)
        reference = materialize(
            _compute_reference_histogram(
                profiles.where(~(too_short | repetitive)),
                name,
                rules.min_reference_docs,
            )
        )
        distance = when(
            _array_sum(counts) >= rule.min_length,
            jensen_shannon_distance(counts, col(f"usual_{name}")),
        )
        scored = join_lookup(scored, reference, ["lang"], "left").withColumn(
            f"{name}_distance", distance
        )
        reason = reason.when(
            col(f"{name}_distance") > rule.limit(counts), f"{name}_divergence"
        )
    return scored.withColumn("reason", reason).select(
        col("id").alias(key_col),
        *COUNT_COLUMNS,
        (too_short | repetitive).alias("base_failed"),
        isnull("reason").alias("kept"),
        "char_distance",
        "word_distance",
        "reason",
    )
