"""Tokenization and number extraction for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    translate,
)

from tickloom.functions.numeric import ColumnOrName, is_finite

# Unicode whitespace and the four ASCII separators, for use inside a regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

_TOKEN = r"[\p{L}\p{N}_]{2,}"
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_NUMBER = (
    rf"[+-]?(?:{_DIGITS}(?:[.,](?:{_DIGITS})?)?|[.,]{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
)
_BRACKETS = r"[\[\]{}();:]*+"
_QUOTED_NUMBER = (
    rf"(?:\A|[{WHITE_SPACE}]){_BRACKETS}({_NUMBER}){_BRACKETS}(?![^{WHITE_SPACE}])"
)


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return ~null_to_empty(text).rlike(f"[^{WHITE_SPACE}]")


def document_text(
    title: ColumnOrName = "title", content: ColumnOrName = "content"
) -> Column:
    """Concatenate a document's title and content for indexing."""
    return concat(null_to_empty(title), lit(". "), null_to_empty(content))


def tokenize(text: ColumnOrName) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, preserving accents."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(_TOKEN), 0)


def search_terms(tokens: str) -> Column:
    """Return the unigrams in the ``tokens`` column, followed by their bigrams."""
    next_tokens = F.slice(tokens, 2, size(tokens))
    return concat(
        tokens,
        transform(next_tokens, lambda token, i: concat_ws(" ", get(tokens, i), token)),
    )


def extract_numbers(text: ColumnOrName) -> Column:
    """Extract standalone finite numbers from ``text``, in order of appearance.

    A comma is treated as a decimal point. Brackets, colons and semicolons around a number are
    ignored, as are single underscores between its digits.
    """
    matches = regexp_extract_all(null_to_empty(text), lit(_QUOTED_NUMBER), 1)
    numbers = transform(
        matches, lambda number: translate(number, ",_", ".").try_cast("double")
    )
    return F.filter(numbers, is_finite)
