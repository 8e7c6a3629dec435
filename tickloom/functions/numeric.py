"""Numeric validation, parsing, scaling and formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    floor,
    forall,
    lit,
    nanvl,
    try_divide,
    when,
)

ColumnOrName = Column | str

# Matches a plain decimal number. A cast alone would also accept Java's '1d', '2f', '0x1p3' and 'NaN'.
_DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null. Supports predicate pushdown."""
    value = as_column(value)
    # Spark orders NaN above infinity.
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    value = as_column(value)
    return when(is_finite(value), value)


def all_finite(values: ColumnOrName) -> Column:
    """Return whether an array is non-null and contains no null, NaN or infinite values."""
    return coalesce(forall(values, is_finite), lit(False))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse ``text`` as a finite double, ignoring surrounding spaces; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``(value - base) / base``, or null if ``base`` is 0."""
    base = as_column(base)
    return try_divide(as_column(value) - base, base)


def value_range(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Return ``high - low``, replacing a zero range with 1 so that a constant series scales to 0."""
    span = as_column(high) - as_column(low)
    return when(span == 0, 1.0).otherwise(span)


def min_max_scale(
    value: ColumnOrName, low: ColumnOrName = "data_min", high: ColumnOrName = "data_max"
) -> Column:
    """Scale ``value`` from ``[low, high]`` to ``[0, 1]``, without clipping."""
    return (as_column(value) - as_column(low)) / value_range(low, high)


def min_max_unscale(
    value: ColumnOrName, low: ColumnOrName = "data_min", high: ColumnOrName = "data_max"
) -> Column:
    """Invert :func:`min_max_scale`."""
    return as_column(low) + as_column(value) * value_range(low, high)


def split_row_count(count: ColumnOrName, ratio: Column | float) -> Column:
    """Return how many of ``count`` ordered rows precede a chronological split at ``ratio``."""
    return floor(as_column(count) * lit(ratio).cast("double"))


def four_decimals(value: ColumnOrName) -> Column:
    """Format ``value`` to exactly four decimal places with half-even rounding; ``nan`` for null.

    Rounding to nine places first prevents floating-point summation error from breaking ties.
    """
    rounded = bround(bround(nanvl(value, lit(None)), 9), 4)
    return coalesce(call_function("format_number", rounded, lit("0.0000")), lit("nan"))
