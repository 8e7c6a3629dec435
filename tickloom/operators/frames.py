"""Normalize wide-format vendor price data, which has a column per field and optionally per symbol."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructType

from tickloom.functions.columns import DATE_COLUMN, DEFAULT_TARGET, parse_bar_time
from tickloom.functions.numeric import is_finite, parse_decimal


def _nested_column(*path: str) -> Column:
    return col(".".join("`" + name.replace("`", "``") + "`" for name in path))


def _leaves(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name)


def flatten_columns(df: DataFrame) -> DataFrame:
    """Flatten nested structs into top-level columns, e.g. ``Close.ACME`` becomes ``Close_ACME``."""
    return df.select(
        *(
            _nested_column(*path).alias("_".join(filter(None, path)).strip("_"))
            for path in _leaves(df.schema)
        )
    )


def select_target(
    df: DataFrame, target: str = DEFAULT_TARGET, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the date column (if present), ``extra_columns`` and the target column, aliased to ``target``.

    An exact name match is preferred. Otherwise exactly one column must start with ``<target>_``, ignoring case.
    """
    exact_matches = [name for name in df.columns if name == target]
    candidates = exact_matches or [
        name for name in df.columns if name.lower().startswith(target.lower() + "_")
    ]
    if len(candidates) != 1:
        raise ValueError(
            f"{len(candidates)} columns fit the target {target!r} among {df.columns}"
        )
    passthrough_columns = [
        _nested_column(name)
        for name in df.columns
        if name == DATE_COLUMN or name in extra_columns
    ]
    return df.select(*passthrough_columns, _nested_column(candidates[0]).alias(target))


def clean_series(df: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Cast the target to a number and the date to a timestamp, and drop rows without a finite target.

    Missing dates stay null. An unparseable date fails the job.
    """
    value = _nested_column(target)
    is_string = {
        field.name: isinstance(field.dataType, StringType) for field in df.schema
    }
    cleaned_columns = {
        target: parse_decimal(value) if is_string[target] else value.cast("double")
    }
    if is_string.get(DATE_COLUMN):
        raw_date = col(DATE_COLUMN)
        parse_error = when(
            raw_date != "", raise_error(concat(lit("Not a date: "), raw_date))
        )
        cleaned_columns[DATE_COLUMN] = coalesce(parse_bar_time(raw_date), parse_error)
    elif DATE_COLUMN in df.columns:
        cleaned_columns[DATE_COLUMN] = col(DATE_COLUMN).cast("timestamp_ntz")
    return df.withColumns(cleaned_columns).where(is_finite(value))
