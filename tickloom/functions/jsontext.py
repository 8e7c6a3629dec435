"""Strict JSON parsing. Spark's built-in parser ignores trailing text and coerces types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    schema_of_variant,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from tickloom.functions.numeric import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FLAT_ARRAY_PATTERN = r"\A[ \t\r\n]*+\[[^\]]*+\][ \t\r\n]*+\z"


def window_to_json(window: ColumnOrName) -> Column:
    """Serialize a window as a JSON array that round-trips without precision loss."""
    return to_json(window)


def window_from_json(text: ColumnOrName) -> Column:
    """A JSON array of numbers as ``array<float>``; null for any other text. Elements may be null."""
    text = as_column(text)
    return when(
        text.rlike(_FLAT_ARRAY_PATTERN),
        from_json(text, "array<float>", _STRICT_JSON_OPTIONS),
    )


def object_from_json(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse exactly one JSON object into a struct defined by ``fields_ddl``; null for any other input.

    Missing fields and fields of the wrong type are null. To detect trailing content, the text is
    wrapped in an array and followed by a sentinel, which the parser only reaches if nothing else
    follows the object. The sentinel is the text's own hash, so the input cannot forge it.
    """
    sentinel = sha2(text, 256)
    wrapped_json = concat(lit("["), text, lit(',{"_end":"'), sentinel, lit('"}]'))
    elements = from_json(
        wrapped_json, f"array<struct<{fields_ddl}, _end: string>>", _STRICT_JSON_OPTIONS
    )
    validated = transform(
        array(elements),
        lambda e: when((size(e) == 2) & (e[1]["_end"] == sentinel), e[0]),
    )
    return validated[0]


def json_string(value: Column) -> Column:
    """Return a variant's string value, or null if it holds any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
