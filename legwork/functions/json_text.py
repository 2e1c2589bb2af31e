"""Strict JSON parsing of text lines into variants.

``try_parse_json`` reads the first JSON value of a string and ignores any text
after it. To reject trailing text, each line is parsed inside an array that
ends with a marker element: a line is one well-formed JSON value exactly when
the wrapped text parses to a two-element array whose second element is the
marker. The marker is the line's own 64-bit hash, so a line cannot forge it and
the verdict depends on the line alone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_marker(raw: Column) -> Column:
    return F.xxhash64(raw).cast("string")


def wrapped_value(raw: Column, marker: Column) -> Column:
    """``array<variant>`` of [value, marker], or null when the text is not JSON."""
    text = F.concat(F.lit("["), raw, F.lit(',"'), marker, F.lit('"]'))
    return F.try_parse_json(text).try_cast("array<variant>")


def is_single_value(wrapped: Column, marker: Column) -> Column:
    """True when the line held exactly one JSON value."""
    tail = F.try_variant_get(F.get(wrapped, 1), "$", "string")
    return F.coalesce((F.size(wrapped) == 2) & (tail == marker), F.lit(False))


def first_value(wrapped: Column) -> Column:
    return F.get(wrapped, 0)


def as_object(value: Column) -> Column:
    """``map<string,variant>`` for a JSON object, else null."""
    return value.try_cast("map<string,variant>")


def as_array(value: Column) -> Column:
    """``array<variant>`` for a JSON array, else null."""
    return value.try_cast("array<variant>")


def json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return json_type(value) == F.lit("STRING")


def text_value(value: Column) -> Column:
    """The text of a JSON string; other values are written out."""
    return F.try_variant_get(value, "$", "string")


def canonical(value: Column) -> Column:
    """The value as JSON text without spaces, the keys of each object in ascending order and each there once."""
    return F.to_json(value)


def member(obj: Column, key: str) -> Column:
    return F.try_element_at(obj, F.lit(key))
