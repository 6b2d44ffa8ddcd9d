"""String expressions for null markers, list and integer parsing, case folding and backslash escapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

# Represents null in delivered files. It also appears as a literal string in typed tables.
NULL_MARKER = "\\N"

# Backslash escapes for control characters, excluding \t.
CONTROL_ESCAPES = {"\\b": "\b", "\\f": "\f", "\\n": "\n", "\\r": "\r", "\\v": "\v"}


def null_marker_to_null(text: Column) -> Column:
    """Replace the null marker with SQL NULL."""
    return when(text != NULL_MARKER, text)


def distinct_pieces(text: Column) -> Column:
    """Split a comma-separated string into distinct elements, preserving whitespace and empty elements.

    A null or empty string returns an empty array.
    """
    return when(text != "", array_distinct(split(text, ","))).otherwise(array())


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string. Avoids ``$``, which would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def whole_number(text: Column) -> Column:
    """Parse a digits-only string as an integer. Anything else, including a sign or whitespace, returns null."""
    return when(is_full_match(text, "[0-9]+"), text.try_cast("int"))


def folded(name: Column) -> Column:
    """Normalize a name for comparison by trimming spaces and lowercasing it."""
    return lower(trim(name))


def equals_case_folded(a: Column, b: Column) -> Column:
    """Return whether two names are equal after normalization with ``folded``.

    Unicode lowercasing is slow and preserves length for every letter except the dotted capital I, so it is skipped
    when the lengths differ and neither name contains that letter.
    """
    may_match = (length(trim(a)) == length(trim(b))) | a.contains("İ") | b.contains("İ")
    return may_match & (folded(a) == folded(b))


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def unescaped(field: Column) -> Column:
    """Decode the backslash escapes in a TSV field, from left to right.

    An unrecognized escape yields the escaped character, and a trailing backslash is preserved. The field cannot
    contain a raw tab, so tab-prefixed placeholders protect backslashes and tabs while other escapes are decoded.
    """
    with_placeholders = _replace_all(
        field, {"\\\\": "\ts", "\\t": "\tt", **CONTROL_ESCAPES}
    )
    decoded = _replace_all(
        regexp_replace(with_placeholders, r"(?s)\\(.)", "$1"),
        {"\ts": "\\", "\tt": "\t"},
    )
    return when(field.contains("\\"), decoded).otherwise(field)


def escape_tsv_field(text: Column) -> Column:
    """Escape backslashes, tabs and line breaks so that a string can be written as a single TSV field."""
    return _replace_all(text, {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"})
