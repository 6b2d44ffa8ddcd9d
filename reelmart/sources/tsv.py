"""Parse and serialize TSV: no header, no quoting, ``\\N`` for null and backslash escapes within strings.

Spark's CSV reader cannot distinguish empty strings from nulls and does not decode escapes, so lines are
read as text and parsed with column expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    is_valid_utf8,
    left,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from reelmart.functions.text import (
    NULL_MARKER,
    escape_tsv_field,
    is_full_match,
    unescaped,
)
from reelmart.sources.tables import Table

# Accepted formats for non-string values.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]{1,20}(?:\.[0-9]{1,18})?"
BOOLEAN_PATTERN = r"(?i:1|t|true|0|f|false)"
_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "decimal(38,18)": DECIMAL_PATTERN,
    "boolean": BOOLEAN_PATTERN,
}
# Formats that need no further validation; nine digits always fit in 32 bits.
_SAFE_TYPE_PATTERNS = {
    **_TYPE_PATTERNS,
    "int": r"[+-]?[0-9]{1,9}",
    "string": r"[^\t]*+",
}


def first_field() -> Column:
    return substring_index("line_text", "\t", 1)


def line_parse_error(table: Table) -> Column:
    """Validate ``line_text`` against the table's schema and return an error struct, or null if it is valid.

    The ``reason`` is 'bad_encoding' for invalid UTF-8, 'field_count', or 'bad_value' with the 1-based ``field_no`` of
    the first invalid field. A single regex accepts nearly all lines, so only the rest need per-field validation.
    """
    dtypes = list(table.columns.values())
    safe_patterns = (
        f"(?:{_SAFE_TYPE_PATTERNS[dtype]}|{re.escape(NULL_MARKER)})" for dtype in dtypes
    )
    fields = split("line_text", "\t")

    def build_error(reason: str, field_no: int | None = None) -> Column:
        return struct(
            lit(reason).alias("reason"), lit(field_no).cast("int").alias("field_no")
        )

    field_error = when(size(fields) != len(dtypes), build_error("field_count"))
    for index, dtype in enumerate(dtypes):
        if dtype != "string":
            field = get(fields, index)
            is_parsable = (
                is_full_match(field, _TYPE_PATTERNS[dtype])
                & field.try_cast(dtype).isNotNull()
            )
            field_error = field_error.when(
                (field != NULL_MARKER) & ~is_parsable,
                build_error("bad_value", index + 1),
            )
    matches_fast_path = is_full_match(col("line_text"), r"\t".join(safe_patterns))
    return when(~is_valid_utf8("line_text"), build_error("bad_encoding")).when(
        ~matches_fast_path, field_error
    )


def decode(lines: DataFrame, table: Table, *passthrough_columns: str) -> DataFrame:
    """Parse already validated lines into the table's schema, mapping fields to columns by position."""

    def parse_field(index: int, dtype: str) -> Column:
        field = get("fields", index)
        return when(
            field != NULL_MARKER,
            unescaped(field) if dtype == "string" else field.cast(dtype),
        )

    columns = (
        parse_field(index, dtype).alias(name)
        for index, (name, dtype) in enumerate(table.columns.items())
    )
    # The one-element explode keeps the optimizer from inlining the split into every field reference.
    return lines.withColumn("fields", explode(array(split("line_text", "\t")))).select(
        *columns, *passthrough_columns
    )


def parse_valid_lines(
    lines: DataFrame, table: Table, *passthrough_columns: str
) -> DataFrame:
    """Parse the valid lines. Malformed lines are silently dropped, so a load must check for them first."""
    return decode(
        lines.filter(line_parse_error(table).isNull()), table, *passthrough_columns
    )


def encode(df: DataFrame) -> DataFrame:
    """Serialize each row to a ``line_text`` that ``decode`` can parse. Booleans are written as t and f."""

    def serialize_field(name: str, dtype: str) -> Column:
        text = col(name).cast("string")
        serialized = (
            escape_tsv_field(text)
            if dtype == "string"
            else left(text, lit(1)) if dtype == "boolean" else text
        )
        return coalesce(serialized, lit(NULL_MARKER))

    return df.select(
        concat_ws("\t", *(serialize_field(*column) for column in df.dtypes)).alias(
            "line_text"
        )
    )
