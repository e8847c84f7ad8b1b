"""Column expressions for parsing and formatting CSV fields.

Spark's CSV reader maps fields to columns by position and does not expose line numbers. Column
order varies between daily files and line order is significant, so the files are read as text
and parsed with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

# Matches a field and its trailing comma. Possessive quantifiers avoid stack overflow on long fields.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Matches the opening quote, the closing quote or an escaped (doubled) quote in a quoted field.
QUOTE_PATTERN = r'\A"|"\z|"(")'

# Strict numeric format: rejects padding, "nan" and type suffixes.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Number format with enough decimal places for the smallest double.
FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, using a plain split if the line has no quotes.

    Unquoting here rather than per column keeps the generated code small enough for the JIT.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Cast a field to `data_type`, returning null if it is not valid for that type."""
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    if data_type == "double":
        is_valid = text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf"))
    else:
        # The cast accepts only a sign, digits and padding, so checking both ends is sufficient.
        is_valid = text.between("+", ":") & substring(text, -1, 1).between("0", "9")
    return when(is_valid, value)


def format_field(value: Column, data_type: str) -> Column:
    """Format a value as a CSV field that round-trips. Null becomes an empty field."""
    if data_type == "double":
        text = format_plain_decimal(value)
    elif data_type == "string":
        quoted_value = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        text = when(value.rlike('[,"\r\n]'), quoted_value).otherwise(value)
    else:
        text = value.cast("string")
    return coalesce(text, lit(""))


def format_plain_decimal(value: Column) -> Column:
    """Format a double at full precision without an exponent: 1.5E9 becomes 1500000000.0."""
    return call_function("format_number", value, lit(FULL_PRECISION_FORMAT))


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    return when(
        field.startswith('"'), regexp_replace(field, QUOTE_PATTERN, "$1")
    ).otherwise(field)
