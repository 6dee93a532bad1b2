"""Parsing and formatting for the CSV dialect used by the feeds and the exported report.

The delimiter is `;`. A field may be enclosed in double quotes, with inner quotes escaped by
doubling; in a field that does not start with a quote, quotes are literal characters. Spark's CSV
source is unsuitable: it applies one header to all files, hides undecodable bytes and unclosed
quotes, and does not distinguish lines with too few fields (valid) from too many (invalid).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

SEPARATOR = ";"

_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^;]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"


def has_broken_quote(line: Column) -> Column:
    """Return whether any quoted field is unterminated or has text after its closing quote."""
    return line.contains('"') & ~line.rlike(_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields."""
    return when(
        line.contains('"'), transform(_extract_raw_fields(line), _unquote)
    ).otherwise(split(line, SEPARATOR))


def count_fields(line: Column) -> Column:
    """Count the fields in a line."""
    separator_count = octet_length(line) - octet_length(replace(line, lit(SEPARATOR)))
    return when(line.contains('"'), size(_extract_raw_fields(line))).otherwise(
        separator_count + 1
    )


def join_fields(values: list[Column]) -> Column:
    """Serialize the values as a CSV line, writing nulls as empty fields."""
    return concat_ws(SEPARATOR, *[_quote(value.cast("string")) for value in values])


def _extract_raw_fields(line: Column) -> Column:
    return regexp_extract_all(
        concat(line, lit(SEPARATOR)), lit(rf"\G({_FIELD_PATTERN});")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _quote(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[;"\r\n]'), quoted).otherwise(coalesce(text, lit("")))
