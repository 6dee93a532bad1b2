"""Strict parsing of raw strings into typed values.

Spark's casts are too lenient for ledger data: they accept `2018` as a date and ignore tabs and
line breaks. Each parser here validates the format first and returns null for invalid input.
Leading and trailing spaces are ignored.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from ledgermart.functions.money import MONEY_TYPE

_INTEGER_PATTERN = "[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MONTH_OR_DAY_PATTERN = "[0-9]{1,2}"

# Casting fully expands scientific notation, so only exponents of up to five digits are cast. Zero
# with any exponent parses as 0, and an amount with a longer negative exponent underflows to 0.
_AMOUNT_PATTERN = f"{_DECIMAL_PATTERN}(?:[eE][+-]?0*[0-9]{{1,5}})?"
_ZERO_OR_UNDERFLOW_PATTERN = f"(?:(?=[-+0.]++[eE]){_DECIMAL_PATTERN}[eE]{_INTEGER_PATTERN}|{_DECIMAL_PATTERN}[eE]-0*+[0-9]{{6,}})"


def read_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def read_amount(text: Column) -> Column:
    """Parse a decimal with an optional exponent, rounding half away from zero to 8 places."""
    return coalesce(
        when(_matches_pattern(text, _AMOUNT_PATTERN), text.try_cast(MONEY_TYPE)),
        when(
            _matches_pattern(text, _ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(MONEY_TYPE)
        ),
    )


def read_year_first_date(text: Column) -> Column:
    """Parse a valid year-month-day date. Zero-padding of the month and day is optional."""
    pattern = f"{_YEAR_PATTERN}-{_MONTH_OR_DAY_PATTERN}-{_MONTH_OR_DAY_PATTERN}"
    return when(_matches_pattern(text, pattern), text.try_cast("date"))


def read_day_first_date(text: Column, separator: str) -> Column:
    """Parse a valid date in day, month, year order, delimited by `separator`."""
    pattern = re.escape(separator).join(
        [_MONTH_OR_DAY_PATTERN, _MONTH_OR_DAY_PATTERN, _YEAR_PATTERN]
    )
    day = trim(substring_index(text, separator, 1))
    month = substring_index(substring_index(text, separator, 2), separator, -1)
    year = trim(substring_index(text, separator, -1))
    return when(
        _matches_pattern(text, pattern),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(trim(text))


def capitals_only(text: Column) -> Column:
    """Keep only the uppercase letters A-Z, returning null if there are none."""
    return empty_to_null(regexp_replace(text, "[^A-Z]", ""))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")
