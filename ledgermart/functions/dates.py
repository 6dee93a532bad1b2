"""Date and time expressions that do not depend on the session's time zone."""

from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_timestamp_ntz,
    month,
    sequence,
    trunc,
    year,
)

# Spark stores dates as days since the Unix epoch.
EPOCH = date(1970, 1, 1)

# Sentinel end date for open-ended intervals.
OPEN_END_DATE = date(2999, 12, 31)


def coalesce_end_date(end_col: str) -> Column:
    """Return an interval's end date, replacing null with `OPEN_END_DATE`."""
    return coalesce(end_col, lit(OPEN_END_DATE))


def month_start(date_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month, aliased as `month_start`."""
    return trunc(col(date_col).cast("date"), "month").alias("month_start")


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from `start` to `end` inclusive. Requires `start <= end`."""
    return explode(sequence(start, end))


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike `lit`, this supports years before 1000, which typos produce."""
    return lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal with the same wall-clock time as `timestamp`."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed difference `end - start` of two NTZ timestamps in microseconds."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def truncate_timestamp_ntz(
    unit: Literal["hour", "minute"], timestamp: Column
) -> Column:
    """Truncate a `timestamp_ntz` to the hour or minute.

    Avoids `date_trunc`, which would convert through the session time zone.
    """
    minute = F.minute(timestamp) if unit == "minute" else lit(0)
    day = timestamp.cast("date")
    hour = F.hour(timestamp)
    return make_timestamp_ntz(year(day), month(day), F.day(day), hour, minute, lit(0))
