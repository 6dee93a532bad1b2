"""Business date ranges."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    split,
    struct,
)

from ledgermart.functions.dates import EPOCH, date_literal, explode_date_range

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`.

    `used_days`, if set, lists the only dates that have data. Generated calendars skip all other
    dates, so a mistyped year adds one day rather than centuries.
    """

    start: date
    end: date
    used_days: tuple[date, ...] | None = field(default=None, compare=False, repr=False)

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    @classmethod
    def day(cls, day: date) -> Period:
        """Return a single-day period."""
        return cls(day, day)

    @classmethod
    def month(cls, day: date) -> Period:
        """Return the calendar month containing `day`."""
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def reported_on(cls, report_date: date) -> Period:
        """Return the one-month period ending the day before `report_date`.

        The start is clamped to the last day of the previous month, so a report dated 31 March
        covers 28 February to 30 March.
        """
        previous_month_end = report_date.replace(day=1) - ONE_DAY
        start = previous_month_end.replace(
            day=min(report_date.day, previous_month_end.day)
        )
        return cls(start, report_date - ONE_DAY)

    @classmethod
    def covering(cls, df: DataFrame, date_col: str) -> Period:
        """Return the shortest period containing every date in `date_col`. Runs one Spark job.

        An empty DataFrame yields an arbitrary single-day period, since any period covers it.
        """
        return cls.of_days(
            day for (day,) in df.select(date_col).dropna().distinct().collect()
        )

    @classmethod
    def of_days(cls, days: Iterable[date]) -> Period:
        """Return the shortest period containing `days`, recording them as its `used_days`."""
        used_days = tuple(sorted(days)) or (EPOCH,)
        return cls(used_days[0], used_days[-1], used_days)

    @property
    def eve(self) -> date:
        """The day before `start`, whose closing balances are the period's opening balances."""
        return self.start - ONE_DAY

    @property
    def length(self) -> int:
        """The number of days."""
        return (self.end - self.start).days + 1

    def days(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [self.start + timedelta(n) for n in range(self.length)]

    def months(self) -> list[Period]:
        """Split the period at calendar month boundaries."""
        starts = [day for day in self.days() if day == self.start or day.day == 1]
        return [
            Period(start, min(Period.month(start).end, self.end)) for start in starts
        ]

    def pieces(self, max_days: int) -> list[Period]:
        """Split the period into consecutive chunks of at most `max_days` days."""
        starts = self.days()[::max_days]
        return [
            Period(start, min(start + timedelta(max_days - 1), self.end))
            for start in starts
        ]

    def holds(self, date_col: str) -> Column:
        """Check whether `date_col` falls within the period."""
        return col(date_col).between(date_literal(self.start), date_literal(self.end))

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Check whether the inclusive interval `start_col`..`end_col` overlaps the period."""
        return (col(start_col) <= date_literal(self.end)) & (
            col(end_col) >= date_literal(self.start)
        )

    def clip(self, start: Column | str, end: Column | str) -> tuple[Column, Column]:
        """Clip an interval's bounds to the period. A null bound is treated as unbounded."""
        return greatest(start, date_literal(self.start)), least(
            end, date_literal(self.end)
        )

    def each_used_day(self, start: Column, end: Column) -> Column:
        """Explode `start`..`end` into one row per date, restricted to `used_days` if set."""
        if self.used_days is None:
            return explode_date_range(start, end)
        days = split(lit(" ".join(map(str, self.used_days))), " ").cast("array<date>")
        return explode(F.filter(days, lambda day: day.between(start, end)))


ALL_TIME = Period(date.min, date.max)


def cross_join_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Repeat each row once per period, with the period's bounds as `from_date` and `to_date`."""
    bounds = [
        struct(lit(period.start).alias("from_date"), lit(period.end).alias("to_date"))
        for period in periods
    ]
    return df.select("*", inline(array(*bounds)))
