"""Date ranges and calendar rules for the daily report. All are independent of time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.numbers import ColumnOrName, as_column


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    def days(self) -> list[date]:
        """Return every date in the range in ascending order."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def contains(self, day: ColumnOrName) -> Column:
        """Build a range predicate on a date column that Spark pushes down to the scan."""
        return as_column(day).between(self.first, self.last)

    def contains_text(self, day: ColumnOrName) -> Column:
        """Build a range predicate on `yyyy-MM-dd` strings, which sort like dates without a cast."""
        return as_column(day).between(self.first.isoformat(), self.last.isoformat())


@dataclass(frozen=True)
class Lookback:
    """An inclusive window from `oldest` to `newest` days before a report day."""

    oldest: int
    newest: int = 0

    def before(self, report_day: date) -> DayRange:
        """Return the date range this window covers for `report_day`."""
        return DayRange(
            report_day - timedelta(self.oldest), report_day - timedelta(self.newest)
        )

    def following(self) -> "Lookback":
        """Return the next adjacent window of equal length, which may extend past the report day."""
        length = self.oldest - self.newest + 1
        return Lookback(self.oldest - length, self.newest - length)

    def report_days(self, day: ColumnOrName) -> Column:
        """Return an array of the report days whose window includes `day`."""
        return F.array(
            *[F.date_add(day, n) for n in range(self.newest, self.oldest + 1)]
        )


REPORT_WINDOW = Lookback(14)


def shift_days(days: Iterable[date], offset: int) -> set[date]:
    """Shift each date by `offset` days, dropping results outside the supported date range."""
    ordinals = {day.toordinal() + offset for day in days}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def is_in_days(day_column: str, days: Iterable[date]) -> Column:
    """Build a SQL `IN` predicate that matches `day_column` against `days`.

    Avoids `isin`, which is slow to build for many dates and fails on placeholder dates in year 1.
    """
    literals = ", ".join(f"DATE'{day}'" for day in sorted(days))
    return F.expr(f"`{day_column}` IN ({literals})" if literals else "false")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month containing `day`."""
    return F.trunc(day, "month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. A plain `lit` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def report_start(day: ColumnOrName) -> Column:
    """Return the start time of the report for `day`, which is 12:30 the next day."""
    return F.date_add(day, 1).cast("timestamp_ntz") + F.expr(
        "INTERVAL '12:30' HOUR TO MINUTE"
    )
