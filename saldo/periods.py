"""Date ranges and date predicates."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"the period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    @classmethod
    def parse(cls, text: str) -> Period:
        """A period written ``2018-01-01..2018-01-31``, or a single day."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @classmethod
    def year(cls, year: int) -> Period:
        """Return the period covering a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def spanning(cls, days: Collection[date]) -> Period:
        """Return the period from the earliest to the latest of the given dates."""
        return cls(min(days), max(days))

    @classmethod
    def reported_on(cls, report_date: date) -> Period:
        """Return the period from the start of the previous month to the day before the report date.

        A report date on the 1st gives exactly the previous month; a later one extends the period.
        """
        previous_month_end = report_date.replace(day=1) - ONE_DAY
        return cls(previous_month_end.replace(day=1), report_date - ONE_DAY)

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    @property
    def days(self) -> list[date]:
        """All dates in the period, in ascending order."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def covers(self, column: str) -> Column:
        """Return a predicate that the date column falls within the period."""
        return F.col(column).between(
            _date_literal(self.first), _date_literal(self.last)
        )


def is_in_days(column: str, days: Collection[date]) -> Column:
    """Return a predicate that the column is in ``days``, using a range if they are contiguous."""
    if days and len(set(days)) > (max(days) - min(days)).days:
        return Period.spanning(days).covers(column)
    return F.col(column).isin([_date_literal(day) for day in days])


def _date_literal(day: date) -> Column:
    """Build a date literal from a string, as ``lit`` fails on source dates before the year 1000."""
    return F.lit(day.isoformat()).cast("date")
