"""The reporting month, which determines all date bounds and labels of a run."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from datetime import date

from reachmill.errors import SettingsError

# Environment variable that a scheduler uses to set the month for all jobs in a run.
MONTH_ENV_VAR = "REACHMILL_MONTH"

# Deliverables use English month names regardless of the system locale.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month in a specific year."""

    year: int
    number: int

    @classmethod
    def parse(cls, value: Month | str | None) -> Month:
        """Parse ``YYYY-MM``; ``None`` defaults to ``REACHMILL_MONTH``, then the previous month."""
        if isinstance(value, Month):
            return value
        if value is None and not (value := os.environ.get(MONTH_ENV_VAR)):
            return cls.of(date.today()).plus(-1)
        match = re.fullmatch(r"([1-9][0-9]{3})-(0[1-9]|1[0-2])", value.strip())
        if match is None:
            raise SettingsError(f"{value!r} is not a month; write it as YYYY-MM")
        return cls(int(match[1]), int(match[2]))

    @classmethod
    def of(cls, day: date) -> Month:
        return cls(day.year, day.month)

    def plus(self, months: int) -> Month:
        years, index = divmod(self.number - 1 + months, 12)
        return Month(self.year + years, index + 1)

    def through(self, last: Month) -> list[Month]:
        """Return every month from this one through ``last``, inclusive."""
        if last < self:
            raise SettingsError(
                f"the last month, {last}, lies before the first, {self}"
            )
        span = 12 * (last.year - self.year) + last.number - self.number
        return [self.plus(offset) for offset in range(span + 1)]

    @property
    def start(self) -> date:
        return date(self.year, self.number, 1)

    @property
    def end(self) -> date:
        """The exclusive end date: the first day of the next month."""
        return self.plus(1).start

    @property
    def bounds(self) -> tuple[date, date]:
        return self.start, self.end

    @property
    def run_date(self) -> date:
        """The date of the scheduled run for this month."""
        return self.end.replace(day=2)

    @property
    def year_start(self) -> date:
        return date(self.year, 1, 1)

    @property
    def name(self) -> str:
        return MONTH_NAMES[self.number - 1]

    @property
    def label(self) -> str:
        return f"{self.name} {self.year}"

    def __str__(self) -> str:
        return f"{self.year}-{self.number:02d}"


MonthLike = Month | str | None
