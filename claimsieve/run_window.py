"""Date ranges and date filters for audit runs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunWindow:
    """The dates to audit: a single date range, or calendar months treated as separate runs.

    `RunWindow()` audits all months in a single pass over the data, `RunWindow(months=...)` audits selected
    months, and `RunWindow.between` audits one date range. Operators get their column expressions from the
    window, so the same code handles all three cases. Each `date_col` argument is the name of a date column.

    Attributes:
        start: First day audited, or None for every month.
        end: Last day audited, or None for every month.
        fortnight: Whether this is the mid-month cycle, which excludes dates after the cut-off day.
        cutoff_day: Last day of the first half of a month.
        lookback_months: How many months before the window's end a returned invoice may have been shipped.
        months: Periods (yyyyMM) to restrict the run to when no date range is given.
    """

    start: date | None = None
    end: date | None = None
    fortnight: bool = False
    cutoff_day: int = 14
    lookback_months: int = 3
    months: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if (self.start is None) != (self.end is None):
            raise ValueError("A run needs both a start and an end date, or neither")
        if self.start and self.months:
            raise ValueError("A run has either dates or a list of months")
        if self.start and self.start > self.end:
            raise ValueError(f"The start {self.start} lies after the end {self.end}")
        if self.start and self.start.replace(day=1) != self.end.replace(day=1):
            raise ValueError(
                f"A run replaces one period, but {self.start} and {self.end} lie in different months"
            )

    @classmethod
    def between(
        cls, start: date | str, end: date | str, **calendar_options: int
    ) -> RunWindow:
        """Create a window from `start` to `end` inclusive. Ending on the cut-off day selects the mid-month cycle."""
        window = cls(
            date.fromisoformat(str(start)),
            date.fromisoformat(str(end)),
            **calendar_options,
        )
        return replace(window, fortnight=window.end.day == window.cutoff_day)

    @property
    def period(self) -> str | None:
        """The period (yyyyMM) of the date range, or None if no date range is set."""
        return self.start and f"{self.start:%Y%m}"

    @property
    def periods(self) -> list[str] | None:
        """The periods to audit, or None for all months."""
        return [self.period] if self.start else sorted(self.months) or None

    @property
    def cycle(self) -> str:
        """The payout cycle name: 'fortnight' or 'monthly'."""
        return "fortnight" if self.fortnight else "monthly"

    @property
    def covers_all_dates(self) -> bool:
        """Whether the window includes all dates."""
        return self.periods is None and not self.fortnight

    def first_half(self) -> RunWindow:
        """Return the mid-month window, truncated at the cut-off. It is empty if it starts after the cut-off."""
        if self.start is None:
            return replace(self, fortnight=True)
        end = max(self.start, min(self.end, self.end.replace(day=self.cutoff_day)))
        return replace(self, end=end, fortnight=True)

    def month_end(self) -> RunWindow:
        """Return the month-end window for the same dates, regardless of the end date."""
        return replace(self, fortnight=False)

    def in_first_half(self, date_col: str) -> Column:
        """Return a predicate for dates on or before the cut-off day of their month."""
        return F.dayofmonth(date_col) <= self.cutoff_day

    def half(self, date_col: str) -> Column:
        """Return the half of the month (1 or 2) that `date_col` falls in."""
        return F.when(self.in_first_half(date_col), 1).otherwise(2)

    def covers(self, date_col: str) -> Column:
        """Return a predicate for audited dates. Date range and month filters are pushed down to the Parquet scan."""
        in_cycle = self.in_first_half(date_col) if self.fortnight else F.lit(True)
        return in_cycle & self._in_any_span(
            lambda start, end: F.col(date_col).between(start, end)
        )

    def covers_period(self) -> Column:
        """Return a predicate for rows whose `period` is in the window."""
        return F.col("period").isin(self.periods) if self.periods else F.lit(True)

    def reaches(self, date_col: str) -> Column:
        """Return a predicate for dates that are audited or may fall within the lookback period for returns."""
        if self.start:
            return F.col(date_col).between(self.lookback_start(date_col), self.end)
        offset = -self.lookback_months
        return self._in_any_span(
            lambda start, end: F.col(date_col).between(
                F.add_months(F.lit(start), offset), end
            )
        )

    def first_day(self, date_col: str) -> Column:
        """Return the first day of the run that audits `date_col`."""
        return F.lit(self.start) if self.start else F.trunc(date_col, "month")

    def last_day(self, date_col: str) -> Column:
        """Return the last day of the run that audits `date_col`."""
        if self.end:
            return F.lit(self.end)
        return self.cutoff_date(date_col) if self.fortnight else F.last_day(date_col)

    def cutoff_date(self, date_col: str) -> Column:
        """Return the last day of the first half of the month containing `date_col`."""
        return F.date_add(F.trunc(date_col, "month"), self.cutoff_day - 1)

    def lookback_start(self, date_col: str) -> Column:
        """Return the earliest invoice ship date that a return dated `date_col` can be matched to."""
        return F.add_months(self.last_day(date_col), -self.lookback_months)

    def _in_any_span(self, predicate: Callable[[date, date], Column]) -> Column:
        """Combine `predicate(start, end)` for each run with OR, or return a true literal when auditing all months."""
        month_starts = [
            date(int(month[:4]), int(month[4:]), 1) for month in self.months
        ]
        date_ranges = [
            (start, (start + timedelta(31)).replace(day=1) - timedelta(1))
            for start in month_starts
        ]
        conditions = [
            predicate(*bounds)
            for bounds in ([(self.start, self.end)] if self.start else date_ranges)
        ]
        return reduce(or_, conditions) if conditions else F.lit(True)
