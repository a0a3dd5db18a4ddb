"""Month arithmetic on date and zone-less timestamp columns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def month_ordinal(col: Column | str) -> Column:
    """Months since year 0, so that calendar-month differences are plain subtraction."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c)


def months_before(as_of_day: date, col: Column | str) -> Column:
    """Calendar-month boundaries between a month and the as-of day (0 for the same month,
    negative for later months), as an int."""
    target = as_of_day.year * 12 + as_of_day.month
    return (F.lit(target) - month_ordinal(col)).cast("int")


def utc_day(as_of: datetime) -> date:
    """The UTC calendar day of a zone-less UTC instant."""
    return as_of.date()


def local_month_start(as_of: datetime, tz: str) -> date:
    """First day of the month that a UTC instant falls in, read as wall time in ``tz``."""
    local = as_of.replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo(tz))
    return date(local.year, local.month, 1)


def add_months(day: date, n: int) -> date:
    """Shift a first-of-month date by ``n`` calendar months."""
    k = day.year * 12 + (day.month - 1) + n
    return date(k // 12, k % 12 + 1, 1)


def trailing_window(as_of: datetime, months: int, tz: str) -> tuple[date, date]:
    """Half-open month window ``[lo, hi)`` of ``months`` calendar months that ends with the
    as-of month in local time, current month included."""
    lo = add_months(local_month_start(as_of, tz), -(months - 1))
    return lo, add_months(lo, months)


def in_months(col: str, months: Iterable[date], kind: str = "date", ahead: int = 0) -> Column:
    """Whether a stored date or ``timestamp_ntz`` (``kind``) lies in one of the given months or in
    the ``ahead`` months after each. Plain ranges on the stored column, so they reach the scan."""
    spans: list[tuple[date, date]] = []
    for month in sorted({add_months(m, n) for m in months for n in range(ahead + 1)}):
        start = spans.pop()[0] if spans and spans[-1][1] == month else month
        spans.append((start, add_months(month, 1)))
    found = F.lit(False)
    for start, end in spans:
        lo, hi = (F.lit(d.isoformat()).cast(kind) for d in (start, end))
        found = found | ((F.col(col) >= lo) & (F.col(col) < hi))
    return found
