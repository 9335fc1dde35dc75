"""Dates stored as ``yyyymmdd`` integers.

The activity log, the registry and the snapshots keep days as integers such
as ``20150112``. Raw values may be invalid (``20150132``, ``2015013``, ``0``);
those become null. All day arithmetic is done in calendar days, so windows
and ages stay right across month ends.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def as_date(value) -> _dt.date:
    """Coerce a Python ``date``, ``'2015-01-12'`` or ``20150112`` to a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, int):
        return _dt.datetime.strptime(f"{value:08d}", "%Y%m%d").date()
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return _dt.datetime.strptime(text, "%Y%m%d").date()
    return _dt.date.fromisoformat(text)


def to_yyyymmdd(day: _dt.date) -> int:
    """Python date to its ``yyyymmdd`` integer."""
    return day.year * 10000 + day.month * 100 + day.day


def parse_yyyymmdd(col) -> Column:
    """``yyyymmdd`` int column to DATE; null unless it has exactly eight
    digits and names a real calendar day.

    The digits are split arithmetically and checked against the month's
    length before the date is built, so no string is formatted or parsed
    per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    year = (c / 10000).cast("int")
    month = ((c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    month_ok = c.between(10000101, 99991231) & month.between(1, 12)
    month_len = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(month_ok, F.when(day.between(1, month_len), F.make_date(year, month, day)))


def format_yyyymmdd(col) -> Column:
    """DATE column to its eight-digit ``yyyyMMdd`` string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyyMMdd")


def in_trailing_window(day_col, as_of, window_days) -> Column:
    """True when ``as_of - window_days < day < as_of`` in calendar days.

    Both ends are excluded: a window of 7 before 12 January covers 6 to 11
    January. ``as_of`` and ``window_days`` may be Python values or columns.
    """
    day = F.col(day_col) if isinstance(day_col, str) else day_col
    end = as_of if isinstance(as_of, Column) else F.lit(as_date(as_of))
    width = window_days if isinstance(window_days, Column) else F.lit(int(window_days))
    return (day > F.date_sub(end, width)) & (day < end)


def raw_window_bounds(as_of, window_days) -> tuple[int, int]:
    """Integer bounds ``(lo, hi)`` such that every valid ``yyyymmdd`` day in
    the trailing window satisfies ``lo < dt < hi``.

    Valid dates sort the same way as their integers, so this range is a
    pre-filter that Parquet can push down to row-group statistics; the exact
    calendar test still runs after it and removes invalid integers that fall
    inside the range.
    """
    end = as_date(as_of)
    start = end - _dt.timedelta(days=int(window_days))
    return to_yyyymmdd(start), to_yyyymmdd(end)


def age_days(birth_col, as_of) -> Column:
    """Whole calendar days from ``birth_col`` to ``as_of`` (negative for a
    future birthdate; null for a null birthdate)."""
    birth = F.col(birth_col) if isinstance(birth_col, str) else birth_col
    end = as_of if isinstance(as_of, Column) else F.lit(as_date(as_of))
    return F.datediff(end, birth)


def is_new(birth_col, as_of, new_days) -> Column:
    """New-user test: no known birthdate, or younger than ``new_days`` days.
    A future birthdate has a negative age and so counts as new."""
    birth = F.col(birth_col) if isinstance(birth_col, str) else birth_col
    width = new_days if isinstance(new_days, Column) else F.lit(int(new_days))
    return birth.isNull() | (age_days(birth, as_of) < width)


def midnight_utc(day_col) -> Column:
    """Start of a DATE as a UTC timestamp, for comparing with arrival times."""
    day = F.col(day_col) if isinstance(day_col, str) else day_col
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
