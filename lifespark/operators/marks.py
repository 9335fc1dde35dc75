"""A calendar of active days with one bit for each day.

``(user_id, month, days)``: active day ``d`` of a month is bit ``d - 1`` of ``days``. Marks of
the same user and month combine by OR, so rows may arrive in any order and any
number of times, and any window of days is a mask and a count of bits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.functions.dates import as_date
from lifespark.operators.runs import valid_days


def month_marks(log: DataFrame) -> DataFrame:
    """The marks of log rows with a valid day."""
    bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("day") - 1)
    month = F.trunc("day", "month").alias("month")
    return valid_days(log).groupBy("user_id", month).agg(F.bit_or(bit).alias("days"))


def combined(marks: DataFrame) -> DataFrame:
    """One row per user and month from the marks of several loads."""
    return marks.groupBy("user_id", "month").agg(F.bit_or("days").alias("days"))


def window_masks(as_of, window_days: int) -> dict[_dt.date, int]:
    """The window's days of each month it touches, as bits."""
    masks: dict[_dt.date, int] = {}
    for back in range(1, int(window_days)):
        day = as_date(as_of) - _dt.timedelta(days=back)
        masks[day.replace(day=1)] = masks.get(day.replace(day=1), 0) | 1 << day.day - 1
    return masks


def label_marks(marks: DataFrame, as_of, window_days: int = 7, min_days: int = 3) -> DataFrame:
    """``(user_id, state, active_days)`` as of a run date, from the calendar alone:
    ``A`` with at least ``min_days`` active days in the window, else ``D``."""
    own = F.lit(0)
    masks = window_masks(as_of, window_days)
    for month, mask in masks.items():
        own = F.when(F.col("month") == F.lit(month), F.col("days").bitwiseAND(F.lit(mask))).otherwise(own)
    # Marks of several loads are brought together before their bits are counted.
    window = combined(marks.where(F.col("month").isin(list(masks))).select("user_id", "month", own.alias("days")))
    users = window.groupBy("user_id").agg(F.sum(F.bit_count("days")).alias("active_days")).where("active_days > 0")
    state = F.when(F.col("active_days") >= int(min_days), "A").otherwise("D")
    return users.select("user_id", state.alias("state"), "active_days")


def calibration(log: DataFrame, calendar: DataFrame, windows=(7, 14, 21, 28)) -> DataFrame:
    """How well labels foretell play, for every window length and threshold.

    For each run but the last, users active in a window are ``A`` or ``D``, and return if
    they are active from the run date to the day before the next run. Returns one
    row for each of ``windows`` and ``min_days`` from 1 to the days in it, with the
    users of each label and those who returned, summed over the runs.

    A user's days before a run are one number, from which every window is counted.
    """
    longest = max(windows)
    dates = sorted({r.as_of for r in calendar.select("as_of").where("as_of IS NOT NULL").collect()})
    spans = [(a, b, a - _dt.timedelta(days=longest - 1), b - _dt.timedelta(days=1)) for a, b in zip(dates, dates[1:])]
    runs = log.sparkSession.createDataFrame(spans, "as_of date, next date, first date, last date")
    days = runs.select("as_of", F.explode(F.sequence("first", "last")).alias("day"))
    back = F.datediff("as_of", "day") - 1
    bit = F.call_function("shiftleft", F.lit(1), F.when(back >= 0, back).otherwise(longest - 1))
    active = valid_days(log).where(F.col("user_id").isNotNull()).distinct().repartition("user_id")
    users = active.join(days, "day").groupBy("as_of", "user_id").agg(F.bit_or(bit.cast("long")).alias("days"))
    counted = [F.struct(F.lit(w).alias("window_days"), F.bit_count(F.col("days").bitwiseAND(F.lit((1 << w - 1) - 1))).alias("n")) for w in windows]
    returned = F.col("days") >= 1 << longest - 1
    groups = (
        users.select(returned.alias("returned"), F.inline(F.array(*counted)))
        .where("n > 0").groupBy("window_days", "n", "returned").agg(F.count(F.lit(1)).alias("users"))
    )
    grid = log.sparkSession.createDataFrame([(w, m) for w in windows for m in range(1, w)], "window_days int, min_days int")

    def users_where(test) -> F.Column:
        return F.coalesce(F.sum(F.when(test, F.col("users"))), F.lit(0)).cast("long")

    is_active = F.col("n") >= F.col("min_days")
    return grid.join(groups, "window_days", "left").groupBy("window_days", "min_days").agg(
        users_where(is_active).alias("n_active"),
        users_where(is_active & F.col("returned")).alias("n_active_returned"),
        users_where(~is_active).alias("n_dormant"),
        users_where(~is_active & F.col("returned")).alias("n_dormant_returned"),
    )
