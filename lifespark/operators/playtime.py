"""Time played, from timed sessions.

A session counts when it ended after it started. A user's time on a UTC day
is the time covered by at least one of their sessions, so sessions that
overlap or are reported twice count once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifespark.functions.dates import as_date

DAY_MICROS = 86_400_000_000
MINUTE_MICROS = 60_000_000


def time_per_day(sessions: DataFrame, first_day: _dt.date, end_day: _dt.date) -> DataFrame:
    """``(user_id, day, micros)``: time played on each day from ``first_day``
    to the day before ``end_day``, for days with any.

    Sessions are cut to the span and then at midnights. Of the parts that
    start together only the longest matters, so each user and day keeps one row
    per distinct start, combined before the shuffle: at most 1,440 rows when
    clients report whole minutes, however often an account is shared. In order
    of start, a part adds what lies beyond the furthest end before it.
    """
    epoch = _dt.date(1970, 1, 1)
    first, end = (first_day - epoch).days, (end_day - epoch).days
    spans = (
        sessions.where(F.col("ended") > F.col("started"))
        .select(
            "user_id",
            F.greatest(F.unix_micros("started"), F.lit(first * DAY_MICROS)).alias("lo"),
            F.least(F.unix_micros("ended"), F.lit(end * DAY_MICROS)).alias("hi"),
        )
        .where(F.col("lo") < F.col("hi"))
    )
    days = F.sequence(*[F.floor(c / DAY_MICROS).cast("int") for c in (F.col("lo"), F.col("hi") - 1)])
    parts = spans.select("*", F.explode(days).alias("day_no"))
    midnight = F.col("day_no").cast("long") * DAY_MICROS
    starts = (
        parts.select("user_id", "day_no", F.greatest("lo", midnight).alias("lo"), F.least("hi", midnight + DAY_MICROS).alias("hi"))
        .groupBy("user_id", "day_no", "lo")
        .agg(F.max("hi").alias("hi"))
    )
    before = Window.partitionBy("user_id", "day_no").orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("hi") - F.greatest("lo", F.coalesce(F.max("hi").over(before), F.col("lo"))))
    added = starts.select("user_id", "day_no", covered.alias("micros"))
    return added.groupBy("user_id", "day_no").agg(F.sum("micros").alias("micros")).select(
        "user_id", F.date_from_unix_date("day_no").alias("day"), "micros"
    )


def minutes_per_user(sessions: DataFrame, as_of, window_days: int, min_minutes: int) -> DataFrame:
    """``(user_id, active_days, minutes)`` for users who played in the
    trailing window before ``as_of``; a day is active from ``min_minutes`` on."""
    end = as_date(as_of)
    days = time_per_day(sessions, end - _dt.timedelta(days=int(window_days) - 1), end)
    active = F.col("micros") >= int(min_minutes) * MINUTE_MICROS
    return days.groupBy("user_id").agg(
        F.count(F.when(active, 1)).alias("active_days"), (F.sum("micros") / MINUTE_MICROS).alias("minutes")
    )


def busiest_moments(sessions: DataFrame) -> DataFrame:
    """Most players at once on each UTC day: ``(day, peak_players, peak_at)``, the
    earliest instant with that many.

    A user counts once however many sessions are open, and a session lasts up to,
    but not including, its end. Each day's changes are first summed by instant and
    by stretches of ten minutes. Running sums over the stretches are carried into
    each of them, so no task sorts more than ten minutes' changes.
    """
    counted = sessions.where(F.col("user_id").isNotNull() & (F.col("ended") > F.col("started")))
    lo, hi = F.unix_micros("started"), F.unix_micros("ended")
    days = F.sequence(*[F.floor(c / DAY_MICROS).cast("int") for c in (lo, hi - 1)])
    midnight = F.col("day_no").cast("long") * DAY_MICROS
    parts = counted.select("user_id", lo.alias("lo"), hi.alias("hi"), F.explode(days).alias("day_no")).select(
        "user_id", "day_no", F.greatest("lo", midnight).alias("lo"), F.least("hi", midnight + DAY_MICROS).alias("hi")
    )
    # One row per user and distinct start; those that open after all earlier ones ended begin a presence.
    starts = parts.groupBy("user_id", "day_no", "lo").agg(F.max("hi").alias("hi"))
    order = Window.partitionBy("user_id", "day_no").orderBy("lo")
    until = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    present = starts.withColumn("opens", (until.isNull() | (F.col("lo") > until)).cast("int")).withColumn("presence", F.sum("opens").over(order))
    present = present.groupBy("user_id", "day_no", "presence").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    change = F.array(F.struct(F.col("lo").alias("at"), F.lit(1).alias("n")), F.struct(F.col("hi").alias("at"), F.lit(-1).alias("n")))
    changes = present.select("day_no", F.inline(change)).where(F.col("at") < midnight + DAY_MICROS).groupBy("day_no", "at").agg(F.sum("n").alias("n"))
    changes = changes.withColumn("stretch", F.floor((F.col("at") - midnight) / (10 * MINUTE_MICROS)))
    sums = changes.groupBy("day_no", "stretch").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("day_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("day_no", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("day_no", "stretch").orderBy("at")
    players = changes.join(carried, ["day_no", "stretch"]).select("day_no", "at", (F.col("carried") + F.sum("n").over(within)).alias("players"))
    peak = F.max(F.struct("players", (-F.col("at")).alias("before")))
    peaks = players.groupBy("day_no").agg(peak.alias("peak")).where("peak.players > 0")
    return peaks.select(
        F.date_from_unix_date("day_no").alias("day"), F.col("peak.players").alias("peak_players"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at")
    )
