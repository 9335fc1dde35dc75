"""Operators over the run calendar.

A scheduled run on date ``as_of`` with ``window_days`` w looks at the days
strictly between ``as_of - w`` and ``as_of``. :func:`run_days` expands the
calendar into one row per (run, window day); that table grows with the
number of runs times the window, never with the log, so Spark broadcasts it
and matches the log to runs by an equi-join on the day, with no shuffle of
the log. Where users are then counted per run, their distinct days are brought
together by user before they fan out to the runs, so the copies never cross
the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifespark.functions.dates import as_date, midnight_utc, parse_yyyymmdd, raw_window_bounds, to_yyyymmdd


def run_days(calendar: DataFrame) -> DataFrame:
    """``(day, as_of, window_days, min_days, new_days)``: one row per run and
    day of its window (``as_of - window_days < day < as_of``)."""
    w = F.col("window_days")
    days = F.when(
        w >= 2, F.sequence(F.date_sub("as_of", w - 1), F.date_sub("as_of", 1))
    ).otherwise(F.array().cast("array<date>"))
    return calendar.where(F.col("as_of").isNotNull()).select(
        F.explode(days).alias("day"), "as_of", "window_days", "min_days", "new_days"
    )


def valid_days(log: DataFrame, *extra: str) -> DataFrame:
    """``(day, user_id, *extra)`` for log rows with a valid day."""
    return log.select(parse_yyyymmdd("dt").alias("day"), "user_id", *extra).where(F.col("day").isNotNull())


def late_activity(log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per day inside some run's window: rows, and rows seen by no run.

    A run on ``r`` sees a row when the row's day is in its window and it
    arrived before ``r`` at 00:00 UTC. Among the runs covering a day the
    latest is the most lenient, so a row is missed exactly when it arrived
    at or after the start of the latest covering run date.
    """
    latest = run_days(calendar).groupBy("day").agg(F.max("as_of").alias("last_run"))
    rows = valid_days(log, "arrived").join(latest, "day")
    missed = F.col("arrived") >= midnight_utc("last_run")
    return rows.groupBy(F.col("day").alias("dt")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(missed, 1)).alias("n_missed")
    )


def birthdates_from_runs(log: DataFrame, calendar: DataFrame) -> DataFrame:
    """First run date whose window sees each non-null user, starting from an
    empty registry. Activity days themselves never become birthdates."""
    first = run_days(calendar).groupBy("day").agg(F.min("as_of").alias("first_run"))
    rows = valid_days(log).where(F.col("user_id").isNotNull()).join(first, "day")
    return rows.groupBy("user_id").agg(F.min("first_run").alias("birthdate"))


def in_some_window(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows whose ``day`` lies in at least one run's window: a broadcast
    semi-join, so days no run looks at are dropped before any shuffle."""
    window_days = run_days(calendar).select("day").distinct()
    return rows.join(window_days, "day", "left_semi")


def active_users_by_run(log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct ``(as_of, user_id)``: non-null users active in each run's
    window. Rows outside every window are dropped first and each (user,
    day) is de-duplicated before it fans out to the runs covering it."""
    days = in_some_window(valid_days(log).where(F.col("user_id").isNotNull()), calendar).distinct().repartition("user_id")
    runs = run_days(calendar).select("day", "as_of")
    return days.join(runs, "day").select("as_of", "user_id").distinct()


def outcomes(snaps: DataFrame, log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per run date and state, the distinct non-null users holding it and how
    many of them were active again from that date to the day before the next
    run: ``(as_of, state, n_users, n_returned)``. The last run has no next
    one and gives no rows."""
    dates = calendar.select("as_of").where(F.col("as_of").isNotNull()).distinct()
    spans = dates.select("as_of", F.lead("as_of").over(Window.orderBy("as_of")).alias("next")).where("next IS NOT NULL")
    days = spans.select("as_of", F.explode(F.sequence("as_of", F.date_sub("next", 1))).alias("day"))
    back = valid_days(log).join(days, "day").select("as_of", "user_id").distinct().withColumn("back", F.lit(1))
    held = snaps.where(F.col("user_id").isNotNull()).select("as_of", "user_id", "state").distinct()
    return (
        held.join(spans.select("as_of"), "as_of")
        .join(back, ["as_of", "user_id"], "left")
        .groupBy("as_of", "state")
        .agg(F.count(F.lit(1)).alias("n_users"), F.count("back").alias("n_returned"))
    )


def cohort_activity(registry: DataFrame, log: DataFrame, calendar: DataFrame) -> DataFrame:
    """For every cohort (users sharing a valid birthdate ``b``) and run date
    ``r >= b``: the cohort size and how many members were active in the
    run's window."""
    members = (
        registry.where(F.col("user_id").isNotNull() & F.col("birthdate").isNotNull())
        .select("user_id", "birthdate")
        .distinct()
    )
    sizes = members.groupBy("birthdate").agg(F.count(F.lit(1)).alias("n_members"))
    active = active_users_by_run(log, calendar)
    hits = (
        members.join(active, "user_id")
        .where(F.col("birthdate") <= F.col("as_of"))
        .groupBy("birthdate", "as_of")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    dated = sizes.withColumn("dates", calendar.agg(F.collect_set("as_of")).scalar())
    grid = dated.withColumn("as_of", F.explode(F.filter("dates", lambda d: d >= F.col("birthdate"))))
    return grid.join(hits, ["birthdate", "as_of"], "left").select(
        "birthdate", "as_of", "n_members", F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active")
    )


def window_counts(days: DataFrame, window_days: int) -> DataFrame:
    """``(user_id, as_of, active_days, before)``: how many distinct days of a user lie in
    the trailing window of each date, and in that of the day before.

    ``days`` is ``(user_id, day)``, repeats allowed. Dates without activity in either window
    may have no row. Dates are taken in blocks: the days that a block's windows reach are
    the bits of a few numbers per user, so a task holds one short row for each user and
    block, however many dates a day counts for.
    """
    width = int(window_days) - 1
    words = (width + 32) // 64 + 1
    dates = 64 * words - width
    # Bit 0 is the first day in the window of the day before the block's first date.
    day = F.unix_date("day")
    blocks = F.sequence(F.floor((day + 1) / dates), F.floor((day + width + 1) / dates))
    bit = day - F.col("block") * dates + width + 1
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    bits = [F.bit_or(F.when(F.floor(bit / 64) == i, one).otherwise(F.lit(0).cast("long"))).alias(f"_{i}") for i in range(words)]
    held = days.select("user_id", "day", F.explode(blocks).alias("block")).groupBy("user_id", "block").agg(*bits)

    def counted(at: F.Column) -> F.Column:
        """Days held by the window that starts at bit ``at``."""
        total = F.lit(0)
        for i in range(words):
            masks = [((1 << width) - 1 << x >> 64 * i) % 2**64 for x in range(dates + 1)]
            signed = F.array(*[F.lit(m - 2**64 if m >= 2**63 else m).cast("long") for m in masks])
            total = total + F.bit_count(F.col(f"_{i}").bitwiseAND(F.get(signed, at)))
        return total

    each = held.select("*", F.explode(F.sequence(F.lit(0), F.lit(dates - 1))).alias("at"))
    as_of = F.date_from_unix_date((F.col("block") * dates + F.col("at")).cast("int"))
    return each.select("user_id", as_of.alias("as_of"), counted(F.col("at") + 1).alias("active_days"), counted(F.col("at")).alias("before"))


def rolling_state_counts(log: DataFrame, start, end, window_days: int = 7, min_days: int = 3) -> DataFrame:
    """Active and Dormant user counts for every day ``t`` from ``start`` to
    ``end``, each over its own trailing window ``t - w < day < t``.

    A user's distinct days are brought together and counted for every date
    from their bits (:func:`window_counts`); users (null ids as one user) are
    labelled per date and counted without the null user.
    """
    lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
    # Only days from start - w + 1 to end - 1 reach some date's window; the
    # integer range lets the scan skip everything else.
    raw_lo, _ = raw_window_bounds(start, window_days)
    raw_hi = to_yyyymmdd(as_date(end))
    days = valid_days(log.where((F.col("dt") > raw_lo) & (F.col("dt") < raw_hi))).distinct().repartition("user_id")
    held = window_counts(days, window_days).where(F.col("as_of").between(lo, hi) & (F.col("active_days") > 0))
    state = F.when(F.col("active_days") >= int(min_days), "A").otherwise("D")
    return held.groupBy("as_of", state.alias("state")).agg(F.count("user_id").alias("n_users"))
