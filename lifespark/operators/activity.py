"""Per-user and per-day aggregates over the play log.

Conventions shared by every operator here:

* users are ``user_id`` values compared exactly (case and white space
  matter); unless stated otherwise a null ``user_id`` forms one user;
* a day is the log's ``yyyymmdd`` integer read as a calendar date, and rows
  whose day is null or not a real date are ignored where days matter;
* repeated rows count each time in row counts and collapse in distinct
  counts.

All aggregates are algebraic (count, min, max, distinct), so Spark combines
them map-side before the shuffle; a user holding a large share of the log
therefore costs one partial row per task rather than one row per event.
Groups of hardly more than one row are the exception (:func:`gathered`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifespark.functions.dates import in_trailing_window, parse_yyyymmdd, raw_window_bounds
from lifespark.functions.validation import activity_reject_reason


def gathered(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over all of the session's shuffle partitions.

    Where nearly every row is a group of its own, combining before the shuffle
    saves nothing and keeps a whole input split in memory. Grouping gathered rows
    holds one partition instead. The number is given, as adaptive execution would
    otherwise merge partitions by their compressed size, many times that in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def event_counts(log: DataFrame) -> DataFrame:
    """All-time number of rows per user that carry a day (``n_events``);
    a user whose rows all lack a day shows 0."""
    return log.groupBy("user_id").agg(F.count("dt").alias("n_events"))


def frequent_users(log: DataFrame, k: int = 3) -> DataFrame:
    """Users with more than ``k`` events, with their counts."""
    return event_counts(log).where(F.col("n_events") > k)


def classify_by_events(log: DataFrame, k: int = 3) -> DataFrame:
    """All-time label per user: ``A`` with more than ``k`` events, else
    ``D``. Raw rows count, so one busy day can make a user active."""
    return event_counts(log).select(
        "user_id", F.when(F.col("n_events") > k, "A").otherwise("D").alias("state")
    )


def filter_code(log: DataFrame, codes=("P",)) -> DataFrame:
    """Rows whose code is exactly one of ``codes`` (``P``: played)."""
    return log.where(F.col("code").isin(*codes))


def filter_trailing_window(log: DataFrame, as_of, window_days: int) -> DataFrame:
    """Rows whose day lies in the trailing window before ``as_of`` (the run
    date excluded), with ``dt`` replaced by its date.

    The integer range pre-filter lets Parquet skip row groups; the calendar
    test that follows is exact.
    """
    lo, hi = raw_window_bounds(as_of, window_days)
    cols = [c for c in log.columns if c != "dt"]
    return (
        log.where((F.col("dt") > lo) & (F.col("dt") < hi))
        .select(parse_yyyymmdd("dt").alias("dt"), *cols)
        .where(in_trailing_window("dt", as_of, window_days))
    )


def distinct_user_days(log: DataFrame) -> DataFrame:
    """Distinct ``(dt DATE, user_id)`` pairs over valid days."""
    return (
        log.select(parse_yyyymmdd("dt").alias("dt"), "user_id").where(F.col("dt").isNotNull()).distinct()
    )


def active_days(log: DataFrame) -> DataFrame:
    """Per user: distinct active days, first and last active day."""
    days = log.select(parse_yyyymmdd("dt").alias("day"), "user_id").where(F.col("day").isNotNull())
    return days.groupBy("user_id").agg(
        F.count_distinct("day").alias("active_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def window_days_per_user(log: DataFrame, as_of, window_days: int) -> DataFrame:
    """``(user_id, active_days)`` for users with activity in the trailing
    window; ``active_days`` counts distinct window dates."""
    window = filter_trailing_window(log.select("dt", "user_id"), as_of, window_days)
    return window.groupBy("user_id").agg(F.count_distinct("dt").alias("active_days"))


def user_day_bags(log: DataFrame, as_of, window_days: int) -> DataFrame:
    """Per user with window activity, its distinct window dates ascending.
    The window bounds each list to ``window_days - 1`` dates."""
    window = filter_trailing_window(log.select("dt", "user_id"), as_of, window_days).distinct()
    return window.groupBy("user_id").agg(F.array_sort(F.collect_list("dt")).alias("days"))


def window_user_count(log: DataFrame, as_of, window_days: int) -> DataFrame:
    """Distinct non-null users active in the window, as one row; no row at
    all when the window holds no valid row."""
    window = filter_trailing_window(log.select("dt", "user_id"), as_of, window_days)
    return (
        window.groupBy(F.lit(1).alias("_all"))
        .agg(F.count_distinct("user_id").alias("n_users"))
        .select("n_users")
    )


def active_days_histogram(log: DataFrame, as_of, window_days: int) -> DataFrame:
    """Number of non-null users per count of distinct window days."""
    per_user = window_days_per_user(log.where(F.col("user_id").isNotNull()), as_of, window_days)
    return per_user.groupBy("active_days").agg(F.count("user_id").alias("n_users"))


def date_parse_counts(log: DataFrame) -> DataFrame:
    """Each distinct raw ``dt`` value (null included) with its calendar date
    (null when not a real ``yyyymmdd`` date) and row count."""
    counts = log.groupBy("dt").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("dt", parse_yyyymmdd("dt").alias("day"), "n_rows")


def reject_counts(log: DataFrame) -> DataFrame:
    """Rows per first failed validation rule (``null_user``, ``empty_user``,
    ``bad_date``, ``bad_code``); usable rows are not counted."""
    reasons = log.select(activity_reject_reason().alias("reason")).where(F.col("reason").isNotNull())
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal to nulls) that occur at least
    twice, with their multiplicity ``copies``."""
    cols = log.columns
    return gathered(log, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def multi_device_days(log: DataFrame) -> DataFrame:
    """User days seen on two or more distinct non-null devices, with the
    device count and the day's total row count."""
    rows = log.select(parse_yyyymmdd("dt").alias("dt"), "user_id", "device").where(
        F.col("dt").isNotNull() & F.col("user_id").isNotNull()
    )
    per_day = gathered(rows, "dt", "user_id").groupBy("dt", "user_id").agg(
        F.count_distinct("device").alias("n_devices"), F.count(F.lit(1)).alias("n_rows")
    )
    return per_day.where(F.col("n_devices") >= 2)


def top_users_by_events(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` non-null users with the most rows, ranked 1..k by count
    descending, ties by ``user_id`` ascending.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so nothing but the per-user counts is
    shuffled.
    """
    counts = (
        log.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    top = counts.orderBy(F.col("n_events").desc(), F.col("user_id").asc()).limit(k)
    rank = Window.orderBy(F.col("n_events").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(rank).alias("user_rank"), "user_id", "n_events")


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per valid day: distinct non-null users and all rows."""
    rows = log.select(parse_yyyymmdd("dt").alias("dt"), "user_id").where(F.col("dt").isNotNull())
    return rows.groupBy("dt").agg(
        F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rows")
    )


def daily_code_mix(log: DataFrame) -> DataFrame:
    """Per valid day and stored code (null and lower case are their own
    groups): rows and distinct non-null users."""
    rows = log.select(parse_yyyymmdd("dt").alias("dt"), "code", "user_id").where(F.col("dt").isNotNull())
    return rows.groupBy("dt", "code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


def activity_gaps(log: DataFrame) -> DataFrame:
    """Distribution of the days between a user's consecutive distinct
    active days: ``(gap_days, n_gaps, n_users)``, over non-null users and
    valid days. It shows how long users typically stay away, which is what
    the window length and the active threshold have to fit.

    Each user's window holds its distinct days only, so its size follows the
    span of the log, not the number of rows.
    """
    days = (
        log.select(parse_yyyymmdd("dt").alias("day"), "user_id")
        .where(F.col("day").isNotNull() & F.col("user_id").isNotNull())
        .distinct()
    )
    order = Window.partitionBy("user_id").orderBy("day")
    gaps = days.select("user_id", F.datediff("day", F.lag("day").over(order)).alias("gap_days"))
    return (
        gaps.where(F.col("gap_days").isNotNull())
        .groupBy(F.col("gap_days").cast("bigint").alias("gap_days"))
        .agg(F.count(F.lit(1)).alias("n_gaps"), F.count_distinct("user_id").alias("n_users"))
    )
