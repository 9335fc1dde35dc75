"""Lifecycle labelling as of a run date.

A run on date ``as_of`` looks at the trailing window of ``window_days``
before it (the run date excluded) and labels every user seen there:

* ``N`` (new) when the registry has no usable birthdate for the user or the
  user is younger than ``new_days`` days (a future birthdate counts as new);
* otherwise ``A`` (active) with at least ``min_days`` distinct active days
  in the window, else ``D`` (dormant).

Users without window activity get no row. The registry is joined *after*
the per-user aggregation, so only one row per active user crosses the join.
A user with several registry rows is paired with each of them, exactly as
stored: keys are not de-duplicated, so such a user can hold two states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.functions.dates import age_days, as_date, is_new, midnight_utc
from lifespark.operators.activity import filter_trailing_window, window_days_per_user


def registry_copies(registry: DataFrame) -> DataFrame:
    """``(user_id, birthdate, copies)``: the registry with identical rows
    collapsed into a count. One user's rows then number at most its distinct
    birthdates, which the calendar bounds, so no key can flood a join. A registry
    that already counts its copies may still hold a row several times."""
    n = F.sum("copies") if "copies" in registry.columns else F.count(F.lit(1))
    return registry.groupBy("user_id", "birthdate").agg(n.alias("copies"))


def repeat_copies(df: DataFrame) -> DataFrame:
    """Restore the multiplicity kept in ``copies`` (null counts as one), in
    portions of 10,000, so that no array grows with it."""
    left = F.col("copies") - F.col("_from")
    portions = df.withColumn("_from", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("copies"), F.lit(1)) - 1, F.lit(10_000))))
    times = F.least(F.coalesce(left, F.lit(1)), F.lit(10_000)).cast("int")
    return portions.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), times))).drop("_from", "_copy", "copies")


def with_birthdate(window_users: DataFrame, registry: DataFrame, as_of, new_days: int) -> DataFrame:
    """Pair each window user with each of its registry rows (or keep it
    unpaired) and add ``birthdate``, ``age_days``, ``is_new`` and
    ``paired``.

    ``window_users`` is ``(user_id, active_days)``, and any further columns
    are kept; ``registry`` is ``(user_id, birthdate DATE)``. Null user ids never match. Identical
    registry rows cross the join once, with their count, and are repeated
    after it.
    """
    reg = registry_copies(registry).select(
        F.col("user_id").alias("_reg_user"), "birthdate", "copies", F.lit(True).alias("paired")
    )
    joined = repeat_copies(window_users.join(reg, F.col("user_id") == F.col("_reg_user"), "left"))
    return joined.select(
        "user_id",
        "active_days",
        "birthdate",
        age_days("birthdate", as_of).alias("age_days"),
        is_new("birthdate", as_of, new_days).alias("is_new"),
        F.coalesce(F.col("paired"), F.lit(False)).alias("paired"),
        *[c for c in window_users.columns if c not in ("user_id", "active_days")],
    )


def state_of(min_days: int, days: str = "active_days") -> F.Column:
    """State label from ``is_new`` and the day count ``days``: N, else A or D."""
    return (
        F.when(F.col("is_new"), F.lit("N"))
        .when(F.col(days) >= F.lit(int(min_days)), F.lit("A"))
        .otherwise(F.lit("D"))
    )


def label_users(
    window_users: DataFrame, registry: DataFrame, as_of, min_days: int, new_days: int
) -> DataFrame:
    """Snapshot rows ``(user_id, state, paired)`` from per-user window
    activity; ``paired`` records whether a registry row was matched."""
    rows = with_birthdate(window_users, registry, as_of, new_days)
    return rows.select("user_id", state_of(min_days).alias("state"), "paired")


def classify(
    log: DataFrame,
    registry: DataFrame,
    as_of,
    window_days: int = 7,
    min_days: int = 3,
    new_days: int = 5,
) -> DataFrame:
    """Lifecycle snapshot ``(user_id, state)`` of the users seen in the
    window before ``as_of``."""
    users = window_days_per_user(log, as_of, window_days)
    return label_users(users, registry, as_of, min_days, new_days).select("user_id", "state")


def _timely(as_of) -> F.Column:
    """True for rows that had arrived before the run date at 00:00 UTC."""
    return F.coalesce(F.col("arrived") < midnight_utc(F.lit(as_date(as_of))), F.lit(False))


def arrival_effect(
    log: DataFrame, registry: DataFrame, as_of, window_days: int = 7, min_days: int = 3, new_days: int = 5
) -> DataFrame:
    """What late rows change: ``(user_id, state, full_state, missed_rows,
    paired)``, one row per snapshot row of the complete log.

    ``full_state`` uses all rows of the window, ``state`` only those that had
    arrived before the run date (null when a user had none), and
    ``missed_rows`` counts the user's rows that came later. Both runs come
    from one aggregation and one join with the registry.
    """
    window = filter_trailing_window(log.select("dt", "user_id", "arrived"), as_of, window_days)
    per_day = window.groupBy("user_id", "dt").agg(
        F.max(_timely(as_of).cast("int")).alias("timely"), F.count(F.when(~_timely(as_of), 1)).alias("missed")
    )
    users = per_day.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("timely").alias("timely_days"),
        F.sum("missed").alias("missed_rows"),
    )
    return with_birthdate(users, registry, as_of, new_days).select(
        "user_id",
        F.when(F.col("timely_days") > 0, state_of(min_days, "timely_days")).alias("state"),
        state_of(min_days).alias("full_state"),
        "missed_rows",
        "paired",
    )


def late_window_rows(log: DataFrame, as_of, window_days: int) -> DataFrame:
    """Log rows of the window that reached the log on or after the run date."""
    return filter_trailing_window(log, as_of, window_days).where(~_timely(as_of))


def classify_by_days(log: DataFrame, as_of, window_days: int = 7, min_days: int = 3) -> DataFrame:
    """Registry-free labelling: ``A`` with at least ``min_days`` distinct
    window days, else ``D``; returns ``(user_id, state, active_days)``."""
    users = window_days_per_user(log, as_of, window_days)
    state = F.when(F.col("active_days") >= int(min_days), "A").otherwise("D")
    return users.select("user_id", state.alias("state"), "active_days")


def split_buckets(rows: DataFrame, min_days: int) -> DataFrame:
    """Route each row into every bucket whose own test holds: ``new`` when
    ``is_new``, ``busy`` with at least ``min_days`` days, ``quiet`` with
    fewer. The tests are independent, so a row may land in several buckets
    or none; repeated input rows stay repeated.

    The branches are one ``explode`` over an array of the passing bucket
    names, so the input is read once instead of once per branch.
    """
    tests = [
        ("new", F.col("is_new")),
        ("busy", F.col("active_days") >= int(min_days)),
        ("quiet", F.col("active_days") < int(min_days)),
    ]
    buckets = F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in tests]), lambda b: b.isNotNull()
    )
    return rows.select("user_id", F.explode(buckets).alias("bucket"))


def state_counts(snapshot: DataFrame) -> DataFrame:
    """Users per state: one row per state present, counting rows with a
    non-null user (repeats each time). An empty state gives no row."""
    return snapshot.groupBy("state").agg(F.count("user_id").alias("n_users"))


def update_registry(registry: DataFrame, snapshot: DataFrame, as_of, per_pair: bool = True) -> DataFrame:
    """Registry after a run.

    Every registry row survives; a null or invalid birthdate becomes
    ``as_of``; a new user with no registry row is added with birthdate
    ``as_of``. With ``per_pair`` (the default) this is exactly the full
    outer match of the registry with the new (``N``) snapshot rows: a
    registry row appears once per matching ``N`` row, so a user with k
    registry rows that are all new gets k * k rows.

    Chained runs pass ``per_pair=False``: each registry row is matched
    against the distinct new users and survives exactly once. Otherwise a
    user whose repeated rows stay new from run to run (a future birthdate,
    say) would square its row count at every run.

    ``snapshot`` must carry ``paired`` (from :func:`label_users`): an ``N``
    row that matched no registry row is exactly a user the registry lacks, so
    the outer join reduces to a left join of the registry with the matched
    ``N`` rows plus the unmatched ones. The left join keeps the registry on
    the streamed side; only new users are shuffled or broadcast against it.
    Registry rows without a user match nothing and stay out of the join, where
    they would all land in one task.
    """
    run_day = F.lit(as_date(as_of))
    new_rows = snapshot.where(F.col("state") == "N")
    matched = new_rows.where(F.col("paired")).select(F.col("user_id").alias("_new_user"))
    if not per_pair:
        matched = matched.distinct()
    known = registry.where(F.col("user_id").isNotNull()).select("user_id", "birthdate")
    paired = known.join(matched, F.col("user_id") == F.col("_new_user"), "left").drop("_new_user")
    kept = paired.unionByName(registry.where(F.col("user_id").isNull()).select("user_id", "birthdate")).select(
        "user_id", F.coalesce(F.col("birthdate"), run_day).alias("birthdate")
    )
    added = new_rows.where(~F.col("paired")).select("user_id", run_day.alias("birthdate"))
    return kept.unionByName(added)
