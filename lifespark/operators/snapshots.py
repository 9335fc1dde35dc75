"""Audits and histories over archived state snapshots.

A snapshot table is ``(as_of DATE, user_id, state)``, one dated snapshot per
``as_of``. States are compared exactly as stored; well-formed states are
``N``, ``A`` and ``D``. Histories that look at consecutive dates number the
distinct dates once (a table the size of the run calendar) and join that
numbering back, so per-user windows only ever see one user's dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifespark.functions.dates import as_date
from lifespark.functions.validation import snapshot_malformed_reason


def date_index(snaps: DataFrame) -> DataFrame:
    """``(as_of, idx)``: the distinct snapshot dates numbered 0, 1, ... in
    order."""
    dates = snaps.select("as_of").distinct()
    return dates.select("as_of", (F.row_number().over(Window.orderBy("as_of")) - 1).alias("idx"))


def counts_by_date(snaps: DataFrame) -> DataFrame:
    """Users per (date, stored state); rows with a null user count nothing,
    so a group may show 0."""
    return snaps.groupBy("as_of", "state").agg(F.count("user_id").alias("n_users"))


def latest_prior(snaps: DataFrame, as_of) -> DataFrame:
    """All rows of the latest snapshot date strictly before ``as_of``; empty
    when there is none.

    The date is a scalar subquery, so it is found by Spark in the same plan
    and, on a table partitioned by date, prunes the scan to one partition.
    """
    run_day = F.lit(as_date(as_of))
    prior = snaps.where(F.col("as_of") < run_day).agg(F.max("as_of")).scalar()
    return snaps.where(F.col("as_of") == prior)


def departed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Non-null users with a row in ``old`` and none in ``new``; their
    smallest non-null old state. Both sides are reduced to one row per user
    before the anti join."""
    last = old.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("state").alias("last_state"))
    present = new.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return last.join(present, "user_id", "left_anti")


def _user_dates(snaps: DataFrame) -> DataFrame:
    """Distinct ``(user_id, as_of, idx)`` for non-null users."""
    idx = date_index(snaps)
    pairs = snaps.where(F.col("user_id").isNotNull()).select("user_id", "as_of").distinct()
    return pairs.join(idx, "as_of")


def returning(snaps: DataFrame) -> DataFrame:
    """Users present at a date, absent at the previous date and present at
    some earlier one; ``gap_runs`` counts the dates missed in between."""
    seen = _user_dates(snaps)
    by_user = Window.partitionBy("user_id").orderBy("idx")
    with_prev = seen.select("user_id", "as_of", "idx", F.lag("idx").over(by_user).alias("prev_idx"))
    return with_prev.where(F.col("prev_idx") < F.col("idx") - 1).select(
        "as_of", "user_id", (F.col("idx") - F.col("prev_idx") - 1).cast("bigint").alias("gap_runs")
    )


def tenure(snaps: DataFrame) -> DataFrame:
    """For the latest date, each (user, state) held there with the number of
    consecutive dates, ending at the latest, on which the user held it.

    Gaps and islands: within one (user, state) the dates held form runs of
    consecutive indexes, and ``idx - row_number`` is constant along a run.
    """
    idx = date_index(snaps)
    last = idx.agg(F.max("idx")).scalar()
    held = (
        snaps.where(F.col("user_id").isNotNull() & F.col("state").isNotNull())
        .select("user_id", "state", "as_of")
        .distinct()
        .join(idx, "as_of")
    )
    order = Window.partitionBy("user_id", "state").orderBy("idx")
    islands = held.select("user_id", "state", "idx", (F.col("idx") - F.row_number().over(order)).alias("island"))
    runs = islands.groupBy("user_id", "state", "island").agg(
        F.max("idx").alias("end_idx"), F.count(F.lit(1)).alias("runs")
    )
    return runs.where(F.col("end_idx") == last).select("user_id", "state", "runs")


def periods(clean: DataFrame, dates: DataFrame) -> DataFrame:
    """Unbroken state periods ``(user_id, state, valid_from, valid_to,
    n_dates)`` from snapshots with one state per date and user.

    ``dates`` holds every snapshot date in a column ``as_of``, also those on
    which no user of ``clean`` appears. A period ends at the next snapshot
    date after its last one, null when there is none; a date without the user
    ends it too. The snapshot of a date ``d`` is the rows with ``valid_from
    <= d`` and ``valid_to`` null or after ``d``.
    """
    idx = date_index(dates.where(F.col("as_of").isNotNull()))
    order = Window.partitionBy("user_id", "state").orderBy("idx")
    islands = clean.join(idx, "as_of").withColumn("island", F.col("idx") - F.row_number().over(order))
    runs = islands.groupBy("user_id", "state", "island").agg(
        F.min("as_of").alias("valid_from"), F.max("idx").alias("last"), F.count(F.lit(1)).alias("n_dates")
    )
    ends = idx.select(F.col("as_of").alias("valid_to"), (F.col("idx") - 1).alias("last"))
    return runs.join(ends, "last", "left").select("user_id", "state", "valid_from", "valid_to", "n_dates")


def summary(snaps: DataFrame) -> DataFrame:
    """Per non-null user: first and last snapshot date, number of dates and
    number of dates holding each well-formed state. Each (user, date) is first
    reduced to one row of flags, so nothing is counted distinct."""
    def holds(state: str):
        return F.max(F.coalesce(F.col("state") == state, F.lit(False)).cast("long"))

    dates = snaps.where(F.col("user_id").isNotNull()).groupBy("user_id", "as_of").agg(
        holds("N").alias("new"), holds("A").alias("active"), holds("D").alias("dormant")
    )
    dated = F.col("as_of").isNotNull()
    return dates.groupBy("user_id").agg(
        F.min("as_of").alias("first_seen"),
        F.max("as_of").alias("last_seen"),
        F.count("as_of").alias("n_dates"),
        F.sum(F.when(dated, F.col("new")).otherwise(0)).alias("n_new"),
        F.sum(F.when(dated, F.col("active")).otherwise(0)).alias("n_active"),
        F.sum(F.when(dated, F.col("dormant")).otherwise(0)).alias("n_dormant"),
    )


def conflicts(snaps: DataFrame) -> DataFrame:
    """(date, non-null user) pairs holding two or more rows, with the row
    count and the sorted distinct non-null states."""
    rows = snaps.where(F.col("user_id").isNotNull())
    per_pair = rows.groupBy("as_of", "user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("state")).alias("states")
    )
    return per_pair.where(F.col("n_rows") >= 2)


def validate(snaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshot rows into ``(clean, quarantine)``.

    Malformed rows (null user, state not exactly N, A or D) are quarantined
    with that reason. Among the rest exact repeats collapse, and a (date,
    user) pair still holding different states is quarantined whole as
    ``conflicting``. ``clean`` has one row per remaining pair.
    """
    reason = snapshot_malformed_reason()
    tagged = snaps.withColumn("reason", reason)
    malformed = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    per_pair = good.groupBy("as_of", "user_id").agg(
        F.min("state").alias("state"),
        F.count_distinct("state").alias("n_states"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    clean = per_pair.where(F.col("n_states") == 1).select("as_of", "user_id", "state")
    conflicting = good.join(
        per_pair.where(F.col("n_states") > 1).select("as_of", "user_id"), ["as_of", "user_id"], "left_semi"
    ).withColumn("reason", F.lit("conflicting"))
    return clean, malformed.unionByName(conflicting)


def state_history(raw_snaps: DataFrame) -> DataFrame:
    """Per user, the bag of its ``(as_of, state)`` rows ordered by date and
    then state (null first), repeats kept. Input dates stay as stored.

    Equal rows are counted before they meet in the user's list, and repeated
    there.
    """
    counted = raw_snaps.groupBy("user_id", "as_of", "state").agg(F.count(F.lit(1)).cast("int").alias("n"))
    entries = F.array_sort(F.collect_list(F.struct("as_of", "state", "n")))
    repeated = F.transform(entries, lambda e: F.array_repeat(F.struct(e["as_of"].alias("as_of"), e["state"].alias("state")), e["n"]))
    return counted.groupBy("user_id").agg(F.flatten(repeated).alias("history"))
