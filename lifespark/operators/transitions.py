"""Differences between two state snapshots.

Old and new rows are matched on exact ``user_id`` (null ids never match),
full outer: every matching pair, unmatched old row and unmatched new row is
a candidate. A candidate is kept when its old state is null (no old row or
a null state) or when both states are present and differ. Users who left
with a known state are therefore not reported. The transition label is the
old state, or ``-`` when it is null, followed by the new state; it is null
when the new state is null.

Many snapshot dates are handled at once by keying every row with the pair
of consecutive dates it belongs to, so one join compares all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def kept() -> F.Column:
    """Keep rule: no old state, or two different known states."""
    return F.col("old_state").isNull() | (
        F.col("new_state").isNotNull() & (F.col("old_state") != F.col("new_state"))
    )


def label() -> F.Column:
    """Transition label: old state or ``-``, then the new state."""
    return F.concat(F.coalesce(F.col("old_state"), F.lit("-")), F.col("new_state"))


def _match(old: DataFrame, new: DataFrame, keys: list[str], extra: bool = False) -> DataFrame:
    """Full outer match on ``keys`` plus ``user_id``, keeping null user ids
    out of the join: they can never match, and leaving them out keeps a
    common null key from landing in one task."""
    o_extra = ["_n_old"] if extra else []
    n_extra = ["_n_new"] if extra else []
    o = old.select(
        *[F.col(k).alias(f"_old_{k}") for k in keys],
        F.col("user_id").alias("old_user"),
        F.col("state").alias("old_state"),
        *o_extra,
    )
    n = new.select(*keys, F.col("user_id").alias("new_user"), F.col("state").alias("new_state"), *n_extra)
    cond = [F.col(f"_old_{k}") == F.col(k) for k in keys] + [F.col("old_user") == F.col("new_user")]
    both = o.where(F.col("old_user").isNotNull()).join(n.where(F.col("new_user").isNotNull()), cond, "full")
    cols = ["old_user", "old_state", "new_user", "new_state", *o_extra, *n_extra]
    matched = both.select(*[F.coalesce(F.col(f"_old_{k}"), F.col(k)).alias(k) for k in keys], *cols)
    none = F.lit(None).cast("string")
    no_count = [F.lit(None).cast("long").alias(c) for c in n_extra]
    null_old = o.where(F.col("old_user").isNull()).select(
        *[F.col(f"_old_{k}").alias(k) for k in keys], "old_user", "old_state",
        none.alias("new_user"), none.alias("new_state"), *o_extra, *no_count,
    )
    null_new = n.where(F.col("new_user").isNull()).select(
        *keys, none.alias("old_user"), none.alias("old_state"), "new_user", "new_state",
        *[F.lit(None).cast("long").alias(c) for c in o_extra], *n_extra,
    )
    return matched.unionByName(null_old).unionByName(null_new)


def candidates(old: DataFrame, new: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Kept candidates ``(old_user, old_state, new_user, new_state)`` of the
    full outer match of two ``(user_id, state)`` snapshots."""
    return _match(old, new, keys or []).where(kept())


def state_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Users who arrived or changed state: ``(user_id, old_state,
    new_state, transition)``, one row per kept candidate."""
    rows = candidates(old, new)
    return rows.select(
        F.coalesce("new_user", "old_user").alias("user_id"), "old_state", "new_state", label().alias("transition")
    )


def _weighted(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Kept candidates as ``(*keys, old_state, new_state, weight)``.

    Each side is first reduced to one row per (keys, user, state) with its
    row count, and a matched pair stands for ``old count * new count``
    candidates. A user holding a huge number of rows therefore crosses the
    join as a handful of rows, and the counts equal those of the row-level
    match.
    """
    def reduce(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "user_id", "state").agg(F.count(F.lit(1)).alias("n"))

    o, n = reduce(old), reduce(new)
    pairs = _match(o.withColumnRenamed("n", "_n_old"), n.withColumnRenamed("n", "_n_new"), keys, extra=True)
    weight = F.coalesce(F.col("_n_old"), F.lit(1)) * F.coalesce(F.col("_n_new"), F.lit(1))
    return pairs.where(kept()).select(*keys, "old_state", "new_state", weight.alias("weight"))


def _count_labels(rows: DataFrame, keys: list[str]) -> DataFrame:
    labelled = rows.select(*keys, label().alias("transition"), "weight")
    counted = F.when(F.col("transition").isNotNull(), F.col("weight")).otherwise(F.lit(0))
    return labelled.groupBy(*keys, "transition").agg(F.sum(counted).cast("bigint").alias("n_users"))


def transition_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Kept candidates per label, count first: ``(n_users, transition)``.
    The null label counts nothing, so it shows 0."""
    return _count_labels(_weighted(old, new, []), []).select("n_users", "transition")


def console_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Kept candidates printed as ``(old user,old state,new user,new
    state)`` with missing values as nothing."""
    rows = candidates(old, new)
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("old_user", "old_state", "new_user", "new_state")]
    return rows.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("line"))


def consecutive_pairs(snaps: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """``(prev_as_of, as_of)`` for every pair of consecutive dates: those of
    ``dates`` (a column ``as_of``) when given, else those present in the
    snapshots.

    Only the distinct dates are ordered, one row per date, so the unpartitioned
    window sees a table the size of the calendar, not of the snapshots.
    """
    dates = (dates if dates is not None else snaps).select("as_of").distinct()
    order = Window.orderBy("as_of")
    return dates.select(F.lag("as_of").over(order).alias("prev_as_of"), "as_of").where(
        F.col("prev_as_of").isNotNull()
    )


def transitions_by_date(snaps: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Transition counts between every pair of consecutive dates of a
    ``(as_of, user_id, state)`` table: ``(as_of, transition, n_users)``.

    Each snapshot row is used twice, as the new side of its own date and as
    the old side of the next date, and all pairs are compared in one join
    keyed by the later date, after reducing each side to counts per (date,
    user, state). ``dates`` fixes the sequence of dates (a run calendar,
    where a run may leave an empty snapshot); by default it is the dates
    present in the snapshots.
    """
    pairs = consecutive_pairs(snaps, dates)
    new = snaps.join(pairs.select("as_of"), "as_of")
    old = snaps.withColumnRenamed("as_of", "prev_as_of").join(pairs, "prev_as_of").drop("prev_as_of")
    return _count_labels(_weighted(old, new, ["as_of"]), ["as_of"])


def state_flows(snaps: DataFrame) -> DataFrame:
    """Where each state's users went between consecutive snapshot dates:
    ``(as_of, old_state, new_state, n_users, share)``.

    Every user with a row at the earlier date counts once per matched row
    pair (weights as in the transition counts); ``new_state`` is null for
    users absent at the later date. ``share`` is ``n_users`` over all
    candidates leaving the same old state at that date. Users new at the
    later date have no old state and are left out.
    """
    pairs = consecutive_pairs(snaps)
    new = snaps.join(pairs.select("as_of"), "as_of")
    old = snaps.withColumnRenamed("as_of", "prev_as_of").join(pairs, "prev_as_of").drop("prev_as_of")

    def reduce(df: DataFrame) -> DataFrame:
        return df.where(F.col("user_id").isNotNull()).groupBy("as_of", "user_id", "state").agg(
            F.count(F.lit(1)).alias("n")
        )

    o, n = reduce(old), reduce(new)
    o = o.select("as_of", "user_id", F.col("state").alias("old_state"), F.col("n").alias("n_old"))
    n = n.select("as_of", "user_id", F.col("state").alias("new_state"), F.col("n").alias("n_new"))
    flows = o.join(n, ["as_of", "user_id"], "left").select(
        "as_of", "old_state", "new_state", (F.col("n_old") * F.coalesce("n_new", F.lit(1))).alias("w")
    )
    counts = flows.groupBy("as_of", "old_state", "new_state").agg(F.sum("w").cast("bigint").alias("n_users"))
    per_old = Window.partitionBy("as_of", "old_state")
    return counts.withColumn("share", F.col("n_users") / F.sum("n_users").over(per_old))
