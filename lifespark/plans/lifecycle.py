"""The dated lifecycle run and its chained history.

One run on date ``as_of`` reads the play log and the registry left by the
previous run, and writes three tables under its date:

* ``snapshot``: ``(user_id, state, paired)``, the lifecycle label of every
  user seen in the window (``paired`` records whether a registry row was
  matched, which the registry update needs);
* ``registry``: ``(user_id, birthdate)`` after adding new users and filling
  missing birthdates with ``as_of``. Runs that carry on from each other add only
  what they change to one table (:mod:`lifespark.sinks.registry`);
* ``counts``: ``(state, n_users)``, users per state, none for an empty
  state.

The date counts as complete only after all three are written (see
:class:`lifespark.sinks.store.RunStore`). The history covers the scheduled
dates in order, each from the registry of the one before: it keeps the
dates already current, and computes every date from the first missing or
stale one onwards in one set-based pass.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifespark.functions.dates import as_date, format_yyyymmdd, midnight_utc, to_yyyymmdd
from lifespark.operators.activity import window_days_per_user
from lifespark.operators.lifecycle import (
    arrival_effect,
    label_users,
    late_window_rows,
    registry_copies,
    repeat_copies,
    state_counts,
    state_of,
    update_registry,
    with_birthdate,
)
from lifespark.operators.playtime import minutes_per_user
from lifespark.operators.runs import run_days, valid_days
from lifespark.operators.snapshots import latest_prior
from lifespark.operators.transitions import transition_counts
from lifespark.sinks.registry import RegistryTable, added_rows, first_rows
from lifespark.sinks.store import Commit, RunStore, new_attempt
from lifespark.sinks.text import export_text

SNAPSHOT, REGISTRY, COUNTS = "snapshot", "registry", "counts"
REGISTRY_TEXT, TRANSITIONS, TRANSITION_TEXT = "registry_text", "transitions", "transition_text"
ARRIVAL_EFFECT, MISSED_ROWS, PLAYTIME_SNAPSHOT = "arrival_effect", "missed_rows", "playtime_snapshot"
# A run over a quiet window may leave any of them without rows.
SCHEMAS = {
    SNAPSHOT: "user_id string, state string, paired boolean",
    REGISTRY: "user_id string, birthdate date",
    COUNTS: "state string, n_users long",
}


@dataclass(frozen=True)
class Run:
    """Parameters of one scheduled run."""

    as_of: _dt.date
    window_days: int = 7
    min_days: int = 3
    new_days: int = 5

    @property
    def key(self) -> str:
        return self.as_of.isoformat()


def calendar_runs(calendar: DataFrame) -> list[Run]:
    """The scheduled runs in date order. The calendar has one row per run,
    so it is read to the driver to drive the loop over dates."""
    rows = calendar.where(F.col("as_of").isNotNull()).orderBy("as_of").collect()
    return [Run(r["as_of"], int(r["window_days"]), int(r["min_days"]), int(r["new_days"])) for r in rows]


def window_activity_by_run(
    log: DataFrame, calendar: DataFrame, arrived_by_run: bool = False, runs: list[Run] | None = None
) -> DataFrame:
    """``(as_of, user_id, active_days)`` for every scheduled run at once.

    The distinct days of a user are brought together, fan out to the runs
    whose window holds them through a broadcast equi-join with the calendar's
    window days, and are counted where they are. With
    ``arrived_by_run`` a run only sees rows that arrived before its date at
    00:00 UTC: the earliest arrival of each (user, day) decides. Given the
    ``runs`` (the calendar as read), the log is first cut to the integer day
    range their windows span, which the Parquet scan applies to row groups.
    """
    if runs:
        lo = to_yyyymmdd(min(r.as_of - _dt.timedelta(days=r.window_days) for r in runs))
        hi = to_yyyymmdd(max(r.as_of for r in runs))
        log = log.where((F.col("dt") > lo) & (F.col("dt") < hi))
    days = valid_days(log, "arrived")
    per_day = days.groupBy("user_id", "day").agg(F.min("arrived").alias("first_arrived")).repartition("user_id")
    windows = run_days(calendar).select("day", "as_of")
    fanned = per_day.join(windows, "day")
    if arrived_by_run:
        fanned = fanned.where(F.col("first_arrived") < midnight_utc("as_of"))
    return fanned.groupBy("as_of", "user_id").agg(F.count(F.lit(1)).alias("active_days"))


def write_run(
    store: RunStore, window_users: DataFrame, registry: DataFrame, run: Run, attempt: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Label ``run`` and write its snapshot, registry and counts as one
    attempt; returns the three as stored. They stay invisible to readers
    until the attempt is committed.

    ``window_users`` is ``(user_id, active_days)`` for the run's window and
    ``registry`` is ``(user_id, birthdate DATE)``. The snapshot is written
    first and read back, so the registry and the counts are computed from
    the stored snapshot without repeating the window aggregation.
    """

    def stored(df: DataFrame, table: str) -> DataFrame:
        return store.spark.read.parquet(store.write(df, table, run.key, attempt))

    snap = stored(label_users(window_users, registry, run.as_of, run.min_days, run.new_days), SNAPSHOT)
    updated = stored(update_registry(registry, snap, run.as_of), REGISTRY)
    return snap, updated, stored(state_counts(snap), COUNTS)


def write_registry_text(store: RunStore, registry: DataFrame, run: Run, attempt: str) -> DataFrame:
    """Write the registry as ``user,yyyymmdd`` lines within the attempt;
    returns the lines."""
    text = registry.select("user_id", format_yyyymmdd("birthdate").alias("birthdate"))
    return export_text(text, store.path(REGISTRY_TEXT, run.key, attempt), ",")


def lifecycle_run(
    store: RunStore, log: DataFrame, registry: DataFrame, run: Run, based_on: str | None = None
) -> Commit:
    """One dated run straight from the play log."""
    users = window_days_per_user(log, run.as_of, run.window_days)
    attempt = new_attempt()
    write_run(store, users, registry, run, attempt)
    return store.commit(run.key, attempt, based_on)


def registry_text_run(store: RunStore, log: DataFrame, registry: DataFrame, run: Run) -> DataFrame:
    """One dated run that also leaves its registry as text; returns the
    lines. The text becomes current with the run, so a run that fails leaves
    the text of the run before it current (``store.current_path``)."""
    users = window_days_per_user(log, run.as_of, run.window_days)
    attempt = new_attempt()
    _, updated, _ = write_run(store, users, registry, run, attempt)
    lines = write_registry_text(store, updated, run, attempt)
    store.commit(run.key, attempt)
    return lines


def dated_run(store: RunStore, log: DataFrame, registry: DataFrame, snapshots: DataFrame, run: Run) -> Commit:
    """One date end to end: snapshot, registry (also as text), state counts,
    and transition counts since the previous snapshot (also as text).

    The previous snapshot is the latest one dated before the run, among
    the store's own runs and the archived ``(as_of, user_id, state)`` rows of
    ``snapshots``; where both hold a date, the store's counts. The registry is
    that of the store's latest earlier run, or ``registry`` when it has none.
    The run adds what it changes to the store's registry table. All outputs
    become current together. Running an earlier date again puts later ones out of
    date; they stay so until they run again.
    """
    attempt = new_attempt()
    earlier = [c for c in store.chain() if c.key < run.key]
    last = earlier[-1] if earlier else None
    table = RegistryTable(store)
    if last is None:
        table.append(first_rows(registry, run.as_of), attempt)
        start = table.written(attempt).where("valid_from IS NULL")
    else:
        start = table.as_of(last.key, earlier)
        own = store.rows(SNAPSHOT, [(last.key, last.attempt)], SCHEMAS[SNAPSHOT])
        own = own.select(F.to_date("key").alias("as_of"), "user_id", "state")
        snapshots = snapshots.where(F.col("as_of") > F.lit(as_date(last.key))).unionByName(own)
    previous = latest_prior(snapshots, run.as_of)
    users = window_days_per_user(log, run.as_of, run.window_days)
    labelled = label_users(users, start, run.as_of, run.min_days, run.new_days)
    snap = store.spark.read.parquet(store.write(labelled, SNAPSHOT, run.key, attempt))
    store.write(state_counts(snap), COUNTS, run.key, attempt)
    table.append(added_rows(snap.withColumn("as_of", F.lit(run.as_of))), attempt)
    updated = table.as_of(run.key, [*earlier, Commit(run.key, attempt, None, 0)])
    write_registry_text(store, repeat_copies(updated), run, attempt)
    moves = transition_counts(previous.select("user_id", "state"), snap.select("user_id", "state"))
    stored = store.spark.read.parquet(store.write(moves, TRANSITIONS, run.key, attempt))
    export_text(stored, store.path(TRANSITION_TEXT, run.key, attempt), "\\t", ["n_users", "transition"])
    return store.commit(run.key, attempt, last.attempt if last else None)


def run_with_arrivals(store: RunStore, log: DataFrame, registry: DataFrame, run: Run) -> Commit:
    """The run as it would have gone on its date, from the rows that had
    arrived by then, beside what the complete log gives.

    Writes the timely run's snapshot, registry and counts, the comparison of
    both runs (see :func:`~lifespark.operators.lifecycle.arrival_effect`) and
    the log rows that came too late.
    """
    attempt = new_attempt()
    effect = arrival_effect(log, registry, run.as_of, run.window_days, run.min_days, run.new_days)
    rows = store.spark.read.parquet(store.write(effect, ARRIVAL_EFFECT, run.key, attempt))
    snap = rows.where(F.col("state").isNotNull()).select("user_id", "state", "paired")
    store.write(snap, SNAPSHOT, run.key, attempt)
    store.write(update_registry(registry, snap, run.as_of), REGISTRY, run.key, attempt)
    store.write(state_counts(snap), COUNTS, run.key, attempt)
    store.write(late_window_rows(log, run.as_of, run.window_days), MISSED_ROWS, run.key, attempt)
    return store.commit(run.key, attempt)


def run_by_playtime(store: RunStore, sessions: DataFrame, registry: DataFrame, run: Run, min_minutes: int) -> Commit:
    """Label users by time played and write the snapshot under its date."""
    users = minutes_per_user(sessions, run.as_of, run.window_days, min_minutes)
    rows = with_birthdate(users, registry, run.as_of, run.new_days)
    attempt = new_attempt()
    snap = rows.select("user_id", state_of(run.min_days).alias("state"), "active_days", "minutes")
    store.write(snap, PLAYTIME_SNAPSHOT, run.key, attempt)
    return store.commit(run.key, attempt)


def label_batch(activity: DataFrame, registry: DataFrame, runs: list[Run]) -> DataFrame:
    """Snapshot rows ``(as_of, user_id, state, paired)`` of several
    consecutive runs at once, starting from ``registry``.

    Between runs the registry changes in two ways only: the first run fills
    every missing birthdate with its own date, and each run adds the users
    it labels new without a registry row (first-seen users, and the null
    user) dated that run. So the registry a run sees is the starting
    registry (filled after the first run) plus every user first seen by an
    earlier run. Both kinds of rows are joined to all runs' window activity
    in one equi-join on ``user_id``; a first-seen user's row only counts for
    runs after the one that found it. Identical registry rows cross the join
    once with their count and are repeated after it.
    """
    spark = activity.sparkSession
    first = runs[0].as_of
    params = spark.createDataFrame(
        [(r.as_of, r.min_days, r.new_days) for r in runs], "as_of date, min_days int, new_days int"
    )
    window = activity.join(params, "as_of")
    rows = registry_copies(registry).withColumn("stored", F.lit(True))
    if len(runs) > 1:
        # Users first seen by one run are registered for the later ones; a
        # single run has no later run, so it skips this registry-wide step.
        known = registry.where(F.col("user_id").isNotNull()).select("user_id").distinct()
        found = (
            window.where(F.col("user_id").isNotNull())
            .join(known, "user_id", "left_anti")
            .groupBy("user_id")
            .agg(F.min("as_of").alias("birthdate"))
            .select("user_id", "birthdate", F.lit(1).cast("long").alias("copies"), F.lit(False).alias("stored"))
        )
        rows = rows.unionByName(found)
    rows = rows.select(F.col("user_id").alias("_reg_user"), "birthdate", "copies", "stored")
    matches = (F.col("user_id") == F.col("_reg_user")) & (F.col("stored") | (F.col("as_of") > F.col("birthdate")))
    joined = repeat_copies(window.join(rows, matches, "left"))
    birth = F.when(
        F.col("stored") & (F.col("as_of") > F.lit(first)), F.coalesce("birthdate", F.lit(first))
    ).otherwise(F.col("birthdate"))
    new = birth.isNull() | (F.datediff("as_of", birth) < F.col("new_days"))
    state = F.when(new, "N").when(F.col("active_days") >= F.col("min_days"), "A").otherwise("D")
    return joined.select("as_of", "user_id", state.alias("state"), F.col("stored").isNotNull().alias("paired"))


def run_batch(
    store: RunStore, activity: DataFrame, registry: DataFrame, runs: list[Run], earlier: list[Commit]
) -> list[Commit]:
    """Run consecutive dates in one pass and commit each of them.

    Snapshots and counts of all ``runs`` are each written in one job,
    partitioned by date, and the registry table gets what the runs change; the
    dates are committed together once everything is written. Each date's attempt
    id ends with the date, so that a date computed from another than its
    predecessor is never current.

    ``registry`` is where the first of all runs starts from; without it the runs
    carry on from the ``earlier`` ones.
    """
    attempt = new_attempt()
    table = RegistryTable(store)
    if earlier:
        start = table.as_of(earlier[-1].key, earlier)
    else:
        table.append(first_rows(registry, runs[0].as_of), attempt)
        start = table.written(attempt).where("valid_from IS NULL")

    def write(df: DataFrame, table: str) -> DataFrame:
        # Rebalancing on the date spreads the dates over all tasks and gives
        # each date right-sized files, whatever the input's partitioning.
        tagged = df.withColumn("key", F.col("as_of").cast("string")).drop("as_of").hint("rebalance", "key")
        tagged.withColumn("attempt", F.concat(F.lit(f"{attempt}-"), "key")).write.mode("append").partitionBy("key", "attempt").parquet(
            f"{store.root}/{table}"
        )
        back = store.rows(table, [(r.key, f"{attempt}-{r.key}") for r in runs], SCHEMAS[table])
        return back.withColumn("as_of", F.to_date("key")).drop("key")

    snap = write(label_batch(activity, start, runs), SNAPSHOT)
    write(snap.groupBy("as_of", "state").agg(F.count("user_id").alias("n_users")), COUNTS)
    table.append(added_rows(snap), attempt)
    records = []
    previous = earlier[-1].attempt if earlier else None
    for r in runs:
        records.append((r.key, f"{attempt}-{r.key}", previous))
        previous = records[-1][1]
    return store.commit_many(records)


def run_history(
    spark: SparkSession,
    log: DataFrame,
    registry: DataFrame,
    calendar: DataFrame,
    store: RunStore,
    rerun_from=None,
    arrived_by_run: bool = False,
) -> list[Commit]:
    """Run every scheduled date in order, carrying the registry.

    A date is current when its latest commit was computed from the current
    outputs of the date before (or from the starting registry, for the
    first date). Dates from the first one that is not current onwards run
    again, in one pass; passing ``rerun_from`` forces that date and all
    later ones to run again. Registry rows are matched against distinct new
    users, so repeated keys keep their multiplicity instead of compounding
    from run to run. Returns the current commit of every date.
    """
    runs = calendar_runs(calendar)
    commits = store.commits()
    forced = as_date(rerun_from) if rerun_from is not None else None
    done: list[Commit] = []
    previous: str | None = None
    for run in runs:
        existing = commits.get(run.key)
        if existing is None or existing.based_on != previous or (forced is not None and run.as_of >= forced):
            break
        done.append(existing)
        previous = existing.attempt
    pending = runs[len(done):]
    if pending:
        activity = _materialise_activity(store, log, calendar, arrived_by_run, pending)
        done.extend(run_batch(store, activity, registry.select("user_id", "birthdate"), pending, list(done)))
    return done


def registry_as_of(store: RunStore, date) -> DataFrame:
    """``(user_id, birthdate)`` after the run on ``date``, repeated rows included."""
    return repeat_copies(RegistryTable(store).as_of(date))


def registry_history(store: RunStore) -> DataFrame:
    """``(user_id, birthdate, valid_from, valid_to)``: every registry row with the runs
    that wrote and replaced it. Those with ``valid_from`` null or at most a run's date,
    and ``valid_to`` null or above it, are the registry after that run."""
    return repeat_copies(RegistryTable(store).history())


def _materialise_activity(
    store: RunStore, log: DataFrame, calendar: DataFrame, arrived_by_run: bool, runs: list[Run]
) -> DataFrame:
    """Write the per-run window activity once, partitioned by run date, so
    the chain's plans stay short and each run reads only its partition."""
    target = f"{store.root}/window_activity/attempt={new_attempt()}"
    keys = [r.as_of for r in runs]
    activity = window_activity_by_run(log, calendar, arrived_by_run, runs).where(F.col("as_of").isin(keys))
    activity.hint("rebalance", "as_of").write.partitionBy("as_of").parquet(target)
    return store.spark.read.schema(activity.schema).parquet(target)
