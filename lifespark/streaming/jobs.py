"""The streaming jobs: feed ingestion, running event counts, daily active
users with a late-row side output, and snapshot transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.functions.dates import midnight_utc, parse_yyyymmdd
from lifespark.operators.transitions import transitions_by_date
from lifespark.sinks.store import RunStore, new_attempt
from lifespark.sources import feed
from lifespark.streaming.common import batch_key, run_batches

ACCEPTED, QUARANTINE = "activity", "quarantine"
UPDATES = "count_updates"
USER_DAYS, LATE, FRONTIER, CLOSED_DAYS = "user_days", "late_rows", "frontier", "closed_days"
USER_DAYS_SCHEMA = "user_id string, day date"
TRANSITIONS, LAST_SNAPSHOT = "transitions", "last_snapshot"


def ingest_feed_stream(lines: DataFrame, store: RunStore, available_now: bool = True):
    """Parse and validate feed lines as files arrive; each batch appends its
    accepted activity (partitioned by ``dt``) and its quarantined lines."""

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = feed.check_lines(batch)
        key, attempt = batch_key(batch_id), new_attempt()
        store.write(feed.accepted(checked), ACCEPTED, key, attempt, partition_by=["dt"])
        store.write(feed.quarantine(checked), QUARANTINE, key, attempt)
        store.commit(key, attempt)

    return run_batches(lines, process, f"{store.root}/_checkpoint", available_now)


def event_counts_stream(log: DataFrame, store: RunStore, available_now: bool = True):
    """Running rows-with-a-day per user. The aggregation's state lives in
    the checkpoint; each batch appends the users whose count changed."""
    counts = log.groupBy("user_id").agg(F.count("dt").alias("n_events"))

    def process(batch: DataFrame, batch_id: int) -> None:
        key, attempt = batch_key(batch_id), new_attempt()
        store.write(batch, UPDATES, key, attempt)
        store.commit(key, attempt)

    return run_batches(counts, process, f"{store.root}/_checkpoint", available_now, output_mode="update")


def current_counts(store: RunStore) -> DataFrame:
    """Latest count of every user from the update log."""
    updates = store.read(UPDATES)
    return updates.groupBy("user_id").agg(F.max_by("n_events", "key").alias("n_events"))


def close_time(day_col: str, lateness_days: int):
    """When a day closes: ``lateness_days + 1`` days after its start, UTC."""
    return midnight_utc(F.date_add(day_col, int(lateness_days) + 1))


def daily_users_stream(log: DataFrame, store: RunStore, lateness_days: int = 2, available_now: bool = True):
    """Split each batch into rows on time for their day's count and rows
    that arrived after the day closed, and publish days as they close.

    On-time rows are stored as distinct (day, user) pairs, partitioned by
    day; late rows go to the side output unchanged. The arrival frontier
    (latest arrival seen so far) is kept per batch. A day gets its
    distinct-user count when the frontier passes its closing time, and again
    when a file read out of order brings more rows that had arrived on time;
    only the days concerned are read. The frontier follows the rows with a
    valid day.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", parse_yyyymmdd("dt")).where(F.col("day").isNotNull())
        closes = close_time("day", lateness_days)
        on_time = F.col("arrived") < closes
        key, attempt = batch_key(batch_id), new_attempt()
        pairs = rows.where(on_time).select("day", "user_id").distinct()
        store.write(pairs, USER_DAYS, key, attempt, partition_by=["day"])
        late = rows.where(~on_time).select(F.col("day").alias("dt"), "user_id", "code", "device", "arrived")
        store.write(late, LATE, key, attempt)
        # A replayed batch may already have a commit; only earlier ones count.
        earlier = {k: c.attempt for k, c in store.commits().items() if k < key}
        # The frontier is cumulative, so the latest committed batch holds it.
        previous = store.read(FRONTIER, [max(earlier)]).first()["frontier"] if earlier else None
        seen = rows.agg(F.max("arrived")).first()[0]
        frontier = max((t for t in (previous, seen) if t is not None), default=None)
        store.write(store.spark.createDataFrame([(frontier,)], "frontier timestamp"), FRONTIER, key, attempt)
        if frontier is not None:
            pairs = store.rows(USER_DAYS, [*earlier.items(), (key, attempt)], USER_DAYS_SCHEMA)
            due = F.col("key") == key
            if previous is not None:
                due = due | (closes > F.lit(previous))
            # One row per day, so the list is as short as a calendar.
            days = [r.day for r in pairs.where(due & (closes <= F.lit(frontier))).select("day").distinct().collect()]
            counts = pairs.where(F.col("day").isin(days)).groupBy(F.col("day").alias("dt"))
            store.write(counts.agg(F.count_distinct("user_id").alias("n_users")), CLOSED_DAYS, key, attempt)
        store.commit(key, attempt)

    return run_batches(log, process, f"{store.root}/_checkpoint", available_now)


def daily_users(store: RunStore) -> DataFrame:
    """Distinct non-null users per day over all committed batches, closed or
    still open."""
    pairs = store.read(USER_DAYS, schema=USER_DAYS_SCHEMA)
    return pairs.groupBy(F.col("day").alias("dt")).agg(F.count_distinct("user_id").alias("n_users"))


def closed_days(store: RunStore) -> DataFrame:
    """Latest count of each day closed so far."""
    published = store.read(CLOSED_DAYS, schema="dt date, n_users long")
    return published.groupBy("dt").agg(F.max_by("n_users", "key").alias("n_users"))


def late_rows(store: RunStore) -> DataFrame:
    """The side output: every row that arrived after its day closed."""
    return store.read(LATE).drop("key")


def snapshot_transitions_stream(snaps: DataFrame, store: RunStore, available_now: bool = True):
    """Transition counts for each snapshot date as it arrives, against the
    previous date. The last date's snapshot is kept in the store between
    batches; dates arrive whole and in ascending order."""

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(parse_yyyymmdd("as_of").alias("as_of"), "user_id", "state")
        first_new, latest = rows.agg(F.min("as_of"), F.max("as_of")).first()
        if latest is None:
            return
        key, attempt = batch_key(batch_id), new_attempt()
        # A replayed batch may already have a commit of its own; the previous
        # snapshot is always that of an earlier batch.
        earlier = [k for k in store.commits() if k < key]
        both = rows
        if earlier:
            both = store.read(LAST_SNAPSHOT, [max(earlier)]).drop("key").unionByName(rows)
        store.write(transitions_by_date(both).where(F.col("as_of") >= F.lit(first_new)), TRANSITIONS, key, attempt)
        store.write(rows.where(F.col("as_of") == F.lit(latest)), LAST_SNAPSHOT, key, attempt)
        store.commit(key, attempt)

    return run_batches(snaps, process, f"{store.root}/_checkpoint", available_now)


def snapshot_transitions(store: RunStore) -> DataFrame:
    """All transition counts emitted so far."""
    return store.read(TRANSITIONS).drop("key")
