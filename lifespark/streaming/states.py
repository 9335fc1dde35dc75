"""Users' Active and Dormant states followed day by day in a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.functions.dates import midnight_utc, parse_yyyymmdd
from lifespark.operators.runs import window_counts
from lifespark.sinks.store import RunStore, new_attempt
from lifespark.streaming.common import batch_key, run_batches
from lifespark.streaming.jobs import close_time

SEEN_DAYS, FRONTIER, CHANGES, PUBLISHED = "seen_days", "frontier", "state_changes", "published_dates"
CHANGES_SCHEMA = "as_of date, user_id string, old_state string, new_state string"


def daily_changes(days: DataFrame, dates: list, window_days: int = 7, min_days: int = 3) -> DataFrame:
    """``(as_of, user_id, old_state, new_state)`` for users whose state on one of
    ``dates`` differs from the day before.

    ``days`` is the ``(user_id, day)`` of activity, repeats allowed. Each date's window is
    compared with that of the day before, so silence shows without any new row.
    """
    def state(n: str) -> F.Column:
        return F.when(F.col(n) >= int(min_days), "A").when(F.col(n) > 0, "D")

    counts = window_counts(days, window_days).where(F.col("as_of").isin(dates))
    changes = counts.select("as_of", "user_id", state("before").alias("old_state"), state("active_days").alias("new_state"))
    return changes.where(~F.col("old_state").eqNullSafe(F.col("new_state")))


def state_changes_stream(
    log: DataFrame, store: RunStore, window_days: int = 7, min_days: int = 3, lateness_days: int = 2, available_now: bool = True
):
    """Publish each date's state changes once no row can alter them any more.

    A row counts if it arrived before its day closed. A date is due when the
    day before it has closed, by the latest arrival so far. If files are read
    out of order and bring further rows on time, the dates whose windows hold them
    are published again.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        key, attempt = batch_key(batch_id), new_attempt()
        rows = batch.select(parse_yyyymmdd("dt").alias("day"), "user_id", "arrived")
        on_time = F.col("day").isNotNull() & F.col("user_id").isNotNull() & (F.col("arrived") < close_time("day", lateness_days))
        store.write(rows.where(on_time).select("user_id", "day").distinct(), SEEN_DAYS, key, attempt, partition_by=["day"])
        earlier = {k: c.attempt for k, c in store.commits().items() if k < key}
        previous = store.read(FRONTIER, [max(earlier)]).first()["frontier"] if earlier else None
        newest = rows.agg(F.max("arrived")).first()[0]
        frontier = max((t for t in (previous, newest) if t is not None), default=None)
        store.write(store.spark.createDataFrame([(frontier,)], "frontier timestamp"), FRONTIER, key, attempt)
        if frontier is not None:
            seen = store.rows(SEEN_DAYS, [*earlier.items(), (key, attempt)], "user_id string, day date")
            # A date is touched by activity up to window_days before it. One row per date, so the list is as short as a calendar.
            touched = seen.select("key", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", int(window_days)))).alias("date")).distinct()
            closes = midnight_utc(F.date_add("date", int(lateness_days)))
            due = F.col("key") == key
            if previous is not None:
                due = due | (closes > F.lit(previous))
            dates = sorted(r.date for r in touched.where(due & (closes <= F.lit(frontier))).select("date").distinct().collect())
            if dates:
                near = F.col("day").between(F.date_sub(F.lit(dates[0]), int(window_days)), F.lit(dates[-1]))
                days = seen.where(near).select("user_id", "day")
                store.write(daily_changes(days, dates, window_days, min_days), CHANGES, key, attempt)
                store.write(store.spark.createDataFrame([(d,) for d in dates], "as_of date"), PUBLISHED, key, attempt)
        store.commit(key, attempt)

    return run_batches(log, process, f"{store.root}/_checkpoint", available_now)


def published_changes(store: RunStore) -> DataFrame:
    """The latest published changes of every date."""
    latest = store.read(PUBLISHED, schema="as_of date").groupBy("as_of").agg(F.max("key").alias("key"))
    return store.read(CHANGES, schema=CHANGES_SCHEMA).join(latest, ["as_of", "key"], "left_semi").drop("key")
