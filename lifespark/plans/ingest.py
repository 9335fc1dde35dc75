"""Feed ingestion and log cleaning: validated tables plus quarantines.

Both jobs write their accepted rows partitioned by day and their rejects
with a reason into one attempt of a :class:`~lifespark.sinks.store.RunStore`.
Nothing is deleted or loaded twice: a cleaned log replaces the batch of the
same name, and a feed file replaces what an earlier load held of that file,
whatever other files were loaded with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.functions.dates import format_yyyymmdd, midnight_utc, parse_yyyymmdd
from lifespark.functions.validation import activity_reject_reason
from lifespark.operators.activity import gathered
from lifespark.operators.marks import combined, month_marks
from lifespark.operators.transitions import transitions_by_date
from lifespark.plans.lifecycle import SCHEMAS, SNAPSHOT, TRANSITIONS, run_history
from lifespark.sinks.store import Commit, RunStore, new_attempt
from lifespark.sources import feed

ACTIVITY, QUARANTINE, FILES = "activity", "quarantine", "files"
# Accepted rows of a feed and of a log; a load may reject every row.
FEED_ACTIVITY = "feed_file string, line_no long, user_id string, code string, dt date"
FEED_QUARANTINE = "feed_file string, line_no long, line string, reason string"
LOG_ACTIVITY = "user_id string, code string, device string, arrived timestamp, dt date"


def ingest_feed(store: RunStore, lines: DataFrame) -> Commit:
    """Parse and validate ``(feed_file, line_no, line)`` rows of whole files
    and commit them as one load: accepted activity partitioned by ``dt``,
    quarantine, and the names of the files loaded."""
    load = new_attempt()
    checked = feed.check_lines(lines)
    store.write(feed.accepted(checked), ACTIVITY, load, load, partition_by=["dt"])
    store.write(feed.quarantine(checked), QUARANTINE, load, load)
    store.write(lines.select("feed_file").distinct(), FILES, load, load)
    return store.commit(load, load)


def feed_rows(store: RunStore, table: str = ACTIVITY) -> DataFrame:
    """Current accepted (or, with ``QUARANTINE``, rejected) lines of all loads:
    those that the latest load of each file gave."""
    latest = store.read(FILES, schema="feed_file string").groupBy("feed_file").agg(F.max("key").alias("key"))
    rows = store.read(table, schema=FEED_ACTIVITY if table == ACTIVITY else FEED_QUARANTINE)
    return rows.join(latest, ["feed_file", "key"], "left_semi").drop("key")


def clean_log(store: RunStore, log: DataFrame, batch: str = "all") -> Commit:
    """Validate play-log rows; write the distinct accepted rows (day as a
    date) partitioned by ``dt`` and the rejected rows with their reason.

    Rows are de-duplicated on all columns, device and arrival included, so
    only exact repeats collapse; user ids are never trimmed or case-folded.
    """
    attempt = new_attempt()
    tagged = log.withColumn("reason", activity_reject_reason())
    good = tagged.where(F.col("reason").isNull()).select(
        parse_yyyymmdd("dt").alias("dt"), "user_id", "code", "device", "arrived"
    )
    store.write(gathered(good, *good.columns).distinct(), ACTIVITY, batch, attempt, partition_by=["dt"])
    store.write(tagged.where(F.col("reason").isNotNull()), QUARANTINE, batch, attempt)
    return store.commit(batch, attempt)


MARKS = "marks"


def mark_days(store: RunStore, log: DataFrame, load: str) -> Commit:
    """Add the active days of newly arrived log rows to the store's calendar.
    Earlier rows aren't read again; a load of the same name replaces itself."""
    attempt = new_attempt()
    store.write(month_marks(log), MARKS, load, attempt)
    return store.commit(load, attempt)


def marked_days(store: RunStore) -> DataFrame:
    """The calendar of all loads: ``(user_id, month, days)``."""
    return combined(store.read(MARKS, schema="user_id string, month date, days int"))


def scheduled_files(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """``lines`` with ``run``, the first run date after the day in the file's path.
    Files without a valid day or a later run are left out."""
    dates = calendar.where(F.col("as_of").isNotNull()).agg(F.array_sort(F.collect_set("as_of"))).scalar()
    day = F.try_to_date(F.regexp_extract("feed_file", r"^incoming/([1-9][0-9]{7})/", 1), "yyyyMMdd")
    # As the variable of a lambda the day is parsed once per row, not once per run date.
    first = F.transform(F.array(day), lambda known: F.get(F.filter("_dates", lambda d: d > known), F.lit(0)))
    dated = lines.withColumn("_dates", dates).withColumn("run", F.get(first, F.lit(0)))
    return dated.where(F.col("run").isNotNull()).drop("_dates")


def feed_history(feeds: RunStore, runs: RunStore, lines: DataFrame, registry: DataFrame, calendar: DataFrame) -> DataFrame:
    """Load the feed files of every scheduled run, then run it on the lines so far.

    Files in ``feeds`` already aren't loaded again, and dates done in ``runs`` stay unless
    an earlier one runs again, so after a stop the same call goes on. A line reaches the runs
    from its file's date on. Moves since the previous run are stored with the runs.
    Returns ``(as_of, n_files, n_accepted, n_rejected, n_new, n_active, n_dormant)``.
    """
    spark = lines.sparkSession
    due = scheduled_files(lines, calendar)
    if feeds.commits():
        due = due.join(feeds.read(FILES, schema="feed_file string").select("feed_file").distinct(), "feed_file", "left_anti")
    if not due.isEmpty():
        ingest_feed(feeds, due)
    accepted = scheduled_files(feed_rows(feeds), calendar)
    arrived = midnight_utc("run") - F.expr("INTERVAL 1 SECOND")
    log = accepted.select(format_yyyymmdd("dt").cast("int").alias("dt"), "user_id", "code", F.lit(None).cast("string").alias("device"), arrived.alias("arrived"))
    done = run_history(spark, log, registry, calendar, runs, arrived_by_run=True)
    snaps = runs.rows(SNAPSHOT, [(c.key, c.attempt) for c in done], SCHEMAS[SNAPSHOT]).select(F.to_date("key").alias("as_of"), "user_id", "state")
    transitions_by_date(snaps, calendar).write.parquet(f"{runs.root}/{TRANSITIONS}/attempt={new_attempt()}")

    def counted(rows: DataFrame, date: str, **sums: F.Column) -> DataFrame:
        names = ("n_files", "n_accepted", "n_rejected", "n_new", "n_active", "n_dormant")
        return rows.groupBy(F.col(date).alias("as_of")).agg(*[sums.get(n, F.lit(0)).cast("long").alias(n) for n in names])

    files = scheduled_files(feeds.read(FILES, schema="feed_file string").select("feed_file").distinct(), calendar)
    parts = [
        counted(calendar, "as_of"),
        counted(files, "run", n_files=F.count(F.lit(1))),
        counted(accepted, "run", n_accepted=F.count(F.lit(1))),
        counted(scheduled_files(feed_rows(feeds, QUARANTINE), calendar), "run", n_rejected=F.count(F.lit(1))),
        counted(snaps, "as_of", **{n: F.count_if(F.col("state") == s) for n, s in (("n_new", "N"), ("n_active", "A"), ("n_dormant", "D"))}),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("as_of").agg(*[F.sum(c).alias(c) for c in rows.columns[1:]])
