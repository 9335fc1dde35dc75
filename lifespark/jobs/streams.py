"""Streaming jobs run over a table until all its files are processed.

Each job starts its streaming query with an ``availableNow`` trigger, waits
for it to finish and returns the result table the stream maintains. Run
again on the same store, a job resumes from its checkpoint and processes
only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from lifespark.jobs.activity import EVENT_COUNTS_SQL
from lifespark.jobs.feed import INGEST_ACTIVITY_FEED_SQL
from lifespark.jobs.params import DT
from lifespark.jobs.snapshots import TRANSITION_MATRIX_ALL_RUNS_SQL
from lifespark.plans.ingest import FEED_ACTIVITY
from lifespark.session import work_path
from lifespark.sinks.store import RunStore
from lifespark.sources import tables as tb
from lifespark.streaming import jobs as sj
from lifespark.streaming.common import stream_table

# Days a play day stays open for late rows in the streaming daily count.
ALLOWED_LATENESS_DAYS = 2


def _store(spark: SparkSession, name: str) -> RunStore:
    return RunStore(spark, work_path(spark, name))


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines ingested as a stream; returns the accepted activity."""
    store = _store(spark, "stream_ingest_feed")
    lines = stream_table(spark, tb.table_path(data_dir, tb.FEED_LINES))
    sj.ingest_feed_stream(lines, store).awaitTermination()
    return store.read(sj.ACCEPTED, schema=FEED_ACTIVITY).select("dt", "user_id", "code", "feed_file", "line_no")


# The streamed results end equal to their batch counterparts.
STREAM_INGEST_FEED_SQL = INGEST_ACTIVITY_FEED_SQL
STREAM_EVENT_COUNTS_SQL = EVENT_COUNTS_SQL
STREAM_SNAPSHOT_TRANSITIONS_SQL = TRANSITION_MATRIX_ALL_RUNS_SQL

# DuckDB: a row is on time when it arrived before its day + 3 days, 00:00 UTC.
_ON_TIME = "epoch_us(arrived) < epoch_us(CAST(d + 3 AS TIMESTAMP))"
STREAM_DAILY_ACTIVE_USERS_SQL = (
    f"SELECT d AS dt, count(DISTINCT user_id) AS n_users FROM (SELECT {DT} AS d, user_id, arrived FROM play_log) "
    f"WHERE d IS NOT NULL AND {_ON_TIME} GROUP BY d"
)
STREAM_LATE_ROWS_SQL = (
    f"SELECT d AS dt, user_id, code, device, arrived FROM (SELECT {DT} AS d, * FROM play_log) "
    f"WHERE d IS NOT NULL AND NOT ({_ON_TIME})"
)


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user row counts maintained over the streamed log."""
    store = _store(spark, "stream_event_counts")
    log = stream_table(spark, tb.table_path(data_dir, tb.PLAY_LOG))
    sj.event_counts_stream(log, store).awaitTermination()
    return sj.current_counts(store)


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct users of the streamed log, each day closed two days
    after it ends."""
    store = _store(spark, "stream_daily_active_users")
    log = stream_table(spark, tb.table_path(data_dir, tb.PLAY_LOG))
    sj.daily_users_stream(log, store, ALLOWED_LATENESS_DAYS).awaitTermination()
    return sj.daily_users(store)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that reached the streamed log after their day closed."""
    store = _store(spark, "stream_late_rows")
    log = stream_table(spark, tb.table_path(data_dir, tb.PLAY_LOG))
    sj.daily_users_stream(log, store, ALLOWED_LATENESS_DAYS).awaitTermination()
    return sj.late_rows(store)


def stream_snapshot_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition counts emitted as each archived snapshot date arrives."""
    store = _store(spark, "stream_snapshot_transitions")
    snaps = stream_table(spark, tb.table_path(data_dir, tb.STATE_SNAPSHOTS))
    sj.snapshot_transitions_stream(snaps, store).awaitTermination()
    return sj.snapshot_transitions(store)
