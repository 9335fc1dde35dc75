"""Streaming jobs: results equal their batch counterparts, also across a
stop, new files and a replayed batch."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lifespark.functions.dates import parse_yyyymmdd
from lifespark.operators import activity as act
from lifespark.operators import transitions as tr
from lifespark.sinks.store import RunStore
from lifespark.sources import feed
from lifespark.sources import tables as tb
from lifespark.streaming import jobs as sj
from lifespark.streaming.common import stream_table
from tests.builders import log_df
from tests.rows import spark_rows


def _split(df, column, folder, cuts):
    """Write ``df`` as one Parquet folder per range of ``column``."""
    bounds = [None, *cuts, None]
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = df
        if lo is not None:
            part = part.where(F.col(column) >= lo)
        if hi is not None:
            part = part.where(F.col(column) < hi)
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed_files(incoming, paths):
    """Move prepared single-file folders into the watched folder."""
    for p in paths:
        name = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        os.link(os.path.join(p, name), os.path.join(incoming, os.path.basename(p) + ".parquet"))


@pytest.fixture()
def log(spark, data_root):
    return tb.play_log(spark, os.path.join(data_root, "sf0.001"))


def test_event_counts_survive_restart_and_replay(spark, scratch, log):
    parts = _split(log.where(F.col("dt").isNotNull()).unionByName(log.where(F.col("dt").isNull())),
                   "arrived", os.path.join(scratch, "prep"), ["2015-01-20", "2015-02-10", "2015-03-01"])
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    store = RunStore(spark, os.path.join(scratch, "store"))
    _feed_files(incoming, parts[:2])
    sj.event_counts_stream(stream_table(spark, incoming, max_files_per_trigger=1), store).awaitTermination()
    # Forget the last finished batch, as if the query stopped before
    # recording it: the restart replays it.
    commits = os.path.join(store.root, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    _feed_files(incoming, parts[2:])
    sj.event_counts_stream(stream_table(spark, incoming, max_files_per_trigger=1), store).awaitTermination()
    assert len(store.commits()) >= 4
    assert spark_rows(sj.current_counts(store)) == spark_rows(act.event_counts(log))


def test_daily_users_and_late_rows(spark, scratch, log):
    store = RunStore(spark, os.path.join(scratch, "store"))
    incoming = os.path.join(scratch, "incoming")
    parts = _split(log, "arrived", os.path.join(scratch, "prep"), ["2015-02-01"])
    os.makedirs(incoming)
    _feed_files(incoming, parts)
    sj.daily_users_stream(stream_table(spark, incoming, max_files_per_trigger=1), store).awaitTermination()
    rows = log.select(parse_yyyymmdd("dt").alias("day"), "user_id", "arrived")
    rows = rows.where(F.col("day").isNotNull())
    on_time = F.col("arrived") < F.to_timestamp(F.date_add("day", 3))
    want = rows.where(on_time).groupBy(F.col("day").alias("dt")).agg(F.count_distinct("user_id").alias("n_users"))
    assert spark_rows(sj.daily_users(store)) == spark_rows(want)
    assert sj.late_rows(store).count() == rows.where(~on_time).count()
    # Days closed by the arrival frontier show their final counts.
    closed = sj.closed_days(store).collect()
    final = {r.dt: r.n_users for r in want.collect()}
    assert closed and len({r.dt for r in closed}) == len(closed)
    assert all(final[r.dt] == r.n_users for r in closed)


def test_closed_day_counts_rows_of_files_read_out_of_order(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    store = RunStore(spark, os.path.join(scratch, "store"))
    # Made-up rows: the second file holds a row of the 1st that arrived that day.
    files = [[(20150101, "ann", 1), (20150110, "ann", 10)], [(20150101, "bo", 1), (20150101, "cy", 9)]]
    for i, rows in enumerate(files):
        arrived = [(d, u, "P", "phone", dt.datetime(2015, 1, a, 12)) for d, u, a in rows]
        path = os.path.join(scratch, f"part-{i}")
        log_df(spark, arrived).coalesce(1).write.parquet(path)
        _feed_files(incoming, [path])
        sj.daily_users_stream(stream_table(spark, incoming), store).awaitTermination()
    assert {tuple(r) for r in sj.closed_days(store).collect()} == {(dt.date(2015, 1, 1), 2)}
    assert [r.user_id for r in sj.late_rows(store).collect()] == ["cy"]


def test_ingest_stream_equals_batch(spark, scratch, data_root):
    lines = tb.read_table(spark, os.path.join(data_root, "sf0.001"), tb.FEED_LINES)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    parts = _split(lines, "feed_file", os.path.join(scratch, "prep"), ["incoming/20150201"])
    store = RunStore(spark, os.path.join(scratch, "store"))
    _feed_files(incoming, parts[:1])
    sj.ingest_feed_stream(stream_table(spark, incoming), store).awaitTermination()
    _feed_files(incoming, parts[1:])
    sj.ingest_feed_stream(stream_table(spark, incoming), store).awaitTermination()
    checked = feed.check_lines(lines)
    got = store.read(sj.ACCEPTED).select("dt", "user_id", "code", "feed_file", "line_no")
    assert spark_rows(got) == spark_rows(feed.accepted(checked))
    assert spark_rows(store.read(sj.QUARANTINE).drop("key")) == spark_rows(feed.quarantine(checked))


def test_snapshot_transitions_date_by_date(spark, scratch, data_root):
    raw = tb.read_table(spark, os.path.join(data_root, "sf0.001"), tb.STATE_SNAPSHOTS)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    parts = _split(raw, "as_of", os.path.join(scratch, "prep"), [20150109, 20150118])
    store = RunStore(spark, os.path.join(scratch, "store"))
    for p in parts:
        _feed_files(incoming, [p])
        sj.snapshot_transitions_stream(stream_table(spark, incoming), store).awaitTermination()
    # Forget the last finished batch so the next start replays it.
    commits = os.path.join(store.root, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    sj.snapshot_transitions_stream(stream_table(spark, incoming), store).awaitTermination()
    want = tr.transitions_by_date(tb.snapshots(spark, os.path.join(data_root, "sf0.001")))
    assert spark_rows(sj.snapshot_transitions(store)) == spark_rows(want)
