"""The registry table of chained runs, clean-ups, feeds and streamed states."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from lifespark.plans import archive, ingest
from lifespark.plans import lifecycle as plan
from lifespark.sinks import store as stores
from lifespark.sinks.registry import RegistryTable
from lifespark.sinks.store import RunStore, children
from lifespark.streaming.common import stream_table
from lifespark.streaming.states import published_changes, state_changes_stream
from tests.builders import LOG_SCHEMA, day, log_df, log_rows
from tests.test_history import LOG, REGISTRY, RUN_DATES, brute_chain, inputs  # the same made-up chain


def registries(store):
    return {d: Counter(tuple(r) for r in plan.registry_as_of(store, d).collect()) for d in RUN_DATES[::2]}


def test_registry_rows_are_stored_once_and_read_without_a_shuffle(spark, scratch, inputs):
    log, reg, cal = inputs
    store = RunStore(spark, scratch)
    plan.run_history(spark, log, reg, cal, store)
    want = brute_chain(LOG, REGISTRY, RUN_DATES)[2]
    assert registries(store) == {d: want[d] for d in RUN_DATES[::2]}
    history = Counter(tuple(r) for r in plan.registry_history(store).collect())
    assert history["cy", None, None, RUN_DATES[0]] == history["cy", RUN_DATES[0], RUN_DATES[0], None] == 1
    assert history["ed", dt.date(2015, 1, 20), None, None] == 2
    assert sum(history.values()) == sum(want[RUN_DATES[-1]].values()) + 1
    plan.run_history(spark, log, reg, cal, store, rerun_from=RUN_DATES[3])
    assert Counter(tuple(r) for r in plan.registry_history(store).collect()) == history
    users = log.groupBy("user_id").agg(F.count("dt").alias("n"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        known = RegistryTable(store).as_of(RUN_DATES[-1]).withColumnRenamed("user_id", "known")
        text = users.join(known, F.col("user_id") == F.col("known"), "left")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    registry_side = text[text.rindex(":- ", 0, text.index("registry_")) :] if ":- " in text else text
    assert "Bucketed: true" in text and "Exchange hashpartitioning(known" not in text, registry_side


def test_clean_up_keeps_every_current_output(spark, scratch, inputs, monkeypatch):
    log, reg, cal = inputs
    store = RunStore(spark, scratch)
    plan.run_history(spark, log, reg, cal, store)
    plan.run_history(spark, log, reg, cal, store, rerun_from=RUN_DATES[3])
    before, kept = registries(store), {tuple(r) for r in archive.kept_rows(store).collect()}
    monkeypatch.setattr(stores, "_BEGUN", set())
    assert archive.clean_up(store) == []  # another process's outputs are listed, not removed
    listed = spark.read.json(f"{scratch}/{archive.REMOVALS}").collect()
    assert listed and not any(r.removable for r in listed)
    monkeypatch.undo()
    assert len(archive.clean_up(store)) >= len(listed)
    assert archive.clean_up(store) == []
    assert registries(store) == before and {tuple(r) for r in archive.kept_rows(store).collect()} == kept
    assert len(kept) == 3 * len(RUN_DATES)
    assert len(children(spark, f"{scratch}/snapshot/key={RUN_DATES[-1]}")) == 1
    assert spark.read.parquet(f"{scratch}/{archive.ARCHIVE}").count() == store.read(plan.SNAPSHOT).count()


def test_log_is_compacted_as_it_grows(spark, scratch, monkeypatch):
    monkeypatch.setattr(stores, "LOG_FILES", 6)
    store = RunStore(spark, scratch)
    attempts = [store.commit(f"k{i % 4}", f"a{i}").attempt for i in range(9)]
    assert {c.attempt for c in store.commits().values()} == set(attempts[-4:])
    assert len(children(spark, f"{scratch}/_commits")) > 1


def test_feed_files_reach_the_runs_once(spark, scratch):
    """Files of 5 and 6 January go to the run of the 7th, that of the 8th to the 10th's."""
    rows = [("incoming/20150105/a.csv", 1, "20150104,ann,P"), ("incoming/20150105/a.csv", 2, "nonsense"), ("incoming/20150106/b.csv", 1, "20150104,ann,P"),
            ("incoming/20150108/c.csv", 1, "20150104,bo,P"), ("incoming/20150110/d.csv", 1, "20150109,cy,P"), ("other/e.csv", 1, "20150104,di,P")]
    lines = spark.createDataFrame(rows, "feed_file string, line_no long, line string")
    cal = spark.createDataFrame([(0, day(7), 7, 3, 5), (1, day(10), 7, 3, 5)], "run_id long, as_of date, window_days int, min_days int, new_days int")
    reg = spark.createDataFrame([("ann", day(1))], "user_id string, birthdate date")
    feeds, runs = RunStore(spark, f"{scratch}/feeds"), RunStore(spark, f"{scratch}/runs")
    want = {(day(7), 2, 2, 1, 0, 0, 1), (day(10), 1, 1, 0, 1, 0, 1)}
    for _ in range(2):  # the second call finds everything done
        assert {tuple(r) for r in ingest.feed_history(feeds, runs, lines, reg, cal).collect()} == want
        assert len(feeds.commits()) == 1


def test_streamed_states_change_in_silence(spark, scratch):
    """ann plays on three days and goes silent; the log arrives in two parts, the first with the later rows."""
    early = log_df(spark, log_rows({"ann": [1, 2, 3], None: [1]}))
    later = spark.createDataFrame(log_rows({"zed": [20]}) + [(20150101, "late", "P", None, dt.datetime(2015, 1, 4))], LOG_SCHEMA)
    source = f"{scratch}/log"
    later.coalesce(1).write.parquet(source)
    store = RunStore(spark, f"{scratch}/states")
    for part in (None, early, None):
        if part is not None:
            part.coalesce(1).write.mode("append").parquet(source)
        state_changes_stream(stream_table(spark, source), store).awaitTermination()
    want = {(2, None, "D"), (4, "D", "A"), (8, "A", "D"), (10, "D", None)}
    assert {(r.as_of.day, r.old_state, r.new_state) for r in published_changes(store).collect()} == want
