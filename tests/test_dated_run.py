"""Single dated runs: parameters from the shell, outputs that become current
together, late rows and time played. All users are made up."""

import datetime as dt
import os

import pytest
from lifespark.operators.lifecycle import arrival_effect
from lifespark.operators.playtime import minutes_per_user
from lifespark.operators.runs import outcomes
from lifespark.operators.snapshots import periods
from lifespark.plans import lifecycle as plan
from lifespark.sinks.store import RunStore
from tests.builders import LOG_SCHEMA, day, log_df, log_rows, registry_df

NO_SNAPSHOTS = "as_of date, user_id string, state string"


def labels(store, spark, table, column):
    commit = store.commits()[max(store.commits())]
    return {r[column]: r.n_users for r in spark.read.parquet(store.path(table, commit.key, commit.attempt)).collect()}


def test_runs_sharing_a_store_carry_on_from_each_other(spark, scratch):
    store = RunStore(spark, scratch)
    log = log_df(spark, log_rows({"ann": [6, 7, 8, 13, 14], "bo": [9], "cy": [14]}))
    registry = registry_df(spark, [("ann", day(1)), ("ann", day(1)), ("bo", None)])
    archive = spark.createDataFrame([(day(9), "ann", "D"), (day(12), "ann", "N"), (day(9), "gone", "A")], NO_SNAPSHOTS)
    plan.dated_run(store, log, registry, archive, plan.Run(day(12)))
    # The archive's own rows of the run date are not what the run compares with.
    assert labels(store, spark, plan.TRANSITIONS, "transition") == {"DA": 2, "-N": 1}
    plan.dated_run(store, log, registry, archive, plan.Run(day(20)))
    assert labels(store, spark, plan.TRANSITIONS, "transition") == {"AD": 4, "-N": 1}
    text = spark.read.text(store.current_path(plan.REGISTRY_TEXT)).collect()
    assert sorted(r.value for r in text) == ["ann,20150101", "ann,20150101", "bo,20150112", "cy,20150120"]
    moves = spark.read.text(store.current_path(plan.TRANSITION_TEXT)).collect()
    assert sorted(r.value for r in moves) == ["1\t-N", "4\tAD"]


def test_failed_run_leaves_the_earlier_registry_current(spark, scratch, monkeypatch):
    store = RunStore(spark, scratch)
    log = log_df(spark, log_rows({"ann": [6], "bo": [13]}))
    registry, archive = registry_df(spark, []), spark.createDataFrame([], NO_SNAPSHOTS)
    plan.dated_run(store, log, registry, archive, plan.Run(day(12)))

    def broken(*args):
        raise OSError("disk full")

    monkeypatch.setattr(plan, "transition_counts", broken)
    with pytest.raises(OSError):
        plan.dated_run(store, log, registry, archive, plan.Run(day(15)))
    assert [r.value for r in spark.read.text(store.current_path(plan.REGISTRY_TEXT)).collect()] == ["ann,20150112"]


def test_late_rows_turn_active_users_dormant(spark):
    late = dt.datetime(2015, 1, 12)  # the run date itself is too late
    rows = log_rows({"ann": [6, 7], "bo": [6, 7, 8]}) + [
        (20150108, "ann", "P", None, late), (20150108, "ann", "P", None, late), (20150109, "cy", "U", None, late),
        (20150105, "ann", "P", None, late), (20150110, None, "P", None, late - dt.timedelta(microseconds=1)),
    ]
    registry = registry_df(spark, [("ann", day(1)), ("bo", day(2)), ("cy", day(3))])
    got = arrival_effect(spark.createDataFrame(rows, LOG_SCHEMA), registry, day(12))
    assert {tuple(r)[:4] for r in got.collect()} == {
        ("ann", "D", "A", 2), ("bo", "A", "A", 0), ("cy", None, "D", 1), (None, "N", "N", 0)
    }


def test_playtime_counts_covered_time_once(spark):
    def at(d, h, m=0, s=0):
        return dt.datetime(2015, 1, d, h, m, s)

    sessions = [
        ("ann", at(7, 10), at(7, 10, 20)), ("ann", at(7, 10), at(7, 10, 20)), ("ann", at(7, 10, 5), at(7, 10, 10)),
        ("ann", at(7, 10, 15), at(7, 10, 30)), ("ann", at(8, 23, 55), at(9, 0, 10)),  # 5 and 10 minutes
        ("ann", at(9, 9), None), ("ann", at(9, 9), at(9, 8)),
        ("bo", at(5, 23), at(6, 0, 1, 30)), ("bo", at(11, 23, 50), at(13, 0)), ("cy", at(12, 0), at(12, 5)),
        (None, at(10, 1), at(10, 1, 9)),
    ]
    df = spark.createDataFrame(sessions, "user_id string, started timestamp, ended timestamp")
    got = {r.user_id: (r.active_days, r.minutes) for r in minutes_per_user(df, day(12), 7, 10).collect()}
    assert got == {"ann": (2, 45.0), "bo": (1, 11.5), None: (0, 9.0)}


def test_outcomes_count_returns_up_to_the_next_run(spark):
    calendar = spark.createDataFrame([(day(3),), (day(6),), (day(9),)], "as_of date")
    snaps = [(day(3), "ann", "N"), (day(3), "ann", "N"), (day(3), "bo", "N"), (day(3), None, "N"), (day(6), "ann", "A"),
             (day(6), "ann", "D"), (day(9), "ann", "A")]
    log = log_df(spark, log_rows({"ann": [3, 5, 9], "bo": [2, 6], None: [4]}))
    got = outcomes(spark.createDataFrame(snaps, NO_SNAPSHOTS), log, calendar)
    assert {tuple(r) for r in got.collect()} == {(day(3), "N", 2, 1), (day(6), "A", 1, 0), (day(6), "D", 1, 0)}


def test_periods_end_when_the_user_is_missing(spark):
    held = [(day(3), "ann", "N"), (day(6), "ann", "N"), (day(12), "ann", "N"), (day(6), "bo", "A"), (day(9), "bo", "D")]
    dates = spark.createDataFrame([(day(d),) for d in (3, 6, 9, 12)] + [(None,)], "as_of date")
    got = periods(spark.createDataFrame(held, NO_SNAPSHOTS), dates)
    assert {tuple(r) for r in got.collect()} == {
        ("ann", "N", day(3), day(9), 2), ("ann", "N", day(12), None, 1),
        ("bo", "A", day(6), day(9), 1), ("bo", "D", day(9), day(12), 1),
    }
