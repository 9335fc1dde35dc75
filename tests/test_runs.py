"""Operators over the run calendar, on cases worked out by hand. All users
are made up; runs are on 3, 6 and 9 January with windows of 4 days."""

import datetime as dt

import pytest

from lifespark.operators import runs, snapshots
from tests.builders import LOG_SCHEMA, day, log_df, log_rows, registry_df


@pytest.fixture()
def calendar(spark):
    rows = [(day(d), 4, 2, 5) for d in (3, 6, 9)]
    return spark.createDataFrame(rows, "as_of date, window_days int, min_days int, new_days int")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cohorts_meet_the_runs_on_or_after_them(spark, calendar):
    registry = registry_df(spark, [("ann", day(1)), ("ann", day(1)), ("bo", day(1)), ("cy", day(6)), ("di", day(7)),
                                   ("ed", day(1, 2)), (None, day(1)), ("flo", None)])
    log = log_df(spark, log_rows({"ann": [1, 2, 5], "bo": [5], "cy": [1], None: [1]}))
    assert rows(runs.cohort_activity(registry, log, calendar)) == [
        (day(1), day(3), 2, 1), (day(1), day(6), 2, 2), (day(1), day(9), 2, 0),
        (day(6), day(6), 1, 0), (day(6), day(9), 1, 0), (day(7), day(9), 1, 0),
    ]


def test_late_activity_was_seen_by_no_run(spark, calendar):
    def row(d, *arrived):
        return (20150100 + d, "ann", "P", None, dt.datetime(2015, 1, *arrived))

    # 3 January is last covered by the run of the 6th; 9 January by none.
    log = spark.createDataFrame([row(3, 3), row(3, 5, 23), row(3, 6), row(7, 8), row(9, 9)], LOG_SCHEMA)
    assert rows(runs.late_activity(log, calendar)) == [(day(3), 3, 1), (day(7), 1, 0)]


def test_birthdates_are_the_first_run_that_sees_a_user(spark, calendar):
    log = log_df(spark, log_rows({"ann": [5, 2], "bo": [3], "cy": [9], None: [1]}))
    assert rows(runs.birthdates_from_runs(log, calendar)) == [("ann", day(3)), ("bo", day(6))]


def test_rolling_counts_use_each_days_own_window(spark):
    log = log_df(spark, log_rows({"ann": [1, 1, 2], "bo": [2], None: [2]}))
    got = runs.rolling_state_counts(log, day(2), day(6), window_days=4, min_days=2)
    assert rows(got) == [
        (day(2), "D", 1), (day(3), "A", 1), (day(3), "D", 1), (day(4), "A", 1), (day(4), "D", 1), (day(5), "D", 2)
    ]


def test_snapshot_histories(spark):
    held = [(3, "ann", "N"), (6, "ann", "A"), (6, "ann", "A"), (6, "ann", "D"), (12, "ann", "A"), (9, "bo", "A"),
            (12, "bo", "A"), (9, None, "A")]
    snaps = spark.createDataFrame([(day(d), u, s) for d, u, s in held], "as_of date, user_id string, state string")
    assert rows(snapshots.summary(snaps)) == [
        ("ann", day(3), day(12), 3, 1, 2, 1), ("bo", day(9), day(12), 2, 0, 2, 0)
    ]
    assert rows(snapshots.tenure(snaps)) == [("ann", "A", 1), ("bo", "A", 2)]
    assert rows(snapshots.returning(snaps)) == [(day(12), "ann", 1)]
    assert rows(snapshots.conflicts(snaps)) == [(day(6), "ann", 3, ["A", "D"])]
    clean, rejected = snapshots.validate(snaps)
    assert clean.count() == 4 and sorted(r.reason for r in rejected.collect())[:3] == ["conflicting"] * 3
    history = {r.user_id: [tuple(e) for e in r.history] for r in snapshots.state_history(snaps).collect()}
    assert history["ann"] == [(day(3), "N"), (day(6), "A"), (day(6), "A"), (day(6), "D"), (day(12), "A")]


@pytest.mark.parametrize("window_days", [2, 7, 40, 100])
def test_window_counts_equal_a_count_day_by_day(spark, window_days):
    start = dt.date(1969, 12, 1)
    active = {("ann", start + dt.timedelta(days=n * n % 90)) for n in range(40)} | {(None, start)}
    days = spark.createDataFrame([*active, *active], "user_id string, day date")
    got = {(r.user_id, r.as_of): (r.active_days, r.before) for r in runs.window_counts(days, window_days).collect()}

    def held(user, date):
        return sum((user, date - dt.timedelta(days=n)) in active for n in range(1, window_days))

    for user in ("ann", None):
        for date in (start + dt.timedelta(days=n) for n in range(-3, 200)):
            assert got.get((user, date), (0, 0)) == (held(user, date), held(user, date - dt.timedelta(days=1)))
