"""Lifecycle labelling, registry update and state counts on small inputs
with known answers."""

from collections import Counter

import pytest

from lifespark.operators import activity as act
from lifespark.operators import lifecycle as lc
from tests.builders import day, log_df, log_rows, registry_df

# Users of the boundary case: activity days in January 2015 and registry
# birthdates before the run on 12 January (None: a null birthdate).
BOUNDARY_ACTIVITY = {
    "ann": [6, 8, 11], "bob": [5, 7, 9, 12], "cat": [10, 10, 10], "dan": [9], "eve": [9, 10, 11],
    "fay": [9, 10, 11], "gus": [2], "hal": [11], "ivy": [11], "jon": [7], "kim": [9, 10, 11],
}
BOUNDARY_REGISTRY = [
    ("ann", day(1)), ("bob", day(1)), ("cat", day(1)), ("eve", day(8)), ("fay", day(7)), ("gus", day(1)),
    ("hal", day(1)), ("ivy", None), ("jon", day(6)), ("kim", day(1)), ("lee", None),
]
BOUNDARY_STATES = {
    "ann": "A", "bob": "D", "cat": "D", "dan": "N", "eve": "N", "fay": "A", "hal": "D", "ivy": "N",
    "jon": "D", "kim": "A",
}


@pytest.fixture()
def boundary(spark):
    return log_df(spark, log_rows(BOUNDARY_ACTIVITY)), registry_df(spark, BOUNDARY_REGISTRY)


def test_boundary_states(spark, boundary):
    log, reg = boundary
    snap = lc.classify(log, reg, "2015-01-12", 7, 3, 5)
    assert dict(snap.collect()) == BOUNDARY_STATES
    counts = {r.state: r.n_users for r in lc.state_counts(snap).collect()}
    assert counts == {"A": 3, "D": 4, "N": 3}


def test_boundary_registry_update(spark, boundary):
    log, reg = boundary
    users = act.window_days_per_user(log, "2015-01-12", 7)
    snap = lc.label_users(users, reg, "2015-01-12", 3, 5)
    updated = dict(lc.update_registry(reg, snap, "2015-01-12").collect())
    expected = {u: b for u, b in BOUNDARY_REGISTRY}
    expected.update({"dan": day(12), "ivy": day(12), "lee": day(12)})
    assert updated == expected


def test_month_boundary_uses_calendar_days(spark):
    log = log_df(spark, log_rows({"max": [29, 30]}) + log_rows({"max": [1], "ned": [1]}, month=2))
    reg = registry_df(spark, [("max", day(1)), ("ned", day(31))])
    assert dict(lc.classify(log, reg, "2015-02-02", 7, 3, 5).collect()) == {"max": "A", "ned": "N"}


def test_dirty_keys(spark):
    rows = log_rows({"dup": [10], None: [10]}) + [(None, "bad", "P", "phone", None)]
    log = log_df(spark, rows)
    reg = registry_df(spark, [("dup", day(1)), ("dup", day(10))])
    users = act.window_days_per_user(log, "2015-01-12", 7)
    snap = lc.label_users(users, reg, "2015-01-12", 3, 5)
    assert Counter((r.user_id, r.state) for r in snap.collect()) == Counter(
        {("dup", "D"): 1, ("dup", "N"): 1, (None, "N"): 1}
    )
    counts = {r.state: r.n_users for r in lc.state_counts(snap).collect()}
    assert counts == {"D": 1, "N": 1}
    updated = Counter(tuple(r) for r in lc.update_registry(reg, snap, "2015-01-12").collect())
    assert updated == Counter({("dup", day(1)): 1, ("dup", day(10)): 1, (None, day(12)): 1})


def test_registry_update_pairs_every_new_row_with_every_registry_row(spark):
    """Two registry rows that are both new give two new snapshot rows, and
    the exact outer match keeps every pair; chained runs keep one each."""
    log = log_df(spark, log_rows({"twin": [10]}))
    reg = registry_df(spark, [("twin", day(11)), ("twin", day(11))])
    users = act.window_days_per_user(log, "2015-01-12", 7)
    snap = lc.label_users(users, reg, "2015-01-12", 3, 5)
    assert lc.update_registry(reg, snap, "2015-01-12").count() == 4
    assert lc.update_registry(reg, snap, "2015-01-12", per_pair=False).count() == 2


def test_empty_window_gives_no_rows(spark):
    log = log_df(spark, log_rows({"old": [1]}))
    reg = registry_df(spark, [("old", day(1))])
    snap = lc.classify(log, reg, "2015-01-12", 7, 3, 5)
    assert snap.count() == 0
    assert lc.state_counts(snap).count() == 0


def test_duplicate_rows_do_not_change_labels(spark, boundary):
    log, reg = boundary
    once = dict(lc.classify(log, reg, "2015-01-12", 7, 3, 5).collect())
    twice = dict(lc.classify(log.unionByName(log), reg, "2015-01-12", 7, 3, 5).collect())
    assert once == twice


def test_labels_by_days_and_by_rows_differ(spark):
    """Run on 10 February with a 7-day window, 4 to 9 February. Made-up users:
    ``pia`` plays three of those days; ``rolf`` has four rows there on two days and
    one on the 3rd, just outside."""
    rows = {20150204: ["pia"], 20150207: ["pia", "rolf", "rolf"], 20150209: ["pia", "rolf", "rolf"], 20150203: ["rolf"]}
    log = spark.createDataFrame([(d, u, "P", None, None) for d, users in rows.items() for u in users],
                                "dt int, user_id string, code string, device string, arrived timestamp")
    by_days = {r.user_id: r.state for r in lc.classify_by_days(log, "2015-02-10", 7, 3).collect()}
    assert by_days == {"pia": "A", "rolf": "D"}
    assert dict(act.event_counts(log).collect()) == {"pia": 3, "rolf": 5}
    assert dict(act.classify_by_events(log, 3).collect()) == {"pia": "D", "rolf": "A"}
    assert {r.user_id for r in act.frequent_users(log, 3).collect()} == {"rolf"}


def test_split_buckets_keep_overlaps(spark):
    rows = spark.createDataFrame(
        [("a", 4, True), ("b", 1, False), ("c", 3, False), ("a", 4, True)],
        "user_id string, active_days long, is_new boolean",
    )
    got = Counter(tuple(r) for r in lc.split_buckets(rows, 3).collect())
    assert got == Counter({("a", "new"): 2, ("a", "busy"): 2, ("b", "quiet"): 1, ("c", "busy"): 1})


def test_repeated_registry_rows_keep_their_multiplicity(spark):
    log = log_df(spark, log_rows({"hot": [8, 9, 10], "cold": [10]}))
    reg = registry_df(spark, [("hot", day(1))] * 50 + [("hot", day(11))] * 2 + [("cold", day(1))])
    got = Counter((r.user_id, r.state) for r in lc.classify(log, reg, "2015-01-12", 7, 3, 5).collect())
    assert got == Counter({("hot", "A"): 50, ("hot", "N"): 2, ("cold", "D"): 1})
