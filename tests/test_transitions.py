"""Snapshot differences and transition counts."""

import datetime as dt
from collections import Counter

from lifespark.operators import transitions as tr

SNAP = "user_id string, state string"


def test_only_moves_and_arrivals_are_counted(spark):
    """Made-up users: two keep their state, one goes dormant, two arrive."""
    old = spark.createDataFrame([("ann", "A"), ("ben", "D"), ("cleo", "A")], SNAP)
    new = spark.createDataFrame([("ann", "A"), ("ben", "D"), ("cleo", "D"), ("dov", "N"), ("ella", "A")], SNAP)
    changes = {r.user_id: r.transition for r in tr.state_changes(old, new).collect()}
    assert changes == {"cleo": "AD", "dov": "-N", "ella": "-A"}
    assert sorted(tuple(r) for r in tr.transition_counts(old, new).collect()) == [(1, "-A"), (1, "-N"), (1, "AD")]


def test_labels_and_departures(spark):
    old = spark.createDataFrame([("sam", "D"), ("gus", "A"), ("eve", "N"), ("zed", None)], SNAP)
    new = spark.createDataFrame([("sam", "A"), ("eve", "N"), ("kim", "A"), ("nul", None)], SNAP)
    got = Counter(tuple(r) for r in tr.transition_counts(old, new).collect())
    # gus left with a known state and is not reported; zed left with a null
    # state and nul arrived with one: both are kept with a null label.
    assert got == Counter({(1, "DA"): 1, (1, "-A"): 1, (0, None): 1})


def test_null_users_never_match(spark):
    old = spark.createDataFrame([(None, "A")], SNAP)
    new = spark.createDataFrame([(None, "D")], SNAP)
    rows = tr.state_changes(old, new).collect()
    assert [(r.user_id, r.old_state, r.new_state, r.transition) for r in rows] == [(None, None, "D", "-D")]


def test_snapshot_diffed_with_itself_is_empty(spark):
    snap = spark.createDataFrame([("a", "A"), ("b", "D"), ("c", "N")], SNAP)
    assert tr.state_changes(snap, snap).count() == 0


def test_console_lines(spark):
    old = spark.createDataFrame([("sam", "D")], SNAP)
    new = spark.createDataFrame([("sam", "A"), ("ann", "N")], SNAP)
    assert sorted(r.line for r in tr.console_lines(old, new).collect()) == ["(,,ann,N)", "(sam,D,sam,A)"]


def test_all_consecutive_dates_at_once(spark):
    d1, d2, d3 = dt.date(2015, 1, 3), dt.date(2015, 1, 6), dt.date(2015, 1, 9)
    rows = [(d1, "a", "N"), (d2, "a", "A"), (d3, "a", "D"), (d2, "b", "N"), (d3, "b", "N"), (d1, "c", "N")]
    snaps = spark.createDataFrame(rows, "as_of date, user_id string, state string")
    got = {(r.as_of, r.transition): r.n_users for r in tr.transitions_by_date(snaps).collect()}
    assert got == {(d2, "NA"): 1, (d2, "-N"): 1, (d3, "AD"): 1}


def test_repeated_rows_multiply_as_row_pairs(spark):
    """A user with 3 old rows and 4 new rows stands for 12 candidates."""
    old = spark.createDataFrame([("hot", "D")] * 3 + [("hot", None)] * 2 + [("x", "A")], SNAP)
    new = spark.createDataFrame([("hot", "A")] * 4 + [("x", "A")], SNAP)
    got = Counter(tuple(r) for r in tr.transition_counts(old, new).collect())
    # Old D rows pair with every new A row; old null-state rows are kept too.
    assert got == Counter({(12, "DA"): 1, (8, "-A"): 1})
    assert tr.state_changes(old, new).count() == 20


def test_scheduled_dates_include_empty_snapshots(spark):
    d1, d2, d3 = dt.date(2015, 1, 3), dt.date(2015, 1, 6), dt.date(2015, 1, 9)
    snaps = spark.createDataFrame([(d1, "a", "A"), (d3, "a", "A")], "as_of date, user_id string, state string")
    dates = spark.createDataFrame([(d1,), (d2,), (d3,)], "as_of date")
    got = {(r.as_of, r.transition): r.n_users for r in tr.transitions_by_date(snaps, dates).collect()}
    # a leaves at the empty run (not reported) and comes back at the next one.
    assert got == {(d3, "-A"): 1}
