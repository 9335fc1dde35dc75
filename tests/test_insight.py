"""What lifecycles tell, against tables worked out by hand. All users are made up."""

import datetime as dt

from lifespark.operators import histories, marks, players, playtime, sketches
from lifespark.plans import ingest
from lifespark.sinks.store import RunStore
from tests.builders import LOG_SCHEMA, day, log_df, log_rows

SNAPSHOTS = "as_of date, user_id string, state string"


def test_marked_days_label_users_without_the_log(spark, scratch):
    first = log_rows({"ann": [29, 31], None: [30]}) + [(20150132, "ann", "P", None, dt.datetime(2015, 2, 1))]
    late = log_rows({"ann": [1, 1]}, month=2) + log_rows({"ann": [31], "bo": [2]})
    store = RunStore(spark, scratch)
    ingest.mark_days(store, log_df(spark, first), "first")
    ingest.mark_days(store, log_df(spark, late), "later")
    found = {tuple(r) for r in ingest.marked_days(store).collect()}
    assert found == {("ann", day(1), 1 << 28 | 1 << 30), ("ann", day(1, 2), 1), (None, day(1), 1 << 29), ("bo", day(1), 2)}
    labels = marks.label_marks(ingest.marked_days(store), day(4, 2), 7, 3)
    assert {tuple(r) for r in labels.collect()} == {("ann", "A", 3), (None, "D", 1)}


def test_survival_leaves_out_those_still_active(spark):
    """Runs on 1, 4, 7 and 10 January: ann stays, bo lapses twice, cy starts at the last run."""
    dates = spark.createDataFrame([(day(d),) for d in (1, 4, 7, 10)], "as_of date")
    held = [(1, "ann"), (4, "ann"), (7, "ann"), (10, "ann"), (1, "bo"), (7, "bo"), (10, "cy")]
    got = histories.survival(spark.createDataFrame([(day(d), u) for d, u in held], "as_of date, user_id string"), dates)
    assert {tuple(r) for r in got.collect()} == {(day(1), 1, 3, 2, 1 - 2 / 3), (day(1), 2, 1, 0, 1 - 2 / 3), (day(1), 3, 1, 0, 1 - 2 / 3)}


def archive(spark):
    """ann N A - A, bo D D D -, and cy N from the third date on; the fourth date is the last."""
    dates = [day(3), day(6), day(9), day(12)]
    rows = [(dates[0], "ann", "N"), (dates[1], "ann", "A"), (dates[3], "ann", "A"), *[(d, "bo", "D") for d in dates[:3]], (dates[2], "cy", "N"), (dates[3], "cy", "N")]
    return spark.createDataFrame(rows, SNAPSHOTS), spark.createDataFrame([(d,) for d in dates], "as_of date")


def test_moves_and_outlook(spark):
    held = histories.held_states(*archive(spark))
    counts = histories.moves(held, 3)
    assert counts == {("N", "A"): 1, ("A", "-"): 1, ("-", "A"): 1, ("D", "D"): 2, ("D", "-"): 1, ("N", "N"): 1}
    start = histories.states_at(held, 3, 3)
    assert start == {"N": 1, "A": 1, "D": 0, "-": 1}
    first, second = histories.outlook(start, counts, 2)
    assert first == {"N": 0.5, "A": 1.5, "D": 0.0, "-": 1.0}
    assert sum(second.values()) == 3
    assert histories.outlook({"N": 2, "A": 0, "D": 0, "-": 0}, {}, 1) == [{"N": 2.0, "A": 0.0, "D": 0.0, "-": 0.0}]


def test_paths_skip_other_states(spark):
    got = {r.path: r.n_users for r in histories.frequent_paths(*archive(spark), percent=30).collect()}
    assert got == {"NA": 1, "N-": 1, "NA-": 1, "N-A": 1, "NAA": 1, "NA-A": 1, "A-": 1, "A-A": 1, "AA": 1, "-A": 1, "D-": 1}
    assert histories.frequent_paths(*archive(spark), percent=60).count() == 0


def test_sketches_tell_moves_between_any_dates(spark):
    clean, dates = archive(spark)
    clean = clean.unionByName(spark.createDataFrame([(day(3), "", "D")], SNAPSHOTS))
    moves = {(r.from_date.day, r.to_date.day, r.old_state + r.new_state): r.n_users_est for r in sketches.state_moves(sketches.date_sketches(clean, dates)).collect()}
    assert len(moves) == 6 * 15
    assert {k: n for k, n in moves.items() if n and k[:2] == (3, 12)} == {(3, 12, "NA"): 1, (3, 12, "D-"): 2, (3, 12, "-N"): 1}


def test_respelled_handles_map_to_the_busiest(spark):
    log = log_df(spark, log_rows({"ann": [1, 2], " ANN\t": [3], "Straße": [4], "STRASSE": [5], "bo": [6], " ": [7], None: [8]}))
    registry = spark.createDataFrame([("Ann",), ("Ann",), ("b o",), ("",)], "user_id string")
    mapping = players.respelled(log, registry)
    want = {("ann", "ann", 2), (" ANN\t", "ann", 1), ("Ann", "ann", 0), ("Straße", "STRASSE", 1), ("STRASSE", "STRASSE", 1)}
    assert {tuple(r) for r in mapping.collect()} == want
    renamed = players.as_players(log, mapping)
    assert renamed.columns == log.columns and renamed.count() == log.count()
    assert players.respelled(renamed, registry.where("false")).count() == 0


def test_peaks_count_each_player_once(spark):
    def at(d, h, m=0):
        return dt.datetime(2015, 1, d, h, m)

    rows = [
        ("ann", at(1, 10), at(1, 11)), ("ann", at(1, 10, 30), at(1, 12)), ("bo", at(1, 11), at(1, 11, 30)), ("cy", at(1, 12), at(1, 13)),
        ("cy", at(1, 23), at(3, 1)), ("bo", at(2, 0), at(2, 0, 5)), (None, at(4, 1), at(4, 2)), ("di", at(4, 2), at(4, 2)), ("di", at(4, 3), None),
    ]
    got = playtime.busiest_moments(spark.createDataFrame(rows, "user_id string, started timestamp, ended timestamp"))
    assert {tuple(r) for r in got.collect()} == {(day(1), 2, at(1, 11)), (day(2), 2, at(2, 0)), (day(3), 1, at(3, 0))}


def test_calibration_sums_over_the_runs(spark):
    calendar = spark.createDataFrame([(day(10),), (day(13),), (day(16),)], "as_of date")
    log = spark.createDataFrame(log_rows({"ann": [8, 9, 10], "bo": [9, 9], None: [9]}), LOG_SCHEMA)
    got = {(r.window_days, r.min_days): tuple(r)[2:] for r in marks.calibration(log, calendar, windows=(3, 5)).collect()}
    # On the 10th ann has 2 days and returns, bo has 1; on the 13th the 5-day window holds one day of each, or two of ann.
    assert got == {(3, 1): (2, 1, 0, 0), (3, 2): (1, 1, 1, 0), (5, 1): (4, 1, 0, 0), (5, 2): (2, 1, 2, 0), (5, 3): (0, 0, 4, 1), (5, 4): (0, 0, 4, 1)}
