"""Chained dated runs: results against a brute-force chain, and the
resume, rerun and failure behaviour of the run store."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lifespark.plans import lifecycle as plan
from lifespark.sinks.store import RunStore
from tests.builders import LOG_SCHEMA

CALENDAR_SCHEMA = "run_id long, as_of date, window_days int, min_days int, new_days int"
RUN_DATES = [dt.date(2015, 1, 3), dt.date(2015, 1, 6), dt.date(2015, 1, 9), dt.date(2015, 1, 12),
             dt.date(2015, 1, 15)]


def _arrived(d: int, late: int = 0) -> dt.datetime:
    return dt.datetime(2015, 1, d, 10) + dt.timedelta(days=late)


# Made-up activity with odd rows: repeats, a null user, an upper-cased
# handle, an invalid day, a null day and rows that arrive days late.
LOG = [
    (20150101, "amy", "P", "a", _arrived(1)), (20150101, "amy", "P", "a", _arrived(1)),
    (20150102, "amy", "U", "b", _arrived(2)), (20150104, "amy", "P", "a", _arrived(4)),
    (20150105, "amy", "P", "a", _arrived(5)), (20150107, "amy", "P", "a", _arrived(7)),
    (20150108, "amy", "P", "a", _arrived(8)), (20150110, "amy", "P", "a", _arrived(10)),
    (20150102, "Amy", "P", "a", _arrived(2)), (20150111, "bo", "P", "a", _arrived(11)),
    (20150105, "bo", "P", "a", _arrived(5, late=6)), (20150108, None, "P", "a", _arrived(8)),
    (20150132, "cy", "P", "a", _arrived(9)), (None, "cy", "P", "a", _arrived(9)),
    (20150109, "cy", "P", "a", _arrived(9)), (20150113, "di", "P", "a", _arrived(13)),
    (20150110, "ed", "P", "a", _arrived(10)), (20150111, "ed", "P", "a", _arrived(11, late=3)),
]
# Made-up registry: a repeated future date, a null date, a null user.
REGISTRY = [("ed", dt.date(2015, 1, 20)), ("ed", dt.date(2015, 1, 20)), ("cy", None), (None, dt.date(2014, 12, 1)),
            ("zz", dt.date(2014, 6, 1))]


def brute_chain(log, registry, runs, window=7, min_days=3, new_days=5, arrived_by_run=False):
    """The chained runs, one plain-Python loop per date."""
    reg = list(registry)
    counts, snapshots, registries = {}, {}, {}
    for r in runs:
        midnight = dt.datetime(r.year, r.month, r.day)
        days = {}
        for d, u, _c, _dev, arr in log:
            try:
                day = dt.datetime.strptime(str(d), "%Y%m%d").date() if d is not None and len(str(d)) == 8 else None
            except ValueError:
                day = None
            if day is None or not (r - dt.timedelta(days=window) < day < r):
                continue
            if arrived_by_run and not arr < midnight:
                continue
            days.setdefault(u, set()).add(day)
        by_user = {}
        for ru, b in reg:
            by_user.setdefault(ru, []).append(b)
        snap = []
        for u, ds in days.items():
            births = by_user.get(u, []) if u is not None else []
            if not births:
                snap.append((u, "N", False))
            for b in births:
                new = b is None or (r - b).days < new_days
                snap.append((u, "N" if new else ("A" if len(ds) >= min_days else "D"), True))
        added = [(u, r) for u, s, p in snap if s == "N" and not p]
        reg = [(u, b if b is not None else r) for u, b in reg] + added
        snapshots[r] = Counter((u, s) for u, s, _ in snap)
        counts[r] = Counter(s for u, s, _ in snap if u is not None)
        registries[r] = Counter(reg)
    return counts, snapshots, registries


@pytest.fixture()
def inputs(spark):
    log = spark.createDataFrame(LOG, LOG_SCHEMA)
    reg = spark.createDataFrame(REGISTRY, "user_id string, birthdate date")
    cal = spark.createDataFrame([(i, d, 7, 3, 5) for i, d in enumerate(RUN_DATES)], CALENDAR_SCHEMA)
    return log, reg, cal


def _spark_counts(store):
    counts = store.read(plan.COUNTS).collect()
    out = {}
    for r in counts:
        out.setdefault(dt.date.fromisoformat(r.key), Counter())[r.state] += r.n_users
    return out


@pytest.mark.parametrize("arrived_by_run", [False, True])
def test_chain_matches_brute_force(spark, scratch, inputs, arrived_by_run):
    log, reg, cal = inputs
    store = RunStore(spark, scratch)
    plan.run_history(spark, log, reg, cal, store, arrived_by_run=arrived_by_run)
    want_counts, want_snaps, want_regs = brute_chain(LOG, REGISTRY, RUN_DATES, arrived_by_run=arrived_by_run)
    got = _spark_counts(store)
    assert {d: c for d, c in got.items() if c} == {d: +c for d, c in want_counts.items() if +c}
    for r in RUN_DATES:
        snap = store.read(plan.SNAPSHOT, [r.isoformat()]).collect()
        assert Counter((x.user_id, x.state) for x in snap) == want_snaps[r]
        regs = plan.registry_as_of(store, r).collect()
        assert Counter((x.user_id, x.birthdate) for x in regs) == want_regs[r]


def test_resume_skips_completed_dates(spark, scratch, inputs):
    log, reg, cal = inputs
    store = RunStore(spark, scratch)
    first = plan.run_history(spark, log, reg, cal.where(F.col("as_of") <= F.lit(RUN_DATES[2])), store)
    full = plan.run_history(spark, log, reg, cal, store)
    assert [c.attempt for c in full[:3]] == [c.attempt for c in first]
    fresh = RunStore(spark, scratch + "/fresh")
    plan.run_history(spark, log, reg, cal, fresh)
    assert _spark_counts(store) == _spark_counts(fresh)


def test_rerun_replaces_a_date_and_everything_after(spark, scratch, inputs):
    log, reg, cal = inputs
    store = RunStore(spark, scratch)
    before = plan.run_history(spark, log, reg, cal, store)
    after = plan.run_history(spark, log, reg, cal, store, rerun_from=RUN_DATES[3])
    assert [c.attempt for c in after[:3]] == [c.attempt for c in before[:3]]
    assert all(a.attempt != b.attempt for a, b in zip(after[3:], before[3:]))
    assert after[4].based_on == after[3].attempt
    again = plan.run_history(spark, log, reg, cal, store)
    assert [c.attempt for c in again] == [c.attempt for c in after]


def test_failed_run_keeps_the_previous_registry(spark, scratch, inputs):
    log, reg, cal = inputs
    store = RunStore(spark, scratch)
    done = plan.run_history(spark, log, reg, cal.where(F.col("as_of") <= F.lit(RUN_DATES[1])), store)
    broken = log.withColumn("user_id", F.raise_error(F.lit("collector outage")))
    with pytest.raises(Exception):
        plan.run_history(spark, broken, reg, cal, store)
    assert max(store.commits()) == RUN_DATES[1].isoformat()
    kept = Counter((r.user_id, r.birthdate) for r in plan.registry_as_of(store, RUN_DATES[1]).collect())
    assert kept == brute_chain(LOG, REGISTRY, RUN_DATES[:2])[2][RUN_DATES[1]]
    assert store.commits()[RUN_DATES[1].isoformat()].attempt == done[1].attempt
    resumed = plan.run_history(spark, log, reg, cal, store)
    assert [c.attempt for c in resumed[:2]] == [c.attempt for c in done]


def test_chain_matches_brute_force_on_the_sample_tables(spark, scratch, data_root):
    import os

    from lifespark.sources import tables as tb

    data_dir = os.path.join(data_root, "sf0.001")
    log, cal = tb.play_log(spark, data_dir), tb.run_calendar(spark, data_dir)
    reg = tb.registry(spark, data_dir)
    store = RunStore(spark, scratch)
    plan.run_history(spark, log, reg, cal, store)
    dates = [r.as_of for r in cal.orderBy("as_of").collect()]
    want_counts, _, want_regs = brute_chain(
        [tuple(r) for r in log.collect()], [tuple(r) for r in reg.collect()], dates
    )
    assert {d: c for d, c in _spark_counts(store).items() if c} == {d: +c for d, c in want_counts.items() if +c}
    last = dates[-1]
    regs = plan.registry_as_of(store, last).collect()
    assert Counter((x.user_id, x.birthdate) for x in regs) == want_regs[last]


def test_resume_with_one_pending_date(spark, scratch, inputs):
    log, reg, cal = inputs
    store = RunStore(spark, scratch)
    plan.run_history(spark, log, reg, cal.where(F.col("as_of") < F.lit(RUN_DATES[-1])), store)
    plan.run_history(spark, log, reg, cal, store)
    want_counts, _, want_regs = brute_chain(LOG, REGISTRY, RUN_DATES)
    assert {d: c for d, c in _spark_counts(store).items() if c} == {d: +c for d, c in want_counts.items() if +c}
    last = plan.registry_as_of(store, RUN_DATES[-1]).collect()
    assert Counter((x.user_id, x.birthdate) for x in last) == want_regs[RUN_DATES[-1]]


def brute_transitions(snapshots, dates):
    """Transition counts between consecutive dates of brute-force snapshots:
    full outer match on non-null users, keep rule, label, count."""
    out = {}
    for prev, cur in zip(dates, dates[1:]):
        old, new = list(snapshots[prev].elements()), list(snapshots[cur].elements())
        pairs, matched = [], set()
        for old_user, old_state in old:
            partners = [j for j, (u, _) in enumerate(new) if old_user is not None and u == old_user]
            matched.update(partners)
            pairs += [(old_state, new[j][1]) for j in partners] or [(old_state, None)]
        pairs += [(None, state) for j, (_, state) in enumerate(new) if j not in matched]
        counts = Counter()
        for old_state, new_state in pairs:
            if old_state is None or (new_state is not None and old_state != new_state):
                label = None if new_state is None else (old_state or "-") + new_state
                counts[label] += 0 if label is None else 1
        out[cur] = counts
    return out


def test_chain_transitions_match_brute_force(spark, scratch, inputs):
    from lifespark.operators.transitions import transitions_by_date

    log, reg, cal = inputs
    store = RunStore(spark, scratch)
    plan.run_history(spark, log, reg, cal, store)
    snaps = store.read(plan.SNAPSHOT).select(F.to_date("key").alias("as_of"), "user_id", "state")
    got = {}
    for r in transitions_by_date(snaps, cal).collect():
        got.setdefault(r.as_of, Counter())[r.transition] += r.n_users
    _, want_snaps, _ = brute_chain(LOG, REGISTRY, RUN_DATES)
    want = brute_transitions(want_snaps, RUN_DATES)
    assert {d: +c for d, c in got.items() if +c} == {d: +c for d, c in want.items() if +c}


def test_chain_matches_brute_force_on_the_odd_tables(spark, scratch, data_root):
    import os

    from lifespark.sources import tables as tb

    data_dir = os.path.join(data_root, "odd")
    log, cal = tb.play_log(spark, data_dir), tb.run_calendar(spark, data_dir)
    reg = tb.registry(spark, data_dir)
    store = RunStore(spark, scratch)
    plan.run_history(spark, log, reg, cal, store)
    dates = [r.as_of for r in cal.orderBy("as_of").collect()]
    want_counts, _, want_regs = brute_chain(
        [tuple(r) for r in log.collect()], [tuple(r) for r in reg.collect()], dates
    )
    assert {d: c for d, c in _spark_counts(store).items() if c} == {d: +c for d, c in want_counts.items() if +c}
    last = dates[-1]
    regs = plan.registry_as_of(store, last).collect()
    assert Counter((x.user_id, x.birthdate) for x in regs) == want_regs[last]


QUIET = {"first": [(20150110, "kai")], "middle": [(20150102, "kai"), (20150114, "kai")], "last": [(20150102, "kai")], "all": []}


@pytest.mark.parametrize("days", QUIET.values(), ids=QUIET)
def test_chain_passes_over_quiet_windows(spark, scratch, days):
    """Made-up logs with no activity in some runs' 3-day windows."""
    rows = [(d, u, "P", "a", _arrived(d % 100)) for d, u in days]
    cal = spark.createDataFrame([(i, d, 3, 1, 5) for i, d in enumerate(RUN_DATES)], CALENDAR_SCHEMA)
    reg = spark.createDataFrame([], "user_id string, birthdate date")
    store = RunStore(spark, scratch)
    plan.run_history(spark, spark.createDataFrame(rows, LOG_SCHEMA), reg, cal, store)
    want, _, want_regs = brute_chain(rows, [], RUN_DATES, window=3, min_days=1)
    found = store.read(plan.COUNTS, schema=plan.SCHEMAS[plan.COUNTS]).collect()
    assert {(r.key, r.state): r.n_users for r in found} == {(d.isoformat(), s): n for d, c in want.items() for s, n in c.items()}
    left = plan.registry_as_of(store, RUN_DATES[-1]).collect()
    assert Counter((r.user_id, r.birthdate) for r in left) == want_regs[RUN_DATES[-1]]


def test_removing_a_date_reruns_the_later_ones(spark, scratch, inputs):
    log, reg, cal = inputs
    store = RunStore(spark, scratch)
    before = plan.run_history(spark, log, reg, cal, store)
    fewer = cal.where(F.col("as_of") != F.lit(RUN_DATES[2]))
    after = plan.run_history(spark, log, reg, fewer, store)
    assert [c.attempt for c in after[:2]] == [c.attempt for c in before[:2]]
    kept = [d for d in RUN_DATES if d != RUN_DATES[2]]
    want = brute_chain(LOG, REGISTRY, kept)[1]
    for c, d in zip(after, kept):
        got = store.read(plan.SNAPSHOT, [c.key]).collect()
        assert Counter((r.user_id, r.state) for r in got) == want[d]
