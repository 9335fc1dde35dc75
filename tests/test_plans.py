"""Plan shape: filters reach the Parquet scan, scans read only the needed
columns, no job runs Python per row and no join pairs every row with
every row."""

import datetime as dt
import os

import pytest

from lifespark.jobs import activity, snapshots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, data_root):
    plan = _plan(activity.filter_trailing_window(spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThan(dt,20150105)" in plan and "LessThan(dt,20150112)" in plan


def test_counts_read_only_needed_columns(spark, data_root):
    plan = _plan(activity.event_counts(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<dt:int,user_id:string>" in plan


def test_snapshot_dates_filter_at_the_scan(spark, data_root):
    plan = _plan(snapshots.state_changes(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters" in plan and "ReadSchema: struct<as_of:int,user_id:string,state:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        activity.event_counts, activity.active_days, activity.daily_code_mix, activity.top_users_by_events,
        activity.multi_device_days, snapshots.transition_matrix_all_runs, snapshots.state_tenure,
        snapshots.returning_users,
        
    ],
)
def test_no_python_evaluation_or_pairwise_joins(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_registry_rows_without_a_user_stay_out_of_the_join(spark):
    from lifespark.operators.lifecycle import update_registry

    registry = spark.createDataFrame([("a", None)], "user_id string, birthdate date")
    snap = spark.createDataFrame([("a", "N", True)], "user_id string, state string, paired boolean")
    plan = _plan(update_registry(registry, snap, 20150112))
    assert "Union" in plan and "isnotnull(user_id" in plan


def test_chain_activity_scan_is_cut_to_the_run_windows(spark, data_root):
    from lifespark.plans.lifecycle import calendar_runs, window_activity_by_run
    from lifespark.sources import tables as tb

    data_dir = os.path.join(data_root, "sf0.01")
    cal = tb.run_calendar(spark, data_dir)
    runs = calendar_runs(cal)
    plan = _plan(window_activity_by_run(tb.play_log(spark, data_dir), cal, runs=runs[3:5]))
    # Runs on 12 and 15 January with 7-day windows see 6 to 14 January.
    assert "GreaterThan(dt,20150105)" in plan and "LessThan(dt,20150115)" in plan


def test_the_day_of_a_feed_file_is_not_parsed_for_every_run(spark):
    from lifespark.plans.ingest import scheduled_files

    names = {"20141201": 3, "20150102": 3, "20150103": 6, "20150105": 6, "20150106": None, "20150132": None}
    lines = spark.createDataFrame([(f"incoming/{d}/a.csv",) for d in names] + [("a.csv",)], "feed_file string")
    dates = spark.createDataFrame([(dt.date(2015, 1, 3),), (dt.date(2015, 1, 6),), (None,)], "as_of date")
    found = scheduled_files(lines, dates)
    assert {r.feed_file[9:17]: r.run.day for r in found.collect()} == {d: run for d, run in names.items() if run}
    assert _plan(found).count("regexp_extract") <= 4


@pytest.mark.parametrize("job", [activity.duplicate_activity_rows, activity.multi_device_days])
def test_rows_are_dealt_out_before_they_are_grouped(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    exchange = plan.index("REPARTITION_BY_NUM")
    assert plan.count("Exchange ") == 1 and plan.rindex("Aggregate(keys=") < exchange


def test_state_changes_keep_no_row_per_user_and_date(spark):
    from lifespark.streaming.states import daily_changes

    days = spark.createDataFrame([("ann", dt.date(2015, 1, 5))], "user_id string, day date")
    changes = daily_changes(days, [dt.date(2015, 1, 6), dt.date(2015, 1, 12)])
    grouped = [line for line in _plan(changes).splitlines() if "Aggregate(keys=" in line]
    assert grouped and all("block" in line for line in grouped)
    assert sorted(map(tuple, changes.collect())) == [
        (dt.date(2015, 1, 6), "ann", None, "D"), (dt.date(2015, 1, 12), "ann", "D", None),
    ]


def test_clean_log_deals_rows_out_before_repeats_go(spark, scratch):
    from lifespark.plans import ingest
    from lifespark.sinks.store import RunStore
    from tests.builders import log_df, log_rows

    plans = []

    class Store(RunStore):
        def write(self, df, table, *args, **kwargs):
            plans.append((table, _plan(df)))
            return super().write(df, table, *args, **kwargs)

    ingest.clean_log(Store(spark, scratch), log_df(spark, log_rows({"ann": [1, 1, 2]})))
    plan = dict(plans)[ingest.ACTIVITY]
    assert plan.rindex("Aggregate(keys=") < plan.index("REPARTITION_BY_NUM")
