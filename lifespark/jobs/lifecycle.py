"""Jobs of the dated lifecycle run: labels, registry, counts and history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifespark.functions.dates import as_date
from lifespark.functions.delimiters import TAB
from lifespark.functions.render import render_line
from lifespark.jobs.params import ACTIVE_MINUTES, AS_OF, MIN_DAYS, NEW_DAYS, WINDOW_DAYS, WINDOW_ROWS, sql_date
from lifespark.operators import activity as act
from lifespark.operators import lifecycle as lc
from lifespark.operators import registry as reg_ops
from lifespark.operators.runs import outcomes
from lifespark.plans.lifecycle import (
    ARRIVAL_EFFECT,
    COUNTS,
    PLAYTIME_SNAPSHOT,
    REGISTRY,
    SCHEMAS,
    SNAPSHOT,
    TRANSITION_TEXT,
    TRANSITIONS,
    Run,
    registry_as_of,
    registry_history,
    registry_text_run,
    run_by_playtime,
    run_with_arrivals,
)
from lifespark.plans.lifecycle import dated_run as run_date
from lifespark.plans.lifecycle import lifecycle_run as run_lifecycle
from lifespark.plans.lifecycle import run_history as chain
from lifespark.session import work_path
from lifespark.sinks.store import RunStore, new_attempt
from lifespark.sources import tables as tb

STANDARD_RUN = Run(AS_OF, WINDOW_DAYS, MIN_DAYS, NEW_DAYS)

# DuckDB: the standard run's rows with their window days, birthdate, age and new flag.
LIFECYCLE_ROWS_SQL = f"""
WITH per AS (SELECT user_id, count(DISTINCT d) AS active_days FROM {WINDOW_ROWS} GROUP BY user_id),
reg AS (SELECT user_id, {sql_date('birthdate')} AS b FROM birthdates)
SELECT per.user_id,
       CASE WHEN reg.b IS NULL OR DATE '2015-01-12' - reg.b < 5 THEN 'N'
            WHEN per.active_days >= 3 THEN 'A' ELSE 'D' END AS state,
       per.active_days, reg.b AS birthdate,
       CAST(DATE '2015-01-12' - reg.b AS INTEGER) AS age_days,
       reg.b IS NULL OR DATE '2015-01-12' - reg.b < 5 AS is_new
FROM per LEFT JOIN reg ON per.user_id = reg.user_id
"""


def _standard_run(spark: SparkSession, data_dir: str) -> tuple[RunStore, str]:
    store = RunStore(spark, work_path(spark, "lifecycle_run"))
    commit = run_lifecycle(store, tb.play_log(spark, data_dir), tb.registry(spark, data_dir), STANDARD_RUN)
    return store, commit.attempt


def lifecycle_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard date, write snapshot, registry and counts, and
    return the stored snapshot."""
    store, attempt = _standard_run(spark, data_dir)
    return spark.read.parquet(store.path(SNAPSHOT, STANDARD_RUN.key, attempt)).select("user_id", "state")


LIFECYCLE_RUN_SQL = f"SELECT user_id, state FROM ({LIFECYCLE_ROWS_SQL})"


def lifecycle_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard date and return the stored state counts."""
    store, attempt = _standard_run(spark, data_dir)
    return spark.read.parquet(store.path(COUNTS, STANDARD_RUN.key, attempt))


LIFECYCLE_STATE_COUNTS_SQL = f"SELECT state, count(user_id) AS n_users FROM ({LIFECYCLE_ROWS_SQL}) GROUP BY state"


def lifecycle_registry_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard date and return the stored updated registry."""
    store, attempt = _standard_run(spark, data_dir)
    return spark.read.parquet(store.path(REGISTRY, STANDARD_RUN.key, attempt))


LIFECYCLE_REGISTRY_UPDATE_SQL = f"""
WITH s AS (SELECT user_id FROM ({LIFECYCLE_ROWS_SQL}) WHERE state = 'N'),
r AS (SELECT user_id, {sql_date('birthdate')} AS b, 1 AS present FROM birthdates)
SELECT CASE WHEN r.present IS NOT NULL THEN r.user_id ELSE s.user_id END AS user_id,
       CASE WHEN r.present IS NOT NULL AND r.b IS NOT NULL THEN r.b ELSE DATE '2015-01-12' END AS birthdate
FROM r FULL OUTER JOIN s ON r.user_id = s.user_id
"""


def registry_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard date and write its registry as comma-delimited text
    with ``yyyyMMdd`` dates; returns the lines written."""
    store = RunStore(spark, work_path(spark, "registry_text"))
    lines = registry_text_run(store, tb.play_log(spark, data_dir), tb.registry(spark, data_dir), STANDARD_RUN)
    return lines.select(F.col("line").cast("string").alias("line"))


REGISTRY_TEXT_EXPORT_SQL = (
    f"SELECT coalesce(user_id, '') || ',' || strftime(birthdate, '%Y%m%d') AS line "
    f"FROM ({LIFECYCLE_REGISTRY_UPDATE_SQL})"
)


def dated_run(
    spark: SparkSession,
    data_dir: str,
    as_of=AS_OF,
    window_days: int = WINDOW_DAYS,
    min_days: int = MIN_DAYS,
    new_days: int = NEW_DAYS,
    store: str | None = None,
) -> DataFrame:
    """Run one date end to end: users per state and per transition since the
    previous snapshot. Runs that share a ``store`` folder carry on from each
    other; without one the run gets a fresh folder."""
    outputs = RunStore(spark, store or work_path(spark, "dated_run"))
    run = Run(as_date(as_of), int(window_days), int(min_days), int(new_days))
    commit = run_date(
        outputs, tb.play_log(spark, data_dir), tb.registry(spark, data_dir), tb.snapshots(spark, data_dir), run
    )

    def counted(table: str, kind: str, label: str) -> DataFrame:
        rows = spark.read.parquet(outputs.path(table, run.key, commit.attempt))
        return rows.select(F.lit(kind).alias("kind"), F.col(label).alias("label"), "n_users")

    return counted(COUNTS, "state", "state").unionByName(counted(TRANSITIONS, "transition", "transition"))


DATED_RUN_SQL = f"""
WITH n AS (SELECT user_id, state FROM ({LIFECYCLE_ROWS_SQL})),
o AS (SELECT user_id, state FROM state_snapshots
      WHERE as_of = (SELECT max(as_of) FROM state_snapshots
                     WHERE {sql_date('as_of')} < DATE '2015-01-12'))
SELECT 'state' AS kind, state AS label, count(user_id) AS n_users FROM n GROUP BY state
UNION ALL
SELECT 'transition', label, count(label)
FROM (SELECT coalesce(o.state, '-') || n.state AS label FROM o FULL OUTER JOIN n ON o.user_id = n.user_id
      WHERE o.state IS NULL OR (n.state IS NOT NULL AND o.state <> n.state))
GROUP BY label
"""


def lifecycle_run_with_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard run over rows that had arrived by its date, beside the
    states that the complete log gives."""
    store = RunStore(spark, work_path(spark, "lifecycle_run_with_arrivals"))
    commit = run_with_arrivals(store, tb.play_log(spark, data_dir), tb.registry(spark, data_dir), STANDARD_RUN)
    rows = spark.read.parquet(store.path(ARRIVAL_EFFECT, commit.key, commit.attempt))
    return rows.select("user_id", "state", "full_state", "missed_rows")


LIFECYCLE_RUN_WITH_ARRIVALS_SQL = f"""
WITH per AS (
  SELECT user_id, count(DISTINCT d) AS days,
         count(DISTINCT d) FILTER (WHERE epoch_us(arrived) < epoch_us(TIMESTAMP '2015-01-12')) AS timely,
         count(*) FILTER (WHERE epoch_us(arrived) >= epoch_us(TIMESTAMP '2015-01-12')) AS missed_rows
  FROM {WINDOW_ROWS} GROUP BY user_id),
reg AS (SELECT user_id, {sql_date('birthdate')} AS b FROM birthdates),
j AS (SELECT per.*, reg.b IS NULL OR DATE '2015-01-12' - reg.b < 5 AS is_new
      FROM per LEFT JOIN reg ON per.user_id = reg.user_id)
SELECT user_id,
       CASE WHEN timely = 0 THEN NULL WHEN is_new THEN 'N' WHEN timely >= 3 THEN 'A' ELSE 'D' END AS state,
       CASE WHEN is_new THEN 'N' WHEN days >= 3 THEN 'A' ELSE 'D' END AS full_state,
       missed_rows
FROM j
"""


def lifecycle_run_by_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label users by time played: a day counts as active from ten minutes."""
    store = RunStore(spark, work_path(spark, "lifecycle_run_by_playtime"))
    sessions = tb.read_table(spark, data_dir, tb.PLAY_SESSIONS).select("user_id", "started", "ended")
    commit = run_by_playtime(store, sessions, tb.registry(spark, data_dir), STANDARD_RUN, ACTIVE_MINUTES)
    return spark.read.parquet(store.path(PLAYTIME_SNAPSHOT, commit.key, commit.attempt))


# DuckDB: every minute-precise session is laid out minute by minute, so that
# covered time is a count of distinct minutes.
LIFECYCLE_RUN_BY_PLAYTIME_SQL = f"""
WITH s AS (
  SELECT user_id, greatest(epoch_us(started) // 60000000, epoch_us(TIMESTAMP '2015-01-06') // 60000000) AS lo,
         least(epoch_us(ended) // 60000000, epoch_us(TIMESTAMP '2015-01-12') // 60000000) AS hi
  FROM play_sessions WHERE ended > started),
m AS (SELECT DISTINCT user_id, unnest(range(lo, hi)) AS minute FROM s WHERE lo < hi),
days AS (SELECT user_id, minute // 1440 AS day, count(*) AS n FROM m GROUP BY ALL),
per AS (SELECT user_id, count(*) FILTER (WHERE n >= 10) AS active_days, CAST(sum(n) AS DOUBLE) AS minutes
        FROM days GROUP BY user_id),
reg AS (SELECT user_id, {sql_date('birthdate')} AS b FROM birthdates)
SELECT per.user_id,
       CASE WHEN reg.b IS NULL OR DATE '2015-01-12' - reg.b < 5 THEN 'N'
            WHEN per.active_days >= 3 THEN 'A' ELSE 'D' END AS state,
       per.active_days, per.minutes
FROM per LEFT JOIN reg ON per.user_id = reg.user_id
"""


def activity_with_birthdate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window users paired with their registry rows, age and new flag."""
    users = act.window_days_per_user(tb.play_log(spark, data_dir), AS_OF, WINDOW_DAYS)
    rows = lc.with_birthdate(users, tb.registry(spark, data_dir), AS_OF, NEW_DAYS)
    return rows.select("user_id", "active_days", "birthdate", "age_days", "is_new")


ACTIVITY_WITH_BIRTHDATE_SQL = (
    f"SELECT user_id, active_days, birthdate, age_days, is_new FROM ({LIFECYCLE_ROWS_SQL})"
)


def split_and_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window users routed into independent new/busy/quiet buckets."""
    return lc.split_buckets(activity_with_birthdate(spark, data_dir), MIN_DAYS)


SPLIT_AND_UNION_SQL = f"""
SELECT user_id, 'new' AS bucket FROM ({LIFECYCLE_ROWS_SQL}) WHERE is_new
UNION ALL SELECT user_id, 'busy' FROM ({LIFECYCLE_ROWS_SQL}) WHERE active_days >= 3
UNION ALL SELECT user_id, 'quiet' FROM ({LIFECYCLE_ROWS_SQL}) WHERE active_days < 3
"""


def active_dormant_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry-free A/D labelling of the standard window; writes the
    snapshot and the counts and returns the stored snapshot."""
    labels = lc.classify_by_days(tb.play_log(spark, data_dir), AS_OF, WINDOW_DAYS, MIN_DAYS)
    root = work_path(spark, "active_dormant_run")
    labels.write.parquet(f"{root}/snapshot")
    snap = spark.read.parquet(f"{root}/snapshot")
    lc.state_counts(snap).write.parquet(f"{root}/counts")
    return snap


def user_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row with its age at the standard date."""
    return reg_ops.user_ages(tb.registry(spark, data_dir), AS_OF, NEW_DAYS)


USER_AGE_DAYS_SQL = f"""
SELECT user_id, b AS birthdate, CAST(DATE '2015-01-12' - b AS INTEGER) AS age_days,
       b IS NULL OR DATE '2015-01-12' - b < 5 AS is_new
FROM (SELECT user_id, {sql_date('birthdate')} AS b FROM birthdates)
"""


def registry_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per valid birthdate."""
    return reg_ops.cohort_sizes(tb.registry(spark, data_dir))


REGISTRY_COHORT_SIZES_SQL = f"""
SELECT b AS birthdate, count(DISTINCT user_id) AS n_users
FROM (SELECT user_id, {sql_date('birthdate')} AS b FROM birthdates)
WHERE user_id IS NOT NULL AND b IS NOT NULL GROUP BY b
"""


def registry_duplicates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with several registry rows."""
    return reg_ops.duplicates_audit(tb.read_table(spark, data_dir, tb.BIRTHDATES))


REGISTRY_DUPLICATES_AUDIT_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT birthdate) AS n_dates, count(DISTINCT birthdate) > 1 AS conflicting
FROM birthdates WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
"""


def _history(spark: SparkSession, data_dir: str, arrived_by_run: bool = False) -> RunStore:
    store = RunStore(spark, work_path(spark, "run_history"))
    chain(
        spark,
        tb.play_log(spark, data_dir),
        tb.registry(spark, data_dir),
        tb.run_calendar(spark, data_dir),
        store,
        arrived_by_run=arrived_by_run,
    )
    return store


def _history_counts(store: RunStore) -> DataFrame:
    counts = store.read(COUNTS, schema=SCHEMAS[COUNTS])
    return counts.select(F.to_date("key").alias("as_of"), "state", "n_users")


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain every scheduled run from the stored registry; state counts of
    every date."""
    return _history_counts(_history(spark, data_dir))


def run_history_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`run_history`, each run seeing only rows that had arrived
    by its date."""
    return _history_counts(_history(spark, data_dir, arrived_by_run=True))


def run_history_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry left by the last scheduled run of the chain."""
    store = _history(spark, data_dir)
    return registry_as_of(store, max(store.commits()))


def registry_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of all scheduled runs, each with the runs that wrote and replaced it."""
    return registry_history(_history(spark, data_dir))


def run_history_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition counts between consecutive runs of the chain; each date's
    counts are also written as tab-delimited text under its date."""
    from lifespark.operators.transitions import transitions_by_date

    store = _history(spark, data_dir)
    snaps = store.read(SNAPSHOT, schema=SCHEMAS[SNAPSHOT]).select(F.to_date("key").alias("as_of"), "user_id", "state")
    attempt = new_attempt()
    path = f"{store.root}/{TRANSITIONS}/attempt={attempt}"
    transitions_by_date(snaps, tb.run_calendar(spark, data_dir)).write.parquet(path)
    counts = spark.read.parquet(path)
    rendered = counts.select("as_of", render_line(counts, TAB, ["n_users", "transition"]).cast("string").alias("value"))
    rendered.write.partitionBy("as_of").text(f"{store.root}/{TRANSITION_TEXT}/attempt={attempt}")
    return counts


def state_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scheduled run and state, the users who played again before
    the next run."""
    store = _history(spark, data_dir)
    snaps = store.read(SNAPSHOT, schema=SCHEMAS[SNAPSHOT]).select(F.to_date("key").alias("as_of"), "user_id", "state")
    return outcomes(snaps, tb.play_log(spark, data_dir), tb.run_calendar(spark, data_dir))
