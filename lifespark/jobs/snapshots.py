"""Jobs over the archived state snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifespark.functions.delimiters import TAB
from lifespark.jobs.lifecycle import LIFECYCLE_ROWS_SQL, STANDARD_RUN
from lifespark.jobs.params import NEW_SNAPSHOT, OLD_SNAPSHOT, sql_date
from lifespark.operators import snapshots as snap_ops
from lifespark.operators import transitions as tr
from lifespark.operators.lifecycle import classify
from lifespark.session import work_path
from lifespark.sinks.text import export_text
from lifespark.sources import tables as tb

AS_OF_SQL = sql_date("as_of")


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    snaps = tb.snapshots(spark, data_dir)
    old = snaps.where(F.col("as_of") == F.lit(OLD_SNAPSHOT)).select("user_id", "state")
    new = snaps.where(F.col("as_of") == F.lit(NEW_SNAPSHOT)).select("user_id", "state")
    return old, new


# DuckDB: kept candidates of the standard diff (old 9 January, new 12 January).
KEPT_SQL = """
SELECT o.user_id AS old_user, o.state AS old_state, n.user_id AS new_user, n.state AS new_state
FROM (SELECT user_id, state FROM state_snapshots WHERE as_of = 20150109) o
FULL OUTER JOIN (SELECT user_id, state FROM state_snapshots WHERE as_of = 20150112) n ON o.user_id = n.user_id
WHERE o.state IS NULL OR (n.state IS NOT NULL AND o.state <> n.state)
"""
LABEL_SQL = "(coalesce(old_state, '-') || new_state)"


def state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who arrived or changed state between the standard snapshots."""
    return tr.state_changes(*_pair(spark, data_dir))


STATE_CHANGES_SQL = (
    f"SELECT coalesce(new_user, old_user) AS user_id, old_state, new_state, {LABEL_SQL} AS transition "
    f"FROM ({KEPT_SQL})"
)


def transition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per transition between the standard snapshots, count first;
    also written as tab-delimited text."""
    path = work_path(spark, "transition_report")
    tr.transition_counts(*_pair(spark, data_dir)).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    export_text(counts, f"{path}/text", "\\t")
    return counts


TRANSITION_REPORT_SQL = (
    f"SELECT count(transition) AS n_users, transition FROM (SELECT {LABEL_SQL} AS transition FROM ({KEPT_SQL})) "
    f"GROUP BY transition"
)


def export_transition_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard transition counts as tab-delimited lines."""
    from lifespark.sinks.text import text_lines

    counts = tr.transition_counts(*_pair(spark, data_dir))
    return text_lines(counts, None).select(F.col("line").cast("string").alias("line"))


EXPORT_TRANSITION_LINES_SQL = (
    f"SELECT CAST(n_users AS VARCHAR) || chr({TAB}) || coalesce(transition, '') AS line "
    f"FROM ({TRANSITION_REPORT_SQL})"
)


def render_rows_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept candidates of the standard diff printed as bracketed tuples."""
    return tr.console_lines(*_pair(spark, data_dir))


RENDER_ROWS_CONSOLE_SQL = (
    "SELECT '(' || coalesce(old_user, '') || ',' || coalesce(old_state, '') || ',' || coalesce(new_user, '') "
    f"|| ',' || coalesce(new_state, '') || ')' AS line FROM ({KEPT_SQL})"
)


def departed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in the older standard snapshot and not in the newer one."""
    return snap_ops.departed(*_pair(spark, data_dir))


DEPARTED_USERS_SQL = """
SELECT user_id, min(state) AS last_state FROM state_snapshots o
WHERE as_of = 20150109 AND user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM state_snapshots n WHERE n.as_of = 20150112 AND n.user_id = o.user_id)
GROUP BY user_id
"""


def latest_prior_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest archived date before the standard run date."""
    return snap_ops.latest_prior(tb.snapshots(spark, data_dir), STANDARD_RUN.as_of)


LATEST_PRIOR_SNAPSHOT_SQL = f"""
SELECT {AS_OF_SQL} AS as_of, user_id, state FROM state_snapshots
WHERE as_of = (SELECT max(as_of) FROM state_snapshots WHERE {AS_OF_SQL} < DATE '2015-01-12')
"""


def state_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per stored state for every archived date."""
    return snap_ops.counts_by_date(tb.snapshots(spark, data_dir))


STATE_COUNTS_BY_DATE_SQL = (
    f"SELECT {AS_OF_SQL} AS as_of, state, count(user_id) AS n_users FROM state_snapshots GROUP BY as_of, state"
)


def transition_matrix_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition counts between every pair of consecutive archived dates."""
    return tr.transitions_by_date(tb.snapshots(spark, data_dir))


TRANSITION_MATRIX_ALL_RUNS_SQL = f"""
WITH s AS (SELECT {AS_OF_SQL} AS as_of, user_id, state FROM state_snapshots),
d AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS prev FROM (SELECT DISTINCT as_of FROM s)),
o AS (SELECT d.as_of AS t, s.user_id, s.state FROM s JOIN d ON s.as_of = d.prev),
n AS (SELECT s.as_of AS t, s.user_id, s.state FROM s JOIN d ON s.as_of = d.as_of WHERE d.prev IS NOT NULL),
m AS (SELECT coalesce(o.t, n.t) AS as_of, o.state AS old_state, n.state AS new_state
      FROM o FULL OUTER JOIN n ON o.t = n.t AND o.user_id = n.user_id)
SELECT as_of, {LABEL_SQL} AS transition, count({LABEL_SQL}) AS n_users FROM m
WHERE old_state IS NULL OR (new_state IS NOT NULL AND old_state <> new_state)
GROUP BY as_of, transition
"""


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users back after missing the previous archived date."""
    return snap_ops.returning(tb.snapshots(spark, data_dir))


RETURNING_USERS_SQL = f"""
WITH d AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS idx FROM (SELECT DISTINCT {AS_OF_SQL} AS as_of FROM state_snapshots)),
u AS (SELECT DISTINCT s.user_id, d.as_of, d.idx FROM (SELECT {AS_OF_SQL} AS as_of, user_id FROM state_snapshots) s
      JOIN d ON s.as_of = d.as_of WHERE s.user_id IS NOT NULL),
l AS (SELECT user_id, as_of, idx, lag(idx) OVER (PARTITION BY user_id ORDER BY idx) AS prev FROM u)
SELECT as_of, user_id, idx - prev - 1 AS gap_runs FROM l WHERE prev < idx - 1
"""


def state_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive archived dates each user has held its latest state."""
    return snap_ops.tenure(tb.snapshots(spark, data_dir))


STATE_TENURE_SQL = f"""
WITH d AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS idx FROM (SELECT DISTINCT {AS_OF_SQL} AS as_of FROM state_snapshots)),
h AS (SELECT DISTINCT s.user_id, s.state, d.idx FROM (SELECT {AS_OF_SQL} AS as_of, user_id, state FROM state_snapshots) s
      JOIN d ON s.as_of = d.as_of WHERE s.user_id IS NOT NULL AND s.state IS NOT NULL),
g AS (SELECT user_id, state, idx, idx - row_number() OVER (PARTITION BY user_id, state ORDER BY idx) AS island FROM h),
r AS (SELECT user_id, state, max(idx) AS end_idx, count(*) AS runs FROM g GROUP BY user_id, state, island)
SELECT user_id, state, runs FROM r WHERE end_idx = (SELECT max(idx) FROM d)
"""


def user_lifecycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last archived date and dates per state."""
    return snap_ops.summary(tb.snapshots(spark, data_dir))


USER_LIFECYCLE_SUMMARY_SQL = f"""
SELECT user_id, min(d) AS first_seen, max(d) AS last_seen, count(DISTINCT d) AS n_dates,
       count(DISTINCT CASE WHEN state = 'N' THEN d END) AS n_new,
       count(DISTINCT CASE WHEN state = 'A' THEN d END) AS n_active,
       count(DISTINCT CASE WHEN state = 'D' THEN d END) AS n_dormant
FROM (SELECT {AS_OF_SQL} AS d, user_id, state FROM state_snapshots) WHERE user_id IS NOT NULL GROUP BY user_id
"""


def snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, user) pairs holding several archived rows."""
    return snap_ops.conflicts(tb.snapshots(spark, data_dir))


SNAPSHOT_CONFLICTS_SQL = f"""
SELECT {AS_OF_SQL} AS as_of, user_id, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)), []::VARCHAR[]) AS states
FROM state_snapshots WHERE user_id IS NOT NULL GROUP BY as_of, user_id HAVING count(*) >= 2
"""


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed archived rows, one per (date, user); malformed and
    conflicting rows are written to a quarantine with their reason."""
    clean, quarantine = snap_ops.validate(tb.snapshots(spark, data_dir))
    quarantine.write.parquet(work_path(spark, "snapshot_quarantine"))
    return clean


SNAPSHOT_VALIDATION_SQL = f"""
SELECT {AS_OF_SQL} AS as_of, user_id, min(state) AS state FROM state_snapshots
WHERE user_id IS NOT NULL AND state IN ('N', 'A', 'D')
GROUP BY as_of, user_id HAVING count(DISTINCT state) = 1
"""


def state_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive as one table of unbroken state periods per user, written
    and read back."""
    snaps = tb.snapshots(spark, data_dir)
    clean, _ = snap_ops.validate(snaps)
    path = work_path(spark, "state_history")
    snap_ops.periods(clean, snaps).write.parquet(path)
    return spark.read.parquet(path)


STATE_HISTORY_TABLE_SQL = f"""
WITH dates AS (SELECT d, row_number() OVER (ORDER BY d) AS i
               FROM (SELECT DISTINCT {AS_OF_SQL} AS d FROM state_snapshots) WHERE d IS NOT NULL),
held AS (SELECT user_id, state, d, i, i - row_number() OVER (PARTITION BY user_id, state ORDER BY i) AS island
         FROM ({SNAPSHOT_VALIDATION_SQL}) v JOIN dates ON v.as_of = dates.d),
runs AS (SELECT user_id, state, min(d) AS valid_from, max(i) AS last, count(*) AS n_dates
         FROM held GROUP BY user_id, state, island)
SELECT user_id, state, valid_from, dates.d AS valid_to, n_dates FROM runs LEFT JOIN dates ON dates.i = runs.last + 1
"""


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose archived standard-date states differ from the states
    recomputed from the log and the registry."""
    computed = classify(
        tb.play_log(spark, data_dir),
        tb.registry(spark, data_dir),
        STANDARD_RUN.as_of,
        STANDARD_RUN.window_days,
        STANDARD_RUN.min_days,
        STANDARD_RUN.new_days,
    )
    archived = tb.snapshots(spark, data_dir).where(F.col("as_of") == F.lit(STANDARD_RUN.as_of))

    def states(df: DataFrame, name: str) -> DataFrame:
        rows = df.where(F.col("user_id").isNotNull())
        return rows.groupBy("user_id").agg(F.array_sort(F.collect_set("state")).alias(name))

    both = states(archived, "archived_states").join(states(computed, "computed_states"), "user_id", "full")
    empty = F.array().cast("array<string>")
    out = both.select(
        "user_id",
        F.coalesce("archived_states", empty).alias("archived_states"),
        F.coalesce("computed_states", empty).alias("computed_states"),
    )
    return out.where(F.col("archived_states") != F.col("computed_states"))


SNAPSHOT_RECONCILIATION_SQL = f"""
WITH a AS (SELECT user_id, list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS s
           FROM state_snapshots WHERE as_of = 20150112 AND user_id IS NOT NULL GROUP BY user_id),
c AS (SELECT user_id, list_sort(list(DISTINCT state)) AS s FROM ({LIFECYCLE_ROWS_SQL})
      WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(a.user_id, c.user_id) AS user_id, coalesce(a.s, []::VARCHAR[]) AS archived_states,
       coalesce(c.s, []::VARCHAR[]) AS computed_states
FROM a FULL OUTER JOIN c ON a.user_id = c.user_id
WHERE coalesce(a.s, []::VARCHAR[]) <> coalesce(c.s, []::VARCHAR[])
"""


def export_snapshot_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived standard-date snapshot written with delimiter X."""
    raw = tb.read_table(spark, data_dir, tb.STATE_SNAPSHOTS)
    snap = raw.where(F.col("as_of") == 20150112).select("user_id", "state")
    lines = export_text(snap, work_path(spark, "snapshot_text"), "X")
    return lines.select(F.col("line").cast("string").alias("line"))


EXPORT_SNAPSHOT_TEXT_SQL = (
    "SELECT coalesce(user_id, '') || 'X' || coalesce(state, '') AS line FROM state_snapshots WHERE as_of = 20150112"
)


def export_user_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per user: the user, a tab and the bag of its archived
    ``(yyyymmdd, state)`` tuples in date order."""
    from lifespark.sinks.text import text_lines

    raw = tb.read_table(spark, data_dir, tb.STATE_SNAPSHOTS).where(F.col("user_id").isNotNull())
    bags = snap_ops.state_history(raw)
    lines = text_lines(bags, None)
    return lines.select(F.col("line").cast("string").alias("line"))


EXPORT_USER_STATE_HISTORY_SQL = """
SELECT user_id || chr(9) || '{' || string_agg('(' || CAST(as_of AS VARCHAR) || ',' || coalesce(state, '') || ')', ','
       ORDER BY as_of, state NULLS FIRST) || '}' AS line
FROM state_snapshots WHERE user_id IS NOT NULL GROUP BY user_id
"""


def transition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consecutive archived date pair and old state, how many users
    moved to each new state or left, and their share of that old state."""
    return tr.state_flows(tb.snapshots(spark, data_dir))


TRANSITION_SHARES_SQL = f"""
WITH s AS (SELECT {AS_OF_SQL} AS as_of, user_id, state FROM state_snapshots WHERE user_id IS NOT NULL),
d AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS prev FROM (SELECT DISTINCT {AS_OF_SQL} AS as_of FROM state_snapshots)),
o AS (SELECT d.as_of AS t, s.user_id, s.state FROM s JOIN d ON s.as_of = d.prev),
n AS (SELECT s.as_of AS t, s.user_id, s.state FROM s JOIN d ON s.as_of = d.as_of WHERE d.prev IS NOT NULL),
f AS (SELECT o.t AS as_of, o.state AS old_state, n.state AS new_state, count(*) AS n_users
      FROM o LEFT JOIN n ON o.t = n.t AND o.user_id = n.user_id GROUP BY 1, 2, 3)
SELECT as_of, old_state, new_state, n_users,
       n_users / sum(n_users) OVER (PARTITION BY as_of, old_state) AS share FROM f
"""
