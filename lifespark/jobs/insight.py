"""Jobs that tell how players' lifecycles go and what the runs leave."""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifespark.jobs.lifecycle import STANDARD_RUN
from lifespark.jobs.params import DT, sql_date
from lifespark.operators import histories, marks, players, playtime, sketches
from lifespark.operators import snapshots as snap_ops
from lifespark.operators.lifecycle import classify
from lifespark.plans import archive, ingest
from lifespark.plans.lifecycle import run_history, window_activity_by_run
from lifespark.session import work_path
from lifespark.sinks.store import RunStore, new_attempt
from lifespark.sources import tables as tb
from lifespark.streaming.common import stream_table
from lifespark.streaming.states import published_changes, state_changes_stream

# The calendar of active days is loaded in two parts: what had arrived by this date, and what came later.
SECOND_LOAD = _dt.datetime(2015, 3, 1, tzinfo=_dt.timezone.utc)
RERUN_DATES = 3
# Steps of the outlook, and the last dates that test it.
RUNS_AHEAD = 10
TEST_DATES = 3


def _store(spark: SparkSession, name: str) -> RunStore:
    return RunStore(spark, work_path(spark, name))


def _snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Well-formed archived states, and all archived rows for their dates."""
    snaps = tb.snapshots(spark, data_dir)
    return snap_ops.validate(snaps)[0], snaps


def activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days of every user and month as bits, from two loads of the log."""
    store, log = _store(spark, "activity_calendar"), tb.play_log(spark, data_dir)
    early = F.col("arrived") < F.lit(SECOND_LOAD)
    ingest.mark_days(store, log.where(early), "first")
    ingest.mark_days(store, log.where(~early), "later")
    return ingest.marked_days(store)


ACTIVITY_CALENDAR_SQL = f"""
SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS month, CAST(sum(1 << (day(d) - 1)) AS INTEGER) AS days
FROM (SELECT DISTINCT user_id, {DT} AS d FROM play_log) WHERE d IS NOT NULL GROUP BY 1, 2
"""


def label_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each window length and threshold foretells play before the next run."""
    return marks.calibration(tb.play_log(spark, data_dir), tb.run_calendar(spark, data_dir))


_RUNS = f"(SELECT {sql_date('as_of')} AS r, lead({sql_date('as_of')}) OVER (ORDER BY as_of) AS next, * FROM run_calendar)"
_DAYS = f"(SELECT DISTINCT user_id, {DT} AS d FROM play_log WHERE user_id IS NOT NULL AND {DT} IS NOT NULL)"
LABEL_CALIBRATION_SQL = f"""
WITH w AS (SELECT unnest([7, 14, 21, 28]) AS window_days),
u AS (SELECT w.window_days, r, next, user_id, count(*) AS n FROM w, {_RUNS} c JOIN {_DAYS} p ON p.d < r AND p.d > r - 28
      WHERE next IS NOT NULL AND p.d > r - w.window_days GROUP BY ALL),
b AS (SELECT DISTINCT r, user_id FROM {_RUNS} c JOIN {_DAYS} p ON p.d >= r AND p.d < next),
l AS (SELECT u.*, b.user_id IS NOT NULL AS back FROM u LEFT JOIN b ON u.r = b.r AND u.user_id = b.user_id),
g AS (SELECT window_days, unnest(range(1, window_days)) AS min_days FROM w)
SELECT g.window_days, CAST(min_days AS INTEGER), count(*) FILTER (n >= min_days), count(*) FILTER (n >= min_days AND back),
       count(*) FILTER (n < min_days), count(*) FILTER (n < min_days AND back)
FROM g LEFT JOIN l ON g.window_days = l.window_days GROUP BY 1, 2
"""


def approx_state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated moves between every two archived dates, from stored sketches."""
    store = _store(spark, "state_sketches")
    return sketches.state_moves(add_sketches(store, *_snapshots(spark, data_dir)))


def add_sketches(store: RunStore, clean: DataFrame, snaps: DataFrame) -> DataFrame:
    """Store summaries of the dates that have none yet; returns those of all dates."""
    dates = snaps.select("as_of").distinct()
    if store.commits():
        known = store.read("sketches", schema=sketches.SKETCHES).select("as_of")
        dates = dates.join(known, "as_of", "left_anti")
    attempt = new_attempt()
    store.write(sketches.date_sketches(clean, dates), "sketches", attempt, attempt)
    store.commit(attempt, attempt)
    return store.read("sketches", schema=sketches.SKETCHES).drop("key")


def respelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles that are spellings of one player, with the one the player goes by."""
    path = work_path(spark, "respelled_users")
    players.respelled(tb.play_log(spark, data_dir), tb.registry(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def activity_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many runs users stay active, by the month in which they became so."""
    calendar = tb.run_calendar(spark, data_dir)
    users = window_activity_by_run(tb.play_log(spark, data_dir), calendar).join(calendar.select("as_of", "min_days"), "as_of")
    active = users.where(F.col("user_id").isNotNull() & (F.col("active_days") >= F.col("min_days")))
    return histories.survival(active.select("as_of", "user_id"), calendar)


ACTIVITY_SURVIVAL_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (ORDER BY r) AS i, count(*) OVER () AS last FROM {_RUNS}),
a AS (SELECT i, r, last, user_id FROM c JOIN {_DAYS} p ON p.d < r AND p.d > r - window_days
      GROUP BY i, r, last, user_id, min_days HAVING count(*) >= min_days),
s AS (SELECT *, i - row_number() OVER (PARTITION BY user_id ORDER BY i) AS spell FROM a),
l AS (SELECT CAST(date_trunc('month', min(r)) AS DATE) AS cohort, min(i) AS start, count(*) AS runs, last FROM s GROUP BY user_id, spell, last),
k AS (SELECT cohort, runs, unnest(range(1, least(runs, last - start) + 1)) AS k FROM l),
t AS (SELECT cohort, k, count(*) AS n, count(*) FILTER (runs = k) AS lapsed FROM k GROUP BY 1, 2)
SELECT cohort, CAST(k AS INTEGER), n, lapsed, product(1 - lapsed / n) OVER (PARTITION BY cohort ORDER BY k) FROM t
"""


def state_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users expected in each state after the next ten runs.

    The same forecast from the dates before the last three is tested on those. Its
    mean error in users per state is written beside that of expecting no change.
    """
    clean, snaps = _snapshots(spark, data_dir)
    held = histories.held_states(clean, snaps).checkpoint()
    dates = snap_ops.date_index(snaps.where("as_of IS NOT NULL")).count()
    tested = min(TEST_DATES, max(dates - 2, 0))
    if tested:
        cut = dates - 1 - tested
        start = histories.states_at(held, cut, cut)
        errors = []
        for ahead, expected in enumerate(histories.outlook(start, histories.moves(held, cut), tested), 1):
            real = histories.states_at(held, cut + ahead, cut)
            errors.append((ahead, *(sum(abs(real[s] - guess[s]) for s in real) / len(real) for guess in (expected, start))))
        report = spark.createDataFrame(errors, "runs_ahead int, error double, error_without_change double")
        report.write.parquet(work_path(spark, "state_outlook_errors"))
    start = histories.states_at(held, dates - 1, dates - 1)
    expected = histories.outlook(start, histories.moves(held, dates - 1), RUNS_AHEAD)
    rows = [(i, s, n) for i, states in enumerate(expected, 1) for s, n in states.items()]
    return spark.createDataFrame(rows, "runs_ahead int, state string, n_expected double")


def frequent_state_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of states that at least one user in a hundred goes through."""
    work_path(spark, "frequent_state_paths")  # names a checkpoint folder for a local session
    return histories.frequent_paths(*_snapshots(spark, data_dir))


def peak_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most players at once on each day, and when."""
    return playtime.busiest_moments(tb.read_table(spark, data_dir, tb.PLAY_SESSIONS))


PEAK_PLAYERS_SQL = """
WITH s AS (SELECT DISTINCT user_id, epoch_us(started) // 60000000 AS lo, epoch_us(ended) // 60000000 AS hi
           FROM play_sessions WHERE user_id IS NOT NULL AND ended > started),
m AS (SELECT DISTINCT user_id, unnest(range(lo, hi)) AS minute FROM s),
n AS (SELECT minute, count(*) AS players FROM m GROUP BY minute)
SELECT CAST(epoch_ms(minute // 1440 * 86400000) AS DATE) AS day, max(players), epoch_ms(60000 * arg_max(minute, players * 1440 - minute % 1440))
FROM n GROUP BY 1
"""


def spend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles, paying ones and spending behind each state of the standard run."""
    run = STANDARD_RUN
    states = classify(tb.play_log(spark, data_dir), tb.registry(spark, data_dir), run.as_of, run.window_days, run.min_days, run.new_days)
    profiles = tb.read_table(spark, data_dir, tb.PLAYER_PROFILES).select("user_id", "paying", "spend")
    spend = F.when(~F.isnan("spend") & (F.abs("spend") < float("inf")), F.col("spend"))
    return profiles.join(states.distinct(), "user_id", "left").groupBy(F.coalesce("state", F.lit("-")).alias("state")).agg(
        F.count(F.lit(1)).alias("n_players"), F.count_if(F.col("paying")).alias("n_paying"), F.coalesce(F.sum(spend), F.lit(0.0)).alias("spend")
    )


def run_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole calendar and its last dates again, clean up, and count what is kept."""
    store, calendar = _store(spark, "run_archive"), tb.run_calendar(spark, data_dir)
    inputs = tb.play_log(spark, data_dir), tb.registry(spark, data_dir), calendar
    done = run_history(spark, *inputs, store)
    run_history(spark, *inputs, store, rerun_from=done[-RERUN_DATES].key)
    archive.clean_up(store)
    return archive.kept_rows(store)


def feed_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled runs straight from raw feed files."""
    lines = tb.read_table(spark, data_dir, tb.FEED_LINES)
    feeds, runs = _store(spark, "feed_loads"), _store(spark, "feed_runs")
    return ingest.feed_history(feeds, runs, lines, tb.registry(spark, data_dir), tb.run_calendar(spark, data_dir))


def stream_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a user's Active or Dormant state, day by day, from the streamed log."""
    store = _store(spark, "stream_state_changes")
    state_changes_stream(stream_table(spark, tb.table_path(data_dir, tb.PLAY_LOG)), store).awaitTermination()
    return published_changes(store)


STREAM_STATE_CHANGES_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, d FROM (SELECT user_id, arrived, {DT} AS d FROM play_log)
           WHERE user_id IS NOT NULL AND epoch_us(arrived) < epoch_us(CAST(d + 3 AS TIMESTAMP))),
s AS (SELECT user_id, d + CAST(i AS INTEGER) AS t, CASE WHEN count(*) >= 3 THEN 'A' ELSE 'D' END AS state
      FROM p, range(1, 7) r(i) GROUP BY 1, 2),
c AS (SELECT coalesce(n.t, o.t + 1) AS t, coalesce(n.user_id, o.user_id) AS user_id, o.state AS old_state, n.state AS new_state
      FROM s n FULL JOIN s o ON n.user_id = o.user_id AND n.t = o.t + 1)
SELECT t, user_id, old_state, new_state FROM c
WHERE old_state IS DISTINCT FROM new_state AND epoch_us(CAST(t + 2 AS TIMESTAMP)) <= (SELECT epoch_us(max(arrived)) FROM play_log)
"""
