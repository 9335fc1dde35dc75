"""Jobs over the play log alone."""

from pyspark.sql import DataFrame, SparkSession

from lifespark.jobs.params import AS_OF, DT, EVENT_THRESHOLD, MIN_DAYS, TOP_K, WINDOW_DAYS, WINDOW_ROWS
from lifespark.operators import activity as act
from lifespark.operators import lifecycle as lc
from lifespark.sources.tables import play_log


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time rows with a day, per exact user id (null ids as one user)."""
    return act.event_counts(play_log(spark, data_dir))


EVENT_COUNTS_SQL = "SELECT user_id, count(dt) AS n_events FROM play_log GROUP BY user_id"


def frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than three rows, with their counts."""
    return act.frequent_users(play_log(spark, data_dir), EVENT_THRESHOLD)


FREQUENT_USERS_SQL = (
    "SELECT user_id, count(dt) AS n_events FROM play_log GROUP BY user_id HAVING count(dt) > 3"
)


def classify_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time A/D label by raw row count (more than three is active)."""
    return act.classify_by_events(play_log(spark, data_dir), EVENT_THRESHOLD)


CLASSIFY_BY_EVENTS_SQL = (
    "SELECT user_id, CASE WHEN count(dt) > 3 THEN 'A' ELSE 'D' END AS state FROM play_log GROUP BY user_id"
)


def filter_trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of the standard window, day as a date."""
    return act.filter_trailing_window(play_log(spark, data_dir), AS_OF, WINDOW_DAYS)


FILTER_TRAILING_WINDOW_SQL = f"SELECT d AS dt, user_id, code, device, arrived FROM {WINDOW_ROWS}"


def filter_activity_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with the play code P only."""
    return act.filter_code(play_log(spark, data_dir), ("P",))


FILTER_ACTIVITY_CODE_SQL = "SELECT dt, user_id, code, device, arrived FROM play_log WHERE code = 'P'"


def distinct_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (day, user) pairs over valid days."""
    return act.distinct_user_days(play_log(spark, data_dir))


DISTINCT_USER_DAYS_SQL = f"SELECT DISTINCT {DT} AS dt, user_id FROM play_log WHERE {DT} IS NOT NULL"


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct active days, first and last day."""
    return act.active_days(play_log(spark, data_dir))


ACTIVE_DAYS_SQL = (
    f"SELECT user_id, count(DISTINCT d) AS active_days, min(d) AS first_day, max(d) AS last_day "
    f"FROM (SELECT user_id, {DT} AS d FROM play_log) WHERE d IS NOT NULL GROUP BY user_id"
)


def user_day_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window user, its distinct window days ascending."""
    return act.user_day_bags(play_log(spark, data_dir), AS_OF, WINDOW_DAYS)


USER_DAY_BAGS_SQL = f"SELECT user_id, list_sort(list(DISTINCT d)) AS days FROM {WINDOW_ROWS} GROUP BY user_id"


def window_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null users of the window; no row for an empty window."""
    return act.window_user_count(play_log(spark, data_dir), AS_OF, WINDOW_DAYS)


WINDOW_USER_COUNT_SQL = f"SELECT count(DISTINCT user_id) AS n_users FROM {WINDOW_ROWS} HAVING count(*) > 0"


def active_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per number of distinct window days."""
    return act.active_days_histogram(play_log(spark, data_dir), AS_OF, WINDOW_DAYS)


ACTIVE_DAYS_HISTOGRAM_SQL = (
    f"SELECT active_days, count(*) AS n_users FROM (SELECT user_id, count(DISTINCT d) AS active_days "
    f"FROM {WINDOW_ROWS} AND user_id IS NOT NULL GROUP BY user_id) GROUP BY active_days"
)


def activity_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw day value with its calendar date (or null) and row count."""
    return act.date_parse_counts(play_log(spark, data_dir))


ACTIVITY_DATE_PARSE_SQL = f"SELECT dt, {DT} AS day, count(*) AS n_rows FROM play_log GROUP BY dt"


def activity_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per first failed validation rule."""
    return act.reject_counts(play_log(spark, data_dir))


ACTIVITY_REJECT_COUNTS_SQL = f"""
SELECT reason, count(*) AS n_rows FROM (
  SELECT CASE WHEN user_id IS NULL THEN 'null_user'
              WHEN user_id = '' THEN 'empty_user'
              WHEN {DT} IS NULL THEN 'bad_date'
              WHEN code IS NULL OR code NOT IN ('P', 'U') THEN 'bad_code' END AS reason
  FROM play_log) WHERE reason IS NOT NULL GROUP BY reason
"""


def duplicate_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once, identical in every column."""
    return act.duplicate_rows(play_log(spark, data_dir))


DUPLICATE_ACTIVITY_ROWS_SQL = (
    "SELECT dt, user_id, code, device, arrived, count(*) AS copies FROM play_log "
    "GROUP BY dt, user_id, code, device, arrived HAVING count(*) >= 2"
)


def multi_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """User days seen on two or more devices."""
    return act.multi_device_days(play_log(spark, data_dir))


MULTI_DEVICE_DAYS_SQL = f"""
SELECT d AS dt, user_id, count(DISTINCT device) AS n_devices, count(*) AS n_rows
FROM (SELECT {DT} AS d, user_id, device FROM play_log) WHERE d IS NOT NULL AND user_id IS NOT NULL
GROUP BY d, user_id HAVING count(DISTINCT device) >= 2
"""


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users with the most rows."""
    return act.top_users_by_events(play_log(spark, data_dir), TOP_K)


TOP_USERS_BY_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, user_id ASC) AS INTEGER) AS user_rank, user_id, n_events
FROM (SELECT user_id, count(*) AS n_events FROM play_log WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY n_events DESC, user_id ASC LIMIT 20
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and rows per valid day."""
    return act.daily_active_users(play_log(spark, data_dir))


DAILY_ACTIVE_USERS_SQL = (
    f"SELECT d AS dt, count(DISTINCT user_id) AS n_users, count(*) AS n_rows "
    f"FROM (SELECT {DT} AS d, user_id FROM play_log) WHERE d IS NOT NULL GROUP BY d"
)


def daily_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per valid day and stored code."""
    return act.daily_code_mix(play_log(spark, data_dir))


DAILY_CODE_MIX_SQL = (
    f"SELECT d AS dt, code, count(*) AS n_rows, count(DISTINCT user_id) AS n_users "
    f"FROM (SELECT {DT} AS d, code, user_id FROM play_log) WHERE d IS NOT NULL GROUP BY d, code"
)


def active_dormant_labels(spark: SparkSession, data_dir: str, codes=None) -> DataFrame:
    """Registry-free A/D labels of the standard window."""
    log = play_log(spark, data_dir)
    if codes:
        log = act.filter_code(log, codes)
    return lc.classify_by_days(log, AS_OF, WINDOW_DAYS, MIN_DAYS)


def active_dormant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and dormant users of the registry-free labelling."""
    return lc.state_counts(active_dormant_labels(spark, data_dir))


ACTIVE_DORMANT_LABELS_SQL = f"""
SELECT user_id, CASE WHEN count(DISTINCT d) >= 3 THEN 'A' ELSE 'D' END AS state, count(DISTINCT d) AS active_days
FROM {WINDOW_ROWS} GROUP BY user_id
"""
ACTIVE_DORMANT_COUNTS_SQL = (
    f"SELECT state, count(user_id) AS n_users FROM ({ACTIVE_DORMANT_LABELS_SQL}) GROUP BY state"
)


def played_active_dormant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and dormant users when only play rows (code P) count."""
    return lc.state_counts(active_dormant_labels(spark, data_dir, codes=("P",)))


PLAYED_ACTIVE_DORMANT_COUNTS_SQL = f"""
SELECT state, count(user_id) AS n_users FROM (
  SELECT user_id, CASE WHEN count(DISTINCT d) >= 3 THEN 'A' ELSE 'D' END AS state
  FROM {WINDOW_ROWS} AND code = 'P' GROUP BY user_id) GROUP BY state
"""




def activity_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in days between users' consecutive active days, with how many
    gaps and users show each length."""
    return act.activity_gaps(play_log(spark, data_dir))


ACTIVITY_GAP_HISTOGRAM_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {DT} AS day FROM play_log WHERE user_id IS NOT NULL AND {DT} IS NOT NULL),
g AS (SELECT user_id, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS gap FROM d)
SELECT CAST(gap AS BIGINT) AS gap_days, count(*) AS n_gaps, count(DISTINCT user_id) AS n_users
FROM g WHERE gap IS NOT NULL GROUP BY gap
"""
