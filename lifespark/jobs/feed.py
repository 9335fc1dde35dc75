"""Jobs over the raw feed lines and the cleaned log."""

from pyspark.sql import DataFrame, SparkSession

from lifespark.jobs.params import sql_date
from lifespark.plans.ingest import ACTIVITY, LOG_ACTIVITY, clean_log, feed_rows, ingest_feed
from lifespark.session import work_path
from lifespark.sinks.store import RunStore
from lifespark.sources import feed
from lifespark.sources import tables as tb
from lifespark.sources.text import ACTIVITY_LEADING_SCHEMA, ACTIVITY_SCHEMA, scan_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.FEED_LINES)


def scan_activity_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines read permissively with the three-field activity schema."""
    return scan_lines(_lines(spark, data_dir), ACTIVITY_SCHEMA)


# DuckDB: fields split on every comma, as in the text scan.
_SPLIT = "string_split(line, ',')"
_INT_FIELD = (
    "CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END"
)
SCAN_ACTIVITY_TEXT_SQL = f"""
SELECT feed_file, line_no, {_INT_FIELD} AS dt, nullif(f[2], '') AS user_id, nullif(f[3], '') AS code
FROM (SELECT feed_file, line_no, {_SPLIT} AS f FROM feed_lines WHERE line <> '')
"""


def scan_leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines read declaring only the day and the user."""
    return scan_lines(_lines(spark, data_dir), ACTIVITY_LEADING_SCHEMA)


SCAN_LEADING_COLUMNS_SQL = f"""
SELECT feed_file, line_no, {_INT_FIELD} AS dt, nullif(f[2], '') AS user_id
FROM (SELECT feed_file, line_no, {_SPLIT} AS f FROM feed_lines WHERE line <> '')
"""

# DuckDB: first failed feed rule of every line (null when accepted).
FEED_REASON_SQL = f"""
SELECT feed_file, line_no, line, f,
  CASE WHEN line = '' THEN 'blank'
       WHEN len(f) < 3 THEN 'too_few_fields'
       WHEN NOT regexp_full_match(f[1], '[0-9]{{8}}') OR try_strptime(f[1], '%Y%m%d') IS NULL THEN 'bad_date'
       WHEN f[2] = '' THEN 'empty_user'
       WHEN f[3] NOT IN ('P', 'U') THEN 'bad_code' END AS reason
FROM (SELECT *, {_SPLIT} AS f FROM feed_lines)
"""


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines failing validation with the first rule they break."""
    return feed.quarantine(feed.check_lines(_lines(spark, data_dir)))


FEED_QUARANTINE_SQL = f"SELECT feed_file, line_no, line, reason FROM ({FEED_REASON_SQL}) WHERE reason IS NOT NULL"


def feed_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, accepted and rejected lines per feed file."""
    return feed.line_quality(feed.check_lines(_lines(spark, data_dir)))


FEED_LINE_QUALITY_SQL = f"""
SELECT feed_file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
FROM ({FEED_REASON_SQL}) GROUP BY feed_file
"""


def ingest_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feed lines; returns the stored activity rows."""
    store = RunStore(spark, work_path(spark, "ingest"))
    ingest_feed(store, _lines(spark, data_dir))
    return feed_rows(store).select("dt", "user_id", "code", "feed_file", "line_no")


INGEST_ACTIVITY_FEED_SQL = f"""
SELECT CAST(strptime(f[1], '%Y%m%d') AS DATE) AS dt, f[2] AS user_id, f[3] AS code, feed_file, line_no
FROM ({FEED_REASON_SQL}) WHERE reason IS NULL
"""


def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and de-duplicate the log; returns the stored clean rows."""
    store = RunStore(spark, work_path(spark, "clean_activity"))
    clean_log(store, tb.play_log(spark, data_dir))
    rows = store.read(ACTIVITY, schema=LOG_ACTIVITY).drop("key")
    return rows.select("dt", "user_id", "code", "device", "arrived")


CLEAN_ACTIVITY_SQL = f"""
SELECT DISTINCT {sql_date('dt')} AS dt, user_id, code, device, arrived FROM play_log
WHERE user_id IS NOT NULL AND user_id <> '' AND {sql_date('dt')} IS NOT NULL AND code IN ('P', 'U')
"""

