"""Reading the lifecycle tables.

The tables live as Parquet under one directory, one ``<name>.parquet`` per
table. Readers select only the columns a job needs, so Spark prunes the scan
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lifespark.functions.dates import parse_yyyymmdd

# Table names the jobs read.
PLAY_LOG = "play_log"
FEED_LINES = "feed_lines"
BIRTHDATES = "birthdates"
STATE_SNAPSHOTS = "state_snapshots"
PLAY_SESSIONS = "play_sessions"
PLAYER_PROFILES = "player_profiles"
RUN_CALENDAR = "run_calendar"
DELIMITER_SPECS = "delimiter_specs"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw play log: ``dt INT, user_id, code, device, arrived``."""
    return read_table(spark, data_dir, PLAY_LOG)


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored registry as ``(user_id, birthdate DATE)``; null, invalid
    and missing dates are null."""
    raw = read_table(spark, data_dir, BIRTHDATES)
    return raw.select("user_id", parse_yyyymmdd("birthdate").alias("birthdate"))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived snapshots as ``(as_of DATE, user_id, state)``."""
    raw = read_table(spark, data_dir, STATE_SNAPSHOTS)
    return raw.select(parse_yyyymmdd("as_of").alias("as_of"), "user_id", "state")


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled runs as ``(run_id, as_of DATE, window_days, min_days,
    new_days)``."""
    raw = read_table(spark, data_dir, RUN_CALENDAR)
    return raw.select(
        "run_id", parse_yyyymmdd("as_of").alias("as_of"), "window_days", "min_days", "new_days"
    )
