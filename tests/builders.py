"""Small hand-built inputs for the tests. All user names are made up."""

from __future__ import annotations

import datetime as dt

LOG_SCHEMA = "dt int, user_id string, code string, device string, arrived timestamp"
REGISTRY_SCHEMA = "user_id string, birthdate date"


def log_rows(activity: dict, year: int = 2015, month: int = 1, code: str = "P") -> list[tuple]:
    """Play-log rows from ``{user: [day, ...]}`` (days of one month)."""
    rows = []
    for user, days in activity.items():
        for d in days:
            arrived = dt.datetime(year, month, d, 12, 0, 0)
            rows.append((year * 10000 + month * 100 + d, user, code, "phone", arrived))
    return rows


def log_df(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def registry_df(spark, rows):
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def day(d: int, month: int = 1, year: int = 2015) -> dt.date:
    return dt.date(year, month, d)
