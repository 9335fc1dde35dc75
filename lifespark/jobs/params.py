"""Standard run parameters and shared SQL fragments."""

import datetime as _dt

# The run date and thresholds of the standard lifecycle run: label users as
# of 12 January 2015 over a 7-day trailing window, Active from 3 distinct
# days, New for 5 days after the birthdate.
AS_OF = _dt.date(2015, 1, 12)
WINDOW_DAYS = 7
MIN_DAYS = 3
NEW_DAYS = 5
# Minutes played from which a day counts as active when time decides.
ACTIVE_MINUTES = 10
# Row-count threshold of the all-time labelling and of the frequent users.
EVENT_THRESHOLD = 3
# Size of the top-users report.
TOP_K = 20
# Snapshot dates compared by the standard diff: the previous and current run.
OLD_SNAPSHOT = _dt.date(2015, 1, 9)
NEW_SNAPSHOT = _dt.date(2015, 1, 12)
# Span of the rolling daily labelling.
ROLLING_START = _dt.date(2015, 1, 1)
ROLLING_END = _dt.date(2015, 4, 1)


def sql_date(col: str) -> str:
    """DuckDB expression: a ``yyyymmdd`` int column as DATE, null unless it
    has exactly eight digits and names a real day."""
    return (
        f"(CASE WHEN regexp_full_match(CAST({col} AS VARCHAR), '[0-9]{{8}}') "
        f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END)"
    )


DT = sql_date("dt")
# DuckDB relation of the play log rows in the standard window (6 to 11 January).
WINDOW_ROWS = f"(SELECT {DT} AS d, * FROM play_log) WHERE d > DATE '2015-01-05' AND d < DATE '2015-01-12'"
