"""Filters and distinct days of the play log, on made-up rows."""

import datetime as dt

from lifespark.operators import activity
from tests.builders import day, log_df

AT = dt.datetime(2015, 1, 9)
ROWS = [(20150107, "ann", "P", "a", AT), (20150107, "ann", "P", "a", AT), (20150107, "ann", "U", "b", AT), (20150107, "Ann", "p", "a", AT),
        (20150107, None, "P", "a", AT), (20150107, None, None, "a", AT), (20150132, "bo", "P", "a", AT), (None, "bo", "P ", "a", AT)]


def test_only_the_exact_code_stays(spark):
    got = activity.filter_code(log_df(spark, ROWS)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([ROWS[0], ROWS[1], ROWS[4], ROWS[6]], key=str)


def test_user_days_are_distinct_and_valid(spark):
    got = activity.distinct_user_days(log_df(spark, ROWS)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(day(7), "ann"), (day(7), "Ann"), (day(7), None)], key=str)
