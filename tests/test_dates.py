"""Day handling: yyyymmdd parsing, the trailing window and ages."""

import datetime as dt


from lifespark.functions.dates import (
    age_days,
    as_date,
    in_trailing_window,
    is_new,
    parse_yyyymmdd,
    raw_window_bounds,
)


def test_parse_keeps_only_real_eight_digit_dates(spark):
    values = [20150112, 20150132, 20150229, 20160229, 2015013, 0, None, -2015011, 201501120]
    df = spark.createDataFrame([(v,) for v in values], "dt int")
    got = dict(df.select("dt", parse_yyyymmdd("dt").alias("d")).collect())
    assert got[20150112] == dt.date(2015, 1, 12)
    assert got[20160229] == dt.date(2016, 2, 29)
    for bad in (20150132, 20150229, 2015013, 0, None, -2015011, 201501120):
        assert got[bad] is None


def test_window_excludes_both_ends(spark):
    days = [dt.date(2015, 1, d) for d in range(4, 14)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    kept = [r.d.day for r in df.where(in_trailing_window("d", "2015-01-12", 7)).orderBy("d").collect()]
    assert kept == [6, 7, 8, 9, 10, 11]


def test_window_counts_calendar_days_across_a_month_end(spark):
    days = [dt.date(2015, 1, 26), dt.date(2015, 1, 27), dt.date(2015, 1, 31), dt.date(2015, 2, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    kept = {r.d for r in df.where(in_trailing_window("d", "2015-02-02", 7)).collect()}
    assert kept == {dt.date(2015, 1, 27), dt.date(2015, 1, 31), dt.date(2015, 2, 1)}


def test_raw_bounds_bracket_the_window():
    assert raw_window_bounds("2015-01-12", 7) == (20150105, 20150112)
    assert raw_window_bounds(20150202, 7) == (20150126, 20150202)


def test_new_user_rule(spark):
    rows = [("a", dt.date(2015, 1, 8)), ("b", dt.date(2015, 1, 7)), ("c", None), ("d", dt.date(2015, 3, 1))]
    df = spark.createDataFrame(rows, "u string, b date")
    got = {r.u: (r.age, r.new) for r in df.select("u", age_days("b", "2015-01-12").alias("age"),
                                                   is_new("b", "2015-01-12", 5).alias("new")).collect()}
    assert got == {"a": (4, True), "b": (5, False), "c": (None, True), "d": (-48, True)}


def test_as_date_forms():
    assert as_date(20150112) == as_date("2015-01-12") == as_date("20150112") == dt.date(2015, 1, 12)
