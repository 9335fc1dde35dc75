"""Feed ingestion and log cleaning write accepted rows and quarantines;
a rerun replaces a batch instead of adding to it."""

from collections import Counter

from pyspark.sql import functions as F

from lifespark.plans.ingest import ACTIVITY, QUARANTINE, clean_log, feed_rows, ingest_feed
from lifespark.sinks.store import RunStore
from tests.builders import LOG_SCHEMA

# Made-up feed lines, clean and broken.
LINES = [
    ("f1", 1, "20150101,a,P"), ("f1", 2, "20150101,a,P"), ("f1", 3, ""), ("f1", 4, "20150101,b"),
    ("f1", 5, "2015-01-01,c,P"), ("f1", 6, "20150101,,U"), ("f1", 7, "20150101,d,p"),
    ("f1", 8, "20150101,e,P,extra"), ("f2", 1, "\ufeff20150102,f,U"), ("f2", 2, "20150132,g,U"),
    ("f2", 3, "20150102,h,U\r"),
]


def test_ingest_splits_every_line_once_and_reruns_in_place(spark, scratch):
    lines = spark.createDataFrame(LINES, "feed_file string, line_no long, line string")
    store = RunStore(spark, scratch)
    ingest_feed(store, lines)
    ingest_feed(store, lines)
    accepted = feed_rows(store)
    reasons = {(r.feed_file, r.line_no): r.reason for r in feed_rows(store, QUARANTINE).collect()}
    assert sorted((r.feed_file, r.line_no) for r in accepted.collect()) == [("f1", 1), ("f1", 2), ("f1", 8)]
    assert reasons == {
        ("f1", 3): "blank", ("f1", 4): "too_few_fields", ("f1", 5): "bad_date", ("f1", 6): "empty_user",
        ("f1", 7): "bad_code", ("f2", 1): "bad_date", ("f2", 2): "bad_date", ("f2", 3): "bad_code",
    }
    assert accepted.where(F.col("user_id") == "e").select("code").first()[0] == "P"


def test_files_loaded_in_any_grouping_give_each_line_once(spark, scratch):
    store = RunStore(spark, scratch)

    def load(*rows):
        ingest_feed(store, spark.createDataFrame(rows, "feed_file string, line_no long, line string"))
        return sorted((r.feed_file, r.line_no, r.user_id) for r in feed_rows(store).collect())

    a, b, c = ("a", 1, "20150101,ann,P"), ("b", 1, "20150101,bo,P"), ("c", 1, "20150102,cy,U")
    assert load(("bad", 1, "no activity")) == []
    assert load(a, b) == [("a", 1, "ann"), ("b", 1, "bo")]
    assert load(b, c) == [("a", 1, "ann"), ("b", 1, "bo"), ("c", 1, "cy")]
    # A file delivered again replaces its earlier lines, also by none.
    assert load(("a", 1, "20150101,al,P"), ("b", 1, "")) == [("a", 1, "al"), ("c", 1, "cy")]
    assert sorted(r.feed_file for r in feed_rows(store, QUARANTINE).collect()) == ["b", "bad"]


def test_clean_log_dedupes_exact_repeats_only(spark, scratch):
    import datetime as dt

    t = dt.datetime(2015, 1, 1, 9)
    rows = [(20150101, "a", "P", "x", t), (20150101, "a", "P", "x", t), (20150101, "a", "P", "y", t),
            (20150101, "A ", "P", "x", t), (None, "b", "P", "x", t), (20150101, "", "P", "x", t),
            (20150101, None, "P", "x", t), (20150101, "c", "p", "x", t), (20150229, "d", "U", "x", t)]
    store = RunStore(spark, scratch)
    clean_log(store, spark.createDataFrame(rows, LOG_SCHEMA))
    kept = Counter((r.user_id, r.device) for r in store.read(ACTIVITY).collect())
    assert kept == Counter({("a", "x"): 1, ("a", "y"): 1, ("A ", "x"): 1})
    rejected = Counter(r.reason for r in store.read(QUARANTINE).collect())
    assert rejected == Counter({"bad_date": 2, "empty_user": 1, "null_user": 1, "bad_code": 1})
