"""Delimited text: the permissive scan, the export and delimiter
arguments."""

import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifespark.functions.delimiters import DelimiterError, decode_delimiter, delimiter_code
from lifespark.sinks.text import export_text, text_lines
from lifespark.sources.text import ACTIVITY_LEADING_SCHEMA, ACTIVITY_SCHEMA, read_delimited_text, scan_lines


def test_scan_is_permissive(spark):
    lines = ["20150101,a,P", "xx,b,P", "20150102,c", "20150103,d,P,extra", "20150104,,U",
             '20150105,"e,f",P', "", " 20150106,g,P", "20150107.5,h,P", "+20150108,i,P\r", "99999999999,j,U"]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)],
                               "feed_file string, line_no long, line string")
    got = [tuple(r)[2:] for r in scan_lines(df, ACTIVITY_SCHEMA).orderBy("line_no").collect()]
    assert got == [
        (20150101, "a", "P"), (None, "b", "P"), (20150102, "c", None), (20150103, "d", "P"),
        (20150104, None, "U"), (20150105, '"e', 'f"'), (None, "g", "P"), (None, "h", "P"),
        (20150108, "i", "P\r"), (None, "j", "U"),
    ]
    lead = scan_lines(df, ACTIVITY_LEADING_SCHEMA)
    assert lead.columns == ["feed_file", "line_no", "dt", "user_id"] and lead.count() == 10


def test_text_files_scan_the_same_way(spark, scratch):
    path = os.path.join(scratch, "in.txt")
    with open(path, "w") as fh:
        fh.write("20150101,a,P\nxx,b,P\n\n20150102,c\n")
    rows = [tuple(r) for r in read_delimited_text(spark, path, ACTIVITY_SCHEMA).collect()]
    assert sorted(rows, key=str) == sorted([(20150101, "a", "P"), (None, "b", "P"), (20150102, "c", None)], key=str)


def _line(spark, rows, schema, sep):
    return [bytes(r.line) for r in text_lines(spark.createDataFrame(rows, schema), sep).collect()]


def test_export_values(spark):
    assert _line(spark, [("sam", "A")], "u string, s string", "X") == [b"samXA"]
    assert _line(spark, [("a", None, "b")], "a string, b string, c string", ",") == [b"a,,b"]
    assert _line(spark, [("x,y", "z")], "a string, b string", ",") == [b"x,y,z"]
    nums = [(True, 1, 2, 1.1, 1e7)]
    assert _line(spark, nums, "b boolean, i int, l long, f float, d double", ";") == [b"true;1;2;1.1;1.0E7"]
    specials = [(float("nan"), float("inf"), -0.0)]
    assert _line(spark, specials, "a double, b double, c double", ",") == [b"NaN,Infinity,-0.0"]


def test_export_binary_keeps_raw_bytes(spark):
    assert _line(spark, [(bytearray(b"\xffA"),)], "b binary", None) == [b"\xffA"]


def test_export_nested_values(spark):
    assert _line(spark, [(7, Row(i=1, u="a"))], "n int, t struct<i:int,u:string>", ";") == [b"7;(1,a)"]
    bag = [([Row(i=1, u="a"), Row(i=None, u="b")],)]
    assert _line(spark, bag, "b array<struct<i:int,u:string>>", None) == [b"{(1,a),(,b)}"]
    assert _line(spark, [({"z": None, "k": 1},)], "m map<string,int>", None) == [b"[k#1,z#]"]
    empty = [([], {}, None)]
    assert _line(spark, empty, "a array<int>, m map<string,int>, t struct<i:int>", ";") == [b"{};[];"]
    assert _line(spark, [(dt.date(2015, 1, 12), 1)], "d date, i int", ",") == [b"2015-01-12,1"]


def test_export_writes_newline_terminated_files(spark, scratch):
    df = spark.createDataFrame([("sam", "A"), ("ann", None)], "u string, s string").coalesce(1)
    target = os.path.join(scratch, "out")
    export_text(df, target, "X")
    data = b"".join(open(os.path.join(target, f), "rb").read() for f in sorted(os.listdir(target))
                    if f.startswith("part-"))
    assert sorted(data.split(b"\n")) == sorted([b"samXA", b"annX", b""])
    with pytest.raises(Exception):
        export_text(df, target, "X")


def test_bad_delimiter_fails_before_writing(spark, scratch):
    df = spark.createDataFrame([("a",)], "u string")
    target = os.path.join(scratch, "never")
    with pytest.raises(DelimiterError):
        export_text(df, target, "ab")
    assert not os.path.exists(target)


# Delimiter arguments with their decoded byte (None: rejected).
DELIMITER_CASES = [
    (None, 9), ("\\t", 9), ("X", 88), (",", 44), ("\t", 9), ("\\x2c", 44), ("\\x09", 9), ("\\x7c", 124),
    ("\\u0044", 44), ("\\u0059", 59), ("", None), ("ab", None), ("\\n", None), ("\\xfe", None),
    ("\\q", None), ("é", None), ("\\x", None), ("\\u", None), ("\\u1000", None), ("\\x0000002c", 44),
]


@pytest.mark.parametrize("spec,code", DELIMITER_CASES)
def test_decode_delimiter(spec, code):
    if code is None:
        with pytest.raises(DelimiterError):
            decode_delimiter(spec)
    else:
        assert decode_delimiter(spec) == code


def test_delimiter_column_agrees_with_the_argument_check(spark):
    df = spark.createDataFrame([(s,) for s, _ in DELIMITER_CASES], "spec string")
    got = [r.code for r in df.select(delimiter_code(F.col("spec")).alias("code")).collect()]
    assert got == [c for _, c in DELIMITER_CASES]


def test_tuple_lines_print_rows_as_tuples(spark):
    from lifespark.sinks.text import tuple_lines

    df = spark.createDataFrame([(None, None, "ann", "N"), ("sam", "D", "sam", "A")], "a string, b string, c string, d string")
    assert sorted(r.line for r in tuple_lines(df).collect()) == ["(,,ann,N)", "(sam,D,sam,A)"]


def test_export_binary_inside_nested_values(spark):
    rows = [([Row(b=bytearray(b"\xffA"), s="x"), Row(b=None, s="y")], {"k": bytearray(b"\x00")})]
    schema = "a array<struct<b:binary,s:string>>, m map<string,binary>"
    assert _line(spark, rows, schema, ";") == [b"{(\xffA,x),(,y)};[k#\x00]"]
    assert _line(spark, [([],)], "a array<binary>", None) == [b"{}"]


def test_export_then_scan_round_trips(spark, scratch):
    rows = [(20150101, "a", "P"), (20150102, None, "U"), (None, "b", None), (20150103, "c d", "P")]
    df = spark.createDataFrame(rows, "dt int, user_id string, code string")
    target = os.path.join(scratch, "activity_text")
    export_text(df, target, ",")
    back = read_delimited_text(spark, target, ACTIVITY_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_numbers_before_a_line_end_are_not_numbers(spark):
    """Made-up fields that end in a line break or carriage return."""
    from lifespark.functions.delimiters import delimiter_code
    from lifespark.functions.lines import typed_field

    rows = spark.createDataFrame([("20150101",), ("20150101\r",), ("20150101\n",)], "v string")
    assert [r[0] for r in rows.select(typed_field(F.col("v"), T.IntegerType())).collect()] == [20150101, None, None]
    specs = spark.createDataFrame([("\\x41",), ("\\x41\n",), ("\\u44\n",)], "v string")
    assert [r[0] for r in specs.select(delimiter_code("v")).collect()] == [65, None, None]


def test_maps_inside_maps(spark):
    from lifespark.functions.render import render_value

    kind = T.MapType(T.StringType(), T.MapType(T.StringType(), T.IntegerType()))
    row = spark.createDataFrame([({"b": {"y": 2, "x": 1}, "a": None},)], T.StructType([T.StructField("m", kind)]))
    assert bytes(row.select(render_value(F.col("m"), kind)).first()[0]) == b"[a#,b#[x#1,y#2]]"


def test_doubles_print_as_the_shortest_decimal(spark):
    """Python's repr is a shortest decimal that reads back; ours must read back and be no longer."""
    import random
    import struct

    from pyspark.sql import types as T

    from lifespark.functions.render import shortest

    rng = random.Random(2)
    values = [2.0e23, 1.0e23, 0.1 + 0.2, 1 / 3, 1e7, 0.001, -0.0, 5e-324, 1.7976931348623157e308, 2.2250738585072014e-308, 123456.7]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(3000)] + [rng.uniform(-1e7, 1e7) for _ in range(2000)]
    values = [v for v in values if v == v and not 0 < abs(v) < 1e-307]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest(F.col("v"), T.DoubleType()).alias("t")).collect()
    for v, text in rows:
        digits = "".join(c for c in text.split("E")[0] if c.isdigit()).strip("0")
        least = "".join(c for c in repr(v).split("e")[0] if c.isdigit()).strip("0")
        assert float(text) == v and len(digits) == len(least), (v, text)
    assert rows[0].t == "2.0E23"
