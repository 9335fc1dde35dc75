"""Scanning delimited text with a declared schema.

Fields are bound by position, with no header, quoting or escaping; see
:mod:`lifespark.functions.lines` for how each field is typed. The same
parser serves text files on storage and line tables already loaded, so both
paths give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifespark.functions.lines import parse_line

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.IntegerType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)
# The leading-column form declares only the day and the user.
ACTIVITY_LEADING_SCHEMA = T.StructType(ACTIVITY_SCHEMA.fields[:2])


def scan_lines(
    lines: DataFrame,
    schema: T.StructType,
    sep: str = ",",
    line_col: str = "line",
    keep: tuple[str, ...] = ("feed_file", "line_no"),
) -> DataFrame:
    """Typed rows from a table of raw lines.

    Every non-empty line gives exactly one row, carrying the ``keep``
    columns; an empty line gives none. Bad values become nulls, never
    dropped rows.
    """
    return lines.where(F.col(line_col) != "").select(*keep, *parse_line(F.col(line_col), schema, sep))


def read_delimited_text(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Typed rows from delimited text files at ``path`` (a file, directory
    or glob), one row per non-empty line."""
    lines = spark.read.text(path)
    return scan_lines(lines, schema, sep, line_col="value", keep=())
