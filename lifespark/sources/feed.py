"""Raw activity feed lines: parsing and validation.

Collectors drop comma-delimited files whose intended layout is
``dt,user_id,code`` (``yyyymmdd``, handle, P or U) with no header and no
quoting. A line is accepted when it has at least three fields, the first is
exactly eight digits forming a real date, the second is non-empty and the
third is exactly ``P`` or ``U``; fields after the third are dropped and
values are kept exactly as written. Every other line, blank ones included,
goes to the quarantine with the first rule it breaks, so each line lands in
exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.functions.lines import field, split_fields
from lifespark.functions.validation import feed_line_reject_reason

ACCEPTED_COLUMNS = ("dt", "user_id", "code", "feed_file", "line_no")


def check_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for accepted lines) and the parsed fields."""
    fields = split_fields("line")
    return lines.select(
        "feed_file",
        "line_no",
        "line",
        feed_line_reject_reason(fields, F.col("line")).alias("reason"),
        field(fields, 1).alias("_f1"),
        field(fields, 2).alias("_f2"),
        field(fields, 3).alias("_f3"),
    )


def accepted(checked: DataFrame) -> DataFrame:
    """Typed activity rows of the accepted lines."""
    ok = checked.where(F.col("reason").isNull())
    return ok.select(
        F.try_to_date("_f1", "yyyyMMdd").alias("dt"),
        F.col("_f2").alias("user_id"),
        F.col("_f3").alias("code"),
        "feed_file",
        "line_no",
    )


def quarantine(checked: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, text and reason."""
    return checked.where(F.col("reason").isNotNull()).select("feed_file", "line_no", "line", "reason")


def line_quality(checked: DataFrame) -> DataFrame:
    """Per feed file: lines, accepted lines and rejected lines."""
    ok = F.col("reason").isNull()
    return checked.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(ok, 1)).alias("n_accepted"),
        F.count(F.when(~ok, 1)).alias("n_rejected"),
    )
