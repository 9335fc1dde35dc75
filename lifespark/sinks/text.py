"""Delimited text export.

Any table, nested columns included, is written as one text line per row
(see :mod:`lifespark.functions.render` for the text of each value). The
delimiter argument is decoded and checked before anything runs, so a bad
argument never leaves partial output. Nothing is quoted or escaped: values
holding the delimiter or a line break are written as they are, so such
exports do not always read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.functions.delimiters import decode_delimiter
from lifespark.functions.render import render_line, render_value


def text_lines(df: DataFrame, delimiter: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """One BINARY ``line`` per row, without a line end."""
    code = decode_delimiter(delimiter)
    return df.select(render_line(df, code, columns).alias("line"))


def export_text(
    df: DataFrame, path: str, delimiter: str | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as newline-terminated delimited text under ``path`` and
    return the lines written. Fails if ``path`` already exists, so an earlier
    export is never replaced by accident.

    Lines are cast to STRING only for the text writer; the cast keeps the
    bytes as they are, invalid UTF-8 included.
    """
    lines = text_lines(df, delimiter, columns)
    lines.select(F.col("line").cast("string").alias("value")).write.mode("errorifexists").text(path)
    return lines


def tuple_lines(df: DataFrame) -> DataFrame:
    """Each row as one bracketed tuple ``(a,b,...)``, fields joined by
    commas and rendered like the export (nulls as nothing, nested values
    included): the console form of a table, as a ``line`` STRING column."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(render_value(row, df.schema).cast("string").alias("line"))
