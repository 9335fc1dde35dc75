"""Splitting delimited text lines into typed fields.

The files collectors drop have no header, no quoting and no escaping: a line
is split on every delimiter, a quote is an ordinary character, fields past
the declared ones are dropped and missing or empty fields are null. An
integer field is kept only when it is an optional sign followed by digits
within range; anything else (spaces, decimals, a byte-order mark) is null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_fields(line, sep: str = ",") -> Column:
    """All fields of a line, split on every occurrence of ``sep``."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, re.escape(sep), -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field, or null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def typed_field(raw: Column, data_type: T.DataType) -> Column:
    """Convert one raw text field to ``data_type``; empty or unparsable
    fields become null and never fail the scan."""
    value = F.when(raw != "", raw)
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast(data_type))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return value.try_cast(data_type)
    if isinstance(data_type, T.BooleanType):
        return F.when(F.lower(value) == "true", F.lit(True)).when(F.lower(value) == "false", F.lit(False))
    raise TypeError(f"unsupported field type for a text scan: {data_type.simpleString()}")


def parse_line(line, schema: T.StructType, sep: str = ",") -> list[Column]:
    """One column per schema field, read by position from a text line."""
    fields = split_fields(line, sep)
    return [
        typed_field(field(fields, i + 1), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)
    ]
