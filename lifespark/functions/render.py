"""Rendering values as delimited text, nested values included.

One output line per row: the columns rendered in table order and joined by a
one-byte delimiter, with no trailing delimiter and nothing quoted or
escaped. Each value is rendered by its type:

* null: nothing;
* booleans ``true``/``false``; integers in decimal; floats and doubles in
  Java form (``1.1``, ``1.0E7``, ``NaN``, ``Infinity``, ``-0.0``);
* dates ``yyyy-MM-dd``; timestamps and decimals as Spark casts them;
* strings as their UTF-8 bytes; binary values as their raw bytes;
* a struct as ``(a,b)``; an array as ``{x,y}``; a map as ``[k#v,k#v]`` in
  ascending key order. Inside nested values the separator is always a comma.

Lines are BINARY so arbitrary bytes survive. Values that hold no binary
data are rendered as strings, joining arrays with ``array_join`` in linear
time; only values holding binary data are assembled as bytes. Everything is
a built-in expression, so rendering runs in the executors' generated code
with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY = bytearray(b"")
SCALARS = (
    T.StringType, T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
    T.FloatType, T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType,
)


def has_binary(data_type: T.DataType) -> bool:
    """True when a value of ``data_type`` can hold raw bytes."""
    if isinstance(data_type, T.BinaryType):
        return True
    if isinstance(data_type, T.StructType):
        return any(has_binary(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return has_binary(data_type.elementType)
    if isinstance(data_type, T.MapType):
        return has_binary(data_type.keyType) or has_binary(data_type.valueType)
    return False


def _interleave(parts: list[Column], sep: Column) -> list[Column]:
    out: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            out.append(sep)
        out.append(part)
    return out


def shortest(col: Column, data_type: T.DataType) -> Column:
    """The shortest decimal that reads back as the same floating-point value
    (one of them, if several are equally short).

    Some Java versions print a digit too many, such as 1.9999999999999998E23 for
    2.0E23. Long texts are therefore tried with fewer digits first.
    """
    text, kind = col.cast("string"), data_type.simpleString()
    most = 17 if isinstance(data_type, T.DoubleType) else 9
    long = F.length(F.regexp_replace(text, "E.*|[^0-9]", "")) >= most - 1
    found = text
    for places in (most - 1, most - 2, most - 3):
        shown = F.format_string(f"%.{places}e", col)
        plain = F.regexp_replace(F.regexp_replace(shown.try_cast("decimal(38,25)").cast("string"), "0+$", ""), r"\.$", ".0")
        raised = F.regexp_replace(F.regexp_replace(shown, r"0*e\+?(-?)0*([0-9]+)$", "E$1$2"), r"\.E", ".0E")
        fits = F.when((F.abs(col) >= 1e-3) & (F.abs(col) < 1e7), plain).otherwise(raised)
        found = F.when(long & (shown.try_cast(kind) == col), fits).otherwise(found)
    return found


def _text(col: Column, data_type: T.DataType) -> Column:
    """Text of a value holding no binary data, as a non-null STRING."""
    if isinstance(data_type, T.StructType):
        parts = [_text(col.getField(f.name), f.dataType) for f in data_type.fields]
        inner = F.concat(*_interleave(parts, F.lit(","))) if parts else F.lit("")
        body = F.when(col.isNotNull(), F.concat(F.lit("("), inner, F.lit(")")))
    elif isinstance(data_type, T.ArrayType):
        items = F.transform(col, lambda x: _text(x, data_type.elementType))
        body = F.concat(F.lit("{"), F.array_join(items, ","), F.lit("}"))
    elif isinstance(data_type, T.MapType):
        items = F.transform(
            F.array_sort(F.map_keys(col)),
            lambda k: F.concat(
                _text(k, data_type.keyType), F.lit("#"), _text(F.try_element_at(col, k), data_type.valueType)
            ),
        )
        body = F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        body = shortest(col, data_type)
    elif isinstance(data_type, SCALARS):
        body = col.cast("string")
    else:
        raise TypeError(f"no text form for {data_type.simpleString()}")
    return F.coalesce(body, F.lit(""))


def _bytes(text: str) -> Column:
    return F.lit(bytearray(text.encode("utf-8")))


def _join_bytes(parts: list[Column], sep: Column) -> Column:
    return F.concat(*_interleave(parts, sep)) if parts else F.lit(EMPTY)


def _join_byte_array(items: Column, sep: Column) -> Column:
    """Join an array of binary values with ``sep``; ``[]`` gives no bytes.
    Each step copies the text so far, so this is kept for arrays whose
    elements hold binary data."""
    rest = F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))
    joined = F.aggregate(rest, F.try_element_at(items, F.lit(1)), lambda acc, x: F.concat(acc, sep, x))
    return F.when(F.size(items) == 0, F.lit(EMPTY)).otherwise(joined)


def render_value(col: Column, data_type: T.DataType) -> Column:
    """Text of one value as BINARY; null values render as no bytes."""
    if not has_binary(data_type):
        return _text(col, data_type).cast("binary")
    comma = _bytes(",")
    if isinstance(data_type, T.BinaryType):
        body = col
    elif isinstance(data_type, T.StructType):
        parts = [render_value(col.getField(f.name), f.dataType) for f in data_type.fields]
        body = F.when(col.isNotNull(), F.concat(_bytes("("), _join_bytes(parts, comma), _bytes(")")))
    elif isinstance(data_type, T.ArrayType):
        items = F.transform(col, lambda x: render_value(x, data_type.elementType))
        body = F.concat(_bytes("{"), _join_byte_array(items, comma), _bytes("}"))
    else:
        items = F.transform(
            F.array_sort(F.map_keys(col)),
            lambda k: F.concat(
                render_value(k, data_type.keyType),
                _bytes("#"),
                render_value(F.try_element_at(col, k), data_type.valueType),
            ),
        )
        body = F.concat(_bytes("["), _join_byte_array(items, comma), _bytes("]"))
    return F.coalesce(body, F.lit(EMPTY))


def render_line(df: DataFrame, delimiter: int, columns: list[str] | None = None) -> Column:
    """One BINARY line from the given columns (all, in table order, by
    default) joined by the byte ``delimiter``."""
    names = columns or df.columns
    fields = {f.name: f for f in df.schema.fields}
    parts = [render_value(F.col(f"`{n}`"), fields[n].dataType) for n in names]
    return _join_bytes(parts, F.lit(bytearray([delimiter])))
