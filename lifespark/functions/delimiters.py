"""Delimiter arguments of the text export.

A user names the field delimiter as typed on a command line. The accepted
forms and their decoding are:

* omitted (``None``): tab, byte 9;
* a single character: its code, when at most 127;
* ``\\t``: tab;
* ``\\x`` followed by hexadecimal digits: their value;
* ``\\u`` followed by *decimal* digits: their value, so ``\\u0044`` is 44,
  a comma.

Decoded values above 127 are rejected, as is everything else: the empty
string, ``ab``, ``\\n`` and so on. The export checks its argument before it
starts any work, so a bad delimiter never leaves partial output.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = 9
MAX_CODE = 127


class DelimiterError(ValueError):
    """Raised for a delimiter argument the export cannot use."""


def decode_delimiter(spec: str | None) -> int:
    """Decode a delimiter argument to its byte value or raise
    ``DelimiterError``."""
    if spec is None:
        return TAB
    value = None
    if len(spec) == 1:
        value = ord(spec)
    elif spec == "\\t":
        value = TAB
    elif re.fullmatch(r"\\x[0-9A-Fa-f]+", spec):
        value = int(spec[2:], 16)
    elif re.fullmatch(r"\\u[0-9]+", spec):
        value = int(spec[2:], 10)
    if value is None or value > MAX_CODE:
        raise DelimiterError(f"unusable delimiter argument {spec!r}")
    return value


def delimiter_code(spec_col) -> Column:
    """Column form of :func:`decode_delimiter`: the byte value, or null when
    the argument is not usable."""
    spec = F.col(spec_col) if isinstance(spec_col, str) else spec_col
    hex_digits = F.regexp_extract(spec, r"\A\\x([0-9A-Fa-f]+)\z", 1)
    dec_digits = F.regexp_extract(spec, r"\A\\u([0-9]+)\z", 1)
    # Leading zeros carry no value; more than 16 significant hex digits
    # cannot be at most 127, so those are left null and rejected.
    hex_significant = F.regexp_replace(hex_digits, "^0+", "")
    hex_value = F.when(hex_significant == "", F.lit(0)).when(
        F.length(hex_significant) <= 16, F.conv(hex_significant, 16, 10).try_cast("decimal(20,0)")
    )
    value = (
        F.when(spec.isNull(), F.lit(TAB))
        .when(F.length(spec) == 1, F.ascii(spec))
        .when(spec == "\\t", F.lit(TAB))
        .when(hex_digits != "", hex_value)
        .when(dec_digits != "", dec_digits.try_cast("decimal(38,0)"))
    )
    return F.when(value <= MAX_CODE, value.cast("int"))
