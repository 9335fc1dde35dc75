"""The profile export against a plain-Python rendering of the same rows."""

import math
import os
from collections import Counter

import numpy as np

from lifespark.sinks.text import text_lines
from lifespark.sources import tables as tb


def java_double(x: float) -> str:
    """Java's text of a double for the values the tables hold."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(x)
        return text if "." in text or "e" in text else text + ".0"
    mantissa, exp = f"{x:e}".split("e")
    digits = repr(float(mantissa)).rstrip("0")
    return f"{digits if not digits.endswith('.') else digits + '0'}E{int(exp)}"


def java_float(x: float) -> str:
    f = np.float32(x)
    if math.isnan(f) or math.isinf(f) or f == 0:
        return java_double(float(f))
    return str(f) if "e" not in str(f) else java_double(float(str(f)))


def render(value, kind) -> bytes:
    if value is None:
        return b""
    if kind == "bool":
        return b"true" if value else b"false"
    if kind == "float":
        return java_float(value).encode()
    if kind == "double":
        return java_double(value).encode()
    if kind == "binary":
        return bytes(value)
    if kind == "struct":
        return b"(" + b",".join(render(v, "auto") for v in value) + b")"
    if kind == "array":
        return b"{" + b",".join(render(v, "struct") for v in value) + b"}"
    if kind == "map":
        return b"[" + b",".join(k.encode() + b"#" + render(v, "auto") for k, v in sorted(value.items())) + b"]"
    return str(value).encode()


KINDS = ["str", "bool", "int", "int", "float", "double", "binary", "date", "struct", "array", "map", "str"]


def test_profiles_match_plain_rendering(spark, data_root):
    profiles = tb.read_table(spark, os.path.join(data_root, "sf0.01"), tb.PLAYER_PROFILES)
    got = Counter(bytes(r.line) for r in text_lines(profiles, None).collect())
    want = Counter(b"\t".join(render(v, k) for v, k in zip(row, KINDS)) for row in profiles.collect())
    assert got == want
