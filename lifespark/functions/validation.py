"""Validation rules for activity rows, raw feed lines and snapshot rows.

Each rule set is a single ``CASE`` expression that yields the name of the
first rule a row breaks, or null when the row passes. Jobs split a table
into accepted rows and a quarantine with one filter on that column, so the
accepted and rejected parts always partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lifespark.functions.dates import parse_yyyymmdd
from lifespark.functions.lines import field

# Activity codes the log may carry: P is a play session, U any other use.
ACTIVITY_CODES = ("P", "U")
# Lifecycle states written to snapshots: New, Active, Dormant.
STATES = ("N", "A", "D")


def activity_reject_reason(dt="dt", user_id="user_id", code="code") -> Column:
    """First failing check of a typed activity row, in order: ``null_user``,
    ``empty_user``, ``bad_date``, ``bad_code``; null when the row is usable.
    User ids are compared exactly: no trimming or case folding."""
    user = F.col(user_id)
    return (
        F.when(user.isNull(), F.lit("null_user"))
        .when(user == "", F.lit("empty_user"))
        .when(parse_yyyymmdd(dt).isNull(), F.lit("bad_date"))
        .when(~F.coalesce(F.col(code).isin(*ACTIVITY_CODES), F.lit(False)), F.lit("bad_code"))
    )


def feed_line_reject_reason(fields: Column, line: Column) -> Column:
    """First failing check of a raw comma-split feed line, in order:
    ``blank``, ``too_few_fields``, ``bad_date`` (first field not exactly
    eight digits forming a real date), ``empty_user``, ``bad_code`` (third
    field not exactly P or U); null when the line is accepted."""
    first, second, third = field(fields, 1), field(fields, 2), field(fields, 3)
    return (
        F.when(line == "", F.lit("blank"))
        .when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(
            ~first.rlike("^[0-9]{8}$") | F.try_to_date(first, "yyyyMMdd").isNull(),
            F.lit("bad_date"),
        )
        .when(second == "", F.lit("empty_user"))
        .when(~third.isin(*ACTIVITY_CODES), F.lit("bad_code"))
    )


def snapshot_malformed_reason(user_id="user_id", state="state") -> Column:
    """``null_user`` or ``bad_state`` for a malformed snapshot row; null when
    the user is present and the state is exactly N, A or D."""
    return F.when(F.col(user_id).isNull(), F.lit("null_user")).when(
        ~F.coalesce(F.col(state).isin(*STATES), F.lit(False)), F.lit("bad_state")
    )
