"""Moves between states estimated from small summaries of each date.

A theta sketch keeps a fixed number of user hashes. Sketches of different dates
can be intersected and subtracted, so any two dates are compared without
their users' rows, and a new date only adds its own summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Binary logarithm of the hashes kept per sketch: 2**18 keep the error of a number
# at 0.2 % (one standard deviation) of the users on the two dates.
SIZE = 18
STATES = ("N", "A", "D")
SKETCHES = "as_of date, N binary, A binary, D binary"


def date_sketches(clean: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per date of ``dates`` with a sketch of the users in each state.

    ``clean`` is ``(as_of, user_id, state)``. A date without users has empty sketches.
    """
    rows = dates.select("as_of").where(F.col("as_of").isNotNull()).distinct().join(clean, "as_of", "left")
    return rows.groupBy("as_of").agg(
        *[F.theta_sketch_agg(F.when(F.col("state") == s, F.xxhash64("user_id")), SIZE).alias(s) for s in STATES]
    )


def state_moves(sketches: DataFrame) -> DataFrame:
    """``(from_date, to_date, old_state, new_state, n_users_est)`` for every two dates.

    ``-`` stands for users without a state on one of the dates. All 15 kinds of moves are listed.
    """
    everyone = F.theta_union(F.theta_union("N", "A", SIZE), "D", SIZE)
    dated = sketches.withColumn("-", everyone)
    old = dated.select(F.col("as_of").alias("from_date"), *[F.col(s).alias(f"old_{s}") for s in (*STATES, "-")])
    new = dated.select(F.col("as_of").alias("to_date"), *[F.col(s).alias(f"new_{s}") for s in (*STATES, "-")])
    dates = old.withColumn("dates", sketches.agg(F.collect_set("as_of")).scalar())
    pairs = dates.withColumn("to_date", F.explode(F.filter("dates", lambda d: d > F.col("from_date")))).join(new, "to_date")

    def users(s: str, t: str) -> F.Column:
        if t == "-":
            return F.theta_difference(f"old_{s}", "new_-")
        return F.theta_difference(f"new_{t}", "old_-") if s == "-" else F.theta_intersection(f"old_{s}", f"new_{t}")

    moves = [
        F.struct(F.lit(s).alias("old_state"), F.lit(t).alias("new_state"), F.theta_sketch_estimate(users(s, t)).cast("double").alias("n_users_est"))
        for s in (*STATES, "-") for t in (*STATES, "-") if (s, t) != ("-", "-")
    ]
    return pairs.select("from_date", "to_date", F.inline(F.array(*moves)))
