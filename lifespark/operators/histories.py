"""What users' states over time tell: survival, outlook and common paths.

Archived snapshots come as ``(as_of, user_id, state)`` with one state per date and user,
beside all snapshot dates. A user without a row on a date after their first one is
gone on it, written ``-``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifespark.operators.snapshots import date_index

GONE = "-"
STATES = ("N", "A", "D", GONE)


def survival(active: DataFrame, dates: DataFrame) -> DataFrame:
    """How long users stay active: ``(cohort, n_runs, n_at_risk, n_lapsed, survival)``.

    ``active`` holds the distinct ``(as_of, user_id)`` of active users and ``dates`` all run
    dates. A spell is a user's unbroken row of runs; its cohort is the month of the
    first. At risk of lapsing after ``n_runs`` are the spells that lasted so long and have a
    later run to lapse at; those still active at the last run leave the
    count there (the Kaplan-Meier estimate).
    """
    idx = date_index(dates.where(F.col("as_of").isNotNull()))
    last = idx.agg(F.max("idx")).scalar()
    order = Window.partitionBy("user_id").orderBy("idx")
    held = active.join(idx, "as_of").withColumn("spell", F.col("idx") - F.row_number().over(order))
    spells = held.groupBy("user_id", "spell").agg(
        F.min("as_of").alias("first"), F.min("idx").alias("start"), F.count(F.lit(1)).cast("int").alias("runs")
    )
    # From here on the rows number at most the pairs of run dates.
    kinds = spells.groupBy(F.trunc("first", "month").alias("cohort"), "start", "runs").agg(F.count(F.lit(1)).alias("n"))
    risky = F.least(F.col("runs"), (last - F.col("start")).cast("int"))
    steps = kinds.where(risky > 0).select("cohort", "runs", "n", F.explode(F.sequence(F.lit(1), risky)).alias("n_runs"))
    table = steps.groupBy("cohort", "n_runs").agg(
        F.sum("n").alias("n_at_risk"), F.sum(F.when(F.col("runs") == F.col("n_runs"), F.col("n")).otherwise(0)).alias("n_lapsed")
    )
    stays = F.product(1 - F.col("n_lapsed") / F.col("n_at_risk")).over(Window.partitionBy("cohort").orderBy("n_runs"))
    return table.withColumn("survival", stays)


def held_states(clean: DataFrame, dates: DataFrame) -> DataFrame:
    """``(user_id, idx, state)`` with the snapshot dates numbered from 0."""
    return clean.join(date_index(dates.where(F.col("as_of").isNotNull())), "as_of").select("user_id", "idx", "state")


def moves(held: DataFrame, last: int) -> dict[tuple[str, str], int]:
    """How often users went from one state to the next date's, up to date number
    ``last``, absence included. At most 16 numbers."""
    order = Window.partitionBy("user_id").orderBy("idx")
    rows = held.where(F.col("idx") <= last).select("idx", "state", F.lead("idx").over(order).alias("next"), F.lead("state").over(order).alias("to"))
    away = (F.coalesce("next", F.lit(last + 1)) - F.col("idx") - 1).alias("away")
    counts: dict[tuple[str, str], int] = {}
    for r in rows.groupBy("state", "to", away).agg(F.count(F.lit(1)).alias("n")).collect():
        steps = [(r.state, r.to, 1)] if not r.away else [(r.state, GONE, 1), (GONE, GONE, r.away - 1), (GONE, r.to, 1)]
        for old, new, times in steps:
            if new is not None:
                counts[old, new] = counts.get((old, new), 0) + r.n * times
    return {k: n for k, n in counts.items() if n}


def states_at(held: DataFrame, date: int, known_by: int) -> dict[str, int]:
    """Users in each state on a date, among those seen by date number ``known_by``."""
    users = held.groupBy("user_id").agg(F.min("idx").alias("first"), F.max(F.when(F.col("idx") == date, F.col("state"))).alias("state"))
    found = users.where(F.col("first") <= known_by).groupBy(F.coalesce("state", F.lit(GONE)).alias("state")).agg(F.count(F.lit(1)).alias("n"))
    return {s: 0 for s in STATES} | {r.state: r.n for r in found.collect()}


def outlook(start: dict[str, int], counts: dict[tuple[str, str], int], steps: int) -> list[dict[str, float]]:
    """Expected users per state after each of the next ``steps`` dates: at every step
    users spread as those of their state did before. A state that nobody was seen
    to go on from keeps its users."""
    total = {s: sum(n for (old, _), n in counts.items() if old == s) for s in STATES}
    share = {(s, u): counts.get((s, u), 0) / total[s] if total[s] else float(s == u) for s in STATES for u in STATES}
    now, ahead = {s: float(n) for s, n in start.items()}, []
    for _ in range(steps):
        now = {u: sum(now[s] * share[s, u] for s in STATES) for u in STATES}
        ahead.append(now)
    return ahead


def frequent_paths(clean: DataFrame, dates: DataFrame, percent: int = 1) -> DataFrame:
    """``(path, n_users)``: sequences of two or more states that at least ``percent`` of all
    users go through in that order, with or without others between.

    Users with equal histories are counted together. Paths grow by one state at
    a time from the frequent ones, and each history remembers where its earliest
    occurrence of a path ends, so only what follows is searched.
    """
    held = held_states(clean, dates)
    last = date_index(dates.where(F.col("as_of").isNotNull())).agg(F.max("idx")).scalar()
    each = held.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("idx", "state"))).alias("states"), F.min("idx").alias("first"))
    each = each.withColumn("last", last)
    dense = F.array_join(F.transform(F.sequence("first", "last"), lambda i: F.coalesce(F.col("states")[i], F.lit(GONE))), "")
    histories = each.groupBy(F.regexp_replace(dense, r"(.)\1+", "$1").alias("history")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = histories.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    grown = histories.select("history", "n", F.lit("").alias("path"), F.lit(0).alias("end"))
    levels: list[DataFrame] = []
    while True:
        following = F.array(*[
            F.struct(F.lit(s).alias("more"), F.call_function("locate", F.lit(s), F.col("history"), F.col("end") + 1).alias("at")) for s in STATES
        ])
        longer = grown.select("history", "n", "path", F.inline(following)).where("at > 0")
        longer = longer.select("history", "n", F.concat("path", "more").alias("path"), F.col("at").alias("end"))
        common = longer.groupBy("path").agg(F.sum("n").alias("n_users")).where(F.col("n_users") * 100 >= total * percent).checkpoint()
        if common.isEmpty():
            break
        levels.append(common)
        grown = longer.join(common.select("path"), "path", "left_semi").checkpoint()
    found = levels[1] if len(levels) > 1 else common
    for level in levels[2:]:
        found = found.unionByName(level)
    return found
