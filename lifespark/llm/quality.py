"""Quality rules: fixed limits and robust outliers, in built-in functions only.

Each text gets a few counts. Texts that are too short or repeat themselves
fail fixed limits. The others are compared with texts of their own language
and source: a minimum-covariance-determinant estimate gives the centre and
covariance of the half of each group that lies closest together, so junk does
not widen the limits it is judged by, and texts far from it in Mahalanobis
distance are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifespark.llm.support import saved

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.3
# The statistics compared within a group, each with the spread below which
# differences between texts mean nothing (short texts vary that much).
STATISTICS = {
    "log_word_length": ("ln(try_divide(word_chars, n_words))", 0.08),
    "log_symbols": ("log1p(10 * try_divide(n_symbols, n_words))", 0.2),
    "log_dup_lines": ("log1p(try_divide(n_dup_lines, n_lines))", 0.12),
    "log_repeats": ("log1p(try_divide(n_repeat_words, n_words))", 0.12),
}
# For four statistics: what the covariance of the closest half must be
# multiplied by to estimate that of all, and the 99.9 % point of chi-square.
HALF_FACTOR = 2.11
MAX_DISTANCE = 18.47
# Each search starts from these quantiles of the statistics; after ``TRIALS``
# refinements only the start with the smallest determinant goes on, until its
# logarithm falls by less than ``LEAST_GAIN``.
STARTS = (0.5, 0.2, 0.8)
TRIALS = 2
LEAST_GAIN = 0.01


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(hashes: Column) -> Column:
    """Words that lie in an 8-word window occurring twice or more.

    ``hashes`` holds one hash per word. Hashes of two, four and then eight
    words are joined from those of half the length; only a text with an
    equal pair of windows is sorted to find which words they cover.
    """

    def joined(h: Column, gap: int) -> Column:
        return bound(h, lambda g: F.transform(g, lambda x, i: F.xxhash64(x, F.get(g, i + gap))))

    def windows(h: Column) -> Column:
        return F.slice(joined(joined(joined(h, 1), 2), 4), F.lit(1), F.greatest(F.size(h) - WINDOW + 1, F.lit(0)))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    def found_twice(ordered: Column) -> Column:
        same = lambda e, i: F.coalesce(F.get(ordered, i)["w"] == e["w"], F.lit(False))
        twice = F.filter(ordered, lambda e, i: same(e, i + 1) | same(e, i - 1))
        return F.array_sort(F.transform(twice, lambda e: e["at"]))

    def count(w: Column) -> Column:
        ordered = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            bound(bound(ordered, found_twice), covered)
        )

    return bound(bound(hashes, windows), count).cast("long")


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts the rules judge; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines``
    (of those, equal to an earlier one) and ``n_repeat_words``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    symbols = sum(((F.length(whole) - F.length(F.replace(whole, F.lit(c)))) for c in SYMBOLS), F.lit(0))
    return (
        docs.withColumn("_words", F.array_remove(F.split(whole, SPACES), ""))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": symbols.cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.transform("_words", lambda w: F.xxhash64(w))),
            }
        )
        .drop("_words", "_lines")
    )


def squared_distance(center: Sequence[str], factor: Sequence[Sequence[str]]) -> Column:
    """Squared Mahalanobis distance of the statistics from ``center``, given
    the columns of the covariance's lower triangular factor."""
    solved: list[Column] = []
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(center[i])
        for j in range(i):
            rest = rest - F.col(factor[i][j]) * solved[j]
        solved.append(rest / F.col(factor[i][i]))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def center_and_factor(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Mean, triangular factor of the covariance and ``_volume``, the logarithm
    of its determinant, of each group's rows."""
    names = list(STATISTICS)
    sums = [F.avg(a).alias(f"m_{i}") for i, a in enumerate(names)]
    sums += [F.covar_pop(a, names[j]).alias(f"c_{i}{j}") for i, a in enumerate(names) for j in range(i + 1)]
    found = rows.groupBy(*groups).agg(*sums)
    for i, (_, floor) in enumerate(STATISTICS.values()):
        for j in range(i + 1):
            rest = HALF_FACTOR * F.col(f"c_{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"f_{i}{k}") * F.col(f"f_{j}{k}")
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + floor**2) if i == j else rest / F.col(f"f_{j}{j}")
            found = found.withColumn(f"f_{i}{j}", value)
    volume = sum((2 * F.ln(f"f_{i}{i}") for i in range(len(names))), F.lit(0.0))
    return found.withColumn("_volume", volume).drop(*[f"c_{i}{j}" for i in range(len(names)) for j in range(i + 1)])


def with_groups(rows: DataFrame, found: DataFrame, groups: Sequence[str], how: str = "left") -> DataFrame:
    """Join per-group values to rows; null is a group like any other."""
    named = found.withColumnsRenamed({g: f"_{g}" for g in groups})
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    return rows.join(named, same, how).drop(*[f"_{g}" for g in groups])


def smallest(found: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The row of each group with the smallest determinant."""
    best = F.min_by(F.struct(*[c for c in found.columns if c not in groups]), F.struct("_volume", "_start"))
    return found.groupBy(*groups).agg(best.alias("_best")).select(*groups, "_best.*")


def robust_centers(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group.

    From each start, mean and covariance are refitted over and over to the half
    of the rows closest to the last estimate, which shrinks the determinant.
    A group is done when its determinant stops falling, and has the smallest
    one found, so a group of several kinds of text is judged by its tightest half.
    """
    size, groups = len(STATISTICS), list(groups)
    center, factor = [f"m_{i}" for i in range(size)], [[f"f_{i}{j}" for j in range(i + 1)] for i in range(size)]
    quantiles = [F.percentile_approx(name, list(STARTS), 1000).alias(center[i]) for i, name in enumerate(STATISTICS)]
    floors = {factor[i][j]: F.lit(floor if i == j else 0.0) for i, (_, floor) in enumerate(STATISTICS.values()) for j in range(i + 1)}
    starts = rows.groupBy(*groups).agg(*quantiles).select(*groups, F.posexplode(F.arrays_zip(*center)).alias("_start", "_at"))
    found = saved(starts.select(*groups, "_start", "_at.*").withColumns(floors).withColumn("_volume", F.lit(float("inf"))), "centers")
    kept, trial, own = [], 0, [*groups, "_start"]
    while True:
        trial += 1
        placed = with_groups(rows, found, groups, "inner").withColumn("_away", squared_distance(center, factor))
        placed = placed.select(*own, *STATISTICS, "_away")
        halves = saved(placed.groupBy(*own).agg(F.percentile_approx("_away", 0.5, 1000).alias("_half")), "halves")
        refined = center_and_factor(with_groups(placed, halves, own).where("_away <= _half"), own)
        before = found.select(*own, F.col("_volume").alias("_before"))
        refined = saved(with_groups(refined, before, own), "centers")
        kept.append(refined.drop("_before"))
        if trial < TRIALS:
            found = kept[-1]
            continue
        found = (smallest(refined, groups) if trial == TRIALS else refined).where(f"_volume < _before - {LEAST_GAIN}").drop("_before")
        if found.isEmpty():
            return saved(smallest(reduce(DataFrame.unionByName, kept), groups).drop("_start", "_volume"), "centers")


def judge(
    docs: DataFrame, carry: Sequence[str] = ("doc_id",), text: str = "text", groups: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """One row per row of ``docs``: the ``carry`` columns, the counts of
    :func:`text_counts`, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` texts have under 20 words, or over 30 % of their words in
    repeated 8-word windows; they take no part in the estimates and have no
    distance. The rest are kept unless their squared distance from their
    group's centre exceeds the 99.9 % point of its distribution. Null texts
    count as empty and fail; rows with a null group column form a group.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    own = docs.select(*[F.col(c).alias(f"_carry_{c}") for c in carry], *[F.col(g).alias(f"_by_{g}") for g in groups], F.col(text).alias("_text"))
    by = [f"_by_{g}" for g in groups]
    measured = saved(text_counts(own, "_text").drop("_text"), "counts").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MAX_REPEATED) * F.col("n_words"))
    )
    judged = measured.withColumns({name: F.when(~F.col("base_failed"), F.expr(x)) for name, (x, _) in STATISTICS.items()})
    size = len(STATISTICS)
    found = robust_centers(judged.where("not base_failed").select(*by, *STATISTICS), by)
    away = squared_distance([f"m_{i}" for i in range(size)], [[f"f_{i}{j}" for j in range(i + 1)] for i in range(size)])
    return (
        with_groups(judged, found, by)
        .withColumn("distance", away)
        .select(
            *[F.col(f"_carry_{c}").alias(c) for c in carry],
            *counts,
            "base_failed",
            "distance",
            (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"),
        )
    )
