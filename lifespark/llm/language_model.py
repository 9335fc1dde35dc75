"""Log-probability of texts under a context-tree-weighting byte model.

A text is a sequence of words with a space between them and an end sign. Each
byte is coded as eight binary decisions. For every context of up to ``DEPTH``
preceding bytes, across the ends of words, a Krichevsky-Trofimov estimator
counts how each decision went, and the estimates of all depths are mixed with
the weights that context-tree weighting derives from how well each depth
explains the training bytes.

A step is a byte with its whole context. Tasks count the steps of their texts
before they are summed up, and the tree is a table that joins and aggregates
build depth by depth, so every context of the training texts counts. Tasks hold
the probabilities of frequent steps and words, whose number is bounded by their
share of the corpus; those of all others come through a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifespark.llm.support import saved, text_bytes

DEPTH = 5
END = b"\n"
FREQUENT = 1 << 20  # words with at least this share of all tokens are looked up in tasks
FREQUENT_STEPS = 1 << 22  # the same for steps
COUNTED_WORDS = 500_000
COUNTED_STEPS = 2_000_000
BLOCK = 4_000_000  # bytes of text handled at once
SMOOTHING = 0.1
SEED = 42


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number in the training texts.

    ``docs`` has ``text`` and ``learnt``. A-Z are lower-cased. Words that only other texts
    have are counted 0 times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            rows = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(rows, ["word", "n"])

        for batch in batches:
            for value, learn in zip(batch.column(0), batch.column(1).to_pylist()):
                words = value.as_py().lower().split()
                counts.update(words if learn else dict.fromkeys(words, 0))
                if len(counts) > COUNTED_WORDS:
                    yield out()
        yield out()

    parts = docs.select(text_bytes("text"), "learnt").mapInArrow(run, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def blocks(batch: pa.RecordBatch, text: int) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Parts of a batch with about ``BLOCK`` bytes of text, and the words of each text."""
    words, size, begin = [], 0, 0
    for i, value in enumerate(batch.column(text), 1):
        octets = value.as_py()
        words.append(octets.lower().split())
        size += len(octets)
        if size >= BLOCK or i == batch.num_rows:
            yield batch.slice(begin, i - begin), words
            words, size, begin = [], 0, i


def text_steps(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Steps of all bytes of the texts and their end signs, and the number of each text's.

    A step is one integer: the byte itself lowest, the byte before it above,
    and so on, with end signs before the text.
    """
    lines = [b" ".join(words) for words in texts]
    line = np.frombuffer(END * DEPTH + (END * DEPTH).join(lines) + END, np.uint8)
    steps = line[DEPTH:].astype(np.int64)
    for back in range(1, DEPTH + 1):
        steps |= line[DEPTH - back : -back].astype(np.int64) << 8 * back
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = np.cumsum(lengths + DEPTH) - DEPTH
    own = np.ones(len(steps), bool)
    for more in range(1, DEPTH):
        own[ends[:-1] + more] = False
    return steps[own], lengths + 1


def merged(steps: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct steps of several ascending lists, and the sums of their rows of ``numbers``."""
    known, counts = np.concatenate(steps), np.hstack(numbers)
    order = np.argsort(known, kind="stable")  # quick, as the lists are in order
    known = known[order]
    first = np.flatnonzero(np.append(True, known[1:] != known[:-1])[: len(known)])
    return known[first], np.add.reduceat(counts[:, order], first, axis=1) if len(first) else counts


def step_counts(docs: DataFrame) -> DataFrame:
    """Every ``step`` of the texts, its number ``n`` in training texts and ``seen`` in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, numbers = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
        for batch in batches:
            for part, texts in blocks(batch, 0):
                steps, sizes = text_steps(texts)
                learnt = np.repeat(part.column(1).to_numpy(zero_copy_only=False).astype(bool), sizes)
                for own, factor in ((steps[learnt], 1), (steps[~learnt], 0)):
                    kinds, n = np.unique(own, return_counts=True)
                    found.append(kinds)
                    numbers.append(np.stack([n * factor, n]))
                if sum(map(len, found)) > COUNTED_STEPS:
                    known, counts = merged(found, numbers)
                    found, numbers = [known], [counts]
                    if len(known) > COUNTED_STEPS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(known), *map(pa.array, counts)], ["step", "n", "seen"])
                        found, numbers = [known[:0]], [counts[:, :0]]
        known, counts = merged(found, numbers)
        yield pa.RecordBatch.from_arrays([pa.array(known), *map(pa.array, counts)], ["step", "n", "seen"])

    parts = docs.select(text_bytes("text"), "learnt").mapInArrow(run, "step long, n long, seen long")
    return parts.groupBy("step").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def slots(steps: np.ndarray, bits: int, shift: int) -> np.ndarray:
    """Places of steps in a table of ``2**bits`` slots, ``shift`` after their first choice."""
    hashed = steps.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
    return hashed.view(np.int64) + shift & (1 << bits) - 1


def spread_values(own: np.ndarray, kinds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each of ``own``, all of which are among the distinct ``kinds``.

    Goes through a small hash table, several times faster here than sorting ``own``.
    """
    bits = max(4, int(len(kinds) * 4).bit_length())
    keys, stored = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits)
    left, shift = np.arange(len(kinds)), 0
    while len(left):
        at = slots(kinds[left], bits, shift)
        free = keys[at] < 0
        keys[at[free]] = kinds[left[free]]
        placed = keys[at] == kinds[left]
        stored[at[placed]] = values[left[placed]]
        left, shift = left[~placed], shift + 1
    at = slots(own, bits, 0)
    out = stored[at]
    missed, shift = np.flatnonzero(keys[at] != own), 0
    while len(missed):
        shift += 1
        at = slots(own[missed], bits, shift)
        out[missed] = stored[at]
        missed = missed[keys[at] != own[missed]]
    return out


def log_gamma(x: Column) -> Column:
    """Natural log of the gamma function for positive numbers."""
    shift, y = x, x + 6
    for i in range(1, 6):
        shift = shift * (x + i)
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y) - F.log(shift)


def evidence() -> Column:
    """Log-probability that the estimator gives to a sequence with these ``zeros`` and ``ones``."""
    zeros, ones = F.col("zeros").cast("double"), F.col("ones").cast("double")
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


def decisions(steps: DataFrame) -> DataFrame:
    """Eight rows for each step: ``node``, its context with the decisions made so far
    in the byte, and whether the next decision, ``taken``, is 1."""
    byte = F.col("step").bitwiseAND(F.lit(255))
    context = F.col("step") - byte
    each = [F.struct((context + F.shiftright(byte + 256, 8 - bit)).alias("node"), F.shiftright(byte, 7 - bit).bitwiseAND(F.lit(1)).alias("taken")) for bit in range(8)]
    return steps.select("n", F.inline(F.array(*each)))


def shortened(depth: int) -> Column:
    """The node with its context cut to ``depth`` bytes."""
    return F.col("node").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))


def tree(steps: DataFrame) -> DataFrame:
    """Every ``node`` of whole contexts, and ``one``, the probability that its next decision is 1.

    From the deepest contexts up, each node weighs its own estimate against
    those of the longer contexts below; from the top down, the estimates are
    mixed. A node that training never met is predicted like the one above it.
    """
    counts = [F.sum(F.when(F.col("taken") == i, F.col("n")).otherwise(0)).alias(c) for i, c in enumerate(("zeros", "ones"))]
    level = saved(decisions(steps).groupBy("node").agg(*counts), f"depth-{DEPTH}")
    levels = [level.withColumns({"total": evidence(), "stop": F.lit(1.0)})]
    for depth in reversed(range(DEPTH)):
        sums = [F.sum(c).alias(c) for c in ("zeros", "ones", "total")]
        level = levels[0].groupBy(shortened(depth).alias("node")).agg(*sums).withColumn("here", evidence())
        apart = F.col("total") - F.col("here")
        mean = F.greatest("here", "total") + F.log1p(F.exp(-F.abs(apart))) - math.log(2)
        levels.insert(0, saved(level.select("node", "zeros", "ones", mean.alias("total"), (1 / (1 + F.exp(apart))).alias("stop")), f"depth-{depth}"))
    above = steps.sparkSession.range(1).select(F.lit(0).cast("long").alias("above"), F.lit(0.0).alias("mixed_above"), F.lit(1.0).alias("left_above"), F.lit(0.5).alias("one_above"))
    for depth, level in enumerate(levels):
        own = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
        mixed, left = F.col("mixed_above") + F.col("left_above") * F.col("stop") * own, F.col("left_above") * (1 - F.col("stop"))
        one = F.when(F.col("zeros") + F.col("ones") > 0, mixed + left * own).otherwise(F.col("one_above"))
        joined = level.withColumn("above", shortened(depth - 1) if depth else F.lit(0).cast("long")).join(above, "above")
        above = joined.select(F.col("node").alias("above"), mixed.alias("mixed_above"), left.alias("left_above"), one.alias("one_above"))
    return above.select(F.col("above").alias("node"), F.col("one_above").alias("one"))


def step_scores(steps: DataFrame) -> DataFrame:
    """``step``, ``seen`` and ``score``, the log10 probability of the step's byte in its context."""
    made = F.struct(F.col("node").bitwiseAND(F.lit(255)).cast("int").alias("made"), "one")
    chances = tree(steps).groupBy(F.col("node").bitwiseAND(F.lit(~255)).alias("context")).agg(F.map_from_entries(F.collect_list(made)).alias("chances"))
    byte, total = F.col("step").bitwiseAND(F.lit(255)).cast("int"), F.lit(0.0)
    for bit in range(8):
        one = F.col("chances")[F.shiftright(byte + 256, 8 - bit)]
        total = total + F.log10(F.when(F.shiftright(byte, 7 - bit).bitwiseAND(F.lit(1)) == 1, one).otherwise(1 - one))
    return steps.withColumn("context", F.col("step").bitwiseAND(F.lit(~255))).join(chances, "context").select("step", "seen", total.alias("score"))


def score(docs: DataFrame, learns: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, next to that of a word model.

    The model learns from the rows where ``learns`` is true. Returns ``key``, ``learnt``,
    ``n_tokens`` (words and one end sign), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (words drawn independently with their
    smoothed training frequency), ``score``, and ``bits_per_byte``, the code length.
    Null texts count as empty. With nothing to learn from, all bytes are
    equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.coalesce(learns, F.lit(False)).alias("learnt"), F.col(text).alias("text"))
    learnt_texts = rows.where("learnt").count()
    counted = saved(word_counts(rows), "words")
    tokens, kinds = counted.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + learnt_texts, kinds + (learnt_texts > 0)
    size = tokens + SMOOTHING * (kinds + 1)
    often = counted.where(F.col("n") >= max(tokens / FREQUENT, 1)).toArrow()  # at most FREQUENT rows
    scored = saved(step_scores(saved(step_counts(rows), "steps")), "step-scores")
    octets = scored.agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    usual = scored.where(F.col("seen") >= octets / FREQUENT_STEPS).select("step", "score").toArrow()  # at most FREQUENT_STEPS rows
    order = np.argsort(usual["step"].to_numpy())
    table = spark.sparkContext.broadcast(
        (often["word"].to_pylist(), np.log10((often["n"].to_numpy() + SMOOTHING) / size), usual["step"].to_numpy()[order], usual["score"].to_numpy()[order])
    )
    end = np.log10((learnt_texts + SMOOTHING) / size)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        words, weights, steps, scores = table.value
        steps, scores = np.append(steps, -1), np.append(scores, 0.0)
        place = {w: i for i, w in enumerate(words)}
        for batch in batches:
            for part, texts in blocks(batch, 1):
                flat = list(chain.from_iterable(texts))
                n_words = np.fromiter(map(len, texts), np.int64, len(texts))
                text = np.repeat(np.arange(len(texts)), n_words)
                at = np.fromiter(map(place.get, flat, repeat(-1)), np.int64, len(flat))
                frequent = at >= 0
                n_known = np.bincount(text[frequent], minlength=len(texts)) + (learnt_texts > 0)
                base = np.bincount(text[frequent], weights[at[frequent]], len(texts)) + end
                rare = Counter((int(text[i]), flat[i]) for i in np.flatnonzero(~frequent).tolist())
                cuts = np.searchsorted(np.array([t for t, _ in rare], np.int64), np.arange(len(texts) + 1))
                hashes = pa.array(np.array([xxh64_intdigest(w, SEED) for _, w in rare], np.uint64).view(np.int64))
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), x) for x in (hashes, pa.array(list(rare.values()), pa.int64()))]
                own, sizes = text_steps(texts)
                each = np.unique(own)
                near = np.searchsorted(steps[:-1], each)
                # Steps without a known score count as NaN until the join adds theirs.
                found = spread_values(own, each, np.where(steps[near] == each, scores[near], np.nan))
                missing = np.flatnonzero(np.isnan(found))
                found[missing] = 0
                sums = np.add.reduceat(found, np.cumsum(sizes) - sizes)
                bounds = np.searchsorted(missing, np.append(0, np.cumsum(sizes)))
                lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own[missing])))
                columns = [pa.array(n_words + 1), pa.array(n_known), pa.array(base, pa.float64()), pa.array(sums)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, *lists], ["row", "n_tokens", "n_known", "base", "score", "rare", "times", "steps"])

    row = F.struct("id", "learnt", F.octet_length(text_bytes("text")).alias("octets"), F.monotonically_increasing_id().alias("at"))
    numbered = rows.select(row.alias("row"), text_bytes("text"))
    schema = f"row {numbered.schema['row'].dataType.simpleString()}, n_tokens long, n_known long, base double, score double, rare array<bigint>, times array<bigint>, steps array<bigint>"
    heads = saved(numbered.mapInArrow(look_up, schema), "scores")
    summed = ["n_known", "base", "score"]
    at = F.col("row.at").alias("at")
    rare_words = (
        heads.select(at, F.inline(F.arrays_zip(F.col("rare").alias("hash"), F.col("times").alias("times"))))
        .join(counted.select(F.xxhash64("word").alias("hash"), "n"), "hash")
        .select("at", (F.col("times") * (F.col("n") > 0).cast("long")).alias("n_known"), (F.col("times") * F.log10((F.col("n") + SMOOTHING) / size)).alias("base"), F.lit(0.0).alias("score"))
    )
    rare_steps = heads.select(at, F.explode("steps").alias("step")).join(scored, "step").select("at", F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base"), "score")
    tails = rare_words.unionByName(rare_steps).groupBy("at").agg(*[F.sum(c).alias(f"rare_{c}") for c in summed])
    whole = heads.join(tails, F.col("row.at") == F.col("at"), "left").withColumns({c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in summed})
    return whole.select(
        F.col("row.id").alias(key),
        F.col("row.learnt").alias("learnt"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / (F.col("row.octets") + 1)).alias("bits_per_byte"),
    )
