"""Quality grades by ordinal regression on hashed text.

Graders give ordered grades. A cumulative-link model learns one weight for
each hashed feature of a text and one threshold between neighbouring grades, so
all grades share what they say about words. It gives every text an expected
grade and the chance of at least a wanted one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.llm.support import drawn_rows, text_bytes

BUCKETS = 1 << 18
SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 64_000_000
LEAST_STEPS = 400  # of 32 texts each; with fewer the result depends on the texts' order
CACHED_WORDS = 400_000
BEGINNING = 5
REPEATED = 0  # feature of a word equal to the one before


def feature_ids(word: bytes) -> list[int]:
    """Hashed features of a word: itself in lower case, its beginning, and its
    shape, with letters and digits reduced to their kind and runs to one sign."""
    shape = re.sub(rb"(.)\1+", rb"\1", re.sub(rb"[0-9]", b"0", re.sub(rb"[A-Z]", b"A", re.sub(rb"[a-z\x80-\xff]", b"a", word))))
    lower = word.lower().strip(b".,;:!?\"'()*#%&$|-") or word
    return [1 + crc32(x) % (BUCKETS - 1) for x in (b"w" + lower, b"b" + lower[:BEGINNING], b"s" + shape)]


@dataclass
class OrdinalModel:
    """Feature weights and ascending thresholds, in steps between ``grades``."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, sums: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, for each text's score."""
        return 1 / (1 + np.exp(-np.clip(sums[:, None] - self.thresholds, -30, 30)))

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], steps: np.ndarray, epochs: int = 6, rate: float = 0.05, seed: int = 0) -> None:
        """Maximum likelihood by gradient steps with per-weight rates: ``epochs``
        times over all texts, or more often where that makes too few steps."""
        rng = np.random.default_rng(seed)
        squares, cut_squares = np.full(BUCKETS, 1e-2), np.full(len(self.thresholds), 1e-2)
        last = len(self.thresholds)
        for _ in range(max(epochs, LEAST_STEPS * 32 // max(len(texts), 1))):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), 32):
                at = order[i : i + 32]
                ids = np.concatenate([texts[j][0] for j in at])
                values = np.concatenate([texts[j][1] for j in at])
                text = np.repeat(np.arange(len(at)), [len(texts[j][0]) for j in at])
                chance = self.above(np.bincount(text, values * self.weights[ids], len(at)))
                upper = np.concatenate([np.ones((len(at), 1)), chance, np.zeros((len(at), 1))], axis=1)
                rows, grade = np.arange(len(at)), steps[at]
                a, b = upper[rows, grade], upper[rows, grade + 1]
                slope = 1 - a - b  # of the log-likelihood, by the text's score
                unique, place = np.unique(ids, return_inverse=True)
                gradient = np.bincount(place, values * slope[text], len(unique)) / len(at)
                squares[unique] += gradient**2
                self.weights[unique] += rate * gradient / np.sqrt(squares[unique])
                gap, cut = np.maximum(a - b, 1e-9), np.zeros(last)
                np.add.at(cut, (grade - 1)[grade > 0], (-a * (1 - a) / gap)[grade > 0])
                np.add.at(cut, grade[grade < last], (b * (1 - b) / gap)[grade < last])
                cut_squares += (cut / len(at)) ** 2
                self.thresholds += rate * cut / len(at) / np.sqrt(cut_squares)
                self.thresholds = np.maximum.accumulate(self.thresholds + 1e-6 * np.arange(last))


def text_features(text: bytes, known: dict[bytes, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids of a text and their numbers over the root of its length."""
    words = text.split()
    ids = [REPEATED] * sum(map(bytes.__eq__, words, words[1:]))
    for w in words:
        if w not in known:
            known[w] = feature_ids(w)
        ids += known[w]
    unique, n = np.unique(np.array(ids, np.int64), return_counts=True)
    return unique, n / max(len(words), 1) ** 0.5


def train(
    graded: DataFrame,
    text: str = "text",
    grade: str = "grade",
    key: str | None = None,
    size: str | None = None,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> OrdinalModel:
    """A model learnt from at most about ``sample_rows`` graded rows with at most
    about ``sample_bytes`` of text, drawn by a hash of text and ``key``, without
    which equal rows count once. Rows without a grade are left out. With a single grade, or none, every text gets that
    grade (or 0). ``size`` may name a column with the bytes of each text, see
    :func:`~lifespark.llm.support.drawn_rows`."""
    rows = graded.where(F.col(grade).isNotNull()).select(
        (F.col(key) if key else F.lit(0)).alias("k"),
        text_bytes(text).alias("t"),
        F.col(grade).cast("int").alias("g"),
        *[F.col(size).alias("n")] if size else [],
    )
    drawn = drawn_rows(rows, "k", "t", sample_rows, sample_bytes, "n" if size else None).withColumn("h", F.xxhash64("t")).toArrow()
    drawn = drawn.sort_by([(c, "ascending") for c in ("h", "k", "g")])
    grades, steps = np.unique(drawn["g"].to_numpy(), return_inverse=True)
    share = [(steps > k).mean() for k in range(len(grades) - 1)]
    model = OrdinalModel([int(g) for g in grades] or [0], np.zeros(BUCKETS), np.array([np.log((1 - p) / p) for p in share]))
    if len(grades) > 1:
        known: dict[bytes, list[int]] = {}
        model.fit([text_features(t.as_py(), known) for t in drawn["t"]], steps, seed=seed)
    return model


def score(docs: DataFrame, model: OrdinalModel, wanted: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``expected_grade``, ``tail_probability`` (of grade ``wanted`` or
    better) and ``kept`` (whether that is likelier than not) for every row.
    Null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = OrdinalModel(**sent.value)
        known: dict[bytes, float] = {}
        worse = sum(g < wanted for g in own.grades)
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for i, value in enumerate(batch.column(1)):
                words = value.as_py().split()
                if len(known) > CACHED_WORDS:
                    known.clear()
                found = list(map(known.get, words))
                if None in found:
                    for j, w in enumerate(words):
                        if found[j] is None:
                            found[j] = known[w] = float(own.weights[feature_ids(w)].sum())
                again = sum(map(bytes.__eq__, words, words[1:]))
                sums[i] = (sum(found) + again * own.weights[REPEATED]) / max(len(words), 1) ** 0.5
            above = own.above(sums)
            expected = own.grades[0] + above @ np.diff(own.grades)
            ends = np.column_stack([np.ones(len(sums)), above, np.zeros(len(sums))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(expected.astype(float)), pa.array(ends[:, worse])], ["id", "expected_grade", "tail_probability"])

    rows = docs.select(F.col(key).alias("id"), text_bytes(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, expected_grade double, tail_probability double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", key).withColumn("kept", F.col("tail_probability") >= 0.5)
