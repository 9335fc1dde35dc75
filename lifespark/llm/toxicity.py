"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings, filters one, two and three words wide slide
over the whole text, and each filter keeps its strongest response wherever it
occurs, so one abusive phrase counts as much in a long text as in a short
one. The network is trained with numpy on a bounded sample of labelled texts
and then scores every text in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.llm.support import drawn_rows, text_bytes

WIDTHS = (1, 2, 3)
FILTERS = 16
DIMENSIONS = 12
BUCKETS = 1 << 18
BEGINNINGS = (4, 5, 6)
SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 64_000_000
CUT = 0.7
LEAST_TEXTS = 3
SHRINKAGE = 4.0
CACHED_WORDS = 400_000


def part_ids(word: bytes) -> list[int]:
    """Embedding rows that a word could use: its own and those of its
    beginnings, which an inflected or compound form shares with its stem.
    Punctuation at either end is dropped."""
    word = word.strip(b".,;:!?\"'()*#%&$|-") or word
    return [1 + crc32(part) % (BUCKETS - 1) for part in (word, *(b"%d %b" % (n, word[:n]) for n in BEGINNINGS if len(word) >= n))]


def word_ids(text: bytes, strength: np.ndarray, known: dict[bytes, int]) -> np.ndarray:
    """Embedding rows of a text's words, then padding between texts.

    A-Z are lower-cased. Each word uses the one of its parts whose presence
    says most about the label, as given by ``strength``. ``known`` keeps the rows of
    words seen before.
    """
    words = text.lower().split()
    if len(known) > CACHED_WORDS:
        known.clear()
    ids = list(map(known.get, words))
    if None in ids:
        for i, w in enumerate(words):
            if ids[i] is None:
                ids[i] = known[w] = max(part_ids(w), key=strength.__getitem__)
    return np.array([*ids, *[0] * max(WIDTHS)], np.int64)


@dataclass
class ConvolutionalClassifier:
    """Weights of the network and the cut-offs found for each language."""

    strength: np.ndarray
    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    intercept: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    cuts: dict[str | None, float] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 0) -> ConvolutionalClassifier:
        rng = np.random.default_rng(seed)
        words = rng.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32)
        words[0] = 0
        filters = [rng.normal(0, (w * DIMENSIONS) ** -0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        return cls(np.zeros(BUCKETS, np.float32), words, filters, np.zeros(n, np.float32), rng.normal(0, n**-0.5, n).astype(np.float32))

    def pooled(self, ids: np.ndarray, starts: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Strongest response of each filter in each text, and where it lies."""
        rows = self.words[ids]
        response = np.concatenate([self._slide(rows, f) for f in self.filters], axis=1)
        best = np.maximum.reduceat(response, starts)
        if not places:
            return best, None
        at = np.zeros(best.shape, np.int64)
        text = np.repeat(np.arange(len(starts)), np.diff([*starts, len(ids)]))
        row, column = np.nonzero(response == best[text])
        at[text[row], column] = row
        return best, at

    @staticmethod
    def _slide(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        out = rows @ weights[0]
        for k in range(1, len(weights)):
            out[:-k] += rows[k:] @ weights[k]
        return out

    def raw(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-odds before calibration."""
        starts = np.cumsum([0, *map(len, texts[:-1])])
        best, _ = self.pooled(np.concatenate(texts), starts)
        return np.maximum(best + self.bias, 0) @ self.out + self.intercept

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        z = self.scale * self.raw(texts).astype(np.float64) + self.shift
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def start(self, texts: list[bytes], labels: np.ndarray) -> None:
        """Begin from how much likelier each word part makes either label.

        The first dimension of an embedding is half the change in log-odds
        of a text with that part, shrunken to none for rare parts, and some filters look at it
        from the start, so that few labelled texts are enough. Parts found in
        fewer than ``LEAST_TEXTS`` texts say nothing.
        """
        found, parts = np.zeros((2, BUCKETS)), {}
        for text, label in zip(texts, labels):
            own: set[int] = set()
            for word in set(text.lower().split()):
                if word not in parts:
                    parts[word] = part_ids(word)
                own.update(parts[word])
            found[int(label), list(own)] += 1
        total = found.sum(axis=0)
        base = (labels.sum() + 1) / (len(labels) + 2)
        share = (found[1] + SHRINKAGE * base) / (total + SHRINKAGE)
        ratio = np.log(share / (1 - share)) - np.log(base / (1 - base))
        ratio = np.where(total < LEAST_TEXTS, 0, ratio / 2).astype(np.float32)
        ratio[0] = 0
        self.strength = np.abs(ratio)
        self.words[:, 0] = ratio
        self.words[total < LEAST_TEXTS] = 0
        for weights in self.filters:
            weights[0, 0, : FILTERS // 2] = 1
        self.out[np.arange(len(self.out)) % FILTERS < FILTERS // 2] = 1 / FILTERS
        self.bias[:], self.intercept = -1, -2.0

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 3, rate: float = 0.02, seed: int = 0) -> None:
        """Gradient steps with per-weight rates; only the words under a
        filter's strongest response get a gradient, so a step is cheap."""
        rng = np.random.default_rng(seed)
        squares = [np.full(a.shape, 1e-4, np.float32) for a in (self.words, *self.filters, self.bias, self.out)]
        square = 1e-4

        def step(weights: np.ndarray, total: np.ndarray, gradient: np.ndarray) -> None:
            total += gradient**2
            weights -= rate * gradient / np.sqrt(total)

        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), 32):
                batch = [texts[j] for j in order[i : i + 32]]
                ids, starts = np.concatenate(batch), np.cumsum([0, *map(len, batch[:-1])])
                best, at = self.pooled(ids, starts, places=True)
                hidden = np.maximum(best + self.bias, 0)
                error = (1 / (1 + np.exp(-np.clip(hidden @ self.out + self.intercept, -30, 30))) - labels[order[i : i + 32]]).astype(np.float32)
                back = (error[:, None] * self.out * (hidden > 0)) / len(batch)
                changed: dict[str, list] = {"row": [], "gradient": []}
                for k, weights in enumerate(self.filters):
                    own, places = back[:, k * FILTERS : (k + 1) * FILTERS], at[:, k * FILTERS : (k + 1) * FILTERS]
                    gradient = np.zeros_like(weights)
                    for offset in range(len(weights)):
                        under = ids[np.minimum(places + offset, len(ids) - 1)]
                        gradient[offset] = np.einsum("bf,bfd->df", own, self.words[under])
                        changed["row"].append(under.ravel())
                        changed["gradient"].append((own[..., None] * weights[offset].T).reshape(-1, DIMENSIONS))
                    step(weights, squares[1 + k], gradient)
                rows, place = np.unique(np.concatenate(changed["row"]), return_inverse=True)
                total = np.zeros((len(rows), DIMENSIONS), np.float32)
                np.add.at(total, place, np.concatenate(changed["gradient"]))
                total[rows == 0] = 0
                squares[0][rows] += total**2
                self.words[rows] -= rate * total / np.sqrt(squares[0][rows])
                step(self.bias, squares[-2], back.sum(axis=0))
                step(self.out, squares[-1], hidden.T @ error / len(batch))
                slope = float(error.mean())
                square += slope**2
                self.intercept -= rate * slope / square**0.5

    def calibrate(self, texts: list[np.ndarray], labels: np.ndarray, languages: list[str | None], enough: int = 30) -> None:
        """Scale scores so that ``CUT`` is the best cut-off over all texts, and
        find the best one for each language with ``enough`` texts of each label."""
        z = np.concatenate([self.raw(texts[i : i + 256]) for i in range(0, len(texts), 256)]).astype(np.float64)
        self.scale, self.shift = 1.0, float(np.log(CUT / (1 - CUT)) - best_cut(z, labels))
        probability = 1 / (1 + np.exp(-np.clip(z + self.shift, -30, 30)))
        names = np.array([x or "" for x in languages])
        for name in set(languages):
            own = names == (name or "")
            if min(labels[own].sum(), (1 - labels[own]).sum()) >= enough:
                self.cuts[name] = best_cut(probability[own], labels[own])


def best_cut(values: np.ndarray, labels: np.ndarray) -> float:
    """Cut-off with the fewest errors, in the middle of its gap."""
    order = np.argsort(values, kind="stable")
    v, y = values[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    errors[1:-1][v[1:] == v[:-1]] = np.inf if errors.dtype.kind == "f" else len(v) + 1
    low = np.flatnonzero(errors == errors.min())
    at = int(low[len(low) // 2])
    ends = np.concatenate([[v[0] - 1e-6], v, [v[-1] + 1e-6]])
    return float((ends[at] + ends[at + 1]) / 2)


def train(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    language: str = "lang",
    key: str | None = None,
    size: str | None = None,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> ConvolutionalClassifier:
    """A classifier learnt from at most about ``sample_rows`` labelled rows with
    at most about ``sample_bytes`` of text.

    The sample is drawn by a hash of text and ``key``, without which equal rows
    count once. A fifth of the texts, copies
    together, sets the cut-offs. Rows without a label are left out; with no
    rows of one label every score is near the label that there is, and an
    untrained model scores all texts alike. ``size`` may name a column with the
    bytes of each text, see :func:`~lifespark.llm.support.drawn_rows`.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(
        (F.col(key) if key else F.lit(0)).alias("k"),
        text_bytes(text).alias("t"),
        F.col(label).cast("int").alias("y"),
        F.col(language).alias("l"),
        *[F.col(size).alias("n")] if size else [],
    )
    drawn = drawn_rows(rows, "k", "t", sample_rows, sample_bytes, "n" if size else None).withColumn("h", F.xxhash64("t")).toArrow()
    drawn = drawn.sort_by([(c, "ascending") for c in ("h", "k", "y")])
    model, known = ConvolutionalClassifier.new(seed), {}
    labels = drawn["y"].to_numpy().astype(np.float32)
    checked = drawn["h"].to_numpy() % 5 == 0
    learnt = np.flatnonzero(~checked)
    if len(learnt):
        model.start([drawn["t"][int(i)].as_py() for i in learnt], labels[learnt])
    texts = [word_ids(t.as_py(), model.strength, known) for t in drawn["t"]]
    if len(learnt):
        model.fit([texts[i] for i in learnt], labels[learnt], seed=seed)
    if checked.any():
        languages = drawn["l"].to_pylist()
        held = np.flatnonzero(checked)
        model.calibrate([texts[i] for i in held], labels[held].astype(int), [languages[i] for i in held])
    return model


def score(docs: DataFrame, model: ConvolutionalClassifier, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic``.

    The score depends on the text alone, and a null text counts as empty.
    ``toxic`` compares it with the cut-off of the row's language, or with
    ``CUT`` where the language was too rare to have its own.
    """
    weights = docs.sparkSession.sparkContext.broadcast(vars(model))
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = ConvolutionalClassifier(**weights.value), {}
        for batch in batches:
            scores: list[float] = []
            waiting: list[np.ndarray] = []
            for i, t in enumerate(batch.column(0)):
                waiting.append(word_ids(t.as_py(), own.strength, known))
                if i + 1 == batch.num_rows or sum(map(len, waiting[-64:])) > 50_000 or len(waiting) == 64:
                    scores += own.scores(waiting).tolist()
                    waiting = []
            cuts = [own.cuts.get(x, CUT) for x in batch.column(1).to_pylist()]
            new = [pa.array(scores, pa.float64()), pa.array([s >= c for s, c in zip(scores, cuts)], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *new], [f"c{i}" for i in range(len(columns) + 2)])

    sent_rows = docs.select(
        text_bytes(text).alias("_text"), F.col(language).cast("string").alias("_language"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)]
    )
    schema = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)]).schema
    schema = schema.add(f"c{len(columns)}", "double").add(f"c{len(columns) + 1}", "boolean")
    kept = [c for c in columns if c not in ("score", "toxic")]
    out = sent_rows.mapInArrow(run, schema)
    return out.select(
        *[F.col(f"c{columns.index(c)}").alias(c) for c in kept],
        F.col(f"c{len(columns)}").alias("score"),
        F.col(f"c{len(columns) + 1}").alias("toxic"),
    )
