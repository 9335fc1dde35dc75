"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in full. A skip-chain conditional random
field adds what they miss, such as a phone number that is repeated without its
country code. Its variables are the tokens that hold a digit or an ``@``; all
others can't be personal data of these kinds. Neighbouring tokens share a
potential, and so does each token with the one before it, however far back,
that ends in the same digits or spells the same address. What the patterns found
is given, and loopy message passing carries it along these links, so that a
document's mentions of one thing get one label.

The field is trained on a bounded sample of texts, labelled by the patterns.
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

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + len(KINDS)  # 0: not personal
SAMPLE_TEXTS = 4000  # distinct texts to learn from, about
SAMPLE_TOKENS = 500  # tokens of a text to learn from, at most
FEATURES = 1 << 14
SLOTS = 9  # features of a token
ROUNDS = 12  # of message passing
STEPS = 150
SURE = 0.9  # probability from which a token counts
BLOCK_TOKENS = 100_000

HOST = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
OTHER_SIGNS = re.compile(r"[^0-9]")


def digits(text: str) -> str:
    return OTHER_SIGNS.sub("", text)


def luhn(number: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, number[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def small_parts(address: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in address.split("."))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses in order, found from each ``@`` outwards, so that long words take no longer than their length."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all that the fixed patterns find, in order.

    Matches of one kind don't overlap. Those with too high a part, a wrong
    number of digits or a wrong check digit are left out.
    """
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if small_parts(m[0])]
    for m in DIGITS.finditer(text):
        number = digits(m[0]) if m.end() - m.start() >= 14 else ""
        if 14 <= len(number) <= 19 and luhn(number):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found)


@dataclass
class Tokens:
    """Tokens of several texts, and the links between them."""

    spans: np.ndarray  # text, start, end
    features: np.ndarray  # SLOTS for each token
    given: np.ndarray  # label by the patterns, 0 if none
    links: np.ndarray  # two tokens, and 0 for neighbours or 1 for distant ones


def tokens_of(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Tokens:
    """Tokens that could be personal, with what the patterns found in the texts."""
    places, features, given, links = [], [], [], []
    for number, (text, own) in enumerate(zip(texts, spans)):
        last: dict[str, int] = {}
        before, near = None, 0
        for m in TOKEN.finditer(text):
            at, word, (start, end) = len(places), m[0], m.span()
            while near < len(own) and own[near][2] <= start:
                near += 1
            given.append(next((kind + 1 for a, kind, b in own[near : near + 4] if a < end and b > start), 0))
            places.append((number, start, end))
            numbers = digits(word)
            shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word[:40].strip(".,;:!?\"'*#$%&|")))
            left, right = text[max(0, start - 30) : start].split()[-1:], text[end : end + 30].split()[:1]
            close = before is not None and text[before:start].isspace()
            facts = (
                "all", f"shape {shape}", f"digits {min(len(numbers), 20)}", f"signs {OTHER_SIGNS.sub('', re.sub('[0-9]+', '9', word[:40]))} {'@' in word} {word[:1] == '+'}",
                f"card {14 <= len(numbers) <= 19 and luhn(numbers)} {min(len(numbers), 20)}", f"dots {min(word.count('.'), 4)} {len(numbers) > 3}",
                f"left {''.join(left).lower()}", f"right {''.join(right).lower()}", f"close {close} {shape[:4]}",
            )
            features.append([crc32(f.encode(errors="replace")) % FEATURES for f in facts])
            if close:
                links.append((at - 1, at, 0))
            key = word.lower().strip(".,;:!?\"'()<>") if "@" in word else numbers[-7:] if len(numbers) >= 4 else ""
            if key:
                if key in last:
                    links.append((last[key], at, 1))
                last[key] = at
            before = end
    return Tokens(
        np.array(places, np.int64).reshape(-1, 3), np.array(features, np.int64).reshape(-1, SLOTS),
        np.array(given, np.int64), np.array(links, np.int64).reshape(-1, 3),
    )


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def spread(to: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``values`` that go to each of ``n`` places."""
    return np.stack([np.bincount(to, v, n) for v in values.T], axis=1)


def message_passing(own: np.ndarray, links: np.ndarray, shared: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each token's labels and of each link's pairs of labels.

    ``own`` holds the tokens' potentials and ``shared`` those of the two kinds of
    links, as logarithms. Exact where links form no circle, else an approximation.
    """
    a, b, kind = links.T
    n, m = len(own), len(links)
    source, target = np.append(a, b), np.append(b, a)
    both = np.concatenate([shared[kind], shared[kind].transpose(0, 2, 1)])
    back = np.append(np.arange(m, 2 * m), np.arange(m))
    sent = np.zeros((2 * m, own.shape[1]))
    for turn in range(rounds if m else 0):
        belief = own + spread(target, sent, n)
        new = log_sum((belief[source] - sent[back])[:, :, None] + both, 1)
        new -= log_sum(new, 1)[:, None]
        sent = new if turn < 2 else (sent + new) / 2
    belief = own + spread(target, sent, n) if m else own
    pairs = (belief[a] - sent[m:])[:, :, None] + (belief[b] - sent[:m])[:, None, :] + shared[kind]
    pairs = np.exp(pairs - log_sum(pairs.reshape(m, -1), 1)[:, None, None]) if m else np.zeros((0, *shared.shape[1:]))
    return np.exp(belief - log_sum(belief, 1)[:, None]), pairs


@dataclass
class Field:
    """Weights of features, and potentials that linked tokens share."""

    weights: np.ndarray
    shared: np.ndarray

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Of every token's labels, given what the patterns found."""
        own = self.weights[tokens.features].sum(axis=1)
        known = np.flatnonzero(tokens.given)
        own[known] = -50.0
        own[known, tokens.given[known]] = 50.0
        return message_passing(own, tokens.links, self.shared)[0]


def fit(tokens: Tokens, seed: int = 0) -> Field:
    """Climbs the likelihood of the given labels.

    Each step hides a third of the features, so that the field also learns to
    rely on linked tokens.
    """
    rng = np.random.default_rng(seed)
    sizes = (FEATURES, LABELS), (2, LABELS, LABELS)
    values, speed, scale = ([np.zeros(s) for s in sizes] for _ in range(3))
    n = len(tokens.given)
    a, b, kind = tokens.links.T
    truth = np.eye(LABELS)[tokens.given]
    joint = truth[a][:, :, None] * truth[b][:, None, :]
    for step in range(1, STEPS + 1 if n else 1):
        seen = rng.random(tokens.features.shape) < 2 / 3
        own = (values[0][tokens.features] * seen[:, :, None]).sum(axis=1)
        chances, pairs = message_passing(own, tokens.links, values[1], 5)
        missed = truth - chances
        up = spread(tokens.features[seen], np.repeat(missed, seen.sum(axis=1), axis=0), FEATURES)
        links = np.stack([(joint - pairs)[kind == k].sum(axis=0) for k in (0, 1)])
        for value, slope, fast, wide in zip(values, (up, links), speed, scale):
            slope = slope / n - 1e-5 * value
            fast += 0.1 * (slope - fast)
            wide += 0.01 * (slope**2 - wide)
            value += 0.1 * (fast / (1 - 0.9**step)) / (np.sqrt(wide / (1 - 0.99**step)) + 1e-8)
    return Field(*values)


def train(docs: DataFrame, text: str = "text", sample: int = SAMPLE_TEXTS) -> Field:
    """A field trained on about ``sample`` distinct texts that hold a digit or an ``@``.

    Texts are drawn by their hash and each counts once, so that the sample is
    the same however the table is stored and copies don't enlarge it. Of each, the
    first ``SAMPLE_TOKENS`` tokens go to the driver. Without any text nothing is learnt, and
    only the patterns count.
    """
    texts = docs.select(F.col(text).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]")).withColumn("hash", F.xxhash64("text"))
    number = texts.count()
    part = min(1.0, sample / max(number, 1))
    drawn = texts.where(F.pmod("hash", F.lit(1 << 30)) < int(part * (1 << 30))).dropDuplicates(["hash"]).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0).to_pylist():
                own = tokens_of([value], [pattern_spans(value)])
                n = min(len(own.given), SAMPLE_TOKENS)
                links = own.links[(own.links[:, :2] < n).all(axis=1)]
                rows = [own.features[:n].ravel(), own.given[:n], links.ravel()]
                yield pa.RecordBatch.from_arrays([pa.array([r.tolist()], pa.list_(pa.int64())) for r in rows], ["features", "given", "links"])

    found = drawn.mapInArrow(run, "features array<bigint>, given array<bigint>, links array<bigint>").toArrow().to_pydict()
    order = sorted(range(len(found["given"])), key=lambda i: found["features"][i])
    features, given, links, n = [], [], [], 0
    for i in order:
        features += found["features"][i]
        given += found["given"][i]
        links += [x if at % 3 == 2 else x + n for at, x in enumerate(found["links"][i])]
        n = len(given)
    shaped = np.array(features, np.int64).reshape(-1, SLOTS), np.array(given, np.int64), np.array(links, np.int64).reshape(-1, 3)
    return fit(Tokens(np.zeros((n, 3), np.int64), *shaped))


def added_spans(text: str, tokens: np.ndarray, labels: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans of neighbouring tokens with one label that hold as much as their kind needs."""
    spans: list[tuple[int, int, int]] = []
    for start, end, label in zip(tokens[:, 0].tolist(), tokens[:, 1].tolist(), labels.tolist()):
        kind = label - 1
        if spans and kind >= 2 and spans[-1][1] == kind and text[spans[-1][2] : start].isspace():
            spans[-1] = (spans[-1][0], kind, end)
        else:
            spans.append((start, kind, end))
    found = []
    for start, kind, end in spans:
        word = text[start:end]
        inner = word.strip(".,;:!?\"'*#$%&|<>[]{}" + ("" if "(" in word and ")" in word else "()"))
        start += word.find(inner)
        n = len(digits(inner))
        if (inner.find("@") > 0, inner.count(".") >= 3, n >= 12, 7 <= n <= 15)[kind]:
            found.append((start, kind, start + len(inner)))
    return found


def find(docs: DataFrame, field: Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and, for every whole text, ``certain``, what the patterns find, and ``spans``, all found.

    Both are in order of start and then kind (email, ip, card, phone), as structs of
    ``kind``, ``start`` and ``end``: places between characters. Every row gives one,
    whatever its key; null texts count as empty, and other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast((field.weights, field.shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_field = Field(*sent.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            certain = [pattern_spans(t) for t in texts]
            spans = [list(c) for c in certain]
            group, waiting = [], 0
            for i, t in enumerate(texts):
                group.append(i)
                waiting += len(t) // 8
                if waiting < BLOCK_TOKENS and i + 1 < len(texts):
                    continue
                tokens = tokens_of([texts[j] for j in group], [certain[j] for j in group])
                chances = own_field.probabilities(tokens) if len(tokens.given) else np.zeros((0, LABELS))
                labels = chances.argmax(axis=1)
                new = np.flatnonzero((labels > 0) & (tokens.given == 0) & (chances.max(axis=1, initial=0) >= SURE))
                which = tokens.spans[new, 0]
                for at in np.unique(which).tolist():
                    mine = new[which == at]
                    more = added_spans(texts[group[at]], tokens.spans[mine, 1:], labels[mine])
                    spans[group[at]] = sorted({*spans[group[at]], *more})
                group, waiting = [], 0
            lists = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in s] for s in side], kind) for side in (certain, spans)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["id", "certain", "spans"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, certain {span}, spans {span}").withColumnRenamed("id", key)


def digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of certain spans of each kind, a SHA-256 digest of them, and all spans as ``kind:start:end``."""
    def line(column: str) -> F.Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(key, *counts, F.sha2(line("certain"), 256).alias("base_sha256"), line("spans").alias("spans"))
