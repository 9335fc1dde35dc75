"""Periodic runs against a search that tries every period, on made-up texts."""

import random

import numpy as np

from lifespark.llm import periods


def slow_runs(words):
    """Every period by itself; a stretch keeps its smallest."""
    best = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                best.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in best.items())


def repetitive(rng):
    out = []
    while len(out) < rng.choice([30, 80, 300]):
        part = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice([1, 2, 5, 9, 17, 33]))]
        out += part * rng.choice([1, 1, 2, 4, 7]) + part[: rng.randrange(len(part) + 1)]
    return out


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(5)
    texts = [repetitive(rng) for _ in range(400)] + [[], ["a"], ["a"] * 24, ["a"] * 23, ["a"] * 5000, ["a"] * 40 + ["b"] + ["a"] * 40 + ["b"] + ["a"] * 40 + ["b"]]
    for group in (texts[:200], texts[200:]):
        for words, row in zip(group, periods.described([[w.encode() for w in t] for t in group])):
            want = slow_runs(words)
            assert row[5] == ["%d,%d,%d" % r for r in want]
            dropped = {i for s, n, q in want for i in range(s + q, s + n)}
            assert row[6].decode().split() == [w for i, w in enumerate(words) if i not in dropped]


def test_odd_texts_have_defined_results(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "ab\tcd\x0b" * 12, "x"), (2, "Ab ab " * 4, None), (3, "é\xa0 " * 30, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.collapsed) for r in periods.find_runs(docs).collect()}
    assert found == {
        (1, 0, None, None, None, None, ""), (None, 1, 0, 24, 2, 12000, "ab cd"), (2, 0, None, None, None, None, "Ab ab Ab ab Ab ab Ab ab"),
        (3, 1, 0, 30, 1, 30000, "é\xa0"),
    }
    assert periods.digests(periods.find_runs(docs.limit(0))).count() == 0
