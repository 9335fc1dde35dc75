"""Personal data against plain patterns and a brute-force random field. All texts, numbers and addresses are made up."""

import random
import re
from itertools import product

import numpy as np

from lifespark.llm import personal_data as pd

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plainly(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
            right = (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True, 14 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, 10 <= len(number) <= 15)
            if right[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_patterns_equal_plain_ones():
    rng = random.Random(3)
    parts = ["a", "B.c", "@", "é", "-", ".", "1", "25", "256", "0007", " ", "+", "(", ")", "4111 1111 1111 1111", "x@y.zz", "1.2.3.4", "+1 (555) 555-0100", "_", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert pd.pattern_spans(text) == plainly(text), text


def test_long_words_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 500_000, "a@" * 500_000, "+" * 1_000_000):
        assert len(pd.pattern_spans(text)) < 200_000


def test_message_passing_equals_enumeration():
    """Exact on a tree of tokens with both kinds of links."""
    rng = np.random.default_rng(1)
    own, shared = rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3))
    links = np.array([(0, 1, 0), (1, 2, 1), (1, 3, 0), (0, 4, 1)])
    total = np.zeros((5, 3))
    for labels in product(range(3), repeat=5):
        weight = np.exp(sum(own[i, x] for i, x in enumerate(labels)) + sum(shared[k, labels[a], labels[b]] for a, b, k in links))
        total[range(5), labels] += weight
    chances, pairs = pd.message_passing(own, links, shared, 60)
    assert np.allclose(chances, total / total.sum(axis=1, keepdims=True), atol=1e-6)
    assert np.allclose(pairs.sum(axis=2), chances[links[:, 0]], atol=1e-6)


def made_up(rng, i):
    words = [rng.choice(["the", "call", "on", "of", "Anna", "page", "over"]) for _ in range(12)]
    phone = f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    words[3] = [f"+1 {phone}", f"{rng.randrange(1900, 2020)}", f"x{i}@mail.example.com", f"{rng.randrange(10**15, 10**16)}"][i % 4]
    if i % 8 == 0:
        words[9] = f"+1 {phone}"
    return " ".join(words)


def test_distant_mentions_get_one_label(spark):
    rng = random.Random(7)
    texts = [made_up(rng, i) for i in range(1200)]
    field = pd.train(spark.createDataFrame([(t,) for t in texts + texts[:1] * 500], "text string"))
    known, other = "Ring +1 (212) 555-0199 soon. ", "It took from 1998 to 2004, see page 12."
    docs = [(1, known + "Or (212) 555-0199, she said."), (2, other), (3, known + other), (None, None), (3, ""), (4, "x " * 10 + known)]
    frame = spark.createDataFrame([(i, t, "extra") for i, t in docs], "doc_id long, text string, spans string")
    got = sorted(((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in pd.find(frame, field).collect()), key=str)
    first = ("phone", 5, 22)
    assert got == sorted([(1, [first, ("phone", 32, 46)]), (2, []), (3, [first]), (None, []), (3, []), (4, [("phone", 25, 42)])], key=str)
    rows = {(r.doc_id, r.n_phone, r.n_email, r.spans) for r in pd.digests(pd.find(frame, field)).collect()}
    assert (1, 1, 0, "phone:5:22,phone:32:46") in rows
    empty = frame.limit(0)
    assert pd.find(empty, pd.train(empty)).count() == 0
