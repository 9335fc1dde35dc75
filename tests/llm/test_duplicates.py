"""Near-duplicate search against brute force, on made-up rows."""

import numpy as np
import pytest

from lifespark.llm import simhash, vectors
from lifespark.llm.components import connected_components


def components(ids, linked):
    """Smallest id reachable from each id over a boolean matrix of links."""
    lowest = np.array(ids)
    while True:
        after = np.where(linked, lowest[None, :], 1 << 60).min(axis=1)
        if (after == lowest).all():
            return dict(zip(ids, lowest.tolist()))
        lowest = after


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 60)] + [(101, 100), (100, 100), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 60)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_codes_connect_what_brute_force_connects():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 900, dtype=np.uint64)
    for i in range(0, 600, 2):  # near copies, 0 to 6 bits away
        codes[i + 1] = codes[i] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, i % 7, dtype=np.uint64), initial=np.uint64(0))
    linked = np.bitwise_count(codes[:, None] ^ codes) <= 4
    found = np.eye(len(codes), dtype=bool)
    for a, b in simhash.close_codes(codes, 4):
        assert linked[a, b]
        found[a, b] = found[b, a] = True
    assert components(range(900), found) == components(range(900), linked)


def test_document_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(12)]
    texts += [t + " end" for t in texts[:6]] + [t.upper() for t in texts[:3]] + ["", None, " \n", "one two", "ONE  two", "x " * 30_000]
    rows = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r for r in simhash.near_duplicates(rows).collect()}
    codes = np.array([simhash.fingerprint((t or "").encode()) for t in texts]).view(np.uint64)
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{c:016x}" for i, c in enumerate(codes)}
    linked = np.bitwise_count(codes[:, None] ^ codes) <= 4
    assert {i: r.component_id for i, r in found.items()} == components(range(len(texts)), linked)
    assert found[0].component_id == found[18].component_id == 0  # letter case doesn't matter
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [1024, 8])
def test_vector_links_match_brute_force(spark, monkeypatch, limit):
    """A small ``limit`` deals groups into chunks, which must change nothing."""
    monkeypatch.setattr(vectors, "GROUP_ROWS", limit)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    rows = [v + rng.normal(size=16) * 0.04 * np.linalg.norm(v) / 4 * (k % 4) for v in base for k in range(6)]
    labels = [i % 3 if i % 17 else None for i in range(len(rows))]
    rows, labels = rows + [rows[1] * 2, rows[1]], labels + [labels[1], labels[1]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = [(i, v.tolist(), y) for i, (v, y) in enumerate(zip(rows, labels))] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicates(df).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    known = np.array([y is not None for y in labels])
    same = np.array([[a == b for b in labels] for a in labels]) & known
    linked = (unit @ unit.T >= 0.98) & same | np.eye(len(rows), dtype=bool)
    assert {i: found[i].n_links for i in range(len(rows))} == dict(enumerate((linked.sum(axis=1) - 1).tolist()))
    assert {i: found[i].component_id for i in range(len(rows))} == components(range(len(rows)), linked)
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert vectors.near_duplicates(df.limit(0)).count() == 0
