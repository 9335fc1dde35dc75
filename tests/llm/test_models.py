"""Learned scores on held-out made-up texts, and quality and licence rules."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from lifespark.llm import grading, jobs, language_model, licenses, quality, toxicity
from lifespark.llm.support import drawn_rows

WORDS = ["river", "stone", "green", "walk", "table", "cloud", "paper", "light", "garden", "music", "window", "bread"]


def texts(n, seed, extra=()):
    rng = random.Random(seed)
    return [" ".join([*rng.choices(WORDS, k=rng.randint(20, 80)), *extra]) for _ in range(n)]


def test_toxicity_separates_held_out_texts(spark):
    """Made-up insults; the held-out texts have forms never seen in training."""
    rows = [(t, 0, "en") for t in texts(300, 1)] + [(t, 1, "en") for i in range(100) for t in texts(1, i, [f"grobble{'abcdefgh'[i % 8]}x"])]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int, lang string"))
    held = [(t, False) for t in texts(50, 9)] + [(t, True) for t in texts(50, 8, ["grobblenew"])] + [("", False), (None, False), ("calm " * 50_000, False)]
    df = spark.createDataFrame(held, "text string, toxic boolean").withColumn("lang", F.lit(None).cast("string")).withColumn("want", F.col("toxic"))
    found = toxicity.score(df, model).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.7) == r.want for r in found) >= 101
    empty = toxicity.train(df.limit(0).select("text", F.lit(1).alias("toxic"), "lang"))
    assert toxicity.score(df, empty).count() == len(held)


def test_grades_rank_held_out_texts(spark):
    signs = {0: ["%%% $$$"] * 9, 1: ["meh"] * 3, 2: []}
    rows = [(t, g) for g, extra in signs.items() for t in texts(100, g, extra)]
    model = grading.train(spark.createDataFrame(rows, "text string, grade int"))
    held = [(100 * g + i, t) for g, extra in signs.items() for i, t in enumerate(texts(30, 50 + g, extra))] + [(900, None)]
    found = {r.doc_id: r for r in grading.score(spark.createDataFrame(held, "doc_id long, text string"), model, wanted=1).collect()}
    means = [sum(found[100 * g + i].expected_grade for i in range(30)) / 30 for g in signs]
    assert means[0] < 0.5 < means[1] < 1.5 < means[2]
    assert not any(found[i].kept for i in range(30)) and all(found[200 + i].kept for i in range(30)) and 900 in found


def test_byte_model_is_a_distribution_that_knows_its_words(spark):
    """Made-up words; probabilities of all next bytes in a context add up to 1."""
    docs = [(i, t, "xy"[i % 2]) for i, t in enumerate(texts(60, 4) + ["", None, "Unseen wordlike rivers"])]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_model.score(df, F.col("doc_id") < 50).collect()}
    counts = Counter(w for i, t, _ in docs[:50] for w in [*t.lower().split(), None])
    n = sum(counts.values())
    for i, t, _ in docs:
        own = [*(t or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0
    assert found[62].bits_per_byte > 3 * found[55].bits_per_byte  # unseen words against a held-out text of known ones
    assert language_model.score(df.limit(0), F.lit(True)).count() == 0
    steps, _ = language_model.text_steps([[w.encode() for w in WORDS]])
    contexts = (int(steps[3]) >> 8 << 8, int(steps[0]) >> 8 << 8, 0x7A7A00)
    counts = Counter(steps.tolist())
    rows = [(s, counts[s], 1) for s in {*counts, *(c | b for c in contexts for b in range(256))}]
    chances = {r.step: 10**r.score for r in language_model.step_scores(spark.createDataFrame(rows, "step long, n long, seen long")).collect()}
    for context in contexts:
        assert abs(sum(chances[context | b] for b in range(256)) - 1) < 1e-9


def test_byte_model_reads_across_words_and_keeps_rare_contexts(spark, monkeypatch):
    docs = [(i, " ".join(WORDS)) for i in range(40)] + [(40, " ".join(WORDS)), (41, " ".join(reversed(WORDS))), (42, "zebra quilt"), (43, "zebra quilt")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score(df, ~F.col("doc_id").isin(40, 41, 43)).collect()}
    assert found[40] > found[41] + 5
    monkeypatch.setattr(language_model, "FREQUENT_STEPS", 1)  # no step is frequent enough to be looked up in tasks
    joined = {r.doc_id: r.score for r in language_model.score(df, ~F.col("doc_id").isin(40, 41, 43)).collect()}
    assert all(abs(joined[i] - found[i]) < 1e-6 for i in found)


def test_quality_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(3)
    good = [(i, "\n".join(" ".join(rng.choices([w + s for w in WORDS for s in ("", "s", "ed", "ing")], k=9)) for _ in range(9)), "en") for i in range(80)]
    junk = [(100, " ".join(f"{w}***" for w in texts(1, 2)[0].split()), "en"), (101, "too short", "en"), (102, None, None), (103, "again and again " * 40, "en"), (104, "", "en")]
    rows = spark.createDataFrame(good + junk + good[:2], "doc_id long, text string, lang string").withColumn("source", F.lit("s")).withColumn("distance", F.lit(0))
    found = quality.judge(rows).collect()
    assert len(found) == 87 and {r.doc_id for r in found if r.kept} == set(range(80))
    assert {r.doc_id for r in found if r.base_failed} == {101, 102, 103, 104}
    row = next(r for r in found if r.doc_id == 103)
    assert (row.n_words, row.n_repeat_words, row.n_lines) == (120, 120, 1)
    assert quality.judge(rows.limit(0)).count() == 0


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [("LICENSE", f"Title\n{mit}\nmore"), ("a/x.py", "code"), ("a/b/COPYING", gpl), ("a/b/c/y.py", "code"), ("a/b/z.py", f"# {mit}"),
             ("a/bc/w.py", "the license of the work is under review"), (None, "code"), ("q.py", None)]
    rows = spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(files)], "id long, path string, text string").withColumn("license", F.lit("x"))
    found = {r.id: (r.license, r.source) for r in licenses.scan(rows, key="id").collect()}
    assert found == {0: ("MIT", None), 1: ("MIT", ""), 2: ("GPL-3.0", None), 3: ("GPL-3.0", "a/b"), 4: ("MIT", None), 5: ("MIT", ""), 6: (None, None), 7: ("MIT", "")}
    assert licenses.scan(rows.limit(0), key="id").count() == 0


def test_licences_come_from_whole_headers_and_licence_files(spark):
    """The standard wording, wrapped and commented as usual, with a made-up owner."""
    whole = {p.stem: p.read_text() for p in (licenses.TEXTS / "whole").glob("*.txt")}
    header = {p.stem: "Copyright (C) 2020 Some Owner\n\n" + p.read_text() for p in (licenses.TEXTS / "headers").glob("*.txt")}
    files = [(f"{name}/LICENSE", text, name) for name, text in whole.items()] + [(f"{name}/a/x.py", "import os", name) for name in whole]
    files += [(f"h/{name}.c", "/*\n" + text + "*/\nint x;", name) for name, text in header.items()]
    files += [(f"h/{name}.py", "".join(f"# {line}\n" for line in text.splitlines()) + "import os\n", name) for name, text in header.items()]
    files += [("h/cc.md", "text\nCreative Commons Attribution 4.0 International\n", "CC-BY-4.0"), ("h/none.py", "# Reads the rows of a table\nimport os\n", None)]
    found = {r.path: r.license for r in licenses.scan(spark.createDataFrame(files, "path string, text string, want string")).collect()}
    assert found == {path: want for path, _, want in files}


def test_licences_come_from_reworded_notices(spark):
    """Made-up notices that no template holds word for word, wrapped and with names filled in."""
    files = {
        "a.c": ("/* Copyright 2021 Some Owner. This file is part of Thing.\n * Thing is free software: you can redistribute it and/or modify it under the\n"
                " * terms of the GNU Affero General Public License as published by the Free Software\n * Foundation, either version 3 of the License, or any later version.\n"
                " * Thing is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the\n * GNU Affero General Public License for more details. */\nint x;", "AGPL-3.0"),
        "b.py": ("# Thing is made available under the Apache License, Version 2.0 (the \"License\");\n# you may not use it except in compliance with the License. A copy is at\n"
                 "# http://www.apache.org/licenses/LICENSE-2.0 and it is distributed on an \"AS IS\" BASIS,\n# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.\nimport os", "Apache-2.0"),
        "c.py": ("# This module opens the public door of the general store\nimport os", None),
    }
    files["d.c"] = (files["a.c"][0].replace("Affero ", ""), "GPL-3.0")
    rows = spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.scan(rows).collect()} == {p: want for p, (_, want) in files.items()}


def test_outlier_limits_come_from_the_tightest_half(spark):
    """One group with two kinds of rows, against every half of a small group."""
    rng = np.random.default_rng(5)
    names, floors = list(quality.STATISTICS), np.array([floor for _, floor in quality.STATISTICS.values()])
    tight, wide = rng.normal(2, 0.05, (7, 4)), rng.normal(0, 2, (6, 4))
    rows = np.concatenate([wide, tight])
    df = spark.createDataFrame([("g", *map(float, r)) for r in rows], ["kind", *names])
    found = quality.robust_centers(df, ["kind"]).collect()

    def volume(half):
        return np.linalg.slogdet(quality.HALF_FACTOR * np.cov(rows[list(half)].T, bias=True) + np.diag(floors**2))[1]

    best = min(combinations(range(len(rows)), 7), key=volume)
    assert len(found) == 1 and np.allclose([found[0][f"m_{i}"] for i in range(4)], rows[list(best)].mean(axis=0))


def test_samples_are_bounded_when_most_rows_are_copies(spark):
    """A third of the rows are copies of one text."""
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, "same text").otherwise(F.concat(F.lit("text "), "id")).alias("t"))
    drawn = drawn_rows(rows, "id", "t", most_rows=600, most_bytes=10**9).collect()
    assert 450 < len(drawn) < 750 and 120 < sum(r.t == "same text" for r in drawn) < 280
    assert sum(len(r.t) for r in drawn_rows(rows, "id", "t", 10**9, most_bytes=9000).collect()) < 12_000
    assert drawn_rows(rows, "id", "t", 10**9, 10**9).count() == 6000 and drawn_rows(rows.limit(0), "id", "t", 5, 5).count() == 0


def test_labelled_texts_are_counted_without_shuffling_them(spark, monkeypatch, capsys):
    """Reads from the plan of the count which columns are shuffled for the join."""
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts(40, 6))], "doc_id long, text string, lang string")
    labels = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    kind = type(docs)
    monkeypatch.setattr(kind, "first", lambda self, first=kind.first: (self.explain("formatted"), first(self))[1])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.toxicity_model(docs, labels)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("doc_id#" in columns for columns in shuffled) and not any("text#" in columns for columns in shuffled)
