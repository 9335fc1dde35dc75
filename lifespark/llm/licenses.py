"""Licences of source files: from notices in their text, or from their folder.

The comment that opens a file is compared as a whole with the standard headers
of licences, a licence file with their full texts, and single lines with short
notices, all by the cosine of their TF-IDF vectors. A licence file (``LICENSE``, ``COPYING``, ...) covers its folder, and
a file without a notice of its own inherits from the nearest folder above it
that has one. Everything is built-in functions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifespark.llm.support import saved

# Names of common licences and how single lines refer to them.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
)
# CC-BY-4.0 and CC-BY-NC-4.0 are there as CC-BY-SA-4.0, and AGPL-3.0 as GPL-3.0, with the differing clauses
# changed: to compare with, not to quote.
TEXTS = Path(__file__).parent / "license_texts"  # standard headers and whole texts, named by licence
BLOCK_COMMENT = r"""(?s)\A(?:#![^\n]*\n)?\s*(/\*.*?\*/|<!--.*?-->|\(\*.*?\*\)|\"{3}.*?\"{3}|'{3}.*?'{3})"""
COMMENT_LINE = r"^\s*(//|#|--|;|%|\*|$)"
# Words too common to tell licences apart.
COMMON = ("a an and any are as at be by for from has in is it not of on or our that the this to under use was with without").split()
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|copyright)([.-][^/]*)?$"
SIMILARITY = 0.7


def terms(text: Column) -> Column:
    """Lower-case words and numbers of a text, without common words."""
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)")), lambda x: ~x.isin(COMMON))


def weighed_terms(rows: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """``keys``, ``term`` and its number ``tf`` in each row's text."""
    return rows.select(*keys, F.explode(terms(F.col(text))).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("tf"))


def opening(text: Column) -> Column:
    """The comment at the start of a source text; empty without one."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda x: F.regexp_like(x, F.lit(COMMENT_LINE))), False)
    block = F.regexp_extract(text, BLOCK_COMMENT, 1)
    return F.when(block != "", block).otherwise(F.array_join(F.when(code > 0, F.slice(lines, 1, (code - 1).cast("int"))).otherwise(lines), "\n"))


def notices(files: DataFrame, templates: DataFrame, key: str, text: str, similarity: float, whole: bool = False) -> DataFrame:
    """Best template of each ``key`` whose text has a line close to one, or is
    close to one as a ``whole``: ``license`` and ``similarity``.

    Inverse document frequency is that of the templates, and a word that none
    has weighs as much as the rarest; in wholes, where names, years and
    descriptions are to be expected, as much as the commonest. Only lines with a template's telling
    words are compared: the words it shares with most others could not reach
    ``similarity`` by themselves.
    """
    numbered = templates.select("license", F.col("text").alias("wording"), F.xxhash64("license", "text").alias("template")).distinct()
    counted = weighed_terms(numbered, ["license", "template"], "wording")
    n = numbered.agg(F.count("*").alias("n"))
    frequency = counted.groupBy("term").agg(F.count("*").alias("df")).join(F.broadcast(n))  # one row
    idf = frequency.select("term", (F.log((F.col("n") + 1) / F.col("df")) + int(whole)).alias("idf"))
    unseen = n.select((F.lit(1.0) if whole else F.log(F.col("n") + 1)).alias("unseen"))
    weights = counted.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    length = weights.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    model = weights.join(length, "template").select("license", "template", "term", (F.col("weight") / F.col("length")).alias("part"))
    upwards = Window.partitionBy("template").orderBy("part", "term").rowsBetween(Window.unboundedPreceding, 0)
    telling = model.withColumn("covered", F.sum(F.col("part") ** 2).over(upwards)).where(F.col("covered") >= similarity**2)
    signs = telling.agg(F.concat_ws("|", F.array_sort(F.collect_set("term"))).alias("signs"))  # words of the templates
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.regexp_like(F.lower(x), F.concat(F.lit(r"(?<![\p{L}\p{N}])("), F.col("signs"), F.lit(r")(?![\p{L}\p{N}])"))))
    if whole:
        found = files.select(key, F.lit(0).alias("line"), F.col(text).alias("notice"))
    else:
        found = files.join(F.broadcast(signs)).select(key, F.posexplode(lines).alias("line", "notice"))
    own = weighed_terms(found, [key, "line"], "notice").join(F.broadcast(idf), "term", "left").join(F.broadcast(unseen))
    own = own.withColumn("weight", F.col("tf") * F.coalesce("idf", "unseen"))
    lengths = own.groupBy(key, "line").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"), F.collect_list(F.struct("term", "weight")).alias("own"))
    close = (
        lengths.select(key, "line", "length", F.inline("own"))
        .join(F.broadcast(model), "term")
        .groupBy(key, "line", "license", "template")
        .agg((F.sum(F.col("weight") * F.col("part")) / F.first("length")).alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max_by(F.struct("license", "similarity"), F.struct("similarity", "license"))
    return close.groupBy(key).agg(best.alias("best")).select(key, "best.license", "best.similarity")


def folder(path: Column) -> Column:
    """The folder of a path, ``""`` for the top."""
    return F.when(F.instr(path, "/") > 0, F.regexp_replace(path, "/[^/]*$", "")).when(path.isNotNull(), "")


def folder_licenses(folders: DataFrame, licensed: DataFrame) -> DataFrame:
    """``folder`` with the ``inherited`` licence of the nearest of itself and the
    folders above it in ``licensed``, and which one that is (``source``)."""
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(parts, 1, i), "/").alias("source")))
    steps = folders.select("folder", F.inline(above))
    nearest = F.max_by(F.struct("inherited", "source"), "depth")
    return steps.join(licensed, "source").groupBy("folder").agg(nearest.alias("found")).select("folder", "found.inherited", "found.source")


def scan(
    files: DataFrame, templates: DataFrame | None = None, key: str = "path", path: str = "path", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per file: ``key``, ``license``, ``similarity`` of its own notice, and
    ``source``, the folder that it inherits from (null with an own notice).

    ``templates`` has ``license`` and ``text``, for lines and wholes alike; by default lines
    are compared with :data:`NOTICES` and wholes with :data:`TEXTS`. A whole that
    matches outweighs any line. ``key`` identifies a file. Files without a notice, null texts included, inherit; those
    with a null path can't. Where a folder has several licence files, the
    closest match covers it. Without any licence the columns are null.
    """
    schema = "license string, text string"
    short = templates or files.sparkSession.createDataFrame(list(NOTICES), schema)
    full = templates or files.sparkSession.createDataFrame([(p.stem, p.read_text()) for p in sorted(TEXTS.glob("*/*.txt"))], schema)
    rows = files.select(F.col(key).alias("_key"), F.col(path).alias("_path"), F.col(text).alias("_text"))
    is_license = F.coalesce(F.col("_path").rlike(LICENSE_FILE), F.lit(False))
    wholes = rows.select("_key", F.when(is_license, F.col("_text")).otherwise(opening(F.col("_text"))).alias("_whole")).where("_whole <> ''")
    matches = notices(rows, short, "_key", "_text", similarity).withColumn("whole", F.lit(False))
    matches = matches.unionByName(notices(wholes, full, "_key", "_whole", similarity, whole=True).withColumn("whole", F.lit(True)))
    best = F.max_by(F.struct("license", "similarity"), F.struct("whole", "similarity")).alias("best")
    found = saved(matches.groupBy("_key").agg(best).select("_key", "best.license", "best.similarity"), "notices")
    own = rows.select("_key", "_path", folder(F.col("_path")).alias("folder")).join(found, "_key", "left")
    licensed = (
        own.where(F.col("license").isNotNull() & F.col("_path").rlike(LICENSE_FILE))
        .groupBy(F.col("folder").alias("source"))
        .agg(F.max_by("license", F.struct("similarity", "license")).alias("inherited"))
    )
    inherited = folder_licenses(own.select("folder").where("folder is not null").distinct(), licensed)
    return own.join(inherited, "folder", "left").select(
        F.col("_key").alias(key),
        F.coalesce("license", "inherited").alias("license"),
        "similarity",
        F.when(F.col("license").isNull(), F.col("source")).alias("source"),
    )
