"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and decides for itself: quality
rules and toxicity drop documents, near-duplicate search keeps one document of
each group, and packing lays the rest out in sequences. Stages are written
as Parquet and read back, so a failed run can go on from the last one written.

Every stage takes rows as they come: a null or empty text fails the quality rules,
a null language or source is a group of its own, and ids may be null or repeated,
since rows are told apart by their place. Further columns pass through unchanged
whatever their names, up to packing, which returns pieces. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifespark.llm import jobs, packing, quality, simhash, toxicity
from lifespark.llm.support import saved


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select("text", "lang", "source", F.struct("*").alias("row"))
    return quality.judge(rows, carry=["row"]).where("kept").select("row.*")


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, lets pass."""
    model = jobs.toxicity_model(docs.select("doc_id", "text", "lang"), jobs.table(spark, sf_dir, "labels"))
    read = ("text", "lang")
    rows = docs.select(*read, F.struct(*[c for c in docs.columns if c not in read]).alias("row"))
    kept = toxicity.score(rows, model).where("not toxic")
    return kept.select(*[F.col(c) if c in read else F.col("row")[c].alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    rows = saved(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    groups = simhash.near_duplicates(rows.select("number", "row.text"), key="number", shingle=4, max_bits=4)
    others = groups.where("number <> component_id").select("number")
    return rows.join(others, "number", "left_anti").select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences of 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", harmless_documents),
    ("near duplicates", distinct_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
