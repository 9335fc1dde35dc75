"""The operators of this subpackage over a folder of tables.

Each job takes ``(spark, data_dir)``, reads whole tables of ``data_dir`` and
returns one row per document, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifespark.llm import alignment, language_model, packing, personal_data, quality, simhash, subwords, toxicity, vectors
from lifespark.llm.support import fold, with_size


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4
    differing bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ConvolutionalClassifier:
    """Learns from labelled documents outside the held-out third."""
    toxic = labels.where(fold("doc_id", 3) != 1).select(F.col("doc_id").alias("_labelled"), F.col("toxic").alias("_toxic"))
    labelled = with_size(documents, "_size").join(toxic, F.col("doc_id") == F.col("_labelled"))
    return toxicity.train(labelled, label="_toxic", key="doc_id", size="_size")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks the third of all
    documents whose labels the model never sees."""
    documents = table(spark, data_dir, "documents")
    model = toxicity_model(documents, table(spark, data_dir, "labels"))
    scored = toxicity.score(documents.select("doc_id", "lang", "text"), model)
    return scored.select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"),
        "toxic",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at cosine 0.98 within a label."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"), threshold=0.98)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth is held out of training."""
    scored = language_model.score(table(spark, data_dir, "documents"), learns=fold("doc_id", 10) != 0)
    return scored.withColumn("learnt", ~F.col("learnt")).withColumnRenamed("learnt", "held_out")


def sampled_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document."""
    return subwords.encode(table(spark, data_dir, "documents"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by patterns and by a field trained on them."""
    documents = table(spark, data_dir, "documents")
    return personal_data.digests(personal_data.find(documents, personal_data.train(documents)))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary match in every document."""
    return alignment.align(table(spark, data_dir, "documents"))
