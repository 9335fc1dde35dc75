"""Pipeline stages on made-up odd rows: repeated and null ids, and columns named like a stage's own."""

import os

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_stages_keep_odd_rows_whole(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    no_id = docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    silent = docs.limit(2).withColumn("text", F.lit(None).cast("string"))
    rows = docs.union(docs).union(no_id).union(silent).withColumns({c: F.lit("own") for c in ("n_words", "kept", "score", "toxic", "number", "row", "component_id", "_toxic")})
    rows.count()
    for name, stage in pipeline.STAGES[:-1]:
        left = stage(spark, rows, folder)
        assert left.columns == rows.columns and left.dtypes == rows.dtypes, name
        found = left.collect()
        assert found and all(r[c] == "own" for r in found for c in rows.columns[-8:]), name
        assert stage(spark, rows.limit(0), folder).count() == 0
    texts = [r.text for r in found]
    assert len(texts) == len(set(texts)) <= 61  # one row of every group, repeated and null ids included
    pieces = pipeline.training_sequences(spark, rows, folder)
    assert pieces.where("piece = 0").count() == rows.count()
    assert pipeline.training_sequences(spark, rows.limit(0), folder).count() == 0
