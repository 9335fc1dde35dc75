"""Stream sources and the per-batch commit pattern."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

def batch_key(batch_id: int) -> str:
    """Store key of a micro-batch; zero-padded so keys sort by batch."""
    return f"{batch_id:012d}"


# Input of one micro-batch unless a caller says otherwise: large enough to keep
# a cluster busy, small enough to redo after a failure.
BATCH_BYTES = 64 * 2**30


def stream_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """A Parquet table as a file stream, taken in batches of about
    ``batch_bytes`` of files, or of ``max_files_per_trigger`` files. ``path`` may be a folder that
    receives new files, or a table path ending in ``.parquet`` (a file or a
    folder); the schema is taken from the files already there."""
    source = path
    if path.rstrip("/").endswith(".parquet"):
        folder, name = os.path.split(path.rstrip("/"))
        # A one-element glob alternation matches exactly this path.
        source = os.path.join(folder, "{" + re.sub(r"([{}\[\]*?,\\])", r"\\\1", name) + "}")
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", batch_bytes)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def run_batches(
    stream: DataFrame,
    process,
    checkpoint: str,
    available_now: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``process(batch_df, batch_id)`` for every micro-batch with
    progress in ``checkpoint``. With ``available_now`` the query processes
    what is there and stops."""
    writer = stream.writeStream.foreachBatch(process).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
