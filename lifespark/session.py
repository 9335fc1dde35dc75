"""Session settings and the shared working folder.

Jobs that write intermediate tables (run stores, ingestion outputs) put them
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage visible to every executor. Only a local session without that
setting gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions; timestamps
# are compared in UTC; streaming counts per user are kept on disk, not on the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app: str = "lifespark", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for ``name`` under the checkpoint folder.

    A session on a cluster must name a shared checkpoint folder. A
    ``local`` session runs on one machine, so when it has none a fresh
    temporary folder is made and set as its checkpoint folder.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        base = tempfile.mkdtemp(prefix="lifespark-")
        spark.sparkContext.setCheckpointDir(base)
        base = checkpoint_dir(spark) or base
    return f"{base.rstrip('/')}/lifespark/{name}-{uuid.uuid4().hex[:12]}"
