"""The registry of all runs in one table.

Each row is ``(user_id, birthdate, valid_from, valid_to, copies)``: a registry row with
the date of the run that wrote it (null if it was there before the first run), that
of the run that replaced it (null if none did) and how often it is repeated. A run
adds only what it changes, so the table grows with new users and not with users
times runs, and the registry after any run is a selection of its rows.

Rows are kept in one folder per write and in buckets by ``user_id``. A join on the
user reads them without moving them, after any number of updates.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifespark.functions.dates import as_date
from lifespark.sinks.store import Commit, RunStore, children

COLUMNS = "user_id string, birthdate date, valid_from date, valid_to date, copies long"


def batch_of(commit: Commit) -> str:
    """The write that a commit's registry rows are part of: dates run together share one."""
    return commit.attempt.removesuffix(f"-{commit.key}")


class RegistryTable:
    """The registry table of a run store.

    ``buckets`` holds for a new table only; a few hundred MB a bucket are a good size.
    By default a table gets as many as the session has shuffle partitions.
    """

    def __init__(self, store: RunStore, buckets: int | None = None):
        self.store, self.spark = store, store.spark
        folder = f"{store.root}/registry_history"
        found = [n for n in children(self.spark, folder) if n.startswith("buckets=")]
        self.buckets = int(found[0][8:]) if found else int(buckets or self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.path = f"{folder}/buckets={self.buckets}"
        self.name = f"registry_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"

    def _declare(self) -> None:
        """Tell the session's catalog about the table and its folders."""
        if not self.spark.catalog.tableExists(self.name):
            place = self.path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {self.name} ({COLUMNS}, batch string) USING parquet PARTITIONED BY (batch) "
                f"CLUSTERED BY (user_id) INTO {self.buckets} BUCKETS LOCATION '{place}'"
            )
        if children(self.spark, self.path):
            self.spark.catalog.recoverPartitions(self.name)

    def append(self, rows: DataFrame, batch: str) -> None:
        """Add changes. They count once a commit names their batch."""
        self._declare()
        placed = rows.withColumn("batch", F.lit(batch)).repartition(self.buckets, "user_id")
        placed.write.mode("append").partitionBy("batch").bucketBy(self.buckets, "user_id").saveAsTable(self.name)

    def written(self, batch: str) -> DataFrame:
        """All rows of one write, committed or not."""
        self._declare()
        return self.spark.table(self.name).where(F.col("batch") == batch).drop("batch")

    def history(self, until=None, chain: list[Commit] | None = None) -> DataFrame:
        """Every registry row of the current runs, up to that on ``until``.

        A date run again leaves the earlier write's rows for it and later dates behind;
        each write counts up to its last date that is still current.
        """
        commits = self.store.chain() if chain is None else chain
        last = {batch_of(c): as_date(c.key) for c in commits if until is None or as_date(c.key) <= as_date(until)}
        self._declare()
        current = F.broadcast(self.spark.createDataFrame(list(last.items()), "batch string, until date"))
        rows = self.spark.table(self.name).where(F.col("batch").isin(list(last))).join(current, "batch")
        return rows.where(F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("until"))).drop("batch", "until")

    def as_of(self, date, chain: list[Commit] | None = None) -> DataFrame:
        """``(user_id, birthdate, copies)`` after the run on ``date``."""
        kept = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(as_date(date)))
        return self.history(date, chain).where(kept).select("user_id", "birthdate", "copies")


def first_rows(registry: DataFrame, first_run) -> DataFrame:
    """The rows that a first run starts from and those that replace them.

    ``registry`` is ``(user_id, birthdate)``; a missing birthdate holds until the
    first run, which fills in its own date.
    """
    run_day = F.lit(as_date(first_run))
    counted = registry.groupBy("user_id", "birthdate").agg(F.count(F.lit(1)).alias("copies"))
    none = F.lit(None).cast("date")
    before = F.struct("birthdate", none.alias("valid_from"), F.when(F.col("birthdate").isNull(), run_day).alias("valid_to"))
    filled = F.struct(run_day.alias("birthdate"), run_day.alias("valid_from"), none.alias("valid_to"))
    rows = F.when(F.col("birthdate").isNull(), F.array(before, filled)).otherwise(F.array(before))
    return counted.select("user_id", "copies", F.inline(rows)).select("user_id", "birthdate", "valid_from", "valid_to", "copies")


def added_rows(snapshot: DataFrame) -> DataFrame:
    """Users that runs add: new ones without a registry row, dated their run.

    ``snapshot`` is ``(as_of, user_id, state, paired)`` of one or more runs.
    """
    new = snapshot.where((F.col("state") == "N") & ~F.col("paired")).groupBy("user_id", "as_of").agg(F.count(F.lit(1)).alias("copies"))
    return new.select("user_id", F.col("as_of").alias("birthdate"), F.col("as_of").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "copies")
