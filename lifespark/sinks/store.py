"""A dated store for chained runs.

Each run of a dated job writes its tables into a fresh attempt directory::

    <root>/<table>/key=<key>/attempt=<attempt>/

and only then appends one record to the commit log ``<root>/_commits``. A
key (a run date) is complete once its record is in the log; readers see only
the latest committed attempt of each key. So

* a run that fails midway leaves no record, and readers keep seeing the
  previous attempt: a failed run never removes an earlier registry;
* rerunning a key supersedes its outputs without deleting anything;
* a record names the attempt of the previous key it was computed from, so a
  chain can tell which later keys went stale after an earlier rerun.

The log and the tables are ordinary Spark writes (JSON and Parquet) to the
store's root, which should be on shared storage on a cluster. When the log has
grown to many files, the next commit writes the latest record of every key to a
new folder, which readers use from then on.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("based_on", T.StringType()),
        T.StructField("committed_ns", T.LongType()),
    ]
)
# Log files from which the next commit starts a new log folder.
LOG_FILES = 50
# Attempts begun by this process: the only ones whose outputs it may remove.
_BEGUN: set[str] = set()


@dataclass(frozen=True)
class Commit:
    key: str
    attempt: str
    based_on: str | None
    committed_ns: int


def new_attempt() -> str:
    """A fresh attempt id that sorts by creation time."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _BEGUN.add(attempt)
    return attempt


def begun_here(attempt: str) -> bool:
    """Whether this process began the attempt, or the one whose id it extends."""
    return attempt[:29] in _BEGUN


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder of any file system that Spark can reach; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


class RunStore:
    """Attempt directories plus an append-only commit log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, key: str, attempt: str) -> str:
        return f"{self.root}/{table}/key={key}/attempt={attempt}"

    def write(self, df: DataFrame, table: str, key: str, attempt: str, partition_by=None) -> str:
        """Write one table of an attempt as Parquet; returns its path.

        A partitioned table is first rebalanced on its partition columns:
        adaptive execution then gives every partition value right-sized
        files (splitting a large day over several tasks) instead of one
        small file per task and value.
        """
        target = self.path(table, key, attempt)
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def commit(self, key: str, attempt: str, based_on: str | None = None) -> Commit:
        """Mark ``attempt`` as the current outputs of ``key``."""
        return self.commit_many([(key, attempt, based_on)])[0]

    def commit_many(self, records: list[tuple[str, str, str | None]]) -> list[Commit]:
        """Commit several ``(key, attempt, based_on)`` at once, in one log
        file, so they become current together."""
        now = time.time_ns()
        out = [Commit(k, a, b, now) for k, a, b in records]
        log = self.log_folder()
        if log and len(children(self.spark, log)) < LOG_FILES:
            self._write_log(out, log)
        else:
            self.rewrite_log([*(c for c in self.commits().values() if c.key not in {o.key for o in out}), *out])
        return out

    def log_folder(self) -> str | None:
        """Newest log folder that was written whole."""
        for name in reversed(children(self.spark, f"{self.root}/_commits")):
            if "_SUCCESS" in children(self.spark, f"{self.root}/_commits/{name}"):
                return f"{self.root}/_commits/{name}"
        return None

    def _write_log(self, commits: list[Commit], folder: str) -> None:
        rows = [(c.key, c.attempt, c.based_on, c.committed_ns) for c in commits]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(folder)

    def rewrite_log(self, commits: list[Commit]) -> None:
        """Start a new log folder that holds just these records."""
        self._write_log(commits, f"{self.root}/_commits/since={new_attempt()}")

    def commits(self) -> dict[str, Commit]:
        """Latest commit of every key. The log holds one short record per
        committed run, so it is read to the driver."""
        log = self.log_folder()
        latest: dict[str, Commit] = {}
        for r in self.spark.read.schema(COMMIT_SCHEMA).json(log).collect() if log else []:
            c = Commit(r["key"], r["attempt"], r["based_on"], r["committed_ns"])
            if c.key not in latest or c.committed_ns > latest[c.key].committed_ns:
                latest[c.key] = c
        return latest

    def chain(self) -> list[Commit]:
        """The commits that the latest one rests on, itself included, in order.

        Keys that were computed from outputs replaced since then are not among
        them: after an earlier date has run again, later ones are out of date.
        """
        commits = self.commits()
        by_attempt = {c.attempt: c for c in commits.values()}
        found = []
        at = max(commits.values(), key=lambda c: (c.committed_ns, c.key), default=None)
        while at is not None:
            found.append(at)
            at = by_attempt.get(at.based_on)
        return found[::-1]

    def current_path(self, table: str, key: str | None = None) -> str:
        """Folder of ``table`` in the current attempt of ``key``, by default
        the greatest committed key: where to find outputs kept as text."""
        commits = self.commits()
        found = commits[key if key is not None else max(commits)]
        return self.path(table, found.key, found.attempt)

    def rows(self, table: str, attempts: list[tuple[str, str]], schema: str) -> DataFrame:
        """Rows of the given ``(key, attempt)`` pairs with their string ``key``.
        A key for which nothing was written has no folder and gives no rows."""
        chosen = [f"{key}/{attempt}" for key, attempt in attempts]
        found = self.spark.read.schema(f"{schema}, key string, attempt string").parquet(f"{self.root}/{table}")
        return found.where(F.concat_ws("/", "key", "attempt").isin(chosen)).drop("attempt")

    def read(self, table: str, keys: list[str] | None = None, schema: str | None = None) -> DataFrame:
        """Committed rows of ``table`` for ``keys`` (all committed keys by
        default), with a string ``key`` column naming the key of each row.
        All attempts are read in one scan. A table that may be empty for a key
        needs its ``schema`` (DDL)."""
        commits = self.commits()
        chosen = [commits[k] for k in (keys if keys is not None else sorted(commits)) if k in commits]
        if not chosen:
            raise LookupError(f"no committed {table!r} for keys {keys!r} under {self.root}")
        if schema is not None:
            return self.rows(table, [(c.key, c.attempt) for c in chosen], schema)
        paths = [self.path(table, c.key, c.attempt) for c in chosen]
        df = self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*paths)
        return df.withColumn("key", F.col("key").cast("string")).drop("attempt")
