"""Cleaning up after chained runs.

Runs leave behind what they replaced, what they never finished and tables they
only worked with. A clean-up keeps a compressed copy of each date's snapshot,
reduces the run log to the current records, writes down what is no longer needed
and then removes it. It removes only what this process wrote itself; the list shows the
rest. Current outputs are never touched, so it can stop anywhere and start again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.functions.dates import as_date
from lifespark.plans.lifecycle import COUNTS, REGISTRY, SCHEMAS, SNAPSHOT
from lifespark.sinks.registry import RegistryTable, batch_of
from lifespark.sinks.store import RunStore, begun_here, children, new_attempt

ARCHIVE, REMOVALS = "snapshot_archive", "removals"


def outdated(store: RunStore) -> list[tuple[str, str]]:
    """``(folder, attempt)`` of every output that no current run rests on."""
    chain = store.chain()
    current, batches = {c.attempt for c in chain}, {batch_of(c) for c in chain}
    found = []
    for table in children(store.spark, store.root):
        folder = f"{store.root}/{table}"
        keys = [n for n in children(store.spark, folder) if n.startswith(("key=", "buckets="))] or [""]
        for key in keys:
            place = f"{folder}/{key}".rstrip("/")
            for name in children(store.spark, place):
                kind, _, attempt = name.partition("=")
                if kind == "attempt" and attempt not in current or kind == "batch" and attempt not in batches:
                    found.append((f"{place}/{name}", attempt))
    log = store.log_folder()
    found += [(f"{store.root}/_commits/{n}", n[6:]) for n in children(store.spark, f"{store.root}/_commits") if log and not log.endswith(n)]
    return found


def clean_up(store: RunStore) -> list[str]:
    """Archive, reduce the log, list and remove; returns the folders removed."""
    chain = store.chain()
    kept = {(c.key, c.attempt) for c in chain}
    archived = {(k[4:], a[8:]) for k in children(store.spark, f"{store.root}/{ARCHIVE}") for a in children(store.spark, f"{store.root}/{ARCHIVE}/{k}")}
    new = sorted(kept - archived)
    if new:
        rows = store.rows(SNAPSHOT, new, SCHEMAS[SNAPSHOT])
        names = store.spark.createDataFrame(new, "key string, attempt string")
        copies = rows.join(F.broadcast(names), "key").hint("rebalance", "key")
        copies.write.mode("append").option("compression", "zstd").partitionBy("key", "attempt").parquet(f"{store.root}/{ARCHIVE}")
    log = store.log_folder()
    if log and sum(n.startswith("part-") for n in children(store.spark, log)) > 1 or len(store.commits()) > len(chain):
        store.rewrite_log(chain)
    unneeded = outdated(store)
    removable = [folder for folder, attempt in unneeded if begun_here(attempt)]
    if unneeded:
        listed = [(folder, folder in set(removable)) for folder, _ in unneeded]
        store.spark.createDataFrame(listed, "folder string, removable boolean").coalesce(1).write.json(f"{store.root}/{REMOVALS}/at={new_attempt()}")
    for folder in removable:
        path = store.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(store.spark._jsc.hadoopConfiguration()).delete(path, True)
    return removable


def kept_rows(store: RunStore) -> DataFrame:
    """``(as_of, table_name, n_rows)``: rows read back from the snapshot, the registry and
    the counts of every current run."""
    chain = store.chain()
    attempts = [(c.key, c.attempt) for c in chain]
    dates = F.array(*[F.lit(as_date(c.key)) for c in chain])
    parts = [
        store.rows(t, attempts, SCHEMAS[t]).groupBy(F.to_date("key").alias("as_of")).agg(F.count(F.lit(1)).alias("n")).select("as_of", F.lit(t).alias("table_name"), "n")
        for t in (SNAPSHOT, COUNTS)
    ]
    # Registry rows are summed by the runs that wrote and replaced them before they fan out to the dates.
    spans = RegistryTable(store).history().groupBy("valid_from", "valid_to").agg(F.sum("copies").alias("n"))
    holds = F.filter(dates, lambda d: (F.col("valid_from").isNull() | (F.col("valid_from") <= d)) & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))
    parts.append(spans.select(F.explode(holds).alias("as_of"), F.lit(REGISTRY).alias("table_name"), "n"))
    each = store.spark.range(1).select(F.explode(dates).alias("as_of"))
    parts.append(each.select("as_of", F.explode(F.array(*map(F.lit, (SNAPSHOT, REGISTRY, COUNTS)))).alias("table_name"), F.lit(0).cast("long").alias("n")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("as_of", "table_name").agg(F.sum("n").alias("n_rows"))
