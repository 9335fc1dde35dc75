"""Near-duplicate vectors within a label, by cosine similarity.

Vectors are turned by random rotations and reduced to the signs of their
coordinates. Groups of equal signs bring similar vectors together. Within a
group, one rotation's signs and a stored correction factor give an unbiased
estimate of each inner product with a confidence bound; only pairs whose bound
reaches the threshold are computed exactly, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.llm.components import connected_components
from lifespark.llm.support import bounded_groups, saved

# Fewest signs in a group key. Labels with more vectors get longer keys, so that a
# group of unrelated vectors stays small, and more keys to make up for it.
KEY_BITS = 12
# Chance that two vectors just at the threshold share no key; closer ones miss less often.
MISSED = 1e-4
GROUP_ROWS = 1024
PAIRS = 1 << 19  # compared at once
# Standard errors that an estimate may be off before a pair is left out.
CONFIDENCE = 5.0


def rotations(size: int, columns: int, seed: int = 0) -> np.ndarray:
    """Random orthogonal matrices of ``size``, side by side, as many as needed."""
    rng = np.random.default_rng([seed, size])
    turns = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-columns // size))]
    return np.concatenate(turns, axis=1)


def key_sizes(largest: int, threshold: float) -> tuple[int, int]:
    """Signs per key and number of keys for labels of up to ``largest`` vectors.

    A random direction gives two vectors different signs with a chance of
    their angle by pi.
    """
    bits = min(max(KEY_BITS, math.ceil(math.log2(max(largest, 1)))), 30)
    same = (1 - math.acos(min(threshold, 1.0)) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(MISSED) / math.log1p(-same))) if same < 1 else 1


def group_keys(vectors: np.ndarray, turns: np.ndarray, bits: int) -> np.ndarray:
    """Keys of ``bits`` signs for each unit vector, one for every ``bits`` columns of ``turns``."""
    signs = (vectors @ turns > 0).reshape(len(vectors), -1, bits)
    return (signs @ (1 << np.arange(bits))).astype(np.int32)


def possible(vectors: np.ndarray, turn: np.ndarray, threshold: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs ``a``, ``b`` of unit vectors may reach ``threshold``, judged by sign codes.

    One side is the exact vector, the other only its signs and correction
    factor; a pair stays if either way its bound reaches the threshold.
    """
    size = vectors.shape[1]
    turned = vectors @ turn
    codes = np.where(turned > 0, 1.0, -1.0) / np.sqrt(size)
    factor = np.maximum((turned * codes).sum(axis=1), 1e-9)
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / max(size - 1, 1)) / factor
    found = np.zeros(len(a), bool)
    for one, other in ((a, b), (b, a)):
        left = np.flatnonzero(~found)
        estimate = np.einsum("ij,ij->i", turned[one[left]], codes[other[left]]) / factor[other[left]]
        found[left] = estimate + error[other[left]] + 1e-9 >= threshold
    return found


def pairs_within(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of every two members of the same group, for groups laid end to end,
    about ``PAIRS`` at a time."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    following = ends - np.arange(len(ends)) - 1
    total = np.cumsum(following)
    cuts = np.unique(np.searchsorted(total, np.arange(0, total[-1] + PAIRS, PAIRS), "left")) if len(total) else []
    for low, high in zip([0, *cuts], [*cuts, len(ends)]):
        n = following[low:high]
        a = np.repeat(np.arange(low, high), n)
        yield a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)


def near_duplicates(
    rows: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors of its label at
    cosine ``threshold`` or more), ``component_id`` (smallest key reachable over
    links) and ``kept`` (whether that is its own).

    Links need equal labels that aren't null. Vectors that are null, empty,
    zero or hold a null or non-finite component link with nothing, as do
    vectors of different length. Equal vectors are compared once and counted
    with their number, so a large group of copies costs no more than one row.
    """
    doubles = F.col(vector).cast("array<double>")
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(doubles, lambda x: x != 0)
    digest = F.when(F.col(label).isNotNull() & F.coalesce(usable, F.lit(False)), F.sha2(F.concat_ws(",", F.col(label).cast("string"), F.array_join(doubles, ",")), 256))
    own = rows.select(F.col(key).alias("id"), F.col(label).alias("label"), doubles.alias("vector"), digest.alias("digest"))
    alike = own.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector")
    )
    distinct = saved(alike, "vectors")

    largest = distinct.groupBy("label").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    bits, keys = key_sizes(largest, threshold)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            own = np.zeros((batch.num_rows, keys), np.int32)
            for size in np.unique(sizes).tolist():
                if size not in turns:
                    turns[size] = rotations(size, keys * bits)[:, : keys * bits]
                at = np.flatnonzero(sizes == size)
                own[at] = group_keys(units(batch.column("vector").take(pa.array(at)), size), turns[size], bits)
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * keys, pa.array(own.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for size in np.unique(batch.column("size").to_numpy()).tolist():
                if size not in turns:
                    turns[size] = rotations(size, size)
                yield from compared(table.filter(pc.equal(table["size"], size)).combine_chunks(), size, turns[size])

    def compared(groups: pa.Table, size: int, turn: np.ndarray) -> Iterator[pa.RecordBatch]:
        lists = groups["members"].combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        members = lists.flatten()
        first, copies, chunk = (members.field(c).to_numpy() for c in ("first", "copies", "chunk"))
        vectors = units(members.field("vector"), size)
        own = members.field("keys").flatten().to_numpy().reshape(-1, keys)
        number = np.repeat(groups["number"].to_numpy(), lengths)
        apart = np.repeat(groups["first"].to_numpy() != groups["second"].to_numpy(), lengths)
        for a, b in pairs_within(lengths):
            # A pair belongs to the first key that it shares, and to one pair of chunks.
            new = ~apart[a] | (chunk[a] != chunk[b])
            a, b = a[new], b[new]
            new = (own[a] == own[b]).argmax(axis=1) == number[a]
            a, b = a[new], b[new]
            if len(a):
                low, high = a.min(), b.max() + 1
                maybe = possible(vectors[low:high], turn, threshold, a - low, b - low)
                a, b = a[maybe], b[maybe]
            near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
            a, b = a[near], b[near]
            if not len(a):
                continue
            others = np.bincount(a, copies[b], len(first)) + np.bincount(b, copies[a], len(first))
            at = np.flatnonzero(others)
            joined = forest(np.searchsorted(at, a), np.searchsorted(at, b), len(at))
            counted = [first[at], first[at], others[at].astype(np.int64)]
            tied = [first[at[joined[:, 0]]], first[at[joined[:, 1]]], np.zeros(len(joined), np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(counted, tied)], ["a", "b", "n"])

    kinds = "digest string, first long, copies long, label {}, vector array<double>".format(distinct.schema["label"].dataType.simpleString())
    with_keys = distinct.select("digest", F.col("first").cast("long"), "copies", "label", "vector").mapInArrow(keyed, kinds + ", keys array<int>")
    spread = with_keys.select("*", F.size("vector").alias("size"), F.posexplode("keys").alias("number", "signs"))
    groups = bounded_groups(spread, ["label", "size", "number", "signs"], ["first", "copies", "vector", "keys"], GROUP_ROWS)
    links = saved(groups.mapInArrow(linked, "a long, b long, n long"), "links")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    classes = connected_components(links.select("a", "b")).withColumnRenamed("node", "first")
    found = (
        distinct.select("digest", "first", "copies").join(counts, "first", "left").join(classes, "first", "left")
        .select("digest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    return own.select("id", "digest").join(found, "digest", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").cast("long").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
    )


def units(lists: pa.ListArray, size: int) -> np.ndarray:
    """Vectors of equal size, scaled to length 1 without overflow."""
    rows = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """At most ``n - 1`` links that connect what links ``a`` to ``b`` connect:
    every node with the smallest node it can reach."""
    lowest = np.arange(n)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        np.minimum.at(lowest, b, before[a])
        lowest = lowest[lowest]
        if (lowest == before).all():
            node = np.flatnonzero(lowest != np.arange(n))
            return np.stack([node, lowest[node]], axis=1)
