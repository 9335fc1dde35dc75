"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether most word shingles of the
text hash to a set bit; near copies differ in few bits. Pairs within a small
bit distance are found exactly:

1. Equal fingerprints are collapsed, so thousands of copies cost one row.
2. The 64 bits are cut into ``max_bits + 2`` blocks. Two fingerprints within
   ``max_bits`` agree in at least two whole blocks, so fingerprints are
   grouped by every pair of blocks and no close pair is missed.
3. Each group is searched with a vantage-point tree: fingerprints are split
   by Hamming distance from a chosen one, branches that the triangle
   inequality rules out are never compared, and those near the boundary are
   searched on both sides.

A vantage-point tree over all 64 bits would have to visit most branches,
since unrelated fingerprints all lie about 32 bits apart; grouping by blocks
first keeps the work near-linear and loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.llm.components import connected_components
from lifespark.llm.support import bounded_groups, saved, text_bytes

GROUP_ROWS = 2048
LEAF_ROWS = 256
HASH_SEED = 42
PARTS = 32  # tasks over which the fingerprints of one large component are spread


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of UTF-8 ``text`` as a signed 64-bit integer.

    A-Z are lower-cased, words are runs of anything but ASCII white space,
    and every run of ``shingle`` words counts, repeats included. A text with
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends.tolist()[min(shingle, len(words)) - 1 :]
    counts = np.zeros(2048, np.int64)
    for i in range(0, len(ends), 1 << 16):
        hashes = [xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts[i : i + (1 << 16)], ends[i : i + (1 << 16)])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.bincount((octets + np.arange(0, 2048, 256)).ravel(), minlength=2048)
    set_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    ones = (counts.reshape(8, 256) @ set_bits).ravel()
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("id"), text_bytes(text).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long").withColumnRenamed("id", key)


def close_codes(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all codes of an array within ``max_bits`` of each other.

    Returns index pairs: at most one per code and leaf, enough to connect
    whatever close pairs connect.
    """
    found: list[tuple[int, int]] = []
    waiting = [np.arange(len(codes))]
    while waiting:
        at = waiting.pop()
        if len(at) < 2:
            continue
        if len(at) > LEAF_ROWS:
            away = np.bitwise_count(codes[at] ^ codes[at[0]])
            middle = int(np.median(away))
            inner, outer = at[away <= middle + max_bits], at[away > middle]
            if len(inner) < len(at):
                waiting += [inner, outer]
                continue
        near = np.bitwise_count(codes[at][:, None] ^ codes[at]) <= max_bits
        unseen = np.ones(len(at), bool)
        for root in range(len(at)):
            if not unseen[root]:
                continue
            unseen[root] = False
            edge = np.array([root])
            while len(edge):
                edge = np.flatnonzero(near[edge].any(axis=0) & unseen)
                unseen[edge] = False
                found += [(int(at[root]), int(at[i])) for i in edge]
    return found


def block_masks(max_bits: int) -> list[int]:
    """Masks of every two of ``max_bits + 2`` blocks of 64 bits, as signed longs."""
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]


def close_fingerprints(codes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``)
    that connect all pairs within ``max_bits`` differing bits."""
    blocks = F.array(
        *[
            F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(block_masks(max_bits))
        ]
    )
    keyed = codes.select("fingerprint", F.inline(blocks))
    groups = bounded_groups(keyed, ["pair", "bits"], ["fingerprint"], GROUP_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ends = np.cumsum(lists.value_lengths().to_numpy())
            links = []
            for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
                own = values[a:b]
                if b - a == 2:
                    if int(own[0] ^ own[1]).bit_count() <= max_bits:
                        links.append((a, a + 1))
                else:
                    links += [(a + i, a + j) for i, j in close_codes(own, max_bits)]
            pairs = values[np.array(links, np.int64).reshape(-1, 2)].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups.select(F.col("members.fingerprint").alias("codes")).mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` (16 lower-case hex
    digits) and ``component_id``, the smallest key reachable over fingerprints
    that differ in at most ``max_bits`` bits.

    Texts that are null or have no words share fingerprint 0, so they group
    with each other. Rows with a null key keep a row and take the component
    of the others; a component of null keys only has a null id. An empty
    table gives an empty result.
    """
    rows = saved(fingerprints(docs, key, text, shingle), "fingerprints")
    codes = rows.groupBy("fingerprint").agg(F.min(key).alias("first"))
    joined = connected_components(close_fingerprints(codes.select("fingerprint"), max_bits))
    linked = joined.union(joined.select("component", "component").distinct())
    parts = F.array(*map(F.lit, range(PARTS)))
    classes = saved(codes.join(linked, codes.fingerprint == linked.node, "left").select("fingerprint", "first", "component"), "classes")
    firsts = classes.where("component is not null").groupBy("component").agg(F.min("first").alias("component_id"))
    dealt = classes.where("component is not null").withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.lit(PARTS)).cast("int"))
    of_linked = dealt.join(firsts.withColumn("part", F.explode(parts)), ["component", "part"]).select("fingerprint", "component_id")
    of_code = classes.where("component is null").select("fingerprint", F.col("first").alias("component_id")).union(of_linked)
    return rows.join(of_code, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
