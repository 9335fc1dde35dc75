"""Packing tokenised documents into training sequences of fixed length.

Documents become token ids followed by an end id. Those longer than a
sequence are cut into full sequences from the end, so only their first piece
can be shorter. Packing then needs the pieces' lengths alone, and there are
at most ``capacity`` different lengths: the driver packs a histogram, where
one line stands for any number of equal bins, and Spark deals the pieces to
the places it lays out. The driver's work is bounded by the capacity, not
by the number of documents.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifespark.llm.support import saved

END_TOKEN = "<|endoftext|>"
# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000
RANKED_ROWS = 200_000


def token_encoder(ranks: bytes) -> Callable[[str], bytes]:
    """A function from text to token ids (little-endian unsigned 32-bit).

    ``ranks`` is the content of a rank file: lines of a base64 token and its
    id. Texts are cut before each single space between two words, where
    the split pattern always cuts, so a word's ids are found once and reused.
    """
    import re
    from array import array

    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    coding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={END_TOKEN: len(table)})
    irregular, cut = re.compile(r"\s\s|\A\s|\s\Z"), re.compile(r"(?<=\S) (?=\S)")
    known: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        words = (cut.split(text) if irregular.search(text) else text.split(" ")) if text else []
        if len(known) > CACHED_WORDS:
            known.clear()
        out = [array("I", coding.encode(words[0], allowed_special="all")).tobytes()] if words else []
        for word in words[1:]:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = array("I", coding.encode(" " + word, allowed_special="all")).tobytes()
            out.append(ids)
        return b"".join(out)

    return encode


def token_pieces(
    docs: DataFrame, capacity: int = 2048, key: str = "doc_id", text: str = "text", ranks_file: str | None = None
) -> DataFrame:
    """Every document's ids and end id 0, cut into pieces of at most ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids_crc32`` of the piece's ids as little-endian
    unsigned 32-bit integers. Null texts count as empty: the end id alone.
    ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(ranks.value)
        for batch in batches:
            out: list[tuple] = []
            for at, value in enumerate(batch.column(1)):
                ids = memoryview(encode(value.as_py() or "") + bytes(4))
                n = len(ids) // 4
                ends = range((n - 1) % capacity + 1, n + 1, capacity)
                starts = [0, *ends[:-1]]
                out += [(at, i, a, b - a, crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(starts, ends))]
            at, piece, start, length, crc = np.array(out, np.int64).reshape(-1, 5).T
            arrays = [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    schema = "id long, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", key)


def best_fit(counts: dict[int, int], capacity: int) -> Counter[tuple[int, ...]]:
    """Bins as ``{lengths in the bin: number of such bins}``.

    Takes lengths from the longest down and puts each into the fullest bin
    that has room, all equal bins and equal lengths at once.
    """
    room: dict[int, Counter[tuple[int, ...]]] = {}
    rooms: list[int] = []

    def put(space: int, bin_: tuple[int, ...], n: int) -> None:
        if space not in room:
            room[space] = Counter()
            insort(rooms, space)
        room[space][bin_] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, left)
                n = left // each
                put(capacity - each * length, (length,) * each, n)
            else:
                space = rooms[at]
                bin_, have = next(iter(room[space].items()))
                each = min(space // length, left)
                n = min(have, left // each)
                room[space][bin_] -= n
                if not room[space][bin_]:
                    del room[space][bin_]
                if not room[space]:
                    del room[space]
                    rooms.pop(at)
                put(space - each * length, bin_ + (length,) * each, n)
            left -= each * n
    bins: Counter[tuple[int, ...]] = Counter()
    for kinds in room.values():
        bins.update(kinds)
    return bins


def choices(bin_: tuple[int, ...]) -> dict[int, tuple[int, ...]]:
    """Total length of nothing, one or two of a bin's pieces, with the pieces."""
    return {sum(c): c for k in (2, 1, 0) for c in combinations(sorted(set(bin_) if k < 2 else bin_), k)}


def without(bin_: tuple[int, ...], taken: tuple[int, ...]) -> tuple[int, ...]:
    rest = list(bin_)
    for length in taken:
        rest.remove(length)
    return tuple(rest)


def improved(bins: Counter[tuple[int, ...]], capacity: int) -> Counter[tuple[int, ...]]:
    """Fewer or fuller bins by swaps between underfull ones.

    From the emptiest bin up, pieces go to a fuller bin: one moves there, or
    one or two are exchanged for one or two shorter ones. Every change makes
    the fuller bin fuller, which raises the sum of squared fills, so the
    search ends; bins left without pieces disappear. A bin without a useful
    swap waits until the others have changed and is then tried again, up to a
    round that finds no swap at all. The search stops early when the number of
    bins equals what the total length needs at least.
    """
    bins = Counter(bins)
    least = -(-sum(sum(b) * n for b, n in bins.items()) // capacity)
    settled: set[tuple[int, ...]] = set()
    changed = False
    while sum(bins.values()) > least:
        open_bins = sorted((b for b in bins if sum(b) < capacity), key=lambda b: (sum(b), b))
        source = next((b for b in open_bins if b not in settled), None)
        if source is None:
            if not changed:
                break
            settled.clear()
            changed = False
            continue
        gives, best = choices(source), (0, (), (), ())
        for target in reversed(open_bins):
            if sum(target) < sum(source) or (target == source and bins[source] < 2):
                continue
            space = capacity - sum(target)
            for back, lengths in choices(target).items():
                gain, give = max(((g - back, g) for g in gives if 0 < g - back <= space), default=(0, 0))
                if gain > best[0]:
                    best = (gain, target, gives[give], lengths)
            if best[0] and best[0] == capacity - sum(best[1]):
                break
        gain, target, given, returned = best
        if not gain:
            settled.add(source)
            continue
        changed = True
        n = bins[source] // 2 if source == target else min(bins[source], bins[target])
        for old in (source, target):
            bins[old] -= n
            if not bins[old]:
                del bins[old]
        for new in (without(source, given) + returned, without(target, returned) + given):
            if new:
                new = tuple(sorted(new, reverse=True))
                bins[new] += n
                settled.discard(new)
    return bins


def places(bins: Counter[tuple[int, ...]]) -> np.ndarray:
    """Runs of places for pieces of one length, as columns ``length``, ``rank``
    (of the run's first place), ``sequence`` (its bin) and ``offset``; the
    run's next places lie in the following bins. Sorted by length and rank."""
    runs, used, sequence = [], Counter(), 0
    for bin_, n in bins.items():
        offset = 0
        for length in bin_:
            runs.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def packed(pieces: DataFrame, capacity: int = 2048, key: str = "doc_id") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Needs columns ``key``, ``piece`` and ``length``; every length is between
    1 and ``capacity``. Sequences are filled from 0 without gaps. An empty
    table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    laid = places(improved(best_fit(counts, capacity), capacity))
    parts = 1 + sum(counts.values()) // RANKED_ROWS
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(key, "piece"), F.lit(parts)).cast("int"))
    within = Window.partitionBy("length", "_part").orderBy(key, "piece")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    ranked = (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(firsts, ["length", "_part"])
        .withColumn("_rank", F.col("_row") + F.col("_before"))
        .select(*pieces.columns, "_rank")
    )
    run_keys = laid[:, 0] << 48 | laid[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            own = laid[np.searchsorted(run_keys, length << 48 | rank, "right") - 1]
            kept = [batch.column(c) for c in batch.schema.names[:-1]]
            extra = [pa.array(own[:, 2] + rank - own[:, 1]), pa.array(own[:, 3])]
            yield pa.RecordBatch.from_arrays(kept + extra, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame, capacity: int = 2048, key: str = "doc_id", text: str = "text", ranks_file: str | None = None
) -> DataFrame:
    """Tokenise whole documents and pack them into as few sequences as found;
    see :func:`token_pieces` and :func:`packed` for the columns."""
    return packed(saved(token_pieces(docs, capacity, key, text, ranks_file), "pieces"), capacity, key)
