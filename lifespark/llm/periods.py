"""Stretches of a text that repeat a word sequence over and over.

A run is a stretch of words that are equal a fixed period apart, and that no
neighbouring word carries on. Runs are caught while a text grows word by word:

1. Every completed block of 8, 16, 32, ... words gets a catcher. With each
   further word the newest words, as many as the block has, are one suffix of
   the text so far; a catcher compares it with its block.
2. A suffix equal to the block at distance ``q`` makes a square if the words
   around them agree as well. Comparing outwards in both directions gives the
   whole stretch of period ``q``.
3. Squares of one stretch merge into one run with its smallest period.

A run of period ``q`` holds a completed block of more than half of ``q`` words and
its copy ``q`` words on, so none is missed. The comparisons of all appended
words, of many texts at once, are made together on hashes of 64 bits, which
takes time in proportion to the words and the number of block sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.llm.support import text_bytes

SHORTEST = 24  # words of a run
TIMES = 3  # periods of a run
SMALLEST_BLOCK = 8  # a run of 24 words holds one and its copy, whatever its period up to 15
BLOCK_WORDS = 250_000


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash of two."""
    h = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def window_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... words from each place on, for lengths up to ``longest``."""
    hashes = [mixed(words.astype(np.uint64), np.uint64(len(words)))]
    while 2 << len(hashes) - 1 <= min(longest, len(words)):
        half = hashes[-1]
        size = 1 << len(hashes) - 1
        hashes.append(mixed(half[:-size], half[size:]))
    return hashes


def agreement(hashes: list[np.ndarray], at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """Where words stop to equal those ``period`` further on, from ``at`` on
    (``step`` 1) or backwards (``step`` -1)."""
    at = at.copy()
    for level in reversed(range(len(hashes))):
        size, own = 1 << level, hashes[level]
        open_ = np.arange(len(at))
        while len(open_):
            left = at[open_] - (size if step < 0 else 0)
            fits = (left >= 0) & (left + period[open_] < len(own))
            open_, left = open_[fits], left[fits]
            open_ = open_[own[left] == own[left + period[open_]]]
            at[open_] += step * size
            if level < len(hashes) - 1:
                break
    return at


def periodic_runs(words: np.ndarray, longest: int, shortest: int = SHORTEST) -> np.ndarray:
    """Start, end (exclusive) and smallest period of every run of at least
    ``shortest`` words (24 or more) and three periods, in order of start and period.

    ``words`` holds one number per word; texts are laid end to end with a
    number of its own after each. ``longest`` is the longest text.
    """
    hashes = window_hashes(words, max(longest // TIMES, SMALLEST_BLOCK))
    found = np.zeros((0, 3), np.int64)
    for level in range(3, len(hashes)):
        size, own = 1 << level, hashes[level]
        blocks = np.zeros(-(-len(own) // size) * size, np.uint64)
        blocks[: len(own)] = own
        blocks = blocks.reshape(-1, size)
        catches = [blocks[1:] == blocks[:-1, :1]]
        if size == SMALLEST_BLOCK:
            catches.insert(0, blocks[:, 1:] == blocks[:, :1])
        for caught in catches:
            block, more = np.nonzero(caught)
            start, period = block * size, more + (size if len(caught) < len(blocks) else 1)
            # Within a run of a smaller period, the square belongs to that run.
            reach = np.zeros(len(words) + 1, np.int64)
            np.maximum.at(reach, found[:, 0], found[:, 1])
            new = (np.maximum.accumulate(reach)[start] < start + period + size) & (start + period < len(own))
            start, period = start[new], period[new]
            ends = agreement(hashes, start, period, 1) + period
            starts = agreement(hashes, start, period, -1)
            long = ends - starts >= np.maximum(shortest, TIMES * period)
            found = np.concatenate([found, np.stack([starts, ends, period], axis=1)[long]])
            found = found[np.lexsort(found.T[::-1])]
            found = found[np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))[: len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The runs of every text, and the text without its repetitions.

    Words are runs of anything but ASCII white space, compared exactly. Returns
    ``key``, ``n_runs``; of the run with most periods (then the first, then that of
    the smallest period) ``start``, ``length``, ``period`` and ``exponent_milli``, a
    thousandth of a period being the unit, or four nulls; ``runs``, all of them as
    ``start,length,period``; ``collapsed``, the words that no run repeats, joined by
    single spaces: of each run the first period stays.

    Every row gives one, whatever its key; a null text counts as empty and has no
    run. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, begin, size = [], 0, 0
            for i, value in enumerate(batch.column(1), 1):
                texts.append(value.as_py().split())
                size += len(texts[-1]) + 1
                if size >= BLOCK_WORDS or i == batch.num_rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*described(texts)), kinds)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, i - begin), *columns], names)
                    texts, begin, size = [], i, 0

    names = ["id", "n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed"]
    kinds = [pa.int64()] * 5 + [pa.list_(pa.string()), pa.binary()]
    rows = docs.select(F.col(key).alias("id"), text_bytes(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{n} long' for n in names[1:6])}, runs array<string>, collapsed binary"
    return rows.mapInArrow(run, schema).withColumn("collapsed", F.col("collapsed").cast("string")).withColumnRenamed("id", key)


def described(texts: list[list[bytes]]) -> Iterator[tuple]:
    """For each text its number of runs, the four values of the strongest, all runs, and the words left."""
    known: dict[bytes, int] = {}
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 1)
    words = -np.arange(1, ends[-1] + 1)
    places = count()
    for end, own in zip(ends.tolist(), texts):
        words[end - 1 - len(own) : end - 1] = np.fromiter(map(known.setdefault, own, places), np.int64, len(own))
    runs = periodic_runs(words, int(lengths.max()))
    cuts = np.searchsorted(runs[:, 0], np.append(0, ends))
    for own, end, a, b in zip(texts, ends.tolist(), cuts.tolist(), cuts[1:].tolist()):
        if a == b:
            yield 0, None, None, None, None, [], b" ".join(own)
            continue
        here = [(s - end + 1 + len(own), e - s, q) for s, e, q in runs[a:b].tolist()]
        repeated = np.zeros(len(own) + 1, np.int64)
        for start, length, period in here:
            repeated[start + period] += 1
            repeated[start + length] -= 1
        start, length, period = min(here, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))
        left = [w for w, n in zip(own, np.cumsum(repeated).tolist()) if not n]
        yield len(here), start, length, period, 1000 * length // period, [f"{s},{n},{q}" for s, n, q in here], b" ".join(left)


def digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """The runs found, with SHA-256 digests for the list of runs (a line each) and the text left."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r, F.lit("\n"))), "")
    return found.select(
        key, "n_runs", "start", "length", "period", "exponent_milli",
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
