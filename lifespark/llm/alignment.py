"""Which tokens of two vocabularies cover the same bytes of a text.

A byte-level vocabulary (A) and a piece vocabulary (B) cut the same text in
different places. Each token's start is looked up among the other side's
starts with ``pandas.merge_asof``, keyed by document: the last one at or before it
is the covering token. Both directions together give every overlapping pair,
and places where tokens of both sides end cut the text into groups that
translate as a whole.

A pair of ids counts once for each document that holds it linked. These counts
grow with the corpus: tasks hold those of pairs that make up at least a fixed
share of all, whose number that share bounds, and a join adds the others.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.llm.packing import SPLIT_PATTERN
from lifespark.llm.subwords import SPACE_SIGN, model_bytes
from lifespark.llm.support import saved

FREQUENT = 1 << 20  # pairs with at least this share of all counts are looked up in tasks
BLOCK = 4_000_000  # characters of text aligned at once
KNOWN_WORDS = 1_000_000
KNOWN_IDS = 8_000_000


class Tokenizers:
    """Both vocabularies: token ids of texts, and the number of bytes of every id."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.merges = tiktoken.Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.pieces = pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.octets = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace(SPACE_SIGN, " ").encode() for i, p in enumerate(map(pieces.id_to_piece, range(len(pieces))))]
        self.a_sizes = np.zeros(max(table.values()) + 1, np.int64)
        self.a_sizes[list(table.values())] = list(map(len, table))
        self.b_sizes = np.array(list(map(len, self.octets)), np.int64)
        self.whole = any(" " in o.decode(errors="replace").lstrip(" ") for o in self.octets)
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int32), np.zeros(0, np.int32)]
        self.ends = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def learn(self, words: list[str]) -> None:
        """Encode words not met before. A word whose bytes the pieces don't give back gets none of them."""
        inner = [w for w in words if w.strip() == w]
        edged = [w for w in words if w.strip() != w]
        words = inner + edged
        octets = [b" " + w.encode() for w in words]
        # Words without white space at their ends are encoded as one line and cut apart by their bytes.
        a = [self.merges.encode_ordinary(w) for w in [" " + " ".join(inner), *[" " + w for w in edged]]] if words else []
        a = np.fromiter(chain.from_iterable(a), np.int32)
        a_cuts = np.searchsorted(np.cumsum(self.a_sizes[a]), np.cumsum(list(map(len, octets))), "left") + 1
        b = self.pieces.encode(words, num_threads=1)
        if b"".join(map(self.octets.__getitem__, chain.from_iterable(b))) != b"".join(octets):
            b = [ids if b"".join(map(self.octets.__getitem__, ids)) == o else [] for ids, o in zip(b, octets)]
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        for side, (ids, cuts) in enumerate(((a, a_cuts), (np.fromiter(chain.from_iterable(b), np.int32), np.cumsum(list(map(len, b)), dtype=np.int64)))):
            self.ends[side] = np.append(self.ends[side], cuts + len(self.ids[side]))
            self.ids[side] = np.append(self.ids[side], ids)

    def __call__(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both sides, the ids of all texts, each with a space before it, and their number in each text.

        A text has none if its bytes on one side differ from it. Neither
        vocabulary has a token that holds a word's end and the space after it, so
        texts are cut there and each distinct word is encoded once.
        """
        words = [([text] if self.whole else CUT.split(text) if IRREGULAR.search(text) else text.split(" ")) if text else [] for text in texts]
        if len(self.place) > KNOWN_WORDS or len(self.ids[0]) > KNOWN_IDS:
            self.forget()
        counts = np.fromiter(map(len, words), np.int64, len(words))
        flat = list(chain.from_iterable(words))
        at = np.fromiter(map(self.place.get, flat, repeat(-1)), np.int64, len(flat))
        new = np.flatnonzero(at < 0).tolist()
        if new:
            self.learn(list({flat[i] for i in new}))
            at[new] = [self.place[flat[i]] for i in new]
        text = np.repeat(np.arange(len(texts)), counts)
        sides = []
        for ids, ends, sizes in zip(self.ids, self.ends, (self.a_sizes, self.b_sizes)):
            first, n = ends[at], ends[at + 1] - ends[at]
            found = ids[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            tokens = np.bincount(text, n, len(texts)).astype(np.int64)
            sides.append((found, tokens, between(sizes[found], np.append(0, np.cumsum(tokens)))))
        same = sides[0][2] == sides[1][2]
        return [(found[np.repeat(same, tokens)].astype(np.int64), tokens * same) for found, tokens, _ in sides]


IRREGULAR, CUT = re.compile(r"\s\s|\A\s|\s\Z"), re.compile(r"(?<=\S) (?=\S)")


def links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every two tokens that share bytes, from the tokens' sizes.

    Starts are counted on from document to document, and both sides of a document
    have equally many bytes, so each document's starts are keys of its own.
    """
    import pandas as pd

    def side(sizes: np.ndarray, name: str) -> pd.DataFrame:
        start = np.cumsum(sizes) - sizes
        return pd.DataFrame({"start": start, name: np.arange(len(sizes)), f"{name}_start": start})

    a, b = side(a_sizes, "a"), side(b_sizes, "b")
    of_a, of_b = pd.merge_asof(a, b, on="start"), pd.merge_asof(b, a, on="start")
    of_b = of_b[of_b["a_start"] != of_b["b_start"]]  # tokens that start together are in both
    return np.concatenate([of_a["a"], of_b["a"]]), np.concatenate([of_a["b"], of_b["b"]])


def between(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of the values between consecutive cuts."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[cuts])


def aligned(docs: DataFrame, key: str, text: str, ranks: bytes, model: bytes) -> DataFrame:
    """Counts and groups of each text, with its distinct ``pairs`` of linked ids and how often (``times``) each occurs."""
    sent = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(*sent.value)
        marked = [f"{i}{mark}".encode() for n, ends in ((len(both.a_sizes), ",|"), (len(both.b_sizes), ",;")) for i in range(n) for mark in ends]
        for batch in batches:
            texts, begin, size = [], 0, 0
            for i, value in enumerate(batch.column(1), 1):
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK or i == batch.num_rows:
                    part = batch.slice(begin, i - begin).select(["id", "at"])
                    yield pa.RecordBatch.from_arrays([*part.columns, *block(both, marked, both(texts))], names)
                    texts, begin, size = [], i, 0

    def block(both: Tokenizers, marked: list[bytes], sides: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
        (a, a_n), (b, b_n) = sides
        a_cuts, b_cuts = np.append(0, np.cumsum(a_n)), np.append(0, np.cumsum(b_n))
        a_sizes, b_sizes = both.a_sizes[a], both.b_sizes[b]
        left, right = links(a_sizes, b_sizes)
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        # A group's A ids come first, then its B ids, each with the mark that follows it.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        line = np.zeros(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 2 * a + a_last
        line[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = 2 * (len(both.a_sizes) + b) + b_last
        cuts = (a_cuts + b_cuts).tolist()
        texts = [b"".join(map(marked.__getitem__, line[i:j].tolist()))[:-1] for i, j in zip(cuts, cuts[1:])]
        number = a[left] * len(both.b_sizes) + b[right]
        at = np.repeat(np.arange(len(a_n)), a_n)[left]
        kinds, times = np.unique(at << 40 | number, return_counts=True)
        offsets = pa.array(np.searchsorted(kinds >> 40, np.arange(len(a_n) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(t))) for x, t in ((kinds & (1 << 40) - 1, np.int64), (times, np.int32))]
        numbers = [a_n, b_n, between(a_last, a_cuts), np.bincount(at, minlength=len(a_n))]
        return [*[pa.array(n, pa.int64()) for n in numbers], pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in texts]), *lists]

    names = ["id", "at", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.monotonically_increasing_id().alias("at"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, at long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<bigint>, times array<int>"
    return rows.mapInArrow(run, schema)


def align(docs: DataFrame, key: str = "doc_id", text: str = "text", ranks_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every whole text.

    Returns ``key``; ``n_a`` and ``n_b``, the tokens of a space and the text; ``n_groups``;
    ``n_links``, the pairs of tokens that share bytes; ``n_best``, the links whose pair of
    ids is in more documents than any other pair with the same A id, or in as many;
    ``count_sum``, the documents of each link's pair, summed over links; and
    ``groups_sha256``, a digest of all groups (``a1,a2|b1;a3|b2``).

    Control strings inside texts are plain text. Texts that are null, empty, or
    that one side can't give back byte for byte have no tokens: zeros and an
    empty digest. Every row gives one, repeated and null keys included, and a text
    given twice counts twice. Other columns are ignored. The files default to
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    model = model_bytes(model_file)
    width = len(Tokenizers(ranks, model).b_sizes)
    heads = saved(aligned(docs, key, text, ranks, model), "aligned")
    counted = saved(heads.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    a_id = F.floor(F.col("pair") / width).alias("a")
    most = counted.groupBy(a_id).agg(F.max("n").alias("most"))  # at most one row for each id of the vocabulary
    pairs = saved(counted.select("pair", "n", a_id).join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    usual = pairs.where(F.col("n") >= total / FREQUENT).orderBy("pair").toArrow()  # at most FREQUENT rows
    table = docs.sparkSession.sparkContext.broadcast([usual[c].to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = (np.append(x, x.dtype.type(0)) for x in table.value)
        for batch in batches:
            own, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            cuts = np.append(0, np.cumsum(batch.column("pairs").value_lengths().to_numpy()))
            place = np.searchsorted(known[:-1], own)
            found = known[place] == own
            found &= place < len(known) - 1
            sums = [between(np.where(found, times * x[place], 0), cuts) for x in (best, n)]
            rare = pa.array(between(~found, cuts).cumsum(), pa.int32())
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), rare])
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[~found])) for x in (own, times)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:7], *map(pa.array, sums), *lists], [*batch.schema.names[:7], "n_best", "count_sum", "pairs", "times"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in heads.schema[:7])
    scored = saved(heads.mapInArrow(look_up, f"{kinds}, n_best long, count_sum long, pairs array<bigint>, times array<int>"), "scored")
    rare = (
        scored.select("at", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
        .join(pairs, "pair")
        .groupBy("at")
        .agg(F.sum(F.col("times") * F.col("best").cast("int")).alias("best"), F.sum(F.col("times") * F.col("n")).alias("counts"))
    )
    return scored.join(rare, "at", "left").select(
        F.col("id").alias(key), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("counts", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
