"""Sampled subword segmentations that decode to the exact text.

A text can be cut into a vocabulary's pieces in many ways, and training on
varied cuts makes a model robust. All cuts of a word, with the spaces before it,
form a lattice of every piece of the vocabulary that fits. Filtering
forward sums the weight of the cuts up to each place, and sampling backward
draws one cut with its exact probability. Random numbers come from the row's
key and the place in its text, so a row is always cut the same way.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.llm.support import text_bytes

SPACE_SIGN = "▁"  # how the vocabulary writes a space
WORD_START = b"\xff"  # stands for it here: no UTF-8 text holds this byte
RESCALED = 16  # bytes after which sums are scaled anew, so that those of long words stay above the smallest float
BYTE_WEIGHT = 6e-6
BATCH_WORDS = 400_000
BATCH_BYTES = 3_000_000
KNOWN_WORDS = 250_000
KNOWN_BYTES = 4_000_000
BASE = 0x9E3779B97F4A7C15


@dataclass
class Pieces:
    """Bytes, ids and weights of a vocabulary's pieces, and ids of single bytes."""

    texts: list[bytes]
    ids: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def read(cls, model: bytes, sharpness: float = 1.0) -> Pieces:
        """From a SentencePiece model with byte fallback.

        Merge-based vocabularies rank pieces instead of giving probabilities; a
        piece weighs 1 over its rank, to the power of ``sharpness``. Single
        bytes weigh least, so they serve only what has no piece.
        """
        from sentencepiece import SentencePieceProcessor

        model_ = SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(model_.get_piece_size()) if not (model_.is_control(i) or model_.is_unknown(i) or model_.is_byte(i))]
        byte_ids = np.array([model_.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        found = [(model_.id_to_piece(i), i) for i in sorted(plain, key=lambda i: -model_.get_score(i))]
        texts = [p.encode().replace(SPACE_SIGN.encode(), WORD_START) for p, _ in found]
        return cls(texts, np.array([i for _, i in found]), (np.arange(len(found)) + 10.0) ** -sharpness, byte_ids)

    def span_words(self) -> bool:
        """Whether some piece goes on past the end of a word."""
        return any(WORD_START in t.lstrip(WORD_START) for t in self.texts)


def powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Lattice:
    """All pieces that fit into given words, with the chance of each to be the
    last one before the place where it ends."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.tables = pieces, {}
        lengths = np.array([len(t) for t in pieces.texts])
        self.longest = int(lengths.max())
        weight = powers(self.longest, BASE)
        for size in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == size)
            octets = np.frombuffer(b"".join(pieces.texts[k] for k in own), np.uint8).reshape(-1, size).astype(np.uint64)
            hashes = ((octets + np.uint64(1)) * weight[:size]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes)
            self.tables[size] = (hashes[order], pieces.ids[own][order], pieces.weights[own][order])

    def fitting(self, line: np.ndarray, place: np.ndarray) -> list[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Last bytes, size, ids and weights of all pieces that fit, by size."""
        inverse = powers(len(line), pow(BASE, -1, 1 << 64))
        sums = np.zeros(len(line) + 1, np.uint64)
        np.cumsum((line.astype(np.uint64) + np.uint64(1)) * powers(len(line), BASE)[:-1], out=sums[1:])
        single = np.flatnonzero(line != WORD_START[0])
        found = [(single, 1, self.pieces.byte_ids[line[single]], np.full(len(single), BYTE_WEIGHT))]
        for size, (hashes, ids, weights) in self.tables.items():
            last = np.flatnonzero(place >= size - 1)
            wanted = (sums[last + 1] - sums[last + 1 - size]) * inverse[last + 1 - size]
            at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            fits = hashes[at] == wanted
            found.append((last[fits], size, ids[at[fits]], weights[at[fits]]))
        return found

    def filtered(self, words: list[bytes]) -> Cuts:
        """Sums up the weights of all cuts from the start of each word to its end."""
        line = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(line)) - (ends - lengths)[word]
        found = self.fitting(line, place)
        number = np.zeros(len(line), np.int32)
        for last, *_ in found:
            number[last] += 1
        order = np.argsort(place.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable")
        first = np.zeros(len(line), np.int64)
        first[order] = np.cumsum(number[order]) - number[order]
        free, size = first.copy(), int(number.sum())
        sizes, ids, weights, before, at = np.zeros(size, np.int16), np.zeros(size, np.int32), np.zeros(size), np.zeros(size, np.int64), np.zeros(size, np.int64)
        for last, length, own_ids, own_weights in found:
            slot = free[last]
            free[last] += 1
            sizes[slot], ids[slot], weights[slot], at[slot] = length, own_ids, own_weights, last
            before[slot] = np.where(place[last] < length, len(line) + word[last], last - length)
        total = np.ones(len(line) + len(words))  # of each place, then of each word's start
        sums = np.ones(len(line))
        steps = np.searchsorted(place[order], np.arange(lengths.max(initial=0) + 1))
        for step, (a, b) in enumerate(zip(steps, steps[1:]), 1):
            places = order[a:b]
            low, high = first[places[0]], free[places[-1]]
            weights[low:high] *= total[before[low:high]]
            sums[places] = total[places] = np.add.reduceat(weights[low:high], first[places] - low)
            if step % RESCALED == 0:
                for back in range(min(step, self.longest)):
                    total[places - back] /= sums[places]
                if step < self.longest:
                    total[len(line) + word[places]] /= sums[places]
        return Cuts(np.cumsum(weights / sums[at]), sizes, ids, first, number, ends)


@dataclass
class Cuts:
    """Running chances, sizes and ids of the pieces that fit into words, grouped
    by where they end (each group's chances add up to 1); for each byte of
    the joined words, the first piece of its group and their number; and where
    each word ends."""

    chances: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    number: np.ndarray
    ends: np.ndarray

    def joined(self, other: Cuts) -> Cuts:
        """These words followed by those of ``other``."""
        moved = (other.chances + len(self.first), other.sizes, other.ids, other.first + len(self.chances), other.number, other.ends + len(self.first))
        return Cuts(*map(np.concatenate, zip(vars(self).values(), moved)))


def uniform(keys: np.ndarray, places: np.ndarray, seed: int) -> np.ndarray:
    """Numbers from 0 to 1 that depend on key, place and seed alone."""
    x = keys.astype(np.uint64) * np.uint64(BASE) + places.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03) + np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return (x ^ x >> np.uint64(31)) / 2.0**64


def words_of(text: bytes) -> list[bytes]:
    """The text as words that begin with all spaces before them; the first gets
    one more, which decoding drops."""
    return re.findall(rb"\xff+[^\xff]*", WORD_START + text.replace(b" ", WORD_START))


class Sampler:
    """Draws cuts of words, and keeps the lattices of words seen before."""

    def __init__(self, pieces: Pieces):
        self.lattice = Lattice(pieces)
        self.forget()

    def forget(self) -> None:
        self.known: defaultdict[bytes, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.cuts: Cuts | None = None

    def __call__(self, words: list[bytes], keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in order, and the number of pieces of each.
        ``keys`` holds a number for each word that fixes its cut."""
        if len(self.known) > KNOWN_WORDS or (self.cuts and len(self.cuts.first) > KNOWN_BYTES):
            self.forget()
        before = len(self.known)
        kind = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if len(self.known) > before:
            new = self.lattice.filtered(list(islice(self.known, before, None)))
            self.cuts = self.cuts.joined(new) if self.cuts else new
        return drawn_pieces(self.cuts, kind, keys, seed)


def drawn_pieces(cuts: Cuts, kind: np.ndarray, keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Samples the words numbered ``kind``, from their last piece to their first."""
    begins = np.concatenate([[0], cuts.ends[:-1]])
    left, begin, open_ = cuts.ends[kind], begins[kind], np.arange(len(kind))
    counts, drawn = np.zeros(len(kind), np.int64), []
    while len(open_):
        at = left[open_] - 1
        low = cuts.first[at]
        high = low + cuts.number[at] - 1
        wanted = np.where(low > 0, cuts.chances[low - 1], 0) + uniform(keys[open_], at - begin[open_], seed)
        piece = low.copy()
        unsure = np.flatnonzero((cuts.chances[low] < wanted) & (low < high))
        while len(unsure):
            piece[unsure] += 1
            own = piece[unsure]
            unsure = unsure[(cuts.chances[own] < wanted[unsure]) & (own < high[unsure])]
        drawn.append((open_, cuts.ids[piece]))
        counts[open_] += 1
        left[open_] -= cuts.sizes[piece]
        open_ = open_[left[open_] > begin[open_]]
    after, out = np.cumsum(counts), np.zeros(counts.sum(), np.int32)
    for step, (own, found) in enumerate(drawn):
        out[after[own] - 1 - step] = found
    return out, counts


def model_bytes(model_file: str | None) -> bytes:
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", model_file: str | None = None, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """``key`` and ``ids``, a sampled segmentation of each whole text.

    Equal keys and texts are always cut alike. A null text counts as
    empty. ``model_file`` defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    pieces = vars(Pieces.read(model_bytes(model_file), sharpness))
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_pieces = Pieces(**sent.value)
        sample, whole = Sampler(own_pieces), own_pieces.span_words()
        for batch in batches:
            seeds = batch.column(1).to_numpy()
            words, counts, begin, size = [], [], 0, 0
            for i, value in enumerate(batch.column(2)):
                octets = value.as_py()
                own = [WORD_START + octets.replace(b" ", WORD_START)] if whole else words_of(octets)
                size += len(octets)
                words += own
                counts.append(len(own))
                if len(words) >= BATCH_WORDS or size >= BATCH_BYTES or i + 1 == batch.num_rows:
                    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
                    keys = np.repeat(seeds[begin : i + 1], counts) ^ place << 20
                    ids, sizes = sample(words, keys, seed)
                    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(counts)), lists], ["id", "ids"])
                    words, counts, begin, size = [], [], i + 1, 0

    rows = docs.select(F.col(key).alias("id"), F.xxhash64(key).alias("seed"), text_bytes(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", key)


def decode(encoded: DataFrame, key: str = "doc_id", ids: str = "ids", model_file: str | None = None) -> DataFrame:
    """``key`` and the exact ``text`` that the ids stand for; null ids give null."""
    pieces = Pieces.read(model_bytes(model_file))
    octets = {int(i): bytes([b]) for b, i in enumerate(pieces.byte_ids)}
    octets |= {int(i): t.replace(WORD_START, b" ") for i, t in zip(pieces.ids, pieces.texts)}
    sent = encoded.sparkSession.sparkContext.broadcast(octets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in batches:
            texts = [None if x is None else b"".join(map(own.__getitem__, x))[1:] for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["id", "text"])

    rows = encoded.select(F.col(key).alias("id"), ids)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, text binary"
    return rows.mapInArrow(run, schema).select(F.col("id").alias(key), F.col("text").cast("string").alias("text"))
