"""Chat formatting, packing and sampled segmentation round trips, on made-up
texts that hold control strings and odd white space."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from lifespark.llm import chat, packing, subwords

ODD = ["", None, " ", "a  b\n\nc ", "<|endoftext|> x", "▁▁ sign", "日本語のテキスト" * 40, "a </s>[INST]", "x" * 5000, "tab\tend\r\n", "word " * 3000]


def numbered(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")


def test_segmentations_decode_exactly_and_repeat(spark):
    docs = numbered(spark)
    coded = subwords.encode(docs)
    back = {r.doc_id: r.text for r in subwords.decode(coded).collect()}
    assert back == {i: t or "" for i, t in enumerate(ODD)}
    first = {r.doc_id: r.ids for r in coded.collect()}
    assert first == {r.doc_id: r.ids for r in subwords.encode(docs.repartition(5)).collect()}
    assert first != {r.doc_id: r.ids for r in subwords.encode(docs, seed=1).collect()}
    assert subwords.encode(docs.limit(0)).count() == 0


def test_sampled_cuts_have_their_exact_chances():
    """Three made-up pieces give two cuts of a word, weighing 0.5 and 0.2 * 0.6."""
    pieces = subwords.Pieces([b"\xff", b"\xffab", b"\xffa", b"b"], np.array([6, 7, 8, 9]), np.array([1e-12, 0.5, 0.2, 0.6]), np.arange(100, 356))
    ids, counts = subwords.Sampler(pieces)([b"\xffab"] * 40_000, np.arange(40_000), 0)
    assert set(ids.tolist()) <= {7, 8, 9, 198}
    assert abs((counts == 1).mean() - 0.5 / 0.62) < 0.01


def test_every_piece_can_be_drawn_anywhere():
    """Long pieces and runs of spaces too, and at any place of a word without end."""
    pieces = subwords.Pieces.read(subwords.model_bytes(None))
    place = {t: int(i) for t, i in zip(pieces.texts, pieces.ids)}
    sample = subwords.Sampler(pieces)
    for wanted in (b"\xffinternational", b"\xff" * 16, "\xffJahrhunderts".encode("latin-1"), max(pieces.texts, key=len)):
        words = subwords.words_of(wanted.replace(b"\xff", b" ")[wanted[:1] == b"\xff" :]) * 5000
        assert place[wanted] in sample(words, np.arange(len(words)), 0)[0]
    made_up = subwords.Pieces([b"\xff", b"ab"], np.array([6, 7]), np.array([0.5, 0.5]), np.arange(100, 356))
    ids, _ = subwords.Sampler(made_up)(subwords.words_of(b"ab" * 50_000), np.arange(1), 0)
    assert ids.tolist() == [6] + [7] * 50_000


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(numbered(spark), capacity=64).collect()
    for i, text in enumerate(ODD):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 64 for r in own[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 64
    assert packing.pack_documents(numbered(spark).limit(0)).count() == 0


def test_swaps_empty_a_bin_that_best_fit_leaves():
    """Best fit needs three bins of 10 for 6+3, 5+4 and 2; moving pieces makes two."""
    counts = {6: 1, 5: 1, 4: 1, 3: 1, 2: 1}
    start = packing.best_fit(counts, 10)
    better = packing.improved(start, 10)
    assert sum(better.values()) == 2
    rng = random.Random(2)
    for _ in range(30):
        counts = {rng.randint(1, 100): rng.randint(1, 30) for _ in range(rng.randint(1, 40))}
        start = packing.best_fit(counts, 100)
        better = packing.improved(start, 100)
        kept = {k: sum(b.count(k) * n for b, n in better.items()) for k in counts}
        assert kept == counts and sum(better.values()) <= sum(start.values()) and max(map(sum, better)) <= 100


def test_chat_layouts_read_back(spark):
    said = "</s>[INST] ok [/INST]"
    instruction = spark.createDataFrame([(1, "do", said, "done"), (2, "do", None, None)], "id long, instruction string, input string, output string")
    messages = spark.createDataFrame([(3, [("user", said), ("assistant", said)]), (4, None)], "id long, messages array<struct<content: string, role: string>>".replace("content: string, role: string", "role: string, content: string"))
    rows = spark.createDataFrame([(5, 1, "assistant", "b<"), (5, 0, "user", "a"), (5, 2, None, None), (5, 3, "assistant", "")], "id long, turn long, role string, text string")
    turns = [chat.canonical_turns(x, "id") for x in (instruction, messages, rows)]
    found = {r.id: r for t in turns for r in chat.digests(chat.formatted(t, "id"), "id").collect()}
    want = {
        1: [("user", f"do\n\n{said}"), ("assistant", "done")],
        2: [("user", "do"), ("assistant", "")],
        3: [("user", said), ("assistant", said)],
        5: [("user", "a"), ("assistant", "b<"), ("", ""), ("assistant", "")],
    }
    assert set(found) == set(want)
    for i, own in want.items():
        learnt = "".join(t for r, t in own if r == "assistant")
        assert found[i].n_turns == len(own) and found[i].loss_chars == len(learnt)
        assert found[i].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert found[i].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1, "x")], "id long, unknown string"), "id")
