"""Token alignment against a byte-by-byte comparison with the tokenizers themselves, on made-up texts."""

import hashlib
import os
from collections import Counter

import pytest

from lifespark.llm import alignment

TEXTS = [
    None, "", " ", "The international understanding", "a  b\n\nc ", "<|endoftext|> <s> x", "▁▁ sign", "日本語のテキスト 日本", "x" * 300,
    "tab\tend\r\n", "word word " * 40, "The international understanding", "don't we'll 12345 ½", "nul \0 byte", " lead", "The end",
]


def by_bytes(texts):
    """Each byte names the two tokens over it."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_side, b_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_side.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    out = []
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(signs[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            out.append((set(), [], [], ""))
            continue
        over = [[i for i, t in enumerate(side) for _ in t] for side in (a_bytes, b_bytes)]
        groups, own = [], ([], [])
        for at, (i, j) in enumerate(zip(*over)):
            for side, token in zip(own, (i, j)):
                side += [token] if token not in side[-1:] else []
            if at + 1 == len(over[0]) or (over[0][at + 1] != i and over[1][at + 1] != j):
                groups.append("|".join(",".join(str(ids[t]) for t in side) for side, ids in zip(own, (a, b))))
                own = ([], [])
        out.append((set(zip(*over)), a, b, ";".join(groups)))
    return out


@pytest.mark.parametrize("frequent", [1, 1 << 20])
def test_alignment_equals_comparing_bytes(spark, monkeypatch, frequent):
    """With all pairs rare, with all frequent, and for repeated and null keys."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    want, counts, most = by_bytes(TEXTS), Counter(), Counter()
    for pairs, a, b, _ in want:
        counts.update({(a[i], b[j]) for i, j in pairs})
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    rows = [(None if i == 3 else i // 2, t, "extra") for i, t in enumerate(TEXTS)]
    got = alignment.align(spark.createDataFrame(rows, "doc_id long, text string, pairs string")).collect()
    expected = []
    for (key, _, _), (pairs, a, b, groups) in zip(rows, want):
        own = [(a[i], b[j]) for i, j in pairs]
        best, total = sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        expected.append((key, len(a), len(b), groups.count(";") + bool(groups), len(pairs), best, total, digest))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_no_texts(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string")).count() == 0
