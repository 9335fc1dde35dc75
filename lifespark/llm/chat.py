"""Chat records of any known layout, formatted for training.

Sources store conversations differently: a prompt with its response, an
instruction with input and output, a list of messages, or one turn per row.
The nested field paths of a record are hashed to a fingerprint, the
fingerprint selects a declarative mapping, and the mapping turns the record
into canonical turns. One template then marks the turns, and can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, ROLE_END, TURN_END = "<|turn|>", "<|says|>", "</s>"
LEARNT_ROLE = "assistant"
# Strings that this template or a tokenizer may take for control tokens.
CONTROLS = ("<s>", TURN_END, "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", TURN_START, ROLE_END, "<|endoftext|>")
# Private-use character that opens an escape; itself escaped as the last code.
ESCAPE = "\ue000"
CODES = {c: ESCAPE + chr(ord("a") + i) for i, c in enumerate((*CONTROLS, ESCAPE))}


@dataclass(frozen=True)
class Layout:
    """How records of one layout become turns.

    ``example`` is a DDL schema with the layout's fields, which fixes its
    fingerprint; types don't matter. ``turns`` lists a role and a text
    expression for each turn. Where ``each`` names an array, the expressions
    are taken for every element ``x`` of it.
    """

    name: str
    example: str
    turns: Sequence[tuple[str, str]]
    each: str | None = None


LAYOUTS = (
    Layout("turn rows", "turn long, role string, text string", [("role", "text")]),
    Layout("prompt and response", "prompt string, response string", [("'user'", "prompt"), ("'assistant'", "response")]),
    Layout(
        "instruction",
        "instruction string, input string, output string",
        [("'user'", "concat_ws('\\n\\n', nullif(instruction, ''), nullif(input, ''))"), ("'assistant'", "output")],
    ),
    Layout("messages", "messages array<struct<role: string, content: string>>", [("x.role", "x.content")], "messages"),
    Layout(
        "shared conversations",
        "conversations array<struct<from: string, value: string>>",
        [("CASE x.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE x.from END", "x.value")],
        "conversations",
    ),
)


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Paths of all nested fields, ``[]`` standing for the elements of an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}".lstrip("."))]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(schema: T.StructType | str) -> str:
    """Hash of a schema's nested field paths, in any order."""
    kind = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return hashlib.sha256("\n".join(sorted(field_paths(kind))).encode()).hexdigest()[:16]


def canonical_turns(records: DataFrame, key: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``records`` as turns: ``key``, ``turn``, ``part``, ``role`` and ``text``.

    All columns but ``key`` describe the record; their fingerprint picks the
    layout, and a table of unknown layout raises ``ValueError``. Order
    within a conversation is by ``turn`` (null first; 0 where a record holds the
    whole conversation), then ``part``. A record without a message list
    gives no turn.
    """
    fields = records.drop(key)
    known = {fingerprint(x.example): x for x in layouts}
    layout = known.get(fingerprint(fields.schema))
    if layout is None:
        raise ValueError(f"no layout has the fields {sorted(field_paths(fields.schema))}")
    pairs = ", ".join(f"named_struct('role', string({role}), 'text', string({text}))" for role, text in layout.turns)
    turns = f"flatten(transform({layout.each}, x -> array({pairs})))" if layout.each else f"array({pairs})"
    order = F.col("turn").cast("long") if "turn" in fields.columns else F.lit(0).cast("long")
    rows = records.select(F.col(key), order.alias("turn"), F.posexplode(F.expr(turns)).alias("part", "said"))
    return rows.select(key, "turn", "part", "said.role", "said.text")


def escaped(text: Column) -> Column:
    """``text`` without any control string; :func:`unescape` restores it."""
    for control in (ESCAPE, *CONTROLS):
        text = F.replace(text, F.lit(control), F.lit(CODES[control]))
    return text


def unescape(text: str) -> str:
    plain = {code: control for control, code in CODES.items()}
    return re.sub(f"{ESCAPE}.", lambda m: plain[m[0]], text) if ESCAPE in text else text


def formatted(turns: DataFrame, key: str) -> DataFrame:
    """Each turn as a ``segment`` of its conversation's formatted text.

    A conversation's text is its segments in order. ``loss_start`` and
    ``loss_length`` give the code points of the segment to learn from: the words of an
    assistant, and nothing of other turns. Null roles and texts count as empty.
    """
    role, text = (escaped(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    before = F.concat(F.lit(TURN_START), role, F.lit(ROLE_END))
    learnt = F.coalesce(F.col("role") == LEARNT_ROLE, F.lit(False))
    return turns.select(
        key,
        "turn",
        "part",
        F.concat(before, text, F.lit(TURN_END)).alias("segment"),
        F.length(before).alias("loss_start"),
        F.when(learnt, F.length(text)).otherwise(0).alias("loss_length"),
    )


def digests(segments: DataFrame, key: str) -> DataFrame:
    """What a reader of the formatted text gets back, one row per conversation.

    ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for
    each turn), ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss
    mask, and ``formatted_chars``. Segments of a conversation stream past in
    order, so even a very long one never has to fit in memory. Equal
    turn numbers are ordered by their segments.
    """
    marks = re.compile(re.escape(TURN_START) + "(.*?)" + re.escape(ROLE_END) + "(.*?)" + re.escape(TURN_END), re.DOTALL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        own, sums, hashes, begun = None, [0, 0, 0], [], False

        def row() -> list:
            return [own, sums[0], hashes[0].hexdigest(), sums[1], hashes[1].hexdigest(), sums[2]]

        def out(rows: list[list]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            done = []
            for conversation, segment, start, length in zip(*(batch.column(c).to_pylist() for c in ("id", "segment", "loss_start", "loss_length"))):
                if not begun or conversation != own:
                    if begun:
                        done.append(row())
                    own, sums, hashes, begun = conversation, [0, 0, 0], [hashlib.sha256(), hashlib.sha256()], True
                for role, text in marks.findall(segment):
                    hashes[0].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    sums[0] += 1
                learnt = unescape(segment[start : start + length])
                hashes[1].update(learnt.encode())
                sums[1] += len(learnt)
                sums[2] += len(segment)
            if done:
                yield out(done)
        if begun:
            yield out([row()])

    ordered = (
        segments.withColumnRenamed(key, "id")
        .repartition("id")
        .sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "part", "segment")
        .select("id", "segment", "loss_start", "loss_length")
    )
    schema = "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInArrow(run, schema).withColumnRenamed("id", key)
