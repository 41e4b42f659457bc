"""Chat formatting with loss masks aligned to token offsets.

The turns of a conversation are rendered into one text, which is encoded once, with the
character span of every token. The spans of the assistant's texts and those of the tokens
are both sorted, so two binary searches per turn find the tokens that training counts.

A turn reads ``<|turn|>role<|text|>text<|end|>``. The three marks are tokens of their own, so
no token lies partly in a text. Control strings inside roles and texts, also those of other
common templates, get a backslash after their first character, and ``unescape`` takes it away.

Turns are ordered by turn number, then role and text; a null number comes first and repeated
rows stay. A null role or text is empty. Rows without a conversation id form one conversation.
A conversation longer than PART_CHARS comes in numbered parts, cut between turns, so one
conversation that holds a large share of all rows still needs little memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = (TURN, TEXT, END)
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")
LEARNED_ROLE = "assistant"
PART_CHARS = 4_000_000
FORMATTED = ("conv_id long, part int, formatted string, ids array<int>, token_starts array<int>, "
             "token_ends array<int>, in_loss array<boolean>")
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.add_special_tokens(list(MARKS))
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans in it that count for the loss."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def token_mask(starts: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span; both are sorted."""
    mask = np.zeros(len(starts), bool)
    if spans:
        first, last = np.searchsorted(starts, np.array(spans)).T
        for a, b in zip(first.tolist(), last.tolist()):
            mask[a:b] = True
    return mask


def _format(conv_id: int | None, part: int, turns: list[tuple[str, str]], tokenizer_json: str) -> dict:
    text, spans = render(turns)
    coded = _tokenizer(tokenizer_json).encode(text, add_special_tokens=False)
    offsets = np.array(coded.offsets, np.int32).reshape(-1, 2)
    return {"conv_id": conv_id, "part": part, "formatted": text, "ids": np.array(coded.ids, np.int32),
            "token_starts": offsets[:, 0], "token_ends": offsets[:, 1], "in_loss": token_mask(offsets[:, 0], spans)}


def _rows(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({f.name: pa.array([r[f.name] for r in rows], f.type) for f in schema}, schema)


def _format_sorted(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    ints = pa.list_(pa.int32())
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()), ("ids", ints),
                        ("token_starts", ints), ("token_ends", ints), ("in_loss", pa.list_(pa.bool_()))])
    current, part, turns, chars = None, 0, [], 0
    for batch in batches:
        out = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and (conv_id != current or chars > PART_CHARS):
                out.append(_format(current, part, turns, tokenizer_json))
                part, turns, chars = (part + 1 if conv_id == current else 0), [], 0
                if len(out) >= 256:
                    yield _rows(out, schema)
                    out = []
            current = conv_id
            turns.append((role or "", text or ""))
            chars += len(turns[-1][1])
        if out:
            yield _rows(out, schema)
    if turns:
        yield _rows([_format(current, part, turns, tokenizer_json)], schema)


def format_conversations(turns: DataFrame, tokenizer_json: str) -> DataFrame:
    """Formatted text, token ids, token spans and loss mask per conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _format_sorted(batches, tokenizer_json)

    order = ("conv_id", "turn", "role", "text")
    return turns.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, FORMATTED)


def _digest_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)
    current, started = None, False
    state: list = []

    def result() -> pa.RecordBatch:
        turns, n_turns, loss, n_loss, n_chars = state
        return pa.RecordBatch.from_pydict({
            "conv_id": pa.array([current], pa.int64()), "n_turns": [n_turns], "turns_sha256": [turns.hexdigest()],
            "loss_chars": [n_loss], "loss_sha256": [loss.hexdigest()], "formatted_chars": [n_chars]})

    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            if started and (row["part"].as_py() == 0):
                yield result()
            if row["part"].as_py() == 0:
                current, started = row["conv_id"].as_py(), True
                state = [hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
            text = row["formatted"].as_py()
            for role, said in turn.findall(text):
                state[0].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                state[1] += 1
            mask, starts, ends = (row[c].values.to_numpy(zero_copy_only=False)
                                  for c in ("in_loss", "token_starts", "token_ends"))
            edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):  # runs of tokens under the mask
                learned = unescape(text[starts[a]:ends[b - 1]])
                state[2].update(learned.encode())
                state[3] += len(learned)
            state[4] += len(text)
    if started:
        yield result()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests per conversation, read back from ``format_conversations``' result:
    its turns, and the text of the tokens under the loss mask."""
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_digest_sorted, DIGESTS)
