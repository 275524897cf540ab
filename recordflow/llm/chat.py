"""Conversations as training examples: token ids with a mask of what to learn.

Each turn is written between marks, ``<|start|>role<|text|>text<|end|>``. The marks
are tokens of their own, with the ids after the vocabulary's, so that no token
holds both a mark and text. Whole conversations are encoded once. The sizes of their
tokens give the bytes at which each starts and ends, and the tokens of a learned turn
are found by binary search in those sorted offsets.

A text can't forge a mark: a backslash goes between ``<`` and ``|`` wherever they
meet, with or without backslashes in between already, and is taken out on reading.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tokens import TextEncoder, shared_vocabulary

START, TEXT, END = MARKS = "<|start|>", "<|text|>", "<|end|>"
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"
#: Characters of conversations encoded at once, or one conversation.
BATCH_CHARS = 1_000_000

EXAMPLE_SCHEMA = "conv_id long, formatted string, ids binary, learned binary"


def escape(text: str) -> str:
    """``text`` without any ``<|``, so that it holds no mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's text, and the bytes at which the texts to learn start and end in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role or '')}{TEXT}", escape(text or "")
        at += len(head.encode())
        size = len(body.encode())
        if role == LEARNED_ROLE:
            spans.append((at, at + size))
        at += size + len(END)
        parts += head, body, END
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`render` wrote."""
    turns = (part.split(TEXT, 1) for part in formatted.split(START)[1:])
    return [(unescape(role), unescape(text.removesuffix(END))) for role, text in turns]


class ChatEncoder:
    """A byte-level tokenizer with the marks as further tokens."""

    def __init__(self, tokenizer_json: str):
        known = shared_vocabulary(tokenizer_json, MARKS)
        self._tokenizer, self._sizes = known.tokenizer, known.sizes
        self._encoder = TextEncoder(tokenizer_json, None, MARKS)

    def encode(self, rendered: list[tuple[str, list[tuple[int, int]]]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of each conversation, and for each id whether it is learned."""
        out = []
        for held, (_, spans) in zip(self._encoder.encode([text for text, _ in rendered]), rendered):
            ids = np.frombuffer(held, "<u4")
            ends = np.cumsum(self._sizes[ids])
            turns = np.array(spans, np.int64).reshape(-1, 2)
            first = np.searchsorted(ends - self._sizes[ids], turns[:, 0], side="left")
            after = np.searchsorted(ends, turns[:, 1], side="right")
            learned = np.zeros(len(ids) + 1, np.int8)
            np.add.at(learned, first, 1)
            np.add.at(learned, after, -1)
            out.append((ids, np.cumsum(learned[:-1], dtype=np.int8)))
        return out

    def learned_texts(self, ids: bytes, learned: bytes) -> list[str]:
        """The texts under the mask, one for each run of learned ids."""
        ids = np.frombuffer(ids, "<u4")
        edges = np.flatnonzero(np.diff(np.frombuffer(learned, np.int8), prepend=0, append=0))
        runs = [ids[a:b].tolist() for a, b in edges.reshape(-1, 2)]
        return [unescape(text) for text in self._tokenizer.decode_batch(runs, skip_special_tokens=False)]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple]]]:
    """Each conversation's turns, from rows sorted by conversation."""
    current, turns, started = None, [], False
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if started and conv_id != current:
                yield current, turns
                turns = []
            current, started = conv_id, True
            turns.append((role, text))
    if started:
        yield current, turns


def format_conversations(turns: DataFrame, tokenizer_json: str) -> DataFrame:
    """One training example per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id; formatted, the marked text; ids, little-endian unsigned 32-bit
    integers; and learned, a byte per id that is 1 where a model should learn to
    write it. An example holds its whole conversation, so that must fit in memory.

    Turns come in order of ``turn``, nulls first, equal ones by role and text; every
    row is a turn, repeated ones too. A null role or text counts as empty, and rows
    without a conv_id form one conversation. Other columns are ignored. An empty
    table gives no examples.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChatEncoder(tokenizer_json)
        held: list[tuple[int | None, tuple[str, list[tuple[int, int]]]]] = []

        def encoded() -> pa.RecordBatch:
            rows = encoder.encode([rendered for _, rendered in held])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([conv_id for conv_id, _ in held], pa.int64()),
                    pa.array([text for _, (text, _) in held], pa.string()),
                    pa.array([ids.tobytes() for ids, _ in rows], pa.binary()),
                    pa.array([learned.tobytes() for _, learned in rows], pa.binary()),
                ],
                names=["conv_id", "formatted", "ids", "learned"],
            )

        size = 0
        for conv_id, rows in _conversations(batches):
            rendered = render(rows)
            if held and size + len(rendered[0]) > BATCH_CHARS:
                yield encoded()
                held, size = [], 0
            held.append((conv_id, rendered))
            size += len(rendered[0])
        if held:
            yield encoded()

    return (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(examples, EXAMPLE_SCHEMA)
    )


def digest_examples(examples: DataFrame, tokenizer_json: str) -> DataFrame:
    """What can be read back from the result of :func:`format_conversations`.

    Per conversation: n_turns; turns_sha256, over each turn's role and text with a
    line end after both; loss_chars and loss_sha256, the code points and digest of
    the learned texts as the masked ids give them; formatted_chars.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChatEncoder(tokenizer_json)
        for batch in batches:
            rows = []
            for conv_id, formatted, ids, learned in zip(*(column.to_pylist() for column in batch.columns)):
                turns = read_turns(formatted)
                lines = "".join(f"{role}\n{text}\n" for role, text in turns)
                loss = "".join(encoder.learned_texts(ids, learned))
                rows.append(
                    (
                        conv_id,
                        len(turns),
                        hashlib.sha256(lines.encode()).hexdigest(),
                        len(loss),
                        hashlib.sha256(loss.encode()).hexdigest(),
                        len(formatted),
                    )
                )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(names, row)) for row in rows],
                pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]))),
            )

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return examples.select("conv_id", "formatted", "ids", "learned").mapInArrow(
        digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
