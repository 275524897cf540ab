"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at places that only the nearby characters
decide, the phrases get names, and the sequence of names is cut in the same way
again. Deterministic coin tossing picks the cuts: comparing each symbol with the
one before it reduces all symbols to a few labels, whose local maxima start
phrases. Equal passages therefore have equal phrases inside, wherever they lie.
A fingerprint samples the names of some levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.staging import in_small_batches, staged

#: Levels whose phrase names a fingerprint samples, the first being phrases of characters.
LEVELS = (2, 3)
#: Names sampled per fingerprint, each kept as one byte.
SAMPLES = 128
#: Characters whose phrases are named at once, or one text.
BATCH_CHARS = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _without_runs(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one symbol become one symbol named after it and the run's length."""
    new = np.empty(len(symbols), bool)
    new[:1] = True
    new[1:] = symbols[1:] != symbols[:-1]
    new |= first
    starts = np.flatnonzero(new)
    if len(starts) == len(symbols):
        return symbols, first
    length = np.diff(starts, append=len(symbols)).astype(np.uint64)
    kept = symbols[starts]
    return np.where(length > 1, _mixed(kept + length * _MIX), kept), first[starts]


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below 6 such that neighbours differ, each decided by a few symbols before it."""
    labels = symbols
    for _ in range(4):
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[first] = ~labels[first]
        differ = labels ^ before
        # The place of the lowest bit that differs, and the symbol's own bit there.
        lowest = differ & (~differ + np.uint64(1))
        place = np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64)
        labels = (place << np.uint64(1)) | ((labels & lowest) != 0).astype(np.uint64)
    return labels


def parse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: the names of the phrases of several texts laid end to end.

    ``first`` marks where each text starts, in the symbols and in the names.
    """
    symbols, first = _without_runs(symbols, first)
    labels = _labels(symbols, first)
    peak = np.zeros(len(labels), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # The last symbol of a text has no neighbour after it to compare with.
    peak[:-1] &= ~first[1:]
    starts = np.flatnonzero(peak | first)
    sizes = np.diff(starts, append=len(symbols))
    place = (np.arange(len(symbols)) - np.repeat(starts, sizes)).astype(np.uint64)
    return _mixed(_sums(_mixed(symbols + place * _MIX), starts)), first[starts]


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of SAMPLES bytes per text: the smallest names under as many orders.

    A text that is too short for phrases is named as a whole.
    """
    # Each text ends with a symbol of its own kind, so an empty one has a name too.
    codes = np.frombuffer("".join(text + "\0" for text in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.array([len(text) + 1 for text in texts])
    first = np.zeros(len(codes), bool)
    first[np.cumsum(sizes) - sizes] = True
    symbols = _mixed(codes.astype(np.uint64) + _MIX)
    names, owners = [], []
    for level in range(1, max(LEVELS) + 1):
        symbols, first = parse(symbols, first)
        if level in LEVELS:
            names.append(symbols)
            owners.append(np.cumsum(first) - 1)
    name, owner = np.concatenate(names), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    name, starts = name[order], np.flatnonzero(np.diff(owner[order], prepend=-1))
    samples = np.empty((len(texts), SAMPLES), np.uint8)
    for number in range(SAMPLES):
        factor = _mixed(np.array([number + 1], np.uint64)) | np.uint64(1)
        samples[:, number] = _mixed(np.minimum.reduceat(name * factor, starts)) & np.uint64(0xFF)
    return samples


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases, 0 to 1, of fingerprints row by row."""
    equal = (a == b).mean(axis=-1)
    common = np.clip((equal - 1 / 256) / (1 - 1 / 256), 0, 1)  # bytes also agree by chance
    return 2 * common / (1 + common)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hexadecimal) of each whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _slices([batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()]):
                prints = [row.tobytes().hex() for row in fingerprints(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(prints)], names=["doc_id", "fingerprint"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def _slices(columns: list[list]) -> Iterator[list[list]]:
    """Rows of (doc_id, text) in slices of a bounded number of characters or one row."""
    ids, texts = columns[0], [text or "" for text in columns[1]]
    start = size = 0
    for end, text in enumerate(texts):
        if end > start and size + len(text) > BATCH_CHARS:
            yield [ids[start:end], texts[start:end]]
            start, size = end, 0
        size += len(text)
    if start < len(texts):
        yield [ids[start:], texts[start:]]


COMPARED_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)


def _compared(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """Each text but the last against its edited text and the text after it."""
    from hashlib import sha256

    edited = [
        text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, texts[1:])
    ]
    own, other = fingerprints(texts), fingerprints(edited)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[:-1], pa.int64()),
            pa.array([len(text) for text in texts[:-1]], pa.int64()),
            pa.array([sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited]),
            pa.array([row.tobytes() for row in own[:-1]], pa.binary()),
            pa.array([row.tobytes() for row in other], pa.binary()),
            pa.array(likeness(own[:-1], other)),
            pa.array(likeness(own[:-1], own[1:])),
        ],
        names=[field.split()[0] for field in COMPARED_SCHEMA.split(", ")],
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints of ``docs`` (doc_id, text) react to an edit and to another document.

    In descending order of doc_id, the second half of each text is replaced by
    the beginning of the next document's text, as long or as long as that text
    is; the last document takes the first one's. Returns n_chars, the edited
    text's SHA-256, both fingerprints and how alike the text's own is to the
    edited text's and to the next document's. A null text counts as empty.
    Rows that repeat a doc_id are ordered by text; null ids come last. An only
    document follows itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last: tuple[list, list] = ([], [])

        def edge(place: str) -> pa.RecordBatch:
            row = [{"part": part, "place": place, "doc_id": last[0][-1], "text": last[1][-1]}]
            return pa.RecordBatch.from_arrays([pa.nulls(1, result), pa.array(row, edges)], names=["result", "edge"])

        for batch in batches:
            for ids, texts in _slices([batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()]):
                if not last[0]:
                    last = (ids[:1], texts[:1])
                    yield edge("first")
                    ids, texts = ids[1:], texts[1:]
                if ids:
                    compared = _compared(last[0] + ids, last[1] + texts)
                    last = (ids[-1:], texts[-1:])
                    rows = pa.StructArray.from_arrays(compared.columns, names=compared.schema.names)
                    yield pa.RecordBatch.from_arrays([rows, pa.nulls(len(rows), edges)], names=["result", "edge"])
        if last[0]:
            yield edge("last")

    edges = pa.struct([("part", pa.int32()), ("place", pa.string()), ("doc_id", pa.int64()), ("text", pa.string())])
    result = pa.struct([*_compared([None, None], ["", ""]).schema])
    done = staged(
        in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(F.desc_nulls_last("doc_id"))
        .sortWithinPartitions(F.desc_nulls_last("doc_id"), "text")
        .mapInArrow(run, f"result struct<{_as_fields(COMPARED_SCHEMA)}>, edge struct<part:int,place:string,doc_id:bigint,text:string>"),
        "compared-texts",
    )

    # The last text of each task needs the first one of the next task: two rows per task.
    edge = done.where("edge is not null").select("edge.*")
    parts = sorted(row.part for row in edge.where("place = 'last'").select("part").collect())
    after = dict(zip(parts, parts[1:] + parts[:1]))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, following in zip(*(column.to_pylist() for column in batch.columns)):
                yield _compared([doc_id, None], [text, following])

    links = docs.sparkSession.createDataFrame(list(after.items()), "part int, _after int")
    pairs = (
        edge.where("place = 'last'").join(F.broadcast(links), "part")
        .join(edge.where("place = 'first'").select(F.col("part").alias("_after"), F.col("text").alias("_following")), "_after")
        .select("doc_id", "text", "_following")
    )
    compared = done.where("result is not null").select("result.*").union(pairs.mapInArrow(across, COMPARED_SCHEMA))
    return compared.withColumns({name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")})


def _as_fields(schema: str) -> str:
    return schema.replace(" long", ":bigint").replace(" string", ":string").replace(" binary", ":binary").replace(" double", ":double")
