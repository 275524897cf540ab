"""Token files: ids packed at the vocabulary's bit width, in blocks of whole documents.

A token file set is a folder of Parquet files that any store Spark writes to
can hold. Each row is one block:

* ``part``: number of the writing task; parts are in ascending document order
* ``start``: ids of the part before this block
* ``doc_ids``: the documents of the block, in ascending order
* ``offsets``: where each document's ids start in the block, and the block's end
* ``bits``: width of each id
* ``payload``: the ids, ``bits`` bits each, lowest bit first, without gaps

Id ``i`` of a block lies at bit ``i * bits`` of its payload, so any range of ids
unpacks without reading what precedes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.staging import in_small_batches
from recordflow.llm.tokens import END_ID, TextEncoder, vocabulary_size

#: Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 18
#: Values of doc_id sampled to deal documents evenly to tasks.
ID_PRECISION = 10_000
#: Bytes of text encoded at once, or one text.
BATCH_BYTES = 1_000_000

BLOCK_SCHEMA = (
    "part int, start long, doc_ids array<long>, offsets array<long>, bits int, payload binary"
)


def bit_width(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, lowest bit first."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if bits % 8 == 0:
        return ids.view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes()
    spread = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8), bitorder="little").tobytes()


def unpack_ids(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start``; reads only the bytes that hold them."""
    first_bit = start * bits
    held = np.frombuffer(payload, np.uint8)[first_bit // 8 : (first_bit + count * bits + 7) // 8]
    if bits % 8 == 0:
        out = np.zeros((count, 4), np.uint8)
        out[:, : bits // 8] = held.reshape(count, bits // 8)
        return out.view("<u4").ravel()
    spread = np.unpackbits(held, bitorder="little")[first_bit % 8 :][: count * bits]
    weights = np.uint32(1) << np.arange(bits, dtype=np.uint32)
    return (spread.reshape(count, bits) * weights).sum(axis=1, dtype=np.uint32)


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of a bounded number of bytes of text or one row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
        done = 0
        while done < batch.num_rows:
            before = sizes[done - 1] if done else 0
            end = max(done + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, side="right")))
            yield batch.slice(done, end - done)
            done = end


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, *, end_id: int = END_ID, block_ids: int = BLOCK_IDS
) -> None:
    """Encodes ``docs`` (doc_id, text) and writes them to ``path`` in ascending doc_id order.

    Texts are encoded where they are read; only their packed ids are put in order.

    A null text is an empty document. Rows that repeat a doc_id are documents
    of their own, ordered by their ids; a null doc_id comes first. An empty table
    gives files without blocks.
    """
    bits = bit_width(vocabulary_size(tokenizer_json))
    if end_id >= 1 << bits:
        raise ValueError(f"end id {end_id} needs more than {bits} bits")
    texts = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At most one doc_id per part; the texts aren't read for this.
    cuts = texts.agg(F.percentile_approx("doc_id", [n / parts for n in range(1, parts)] or [0.5], ID_PRECISION)).first()[0]
    borders = np.unique(np.array(cuts or [], np.int64))[: parts - 1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json, end_id)
        for batch in text_batches(batches):
            ids = [np.frombuffer(held, "<u4") for held in encoder.encode(batch.column("text"))]
            doc_ids = batch.column("doc_id")
            lowest = int(borders[0]) - 1 if len(borders) else 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.searchsorted(borders, doc_ids.fill_null(lowest).to_numpy()), pa.int32()),
                    doc_ids,
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([pack_ids(i, bits) for i in ids], pa.binary()),
                ],
                names=["part", "doc_id", "n_ids", "packed"],
            )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, int, bytes]] = []
        size = 0

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *(n for _, n, _ in held)])
            if bits % 8 == 0:
                payload = b"".join(packed for _, _, packed in held)
            else:
                payload = pack_ids(np.concatenate([unpack_ids(packed, bits, 0, n) for _, n, packed in held]), bits)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([start], pa.int64()),
                    pa.array([[doc for doc, _, _ in held]], pa.list_(pa.int64())),
                    pa.array([offsets.tolist()], pa.list_(pa.int64())),
                    pa.array([bits], pa.int32()),
                    pa.array([payload], pa.binary()),
                ],
                names=["part", "start", "doc_ids", "offsets", "bits", "payload"],
            )

        for batch in batches:
            for doc, n, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_ids", "packed"))):
                if held and size + n > block_ids:
                    yield block()
                    start, held, size = start + size, [], 0
                held.append((doc, n, packed))
                size += n
        if held:
            yield block()

    (
        texts.mapInArrow(encode, "part int, doc_id long, n_ids long, packed binary")
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("doc_id", "packed")
        .mapInArrow(blocks, BLOCK_SCHEMA)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file set as (doc_id, start, ids).

    ``start`` counts the ids of all documents before this one; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per writing task.
    sizes = (
        blocks.groupBy("part")
        .agg(F.max(F.col("start") + F.element_at("offsets", -1)).alias("size"))
        .orderBy("part")
        .collect()
    )
    starts, total = {}, 0
    for row in sizes:
        starts[row.part] = total
        total += row.size

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, docs, offsets, bits, payload = (c[row].as_py() for c in batch.columns)
                ids = unpack_ids(payload, bits, 0, offsets[-1]).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, pa.int64()),
                        pa.array(np.array(offsets[:-1], np.int64) + (starts[part] + start)),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(offsets, offsets[1:])], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return blocks.mapInArrow(documents, "doc_id long, start long, ids binary")
