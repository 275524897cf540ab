"""Best-fit packing of token pieces into sequences of a fixed capacity.

Piece lengths are whole numbers up to the capacity, so the packing is planned
from the histogram of lengths alone, which has at most ``capacity`` entries
however many pieces there are. The plan says which sequences hold the pieces of
each length by their rank; every piece then finds its place from its own rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.staging import in_small_batches, staged
from recordflow.llm.token_files import text_batches
from recordflow.llm.tokens import END_ID, TextEncoder

#: Rows per group in which pieces of one length are numbered.
RANKED_TOGETHER = 1_000_000
#: Fewest groups per length, so that one frequent length is spread over many tasks.
LEAST_GROUPS = 256

PLAN_SCHEMA = pa.schema(
    {
        "length": pa.int32(),
        "first_rank": pa.int64(),
        "end_rank": pa.int64(),
        "first_sequence": pa.int64(),
        "per_sequence": pa.int32(),
        "place": pa.int32(),
    }
)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of equal placements for ``counts`` pieces of each length.

    Pieces longer than a third of the capacity fit at most twice into a
    sequence: the longest takes the longest partner that still fits. Shorter
    pieces, longest first, go where they leave the smallest gap. Each run
    (length, first_rank, end_rank, first_sequence, per_sequence, place) puts
    ``per_sequence`` pieces from offset ``place`` on into consecutive sequences.
    """
    runs = []
    placed = dict.fromkeys(counts, 0)
    # Sequences with room: (gap, first sequence, number of sequences), by gap.
    gaps: list[tuple[int, int, int]] = []
    sequences = 0

    def put(length: int, gap: int, first: int, number: int, each: int) -> None:
        runs.append((length, placed[length], placed[length] + number * each, first, each, capacity - gap))
        placed[length] += number * each

    def keep(gap: int, first: int, number: int) -> None:
        if gap and number:
            insort(gaps, (gap, first, number))

    large = sorted(length for length in counts if 3 * length > capacity)
    left = {length: counts[length] for length in large}
    for length in reversed(large):
        partner = length
        while left[length]:
            fits = [other for other in large if other <= min(partner, capacity - length)
                    and left[other] >= 1 + (other == length)]
            if not fits:
                number = left[length]
                put(length, capacity, sequences, number, 1)
                keep(capacity - length, sequences, number)
                left[length] = 0
            else:
                partner = fits[-1]
                if partner == length:
                    number = left[length] // 2
                    put(length, capacity, sequences, number, 2)
                else:
                    number = min(left[length], left[partner])
                    put(length, capacity, sequences, number, 1)
                    put(partner, capacity - length, sequences, number, 1)
                    left[partner] -= number
                left[length] -= number * (1 + (partner == length))
                keep(capacity - length - partner, sequences, number)
            sequences += number
    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        remaining = counts[length]
        while remaining:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, first, number = gaps.pop(at)
            else:
                gap, first, number = capacity, sequences, -(-remaining // (capacity // length))
                sequences += number
            each = min(gap // length, remaining)
            filled = min(number, remaining // each)
            put(length, gap, first, filled, each)
            remaining -= filled * each
            keep(gap - each * length, first, filled)
            keep(gap, first + filled, number - filled)
    return runs


def token_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, *, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Each document's ids cut into pieces of at most ``capacity``.

    Only documents longer than that are cut; all their pieces are full but the
    first, which may be shorter. Returns doc_id, piece, start, length, ids_crc32
    and, if asked for, ids as little-endian unsigned 32-bit integers.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        encoder = TextEncoder(tokenizer_json, end_id)
        for batch in text_batches(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                total = len(ids) // 4
                end = total - (total - 1) // capacity * capacity
                start = piece = 0
                while start < total:
                    held = ids[4 * start : 4 * end]
                    rows.append((doc, piece, start, end - start, crc32(held), held))
                    start, end, piece = end, end + capacity, piece + 1
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            width = 5 + with_ids
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns[:width], types)], names=names[:width]
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length, ids_crc32, ...).

    Offsets in a sequence follow each other without gaps. Equal rows are
    interchangeable, so reruns give the same packing. An empty table stays so.
    """
    spark = pieces.sparkSession
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    # Bounded by the capacity, not by the number of pieces. As Arrow columns it needs no further Python workers.
    runs = list(zip(*plan_packing(counts, capacity))) or [[]] * len(PLAN_SCHEMA)
    plan = F.broadcast(spark.createDataFrame(pa.table(runs, schema=PLAN_SCHEMA)))

    groups = max(LEAST_GROUPS, sum(counts.values()) // RANKED_TOGETHER)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = (
        grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n"))
        .drop("_n")
    )
    in_group = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        grouped.withColumn("_number", F.row_number().over(in_group) - 1)
        .join(before, ["length", "_group"])
        .withColumn("_rank", F.col("_before") + F.col("_number"))
    )
    here = F.col("_rank") - F.col("plan.first_rank")
    return (
        ranked.alias("p")
        .join(
            plan.alias("plan"),
            (F.col("p.length") == F.col("plan.length"))
            & (F.col("_rank") >= F.col("plan.first_rank"))
            & (F.col("_rank") < F.col("plan.end_rank")),
        )
        .select(
            *[F.col(f"p.{name}") for name in pieces.columns],
            (F.col("plan.first_sequence") + F.floor(here / F.col("plan.per_sequence"))).alias("sequence_id"),
            (F.col("plan.place") + here % F.col("plan.per_sequence") * F.col("p.length")).cast("long").alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_json: str, *, capacity: int = 1024, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Packs the texts of ``docs`` (doc_id, text) into as few sequences as best fit needs.

    A null text is an empty document, which still has its end id.
    """
    pieces = token_pieces(docs, tokenizer_json, capacity, end_id=end_id, with_ids=with_ids)
    return pack_pieces(staged(pieces, "pieces"), capacity)
