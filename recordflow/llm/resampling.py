"""Importance resampling: draws the documents most like a target collection.

Every run of one to three words falls into one of a fixed number of buckets by a
checksum. A bucket's gain is the logarithm of how much more often the target uses it,
and a document weighs the sum of its gains. Gumbel noise on top of the weights makes
the highest scores a random draw in proportion to the weights, without replacement.

Ranks come from parallel sorting by regular sampling: sorted runs give regular samples,
those give splitters, the segments between splitters are sorted apart, and counts of
the segments before give each row's rank.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.staging import in_small_batches, staged
from recordflow.llm.token_files import text_batches

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Percentage of the documents with enough words that is drawn.
PERCENT = 5
SEED = 42
#: Rows sorted together.
SEGMENT_ROWS = 1_000_000
#: Regular samples that all sorted runs give together, apart from one a run. Only the evenness of segments depends on it.
SAMPLES = 200_000

# Lower-cases A-Z and makes a space of every other ASCII character that is no letter or digit.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
#: Words from this length on are rare; their checksums are worked out one by one.
_LONG = 64


def _after_zeros() -> np.ndarray:
    """What ``n`` zero bytes after a text do to each byte of its checksum, for ``n`` below ``_LONG``."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    tables = np.empty((_LONG, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None]
    for n in range(1, _LONG):
        tables[n] = (tables[n - 1] >> np.uint32(8)) ^ one[tables[n - 1] & np.uint32(255)]
    return tables


_AFTER_ZEROS = _after_zeros()
_SPACE = np.uint32(zlib.crc32(b" "))


def _extended(before: np.ndarray, lengths: np.ndarray | int, added: np.ndarray | np.uint32) -> np.ndarray:
    """Checksums of texts with checksum ``before``, followed by others of given ``lengths`` and checksums."""
    out = added
    for k in range(4):
        out = out ^ _AFTER_ZEROS[lengths, k, (before >> np.uint32(8 * k)) & np.uint32(255)]
    return out


def feature_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of one to three words, the document of each, and words per document."""
    split = [(text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    words = [word for part in split for word in part]
    total = len(words)
    doc = np.repeat(np.arange(len(texts)), counts)
    crc = np.fromiter(map(zlib.crc32, words), np.uint32, total)
    size = np.fromiter(map(len, words), np.int64, total)
    long = np.flatnonzero(size >= _LONG)
    runs, docs, held = [crc], [doc], crc
    for further in (1, 2):
        # ``held`` has the run of words that starts at each word; the next word joins it.
        first = np.arange(total - further) if total > further else np.arange(0)
        spaced = _extended(held[: len(first)], 1, _SPACE)
        last = first + further
        held = _extended(spaced, np.minimum(size[last], _LONG - 1), crc[last])
        for at in long[long >= further]:
            held[at - further] = zlib.crc32(words[at], int(spaced[at - further]))
        inside = doc[first] == doc[last]
        runs.append(held[inside])
        docs.append(doc[first][inside])
    return np.concatenate(runs), np.concatenate(docs), counts


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often the texts' features fall into each bucket, summed up within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in text_batches(batches):
            hashes, _, _ = feature_hashes(batch.column("text").to_pylist())
            seen += np.bincount(hashes % np.uint32(buckets), minlength=buckets)
        hit = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(seen[hit])], names=["bucket", "n"])

    rows = in_small_batches(texts).select("text").mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        out[bucket] = n
    return out


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target uses each bucket, rounded down."""
    all_counts, all_target = float(counts.sum() + len(counts)), float(target.sum() + len(target))
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_counts / ((s + 1.0) * all_target)))
            for s, t in zip(counts.tolist(), target.tolist())
        ],
        np.int64,
    )


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, fixed by the document's id; a null id counts as empty."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of each row of ``docs`` (doc_id, text)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            ids = batch.column("doc_id").to_pylist()
            hashes, doc, words = feature_hashes(batch.column("text").to_pylist())
            order = np.argsort(doc, kind="stable")
            gained = np.concatenate([[0], np.cumsum(gains[hashes[order] % np.uint32(len(gains))])])
            n_features = np.bincount(doc, minlength=len(ids))
            ends = np.cumsum(n_features)
            weight = gained[ends] - gained[ends - n_features]
            columns = [words, n_features, weight, weight + np.array([noise(i, seed) for i in ids], np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_words", "n_features", "weight", "score"],
            )

    return (
        in_small_batches(docs)
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")
    )


def regular_splitters(rows: DataFrame, n_rows: int, segments: int) -> np.ndarray:
    """``segments - 1`` pairs of score and doc_id that cut ``rows`` about evenly, best first."""
    spacing = max(1, n_rows // SAMPLES)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = spacing // 2
        for batch in batches:
            yield batch.take(pa.array(np.arange(skip, batch.num_rows, spacing)))
            skip = (skip - batch.num_rows) % spacing if skip < batch.num_rows else skip - batch.num_rows

    runs = rows.select("score", F.coalesce("doc_id", F.lit(0)).alias("doc_id")).sortWithinPartitions(
        F.desc("score"), "doc_id"
    )
    # Bounded by SAMPLES, not by the table.
    samples = np.array(runs.mapInArrow(sample, "score long, doc_id long").collect(), np.int64).reshape(-1, 2)
    samples = samples[np.lexsort((samples[:, 1], -samples[:, 0]))]
    return samples[np.arange(1, segments) * len(samples) // segments] if len(samples) else samples


def with_segments(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Adds ``segment``: how many splitters come before or at each row's score and doc_id."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        falling = -splitters[:, 0]
        for batch in batches:
            score = -batch.column("score").to_numpy()
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            segment = np.searchsorted(falling, score, side="left")
            upper = np.searchsorted(falling, score, side="right")
            # Among splitters of the same score, the doc_id decides.
            tied = np.flatnonzero(segment < upper)
            for value in np.unique(score[tied]):
                rows_there = tied[score[tied] == value]
                low, high = segment[rows_there[0]], upper[rows_there[0]]
                segment[rows_there] = low + np.searchsorted(splitters[low:high, 1], ids[rows_there], side="right")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(segment, pa.int64())], names=[*batch.schema.names, "segment"]
            )

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(assign, f"{schema}, segment long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Draws ``percent`` of the rows of ``docs`` (doc_id, text) that most resemble ``target`` (text).

    Returns every row's doc_id, n_words, n_features, weight, score and rank: 1, 2, 3...
    for those drawn, in order of falling score and rising doc_id, null for the others.
    Rows that repeat a doc_id are documents of their own; a null doc_id is placed like 0.
    Null and empty texts have no features, and weigh 0. With an empty ``target`` the
    draw prefers rare features; an empty ``docs`` gives no rows. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = staged(score_documents(docs, gains, seed), "scored-documents")
    able = scored.where(F.col("n_words") >= least_words)
    n_able = able.count()
    # Enough segments for the drawn ones alone to keep all tasks busy.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = max(tasks * 100 // max(1, percent), -(-n_able // segment_rows))
    placed = with_segments(scored, regular_splitters(able, n_able, segments))
    drawn = percent * n_able // 100

    enough = F.col("n_words") >= least_words
    before, total, last = [], 0, -1
    for segment, n in placed.where(enough).groupBy("segment").count().orderBy("segment").collect():  # one row per segment
        if total >= drawn:
            break
        before.append((segment, total))
        total, last = total + n, segment
    earlier = docs.sparkSession.createDataFrame(before, "segment long, before long")
    inside = Window.partitionBy("segment").orderBy(
        F.desc("score"), F.coalesce("doc_id", F.lit(0)), "doc_id", "n_features", "weight"
    )
    ranked = (
        placed.where(enough & (F.col("segment") <= last))
        .withColumn("place", F.row_number().over(inside))
        .join(earlier, "segment")
        .withColumn("rank", F.col("before") + F.col("place"))
    )
    out = ["doc_id", "n_words", "n_features", "weight", "score"]
    return ranked.select(*out, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        placed.where(~(enough & (F.col("segment") <= last))).select(*out, F.lit(None).cast("long").alias("rank"))
    )
