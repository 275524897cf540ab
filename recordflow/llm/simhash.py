"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints with at most three different bits differ by at most one
bit in one of their halves. Every fingerprint is therefore entered under each
half and looked up under each value one bit away from it; what meets under a
value is then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.staging import in_small_batches, staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints under one value that are compared in one go; more are split by further bits.
MOST_TOGETHER = 20_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, words_each: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of each run of ``words_each`` words, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words is one shingle; one without words has none.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if len(words) <= words_each:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each))))
    return list(map(xxh64_intdigest, shingles, repeat(HASH_SEED)))


def simhash(hashes: list[list[int]]) -> np.ndarray:
    """One fingerprint per document: the bits set in over half of its hashes."""
    sizes = np.array([len(h) for h in hashes], np.int64)
    prints = np.zeros(len(hashes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return prints
    flat = np.fromiter((x for h in hashes for x in h), np.uint64, sizes.sum())
    # Eight counters of a byte each fit into a 64-bit sum of at most 255 hashes.
    starts = np.cumsum(sizes[filled]) - sizes[filled]
    blocks = -(-sizes[filled] // 255)
    first_block = np.cumsum(blocks) - blocks
    cuts = np.repeat(starts, blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(first_block, blocks))
    for bit in range(8):
        sums = np.add.reduceat((flat >> np.uint64(bit)) & _LOW_BITS, cuts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_block, axis=0)
        over = 2 * counts > sizes[filled, None]
        for byte in range(8):
            prints[filled] |= over[:, byte].astype(np.uint64) << np.uint64(8 * byte + bit)
    return prints


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit integer) of each text of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                prints = simhash([shingle_hashes(t, words_each) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
                )

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def close_groups(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the index of the first one that links lead to.

    Walks from each fingerprint to those within ``distance`` that no walk has
    reached yet, so a dense group takes few comparisons.
    """
    group = np.arange(len(prints))
    unseen = np.arange(len(prints))
    while len(unseen):
        root, unseen = unseen[0], unseen[1:]
        ahead = [root]
        while ahead and len(unseen):
            near = np.bitwise_count(prints[unseen] ^ prints[ahead.pop()]) <= distance
            if near.any():
                group[unseen[near]] = root
                ahead.extend(unseen[near])
                unseen = unseen[~near]
    return group


def _lookups(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value and those with one of its bits cleared, with the rows they come from.

    Of two values that differ in one bit, the one that has it looks up the other.
    """
    masks = np.uint64(1) << np.arange(bits, dtype=np.uint64)
    rows, at = np.nonzero(values[:, None] & masks)
    return np.concatenate([values, values[rows] ^ masks[at]]), np.concatenate([np.arange(len(values)), rows])


def _entries(keys: list[np.ndarray], rows: list[np.ndarray], prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    rows = np.concatenate(rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(prints[rows].view(np.int64)), pa.array(nodes[rows])],
        names=["key", "fingerprint", "node"],
    )


def _by_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries under both 32-bit halves of each fingerprint."""
    for batch in batches:
        prints, nodes = batch.column("fingerprint").to_numpy().view(np.uint64), batch.column("node").to_numpy()
        keys, rows = [], []
        for half in range(2):
            found, row = _lookups((prints >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF), 32)
            keys.append(found | np.uint64(half << 32))
            rows.append(row)
        yield _entries(keys, rows, prints, nodes)


def _by_quarters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries that share a half, under that half and both 16-bit parts of the other half."""
    for batch in batches:
        key = batch.column("key").to_numpy().view(np.uint64)
        prints, nodes = batch.column("fingerprint").to_numpy().view(np.uint64), batch.column("node").to_numpy()
        rest = (prints >> (np.uint64(32) * (np.uint64(1) - (key >> np.uint64(32))))) & np.uint64(0xFFFFFFFF)
        keys, rows = [], []
        for part in range(2):
            found, row = _lookups((rest >> np.uint64(16 * part)) & np.uint64(0xFFFF), 16)
            keys.append(key[row] << np.uint64(17) | np.uint64(part << 16) | found)
            rows.append(row)
        yield _entries(keys, rows, prints, nodes)


LINK_SCHEMA = "key long, fingerprint long, node long, other long"


def _verified(entries: DataFrame, distance: int, most_together: int | None) -> DataFrame:
    """Links between fingerprints that meet under a key and are within ``distance``.

    Reads each partition in the order of its keys. Each group of linked
    fingerprints gives one link per member. Entries under a key with more than
    ``most_together`` are returned as they are, without a link.
    """

    def out(key, prints, node, other) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(key, pa.int64()), pa.array(prints, pa.int64()), pa.array(node, pa.int64()), pa.array(other, pa.int64())],
            names=["key", "fingerprint", "node", "other"],
        )

    def linked(keys, prints, nodes) -> pa.RecordBatch | None:
        cuts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        sizes = np.diff(cuts, append=len(keys))
        pairs = cuts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
        found, roots = [nodes[pairs]], [nodes[pairs + 1]]
        for start, size in zip(cuts[sizes > 2], sizes[sizes > 2]):
            group = close_groups(prints[start : start + size], distance)
            member = np.flatnonzero(group != np.arange(size))
            found.append(nodes[start + member])
            roots.append(nodes[start + group[member]])
        node = np.concatenate(found)
        empty = [None] * len(node)
        return out(empty, empty, node, np.concatenate(roots)) if len(node) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)]
        crowded = None
        for batch in batches:
            new = [batch.column(i).to_numpy() for i in range(3)]
            new[1] = new[1].view(np.uint64)
            held = [np.concatenate(x) for x in zip(held, new)]
            if crowded is not None:
                end = np.searchsorted(held[0], crowded, side="right")
                yield out(held[0][:end], held[1][:end].view(np.int64), held[2][:end], [None] * int(end))
                held = [x[end:] for x in held]
            if not len(held[0]):
                continue
            crowded = None
            last = int(np.searchsorted(held[0], held[0][-1]))
            if last and (links := linked(*(x[:last] for x in held))) is not None:
                yield links
            held = [x[last:] for x in held]
            if most_together and len(held[0]) > most_together:
                crowded = held[0][0]
                yield out(held[0], held[1].view(np.int64), held[2], [None] * len(held[0]))
                held = [x[:0] for x in held]
        if len(held[0]) and (links := linked(*held)) is not None:
            yield links

    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(run, LINK_SCHEMA)


def near_duplicate_groups(
    docs: DataFrame, *, words_each: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, most_together: int = MOST_TOGETHER
) -> DataFrame:
    """Groups of documents whose fingerprints links of at most ``distance`` bits connect.

    ``docs`` has doc_id and text. Returns doc_id, fingerprint (16 hex digits),
    component_id (the group's smallest doc_id) and kept (whether the document is
    that one). Texts without words have fingerprint zero and link like any
    other. Documents with equal fingerprints are linked through the smallest
    doc_id among them; a fingerprint that only null doc_ids have forms a group
    without an id. Rows that repeat a doc_id are grouped each by its own text. An
    empty table stays empty.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two halves find fingerprints of at most 3 different bits")
    prints = staged(fingerprints(docs, words_each), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    entry = "key long, fingerprint long, node long"
    met = staged(
        _verified(distinct.where("node is not null").mapInArrow(_by_halves, entry), distance, most_together), "near-pairs"
    )
    links = met.where("other is not null").select("node", "other")
    crowded = met.where("other is null").select("key", "fingerprint", "node")
    if not crowded.isEmpty():
        links = links.union(_verified(crowded.mapInArrow(_by_quarters, entry), distance, None).select("node", "other"))
    groups = connected_components(links)
    labels = staged(
        distinct.join(groups, "node", "left").select(
            F.col("fingerprint").alias("_print"), F.coalesce("component", "node").alias("component_id")
        ),
        "print-groups",
    )
    return prints.join(labels, F.col("fingerprint") == F.col("_print")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"),
    )
