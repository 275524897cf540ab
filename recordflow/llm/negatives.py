"""Hard negatives: rows of other labels that score close to an anchor's positives.

Vectors become integers, whose inner products are exact. Fast float32 matrix products
would round them, so the matrices are multiplied modulo a few primes instead, small
enough for every sum to stay exact, and the remainders give the scores back by the
Chinese remainder theorem.

All rows are dealt to blocks and each anchor visits every block once. A block sends on
only an anchor's best rows, so shuffles carry the rows once and the anchors once a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.staging import staged

#: What components are multiplied by before rounding down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Negatives score between these percentages of their positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Most rows of a block, held in memory as 32-bit integers.
BLOCK_ROWS = 200_000
#: Squared lengths from here on could give bounds that double precision rounds.
_TOO_LONG = 2**44
#: Anchors and rows multiplied at once, and components summed before taking remainders.
_ANCHORS, _ROWS, _COMPONENTS = 512, 4096, 1024


def primes_for(reach: int, components: int) -> list[int]:
    """Primes whose remainders tell all integers from ``-reach`` to ``reach`` apart, and
    whose products of ``components`` remainders sum up exactly in float32."""
    largest = 2 * int((2**23 / max(1, min(components, _COMPONENTS))) ** 0.5) - 1
    sieve = np.ones(min(largest, 2**12) + 1, bool)
    for n in range(2, int(len(sieve) ** 0.5) + 1):
        sieve[n * n :: n] = False
    found, product = [], 1
    for prime in np.flatnonzero(sieve)[:1:-1].tolist():
        found.append(prime)
        product *= prime
        if product > 2 * (reach + found[0]):
            return found
    raise ValueError(f"no primes for scores up to {reach}")


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainders of smallest size."""
    return values - prime * np.rint(values / prime)


class ExactProducts:
    """Inner products of integer vectors, exact up to ``reach``."""

    def __init__(self, reach: int, components: int):
        self.primes = primes_for(reach, components)
        # What arises on the way to small scores is exact in float32 too.
        self.kind = np.float32 if math.prod(self.primes) < 2**24 else np.float64

    def remainders(self, vectors: np.ndarray) -> list[np.ndarray]:
        exact = vectors.astype(np.float64)
        return [_centred(exact, prime).astype(np.float32) for prime in self.primes]

    def scores(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Every row of ``left`` with every row of ``right``, both given as remainders."""
        out, step = None, 1
        for prime, a, b in zip(self.primes, left, right):
            product = self._product(a, b, prime)
            if out is None:
                out = _centred(product, prime)
            else:
                missing = _centred(product - _centred(out, prime), prime) * self.kind(pow(step, -1, prime))
                out += self.kind(step) * _centred(missing, prime)
            step *= prime
        return out

    def _product(self, a: np.ndarray, b: np.ndarray, prime: int) -> np.ndarray:
        parts = range(0, max(1, a.shape[1]), _COMPONENTS)
        sums = [(a[:, at : at + _COMPONENTS] @ b[:, at : at + _COMPONENTS].T).astype(self.kind) for at in parts]
        return sums[0] if len(sums) == 1 else sum(_centred(s, prime) for s in sums)


def _matrix(vectors: list[bytes], components: int) -> np.ndarray:
    """Equally long rows; missing components are 0."""
    return np.frombuffer(b"".join(v.ljust(4 * components, b"\0") for v in vectors), "<i4").reshape(-1, components)


def integer_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label, vector (32-bit integers) and squared length of the rows that can be scored."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            given = batch.column("embedding")
            flat = given.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            vectors = np.split(np.floor(scale * flat), np.cumsum(given.value_lengths().to_numpy())[:-1])
            squared = np.array([v @ v for v in vectors])
            fits = squared < _TOO_LONG  # false for NaN and infinity too
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").filter(pa.array(fits)),
                    batch.column("label").filter(pa.array(fits)),
                    pa.array([v.astype("<i4").tobytes() for v, fit in zip(vectors, fits) if fit], pa.binary()),
                    pa.array(squared[fits].astype(np.int64)),
                ],
                names=["vec_id", "label", "vector", "squared"],
            )

    known = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding"
    )
    return known.dropna().mapInArrow(convert, "vec_id long, label string, vector binary, squared long")


def best_in_blocks(
    rows: DataFrame,
    anchors: DataFrame,
    products: ExactProducts,
    components: int,
    blocks: int,
    *,
    same_label: bool,
    best: int,
) -> DataFrame:
    """Each block's ``best`` rows for every anchor and every range of scores it asks for.

    ``rows`` has row, vec_id, label and vector; ``anchors`` also lows and highs, the
    ranges. Only rows of the same label, or of others, count, and never the anchor
    itself. Returns anchor (its row), range (its place in lows), vec_id and score.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, table = None, [], None
        for batch in batches:
            # A batch can hold the end of one block and the start of others.
            codes = batch.column("block").to_numpy()
            for part in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(codes)) + 1):
                if not len(part):
                    continue
                if codes[part[0]] != block:
                    block, held, table = codes[part[0]], [], None
                piece = batch.slice(int(part[0]), len(part))
                is_row = piece.column("lows").is_null()
                if piece.filter(is_row).num_rows:
                    held.append(piece.filter(is_row))
                asking = piece.filter(piece.column("lows").is_valid())
                if asking.num_rows and held:
                    table = table or _Block(pa.Table.from_batches(held), components)
                    for at in range(0, asking.num_rows, _ANCHORS):
                        yield table.answer(asking.slice(at, _ANCHORS), products, same_label, best)

    columns = ["block", "row", "vec_id", "label", "vector", "lows", "highs"]
    no_range = F.lit(None).cast("array<double>")
    dealt = rows.withColumns(
        {"block": F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"), "lows": no_range, "highs": no_range}
    ).select(columns)
    visits = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(columns)
    return (
        dealt.unionByName(visits)
        .repartitionById(blocks, F.col("block"))
        .sortWithinPartitions("block", F.col("lows").isNotNull(), "vec_id", "row")
        .mapInArrow(search, "anchor long, range int, vec_id long, score long")
    )


class _Block:
    """The rows of a block, in order of their vec_id."""

    def __init__(self, table: pa.Table, components: int):
        self.rows, self.ids = table.column("row").to_numpy(), table.column("vec_id").to_numpy()
        encoded = table.column("label").combine_chunks().dictionary_encode()
        self.labels = encoded.indices.to_numpy()
        self.label_codes = {label: code for code, label in enumerate(encoded.dictionary.to_pylist())}
        self.components = components
        self.vectors = _matrix(table.column("vector").to_pylist(), components)

    def answer(self, anchors: pa.RecordBatch, products: ExactProducts, same_label: bool, best: int) -> pa.RecordBatch:
        left = products.remainders(_matrix(anchors.column("vector").to_pylist(), self.components))
        own = anchors.column("row").to_numpy()
        labels = np.array([self.label_codes.get(label, -1) for label in anchors.column("label").to_pylist()])
        lows, highs = (_padded(anchors.column(name).to_pylist()) for name in ("lows", "highs"))
        none = products.kind(-np.inf)
        top_scores = np.full((*lows.shape, best), none)
        top_rows = np.zeros((*lows.shape, best), np.int64)
        for at in range(0, len(self.ids), _ROWS):
            here = slice(at, at + _ROWS)
            scores = products.scores(left, products.remainders(self.vectors[here]))
            matches = self.labels[here] == labels[:, None]
            scores[(matches != same_label) | (self.rows[here] == own[:, None])] = none
            for k in range(lows.shape[1]):
                inside = np.where((scores >= lows[:, k, None]) & (scores <= highs[:, k, None]), scores, none)
                # Only anchors with something better than what they have; earlier rows win ties.
                for _ in range(best):
                    place = inside.argmax(axis=1)
                    found = inside[np.arange(len(own)), place]
                    better = np.flatnonzero(found > top_scores[:, k, -1])
                    if not len(better):
                        break
                    merged = np.concatenate([top_scores[better, k], found[better, None]], axis=1)
                    of_rows = np.concatenate([top_rows[better, k], place[better, None] + at], axis=1)
                    order = np.argsort(-merged, axis=1, kind="stable")[:, :best]
                    top_scores[better, k] = np.take_along_axis(merged, order, axis=1)
                    top_rows[better, k] = np.take_along_axis(of_rows, order, axis=1)
                    inside[better, place[better]] = none
        anchor, asked, n = np.nonzero(top_scores > none)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(own[anchor]),
                pa.array(asked.astype(np.int32)),
                pa.array(self.ids[top_rows[anchor, asked, n]]),
                pa.array(top_scores[anchor, asked, n].astype(np.int64)),
            ],
            names=["anchor", "range", "vec_id", "score"],
        )


def _padded(ranges: list[list[float]]) -> np.ndarray:
    """As many ranges for each anchor; those added hold no score."""
    most = max(map(len, ranges))
    return np.array([[*r, *[np.nan] * (most - len(r))] for r in ranges], np.float64)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    scale: int = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The hardest negatives of each anchor and positive in ``vectors`` (vec_id, embedding, label).

    A row's score is its inner product with the anchor, both times ``scale`` and rounded
    down. An anchor's positives are the ``positives`` best other rows of its label; for
    each, the ``negatives`` best rows of other labels follow whose score lies between
    the two percentages of the positive's. Equal scores go by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows with a null id, label, vector or component, or an infinite
    one, take no part, nor do vectors so long that their scores would exceed double
    precision (with a component of 16,384, say). Missing components of shorter vectors
    count as 0. Rows that repeat a vec_id are rows of their own. A positive with a score
    below 0 has no negatives. Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = staged(
        integer_vectors(vectors, scale).withColumn("row", F.monotonically_increasing_id()), "integer-vectors"
    )
    n, reach, size = rows.agg(F.count("*"), F.max("squared"), F.max(F.octet_length("vector"))).first()
    if not n:
        return spark.createDataFrame([], _RESULT)
    components = max(1, size // 4)
    products = ExactProducts(reach, components)
    # Blocks fit in memory, and small tables still give every core some work.
    blocks = max(-(-n // block_rows), min(spark.sparkContext.defaultParallelism, -(-n // _ROWS)))

    anchors = rows.where(is_anchor)
    any_score = {"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))}
    near = best_in_blocks(
        rows, anchors.withColumns(any_score), products, components, blocks, same_label=True, best=positives
    )
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id")
    near = staged(near.withColumn("n", F.row_number().over(first)).where(F.col("n") <= positives), "positives")

    held = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("held"))
    bounds = held.select(
        F.col("anchor").alias("row"),
        F.transform("held", lambda p: F.ceil(p["score"] * least_percent / 100).cast("double")).alias("lows"),
        F.transform("held", lambda p: F.floor(p["score"] * most_percent / 100).cast("double")).alias("highs"),
    )
    far = best_in_blocks(
        rows, anchors.join(bounds, "row"), products, components, blocks, same_label=False, best=negatives
    )
    next_best = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "vec_id")
    of_positives = near.select(
        "anchor",
        (F.col("n") - 1).alias("range"),
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    return (
        far.withColumn("rank", F.row_number().over(next_best))
        .where(F.col("rank") <= negatives)
        .withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        .join(of_positives, ["anchor", "range"])
        .join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
