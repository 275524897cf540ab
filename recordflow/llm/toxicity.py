"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram is scaled by its naive Bayes log-count ratio: how much more often toxic
texts hold it than others. A logistic regression over the scaled counts then weighs
them against each other. Each text's counts have the same length as a vector, so what
matters is how dense the telling n-grams are, in short and long texts alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from recordflow.llm.staging import in_small_batches, staged
from recordflow.llm.token_files import text_batches
from recordflow.llm.tokens import forget_vocabularies

#: Lengths of the character n-grams, in bytes of UTF-8.
NGRAM_SIZES = (4, 5, 6)
#: N-grams are hashed into 2 ** HASH_BITS features.
HASH_BITS = 18
#: Labelled texts of each class that the model is fitted on, at most.
MOST_PER_CLASS = 3_000
#: What all n-grams of a text add to the log-count ratios together; each feature begins with 1.
TEXT_WEIGHT = 3_000
#: Features with ratios closer to 0 are left out; that is about three quarters of them.
LEAST_RATIO = 0.5
#: Length of each text's vector of scaled counts.
LENGTH = 25.0
EPOCHS, BATCH, RATE, DECAY = 12, 64, 0.05, 1e-4

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class ToxicityModel(NamedTuple):
    """``ratios`` and ``weights`` have a number for each feature."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a text in ascending order, and how often each occurs."""
    raw = f" {text or ''} ".encode("utf-8", "surrogatepass").translate(_LOWER)
    codes = np.frombuffer(raw, np.uint8).astype(np.uint32)
    found = []
    grams = codes
    for size in range(2, max(NGRAM_SIZES) + 1):
        grams = grams[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in NGRAM_SIZES:
            found.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS))
    bins = np.sort(np.concatenate(found).view(np.int32))
    starts = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]])[: len(bins)])
    return bins[starts], np.diff(starts, append=len(bins)).astype(np.int32)


def scaled(counts: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The counts of a text's features times their ratios, as a vector of the common length."""
    values = counts * ratios
    return values * np.float32(LENGTH / max(1e-9, float(values @ values) ** 0.5))


def log_count_ratios(texts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """How much more often toxic texts hold each feature than others, as a logarithm.

    ``texts`` counts the texts with each feature and ``shares`` sums up what part of each
    text it is, in both with a row for each class. What only a text or two holds says
    nothing about others and gets 0, as do features that both classes use about equally.
    """
    often = 1.0 + TEXT_WEIGHT * shares
    often /= often.sum(axis=1, keepdims=True)
    ratios = np.log(often[1] / often[0])
    return np.where((texts.sum(axis=0) > 2) & (np.abs(ratios) >= LEAST_RATIO), ratios, 0.0).astype(np.float32)


def fit(features: Sequence[np.ndarray], values: Sequence[np.ndarray], toxic: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and intercept for texts with the given features and values; ``toxic`` is 0 or 1 each."""
    size = 1 << HASH_BITS
    weights, squares = np.zeros(size), np.full(size, 1e-8)
    intercept, intercept_squares = 0.0, 1e-8
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        shuffled = order.permutation(len(features))
        for at in range(0, len(shuffled), BATCH):
            rows = shuffled[at : at + BATCH]
            flat = np.concatenate([features[r] for r in rows])
            value = np.concatenate([values[r] for r in rows])
            row = np.repeat(np.arange(len(rows)), [len(features[r]) for r in rows])
            sums = np.bincount(row, weights[flat] * value, minlength=len(rows)) + intercept
            error = 1 / (1 + np.exp(-np.clip(sums, -30, 30))) - toxic[rows]
            slope = np.bincount(flat, error[row] * value, minlength=size) / len(rows) + DECAY * weights
            squares += slope**2
            weights -= RATE * slope / np.sqrt(squares)
            intercept_squares += error.mean() ** 2
            intercept -= RATE * error.mean() / np.sqrt(intercept_squares)
    return weights, intercept


def _arrays(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(held.as_buffer(), kind) for held in column]


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small slices, without the memory that encoders hold in this process."""
    forget_vocabularies()
    pa.default_memory_pool().release_unused()
    yield from text_batches(batches)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, most_per_class: int = MOST_PER_CLASS) -> ToxicityModel:
    """Fits the classifier on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    Takes at most ``most_per_class`` labelled documents of each class, chosen by
    a hash of their ids, and corrects the intercept for the classes' true
    shares. Null labels and ids are ignored. Without documents of both classes,
    the model gives every text the share of toxic labels.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = dict.fromkeys((0, 1), 0) | {r.toxic: r.n for r in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = [
        marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class) for kind in (0, 1)
    ]
    size = 1 << HASH_BITS

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, billionths = np.zeros((2, size), np.int64), np.zeros((2, size), np.int64)
        for batch in _few_texts(batches):
            for kind, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                found, counts = ngram_counts(text)
                texts[kind, found] += 1
                # Whole numbers add up to the same sum in any order.
                billionths[kind, found] += counts * np.int64(10**9) // max(1, counts.sum(dtype=np.int64))
        kind, found = np.nonzero(texts)
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, (kind, found, texts[kind, found], billionths[kind, found]))],
            names=["toxic", "feature", "texts", "billionths"],
        )

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            kept, values = [], []
            for found, counts in map(ngram_counts, batch.column("text").to_pylist()):
                tells = ratios[found] != 0
                kept.append(found[tells].tobytes())
                values.append(scaled(counts[tells], ratios[found[tells]]).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(kept, pa.binary()), pa.array(values, pa.binary())],
                names=["doc_id", "toxic", "features", "scaled"],
            )

    def model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        for batch in batches:
            known = (batch.column(name).to_pylist() for name in ("doc_id", "toxic"))
            texts += zip(*known, _arrays(batch.column("features"), np.int32), _arrays(batch.column("scaled"), np.float32))
        # Always in the same order, so that another run gives the same model.
        texts.sort(key=lambda text: (*text[:2], crc32(text[2]), crc32(text[3])))
        _, toxic, held, values = zip(*texts)
        weights, intercept = fit(held, values, np.array(toxic))
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights.astype(np.float32).tobytes()]), pa.array([float(intercept)])], names=["weights", "intercept"]
        )

    # The sample is bounded, so it fits into a broadcast and, without the features that tell little, one task.
    sample = in_small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    # Its texts are kept and their n-grams counted twice, since those take many times the memory.
    known = staged(sample, "toxicity-sample")
    texts = dict.fromkeys((0, 1), 0) | {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    odds = float(np.log((totals[1] + 0.5) / (totals[0] + 0.5)))
    if not texts[0] or not texts[1]:
        nothing = np.zeros(size, np.float32)
        return ToxicityModel(nothing, nothing, odds)

    # One row per class and feature, however many texts there are.
    found = (
        known.mapInArrow(sums, "toxic long, feature long, texts long, billionths long").groupBy("toxic", "feature")
        .agg(F.sum("texts").alias("texts"), F.sum("billionths").alias("billionths")).toArrow()
    )
    seen = np.zeros((2, 2, size))
    for row, name in enumerate(("texts", "billionths")):
        seen[row, found["toxic"].to_numpy(), found["feature"].to_numpy()] = found[name].to_numpy()
    ratios = log_count_ratios(seen[0], seen[1] / 10**9)
    fitted = (
        known.mapInArrow(telling, "doc_id long, toxic int, features binary, scaled binary")
        .repartition(1)
        .mapInArrow(model, "weights binary, intercept double")
        .first()
    )
    correction = odds - float(np.log(texts[1] / texts[0]))
    return ToxicityModel(ratios, np.frombuffer(fitted.weights, np.float32), fitted.intercept + correction)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to all columns of ``docs``.

    Reads whole texts only; a null text scores as an empty one.
    """

    def evidence(text: str | None) -> float:
        found, counts = ngram_counts(text)
        return float(scaled(counts, model.ratios[found]) @ model.weights[found])

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            sums = np.array([evidence(text) for text in batch.column("text").to_pylist()])
            score = 1 / (1 + np.exp(-np.clip(sums + model.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"],
            )

    kept = in_small_batches(docs).drop("score", "predicted")
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return kept.mapInArrow(scores, schema)
