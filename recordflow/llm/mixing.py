"""Mixing sources to target weights, by thresholds on a hash of each document.

A source takes every document a whole number of times and, for what is left of
its target, once more the documents whose hash lies below a threshold. The
threshold comes from sums of sizes per hash bucket: the bucket in which the
target falls is split again until it holds a single document or so. A smaller
target therefore always takes a subset of a larger one, and nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.staging import staged

#: Weights of the sources in the order of their names, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: Size of the mix relative to all documents.
SHARE = 1.5
#: Most times that a document is taken.
MOST_REPEATS = 2
#: Each of LEVELS refinements splits a bucket into 2 ** LEVEL_BITS.
LEVEL_BITS, LEVELS = 12, 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = MOST_REPEATS
) -> DataFrame:
    """Adds ``target`` to a table of one row per source (source, source_size).

    Targets divide ``share`` of the total size by weight. None exceeds
    ``repeats`` times its source's size; what is cut off goes to the others by
    weight until none is above. Sorted by the level of the mix at which each
    source reaches its limit, the first ones are full and the rest share what
    they leave.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    name = F.col("source").asc_nulls_last()
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(name)) - 1) % len(weights) + 1
    )
    by_level = Window.orderBy(F.col("_limit") / F.col("_weight"), name)
    full = F.coalesce(F.sum("_limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    # The first source whose share stays below its limit sets the level for itself and all after it.
    is_open = F.col("_level") * F.col("_weight") < F.col("_limit")
    first_open = F.min(F.when(is_open, F.struct("_position", "_level"))).over(everything)
    return (
        sources.withColumn("_weight", weight.cast("double"))
        .withColumn("_limit", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("_mix", F.sum("source_size").over(everything) * F.lit(float(min(share, repeats))))
        .withColumn("_position", F.row_number().over(by_level))
        .withColumn("_level", (F.col("_mix") - full) / sharing)
        .withColumn("_shared", first_open["_level"] * F.col("_weight"))
        # least() skips nulls: without an open source, all are at their limit.
        .withColumn("target", F.least("_limit", "_shared"))
        .select("source", "source_size", "target")
    )


def _hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - LEVELS * LEVEL_BITS)


def _mix_plan(sized: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """One row per source: its target, how often it takes all documents, and the hash below which once more.

    ``sized`` has source, size and _hash of every document.
    """
    hash_bits = LEVELS * LEVEL_BITS
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = staged(
        source_targets(sources, weights=weights, share=share, repeats=repeats)
        .withColumn("_whole", whole)
        .withColumn("_left", F.col("target") - F.col("_whole") * F.col("source_size")),
        "mix-targets",
    )

    # One row per source: the bucket in which its target falls, and what is left for that bucket.
    at = targets.select(F.col("source").alias("_of"), "_left", F.lit(0).cast("long").alias("_bucket"))
    for level in range(LEVELS):
        outer = hash_bits - level * LEVEL_BITS
        inside = sized.join(
            at, F.col("source").eqNullSafe(F.col("_of")) & (F.shiftright("_hash", outer) == F.col("_bucket"))
        )
        in_order = Window.partitionBy("_of").orderBy("_inner")
        sums = (
            inside.groupBy("_of", "_left", F.shiftright("_hash", outer - LEVEL_BITS).alias("_inner"))
            .agg(F.sum("size").alias("_size"))
            .withColumn("_up_to", F.sum("_size").over(in_order))
        )
        at = staged(
            sums.where(F.col("_up_to") > F.col("_left"))
            .groupBy("_of")
            .agg(F.min(F.struct("_inner", "_up_to", "_size", "_left")).alias("_first"))
            .select(
                "_of",
                (F.col("_first._left") - F.col("_first._up_to") + F.col("_first._size")).alias("_left"),
                F.col("_first._inner").alias("_bucket"),
                F.col("_first._size").alias("_held"),
            ),
            "mix-thresholds",
        )

    # The last bucket is taken if that comes nearer to the target.
    nearer = (2 * F.col("_left") > F.col("_held")).cast("long")
    thresholds = at.select("_of", (F.col("_bucket") + nearer).alias("_threshold"))
    return staged(
        targets.drop("_left").join(thresholds, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
        .withColumnRenamed("source", "_of"),
        "mix-plan",
    )


def _copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the plan's columns and ``copies`` to documents with a source and a _hash."""
    once_more = F.coalesce(F.col("_hash") < F.col("_threshold"), F.lit(False)).cast("long")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_of"))).withColumn("copies", F.col("_whole") + once_more)


def mix_sources(
    docs: DataFrame,
    *,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    repeats: int = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """How much of each document of ``docs`` (doc_id, text, source) the mix takes.

    Returns doc_id, size (words), source_size, target, taken (words, repeats
    counted), copies (times the document is taken) and source. A null text has
    size 0; a null source is a source of its own. Documents are taken whole, so
    a source may miss its target by up to half the document at its threshold.
    Rows that repeat a doc_id share their hash and are taken together. An empty
    table stays empty.
    """
    sized = staged(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _hash(seed).alias("_hash")), "mix-sizes"
    )
    return _copies(sized, _mix_plan(sized, weights, share, repeats)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source"
    )


def mixed_documents(
    docs: DataFrame,
    *,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    repeats: int = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as :func:`mix_sources` takes it."""
    sized = staged(docs.select("source", word_count(F.col("text")).alias("size"), _hash(seed).alias("_hash")), "mix-sizes")
    plan = _mix_plan(sized, weights, share, repeats)
    chosen = _copies(docs.withColumn("_hash", _hash(seed)), plan).where("copies > 0")
    return chosen.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(*docs.columns)
