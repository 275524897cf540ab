"""Running (per-record) aggregates per key in arrival order, safe for hot keys.

A window ``partitionBy(key).orderBy(seq)`` sends every record of a key to one
task, so a key holding a third of the table becomes a third of the job in a
single sort. Here the order column is cut into blocks of about
``rows_per_block`` records each, however unevenly its values are spread. The
running value of a record is then the total of its key's earlier blocks plus the
running value inside its own block:

1. per ``(key, block)`` totals: a partial aggregate, tiny next to the input;
2. per key, an exclusive prefix over those totals: a window over the tiny
   table, one row per block;
3. inside each ``(key, block)``: a bounded window, so no task sorts more
   than one block of one key;
4. a join of 2 onto 3 on ``(key, block)``. The big side is already
   partitioned on those columns by step 3, and the small side is broadcast
   by the optimizer when its measured size allows, shuffled otherwise.

The result is exact: the cuts come from approximate quantiles, but any cuts give
the same values.

:func:`with_neighbour` looks one record back or ahead in the same way: inside the
block, or else at the nearest other block of the key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
#: Bounds the cuts that the driver and each task hold.
MOST_BLOCKS = 10_000


def block_cuts(df: DataFrame, order: str = "seq", rows_per_block: int = 1 << 20) -> list[float]:
    """Values of the numeric column ``order`` that cut ``df`` into blocks of about ``rows_per_block`` records.

    One aggregate over the order column alone, on a sketch of bounded size. Very
    large tables get larger blocks instead of more than ``MOST_BLOCKS``.
    """
    blocks = min(MOST_BLOCKS, math.ceil(df.count() / rows_per_block))
    if blocks < 2:
        return []
    shares = [n / blocks for n in range(1, blocks)]
    cuts = df.agg(F.percentile_approx(F.col(order).cast("double"), shares, max(1000, 10 * blocks))).first()[0]
    return sorted(set(cuts or []))


def with_block(df: DataFrame, cuts: Sequence[float], order: str = "seq") -> DataFrame:
    """Add the block number of each record, rising with ``order``."""
    if not cuts:
        return df.withColumn(BLOCK, F.lit(0).cast("bigint"))
    position = "_position"
    finder = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=position, outputCol=BLOCK)
    found = finder.transform(df.withColumn(position, F.col(order).cast("double"))).drop(position)
    return found.withColumn(BLOCK, F.col(BLOCK).cast("bigint"))


def _agg(how: str, c: Column) -> Column:
    if how == "sum":
        return F.sum(c)
    if how == "max":
        return F.max(c)
    if how == "min":
        return F.min(c)
    raise ValueError(f"unsupported running aggregate {how!r}")


def _combine(how: str, earlier: Column, within: Column) -> Column:
    if how == "sum":
        return F.coalesce(earlier, F.lit(0)) + F.coalesce(within, F.lit(0))
    if how == "max":
        return F.greatest(earlier, within)
    return F.least(earlier, within)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    out: str,
    how: str = "sum",
    order: str = "seq",
    include_current: bool = True,
    rows_per_block: int = 1 << 20,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``out``: the ``how`` (sum, max or min) of ``value`` over the same key's
    records up to this one in ``order`` (``include_current``) or strictly before it.

    ``order`` must be unique within a key. For ``sum`` a key with no earlier
    record gives 0 when the current record is excluded; ``max`` and ``min`` give
    null, and null values are skipped.
    """
    keys = list(keys)
    cuts = block_cuts(df, order, rows_per_block) if cuts is None else cuts
    base = with_block(df, cuts, order).withColumn("_v", value)
    upper = 0 if include_current else -1
    inside = Window.partitionBy(*keys, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    within = base.withColumn("_within", _agg(how, F.col("_v")).over(inside))
    totals = base.groupBy(*keys, BLOCK).agg(_agg(how, F.col("_v")).alias("_total"))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*keys, BLOCK, _agg(how, F.col("_total")).over(before).alias("_earlier"))
    joined = within.join(earlier, on=[*keys, BLOCK], how="left")
    result = _combine(how, F.col("_earlier"), F.col("_within"))
    if how == "sum":
        result = result.cast("bigint")
    return joined.withColumn(out, result).drop(BLOCK, "_v", "_within", "_earlier")


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    out: str,
    order: str = "seq",
    ahead: bool = False,
    rows_per_block: int = 1 << 20,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the same key's previous record in ``order``, or of its
    next one when ``ahead``; null where there is none.

    ``order`` must be unique within a key. Give ``value`` as a struct to tell a
    null value from a missing record.
    """
    keys = list(keys)
    cuts = block_cuts(df, order, rows_per_block) if cuts is None else cuts
    base = with_block(df, cuts, order).withColumn("_v", value)
    inside = Window.partitionBy(*keys, BLOCK).orderBy(order)
    step = F.lead if ahead else F.lag
    near = base.withColumn("_near", step(F.struct("_v")).over(inside))
    nearest = F.min_by if ahead else F.max_by
    edges = base.groupBy(*keys, BLOCK).agg(nearest(F.struct("_v"), F.col(order)).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy(BLOCK)
    beyond = edges.select(*keys, BLOCK, step("_edge").over(across).alias("_beyond"))
    found = F.coalesce("_near", "_beyond")["_v"]
    return near.join(beyond, on=[*keys, BLOCK], how="left").withColumn(out, found).drop(
        BLOCK, "_v", "_near", "_beyond"
    )
