"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.staging import staged


def _nearest(links: DataFrame) -> DataFrame:
    """Per node its smallest neighbour, pre-aggregated before the shuffle."""
    return staged(links.groupBy("node").agg(F.min("other").alias("least")), "nearest")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (node, other).

    Alternates two star operations until the links no longer change: all larger
    neighbours of a node are linked to its smallest one, then all smaller
    neighbours. Both keep the components and soon leave one star for each. Joins
    take written tables on both sides, so that adaptive execution can split a
    node with very many links. Nulls and self-links are ignored; nodes without
    links don't appear. Returns node, component.
    """
    pair = links.where(F.col("node") != F.col("other"))
    edges = staged(
        pair.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if now == state or now[0] == 0:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select("other", F.col("other").alias("component")).distinct()
            )
        state = now
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = _nearest(both)
        larger = (
            edges.select(F.col("other").alias("_centre"), F.col("node").alias("_outer"))
            .join(least, F.col("_centre") == F.col("node"))
            .select(F.col("_outer").alias("node"), F.least("least", "_centre").alias("other"))
        )
        edges = staged(larger.distinct(), "links")
        least = _nearest(edges)
        smaller = edges.alias("e").join(least.alias("l"), "node").where(F.col("other") != F.col("least")).select(
            F.col("other").alias("node"), F.col("least").alias("other")
        )
        edges = staged(smaller.union(least.select("node", F.col("least").alias("other"))).distinct(), "links")
