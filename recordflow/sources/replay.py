"""Replaying a topic export as a stream that arrives in parts.

A backfill or a recovery drill feeds an exported topic to a streaming job a
part at a time. :class:`Replay` cuts a table into parts by ranges of its
order column and lands each part as its own sub-folder of a landing folder,
which a file stream reads (``landing/*/*.parquet``). Every part is written by
Spark in parallel; nothing passes through the driver.

Parts are cut by ``seq`` ranges, so copies of a record (which share ``seq``)
always land in the same part, and parts arrive in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def part_of(order: str, lo: int, hi: int, parts: int):
    """Part number ``floor(parts * (order - lo) / (hi - lo + 1))`` of each record.

    Computed in exact decimal arithmetic: order values are large 64-bit
    numbers, and a floating-point division would misplace records next to a
    part boundary.
    """
    return F.expr(
        f"CAST(({parts} * (CAST(`{order}` AS DECIMAL(38,0)) - {lo})) div {hi - lo + 1} AS INT)"
    )


class Replay:
    """Lands a table into ``landing`` one part at a time for a file stream to pick up."""

    def __init__(self, table: DataFrame, landing: str, order: str = "seq"):
        self.table = table
        self.landing = landing.rstrip("/")
        self.order = order
        self.landed = 0

    @property
    def pattern(self) -> str:
        """Glob of the Parquet files of all landed parts."""
        return f"{self.landing}/*/*.parquet"

    def land(self, rows: DataFrame) -> None:
        """Land ``rows`` as the next part."""
        rows.write.mode("overwrite").parquet(f"{self.landing}/part-{self.landed:06d}")
        self.landed += 1

    def split_even(self, parts: int) -> list[DataFrame]:
        """The table cut into ``parts`` equal ranges of the order column, min and max over the table."""
        lo, hi = self.table.agg(F.min(self.order), F.max(self.order)).first()
        if lo is None:
            return [self.table.limit(0) for _ in range(parts)]
        tagged = self.table.withColumn("_part", part_of(self.order, lo, hi, parts))
        return [tagged.filter(F.col("_part") == b).drop("_part") for b in range(parts)]

    def split_at(self, point: int) -> tuple[DataFrame, DataFrame]:
        """The records below ``point`` in the order column, and the rest."""
        below = F.col(self.order) < F.lit(point)
        return self.table.filter(below), self.table.filter(~below)


def median_distinct(table: DataFrame, order: str = "seq") -> int:
    """Approximate median of the distinct values of the order column.

    Any split point gives the same final result for a restartable job; the
    median only makes both runs carry work. ``percentile_approx`` keeps a
    bounded sketch per task instead of gathering all values in one place.
    """
    return table.select(order).distinct().agg(F.percentile_approx(order, 0.5, 10000)).first()[0]
