"""Keyed, cumulative aggregates over a whole table or stream.

Records with a null key or a null value belong to no group and are skipped,
as a keyed log does; the empty string is a valid key. All of them plan as a
partial aggregate before the shuffle on the key, so a key holding a large
share of the rows is reduced on the map side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str = "key", value: str = "value", n: str = "n") -> DataFrame:
    """Number of records per key."""
    return (
        df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(n))
    )


def count_by_value(df: DataFrame, fn: Column, name: str, n: str = "n") -> DataFrame:
    """Number of records per key derived from the record by ``fn``; null keys are skipped."""
    return df.select(fn.alias(name)).filter(F.col(name).isNotNull()).groupBy(name).agg(
        F.count(F.lit(1)).alias(n)
    )


def sum_by_key(df: DataFrame, key: str, amount: str, out: str | None = None) -> DataFrame:
    """64-bit running total of ``amount`` per key, starting at zero."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum(F.col(amount).cast("bigint")).alias(out or amount)
    )


def last_by_key(df: DataFrame, key: str, field: str, order: str = "seq") -> DataFrame:
    """Per key, ``field`` of the record that arrived last (largest ``order``)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(field, order).alias(field)
    )


def latest_table(
    df: DataFrame, key: str = "key", value: str = "value", order: str = "seq", keep_deletes: bool = False
) -> DataFrame:
    """Read a keyed log as a table: per key the value of its last record.

    A null value deletes the key. The snapshot drops deleted keys; with
    ``keep_deletes`` they stay with a null value, as a changelog shows them.
    """
    latest = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(value, order).alias(value)
    )
    return latest if keep_deletes else latest.filter(F.col(value).isNotNull())
