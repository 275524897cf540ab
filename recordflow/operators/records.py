"""Record-at-a-time operators: re-valuing, re-keying, flat-mapping, filters, peek.

Each takes and returns a DataFrame of records with ``key`` and ``value``
columns (plus ``seq`` and anything else, passed through), works on batch and
streaming DataFrames alike, and plans as a projection or filter with no
shuffle. They compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from recordflow.functions.text import holds


def map_values(df: DataFrame, fn: Column, value: str = "value") -> DataFrame:
    """Replace the value by ``fn`` (an expression over the record), keeping the key."""
    return df.withColumn(value, fn)


def select_key(df: DataFrame, fn: Column, key: str = "key") -> DataFrame:
    """Replace the key by ``fn``, keeping the value."""
    return df.withColumn(key, fn)


def flat_map_values(
    df: DataFrame, items: Column, value: str = "value", position: str = "pos"
) -> DataFrame:
    """One record per element of the array ``items``, keeping the record's other columns.

    The element's 0-based index goes to ``position``, so ``(seq, pos)`` keeps the
    order the elements were emitted in. An empty array emits nothing.
    """
    rest = [c for c in df.columns if c not in (value, position)]
    return df.select(*rest, F.posexplode(items).alias(position, value)).withColumn(
        position, F.col(position).cast("int")
    )


def peek(df: DataFrame, name: str = "peek", *metrics: Column) -> tuple[DataFrame, Observation]:
    """Pass records through unchanged while measuring them as metrics of the running job.

    ``metrics`` are aggregate expressions; by default the record count as
    ``records``. Returns the DataFrame to keep using and the
    :class:`Observation` whose ``get`` holds the metrics once an action over
    it has finished.
    """
    obs = Observation(name)
    return df.observe(obs, *(metrics or (F.count(F.lit(1)).alias("records"),))), obs


def filter_contains(df: DataFrame, needle: str = ",", value: str = "value") -> DataFrame:
    """Keep records whose value holds ``needle``; null values are dropped."""
    return df.filter(holds(value, needle))


def filter_not_contains(df: DataFrame, needle: str = ",", value: str = "value") -> DataFrame:
    """Keep records whose value does not hold ``needle``; null values are dropped."""
    return df.filter(~holds(value, needle))


def filter_null_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Keep only records without a key; an empty key is a key."""
    return df.filter(F.col(key).isNull())


def filter_not_null(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop records whose value is null; empty and all-space values stay."""
    return df.filter(F.col(value).isNotNull())


def filter_in_list(df: DataFrame, allowed: Iterable[str], value: str = "value") -> DataFrame:
    """Keep records whose value equals an allowed entry exactly."""
    return df.filter(F.col(value).isin(list(allowed)))
