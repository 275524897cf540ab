"""Keyed logs read as tables: the latest value per key, with null values as deletes.

The latest record per key is ``max_by(value, seq)``, a partial aggregate on
the map side, so a key written very often costs one running candidate per
map task rather than a sort of its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.aggregates import latest_table as latest_values
from recordflow.operators.running import block_cuts, with_neighbour
from recordflow.sources.sinks import staged
from recordflow.sources.topics import distinct_records


def latest_table(log: DataFrame, keep_deletes: bool = False) -> DataFrame:
    """``key, value``: per key the value of its record with the largest ``seq``.

    Null keys belong to no key. A null latest value deletes the key; with
    ``keep_deletes`` it stays as a null-valued row, as a changelog shows it.
    """
    return latest_values(distinct_records(log, "key", "value"), keep_deletes=keep_deletes)


def value_periods(log: DataFrame, rows_per_block: int = 1 << 20) -> DataFrame:
    """``key, value, from_seq, valid_from, valid_to``: which value each key held from when until when.

    Writing the same value again goes on with its period; another value or a delete
    ends it. The current value's period has a null ``valid_to``. Records look for their
    neighbours inside blocks, so no task sorts all records of a key.
    """
    records = staged(
        distinct_records(log, "ts", "key", "value").filter(F.col("key").isNotNull()), "log-records"
    )
    cuts = block_cuts(records, rows_per_block=rows_per_block)
    before = with_neighbour(records, ["key"], F.col("value"), "_before", cuts=cuts)
    changes = staged(before.filter(~F.col("value").eqNullSafe(F.col("_before"))), "log-changes")
    until = with_neighbour(changes, ["key"], F.col("ts"), "valid_to", ahead=True, cuts=cuts)
    return until.filter(F.col("value").isNotNull()).select(
        "key", "value", F.col("seq").alias("from_seq"), F.col("ts").alias("valid_from"), "valid_to"
    )


def value_counts(table: DataFrame, value: str = "value") -> DataFrame:
    """``value, n``: how many keys of a table hold each value."""
    return table.groupBy(value).agg(F.count(F.lit(1)).alias("n"))


# Reference queries in DuckDB SQL over the raw ``favorite_log`` table, used by
# the tests to check the Spark plans above.

LATEST_TABLE_CHANGELOG_SQL = """
WITH r AS (SELECT DISTINCT seq, key, value FROM favorite_log WHERE key IS NOT NULL),
o AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM r)
SELECT key, value FROM o WHERE rn = 1
"""

LATEST_TABLE_SQL = f"SELECT key, value FROM ({LATEST_TABLE_CHANGELOG_SQL}) WHERE value IS NOT NULL"

FAVORITE_COLOR_COUNTS_SQL = f"SELECT value, CAST(count(*) AS BIGINT) AS n FROM ({LATEST_TABLE_SQL}) GROUP BY value"

VALUE_PERIODS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, key, value FROM favorite_log WHERE key IS NOT NULL),
b AS (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY seq) AS before FROM r),
c AS (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY seq) AS valid_to FROM b WHERE value IS DISTINCT FROM before)
SELECT key, value, seq AS from_seq, ts AS valid_from, valid_to FROM c WHERE value IS NOT NULL
"""
