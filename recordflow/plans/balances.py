"""The account balance job: JSON movements to per-account balances.

Each movement value is parsed once into typed columns (see
:mod:`recordflow.functions.jsonfields`). A balance is the 64-bit sum of an
account's amounts and the time text of its last-arrived movement (largest
``seq``), copied unparsed. Both are ordinary aggregates (``sum`` and
``max_by``) with map-side partial aggregation, so an account holding a tenth
of all movements is reduced inside each map task before the shuffle on the
name, instead of folding record by record.

The strict job fails on the first invalid movement, as a producer-trusting
consumer does; the quarantined job writes invalid records aside and goes on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.jsonfields import (
    allow_repeated_names,
    balance_json,
    drop_field,
    json_int32,
    json_object,
    json_string,
    movement_json,
    with_balance_fields,
    with_balance_state_fields,
    with_movement_fields,
)
from recordflow.functions.duckdb_fragments import MOVEMENTS_CTE, json_records_cte, local_time_sql
from recordflow.functions.times import format_local_time, parse_local_time
from recordflow.operators.running import running_aggregate
from recordflow.sources.keyed_table import KeyedTable
from recordflow.sources.topics import distinct_records



def typed_movements(records: DataFrame, *columns: str) -> DataFrame:
    """``seq, valid, name, amount, time``: one row per distinct record, fields null when invalid;
    and further ``columns`` of the records.

    Copies are removed first, so each record is parsed once, spread over the
    shuffle's partitions rather than over however many splits the export has.
    """
    recs = distinct_records(records, *columns, "value")
    return with_movement_fields(recs).select("seq", *columns, "valid", "name", "amount", "time")


def checked_movements(records: DataFrame) -> DataFrame:
    """``seq, valid, name, amount, time, key, value``: every distinct record parsed once,
    with the raw ``key`` and ``value`` kept only for invalid records.

    Written once, it feeds both the balances (its valid rows) and the
    quarantine (its invalid rows) without parsing the JSON a second time, and
    it stays compact because valid records drop their raw text.
    """
    recs = distinct_records(records, "key", "value").withColumn("_raw", F.col("value"))
    parsed = with_movement_fields(recs)
    return parsed.select(
        "seq", "valid", "name", "amount", "time",
        F.when(~F.col("valid"), F.col("key")).alias("key"),
        F.when(~F.col("valid"), F.col("_raw")).alias("value"),
    )


def valid_movements(records: DataFrame, *columns: str) -> DataFrame:
    """``seq, name, amount, time`` of the valid movements, and further ``columns`` of the records."""
    return typed_movements(records, *columns).filter("valid").drop("valid")


def invalid_movements(records: DataFrame) -> DataFrame:
    """``seq, key, value`` of every distinct record that is not a valid movement."""
    recs = distinct_records(records, "key", "value")
    return with_movement_fields(recs).filter(~F.col("valid")).select("seq", "key", "value")


def invalid_movement_reasons(records: DataFrame) -> DataFrame:
    """``reason, n``: distinct invalid movement records per first failing rule.

    The rules are checked in order: a null value, not exactly one standard
    JSON object, ``Name`` missing or not a string, ``amount`` missing or not
    an integer in the 32-bit range, ``time`` missing or not a string.
    """
    allow_repeated_names(records.sparkSession)
    recs = distinct_records(records, "value").withColumn("_obj", json_object("value"))
    obj = F.col("_obj")
    checks = F.struct(
        obj.isNotNull().alias("is_object"),
        json_string(obj, "Name").isNotNull().alias("has_name"),
        json_int32(obj, "amount").isNotNull().alias("has_amount"),
        json_string(obj, "time").isNotNull().alias("has_time"),
    )
    staged = recs.select("value", F.inline(F.array(checks)))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(~F.col("is_object"), F.lit("not one JSON object"))
        .when(~F.col("has_name"), F.lit("Name missing or not a string"))
        .when(~F.col("has_amount"), F.lit("amount missing, not an integer or out of range"))
        .when(~F.col("has_time"), F.lit("time missing or not a string"))
    )
    return (
        staged.select(reason.alias("reason")).filter(F.col("reason").isNotNull())
        .groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    )


# Names of JSON types by how the type of a variant starts.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def movement_fields(records: DataFrame) -> DataFrame:
    """``field, json_type, records, first_seen, last_seen``: which fields the records carry, and since when.

    Every value that is exactly one standard JSON object counts, valid movement or
    not. Only top-level fields do.
    """
    allow_repeated_names(records.sparkSession)
    objects = distinct_records(records, "ts", "value").filter(json_object("value").isNotNull())
    fields = objects.select("ts", F.explode(F.from_json("value", "map<string,variant>")).alias("field", "_held"))
    held = F.schema_of_variant("_held")
    kind = F.when(held.isNull(), F.lit("null"))
    for start, name in JSON_TYPES.items():
        kind = kind.when(held.startswith(start), F.lit(name))
    return fields.groupBy("field", kind.otherwise(F.lit("number")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )


def strict_movements(records: DataFrame) -> DataFrame:
    """Valid movements, raising an error when the input holds any invalid record.

    The check sits in a filter over every record, so column pruning cannot
    remove it.
    """
    typed = typed_movements(records)
    checked = typed.filter(
        F.when(
            F.col("valid"), F.lit(True)
        ).otherwise(
            F.raise_error(F.concat(F.lit("invalid movement at seq "), F.col("seq").cast("string")))
        )
    )
    return checked.drop("valid")


def last_arrived(field: str = "time", order: str = "seq") -> Column:
    """Aggregate: ``field`` of the record with the largest ``order``; among records
    sharing that order, the greatest ``field``, so the result never depends on
    how rows were shuffled."""
    return F.max(F.struct(F.col(order), F.col(field))).getField(field)


def balances(movements: DataFrame) -> DataFrame:
    """``name, amount, time``: 64-bit sum and last-arrived time text per name."""
    return movements.groupBy("name").agg(
        F.sum("amount").cast("bigint").alias("amount"),
        last_arrived("time").alias("time"),
    )


def balances_int32(movements: DataFrame) -> DataFrame:
    """Balances with 32-bit two's-complement wrap-around of each total."""
    b = balances(movements)
    wrapped = F.pmod(F.col("amount") + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)
    return b.select("name", wrapped.cast("int").alias("amount"), "time")


def balances_newest_time(movements: DataFrame) -> DataFrame:
    """Balances whose time is the newest parsed movement time, as milliseconds text."""
    return movements.groupBy("name").agg(
        F.sum("amount").cast("bigint").alias("amount"),
        format_local_time(F.max(parse_local_time("time"))).alias("time"),
    )


def balance_records(b: DataFrame) -> DataFrame:
    """Balance output records: ``key`` the name, ``value`` JSON with amount and time."""
    return b.select(F.col("name").alias("key"), balance_json("amount", "time").alias("value"))


def publish_records(movements: DataFrame) -> DataFrame:
    """Canonical movement records: null key, JSON value with Name, amount, time in order."""
    return movements.select(
        "seq",
        F.lit(None).cast("string").alias("key"),
        movement_json("name", "amount", "time").alias("value"),
    )


def drop_name(records: DataFrame) -> DataFrame:
    """``seq, key, value``: valid movements re-keyed by Name, Name removed from the JSON."""
    recs = distinct_records(records, "value")
    m = with_movement_fields(recs).filter("valid")
    return m.select("seq", F.col("name").alias("key"), drop_field("value", "Name").alias("value"))


def running_balance(
    movements: DataFrame, rows_per_block: int = 1 << 20, cuts: Sequence[float] | None = None
) -> DataFrame:
    """``seq, name, amount, time``: each valid movement with its account's balance after it."""
    return running_aggregate(
        movements.select("seq", "name", "amount", "time"), ["name"], F.col("amount"), "balance",
        "sum", rows_per_block=rows_per_block, cuts=cuts,
    ).select("seq", "name", F.col("balance").alias("amount"), "time")


def late_movements(
    movements: DataFrame, rows_per_block: int = 1 << 20, cuts: Sequence[float] | None = None
) -> DataFrame:
    """``seq, name, time, behind_us``: movements older than a time seen earlier for their name.

    The latest earlier time is a running maximum over the name's earlier
    movements with a parsed time.
    """
    parsed = movements.select("seq", "name", "time", parse_local_time("time").alias("at")).filter(
        F.col("at").isNotNull()
    )
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', at)")
    with_prev = running_aggregate(
        parsed.withColumn("_us", micros), ["name"], F.col("_us"), "_prev_us", "max",
        include_current=False, rows_per_block=rows_per_block, cuts=cuts,
    )
    behind = F.col("_prev_us") - F.col("_us")
    return with_prev.filter(behind > 0).select("seq", "name", "time", behind.cast("bigint").alias("behind_us"))


def extract_balance_values(records: DataFrame) -> DataFrame:
    """``seq, key, valid, amount, time`` for each published balance record that is not a delete."""
    recs = distinct_records(records, "key", "value").filter(F.col("value").isNotNull())
    return with_balance_fields(recs).select("seq", "key", "valid", "amount", "time")


def balance_snapshot(balance_log: DataFrame, *columns: str) -> DataFrame:
    """``name, amount, time``: each account's latest published balance; deletes honoured.
    Further ``columns`` are those of the record that holds it."""
    recs = distinct_records(balance_log, *columns, "key", "value").filter(F.col("key").isNotNull())
    latest = recs.groupBy("key").agg(F.max_by(F.struct("value", *columns), "seq").alias("_latest")).select("key", "_latest.*")
    state = with_balance_state_fields(latest.filter(F.col("value").isNotNull()))
    return state.select(F.col("key").alias("name"), "amount", "time", *columns)


def load_balances(table: KeyedTable, balance_log: DataFrame) -> None:
    """Make the published balances the whole content of a balance table; an unreadable amount counts as 0."""
    table.replace(balance_snapshot(balance_log).fillna(0, "amount"))


#: How a balance row changes when the balance of further movements is added to it.
ADD_BALANCE = {"amount": "coalesce(old.amount, 0) + new.amount", "time": "new.time"}


def merge_balances(table: KeyedTable, movements: DataFrame, writer: str | None = None, batch_id: int = 0) -> None:
    """Add movements to a balance table (name, amount, time) in place.

    They are first reduced to one row per name, so no single movement reaches the
    table, and only parts with a changed name are rewritten.
    """
    table.merge(balances(movements), ADD_BALANCE, writer, batch_id)


# Reference queries in DuckDB SQL over the raw ``movements`` and ``balance_log``
# tables, used by the tests to check the Spark plans above.

MOVEMENTS_TYPED_SQL = f"WITH {MOVEMENTS_CTE} SELECT seq, valid, name, amount, time FROM m"

INVALID_MOVEMENTS_SQL = f"WITH {MOVEMENTS_CTE} SELECT seq, key, value FROM m WHERE NOT valid"

VALID_MOVEMENTS_SQL = f"WITH {MOVEMENTS_CTE} SELECT seq, name, amount, time FROM m WHERE valid"

QUARANTINED_BALANCES_SQL = f"""
WITH v AS ({VALID_MOVEMENTS_SQL})
SELECT name, CAST(sum(amount) AS BIGINT) AS amount, arg_max(time, seq) AS time FROM v GROUP BY name
"""

MOVEMENT_FIELDS_SQL = f"""
WITH {MOVEMENTS_CTE},
k AS (SELECT DISTINCT seq, ts FROM movements),
f AS (SELECT seq, jv, unnest(json_keys(jv)) AS field FROM t WHERE jv IS NOT NULL),
y AS (SELECT seq, field, json_type(jv, '$."' || field || '"') AS held FROM f)
SELECT field, CASE held WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       CAST(count(*) AS BIGINT) AS records, min(ts) AS first_seen, max(ts) AS last_seen
FROM y JOIN k USING (seq) GROUP BY ALL
"""

INT32_BALANCES_SQL = f"""
WITH v AS ({VALID_MOVEMENTS_SQL}),
s AS (SELECT name, CAST(sum(amount) AS HUGEINT) AS total, arg_max(time, seq) AS time FROM v GROUP BY name)
SELECT name, CAST(((total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS amount,
       time
FROM s
"""

NEWEST_TIME_BALANCES_SQL = f"""
WITH v AS ({VALID_MOVEMENTS_SQL}),
s AS (SELECT name, CAST(sum(amount) AS BIGINT) AS amount, max({local_time_sql('time')}) AS newest FROM v GROUP BY name)
SELECT name, amount,
       strftime(newest, '%Y-%m-%dT%H:%M:%S') || '.' || lpad(CAST(millisecond(newest) % 1000 AS VARCHAR), 3, '0') AS time
FROM s
"""

SUM_BY_NAME_SQL = f"SELECT name, amount FROM ({QUARANTINED_BALANCES_SQL})"

LAST_TIME_BY_NAME_SQL = f"SELECT name, time FROM ({QUARANTINED_BALANCES_SQL})"

BALANCE_RECORDS_SQL = f"""
SELECT name AS key, CAST(json_object('amount', amount, 'time', time) AS VARCHAR) AS value
FROM ({QUARANTINED_BALANCES_SQL})
"""

FOLDED_BALANCES_SQL = f"""
SELECT name, CAST(json_object('amount', amount, 'time', time) AS VARCHAR) AS value
FROM ({QUARANTINED_BALANCES_SQL})
"""

PUBLISHED_MOVEMENTS_SQL = f"""
SELECT seq, CAST(NULL AS VARCHAR) AS key,
       CAST(json_object('Name', name, 'amount', amount, 'time', time) AS VARCHAR) AS value
FROM ({VALID_MOVEMENTS_SQL})
"""

RUNNING_BALANCE_SQL = f"""
SELECT seq, name,
       CAST(sum(amount) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS amount,
       time
FROM ({VALID_MOVEMENTS_SQL})
"""

LATE_MOVEMENTS_SQL = f"""
WITH p AS (SELECT seq, name, time, {local_time_sql('time')} AS parsed FROM ({VALID_MOVEMENTS_SQL})),
w AS (SELECT seq, name, time, parsed,
             max(parsed) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM p WHERE parsed IS NOT NULL)
SELECT seq, name, time, CAST(epoch_us(prev) - epoch_us(parsed) AS BIGINT) AS behind_us FROM w WHERE prev > parsed
"""

BALANCE_CHANGELOG_SQL = f"""
WITH v AS ({VALID_MOVEMENTS_SQL}),
r AS (SELECT DISTINCT seq FROM movements),
b AS (SELECT min(seq) AS lo, max(seq) AS hi FROM r),
p AS (SELECT CAST((3 * (CAST(seq AS HUGEINT) - lo)) // (hi - lo + 1) AS INTEGER) AS batch_id, seq, name, amount, time
      FROM v, b),
g AS (SELECT batch_id, name, sum(amount) AS s, arg_max(time, seq) AS t, max(seq) AS last_seq
      FROM p GROUP BY batch_id, name)
SELECT batch_id, name, CAST(sum(s) OVER (PARTITION BY name ORDER BY batch_id) AS BIGINT) AS amount, t AS time
FROM g
"""

EXACTLY_ONCE_BALANCES_SQL = f"""
SELECT name, max_by(amount, batch_id) AS amount, CAST(count(*) AS BIGINT) AS updates
FROM ({BALANCE_CHANGELOG_SQL}) GROUP BY name
"""

INGESTED_MOVEMENTS_SQL = VALID_MOVEMENTS_SQL

MOVEMENT_PEEK_COUNT_SQL = f"""
WITH {MOVEMENTS_CTE}
SELECT CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid FROM m
"""

BALANCE_VALUES_SQL = f"""
WITH {json_records_cte('balance_log', with_name=False)}
SELECT seq, key, valid, amount, time FROM m WHERE value IS NOT NULL
"""

BALANCE_SNAPSHOT_SQL = """
WITH r AS (SELECT DISTINCT seq, key, value FROM balance_log WHERE key IS NOT NULL),
o AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM r),
l AS (SELECT key, value FROM o WHERE rn = 1 AND value IS NOT NULL),
j AS (SELECT key, CASE WHEN json_valid(value) THEN value END AS js FROM l),
d AS (SELECT key, CASE WHEN json_type(js) = 'OBJECT'
                        AND len(json_keys(js)) = len(list_distinct(json_keys(js))) THEN js END AS jv FROM j),
t AS (SELECT key, jv, json_type(jv, '$."amount"') AS ta, json_type(jv, '$."time"') AS tt FROM d),
ok AS (SELECT key, jv, COALESCE(ta IN ('BIGINT', 'UBIGINT') AND tt = 'VARCHAR'
                               AND TRY_CAST(json_extract(jv, '$."amount"') AS BIGINT) IS NOT NULL, false) AS good
       FROM t)
SELECT key AS name,
       CASE WHEN good THEN TRY_CAST(json_extract(jv, '$."amount"') AS BIGINT) END AS amount,
       CASE WHEN good THEN json_extract_string(jv, '$."time"') END AS time
FROM ok
"""

PARTITIONED_BALANCES_SQL = f"""
WITH p AS (SELECT DISTINCT partition, "offset", ts, value FROM partitioned_movements),
movements AS (SELECT row_number() OVER (ORDER BY ts, partition, "offset") AS seq, NULL AS key, value FROM p)
SELECT * FROM ({QUARANTINED_BALANCES_SQL})
"""

MERGED_BALANCES_SQL = f"""
WITH s AS ({BALANCE_SNAPSHOT_SQL}), n AS ({QUARANTINED_BALANCES_SQL})
SELECT COALESCE(s.name, n.name) AS name,
       CAST(COALESCE(s.amount, 0) + COALESCE(n.amount, 0) AS BIGINT) AS amount,
       CASE WHEN n.name IS NOT NULL THEN n.time ELSE s.time END AS time
FROM s FULL OUTER JOIN n ON s.name = n.name
"""

INVALID_MOVEMENT_REASONS_SQL = f"""
WITH {MOVEMENTS_CTE},
why AS (SELECT CASE WHEN value IS NULL THEN 'null value'
                    WHEN jv IS NULL THEN 'not one JSON object'
                    WHEN tn IS DISTINCT FROM 'VARCHAR' THEN 'Name missing or not a string'
                    WHEN amt IS NULL OR amt NOT BETWEEN -2147483648 AND 2147483647
                      THEN 'amount missing, not an integer or out of range'
                    WHEN tt IS DISTINCT FROM 'VARCHAR' THEN 'time missing or not a string' END AS reason
        FROM a)
SELECT reason, CAST(count(*) AS BIGINT) AS n FROM why WHERE reason IS NOT NULL GROUP BY reason
"""
