"""Deposits and withdrawals per hour, each hour published once, when it is complete.

A movement happened at its time text, read as UTC, and may arrive up to ``PATIENCE``
later. An hour is complete once records arrive that are further past its end. Until
then its sums lie in a small table of open hours, so what the job keeps depends on how
long it waits and not on how long it runs; copies of a record are recognised for
``COPIES_WITHIN`` of arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.duckdb_fragments import MOVEMENTS_CTE, local_time_sql
from recordflow.functions.jsonfields import with_movement_fields
from recordflow.functions.times import parse_local_time
from recordflow.sources.keyed_table import KeyedTable
from recordflow.sources.sinks import read_batches
from recordflow.streaming.jobs import StreamRun
from recordflow.streaming.runner import run_until_done

HOURS = "hour timestamp, movements bigint, deposits bigint, withdrawals bigint"
#: Seconds that a movement may arrive after it happened.
PATIENCE = 24 * 3600
COPIES_WITHIN = "1 hour"


def timed_movements(records: DataFrame) -> DataFrame:
    """``seq, ts, key, value, hour, amount`` of a stream in order of ``ts``, copies dropped.

    ``hour`` is null for records that are no valid movement, have no readable time or came too late.
    """
    recs = records.withWatermark("ts", COPIES_WITHIN).dropDuplicatesWithinWatermark(["seq"])
    parsed = with_movement_fields(recs.withColumn("_sent", F.col("value")))
    # Both are seconds since 1970 in UTC, whatever the session's time zone.
    happened = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', _at)")
    late = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', _at)") + PATIENCE * 1_000_000
    in_time = F.unix_micros("ts") <= late
    return parsed.withColumn("_at", parse_local_time("time")).select(
        "seq", "ts", "key", F.col("_sent").alias("value"), "amount",
        F.when(in_time, F.timestamp_seconds(F.floor(happened / 3600) * 3600)).alias("hour"),
    )


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour").agg(*(F.sum(c).alias(c) for c in ("movements", "deposits", "withdrawals")))


def publish_complete_hours(
    open_hours: KeyedTable, batch: DataFrame, batch_id: int, writer: str, published: str, aside: str
) -> None:
    """Add a micro-batch of :func:`timed_movements` to the open hours, and move those that are complete to
    ``published/batch_id=N``. Records that count nowhere go to ``aside/batch_id=N``.

    The open hours change last and in one step. A batch repeated before that writes the same
    folders again, and one repeated later changes nothing.
    """
    if open_hours.has_applied(writer, batch_id):
        return
    batch.persist()
    try:
        batch.filter(F.col("hour").isNull()).select("seq", "key", "value").write.mode("overwrite").parquet(
            f"{aside}/batch_id={batch_id}"
        )
        new = batch.filter(F.col("hour").isNotNull()).select(
            "hour",
            F.lit(1).cast("bigint").alias("movements"),
            F.greatest("amount", F.lit(0)).alias("deposits"),
            F.least("amount", F.lit(0)).alias("withdrawals"),
        )
        newest = batch.agg(F.max(F.unix_seconds("ts"))).first()[0]
        hours = _sums(open_hours.read().unionByName(_sums(new)))
        complete = F.unix_seconds("hour") + 3600 + PATIENCE < F.lit(newest)
        hours.filter(complete).write.mode("overwrite").parquet(f"{published}/batch_id={batch_id}")
        open_hours.replace(hours.filter(~F.coalesce(complete, F.lit(False))), writer, batch_id)
    finally:
        batch.unpersist()


def run_hourly_cashflow(run: StreamRun, parts: int = 3, name: str = "hourly_cashflow") -> DataFrame:
    """Run the job over a replayed topic, stopping and resuming it after each part; returns the published hours.

    When the input has ended, the hours still open are published too.
    """
    open_hours = KeyedTable(run.spark, run.path("open_hours"), HOURS, parts=1)
    published, aside = run.path("published"), run.path("aside")

    def start():
        return (
            timed_movements(run.stream()).writeStream.queryName(name)
            .foreachBatch(lambda batch, i: publish_complete_hours(open_hours, batch, i, name, published, aside))
            .option("checkpointLocation", run.path(f"checkpoints/{name}")).trigger(availableNow=True).start()
        )

    for part in run.replay.split_even(parts):
        run.replay.land(part)
        run_until_done(run.spark, start)
    complete = read_batches(run.spark, published, HOURS).drop("batch_id")
    return complete.unionByName(open_hours.read())


# Reference query in DuckDB SQL over the raw ``movements`` table, used by the tests.
HOURLY_CASHFLOW_SQL = f"""
WITH {MOVEMENTS_CTE}, s AS (SELECT DISTINCT seq, ts FROM movements),
p AS (SELECT m.amount, s.ts, {local_time_sql('m.time')} AS happened FROM m JOIN s USING (seq) WHERE valid)
SELECT date_trunc('hour', happened) AS hour, CAST(count(*) AS BIGINT) AS movements,
       CAST(sum(greatest(amount, 0)) AS BIGINT) AS deposits, CAST(sum(least(amount, 0)) AS BIGINT) AS withdrawals
FROM p WHERE happened IS NOT NULL AND ts AT TIME ZONE 'UTC' <= happened + INTERVAL 24 HOUR GROUP BY ALL
"""
