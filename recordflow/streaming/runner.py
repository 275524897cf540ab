"""Running streaming jobs to completion of the input at hand, and restarting them.

Every job here is a Structured Streaming query started with
``trigger(availableNow=True)``: it processes all input present at start and
stops, keeping offsets and state in its checkpoint. Starting it again on the
same checkpoint continues from there, which is how a job is resumed after a
stop or a failure.

Aggregates reach files through ``foreachBatch`` writers that overwrite one
``batch_id=N`` folder per micro-batch, so a micro-batch replayed after a
failure replaces its own output and is published once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.sinks import batch_writer

NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a state store.

    Word, color and account state never expires, so it grows with the
    vocabulary and the accounts; RocksDB keeps it on local disk with only a
    cache in memory, instead of holding every key in the executor heap. The
    choice is fixed in a checkpoint when its query first starts.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)


class FailOnce:
    """A fault for recovery drills: fails the first attempt of micro-batch ``batch``
    after its output was written and before Spark commits it."""

    def __init__(self, batch: int):
        self.batch = batch
        self.fired = False

    def after_write(self, batch_id: int) -> None:
        if batch_id == self.batch and not self.fired:
            self.fired = True
            raise RuntimeError(f"injected failure after writing micro-batch {batch_id}")


def changelog_writer(path: str, fault: FailOnce | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing each micro-batch's rows to ``path/batch_id=N``."""
    write = batch_writer(path)

    def run(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if fault is not None:
            fault.after_write(batch_id)

    return run


def run_until_done(
    spark: SparkSession,
    build: Callable[[], object],
    retries: int = 1,
    data_batches_only: bool = True,
) -> None:
    """Start the query ``build()`` returns (a started ``StreamingQuery``), wait until
    it has processed the available input, and restart it on its checkpoint after
    a failure, at most ``retries`` times.

    With ``data_batches_only`` no micro-batch runs without new input, so batch
    numbers follow the parts of the input as they arrived.
    """
    use_disk_state(spark)
    previous = spark.conf.get(NO_DATA_BATCHES, None)
    if data_batches_only:
        spark.conf.set(NO_DATA_BATCHES, "false")
    try:
        for attempt in range(retries + 1):
            query = build()
            try:
                query.awaitTermination()
                return
            except StreamingQueryException:
                if attempt == retries:
                    raise
    finally:
        if data_batches_only:
            if previous is None:
                spark.conf.unset(NO_DATA_BATCHES)
            else:
                spark.conf.set(NO_DATA_BATCHES, previous)


def start_changelog(
    updates: DataFrame,
    name: str,
    out: str,
    checkpoint: str,
    fault: FailOnce | None = None,
):
    """Start a query publishing ``updates`` (an aggregate in update mode) to ``out``."""
    return (
        updates.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(changelog_writer(out, fault))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_append(rows: DataFrame, name: str, out: str, checkpoint: str):
    """Start a query appending ``rows`` to the Parquet folder ``out``.

    The file sink records each micro-batch's files in its own log, so readers
    of ``out`` see every row once even after a replayed micro-batch.
    """
    return (
        rows.writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
