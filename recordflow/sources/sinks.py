"""Record sinks: appending records, publishing counts, and idempotent batch output.

A sink folder stands in for a topic. Records are written as Parquet with
``key`` and ``value`` as text (or bytes for counts), nulls kept as nulls.

Micro-batch output goes through :func:`batch_writer`: each micro-batch is
written to its own ``batch_id=N`` folder with ``overwrite``. A batch replayed
after a failure rewrites the same folder instead of appending a second copy,
which makes the output exactly-once together with the checkpoint.
:func:`read_batches` reads only folders whose write completed (marked with
``_SUCCESS``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.codec import count_to_bytes
from recordflow.sources.workspace import list_folders, path_exists, run_folder


def count_records(df: DataFrame, key: str, n: str = "n") -> DataFrame:
    """Keyed counts as output records: ``key`` as text, ``value`` as 8 big-endian bytes."""
    return df.select(F.col(key).cast("string").alias("key"), count_to_bytes(n).alias("value"))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to ``path`` (replacing it) and return it read back.

    Reading back cuts the lineage: later work starts from the written files.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, for steps that use it several times."""
    return save_table(df, run_folder(df.sparkSession, name))


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the completed ``batch_id=N`` folders of a micro-batch sink, with ``batch_id``."""
    done = [
        f"{path}/{name}"
        for name in list_folders(spark, path)
        if name.startswith("batch_id=") and path_exists(spark, f"{path}/{name}/_SUCCESS")
    ]
    if not done:
        if schema is None:
            raise ValueError(f"no completed micro-batch in {path}")
        return spark.createDataFrame([], f"batch_id int, {schema}")
    return spark.read.option("basePath", path).parquet(*done).withColumn(
        "batch_id", F.col("batch_id").cast("int")
    )


def last_update(df: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Per key, the columns of its latest update (largest ``order``) in a changelog."""
    rest = [c for c in df.columns if c not in keys and c != order]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_u"))
    return latest.select(*keys, *[F.col(f"_u.{c}").alias(c) for c in rest])


# Columns of records on their way to topics.
TOPIC_RECORDS = "topic string, key binary, value binary"


def for_topic(records: DataFrame, topic: str) -> DataFrame:
    """``topic, key, value``: records with text or binary fields as bytes bound for ``topic``."""
    return records.select(
        F.lit(topic).alias("topic"), F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )


def write_to_topics(records: DataFrame, path: str) -> None:
    """Append every record to the sink folder of the topic that its row names."""
    records.write.mode("append").partitionBy("topic").parquet(path)


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """``topic, key, value``: what :func:`write_to_topics` appended below ``path``."""
    return spark.read.schema(TOPIC_RECORDS).parquet(path).select("topic", "key", "value")


def publish_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send every record to the Kafka topic that its row names (Spark's Kafka connector is needed).

    A task that is repeated after a failure sends its records again, as any producer does.
    """
    records.select("topic", "key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()
