"""Reading topics as string key/value records.

A topic is an ordered log of records ``(seq, ts, key, value)``: ``seq`` is the
arrival order, ``ts`` the append time. Exports of a topic are at-least-once, so
a record can occur more than once, always as an exact copy with the same
``seq``. Every job therefore reads through :func:`distinct_records`, which keeps
one row per ``seq``.

Two physical sources are supported. Parquet folders (one file or folder per
topic) are read in batch or as a file stream. Kafka topics are read with
Spark's Kafka connector; keys and values are decoded from bytes, replacing
invalid UTF-8.

A topic with several partitions has no single order column. Its records arrived in
the order of time, then partition, then offset, so their ``seq`` is a struct of
these three, which sorts the same way and is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.codec import text_from_bytes
from recordflow.sources.workspace import list_folders

# Schema of every raw topic export.
RECORD_SCHEMA = "seq BIGINT, ts TIMESTAMP, key STRING, value STRING"

# Schema of a topic export that keeps its partitions.
PARTITIONED_SCHEMA = "partition BIGINT, offset BIGINT, ts TIMESTAMP, key STRING, value STRING"

# Names of the topics the jobs read.
TOPICS = ("movements", "text_lines", "vote_lines", "favorite_log", "balance_log")


def topic_path(root: str, topic: str) -> str:
    """Location of a topic's Parquet export below a folder of topics."""
    return f"{root.rstrip('/')}/{topic}.parquet"


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Read a topic export in batch, with its declared schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(topic_path(root, topic))


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet record files as a stream, from its first file on.

    ``path`` may hold a glob, such as a folder of staged batch folders.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    stream: bool = True,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Read a Kafka topic as records, from the earliest offset on first start.

    A restarted stream continues from the offsets in its checkpoint, not from
    ``starting_offsets``.
    """
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return kafka_records(raw)


def kafka_records(raw: DataFrame) -> DataFrame:
    """Records ``seq, ts, key, value`` from rows shaped as Spark's Kafka source gives them
    (``partition``, ``offset``, ``timestamp``, binary ``key`` and ``value``)."""
    return arrival_ordered(
        raw.select(
            "partition",
            "offset",
            F.col("timestamp").alias("ts"),
            text_from_bytes("key").alias("key"),
            text_from_bytes("value").alias("value"),
        )
    )


def arrival_ordered(records: DataFrame) -> DataFrame:
    """Records ``seq, ts, key, value`` of a topic with several partitions, given with
    ``partition`` and ``offset``. ``seq`` is the struct (ts, partition, offset)."""
    return records.select(F.struct("ts", "partition", "offset").alias("seq"), "ts", "key", "value")


def read_partitioned_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Read the export of a topic with several partitions in batch."""
    return arrival_ordered(spark.read.schema(PARTITIONED_SCHEMA).parquet(topic_path(root, topic)))


def distinct_records(df: DataFrame, *columns: str) -> DataFrame:
    """One row per ``seq``, keeping only ``seq`` and the given columns.

    Copies of a record are equal in every column, so a distinct over the kept
    columns equals a de-duplication on ``seq``. It plans as a hash aggregate
    (``first()`` of string columns would force a sort aggregate), and projecting
    first keeps unused columns out of its shuffle.
    """
    keep = ["seq", *[c for c in columns if c != "seq"]] if columns else df.columns
    return df.select(*keep).distinct()


def distinct_stream_records(df: DataFrame, *columns: str) -> DataFrame:
    """Streaming form of :func:`distinct_records`.

    State holds the ``seq`` of every record seen, so a record counts once
    however late it or its copy arrives. Use a state store on disk, such as
    RocksDB, for long streams.
    """
    keep = ["seq", "ts", *[c for c in columns if c not in ("seq", "ts")]] if columns else df.columns
    return df.select(*keep).dropDuplicates(["seq"])


def new_records(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The records of a stream's micro-batch that no earlier batch held; copies within the batch stay.

    The numbers in ``seq`` of each batch are kept in a folder below ``seen`` that is named
    after the batch and its lowest and highest number. A batch is compared only with those
    whose range meets its own: with none while records arrive in order, and with as many
    as it takes for late ones. A replayed batch gives the same records again.
    """
    spark = batch.sparkSession
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return batch
    earlier = []
    for name in list_folders(spark, seen):
        number, first, last = map(int, name.split("_"))
        if number < batch_id and first <= high and last >= low:
            earlier.append(f"{seen}/{name}")
    batch.select("seq").write.mode("overwrite").parquet(f"{seen}/{batch_id}_{low}_{high}")
    if not earlier:
        return batch
    return batch.join(spark.read.schema("seq bigint").parquet(*earlier), "seq", "left_anti")
