"""Record sources and sinks: Kafka-shaped rows, count bytes, idempotent batch output, replay parts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from recordflow.functions.codec import bytes_to_count, count_to_bytes
from recordflow.sources.replay import Replay
from recordflow.sources.sinks import batch_writer, for_topic, read_batches, read_topics, write_to_topics
from recordflow.sources.topics import kafka_records


def test_kafka_rows_become_records(spark):
    t = dt.datetime(2026, 3, 1, 12, 0)
    rows = [(0, 5, t, None, b"a,red"), (1, 2, t, b"k", b"\xff\xfeok"), (0, 6, t, b"", None)]
    raw = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key binary, value binary")
    got = sorted(kafka_records(raw).collect())
    assert [(tuple(r.seq), r.key, r.value) for r in got] == [
        ((t, 0, 5), None, "a,red"), ((t, 0, 6), "", None), ((t, 1, 2), "k", "��ok"),
    ]


def test_count_bytes_round_trip(spark):
    values = [0, 1, 255, 256, -1, -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    back = df.select(bytes_to_count(count_to_bytes("n")).alias("n"), count_to_bytes("n").alias("b")).collect()
    assert [r.n for r in back] == values
    assert [bytes(r.b) for r in back] == [v.to_bytes(8, "big", signed=True) for v in values]


def test_records_go_to_the_topic_they_name(spark, tmp_path):
    sent = [("a", "", "x"), ("b", None, "{}"), ("a", "k", "ü"), ("a", "k", "ü")]
    for topic, key, value in sent:
        write_to_topics(for_topic(spark.createDataFrame([(key, value)], "key string, value string"), topic), str(tmp_path))
    got = Counter(tuple(r) for r in read_topics(spark, str(tmp_path)).collect())
    assert got == Counter((t, None if k is None else k.encode(), v.encode()) for t, k, v in sent)


def test_replayed_batch_is_written_once(spark, tmp_path):
    out = str(tmp_path / "sink")
    write = batch_writer(out)
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    write(batch, 0)
    write(batch, 0)  # a replay after a failure rewrites the same folder
    write(batch.filter(F.col("k") == "a"), 1)
    got = sorted((r.batch_id, r.k, r.n) for r in read_batches(spark, out).collect())
    assert got == [(0, "a", 1), (0, "b", 2), (1, "a", 1)]


def test_replay_parts_keep_copies_together(spark, tmp_path):
    rows = [(s, None, str(s)) for s in range(10, 40)] + [(25, None, "25"), (39, None, "39")]
    table = spark.createDataFrame(rows, "seq bigint, key string, value string")
    parts = Replay(table, str(tmp_path / "landing")).split_even(3)
    seqs = [sorted(r.seq for r in p.collect()) for p in parts]
    assert seqs[0] == list(range(10, 20)) and seqs[1] == [*range(20, 25), 25, 25, *range(26, 30)]
    assert seqs[2] == [*range(30, 39), 39, 39]
