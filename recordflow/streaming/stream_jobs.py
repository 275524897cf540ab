"""Ready-to-run streaming jobs over a folder of topic exports.

Each function takes a session and ``root``, the folder holding one Parquet
export per topic, replays the topic into a landing folder under a fresh run
folder (below the session's shared checkpoint folder) and runs its streaming
job on it part by part, restarting on the same checkpoint each time, as a
long-running job is stopped and resumed. It returns what the job published,
read back from its sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.replay import Replay
from recordflow.sources.topics import TOPICS, read_topic, read_topic_stream, topic_path
from recordflow.sources.workspace import input_id, named_folder, run_folder
from recordflow.streaming.cashflow import run_hourly_cashflow
from recordflow.streaming.jobs import (
    StreamRun,
    balance_updates,
    color_count_updates,
    count_words_in_state,
    final_values,
    run_append_copy,
    run_balance_upsert,
    run_changelog_job,
    run_exactly_once_balance,
    run_favorite_standings,
    run_fan_out,
    run_latest_changelog,
    run_movement_ingest,
    run_table_upsert,
    run_word_count_stream,
)
from recordflow.streaming.named_jobs import NamedJobs, job_totals


# When the first of two sessions of the live jobs stops.
FIRST_SESSION_ENDS = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def _run(spark: SparkSession, root: str, topic: str, name: str) -> StreamRun:
    return StreamRun(spark, read_topic(spark, root, topic), run_folder(spark, name))


# --- word count ---------------------------------------------------------------


def word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """``word, n``: each word's last published count from the streaming word count."""
    run = _run(spark, root, "text_lines", "word_count_stream")
    return final_values(run_word_count_stream(run, parts=3), ["word"]).select("word", "n")


def word_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id, word, n``: per micro-batch, the new total of each word that occurred in it."""
    run = _run(spark, root, "text_lines", "word_count_changelog")
    return run_word_count_stream(run, parts=3).select("batch_id", "word", "n")


def resume_word_count(spark: SparkSession, root: str) -> DataFrame:
    """``word, n``: the streaming word count stopped at the median ``seq`` and resumed."""
    run = _run(spark, root, "text_lines", "resume_word_count")
    return final_values(run_word_count_stream(run, split_median=True), ["word"]).select("word", "n")


def materialized_counts(spark: SparkSession, root: str) -> DataFrame:
    """``word, n``: the streaming word count's durable count state, read by a separate job."""
    topic = topic_path(root, "text_lines")
    # State belongs to a job's name and its input, so an export that changed is counted afresh.
    home = named_folder(spark, f"word_count-{input_id(spark, topic)}")
    return count_words_in_state(spark, topic, home)


# --- colors ---------------------------------------------------------------------


def table_changelog(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id, color, n``: per micro-batch, the new total of each color voted in it."""
    run = _run(spark, root, "vote_lines", "table_changelog")
    return run_changelog_job(run, color_count_updates, "color_count", parts=3).select(
        "batch_id", "color", "n"
    )


def color_fan_out_stream(spark: SparkSession, root: str) -> DataFrame:
    """``sink, color, n``: per color, votes written to the record sink and the last published count."""
    run = _run(spark, root, "vote_lines", "color_fan_out")
    records, counts = run_fan_out(run, parts=3)
    written = records.groupBy(F.col("value").alias("color")).agg(F.count(F.lit(1)).alias("n"))
    last = final_values(counts, ["color"])
    return written.select(F.lit("records").alias("sink"), "color", "n").unionByName(
        last.select(F.lit("counts").alias("sink"), "color", "n")
    )


def current_favorite_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """``color, n``: voters per current color from the retracting stream; 0 for a color left empty."""
    run = _run(spark, root, "vote_lines", "current_favorite_stream")
    return final_values(run_favorite_standings(run), ["color"]).select("color", "n")


# --- keyed tables ---------------------------------------------------------------


def latest_table_changelog(spark: SparkSession, root: str) -> DataFrame:
    """``key, value``: each key's final update in the favorite log changelog; null is a delete."""
    run = _run(spark, root, "favorite_log", "latest_table_changelog")
    return run_latest_changelog(run).select("key", "value")


def latest_table_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    """``key, value``: the favorite table kept up to date from the log stream."""
    run = _run(spark, root, "favorite_log", "latest_table_upsert")
    return run_table_upsert(run).read().filter(F.col("value").isNotNull()).select("key", "value")


# --- balances --------------------------------------------------------------------


def balance_changelog(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id, name, amount, time``: per micro-batch, the new balance of each changed account."""
    run = _run(spark, root, "movements", "balance_changelog")
    return run_changelog_job(run, balance_updates, "balance", parts=3).select(
        "batch_id", "name", "amount", "time"
    )


def account_balance_exactly_once(spark: SparkSession, root: str) -> DataFrame:
    """``name, amount, updates``: balances streamed through a failure and restart, with the
    number of updates published per account."""
    run = _run(spark, root, "movements", "balance_exactly_once")
    changelog = run_exactly_once_balance(run, parts=3)
    return changelog.groupBy("name").agg(
        F.max_by("amount", "batch_id").alias("amount"), F.count(F.lit(1)).alias("updates")
    )


def resume_balance(spark: SparkSession, root: str) -> DataFrame:
    """``name, amount, time``: the streaming balance job stopped at the median ``seq`` and resumed."""
    run = _run(spark, root, "movements", "resume_balance")
    changelog = run_changelog_job(run, balance_updates, "balance", split_median=True)
    return final_values(changelog, ["name"]).select("name", "amount", "time")


def balance_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    """``name, amount, time``: the published balance table kept up to date from streaming movements."""
    run = _run(spark, root, "movements", "balance_upsert")
    return run_balance_upsert(run, read_topic(spark, root, "balance_log"), parts=3).read()


def hourly_cashflow_stream(spark: SparkSession, root: str) -> DataFrame:
    """``hour, movements, deposits, withdrawals``: each hour's cash flow, published once it was complete."""
    run = _run(spark, root, "movements", "hourly_cashflow")
    return run_hourly_cashflow(run)


def ingest_movements_stream(spark: SparkSession, root: str) -> DataFrame:
    """``seq, name, amount, time``: the typed table landed from the movement stream."""
    run = _run(spark, root, "movements", "ingest_movements")
    typed, _ = run_movement_ingest(run, parts=3)
    return typed.select("seq", "name", "amount", "time")


# --- live jobs ---------------------------------------------------------------------


def live_named_jobs(spark: SparkSession, root: str) -> DataFrame:
    """``job, key, first_total, final_total``: the three jobs run live over two sessions.

    The first session finds the records of the topics up to ``FIRST_SESSION_ENDS``. The
    second continues the jobs, and the other records arrive while they run. A third
    reads the results by name.
    """
    home = run_folder(spark, "live_jobs")
    inputs = {"word_count": "text_lines", "color_count": "vote_lines", "account_balance": "movements"}
    arrivals = {job: Replay(read_topic(spark, root, topic), f"{home}/arrivals/{topic}") for job, topic in inputs.items()}
    early = F.col("ts") < F.lit(FIRST_SESSION_ENDS)

    def session(arrive_before, arrive_after) -> None:
        jobs = NamedJobs(spark.newSession(), home)
        for replay in arrivals.values():
            arrive_before(replay)
        running = [jobs.start(job, read_topic_stream(jobs.spark, replay.pattern)) for job, replay in arrivals.items()]
        try:
            for replay in arrivals.values():
                arrive_after(replay)
            for query in running:
                query.processAllAvailable()
        finally:
            for query in running:
                query.stop()

    session(lambda replay: replay.land(replay.table.filter(early)), lambda replay: None)
    first = job_totals(NamedJobs(spark.newSession(), home)).withColumnRenamed("total", "first_total")
    session(lambda replay: None, lambda replay: replay.land(replay.table.filter(~early)))
    final = job_totals(NamedJobs(spark, home)).withColumnRenamed("total", "final_total")
    return final.join(first, ["job", "key"], "left").select("job", "key", "first_total", "final_total")


# --- raw records ------------------------------------------------------------------


def ingest_raw_records(spark: SparkSession, root: str) -> DataFrame:
    """``topic, seq, ts, key, value``: every topic landed into its own table, one row per record."""
    landed = None
    for topic in TOPICS:
        run = _run(spark, root, topic, f"ingest_{topic}")
        table = run_append_copy(run, f"ingest_{topic}", ["seq", "ts", "key", "value"])
        table = table.select(F.lit(topic).alias("topic"), "seq", "ts", "key", "value")
        landed = table if landed is None else landed.unionByName(table)
    return landed


def write_records(spark: SparkSession, root: str) -> DataFrame:
    """``seq, key, value``: the favorite log appended to a record sink, read back."""
    run = _run(spark, root, "favorite_log", "write_records")
    return run_append_copy(run, "write_records", ["seq", "key", "value"])


def read_records(spark: SparkSession, root: str, topic: str = "movements") -> DataFrame:
    """``seq, ts, key, value``: one topic read as a stream from its earliest record, resumed
    once midway, as delivered to a sink."""
    run = _run(spark, root, topic, f"read_{topic}")
    return run_append_copy(run, f"read_{topic}", ["seq", "ts", "key", "value"])


# Reference queries in DuckDB SQL over the raw topic tables for the record
# sinks above, used by the tests to check what they land.

READ_MOVEMENTS_SQL = "SELECT DISTINCT seq, ts, key, value FROM movements"

WRITTEN_FAVORITES_SQL = "SELECT DISTINCT seq, key, value FROM favorite_log"

LANDED_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{topic}' AS topic, seq, ts, key, value FROM {topic}" for topic in TOPICS
)
