"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.sources.workspace import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The written table cuts the lineage, so steps that use it several times do
    not recompute it and a lost executor costs only its own tasks. Spark also
    knows the size of the files, so later joins broadcast the table only when
    it is really small.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def beside_other_columns(docs: DataFrame, used: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``work``, which sees all but those ``used`` under names that clash with none of its own."""
    other = {name: f"_kept_{i}" for i, name in enumerate(docs.columns) if name not in used}
    done = work(docs.withColumnsRenamed(other))
    return done.select(*(F.col(other.get(name, name)).alias(name) for name in docs.columns))


#: Texts handed to a Python worker at once.
TEXTS_PER_BATCH = 1_000
#: Bytes handed over at once, or one row; long texts and vectors reach this before the number of rows.
BYTES_PER_BATCH = 8 << 20


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` itself; its session now hands Python workers fewer rows and bytes at once.

    Spark's default of 10,000 rows takes much memory where rows hold whole
    documents. The settings stay, since they take effect when a query runs.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = texts.sparkSession.conf
    if not 0 < int(conf.get(name)) <= TEXTS_PER_BATCH:
        conf.set(name, str(TEXTS_PER_BATCH))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))
    return texts
