"""From a table of documents to packed training sequences.

Each stage reads what the one before it has written: toxic documents go, one
document of each group of near copies stays, personal data is replaced, the
sources are mixed to their target weights, and the texts are encoded and packed. A
table without rows passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import jobs, mixing, packing, simhash, surrogates, tokens, toxicity
from recordflow.llm.staging import beside_other_columns, staged

#: The columns that stages know; others pass through all but the last.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a classifier fitted on the folder's labels finds toxic.

    A null text counts as empty. Repeated rows share their fate.
    """
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    clean = lambda rows: toxicity.score_toxicity(rows, model).where("predicted = 0")
    return beside_other_columns(docs, DOCUMENT, clean)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near copies: of those with the smallest doc_id, the first.

    Rows are told apart by a number of their own, since a doc_id may repeat or be null.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = staged(
        simhash.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(
            F.col("doc_id").alias("_row"), "component_id"
        ),
        "copies-of-rows",
    )
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row"))
    copies = staged(groups.join(kept, "_row", "left_anti").select("_row"), "near-copies")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def with_surrogates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts; a null text stays null."""
    replaced = lambda rows: surrogates.replace_personal_data(rows, jobs.surrogate_key(spark))
    return beside_other_columns(docs, DOCUMENT, replaced)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents of each source up to its target; one taken twice gives two rows.

    A null source is a source of its own.
    """
    return beside_other_columns(docs, DOCUMENT, mixing.mixed_documents)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts' ids in pieces, each with its place in a training sequence; a null text has the end id only."""
    return packing.pack_documents(docs, tokens.read_tokenizer(), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("personal data", with_surrogates),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; what each stage returns is written before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
