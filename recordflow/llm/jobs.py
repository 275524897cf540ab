"""The operators applied to a folder of tables (``documents.parquet`` and others)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import (
    language,
    licenses,
    mixing,
    packing,
    phrases,
    projections,
    resampling,
    simhash,
    surrogates,
    token_files,
    tokens,
    toxicity,
)
from recordflow.sources.workspace import run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_files_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and sums up what reading them back gives."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, tokens.read_tokenizer())
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences of 1024 ids."""
    return packing.pack_documents(documents(spark, folder), tokens.read_tokenizer(), capacity=1024)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes into a mix with the default source weights."""
    return mixing.mix_sources(documents(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return simhash.near_duplicate_groups(documents(spark, folder))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or carries a notice of."""
    return licenses.scan_licenses(documents(spark, folder))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their ids, that no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model fitted on four fifths of the labels."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its near copies' group and number of links."""
    return projections.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and every web page.

    Documents have their source as host; pages have an address and markup. The
    texts' likelihoods are learned from four fifths of the labelled documents.
    """
    docs = documents(spark, folder)
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    items = docs.select("doc_id", "text", F.col("source").alias("host")).unionByName(
        pages.select(
            "page_id", "html", language.declared_language(F.col("html")).alias("declared"), language.host_of(F.col("url")).alias("host")
        ),
        allowMissingColumns=True,
    )
    return language.identify_languages(items, language.fit_languages(docs.where(~is_held_out())))


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data, under the session's key."""
    return surrogates.replace_personal_data(documents(spark, folder), surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on, from ``spark.recordflow.surrogates.key``."""
    return spark.conf.get("spark.recordflow.surrogates.key", "recordflow")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay when half of a text is replaced."""
    return phrases.compare_with_edits(documents(spark, folder))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and the twentieth drawn for it."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return resampling.resample(documents(spark, folder), benchmark)
