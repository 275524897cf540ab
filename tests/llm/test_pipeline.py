"""The whole corpus pipeline on a few made-up documents, and on odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    """Labels for a third of the documents: rude ones are toxic."""
    topics = ["river", "bridge", "garden", "winter", "harbour", "market", "music", "paper"]
    rows = []
    for i in range(240):
        words = [f"{topics[(i * k) % 8]}{(i * k * k) % 97}" for k in range(1, 30)]
        text = " ".join(["you stupid awful idiot"] * 5 + words[:5] if i % 6 == 0 else words)
        rows.append((i, text, "en", "ab"[i % 2], len(text)))
    rows += [(1000, rows[1][1], "en", "a", 1), (1001, None, None, None, None), (1002, "", "en", "b", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.where("doc_id < 160").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 6 == 0).cast("int").alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_keep_extra_columns_and_drop_toxic_and_copies(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = ["target", "source_size", "copies", "score", "n_replaced", "predicted", "Size", "_hash"]
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in extra})
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        rows = docs.collect()
        assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in extra)
        kept.append({r.doc_id for r in rows})
    assert not [i for i in kept[0] if i < 240 and i % 6 == 0] and len(kept[0]) > 200
    assert 1 in kept[1] and 1000 not in kept[1]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() >= len(kept[-1])


def test_pipeline_without_documents(spark, folder, tmp_path):
    empty = f"{tmp_path}/empty"
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
