"""Keyed logs read as tables."""

from __future__ import annotations

from recordflow.plans import tables


def test_deletes(spark):
    log = spark.createDataFrame(
        [(0, "a", "red"), (1, "b", "red"), (2, "a", None), (3, "b", None), (4, "b", "blue"), (5, None, "green"),
         (4, "b", "blue"), (6, "", "red"), (7, "c ", "Red")],
        "seq bigint, key string, value string",
    )
    assert {r.key: r.value for r in tables.latest_table(log).collect()} == {"b": "blue", "": "red", "c ": "Red"}
    changelog = {r.key: r.value for r in tables.latest_table(log, keep_deletes=True).collect()}
    assert changelog == {"a": None, "b": "blue", "": "red", "c ": "Red"}
    counts = {r.value: r.n for r in tables.value_counts(tables.latest_table(log)).collect()}
    assert counts == {"blue": 1, "red": 1, "Red": 1}
