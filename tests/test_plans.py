"""Plan shape of the main jobs: pruned scans, pushed filters, partial aggregation, no Python."""

from __future__ import annotations

import json

import pytest

from recordflow.plans import balances, votes, words
from recordflow.sources.topics import read_topic


def physical(spark, df) -> str:
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


@pytest.fixture
def topics(spark, sf_small):
    return lambda name: read_topic(spark, sf_small, name)


def test_word_count_plan(spark, topics):
    plan = physical(spark, words.count_words(topics("text_lines")))
    assert plan.count("Exchange hashpartitioning") == 2  # de-duplication, then the word
    assert "partial_count" in plan
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_color_count_filters_before_the_shuffle(spark, topics):
    plan = physical(spark, votes.color_count(votes.color_votes(topics("vote_lines"))))
    first_exchange = plan.rindex("Exchange hashpartitioning")
    assert "Filter" in plan[first_exchange:]  # the validity test runs in the scan stage
    assert "partial_count" in plan
    assert "ts:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_balance_plan_has_no_python_and_prunes_the_key(spark, topics):
    plan = physical(spark, balances.balances(balances.valid_movements(topics("movements"))))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in plan


def test_drop_name_equals_plain_json_over_whole_table(spark, topics):
    raw = topics("movements")
    valid = {r.seq for r in balances.valid_movements(raw).collect()}
    got = {r.seq: (r.key, json.loads(r.value)) for r in balances.drop_name(raw).collect()}
    assert set(got) == valid
    for r in raw.collect():
        if r.seq in valid:
            fields = json.loads(r.value)
            name = fields.pop("Name")
            assert got[r.seq] == (name, fields)
