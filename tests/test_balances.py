"""The balance jobs on hand-built movements, and the JSON rules on bad records."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recordflow.operators.fold import (
    BALANCE_INITIAL, BALANCE_ZERO, balance_combine, balance_step, fold_by_key,
)
from recordflow.plans import balances as bal
from recordflow.sources.topics import PARTITIONED_SCHEMA, arrival_ordered

MOVES = [
    {"Name": "Ana", "amount": 100, "time": "2024-01-15T10:00:01.123"},
    {"Name": "Bo", "amount": "12", "time": "2024-01-15T10:01"},
    {"Name": "Ana", "amount": 50, "time": "2024-01-15T10:02:00.123456700", "memo": {"Name": "x"}},
    {"Name": "Ana", "amount": -30, "time": "2024-01-15T09:00:05"},
    {"Name": "Bo", "amount": 12.7, "time": "2024-01-15T10:03:07"},
    {"Name": "ana", "amount": 0, "time": "not a date"},
    {"Name": "Cy", "amount": 2147483647, "time": "2024-01-15T10:04"},
    {"Name": "Cy", "amount": 1, "time": "2024-01-15T10:05"},
]

# Made-up malformed movement values; each must be rejected.
BAD = [
    None, "not json", "[]", "{\"name\":\"A\",\"amount\":1,\"time\":\"t\"}",
    "{\"Name\":5,\"amount\":1,\"time\":\"t\"}", "{\"Name\":\"A\",\"time\":\"t\"}",
    "{\"Name\":\"A\",\"amount\":true,\"time\":\"t\"}", "{\"Name\":\"A\",\"amount\":\"12.7\",\"time\":\"t\"}",
    "{\"Name\":\"A\",\"amount\":1}", "{\"Name\":\"A\",\"Name\":\"B\",\"amount\":1,\"time\":\"t\"}",
    "{'Name':'A','amount':1,'time':'t'}", "{\"Name\":\"A\",\"amount\":1,\"time\":\"t\"} trailing",
    "{\"Name\":\"A\",\"amount\":1,\"time\":\"t\"}]", "{\"Name\":\"A\",\"amount\":2147483648,\"time\":\"t\"}",
    "{\"Name\":\"A\",\"amount\":1,\"time\":\"t\"", "{\"Name\":null,\"amount\":1,\"time\":\"t\"}",
]


def movements(spark, values, copies=0):
    rows = [(i, None, v if isinstance(v, str) or v is None else json.dumps(v)) for i, v in enumerate(values)]
    rows += rows[:copies]
    return spark.createDataFrame(rows, "seq bigint, key string, value string")


def as_dict(df, value="amount"):
    return {r.name: (r[value], r.time) for r in df.collect()}


def test_balances_use_last_arrived_time(spark):
    got = as_dict(bal.balances(bal.strict_movements(movements(spark, MOVES, copies=2))))
    assert got == {
        "Ana": (120, "2024-01-15T09:00:05"), "Bo": (24, "2024-01-15T10:03:07"),
        "ana": (0, "not a date"), "Cy": (2147483648, "2024-01-15T10:05"),
    }


def test_last_arrived_of_several_partitions(spark):
    """Equal times are told apart by partition, then offset; copies count once."""
    t = [dt.datetime(2026, 3, 1, 12, 0, s) for s in range(3)]
    sent = [  # made-up arrivals: partition, offset, ts, amount
        (1, 7, t[1], 1), (0, 9, t[1], 10), (1, 6, t[1], 100), (5, 8, t[0], 1000), (1, 7, t[1], 1), (0, 3, t[0], 10000),
    ]
    rows = [(p, o, at, None, json.dumps({"Name": "Ana", "amount": a, "time": f"{p}/{o}"})) for p, o, at, a in sent]
    raw = spark.createDataFrame(rows, PARTITIONED_SCHEMA)
    assert as_dict(bal.balances(bal.strict_movements(arrival_ordered(raw)))) == {"Ana": (11111, "1/7")}


def test_int32_wraps(spark):
    got = {r.name: r.amount for r in bal.balances_int32(bal.valid_movements(movements(spark, MOVES))).collect()}
    assert got == {"Ana": 120, "Bo": 24, "ana": 0, "Cy": -2147483648}


def test_newest_time(spark):
    got = {r.name: r.time for r in bal.balances_newest_time(bal.valid_movements(movements(spark, MOVES))).collect()}
    assert got == {
        "Ana": "2024-01-15T10:02:00.123", "Bo": "2024-01-15T10:03:07.000",
        "ana": None, "Cy": "2024-01-15T10:05:00.000",
    }


@pytest.mark.parametrize("value", BAD)
def test_each_bad_record_fails_the_strict_job(spark, value):
    with pytest.raises(PySparkException):
        bal.balances(bal.strict_movements(movements(spark, [MOVES[0], value]))).collect()


def test_bad_records_are_quarantined(spark):
    df = movements(spark, MOVES + BAD)
    assert {r.seq for r in bal.invalid_movements(df).collect()} == set(range(len(MOVES), len(MOVES) + len(BAD)))
    assert as_dict(bal.balances(bal.valid_movements(df)))["Ana"] == (120, "2024-01-15T09:00:05")


def test_fold_equals_aggregate_with_hot_key(spark):
    names = ["hot"] * 150 + [f"n{i % 9}" for i in range(150)]
    values = [{"Name": n, "amount": (i * 37) % 300 - 50, "time": f"t{i:04d}"} for i, n in enumerate(names)]
    valid = bal.valid_movements(movements(spark, values))
    folded = fold_by_key(valid, "name", ["amount", "time"], BALANCE_ZERO, balance_step, balance_combine,
                         BALANCE_INITIAL, rows_per_block=32)
    got = {r.name: json.loads(r.value) for r in folded.collect()}
    want = {r.name: {"amount": r.amount, "time": r.time} for r in bal.balances(valid).collect()}
    assert got == want


def test_running_balance_blocks(spark):
    names = ["hot"] * 120 + [f"n{i % 5}" for i in range(80)]
    values = [{"Name": n, "amount": i - 60, "time": f"t{i}"} for i, n in enumerate(names)]
    valid = bal.valid_movements(movements(spark, values))
    got = sorted((r.seq, r.name, r.amount) for r in bal.running_balance(valid, rows_per_block=16).collect())
    totals, want = {}, []
    for i, n in enumerate(names):
        totals[n] = totals.get(n, 0) + i - 60
        want.append((i, n, totals[n]))
    assert got == want


def test_late_movements(spark):
    got = {(r.seq, r.behind_us) for r in bal.late_movements(bal.valid_movements(movements(spark, MOVES))).collect()}
    # Ana at 09:00:05 arrives after Ana at 10:02:00.1234567
    assert got == {(3, (62 * 60 - 5) * 1_000_000 + 123456)}


def test_drop_name_keeps_other_fields(spark):
    rows = bal.drop_name(movements(spark, MOVES)).collect()
    got = {r.seq: (r.key, json.loads(r.value)) for r in rows}
    assert got[2] == ("Ana", {"amount": 50, "time": "2024-01-15T10:02:00.123456700", "memo": {"Name": "x"}})
    assert got[4] == ("Bo", {"amount": 12.7, "time": "2024-01-15T10:03:07"})


def test_published_records_round_trip(spark, tmp_path):
    valid = bal.valid_movements(movements(spark, MOVES))
    bal.publish_records(valid).write.parquet(str(tmp_path / "published"))
    back = bal.valid_movements(spark.read.parquet(str(tmp_path / "published")))
    assert sorted(back.collect()) == sorted(valid.collect())
    first = bal.publish_records(valid).filter(F.col("seq") == 0).first()
    assert first.key is None and list(json.loads(first.value)) == ["Name", "amount", "time"]


def test_invalid_reasons(spark):
    got = {r.reason: r.n for r in bal.invalid_movement_reasons(movements(spark, MOVES + BAD)).collect()}
    assert got == {
        "null value": 1,
        "not one JSON object": 7,
        "Name missing or not a string": 3,
        "amount missing, not an integer or out of range": 4,
        "time missing or not a string": 1,
    }
