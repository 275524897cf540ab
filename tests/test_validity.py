"""Which record values and times count, with results written by hand. All values are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from recordflow.functions.jsonfields import with_movement_fields
from recordflow.functions.text import lowercase, tokens
from recordflow.functions.times import format_local_time, parse_local_time
from recordflow.plans import balances
from recordflow.sources.topics import RECORD_SCHEMA


@pytest.mark.parametrize(
    ("value", "amount"),
    [
        ('{"Name":"a","amount":1,"time":"t","memo":{"a":1,"a":2}}', 1),
        ('{"Name":"a","amount":1,"amount":1,"time":"t"}', None),
        ('{"Name":"a","\\u004eame":"a","amount":1,"time":"t"}', None),
        ('{"Name":"a","amount":12.9999999999,"time":"t"}', 12),
        ('{"Name":"a","amount":-12.9999999999,"time":"t"}', -12),
        ('{"Name":"a","amount":2147483647.9999999999,"time":"t"}', 2147483647),
        ('{"Name":"a","amount":2147483648,"time":"t"}', None),
        ('{"Name":"a","amount":1e30,"time":"t"}', None),
        ('{"Name":"a","amount":"12","time":"t"}', 12),
        ('{"Name":"a","amount":"12\\n","time":"t"}', None),
        ('{"Name":"a","amount":"12.7","time":"t"}', None),
        ('{"Name":"a","amount":true,"time":"t"}', None),
        ('{"Name":"a","amount":1,"time":"t"} x', None),
        ('[{"Name":"a","amount":1,"time":"t"}]', None),
        (None, None),
    ],
)
def test_movement_validity(spark, value, amount):
    row = with_movement_fields(spark.createDataFrame([(1, value)], "seq long, value string")).first()
    assert (row.valid, row.amount) == (amount is not None, amount)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid"])
def test_local_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2026-03-29T02:30:00", "2026-03-29T02:30", "2026-03-29T02:30:01.1239", "2026-03-29T02:30:00\n", "2026-02-30T00:00", ""]
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(format_local_time(parse_local_time("t"))).collect()
        assert [r[0] for r in rows] == ["2026-03-29T02:30:00.000", "2026-03-29T02:30:00.000", "2026-03-29T02:30:01.123", None, None, None]
        values = [(i, None, None, f'{{"Name":"a","amount":{i},"time":"{t}"}}') for i, t in enumerate(texts[:3])]
        newest = balances.balances_newest_time(balances.valid_movements(spark.createDataFrame(values, RECORD_SCHEMA))).first()
        assert (newest.amount, newest.time) == (3, "2026-03-29T02:30:01.123")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_lower_casing_and_tokens(spark):
    texts = ["ΟΔΟΣ ΣΟΦΙΑ", " A  b  ", "   ", "", None, "İx\tY"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(tokens(lowercase("t"))).collect()
    assert [r[0] for r in rows] == [["οδος", "σοφια"], ["", "a", "", "b"], [], [""], None, ["i̇x\ty"]]
