"""Reports that follow each key through time, against plain loops.

One key has a third of all records, and ``seq`` is spread very unevenly, so that its
records lie in many small blocks.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from recordflow.operators.running import block_cuts, running_aggregate, with_block, with_neighbour
from recordflow.plans import balances, names, statements, tables, votes

START = dt.datetime(2026, 3, 1, 23)


def timeline(n: int = 600, seed: int = 1) -> list[tuple[int, dt.datetime, str]]:
    """``seq, ts, key``: half of the records within a few seq values, the rest far apart."""
    dice = random.Random(seed)
    seqs = [i if i < n // 2 else 2**50 + i * 2**20 for i in range(n)]
    return [(s, START + dt.timedelta(minutes=17 * i), "hot" if dice.random() < 0.34 else f"k{dice.randint(0, 40)}")
            for i, s in enumerate(seqs)]


def test_blocks_hold_about_as_many_rows_however_seq_is_spread(spark):
    rows = spark.createDataFrame([(s,) for s, _, _ in timeline()], "seq bigint")
    sizes = [r["count"] for r in with_block(rows, block_cuts(rows, rows_per_block=60)).groupBy("_block").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 80


@pytest.mark.parametrize("how, fold", [("sum", sum), ("max", max), ("min", min)])
def test_running_aggregates_and_neighbours(spark, how, fold):
    records = [(s, k, (s * 7919) % 101 - 50) for s, _, k in timeline()]
    df = spark.createDataFrame(records, "seq bigint, key string, v bigint")
    out = running_aggregate(df, ["key"], F.col("v"), "r", how, rows_per_block=40)
    out = with_neighbour(out, ["key"], F.col("v"), "before", rows_per_block=40)
    out = with_neighbour(out, ["key"], F.col("v"), "after", ahead=True, rows_per_block=40)
    want = []
    for key in {k for _, k, _ in records}:
        own = [(s, v) for s, k, v in records if k == key]
        values = [None, *(v for _, v in own), None]
        want += [(s, fold(values[1 : i + 2]), values[i], values[i + 2]) for i, (s, _) in enumerate(own)]
    assert sorted(tuple(r) for r in out.select("seq", "r", "before", "after").collect()) == sorted(want)


def test_periods_of_values(spark):
    dice = random.Random(2)
    log = [(s, ts, k if k != "k3" else None, dice.choice(["red", "red", "blue", None])) for s, ts, k in timeline()]
    got = tables.value_periods(spark.createDataFrame(log + log[:50], "seq bigint, ts timestamp, key string, value string"), 40)
    want = []
    for key in {k for _, _, k, _ in log if k is not None}:
        held = None
        for s, ts, k, value in log:
            if k == key and value != (held and held[1]):
                if held:
                    want.append((*held, ts))
                held = value and (key, value, s, ts)
        if held:
            want.append((*held, None))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == sorted(want, key=lambda r: r[2])


@pytest.mark.parametrize("seed", [3, 4])
def test_overdraft_periods(spark, seed):
    dice = random.Random(seed)
    moves = [(s, ts, k, dice.randint(-60, 60), "") for s, ts, k in timeline(seed=seed)]
    df = spark.createDataFrame(moves, "seq bigint, ts timestamp, name string, amount bigint, time string")
    want = []
    for name in {m[2] for m in moves}:
        balance, period = 0, None
        for s, ts, _, amount, _ in (m for m in moves if m[2] == name):
            balance += amount
            if balance < 0:
                period = period or [name, s, ts, None, None, 0, 0]
                period[5:] = period[5] + 1, min(period[6], balance)
            elif period:
                want.append((*period[:3], s, ts, *period[5:]))
                period = None
        if period:
            want.append(tuple(period))
    got = statements.overdraft_periods(df, rows_per_block=40)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == sorted(want, key=lambda r: r[1])


def test_statements_carry_balances_over(spark):
    moves = [(s, ts, k, (s * 31) % 200 - 80, "no time") for s, ts, k in timeline()]
    df = spark.createDataFrame(moves, "seq bigint, ts timestamp, name string, amount bigint, time string")
    rows = statements.account_statement(df).orderBy("name", "day").collect()
    for before, row in zip([None, *rows], rows):
        assert row.opening == (before.closing if before and before.name == row.name else 0)
        assert row.closing == row.opening + row.deposits + row.withdrawals
    last = {r.name: r.closing for r in rows}
    assert last == {r.name: r.amount for r in balances.balances(df).collect()}


def test_late_movements_are_booked_where_they_belong(spark):
    days = [dt.datetime(2026, 3, d, 12) for d in range(1, 5)]
    moves = [
        (1, days[0], "a", 10, "2026-03-01T09:00"), (2, days[1], "a", 5, "not a date"),
        (3, days[3], "a", 100, "2026-03-01T23:59"), (4, days[3], "a", 1, "2026-03-09T00:00"),
    ]
    df = spark.createDataFrame(moves, "seq bigint, ts timestamp, name string, amount bigint, time string")
    got = {r.day.day: (r.reported, r.restated, r.late) for r in statements.restated_balances(df).collect()}
    assert got == {1: (10, 110, 1), 2: (15, 115, 1), 4: (116, 115, 0)}


def test_reconciliation_cuts_each_account_at_its_own_time(spark):
    t = [dt.datetime(2026, 3, d) for d in range(1, 6)]
    moves = [(1, t[0], "a", 10, ""), (2, t[2], "a", 5, ""), (3, t[3], "a", 1, ""), (4, t[0], "gone", 7, ""), (5, t[0], "b", 2, "")]
    log = [
        (1, t[1], "a", '{"amount": 9, "time": "x"}'), (2, t[2], "a", '{"amount": 16, "time": "x"}'),
        (3, t[1], "gone", '{"amount": 7, "time": "x"}'), (4, t[2], "gone", None),
        (5, t[1], "unmoved", '{"amount": 3, "time": "x"}'), (6, t[1], "b", "{broken"),
    ]
    snapshot = balances.balance_snapshot(spark.createDataFrame(log, "seq bigint, ts timestamp, key string, value string"), "ts")
    df = spark.createDataFrame(moves, "seq bigint, ts timestamp, name string, amount bigint, time string")
    got = {r.name: tuple(r)[1:] for r in statements.reconcile_balances(snapshot, df).collect()}
    assert got == {
        "a": (16, 15, 1, 1), "gone": (None, None, None, 1), "unmoved": (3, 0, 3, 0), "b": (None, 2, None, 0),
    }


def test_standings_have_no_gaps_and_end_with_the_current_ones(spark):
    dice = random.Random(5)
    cast = [(s, ts + dt.timedelta(days=4 * (i > 500)), k, dice.choice(["red", "green"]))
            for i, (s, ts, k) in enumerate(timeline())]
    df = spark.createDataFrame(cast, "seq bigint, ts timestamp, voter string, color string")
    got = {(r.day, r.color): r.voters for r in votes.daily_standings(df).collect()}
    first, last = cast[0][1].date(), cast[-1][1].date()
    want, day = {}, first
    while day <= last:
        now = {k: c for _, ts, k, c in cast if ts.date() <= day}
        want |= {(day, c): sum(v == c for v in now.values()) for c in ("red", "green", "blue")}
        day += dt.timedelta(days=1)
    assert got == want


def test_votes_look_up_the_favorite_of_their_moment(spark):
    t = [dt.datetime(2026, 3, d) for d in range(1, 7)]
    log = [(1, t[1], "a", "red"), (3, t[3], "a", None), (2, t[3], "a", "blue"), (4, t[5], "a", "green"), (5, t[0], None, "x")]
    cast = [(i, at, "a", "red") for i, at in enumerate(t)] + [(9, t[5], "b", "blue")]
    got = votes.votes_with_favorite(
        spark.createDataFrame(cast, "seq bigint, ts timestamp, voter string, color string"),
        spark.createDataFrame(log, "seq bigint, ts timestamp, key string, value string"), rows_per_block=3,
    )
    favorites = {r.seq: r.favorite for r in got.collect()}
    assert favorites == {0: None, 1: "red", 2: "red", 3: None, 4: None, 5: "green", 9: None}


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return len(long) - len(short) < 2 and short[same + (len(short) == len(long)) :] == long[same + 1 :]


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    dice = random.Random(6)
    cast = {"", " ", "a", "B", "b ", "Ana", "ana", " ANA", "Anna", "Ann", "aan", "José", "Jose", "漢字", "漢"}
    cast |= {"".join(dice.choices("ab é", k=dice.randint(0, 5))) for _ in range(120)}
    base = "".join(dice.choices("abcdef", k=102))
    # Around the length from which names are compared by halves.
    cast |= {base[:n] for n in range(98, 103)} | {base[:50] + "x" + base[51:n] for n in (100, 101, 102)} | {"y" + base}
    got = names.similar_names(spark.createDataFrame([(n, len(n)) for n in cast], "name string, amount bigint"))
    want = set()
    for a in cast:
        for b in cast:
            plain = a.strip(" ").lower(), b.strip(" ").lower()
            if a.encode() < b.encode() and (plain[0] == plain[1] or one_edit(*plain)):
                want.add((a, b, int(plain[0] != plain[1]), len(a), len(b)))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want
