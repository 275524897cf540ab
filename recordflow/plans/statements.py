"""Reports on accounts: daily statements, restated balances, reconciliation and overdrafts.

All take typed movements ``seq, ts, name, amount, time``. Movements are reduced to totals
per account and day, or per account and block, before anything is put in order, so an
account with a third of all movements is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.duckdb_fragments import local_time_sql
from recordflow.functions.times import parse_local_time, utc_date
from recordflow.operators.running import BLOCK, block_cuts, running_aggregate, with_block
from recordflow.plans.balances import BALANCE_SNAPSHOT_SQL, VALID_MOVEMENTS_SQL
from recordflow.sources.sinks import staged


def _signed(amount: str, positive: bool):
    """The amounts of one sign, 0 for the others."""
    return F.greatest(F.col(amount), F.lit(0)) if positive else F.least(F.col(amount), F.lit(0))


def account_statement(movements: DataFrame) -> DataFrame:
    """``name, day, movements, opening, deposits, withdrawals, closing`` per account and day with movements.

    Days are UTC dates of arrival. Each opening balance is the closing balance of the
    account's day before.
    """
    days = movements.groupBy("name", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(_signed("amount", True)).alias("deposits"),
        F.sum(_signed("amount", False)).alias("withdrawals"),
    )
    earlier = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("deposits") + F.col("withdrawals")
    opening = F.coalesce(F.sum(change).over(earlier), F.lit(0))
    return days.withColumn("opening", opening).select(
        "name", "day", "movements", "opening", "deposits", "withdrawals", (F.col("opening") + change).alias("closing")
    )


def restated_balances(movements: DataFrame) -> DataFrame:
    """``name, day, reported, restated, late``: closing balances as reported, and as they should have been.

    A movement belongs to the date of its time text, or to its date of arrival if that
    can't be read. ``restated`` counts it from the day it belongs to, and ``late`` is the
    number of movements that belong to a day or earlier but arrived after it. There is
    one row per account and day on which movements arrived.
    """
    arrived = utc_date("ts")
    dated = movements.select(
        "name", "amount", arrived.alias("_in"), F.coalesce(parse_local_time("time").cast("date"), arrived).alias("_of")
    )

    def entry(day, reported=0, restated=0, arrivals=0, due=0, settled=0):
        names = {"reported": reported, "restated": restated, "arrivals": arrivals, "due": due, "settled": settled}
        return F.struct(day.alias("day"), *(F.lit(v).cast("bigint").alias(n) for n, v in names.items()))

    entries = F.array(
        entry(F.col("_in"), reported=F.col("amount"), arrivals=1),
        entry(F.col("_of"), restated=F.col("amount"), due=1),
        # From this day on, the movement has both happened and arrived.
        entry(F.greatest("_in", "_of"), settled=1),
    )
    sums = ["reported", "restated", "arrivals", "due", "settled"]
    days = dated.select("name", F.inline(entries)).groupBy("name", "day").agg(*(F.sum(c).alias(c) for c in sums))
    so_far = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "name",
        "day",
        F.sum("reported").over(so_far).alias("reported"),
        F.sum("restated").over(so_far).alias("restated"),
        (F.sum("due").over(so_far) - F.sum("settled").over(so_far)).alias("late"),
        "arrivals",
    ).filter(F.col("arrivals") > 0).drop("arrivals")


def reconcile_balances(snapshot: DataFrame, movements: DataFrame) -> DataFrame:
    """``name, published, expected, difference, pending``: published balances checked against their movements.

    ``snapshot`` has ``name, amount, ts``. Each account is cut at the time its balance was
    published: ``expected`` sums the movements up to then and ``pending`` counts the later
    ones. All movements of an account without a published balance are pending. Give
    ``movements`` as a written table, so that an account with very many is split in the join.
    """
    published = staged(snapshot.select("name", F.col("amount").alias("published"), F.col("ts").alias("_cut")), "published")
    in_time = F.col("ts") <= F.col("_cut")
    sums = movements.join(published.select("name", "_cut"), "name", "left").groupBy("name").agg(
        F.sum(F.when(in_time, F.col("amount"))).alias("_sum"),
        F.count(F.when(in_time, F.lit(None)).otherwise(F.lit(1))).alias("_pending"),
    )
    known = F.col("_cut").isNotNull()
    joined = published.join(sums, "name", "full_outer").withColumn(
        "expected", F.when(known, F.coalesce("_sum", F.lit(0))).cast("bigint")
    )
    return joined.select(
        "name", "published", "expected", (F.col("published") - F.col("expected")).alias("difference"),
        F.coalesce("_pending", F.lit(0)).cast("bigint").alias("pending"),
    )


def overdraft_periods(movements: DataFrame, rows_per_block: int = 1 << 20) -> DataFrame:
    """``name, start_seq, start_ts, end_seq, end_ts, movements, lowest``: when each balance was below zero.

    A period ends with the movement that brings the balance back to 0 or more; the end of
    an open one is null. Each block of an account is summed up on its own, as one piece for
    each period in it. A piece that a block begins with continues the last period begun in
    the blocks before.
    """
    cuts = block_cuts(movements, rows_per_block=rows_per_block)
    running = running_aggregate(
        movements.select("seq", "ts", "name", "amount"), ["name"], F.col("amount"), "balance", cuts=cuts
    )
    below, was_below = F.col("balance") < 0, F.col("balance") - F.col("amount") < 0
    inside = Window.partitionBy("name", BLOCK).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    numbered = with_block(running.filter(below | was_below), cuts).withColumn(
        "_begun", F.sum((below & ~was_below).cast("int")).over(inside)
    )
    moment = F.struct("seq", "ts")
    pieces = staged(
        numbered.groupBy("name", BLOCK, "_begun").agg(
            F.min(F.when(below, moment)).alias("_start"),
            F.min(F.when(~below, moment)).alias("_end"),
            F.count(F.when(below, F.lit(1))).alias("movements"),
            F.min(F.when(below, F.col("balance"))).alias("lowest"),
        ),
        "overdraft-pieces",
    )
    before = Window.partitionBy("name").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    begun = pieces.groupBy("name", BLOCK).agg(F.max("_begun").alias("_last"))
    open_before = begun.select(
        "name", BLOCK, F.last(F.when(F.col("_last") > 0, F.struct(BLOCK, "_last")), True).over(before).alias("_open")
    )
    own = F.when(F.col("_begun") > 0, F.struct(F.col(BLOCK), F.col("_begun").alias("_last")))
    periods = (
        pieces.join(open_before, ["name", BLOCK])
        .groupBy("name", F.coalesce(own, "_open").alias("_period"))
        .agg(
            F.min("_start").alias("_start"), F.min("_end").alias("_end"),
            F.sum("movements").alias("movements"), F.min("lowest").alias("lowest"),
        )
    )
    return periods.select(
        "name", F.col("_start.seq").alias("start_seq"), F.col("_start.ts").alias("start_ts"),
        F.col("_end.seq").alias("end_seq"), F.col("_end.ts").alias("end_ts"), "movements", "lowest",
    )


# Reference queries in DuckDB SQL over the raw ``movements`` and ``balance_log``
# tables, used by the tests to check the Spark plans above.

_TIMED = f"""
v AS (SELECT m.*, s.ts FROM ({VALID_MOVEMENTS_SQL}) m JOIN (SELECT DISTINCT seq, ts FROM movements) s USING (seq))
"""

ACCOUNT_STATEMENT_SQL = f"""
WITH {_TIMED},
d AS (SELECT name, CAST(ts AS DATE) AS day, count(*) AS movements, sum(greatest(amount, 0)) AS deposits,
             sum(least(amount, 0)) AS withdrawals FROM v GROUP BY ALL),
c AS (SELECT *, sum(deposits + withdrawals) OVER (PARTITION BY name ORDER BY day) AS closing FROM d)
SELECT name, day, movements, CAST(closing - deposits - withdrawals AS BIGINT) AS opening,
       CAST(deposits AS BIGINT) AS deposits, CAST(withdrawals AS BIGINT) AS withdrawals, CAST(closing AS BIGINT) AS closing
FROM c
"""

RESTATED_BALANCES_SQL = f"""
WITH {_TIMED},
p AS (SELECT name, amount, CAST(ts AS DATE) AS arrived, COALESCE(CAST({local_time_sql('time')} AS DATE), CAST(ts AS DATE)) AS due
      FROM v),
d AS (SELECT DISTINCT name, arrived AS day FROM p)
SELECT d.name, day, CAST(COALESCE(sum(amount) FILTER (WHERE arrived <= day), 0) AS BIGINT) AS reported,
       CAST(COALESCE(sum(amount) FILTER (WHERE due <= day), 0) AS BIGINT) AS restated,
       CAST(count(*) FILTER (WHERE due <= day AND arrived > day) AS BIGINT) AS late
FROM d JOIN p USING (name) GROUP BY d.name, day
"""

RECONCILIATION_SQL = f"""
WITH {_TIMED},
cut AS (SELECT key AS name, arg_max(ts, seq) AS cut FROM balance_log GROUP BY key),
s AS (SELECT name, amount, cut FROM ({BALANCE_SNAPSHOT_SQL}) JOIN cut USING (name))
SELECT name, any_value(s.amount) AS published,
       CASE WHEN any_value(cut) IS NOT NULL THEN CAST(COALESCE(sum(v.amount) FILTER (WHERE ts <= cut), 0) AS BIGINT) END AS expected,
       any_value(s.amount) - expected AS difference,
       CAST(count(v.seq) FILTER (WHERE cut IS NULL OR ts > cut) AS BIGINT) AS pending
FROM s FULL JOIN v USING (name) GROUP BY name
"""

OVERDRAFT_PERIODS_SQL = f"""
WITH {_TIMED},
b AS (SELECT *, sum(amount) OVER (PARTITION BY name ORDER BY seq) AS balance FROM v),
n AS (SELECT *, sum(CASE WHEN balance < 0 AND balance - amount >= 0 THEN 1 ELSE 0 END) OVER (PARTITION BY name ORDER BY seq)
             AS period FROM b WHERE balance < 0 OR balance - amount < 0)
SELECT name, min(seq) AS start_seq, min(ts) AS start_ts, max(seq) FILTER (WHERE balance >= 0) AS end_seq,
       max(ts) FILTER (WHERE balance >= 0) AS end_ts, CAST(count(*) FILTER (WHERE balance < 0) AS BIGINT) AS movements,
       CAST(min(balance) AS BIGINT) AS lowest
FROM n GROUP BY name, period
"""
