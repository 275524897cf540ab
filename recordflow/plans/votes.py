"""The favourite-color job: raw ``user,color`` lines to valid votes and per-color counts.

A record is a valid vote when it has no key, its value is not null, and the
lower-cased value holds exactly one comma with an allowed color after it.
Nothing is trimmed, so ``"u, red"`` fails, and the voter may be empty.

Cleaning is a filter and a projection (no shuffle). Counting per color is a
hash aggregate whose map-side partial count collapses each task's votes to at
most three rows, so the three-color skew never reaches the shuffle. Per-voter
results shuffle on the voter; a very active voter is reduced map-side for
counts, and ``max_by`` keeps one running candidate per voter per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.duckdb_fragments import VOTES_CTE
from recordflow.functions.text import ALLOWED_COLORS, after_first, before_first, lowercase
from recordflow.functions.times import utc_date
from recordflow.operators.running import running_aggregate
from recordflow.sources.sinks import count_records, staged
from recordflow.sources.topics import distinct_records


def vote_test(key: Column, value: Column, allowed: Iterable[str] = ALLOWED_COLORS) -> Column:
    """True exactly for valid votes; never null."""
    low = lowercase(value)
    color = after_first(low)
    ok = key.isNull() & value.isNotNull() & low.contains(",") & ~color.contains(",") & color.isin(
        list(allowed)
    )
    return F.coalesce(ok, F.lit(False))


def clean_votes(records: DataFrame, allowed: Iterable[str] = ALLOWED_COLORS, columns: Sequence[str] = ()) -> DataFrame:
    """``seq, voter, color`` for each valid vote among records with ``key`` and ``value``,
    and further ``columns`` of the records.

    Records are taken as given (no de-duplication), so streaming callers can
    de-duplicate their own way first.
    """
    low = lowercase("value")
    return records.filter(vote_test(F.col("key"), F.col("value"), allowed)).select(
        "seq", before_first(low).alias("voter"), after_first(low).alias("color"), *columns
    )


def color_votes(records: DataFrame, allowed: Iterable[str] = ALLOWED_COLORS, columns: Sequence[str] = ()) -> DataFrame:
    """Valid votes of a raw vote topic, one per distinct ``seq``."""
    return clean_votes(distinct_records(records, *columns, "key", "value"), allowed, columns)


def vote_rejects(records: DataFrame, allowed: Iterable[str] = ALLOWED_COLORS) -> DataFrame:
    """``seq, key, value`` of every distinct record that is not a valid vote."""
    recs = distinct_records(records, "key", "value")
    return recs.filter(~vote_test(F.col("key"), F.col("value"), allowed))


def reject_reason(key: Column, value: Column, allowed: Iterable[str] = ALLOWED_COLORS) -> Column:
    """Why a record is not a valid vote, as the first failing rule; null for a valid vote."""
    low = lowercase(value)
    color = after_first(low)
    return (
        F.when(key.isNotNull(), F.lit("keyed"))
        .when(value.isNull(), F.lit("null value"))
        .when(~low.contains(","), F.lit("no comma"))
        .when(color.contains(","), F.lit("several commas"))
        .when(~color.isin(list(allowed)), F.lit("color not allowed"))
    )


def vote_reject_reasons(records: DataFrame, allowed: Iterable[str] = ALLOWED_COLORS) -> DataFrame:
    """``reason, n``: distinct rejected vote records per first failing rule.

    One pass and a partial count per reason, so finding which producers or
    formats go wrong costs about as much as counting the votes.
    """
    recs = distinct_records(records, "key", "value")
    reasons = recs.select(reject_reason(F.col("key"), F.col("value"), allowed).alias("reason"))
    return reasons.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def user_color_records(votes: DataFrame) -> DataFrame:
    """Vote output records: ``key`` the voter, ``value`` the color."""
    return votes.select("seq", F.col("voter").alias("key"), F.col("color").alias("value"))


def color_count(votes: DataFrame) -> DataFrame:
    """``color, n``: valid votes per color, every repeated vote counted."""
    return votes.groupBy("color").agg(F.count(F.lit(1)).alias("n"))


def color_count_records(counts: DataFrame) -> DataFrame:
    """Count output records: ``key`` the color, ``value`` the count as 8 bytes."""
    return count_records(counts, "color")


def votes_per_voter(votes: DataFrame) -> DataFrame:
    """``voter, n``: valid votes per voter."""
    return votes.groupBy("voter").agg(F.count(F.lit(1)).alias("n"))


def latest_vote_per_voter(votes: DataFrame) -> DataFrame:
    """``voter, color``: the color of each voter's valid vote with the largest ``seq``."""
    return votes.groupBy("voter").agg(F.max_by("color", "seq").alias("color"))


def current_favorite_count(votes: DataFrame) -> DataFrame:
    """``color, n``: voters per current color (their latest valid vote's color)."""
    return color_count(latest_vote_per_voter(votes))


def daily_standings(votes: DataFrame, colors: Sequence[str] = ALLOWED_COLORS) -> DataFrame:
    """``day, color, voters``: how many voters currently preferred each color when each day ended.

    ``votes`` has ``seq, ts, voter, color``. They are first reduced to each voter's last
    vote of a day. A voter who moved since their last day counts one up for the new color
    and one down for the old one, and only the sums of these moves per day and color are
    added up over the calendar, which has no gaps.
    """
    last = votes.groupBy("voter", utc_date("ts").alias("day")).agg(F.max_by("color", "seq").alias("color"))
    last = staged(last, "last-votes-of-days")
    before = F.lag("color").over(Window.partitionBy("voter").orderBy("day"))
    moved = last.withColumn("_before", before).filter(~F.col("color").eqNullSafe(F.col("_before")))
    moves = moved.select(
        "day",
        F.inline(
            F.array(
                F.struct("color", F.lit(1).alias("n")), F.struct(F.col("_before").alias("color"), F.lit(-1).alias("n"))
            )
        ),
    )
    sums = moves.groupBy("day", "color").agg(F.sum("n").alias("n"))
    calendar = (
        last.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter(F.col("first").isNotNull())
        .select(F.explode(F.sequence("first", "last")).alias("day"))
        .select("day", F.explode(F.array(*map(F.lit, colors))).alias("color"))
    )
    so_far = Window.partitionBy("color").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(sums, ["day", "color"], "left").select(
        "day", "color", F.sum(F.coalesce("n", F.lit(0))).over(so_far).cast("bigint").alias("voters")
    )


def votes_with_favorite(votes: DataFrame, favorite_log: DataFrame, rows_per_block: int = 1 << 20) -> DataFrame:
    """``seq, voter, color, favorite``: each vote with the favorite its voter had saved by then.

    ``votes`` has ``seq, ts, voter, color``. Both sides form one timeline per voter, in
    which a saved favorite comes before votes of the same moment; the latest favorite so
    far is then a running maximum by ``seq``, so a voter with very many votes is no
    burden for one task.
    """
    saved = distinct_records(favorite_log, "ts", "key", "value").filter(F.col("key").isNotNull())
    moment = F.unix_micros("ts") * 2
    timeline = saved.select(
        F.col("key").alias("voter"), moment.alias("_moment"), F.struct("seq", "value").alias("_saved")
    ).unionByName(
        votes.select("voter", (moment + 1).alias("_moment"), "seq", "color"), allowMissingColumns=True
    )
    timeline = staged(timeline, "votes-and-favorites")
    found = running_aggregate(
        timeline, ["voter"], F.col("_saved"), "_latest", "max", order="_moment", rows_per_block=rows_per_block
    )
    return found.filter(F.col("color").isNotNull()).select("seq", "voter", "color", F.col("_latest.value").alias("favorite"))


def per_record_changelog(
    votes: DataFrame, rows_per_block: int = 1 << 20, cuts: Sequence[float] | None = None
) -> DataFrame:
    """``seq, color, n``: after each valid vote, its color's count so far.

    A plain running window would put all votes of one color (a third of the
    table) into one task; the blocked running count keeps every sort to one
    block of one color.
    """
    return running_aggregate(
        votes.select("seq", "color"), ["color"], F.lit(1).cast("bigint"), "n", "sum",
        rows_per_block=rows_per_block, cuts=cuts,
    ).select("seq", "color", "n")


def per_record_changelog_window(votes: DataFrame) -> DataFrame:
    """The same running count as one window per color; for small inputs and checks."""
    w = Window.partitionBy("color").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return votes.select("seq", "color", F.count(F.lit(1)).over(w).alias("n"))


# Reference queries in DuckDB SQL over the raw ``vote_lines`` table, used by
# the tests to check the Spark plans above.

COLOR_VOTES_SQL = f"WITH {VOTES_CTE} SELECT seq, voter, color FROM v WHERE valid"

COLOR_COUNT_SQL = f"WITH {VOTES_CTE} SELECT color, CAST(count(*) AS BIGINT) AS n FROM v WHERE valid GROUP BY color"

WRITE_COUNTS_SQL = f"""
WITH {VOTES_CTE}, totals AS (SELECT color, count(*) AS n FROM v WHERE valid GROUP BY color)
SELECT color AS key, from_hex(lpad(hex(CAST(n AS BIGINT)), 16, '0')) AS value FROM totals
"""

VOTE_REJECTS_SQL = f"WITH {VOTES_CTE} SELECT seq, key, value FROM v WHERE NOT valid"

VOTES_PER_VOTER_SQL = f"WITH {VOTES_CTE} SELECT voter, CAST(count(*) AS BIGINT) AS n FROM v WHERE valid GROUP BY voter"

LATEST_VOTE_PER_VOTER_SQL = f"""
WITH {VOTES_CTE}, o AS (
  SELECT voter, color, row_number() OVER (PARTITION BY voter ORDER BY seq DESC) AS rn FROM v WHERE valid)
SELECT voter, color FROM o WHERE rn = 1
"""

CURRENT_FAVORITE_COUNT_SQL = f"""
WITH lv AS ({LATEST_VOTE_PER_VOTER_SQL})
SELECT color, CAST(count(*) AS BIGINT) AS n FROM lv GROUP BY color
"""

CURRENT_FAVORITE_COUNT_STREAM_SQL = f"""
WITH {VOTES_CTE},
colors AS (SELECT DISTINCT color FROM v WHERE valid),
o AS (SELECT voter, color, row_number() OVER (PARTITION BY voter ORDER BY seq DESC) AS rn FROM v WHERE valid),
cur AS (SELECT color, count(*) AS n FROM o WHERE rn = 1 GROUP BY color)
SELECT colors.color, CAST(COALESCE(cur.n, 0) AS BIGINT) AS n FROM colors LEFT JOIN cur USING (color)
"""

PER_RECORD_CHANGELOG_SQL = f"""
WITH {VOTES_CTE}
SELECT seq, color, CAST(row_number() OVER (PARTITION BY color ORDER BY seq) AS BIGINT) AS n FROM v WHERE valid
"""

TABLE_CHANGELOG_SQL = f"""
WITH {VOTES_CTE},
b AS (SELECT min(seq) AS lo, max(seq) AS hi FROM r),
g AS (SELECT CAST((3 * (CAST(seq AS HUGEINT) - lo)) // (hi - lo + 1) AS INTEGER) AS batch_id, color, count(*) AS c
      FROM v, b WHERE valid GROUP BY ALL)
SELECT batch_id, color, CAST(sum(c) OVER (PARTITION BY color ORDER BY batch_id) AS BIGINT) AS n FROM g
"""

COLOR_FAN_OUT_SQL = f"""
WITH {VOTES_CTE}, totals AS (SELECT color, CAST(count(*) AS BIGINT) AS n FROM v WHERE valid GROUP BY color)
SELECT 'records' AS sink, color, n FROM totals UNION ALL SELECT 'counts' AS sink, color, n FROM totals
"""

VOTE_REJECT_REASONS_SQL = f"""
WITH {VOTES_CTE},
why AS (SELECT CASE WHEN key IS NOT NULL THEN 'keyed'
                    WHEN value IS NULL THEN 'null value'
                    WHEN color IS NULL THEN 'no comma'
                    WHEN strpos(color, ',') > 0 THEN 'several commas'
                    WHEN color NOT IN ('red', 'green', 'blue') THEN 'color not allowed' END AS reason
        FROM v)
SELECT reason, CAST(count(*) AS BIGINT) AS n FROM why WHERE reason IS NOT NULL GROUP BY reason
"""

# Valid votes with their time: ``t(seq, ts, voter, color)``.
_TIMED_VOTES = f"""
{VOTES_CTE},
t AS (SELECT v.seq, s.ts, v.voter, v.color FROM v JOIN (SELECT DISTINCT seq, ts FROM vote_lines) s USING (seq) WHERE valid)
"""

DAILY_STANDINGS_SQL = f"""
WITH {_TIMED_VOTES},
days AS (SELECT CAST(unnest(generate_series(min(CAST(ts AS DATE)), max(CAST(ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM t),
cur AS (SELECT day, voter, arg_max(color, seq) AS color FROM days JOIN t ON CAST(ts AS DATE) <= day GROUP BY day, voter),
held AS (SELECT day, color, count(*) AS n FROM cur GROUP BY day, color)
SELECT day, color, CAST(COALESCE(n, 0) AS BIGINT) AS voters
FROM days CROSS JOIN (SELECT unnest(['red', 'green', 'blue']) AS color) LEFT JOIN held USING (day, color)
"""

VOTES_WITH_FAVORITE_SQL = f"""
WITH {_TIMED_VOTES}, f AS (SELECT DISTINCT seq, ts, key, value FROM favorite_log WHERE key IS NOT NULL),
m AS (SELECT t.seq, max(f.seq) AS latest FROM t JOIN f ON f.key = t.voter AND f.ts <= t.ts GROUP BY t.seq)
SELECT t.seq, t.voter, t.color, f.value AS favorite
FROM t LEFT JOIN m USING (seq) LEFT JOIN f ON f.seq = m.latest
"""
