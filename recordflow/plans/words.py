"""The word count job: raw text records to per-word totals and output records.

Records are read once per ``seq``, lower-cased, split at single spaces and
counted per word. The whole plan is built-in expressions: one scan, a
projection, ``posexplode`` and a hash aggregate with a map-side partial count,
so the only shuffle carries at most one row per (word, map task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.duckdb_fragments import lower_sql, tokens_sql
from recordflow.functions.text import lowercase, tokens
from recordflow.functions.times import utc_date
from recordflow.operators.records import filter_not_null, flat_map_values
from recordflow.sources.keyed_table import KeyedTable
from recordflow.sources.sinks import count_records, staged
from recordflow.sources.topics import distinct_records


def lowered_lines(records: DataFrame) -> DataFrame:
    """``seq, value`` with each distinct record's value lower-cased; nulls stay null."""
    return distinct_records(records, "value").select("seq", lowercase("value").alias("value"))


def line_tokens(records: DataFrame) -> DataFrame:
    """``seq, tokens``: each non-null record's lower-cased value split into its tokens."""
    lines = filter_not_null(distinct_records(records, "value"))
    return lines.select("seq", tokens(lowercase("value")).alias("tokens"))


def token_positions(records: DataFrame) -> DataFrame:
    """``seq, pos, word``: one row per token of each distinct non-null record, ``pos`` 0-based."""
    return line_token_positions(distinct_records(records, "value"))


def line_token_positions(lines: DataFrame) -> DataFrame:
    """``seq, pos, word`` for lines taken as given (one row per line, no de-duplication)."""
    split = filter_not_null(lines).select("seq", tokens(lowercase("value")).alias("value"))
    return flat_map_values(split, F.col("value"), value="word", position="pos").select(
        "seq", "pos", "word"
    )


def count_words(records: DataFrame) -> DataFrame:
    """``word, n``: occurrences of each word over all distinct non-null records."""
    return count_line_words(distinct_records(records, "value"))


def count_line_words(lines: DataFrame) -> DataFrame:
    """``word, n`` over lines taken as given (one row per line, no de-duplication)."""
    words = filter_not_null(lines).select(F.explode(tokens(lowercase("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _words_by(records: DataFrame, *by) -> DataFrame:
    """``n`` occurrences of each word per value of ``by``, columns of the records."""
    lines = distinct_records(records, "ts", "key", "value")
    words = filter_not_null(lines).select(*by, F.explode(tokens(lowercase("value"))).alias("word"))
    return words.groupBy(*words.columns).agg(F.count(F.lit(1)).alias("n"))


def feed_keywords(records: DataFrame) -> DataFrame:
    """``feed, word, n, feeds, score``: how characteristic each word is of each feed.

    A line's feed is its key; lines without one are left out. The score is ``n`` times
    the logarithm of the number of all feeds over ``feeds``, those with the word, so a
    word that every feed uses scores 0.
    """
    counts = staged(_words_by(records.filter(F.col("key").isNotNull()), F.col("key").alias("feed")), "feed-words")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("feeds"))
    all_feeds = counts.select("feed").distinct().count()
    return counts.join(spread, "word").select(
        "feed", "word", "n", "feeds", (F.col("n") * F.log(F.lit(all_feeds) / F.col("feeds"))).alias("score")
    )


def trending_words(records: DataFrame, most: int = 10) -> DataFrame:
    """``day, rank, word, n, before, score``: the words that occur most surprisingly often on each day.

    A word's share of the day is compared with its share of all days before by a
    log-likelihood ratio; only words whose share has grown count. The first day has
    nothing to compare with.
    """
    counts = staged(_words_by(records, utc_date("ts").alias("day")), "daily-words")
    earlier = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row per day.
    days = counts.groupBy("day").agg(F.sum("n").alias("_now"))
    days = days.withColumn("_past", F.sum("_now").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)))
    seen = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(days, "day")
    n, b, now, past = (F.col(c).cast("double") for c in ("n", "before", "_now", "_past"))
    expected = (n + b) / (now + past)
    part = n * F.log(n / (now * expected)) + F.when(b > 0, b * F.log(b / (past * expected))).otherwise(0.0)
    best = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    return (
        seen.filter(F.col("_past").isNotNull() & (n / now > b / past))
        .withColumn("score", 2 * part).withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= most).select("day", "rank", "word", "n", "before", "score")
    )


def word_count_records(counts: DataFrame) -> DataFrame:
    """Output records of the word count: ``key`` the word, ``value`` the count as 8 bytes."""
    return count_records(counts, "word")


def run_word_count(records: DataFrame, table: KeyedTable, out_dir: str) -> DataFrame:
    """Run the word count job end to end.

    Counts every token of ``records``, makes the counts the content of ``table``
    and publishes them as output records to ``out_dir``. Returns the counts read
    back from the table, so callers start from the written result and not from
    the raw input.
    """
    counts = table.replace(count_words(records))
    word_count_records(counts).write.mode("overwrite").parquet(out_dir)
    return counts


# Reference queries in DuckDB SQL over the raw ``text_lines`` table, used by
# the tests to check the Spark plans above.

_LINES = "SELECT DISTINCT seq, value FROM text_lines"

WORD_COUNT_SQL = f"""
WITH r AS ({_LINES}),
t AS (SELECT unnest({tokens_sql(lower_sql('value'))}) AS word FROM r WHERE value IS NOT NULL)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM t GROUP BY word
"""

WORD_COUNT_OUTPUT_RECORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word AS key, from_hex(lpad(hex(n), 16, '0')) AS value FROM c
"""

TOKEN_POSITIONS_SQL = f"""
WITH r AS ({_LINES}),
a AS (SELECT seq, {tokens_sql(lower_sql('value'))} AS toks FROM r WHERE value IS NOT NULL)
SELECT seq, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM a
"""

TOKENIZE_SQL = f"""
WITH r AS ({_LINES})
SELECT seq, {tokens_sql(lower_sql('value'))} AS tokens FROM r WHERE value IS NOT NULL
"""

LOWERCASE_SQL = f"""
WITH r AS ({_LINES})
SELECT seq, {lower_sql('value')} AS value FROM r
"""

WORD_COUNT_CHANGELOG_SQL = f"""
WITH r AS ({_LINES}),
b AS (SELECT min(seq) AS lo, max(seq) AS hi FROM r),
t AS (SELECT CAST((3 * (CAST(seq AS HUGEINT) - lo)) // (hi - lo + 1) AS INTEGER) AS batch_id,
             unnest({tokens_sql(lower_sql('value'))}) AS word
      FROM r, b WHERE value IS NOT NULL),
g AS (SELECT batch_id, word, count(*) AS c FROM t GROUP BY batch_id, word)
SELECT batch_id, word, CAST(sum(c) OVER (PARTITION BY word ORDER BY batch_id) AS BIGINT) AS n FROM g
"""

FEED_KEYWORDS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, key, value FROM text_lines WHERE key IS NOT NULL AND value IS NOT NULL),
t AS (SELECT key AS feed, unnest({tokens_sql(lower_sql('value'))}) AS word FROM r),
c AS (SELECT feed, word, count(*) AS n FROM t GROUP BY feed, word),
w AS (SELECT *, count(*) OVER (PARTITION BY word) AS feeds FROM c)
SELECT feed, word, n, feeds, n * ln((SELECT count(DISTINCT feed) FROM c) / feeds) AS score FROM w
"""

TRENDING_WORDS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, ts, value FROM text_lines WHERE value IS NOT NULL),
t AS (SELECT CAST(ts AS DATE) AS day, unnest({tokens_sql(lower_sql('value'))}) AS word FROM r),
c AS (SELECT day, word, count(*) AS n FROM t GROUP BY day, word),
d AS (SELECT day, sum(n) AS a, sum(sum(n)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
      FROM c GROUP BY day),
b AS (SELECT *, COALESCE(sum(n) OVER (PARTITION BY word ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
      FROM c JOIN d USING (day)),
s AS (SELECT *, (n + b) / (a + p) AS e FROM b WHERE p IS NOT NULL AND n / a > b / p),
k AS (SELECT *, 2 * (n * ln(n / (a * e)) + CASE WHEN b > 0 THEN b * ln(b / (p * e)) ELSE 0 END) AS score FROM s)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INTEGER) AS rank, word, n,
       CAST(b AS BIGINT) AS before, score
FROM k QUALIFY rank <= 10
"""
