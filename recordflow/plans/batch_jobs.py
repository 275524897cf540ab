"""Ready-to-run batch jobs over a folder of topic exports.

Each function takes a session and ``root``, the folder holding one Parquet
export per topic (``movements``, ``text_lines``, ``vote_lines``,
``favorite_log``, ``balance_log``), and returns its result as a DataFrame.
Jobs that publish or land output write it below a fresh run folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.duckdb_fragments import lower_sql
from recordflow.functions.jsonfields import drop_field, with_movement_fields
from recordflow.functions.text import ALLOWED_COLORS, after_first, before_first, lowercase
from recordflow.operators import aggregates, records as rec
from recordflow.operators.fold import (
    BALANCE_INITIAL,
    BALANCE_ZERO,
    balance_combine,
    balance_step,
    fold_by_key,
)
from recordflow.plans import balances as bal
from recordflow.plans import names, statements, tables, votes, words
from recordflow.sources.keyed_table import KeyedTable
from recordflow.sources.sinks import for_topic, read_topics, save_table, write_to_topics
from recordflow.sources.topics import distinct_records, read_partitioned_topic, read_topic
from recordflow.sources.workspace import named_folder, run_folder


def _topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_topic(spark, root, name)


def _distinct(spark: SparkSession, root: str, name: str) -> DataFrame:
    return distinct_records(_topic(spark, root, name), "key", "value")


# --- word count ------------------------------------------------------------


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count every token of all text lines; publish the counts and keep them as the table ``word_counts``."""
    return words.run_word_count(
        _topic(spark, root, "text_lines"), word_counts_table(spark), f"{run_folder(spark, 'word_count')}/output"
    )


def word_counts_table(spark: SparkSession) -> KeyedTable:
    """The counts of the last word count run, which any session reads by this name."""
    return KeyedTable(spark, named_folder(spark, "word_counts"), "word string, n bigint")


def word_count_output_records(spark: SparkSession, root: str) -> DataFrame:
    """The word count's output records: key the word, value the count as 8 bytes."""
    return words.word_count_records(words.count_words(_topic(spark, root, "text_lines")))


def token_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every text line with its 0-based position."""
    return words.token_positions(_topic(spark, root, "text_lines"))


def lowercase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each text line lower-cased independent of the machine's locale."""
    return words.lowered_lines(_topic(spark, root, "text_lines"))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each non-null text line as its list of tokens."""
    return words.line_tokens(_topic(spark, root, "text_lines"))


def feed_keywords(spark: SparkSession, root: str) -> DataFrame:
    """How characteristic each word is of each text feed."""
    return words.feed_keywords(_topic(spark, root, "text_lines"))


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """Each day's ten most surprisingly frequent words."""
    return words.trending_words(_topic(spark, root, "text_lines"))


# --- record operators over the vote and favorite logs -----------------------


def keep_with_comma(spark: SparkSession, root: str) -> DataFrame:
    """Vote records whose value holds a comma."""
    return rec.filter_contains(_distinct(spark, root, "vote_lines"))


def keep_without_key(spark: SparkSession, root: str) -> DataFrame:
    """Vote records that arrive without a key."""
    return rec.filter_null_key(_distinct(spark, root, "vote_lines"))


def keep_non_null(spark: SparkSession, root: str) -> DataFrame:
    """Vote records whose value is not null."""
    return rec.filter_not_null(_distinct(spark, root, "vote_lines"))


def keep_without_comma(spark: SparkSession, root: str) -> DataFrame:
    """Vote records whose value holds no comma."""
    return rec.filter_not_contains(_distinct(spark, root, "vote_lines"))


def keep_allowed_colors(spark: SparkSession, root: str) -> DataFrame:
    """Favorite log records whose value is exactly an allowed color."""
    return rec.filter_in_list(_distinct(spark, root, "favorite_log"), ALLOWED_COLORS)


def lowercase_votes(spark: SparkSession, root: str) -> DataFrame:
    """Non-null vote records with their value lower-cased, key kept."""
    recs = rec.filter_not_null(_distinct(spark, root, "vote_lines"))
    return rec.map_values(recs, lowercase("value"))


def key_by_voter(spark: SparkSession, root: str) -> DataFrame:
    """Vote records holding a comma, re-keyed by their lower-cased voter part."""
    recs = rec.filter_contains(_distinct(spark, root, "vote_lines"))
    return rec.select_key(recs, before_first(lowercase("value")))


def voter_part(spark: SparkSession, root: str) -> DataFrame:
    """Text before the first comma of each vote line holding one."""
    recs = rec.filter_contains(_distinct(spark, root, "vote_lines"))
    return recs.select("seq", before_first("value").alias("part"))


def color_part(spark: SparkSession, root: str) -> DataFrame:
    """All text after the first comma of each vote line holding one."""
    recs = rec.filter_contains(_distinct(spark, root, "vote_lines"))
    return recs.select("seq", after_first("value").alias("part"))


def writes_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Favorite log records per key, null keys and null values skipped."""
    return aggregates.count_by_key(_distinct(spark, root, "favorite_log"))


def writes_per_value(spark: SparkSession, root: str) -> DataFrame:
    """Favorite log records per value, whatever the key."""
    return aggregates.count_by_value(_distinct(spark, root, "favorite_log"), F.col("value"), "value")


# --- color votes -------------------------------------------------------------


def color_votes(spark: SparkSession, root: str) -> DataFrame:
    """Valid votes as ``seq, voter, color``, also published keyed by voter."""
    out = run_folder(spark, "color_votes")
    valid = save_table(votes.color_votes(_topic(spark, root, "vote_lines")), f"{out}/votes")
    votes.user_color_records(valid).write.mode("overwrite").parquet(f"{out}/user_color")
    return valid


def color_count(spark: SparkSession, root: str) -> DataFrame:
    """Valid votes per color, every repeat counted; also published as count records."""
    out = run_folder(spark, "color_count")
    counts = save_table(votes.color_count(votes.color_votes(_topic(spark, root, "vote_lines"))), f"{out}/counts")
    votes.color_count_records(counts).write.mode("overwrite").parquet(f"{out}/output")
    return counts


def write_counts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the color counts as records with 8-byte values and return the sink read back."""
    out = run_folder(spark, "color_count_output")
    counts = votes.color_count(votes.color_votes(_topic(spark, root, "vote_lines")))
    return save_table(votes.color_count_records(counts), out)


def vote_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw vote records that are not valid votes."""
    return votes.vote_rejects(_topic(spark, root, "vote_lines"))


def vote_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rejected vote records counted per first failing rule."""
    return votes.vote_reject_reasons(_topic(spark, root, "vote_lines"))


def votes_per_voter(spark: SparkSession, root: str) -> DataFrame:
    """Valid votes per voter."""
    return votes.votes_per_voter(votes.color_votes(_topic(spark, root, "vote_lines")))


def latest_vote_per_voter(spark: SparkSession, root: str) -> DataFrame:
    """Each voter's current color."""
    return votes.latest_vote_per_voter(votes.color_votes(_topic(spark, root, "vote_lines")))


def current_favorite_count(spark: SparkSession, root: str) -> DataFrame:
    """Voters per current color."""
    return votes.current_favorite_count(votes.color_votes(_topic(spark, root, "vote_lines")))


def per_record_changelog(spark: SparkSession, root: str) -> DataFrame:
    """After each valid vote, its color's count so far."""
    valid = votes.color_votes(_topic(spark, root, "vote_lines")).select("seq", "color")
    return votes.per_record_changelog(save_table(valid, f"{run_folder(spark, 'per_record_changelog')}/votes"))


def favorite_standings_daily(spark: SparkSession, root: str) -> DataFrame:
    """Voters per current color at the end of every day."""
    return votes.daily_standings(votes.color_votes(_topic(spark, root, "vote_lines"), columns=["ts"]))


def votes_with_favorite(spark: SparkSession, root: str) -> DataFrame:
    """Each valid vote with the favorite its voter had saved at that moment."""
    valid = votes.color_votes(_topic(spark, root, "vote_lines"), columns=["ts"])
    return votes.votes_with_favorite(valid, _topic(spark, root, "favorite_log"))


# --- keyed tables -------------------------------------------------------------


def latest_table(spark: SparkSession, root: str) -> DataFrame:
    """The favorite log read as a table."""
    return tables.latest_table(_topic(spark, root, "favorite_log"))


def favorite_history(spark: SparkSession, root: str) -> DataFrame:
    """Which favorite each user held from when until when."""
    return tables.value_periods(_topic(spark, root, "favorite_log"))


def favorite_color_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keys per current value of the favorite log table."""
    return tables.value_counts(tables.latest_table(_topic(spark, root, "favorite_log")))


def balance_log_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The published balance log read as a table of balances."""
    return bal.balance_snapshot(_topic(spark, root, "balance_log"))


def json_extract(spark: SparkSession, root: str) -> DataFrame:
    """Amount and time read from each non-delete balance log value, with a validity flag."""
    return bal.extract_balance_values(_topic(spark, root, "balance_log"))


def balance_merge(spark: SparkSession, root: str) -> DataFrame:
    """The published balances as a table, with new movements added to it in place."""
    table = KeyedTable(spark, run_folder(spark, "balance_table"), "name string, amount bigint, time string")
    bal.load_balances(table, _topic(spark, root, "balance_log"))
    bal.merge_balances(table, bal.valid_movements(_topic(spark, root, "movements")))
    return table.read()


# --- balances -------------------------------------------------------------------


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return bal.valid_movements(_topic(spark, root, "movements"))


def _landed(spark: SparkSession, root: str, job: str, *columns: str) -> DataFrame:
    """The valid movements written once as a typed table, for jobs that go over them several times.

    ``columns`` are further ones of the records to keep.
    """
    typed = bal.valid_movements(_topic(spark, root, "movements"), *columns)
    return save_table(typed, f"{run_folder(spark, job)}/movements")


def movements_typed(spark: SparkSession, root: str) -> DataFrame:
    """Movements parsed once into a typed table with a validity flag; written and read back."""
    typed = bal.typed_movements(_topic(spark, root, "movements"))
    return save_table(typed, run_folder(spark, "movements_typed"))


def invalid_movements(spark: SparkSession, root: str) -> DataFrame:
    """Movement records that break the JSON field rules."""
    return bal.invalid_movements(_topic(spark, root, "movements"))


def movement_fields(spark: SparkSession, root: str) -> DataFrame:
    """Which fields movement records carry, with which JSON types and since when."""
    return bal.movement_fields(_topic(spark, root, "movements"))


def similar_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose names differ only in case, outer spaces or a single typing error."""
    return names.similar_names(bal.balances(_valid(spark, root)))


def invalid_movement_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Invalid movement records counted per first failing rule."""
    return bal.invalid_movement_reasons(_topic(spark, root, "movements"))


def account_balance(spark: SparkSession, root: str) -> DataFrame:
    """Balances over the movements of all partitions, failing on any invalid one; publishes balance records."""
    b = bal.balances(bal.strict_movements(read_partitioned_topic(spark, root, "partitioned_movements")))
    out = run_folder(spark, "account_balance")
    result = save_table(b, f"{out}/balances")
    bal.balance_records(result).write.mode("overwrite").parquet(f"{out}/output")
    return result


def account_balance_quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Balances over valid movements, invalid records written to a quarantine table."""
    out = run_folder(spark, "account_balance")
    checked = save_table(bal.checked_movements(_topic(spark, root, "movements")), f"{out}/checked")
    checked.filter(~F.col("valid")).select("seq", "key", "value").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    valid = checked.filter("valid").select("seq", "name", "amount", "time")
    result = save_table(bal.balances(valid), f"{out}/balances")
    bal.balance_records(result).write.mode("overwrite").parquet(f"{out}/output")
    return result


def account_balance_int32(spark: SparkSession, root: str) -> DataFrame:
    """Balances with 32-bit wrap-around totals."""
    return bal.balances_int32(_valid(spark, root))


def balance_newest_time(spark: SparkSession, root: str) -> DataFrame:
    """Balances with the newest parsed movement time."""
    return bal.balances_newest_time(_valid(spark, root))


def sum_by_key(spark: SparkSession, root: str) -> DataFrame:
    """64-bit total of valid movement amounts per account."""
    return aggregates.sum_by_key(_valid(spark, root), "name", "amount")


def last_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Time text of each account's last-arrived valid movement."""
    return aggregates.last_by_key(_valid(spark, root), "name", "time")


def json_build(spark: SparkSession, root: str) -> DataFrame:
    """Each account's balance record: key the name, value JSON with amount and time."""
    return bal.balance_records(bal.balances(_valid(spark, root)))


def publish_movements(spark: SparkSession, root: str) -> DataFrame:
    """Valid movements published as canonical null-keyed JSON records; the sink read back."""
    published = bal.publish_records(_valid(spark, root))
    return save_table(published, run_folder(spark, "movements_out"))


def fold_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each account's JSON state folded over its valid movements in arrival order."""
    return fold_by_key(
        _landed(spark, root, "folded_balances"), "name", ["amount", "time"], BALANCE_ZERO, balance_step,
        balance_combine, BALANCE_INITIAL,
    )


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each valid movement with its account's balance right after it."""
    return bal.running_balance(_landed(spark, root, "running_balance"))


def late_movements(spark: SparkSession, root: str) -> DataFrame:
    """Valid movements older than a time already seen for their account."""
    return bal.late_movements(_landed(spark, root, "late_movements"))


def account_statement(spark: SparkSession, root: str) -> DataFrame:
    """Opening balance, deposits, withdrawals and closing balance per account and day."""
    return statements.account_statement(bal.valid_movements(_topic(spark, root, "movements"), "ts"))


def restated_balances(spark: SparkSession, root: str) -> DataFrame:
    """Daily closing balances as reported, and with late movements on the day they happened."""
    return statements.restated_balances(bal.valid_movements(_topic(spark, root, "movements"), "ts"))


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Published balances against the sums of the movements that had arrived by then."""
    snapshot = bal.balance_snapshot(_topic(spark, root, "balance_log"), "ts")
    return statements.reconcile_balances(snapshot, _landed(spark, root, "reconciliation", "ts"))


def overdraft_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which an account's balance was below zero."""
    return statements.overdraft_periods(_landed(spark, root, "overdrafts", "ts"))


def movement_drop_name(spark: SparkSession, root: str) -> DataFrame:
    """Valid movements re-keyed by Name, with Name removed from the JSON."""
    return bal.drop_name(_topic(spark, root, "movements"))


def movement_peek_count(spark: SparkSession, root: str) -> DataFrame:
    """Records read and valid records passing the re-keying step, observed while the job runs.

    The re-keying job runs once and writes its output; the two counts are an
    observation on its input, so no second pass over the movements is made.
    """
    recs = distinct_records(_topic(spark, root, "movements"), "value")
    typed = with_movement_fields(recs)
    observed, obs = rec.peek(
        typed, "movement_peek",
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("valid"),
    )
    rekeyed = observed.filter("valid").select(
        "seq", F.col("name").alias("key"), drop_field("value", "Name").alias("value")
    )
    rekeyed.write.mode("overwrite").parquet(run_folder(spark, "rekeyed_movements"))
    metrics = obs.get
    return spark.createDataFrame(
        [(int(metrics["records"]), int(metrics["valid"]))], "records bigint, valid bigint"
    )


# --- output topics -------------------------------------------------------------


def topic_output_records(spark: SparkSession, root: str) -> DataFrame:
    """``topic, key, value``: the results of the three jobs sent to their output topics, read back.

    The balances are sent last, in a write of their own: an invalid movement fails
    them and leaves the other topics as they should be.
    """
    out = run_folder(spark, "topics")
    valid = votes.color_votes(_topic(spark, root, "vote_lines"))
    results = {
        "word-count-output": words.word_count_records(words.count_words(_topic(spark, root, "text_lines"))),
        "userColor": votes.user_color_records(valid),
        "colorCountOutput": votes.color_count_records(votes.color_count(valid)),
    }
    write_to_topics(reduce(DataFrame.unionByName, (for_topic(r, topic) for topic, r in results.items())), out)
    movements = read_partitioned_topic(spark, root, "partitioned_movements")
    balance_output = bal.balance_records(bal.balances(bal.strict_movements(movements)))
    write_to_topics(for_topic(balance_output, "AccountBalance"), out)
    return read_topics(spark, out)


# Reference queries in DuckDB SQL over the raw topic tables for the record
# operators above, used by the tests to check their Spark plans.

VOTES_WITH_COMMA_SQL = "SELECT DISTINCT seq, key, value FROM vote_lines WHERE strpos(value, ',') > 0"

VOTES_WITHOUT_KEY_SQL = "SELECT DISTINCT seq, key, value FROM vote_lines WHERE key IS NULL"

VOTES_NOT_NULL_SQL = "SELECT DISTINCT seq, key, value FROM vote_lines WHERE value IS NOT NULL"

VOTES_WITHOUT_COMMA_SQL = "SELECT DISTINCT seq, key, value FROM vote_lines WHERE strpos(value, ',') = 0"

ALLOWED_FAVORITES_SQL = (
    "SELECT DISTINCT seq, key, value FROM favorite_log WHERE value IN ('red', 'green', 'blue')"
)

WRITES_PER_KEY_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT seq, key, value FROM favorite_log) WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

WRITES_PER_VALUE_SQL = """
SELECT value, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT seq, key, value FROM favorite_log) WHERE value IS NOT NULL GROUP BY value
"""

LOWERCASE_VOTES_SQL = f"""
SELECT seq, key, {lower_sql('value')} AS value
FROM (SELECT DISTINCT seq, key, value FROM vote_lines) WHERE value IS NOT NULL
"""

VOTES_BY_VOTER_SQL = f"""
SELECT seq, {lower_sql("split_part(value, ',', 1)")} AS key, value
FROM ({VOTES_WITH_COMMA_SQL})
"""

VOTER_PART_SQL = f"SELECT seq, split_part(value, ',', 1) AS part FROM ({VOTES_WITH_COMMA_SQL})"

COLOR_PART_SQL = f"SELECT seq, substr(value, strpos(value, ',') + 1) AS part FROM ({VOTES_WITH_COMMA_SQL})"

TOPIC_OUTPUT_SQL = f"""
SELECT 'word-count-output' AS topic, encode(key) AS key, value FROM ({words.WORD_COUNT_OUTPUT_RECORDS_SQL})
UNION ALL SELECT 'userColor', encode(voter), encode(color) FROM ({votes.COLOR_VOTES_SQL})
UNION ALL SELECT 'colorCountOutput', encode(key), value FROM ({votes.WRITE_COUNTS_SQL})
UNION ALL SELECT 'AccountBalance', encode(name), encode(CAST(json_object('amount', amount, 'time', time) AS VARCHAR))
          FROM ({bal.PARTITIONED_BALANCES_SQL})
"""
