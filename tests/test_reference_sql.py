"""Every batch and streaming job over the smallest scale's topics, against its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from recordflow.plans import balances, batch_jobs, statements, tables, votes, words
from recordflow.sources.topics import read_topic
from recordflow.streaming import cashflow, stream_jobs
from tests.reference import assert_same

BATCH = [
    (batch_jobs.movements_typed, balances.MOVEMENTS_TYPED_SQL),
    (batch_jobs.invalid_movements, balances.INVALID_MOVEMENTS_SQL),
    (batch_jobs.account_balance, balances.PARTITIONED_BALANCES_SQL),
    (batch_jobs.account_balance_quarantined, balances.QUARANTINED_BALANCES_SQL),
    (batch_jobs.account_balance_int32, balances.INT32_BALANCES_SQL),
    (batch_jobs.balance_newest_time, balances.NEWEST_TIME_BALANCES_SQL),
    (batch_jobs.fold_balances, balances.FOLDED_BALANCES_SQL),
    (batch_jobs.running_balance, balances.RUNNING_BALANCE_SQL),
    (batch_jobs.late_movements, balances.LATE_MOVEMENTS_SQL),
    (batch_jobs.sum_by_key, balances.SUM_BY_NAME_SQL),
    (batch_jobs.last_by_key, balances.LAST_TIME_BY_NAME_SQL),
    (batch_jobs.json_build, balances.BALANCE_RECORDS_SQL),
    (batch_jobs.publish_movements, balances.PUBLISHED_MOVEMENTS_SQL),
    (batch_jobs.movement_peek_count, balances.MOVEMENT_PEEK_COUNT_SQL),
    (batch_jobs.json_extract, balances.BALANCE_VALUES_SQL),
    (batch_jobs.balance_log_snapshot, balances.BALANCE_SNAPSHOT_SQL),
    (batch_jobs.balance_merge, balances.MERGED_BALANCES_SQL),
    (batch_jobs.favorite_history, tables.VALUE_PERIODS_SQL),
    (batch_jobs.favorite_standings_daily, votes.DAILY_STANDINGS_SQL),
    (batch_jobs.votes_with_favorite, votes.VOTES_WITH_FAVORITE_SQL),
    (batch_jobs.account_statement, statements.ACCOUNT_STATEMENT_SQL),
    (batch_jobs.restated_balances, statements.RESTATED_BALANCES_SQL),
    (batch_jobs.balance_reconciliation, statements.RECONCILIATION_SQL),
    (batch_jobs.overdraft_periods, statements.OVERDRAFT_PERIODS_SQL),
    (batch_jobs.feed_keywords, words.FEED_KEYWORDS_SQL),
    (batch_jobs.trending_words, words.TRENDING_WORDS_SQL),
    (batch_jobs.movement_fields, balances.MOVEMENT_FIELDS_SQL),
    (batch_jobs.topic_output_records, batch_jobs.TOPIC_OUTPUT_SQL),
    (batch_jobs.vote_rejects, votes.VOTE_REJECTS_SQL),
    (batch_jobs.vote_reject_reasons, votes.VOTE_REJECT_REASONS_SQL),
    (batch_jobs.invalid_movement_reasons, balances.INVALID_MOVEMENT_REASONS_SQL),
    (batch_jobs.color_votes, votes.COLOR_VOTES_SQL),
    (batch_jobs.color_count, votes.COLOR_COUNT_SQL),
    (batch_jobs.write_counts, votes.WRITE_COUNTS_SQL),
    (batch_jobs.votes_per_voter, votes.VOTES_PER_VOTER_SQL),
    (batch_jobs.latest_vote_per_voter, votes.LATEST_VOTE_PER_VOTER_SQL),
    (batch_jobs.current_favorite_count, votes.CURRENT_FAVORITE_COUNT_SQL),
    (batch_jobs.per_record_changelog, votes.PER_RECORD_CHANGELOG_SQL),
    (batch_jobs.latest_table, tables.LATEST_TABLE_SQL),
    (batch_jobs.favorite_color_counts, tables.FAVORITE_COLOR_COUNTS_SQL),
    (batch_jobs.word_count, words.WORD_COUNT_SQL),
    (batch_jobs.word_count_output_records, words.WORD_COUNT_OUTPUT_RECORDS_SQL),
    (batch_jobs.token_positions, words.TOKEN_POSITIONS_SQL),
    (batch_jobs.tokenize_lines, words.TOKENIZE_SQL),
    (batch_jobs.lowercase_lines, words.LOWERCASE_SQL),
    (batch_jobs.keep_with_comma, batch_jobs.VOTES_WITH_COMMA_SQL),
    (batch_jobs.keep_without_key, batch_jobs.VOTES_WITHOUT_KEY_SQL),
    (batch_jobs.keep_non_null, batch_jobs.VOTES_NOT_NULL_SQL),
    (batch_jobs.keep_without_comma, batch_jobs.VOTES_WITHOUT_COMMA_SQL),
    (batch_jobs.keep_allowed_colors, batch_jobs.ALLOWED_FAVORITES_SQL),
    (batch_jobs.writes_per_key, batch_jobs.WRITES_PER_KEY_SQL),
    (batch_jobs.writes_per_value, batch_jobs.WRITES_PER_VALUE_SQL),
    (batch_jobs.lowercase_votes, batch_jobs.LOWERCASE_VOTES_SQL),
    (batch_jobs.key_by_voter, batch_jobs.VOTES_BY_VOTER_SQL),
    (batch_jobs.voter_part, batch_jobs.VOTER_PART_SQL),
    (batch_jobs.color_part, batch_jobs.COLOR_PART_SQL),
]

STREAMING = [
    (stream_jobs.word_count_stream, words.WORD_COUNT_SQL),
    (stream_jobs.word_count_changelog, words.WORD_COUNT_CHANGELOG_SQL),
    (stream_jobs.resume_word_count, words.WORD_COUNT_SQL),
    (stream_jobs.materialized_counts, words.WORD_COUNT_SQL),
    (stream_jobs.table_changelog, votes.TABLE_CHANGELOG_SQL),
    (stream_jobs.color_fan_out_stream, votes.COLOR_FAN_OUT_SQL),
    (stream_jobs.current_favorite_count_stream, votes.CURRENT_FAVORITE_COUNT_STREAM_SQL),
    (stream_jobs.latest_table_changelog, tables.LATEST_TABLE_CHANGELOG_SQL),
    (stream_jobs.latest_table_upsert_stream, tables.LATEST_TABLE_SQL),
    (stream_jobs.balance_changelog, balances.BALANCE_CHANGELOG_SQL),
    (stream_jobs.account_balance_exactly_once, balances.EXACTLY_ONCE_BALANCES_SQL),
    (stream_jobs.resume_balance, balances.QUARANTINED_BALANCES_SQL),
    (stream_jobs.balance_upsert_stream, balances.MERGED_BALANCES_SQL),
    (stream_jobs.hourly_cashflow_stream, cashflow.HOURLY_CASHFLOW_SQL),
    (stream_jobs.ingest_movements_stream, balances.INGESTED_MOVEMENTS_SQL),
    (stream_jobs.ingest_raw_records, stream_jobs.LANDED_RECORDS_SQL),
    (stream_jobs.write_records, stream_jobs.WRITTEN_FAVORITES_SQL),
    (stream_jobs.read_records, stream_jobs.READ_MOVEMENTS_SQL),
]


@pytest.mark.parametrize("job, sql", BATCH, ids=[j.__name__ for j, _ in BATCH])
def test_batch_job(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job, sql", STREAMING, ids=[j.__name__ for j, _ in STREAMING])
def test_streaming_job(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


def test_strict_balance_fails_on_dirty_topic(spark, sf_small):
    with pytest.raises(Exception, match="invalid movement"):
        balances.balances(balances.strict_movements(read_topic(spark, sf_small, "movements"))).collect()
