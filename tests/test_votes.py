"""The color vote jobs on hand-built votes."""

from __future__ import annotations

from recordflow.plans import votes

VOTES = [
    (None, "Ana,RED"), (None, "bo,green"), (None, "ana,blue"), (None, ",green"), (None, "bo,green"),
    ("k", "cy,red"), ("", "cy,red"), (None, "cyred"), (None, "cy,x,red"), (None, "cy,red,"),
    (None, "cy,yellow"), (None, "cy, red"), (None, "cy,"), (None, None),
]


def vote_records(spark, rows=VOTES, copies=True):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    if copies:
        data += data[:3]  # at-least-once copies share their seq
    return spark.createDataFrame(data, "seq bigint, key string, value string")


def test_color_votes(spark):
    got = sorted((r.seq, r.voter, r.color) for r in votes.color_votes(vote_records(spark)).collect())
    assert got == [(0, "ana", "red"), (1, "bo", "green"), (2, "ana", "blue"), (3, "", "green"), (4, "bo", "green")]


def test_rejects_cover_the_rest(spark):
    rejected = {r.seq for r in votes.vote_rejects(vote_records(spark)).collect()}
    assert rejected == set(range(5, 14))


def test_color_count_counts_every_vote(spark):
    got = {r.color: r.n for r in votes.color_count(votes.color_votes(vote_records(spark))).collect()}
    assert got == {"red": 1, "green": 3, "blue": 1}


def test_per_record_changelog(spark):
    v = votes.color_votes(vote_records(spark))
    got = sorted((r.seq, r.color, r.n) for r in votes.per_record_changelog(v).collect())
    assert got == [(0, "red", 1), (1, "green", 1), (2, "blue", 1), (3, "green", 2), (4, "green", 3)]


def test_per_record_changelog_blocks_equal_one_window(spark):
    many = [(None, f"u{i % 7},{('red', 'green', 'blue')[i % 3 if i % 5 else 0]}") for i in range(300)]
    v = votes.color_votes(vote_records(spark, many, copies=False))
    blocked = sorted(votes.per_record_changelog(v, rows_per_block=16).collect())
    plain = sorted(votes.per_record_changelog_window(v).collect())
    assert blocked == plain


def test_current_favorites(spark):
    v = votes.color_votes(vote_records(spark))
    latest = {r.voter: r.color for r in votes.latest_vote_per_voter(v).collect()}
    assert latest == {"ana": "blue", "bo": "green", "": "green"}
    assert {r.color: r.n for r in votes.current_favorite_count(v).collect()} == {"blue": 1, "green": 2}


def test_count_records_are_eight_big_endian_bytes(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 258), ("c", -1), ("d", 2**40)], "color string, n bigint")
    got = {r.key: bytes(r.value) for r in votes.color_count_records(counts).collect()}
    for key, n in [("a", 1), ("b", 258), ("c", -1), ("d", 2**40)]:
        assert got[key] == n.to_bytes(8, "big", signed=True)


def test_reject_reasons(spark):
    got = {r.reason: r.n for r in votes.vote_reject_reasons(vote_records(spark)).collect()}
    assert got == {"keyed": 2, "no comma": 1, "several commas": 2, "color not allowed": 3, "null value": 1}
