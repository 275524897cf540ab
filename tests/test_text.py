"""Lower-casing and tokenizing: golden cases and a brute-force check over a whole table."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordflow.functions.text import after_first, before_first, lowercase, tokens
from recordflow.plans import words
from recordflow.sources.topics import read_topic


def plain_tokens(line: str) -> list[str]:
    """Tokens as a split at single spaces that drops trailing empty pieces, written plainly."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_golden_word_count(spark):
    lines = ["Hello Spark hello", "a  b", " a", "b  ", "", "  ", "a\tb", "Spark, \n", None]
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)], "seq bigint, key string, value string")
    got = {r.word: r.n for r in words.count_words(df).collect()}
    assert got == {"hello": 2, "spark": 1, "a": 2, "b": 2, "": 3, "a\tb": 1, "spark,": 1, "\n": 1}


def test_token_edge_cases(spark):
    cases = ["", "   ", " a  b ", "a", "a \n", "x\t y", None]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [r.t for r in df.select(tokens("v").alias("t")).collect()]
    assert got == [plain_tokens(c) if c is not None else None for c in cases]


def test_lowercase_special_letters(spark):
    cases = ["ΟΔΟΣ", "ΟΔΟΣ ΚΑΙ", "ΣΑ", "Σ", "ΑΣ.", "ΑΣΑ", "İstanbul", "ǅ", "ÀÉÎ", "ΑΣ'Α", None]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [r.l for r in df.select(lowercase("v").alias("l")).collect()]
    assert got == [c.lower() if c is not None else None for c in cases]


def test_lowercase_and_tokens_match_plain_python_over_whole_table(spark, sf_small):
    raw = read_topic(spark, sf_small, "text_lines")
    got = {r.seq: (r.low, r.toks) for r in raw.select(
        "seq", lowercase("value").alias("low"), tokens(lowercase("value")).alias("toks")).collect()}
    for r in raw.select("seq", "value").collect():
        low = None if r.value is None else r.value.lower()
        assert got[r.seq][0] == low
        assert got[r.seq][1] == (None if low is None else plain_tokens(low))


def test_delimiters(spark):
    cases = ["u,red", "u,x,red", "u,red,", ",red", "u,", "nocomma"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    rows = df.select(before_first("v").alias("b"), after_first("v").alias("a")).collect()
    assert [(r.b, r.a) for r in rows] == [
        ("u", "red"), ("u", "x,red"), ("u", "red,"), ("", "red"), ("u", ""), ("nocomma", None)
    ]
