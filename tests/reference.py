"""Running DuckDB reference SQL over the topic tables and comparing row multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ("movements", "text_lines", "vote_lines", "favorite_log", "balance_log", "partitioned_movements")


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return float(f"{v:.10g}")  # logarithms may differ in the last digits
    if isinstance(v, list):
        return tuple(v)
    return v


def sql_rows(sf_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def df_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def assert_same(df, sf_dir: str, sql: str) -> None:
    got, want = df_rows(df), sql_rows(sf_dir, sql)
    only_got, only_want = list((got - want).elements()), list((want - got).elements())
    assert not only_got and not only_want, (
        f"{len(only_got)} rows only from Spark, e.g. {only_got[:3]}; "
        f"{len(only_want)} only from SQL, e.g. {only_want[:3]}"
    )
