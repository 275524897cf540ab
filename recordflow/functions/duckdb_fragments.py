"""DuckDB SQL fragments restating the record rules, for reference queries in tests.

They state independently, in plain SQL over the raw topic tables, what the
Spark expressions compute: the locale-independent lower-casing, the token
split, the vote rules and the movement JSON rules. Each plan module builds
its reference queries from them.
"""

from __future__ import annotations

# Letters with case, and characters case mapping looks through, as RE2 classes
# inside a SQL string literal (the apostrophe doubled).
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:\x{00B7}\x{00AD}\x{2019}"


def lower_sql(v: str) -> str:
    """Lower-case ``v`` as the jobs do: a word-final capital sigma becomes ς and a
    dotted capital I becomes i followed by U+0307."""
    sigma = (
        f"regexp_replace({v}, '([{_CASED}][{_IGNORABLE}]*)Σ([{_IGNORABLE}]*(?:[^{_CASED}{_IGNORABLE}]|$))', "
        f"'\\1ς\\2', 'g')"
    )
    return f"lower(replace({sigma}, 'İ', 'i' || chr(775)))"


def tokens_sql(v: str) -> str:
    """Tokens of ``v`` split at single spaces, trailing empty pieces dropped."""
    return (
        f"CASE WHEN {v} <> '' AND rtrim({v}, ' ') = '' THEN CAST([] AS VARCHAR[]) "
        f"ELSE string_split(rtrim({v}, ' '), ' ') END"
    )


# Distinct vote records with their lower-cased value and validity.
VOTES_CTE = f"""
r AS (SELECT DISTINCT seq, key, value FROM vote_lines),
l AS (SELECT seq, key, value, {lower_sql('value')} AS low FROM r),
c AS (SELECT seq, key, value, low,
             CASE WHEN strpos(low, ',') > 0 THEN substr(low, strpos(low, ',') + 1) END AS color
      FROM l),
v AS (SELECT seq, key, value, split_part(low, ',', 1) AS voter, color,
             COALESCE(key IS NULL AND value IS NOT NULL AND strpos(color, ',') = 0
                      AND color IN ('red', 'green', 'blue'), false) AS valid
      FROM c)
"""

def json_records_cte(table: str = "movements", with_name: bool = True) -> str:
    """CTEs ending in ``m(seq, key, value, valid, name, amount, time)``: the distinct
    records of ``table`` with the movement JSON rules applied (``Name`` left out of
    the rules, and null, when ``with_name`` is false)."""
    name_ok = "tn = 'VARCHAR' AND " if with_name else ""
    return f"""
r AS (SELECT DISTINCT seq, key, value FROM {table}),
j AS (SELECT seq, key, value, CASE WHEN json_valid(value) THEN value END AS js FROM r),
o AS (SELECT seq, key, value, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS jo FROM j),
d AS (SELECT seq, key, value,
             CASE WHEN len(json_keys(jo)) = len(list_distinct(json_keys(jo))) THEN jo END AS jv
      FROM o),
t AS (SELECT seq, key, value, jv,
             json_type(jv, '$."Name"') AS tn,
             json_type(jv, '$."amount"') AS ta,
             json_type(jv, '$."time"') AS tt
      FROM d),
a AS (SELECT seq, key, value, jv, tn, tt,
             CASE WHEN ta IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                    THEN TRY_CAST(trunc(TRY_CAST(json_extract(jv, '$."amount"') AS DOUBLE)) AS HUGEINT)
                  WHEN ta = 'VARCHAR' AND regexp_full_match(json_extract_string(jv, '$."amount"'), '-?[0-9]+')
                    THEN TRY_CAST(json_extract_string(jv, '$."amount"') AS HUGEINT)
             END AS amt
      FROM t),
m AS (SELECT seq, key, value, valid,
             CASE WHEN valid THEN {"json_extract_string(jv, '$.\"Name\"')" if with_name else "NULL"} END AS name,
             CASE WHEN valid THEN CAST(amt AS BIGINT) END AS amount,
             CASE WHEN valid THEN json_extract_string(jv, '$."time"') END AS time
      FROM (SELECT *, COALESCE(jv IS NOT NULL AND {name_ok}tt = 'VARCHAR'
                               AND amt BETWEEN -2147483648 AND 2147483647, false) AS valid FROM a))
"""


# Distinct movement records with their validity and decoded fields.
MOVEMENTS_CTE = json_records_cte()

# A parsed local date-time text, or null: yyyy-MM-ddTHH:mm[:ss[.f{1,9}]] with a real
# date and a time of day before 24:00, digits beyond microseconds dropped.
def local_time_sql(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?') "
        f"AND substr({t}, 12, 2) < '24' "
        f"THEN TRY_CAST(regexp_replace(replace({t}, 'T', ' '), '(\\.[0-9]{{6}})[0-9]+$', '\\1') AS TIMESTAMP) END"
    )
