"""Strict reading and writing of JSON record values, entirely in Spark expressions.

Movement values are ``{"Name": string, "amount": integer, "time": string}``.
A value is accepted only when it is one standard JSON object (double quotes,
no top-level name twice, nothing after it) whose required fields have the
right JSON types:

* ``Name`` and ``time`` are JSON strings (escapes decoded);
* ``amount`` is a JSON number, truncated toward zero, or a string of an
  optional minus and ASCII digits; either way within the signed 32-bit range.

Field names are case-sensitive and other fields are ignored.

``try_parse_json`` rejects single quotes, trailing commas and other
non-standard text, but it stops after the first value and so ignores text
after it. Two wrappings make the check exact: ``[v]`` must parse as an array of
exactly one object, which rules out anything after the object except a closing
``]``; and ``{"":v}`` must parse, which rules out that ``]``. The second parse
only runs for the rare values holding a ``]``. Names may repeat inside nested
fields, so the parser accepts repeated names and the top level is tested apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def allow_repeated_names(spark: SparkSession) -> None:
    """Let the session's JSON parser accept names that repeat inside an object."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(value: Column | str) -> Column:
    """The value as a variant object, or null unless it is exactly one standard JSON object.

    The session must allow repeated names in variants (see :func:`allow_repeated_names`).
    """
    v = _col(value)
    wrapped = F.try_parse_json(F.concat(F.lit("["), v, F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    one_element = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    is_object = F.schema_of_variant(first).startswith("OBJECT")
    no_tail = F.when(
        F.instr(v, "]") > 0,
        F.try_parse_json(F.concat(F.lit('{"":'), v, F.lit("}"))).isNotNull(),
    ).otherwise(F.lit(True))
    names = F.json_object_keys(v)
    no_repeat = F.size(names) == F.size(F.array_distinct(names))
    return F.when(wrapped.isNotNull() & one_element & is_object & no_tail & no_repeat, first)


def json_type(obj: Column, field: str) -> Column:
    """Variant type name of a top-level field (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``...)."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{field}", "variant"))


def json_string(obj: Column, field: str) -> Column:
    """A top-level field that must be a JSON string; null otherwise."""
    return F.when(json_type(obj, field) == "STRING", F.try_variant_get(obj, f"$.{field}", "string"))


def json_int32(obj: Column, field: str) -> Column:
    """A top-level field read as a movement or balance amount, as bigint.

    A JSON number is truncated toward zero; a JSON string must be an optional
    minus and ASCII digits. The result must lie in the signed 32-bit range;
    anything else gives null.
    """
    t = json_type(obj, field)
    number = F.try_variant_get(obj, f"$.{field}", "bigint")
    is_number = (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    from_number = F.when(is_number & number.between(INT32_MIN, INT32_MAX), number)
    text = F.try_variant_get(obj, f"$.{field}", "string")
    parsed = F.when((t == "STRING") & text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
    from_text = F.when(parsed.between(INT32_MIN, INT32_MAX), parsed)
    return F.coalesce(from_number, from_text)


def json_integer(obj: Column, field: str) -> Column:
    """A top-level field that must be a JSON integer (no fraction, no string), as bigint."""
    return F.when(json_type(obj, field) == "BIGINT", F.try_variant_get(obj, f"$.{field}", "bigint"))


def balance_json(amount: Column | str, time: Column | str) -> Column:
    """The published balance value ``{"amount": <integer>, "time": <string>}``."""
    return F.to_json(F.struct(_col(amount).cast("bigint").alias("amount"), _col(time).alias("time")))


def movement_json(name: Column | str, amount: Column | str, time: Column | str) -> Column:
    """A movement value with exactly the fields ``Name``, ``amount``, ``time`` in that order."""
    return F.to_json(
        F.struct(
            _col(name).alias("Name"),
            _col(amount).cast("bigint").alias("amount"),
            _col(time).alias("time"),
        )
    )


def drop_field(value: Column | str, field: str) -> Column:
    """Remove one top-level field from a JSON object, keeping every other field as sent.

    Fields are read as variants, so numbers, strings and nested objects keep
    their JSON form instead of being converted.
    """
    fields = F.from_json(_col(value), "map<string,variant>")
    return F.to_json(F.map_filter(fields, lambda k, _: k != F.lit(field)))


# Field readers of the two record shapes, in output order.
MOVEMENT_READERS: dict[str, Callable[[Column, str], Column]] = {
    "name": lambda obj, _: json_string(obj, "Name"),
    "amount": json_int32,
    "time": json_string,
}
BALANCE_READERS: dict[str, Callable[[Column, str], Column]] = {"amount": json_int32, "time": json_string}
BALANCE_STATE_READERS: dict[str, Callable[[Column, str], Column]] = {
    "amount": json_integer,
    "time": json_string,
}


def with_json_fields(
    df: DataFrame,
    readers: dict[str, Callable[[Column, str], Column]],
    value: str = "value",
    valid: str | None = "valid",
) -> DataFrame:
    """Add one column per reader, holding its field of the JSON object in ``value``,
    and ``valid``; every field is null unless all of them were read.

    The value is parsed once per row and each field read once. The parse is
    a projection referenced several times, which the optimizer keeps as its
    own step; the field reads come out of a one-element ``inline``, so a later
    filter on ``valid`` or a field stays above them instead of being pushed
    down with the whole parse copied into its condition. Both keep the
    generated code small enough for the JVM to compile.
    """
    allow_repeated_names(df.sparkSession)
    obj = "_json_obj"
    staged = df.withColumn(obj, json_object(value))
    raw = {f: f"_json_{f}" for f in readers}
    fields = F.struct(*[read(F.col(obj), f).alias(raw[f]) for f, read in readers.items()])
    staged = staged.select(*df.columns, F.inline(F.array(fields)))
    ok = F.lit(True)
    for f in readers:
        ok = ok & F.col(raw[f]).isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    rest = [c for c in df.columns if c not in readers and c != valid]
    out = [F.when(ok, F.col(raw[f])).alias(f) for f in readers]
    if valid:
        out.insert(0, ok.alias(valid))
    return staged.select(*rest, *out)


def with_movement_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``valid, name, amount, time`` read from movement values."""
    return with_json_fields(df, MOVEMENT_READERS, value)


def with_balance_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``valid, amount, time`` read from published balance values."""
    return with_json_fields(df, BALANCE_READERS, value)


def with_balance_state_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``amount, time`` read from balance table values."""
    return with_json_fields(df, BALANCE_STATE_READERS, value, valid=None)
