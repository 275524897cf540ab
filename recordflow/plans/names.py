"""Finding accounts that are probably one person's, by nearly equal names.

Two different texts are one typing error apart exactly when they become equal after at
most one character is left out of each. Every name is therefore entered under itself
without each of its characters in turn, and only names that meet there are compared. For
very long names that would be a lot of text, so those are entered under their halves: one
error leaves either the first or the second half intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import lowercase
from recordflow.sources.sinks import staged

#: Names with more characters are compared by halves.
LONG_NAME = 100


def _meeting_places(plain: str):
    """Hashes that two texts at most one error apart have in common."""
    text, size = F.col(plain), F.char_length(plain)
    left_out = F.transform(
        F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size))
    )
    # Hashed in two pieces like the others, each text is cut in all places where it could have lost a character.
    whole = F.transform(
        F.sequence(F.lit(0), size), lambda i: F.xxhash64(F.substring(text, F.lit(1), i), F.substring(text, i + 1, size))
    )
    short = F.concat(F.when(size > 0, left_out).otherwise(F.array().cast("array<bigint>")), whole)

    def halves(longer):
        # ``longer`` is the length of the longer text of a pair.
        first = F.floor((longer - 1) / 2).cast("int")
        rest = longer - 1 - first
        return F.array(
            F.xxhash64(F.lit("first"), longer, F.substring(text, F.lit(1), first)),
            F.xxhash64(F.lit("second"), longer, F.substring(text, size - rest + 1, rest)),
        )

    long = F.concat(halves(size), halves(size + 1))
    none = F.array().cast("array<bigint>")
    # Names about as long as the limit can have a partner on either side of it.
    return F.array_distinct(
        F.concat(F.when(size <= LONG_NAME + 1, short).otherwise(none), F.when(size > LONG_NAME, long).otherwise(none))
    )


def similar_names(balances: DataFrame) -> DataFrame:
    """``name_a, name_b, edits, amount_a, amount_b``: each pair of similar names in ``balances`` (name, amount).

    Names are compared without outer spaces and in lower case. ``edits`` is 0 when they
    are then equal and 1 when one character was inserted, deleted or replaced.
    """
    accounts = staged(
        balances.select("name", "amount", lowercase(F.trim("name")).alias("plain")), "plain-names"
    )
    places = staged(
        accounts.select("plain").distinct().select("plain", F.explode(_meeting_places("plain")).alias("place")), "name-places"
    )
    near = (
        places.alias("a").join(places.alias("b"), "place").filter(F.col("a.plain") < F.col("b.plain"))
        .select(F.col("a.plain").alias("plain_a"), F.col("b.plain").alias("plain_b")).distinct()
        .filter(F.levenshtein("plain_a", "plain_b", 1) == 1)
    )
    a, b = (
        accounts.select(*(F.col(c).alias(f"{c}_{side}") for c in ("name", "amount", "plain"))) for side in ("a", "b")
    )
    equal = a.join(b, F.col("plain_a") == F.col("plain_b")).filter(F.col("name_a") < F.col("name_b"))
    one_off = near.join(a, "plain_a").join(b, "plain_b")
    first = F.col("name_a") < F.col("name_b")

    def ordered(column: str):
        here, there = F.col(f"{column}_a"), F.col(f"{column}_b")
        return F.when(first, here).otherwise(there).alias(f"{column}_a"), F.when(first, there).otherwise(here).alias(f"{column}_b")

    return equal.withColumn("edits", F.lit(0)).unionByName(one_off.withColumn("edits", F.lit(1))).select(
        *ordered("name"), "edits", *ordered("amount")
    )
