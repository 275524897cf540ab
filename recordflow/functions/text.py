"""Text column functions used by the word count and color vote jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The colors a vote may name, exactly as written after lower-casing.
ALLOWED_COLORS = ("red", "green", "blue")



def lowercase(col: Column | str) -> Column:
    """Lower-case text with the full Unicode mapping, whatever the machine's locale.

    A dotted capital I becomes ``i`` and U+0307, a capital sigma that ends a word
    ``ς``. Nulls stay null.
    """
    return F.lower(col)


def tokens(col: Column | str) -> Column:
    """Split text at every single U+0020 space, dropping trailing empty pieces.

    Leading and inner empty pieces are kept, so ``" a  b "`` gives
    ``["", "a", "", "b"]``; ``""`` gives ``[""]`` and an all-space text gives
    ``[]``. Tabs, newlines and punctuation stay inside tokens. Spark's
    ``rtrim`` removes only U+0020, which is what makes the trailing rule exact.
    """
    c = col if isinstance(col, Column) else F.col(col)
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit(None))
        .when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def before_first(col: Column | str, delimiter: str = ",") -> Column:
    """Text before the first ``delimiter``; the whole text when there is none."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.substring_index(c, delimiter, 1)


def after_first(col: Column | str, delimiter: str = ",") -> Column:
    """All text after the first ``delimiter``, later delimiters included.

    Null when the text holds no delimiter.
    """
    c = col if isinstance(col, Column) else F.col(col)
    at = F.instr(c, delimiter)
    return F.when(at > 0, c.substr(at + F.lit(len(delimiter)), F.lit(2**31 - 1)))


def holds(col: Column | str, needle: str) -> Column:
    """True when the text holds ``needle`` anywhere (null for null text)."""
    c = col if isinstance(col, Column) else F.col(col)
    return c.contains(needle)
