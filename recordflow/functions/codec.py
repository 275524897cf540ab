"""Byte encodings used at record sinks.

A count published to a topic is a signed 64-bit two's-complement integer in
exactly 8 bytes, most significant first. ``hex`` of a bigint already prints the
two's-complement digits of negative numbers, so padding to 16 hex digits and
``unhex`` gives the 8 bytes without leaving the JVM (``cast(bigint AS binary)``
is refused in ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_to_bytes(col: Column | str) -> Column:
    """Encode a bigint as 8 big-endian bytes."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))


def bytes_to_count(col: Column | str) -> Column:
    """Decode 8 big-endian bytes back to a signed bigint."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.conv(F.hex(c), 16, -10).cast("bigint")


def text_from_bytes(col: Column | str) -> Column:
    """Bytes read from a topic as text, replacing invalid UTF-8 sequences."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.make_valid_utf8(c.cast("string"))
