"""Local date-time text as producers write it.

Producers print a local date-time without a zone, with 0, 3, 6 or 9 fraction
digits and without seconds on a whole minute. Only such text is read as a
time: ``yyyy-MM-ddTHH:mm``, optionally ``:ss``, then optionally a dot and 1 to
9 digits, with a real calendar date and a time of day before 24:00. Digits
beyond microseconds are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a local date-time text; the calendar is checked by the cast.
LOCAL_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def parse_local_time(text: Column | str) -> Column:
    """``timestamp_ntz`` of an accepted time text, null for any other text."""
    t = text if isinstance(text, Column) else F.col(text)
    return F.when(t.rlike(LOCAL_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def format_local_time(time: Column | str, digits: int = 3) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-ddTHH:mm:ss.`` and ``digits`` fraction digits, cut off.

    Built from the time's own text, so no time zone can shift it.
    """
    text = (time if isinstance(time, Column) else F.col(time)).cast("timestamp_ntz").cast("string")
    fraction = F.rpad(F.substring(text, 21, digits), digits, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), fraction)


def utc_date(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    t = time if isinstance(time, Column) else F.col(time)
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))
