"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` use the session time zone, so their results
shift around daylight-saving transitions. Subtracting two ``TIMESTAMP_NTZ`` values avoids this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds between two timestamp columns, negative if ``end`` is earlier."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(20, 6))")


def time_bucket(column: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains each timestamp."""
    return F.floor(seconds_between(_EPOCH, column) / bucket_seconds)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")
