"""Epoch-millisecond conversions that never fail a job.

Spark timestamps hold microseconds in a 64-bit integer, so epoch
milliseconds beyond about +-9.2e15 cannot be represented; with ANSI mode a
direct conversion would raise and stop the job.  These helpers give NULL
for such values instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
# Largest magnitude of epoch milliseconds whose microseconds fit in a long.
MAX_MS = 9_223_372_036_854


def millis_to_timestamp(ms: Column) -> Column:
    """UTC timestamp of epoch milliseconds, or NULL when out of range."""
    return F.when(F.abs(ms) <= F.lit(MAX_MS * 1000), F.timestamp_millis(ms))


def millis_to_utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    days = F.floor(ms / F.lit(DAY_MS))
    return F.when(F.abs(ms) <= F.lit(MAX_MS * 1000), F.date_from_unix_date(days.cast("int")))
