"""Inactivity sessions per key, in arrival order or in event time.

A session continues while the gap between an event's time and the previous
event's time (in the processing order) is at most ``gap_ms``; a gap strictly
greater starts a new one.  In arrival order the "last activity" is simply
the previous event's time, even when that is later than the current event,
so an out-of-order event moves the clock back.

Sessions are numbered by a running count of session starts per key; the
previous event comes from a one-row halo.  Both are folded over ranges of
the order column, so a key that sends a third of all events is still spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderly.operators.ordered import BUCKET, SEED, default_buckets, range_bounds, with_halo

STARTED, ENDED, TIMEOUT = "started", "ended", "timeout"


def number_sessions(events: DataFrame, key: str, ts: str, order: Sequence[str], gap_ms: int,
                    out: str = "session_no", bounds_from: DataFrame | None = None,
                    bounds_col: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based session number of each event within its key.

    ``ts`` is epoch milliseconds; ``order`` (unique per key) is the processing
    order; ``key`` is never NULL.  One window over ``(key, range)`` gives each
    event its predecessor's time (from a one-row halo) and the running count
    of session starts within the range; the starts of the key's earlier
    ranges are folded into a small carry table joined back on ``(key, range)``.
    """
    src = bounds_from if bounds_from is not None else events
    bounds = range_bounds(src, bounds_col or order[0], default_buckets(events))
    unioned = with_halo(events, [key], order, 1, [ts], bounds=bounds)
    sort = [F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(key, BUCKET).orderBy(*sort, F.col(SEED).asc())
    prev_ts = F.lag(F.col(ts)).over(w)
    flagged = unioned.withColumn("__start", F.when(prev_ts.isNull() | ((F.col(ts) - prev_ts) > gap_ms), 1)
                                 .otherwise(0))
    own = flagged.where(F.col(SEED) == 1)
    local = own.withColumn("__local", F.sum("__start").over(
        Window.partitionBy(key, BUCKET).orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)))
    per_range = local.groupBy(key, BUCKET).agg(F.sum("__start").alias("__n"))
    carry = per_range.select(key, BUCKET, F.sum("__n").over(
        Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    numbered = local.join(carry, [key, BUCKET], "left")
    return (numbered.withColumn(out, (F.col("__local") + F.coalesce(F.col("__carry"), F.lit(0))).cast("long"))
            .drop("__start", "__local", "__carry", SEED, BUCKET))


def summarize_sessions(numbered: DataFrame, key: str, ts: str, order: Sequence[str], seq: str,
                       session: str = "session_no") -> DataFrame:
    """One row per session: first and last event (by ``order``) and their times, and the count."""
    pos = F.struct(*[F.col(c) for c in order])
    return (numbered.groupBy(key, session).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min_by(F.col(seq), pos).alias("first_seq"),
        F.max_by(F.col(seq), pos).alias("last_seq"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts")))


def session_events(summary: DataFrame, key: str, session: str = "session_no") -> DataFrame:
    """'started', 'ended' and final 'timeout' rows from a session summary.

    'ended' is emitted at the event that opens the next session, with the
    closed session's count; the last session of each key closes as
    'timeout' at its last event.  The next session is found by an equi-join
    on ``(key, session + 1)``, which has no hot key, and both rows of a
    session are generated from that one joined row.
    """
    nxt = summary.select(F.col(key), (F.col(session) - 1).alias(session),
                         F.col("first_seq").alias("__next_first"))
    linked = summary.join(nxt, [key, session], "left")
    rows = F.array(
        F.struct(F.lit(STARTED).alias("kind"), F.col("first_seq").alias("seq"),
                 F.lit(None).cast("long").alias("n_events")),
        F.struct(F.when(F.col("__next_first").isNull(), F.lit(TIMEOUT)).otherwise(F.lit(ENDED)).alias("kind"),
                 F.coalesce(F.col("__next_first"), F.col("last_seq")).alias("seq"),
                 F.col("n_events").cast("long").alias("n_events")))
    return linked.select(key, F.explode(rows).alias("__r")).select(key, "__r.*")


def stats_per_key(summary: DataFrame, key: str) -> DataFrame:
    """Per key: sessions, events, largest session and total active time (last minus first)."""
    return summary.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("n_events").cast("long").alias("n_events"),
        F.max("n_events").cast("long").alias("max_session_events"),
        F.sum(F.col("max_ts") - F.col("min_ts")).cast("long").alias("active_ms"))
