"""User sessions from the event messages: tracking rows, summaries and per-user statistics.

The gap is 30 minutes (1,800,000 ms): a new session starts where an event
comes strictly more than the gap after the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.functions.time import millis_to_timestamp
from orderly.operators import sessions as Sx
from orderly.plans.messages import USER_EVENTS_SQL
from orderly.session import materialize
from orderly.sources import messages as M
from orderly.sources.tables import read_table

GAP_MS = 1_800_000


def decoded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid user events (``seq, user_id, ts_ms``), decoded once and written to the work folder.

    The session plans read these rows several times; parsing the JSON once
    and reading three narrow columns back is far cheaper than parsing again.
    """
    raw = read_table(spark, tables_dir, "user_event_messages")
    return materialize(M.decode_user_events(raw).valid.select("seq", "user_id", "ts_ms"), "decoded/user_events")


def _by_arrival(spark, tables_dir, gap_ms):
    ev = decoded_events(spark, tables_dir)
    order = ["seq"]
    numbered = Sx.number_sessions(ev, "user_id", "ts_ms", order, gap_ms)
    return Sx.summarize_sessions(numbered, "user_id", "ts_ms", order, "seq")


def _by_event_time(spark, tables_dir, gap_ms):
    ev = decoded_events(spark, tables_dir)
    order = ["ts_ms", "seq"]
    numbered = Sx.number_sessions(ev, "user_id", "ts_ms", order, gap_ms)
    return Sx.summarize_sessions(numbered, "user_id", "ts_ms", order, "seq")


def user_session_events_batch(spark: SparkSession, tables_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Started, ended and end-of-input timeout rows per user, events taken in arrival order."""
    return Sx.session_events(_by_arrival(spark, tables_dir, gap_ms), "user_id").select(
        "user_id", "kind", "seq", "n_events")


def user_session_events_by_event_time(spark: SparkSession, tables_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Started, ended and final timeout rows per user, events taken in event-time order."""
    return Sx.session_events(_by_event_time(spark, tables_dir, gap_ms), "user_id").select(
        "user_id", "kind", "seq", "n_events")


def user_session_summary(spark: SparkSession, tables_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Event-time sessions per user: first and last event time and event count."""
    s = _by_event_time(spark, tables_dir, gap_ms)
    return s.select("user_id", millis_to_timestamp(F.col("min_ts")).alias("first_ts"),
                    millis_to_timestamp(F.col("max_ts")).alias("last_ts"), F.col("n_events").cast("long"))


def session_stats_per_user(spark: SparkSession, tables_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Per user: sessions, events, largest session and total active time."""
    return Sx.stats_per_key(_by_event_time(spark, tables_dir, gap_ms), "user_id")


def _sessions_sql(order: str) -> str:
    return f"""
WITH e AS ({USER_EVENTS_SQL}),
f AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY {order}) AS prev FROM e),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS sn FROM f),
s AS (SELECT user_id, sn, count(*) AS n, first(seq ORDER BY {order}) AS first_seq,
             last(seq ORDER BY {order}) AS last_seq, min(ts_ms) AS min_ts, max(ts_ms) AS max_ts
      FROM n GROUP BY user_id, sn)
"""


def _session_events_sql(order: str) -> str:
    return _sessions_sql(order) + """
SELECT user_id, 'started' AS kind, first_seq AS seq, CAST(NULL AS BIGINT) AS n_events FROM s
UNION ALL
SELECT a.user_id, CASE WHEN b.first_seq IS NULL THEN 'timeout' ELSE 'ended' END,
       coalesce(b.first_seq, a.last_seq), a.n
FROM s a LEFT JOIN s b ON a.user_id = b.user_id AND b.sn = a.sn + 1
"""


USER_SESSION_EVENTS_BATCH_SQL = _session_events_sql("seq")
USER_SESSION_EVENTS_BY_EVENT_TIME_SQL = _session_events_sql("ts_ms, seq")
USER_SESSION_SUMMARY_SQL = _sessions_sql("ts_ms, seq") + """
SELECT user_id, make_timestamp(min_ts * 1000) AS first_ts, make_timestamp(max_ts * 1000) AS last_ts,
       n AS n_events FROM s
"""
SESSION_STATS_PER_USER_SQL = _sessions_sql("ts_ms, seq") + """
SELECT user_id, count(*) AS n_sessions, sum(n) AS n_events, max(n) AS max_session_events,
       sum(max_ts - min_ts) AS active_ms
FROM s GROUP BY user_id
"""


def session_purchase_funnel(spark: SparkSession, tables_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Per day, sessions started and how many of them view, then add to the cart, then purchase.

    Each step is the earliest one after the step before, so one aggregate per
    step is enough.  The aggregates are stored before they are joined, which
    lets Spark split the events of a very long session.
    """
    raw = read_table(spark, tables_dir, "user_event_messages")
    events = materialize(M.decode_user_events(raw).valid.select("seq", "user_id", "event_type", "ts_ms"), "decoded/funnel_events")
    session, at = ["user_id", "session_no"], F.struct("ts_ms", "seq")
    numbered = materialize(Sx.number_sessions(events, "user_id", "ts_ms", ["ts_ms", "seq"], gap_ms), "funnel_sessions")
    steps = materialize(numbered.groupBy(*session).agg(
        F.min("ts_ms").alias("start"), F.min(F.when(F.col("event_type") == "view", at)).alias("viewed")), "funnel_viewed")
    for before, event_type, step in (("viewed", "add_to_cart", "carted"), ("carted", "purchase", "purchased")):
        later = numbered.where(F.col("event_type") == event_type).join(steps.select(*session, before), session).where(at > F.col(before))
        steps = materialize(steps.join(later.groupBy(*session).agg(F.min(at).alias(step)), session, "left"), f"funnel_{step}")
    return steps.groupBy(millis_to_timestamp(F.col("start")).cast("date").alias("session_date")).agg(
        F.count("*").alias("n_sessions"), *(F.count(s).alias(f"n_{s}") for s in ("viewed", "carted", "purchased")))


SESSION_PURCHASE_FUNNEL_SQL = f"""
WITH e AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS gap FROM ({USER_EVENTS_SQL})),
s AS (SELECT *, count(CASE WHEN gap > 1800000 OR gap IS NULL THEN 1 END)
                OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS n FROM e),
p AS (SELECT user_id, n, min(ts_ms) AS start,
             string_agg(CASE event_type WHEN 'view' THEN 'v' WHEN 'add_to_cart' THEN 'c' WHEN 'purchase' THEN 'p' END, '' ORDER BY ts_ms, seq) AS path
      FROM s GROUP BY user_id, n)
SELECT CAST(make_timestamp(start * 1000) AS DATE) AS session_date, count(*) AS n_sessions,
       count(CASE WHEN path LIKE '%v%' THEN 1 END) AS n_viewed, count(CASE WHEN path LIKE '%v%c%' THEN 1 END) AS n_carted,
       count(CASE WHEN path LIKE '%v%c%p%' THEN 1 END) AS n_purchased
FROM p GROUP BY 1
"""
