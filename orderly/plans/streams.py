"""Stream jobs over the message topics and the log lines.

Every job reads its tables from ``source``: either a folder, in which any file
named ``<table>*.parquet`` is part of that table's stream, or the streams
themselves by table name, such as Kafka topics mapped by
:func:`orderly.streaming.io.kafka_envelope`.  It processes all that
is available in micro-batches, and returns its output table read back as a
batch DataFrame.  Jobs whose result depends on the order of arrival, or that have a
watermark, read a folder's tables in that order, ``batch_rows`` messages at a time; with
``max_files_per_trigger`` they take the files of a folder as they come in, oldest first.  Outputs and checkpoints live under ``work`` (by default a
fresh folder below ``spark.checkpoint.dir``); running again with the same
``work`` folder continues from the checkpoint without losing or repeating
rows.  Jobs that decode messages also keep a quarantine stream of the
messages that do not decode.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from orderly.functions.messages import enrichment_message, session_message
from orderly.functions.time import millis_to_timestamp
from orderly.operators.ordered import numeric_key, range_frame_sum
from orderly.plans.messages import CUSTOMERS_SQL, ORDERS_SQL, SENSOR_READINGS_SQL
from orderly.plans.messages import USER_EVENTS_SQL as _EVENTS
from orderly.plans.orders import ORDER_ENRICHMENT_BY_EVENT_TIME_SQL
from orderly.plans.sessions import USER_SESSION_EVENTS_BATCH_SQL as _SESSION_ROWS
from orderly.plans.sessions import USER_SESSION_SUMMARY_SQL
from orderly.plans.text import WORD_COUNT_SQL
from orderly.session import materialize, run_dir
from orderly.sources import messages as M
from orderly.sources.tables import MESSAGE_TABLES
from orderly.streaming import jobs as J
from orderly.streaming import logged as L
from orderly.streaming.carts import CARTS, carts, final_carts
from orderly.streaming.io import ENVELOPE, await_all, changelog, latest_per_key, run_append, run_changelog, stream_table
from orderly.streaming.replay import BATCH_ROWS, replay

Source = str | Mapping[str, DataFrame]

GAP_MS = 1_800_000


def _work(spark: SparkSession, job: str, work: str | None) -> str:
    return (work or run_dir(spark, job)).rstrip("/")


def _stream(spark, source, table, max_files, schema=ENVELOPE):
    return stream_table(spark, source, table, schema, max_files) if isinstance(source, str) else source[table]


def _in_order(spark, source, tables, base, max_files, batch_rows):
    """Streams by table name, once for each stretch of the input that a job has to work through in turn."""
    if isinstance(source, str) and not max_files:
        return replay(spark, source, tables, f"{base}/_arrivals", ENVELOPE, batch_rows)
    return iter([{t: _stream(spark, source, t, max_files) for t in tables}])


def _decoded(stream, table, base, running, keep=()):
    """The decoded stream of a topic; its undecodable messages stream to ``<base>/quarantine``
    by a query started now and added to ``running``."""
    dec = M.DECODERS[table](stream, keep)
    running.append(run_append(dec.invalid.withColumn("topic", F.lit(table)), f"{base}/quarantine/{table}",
                              f"{base}/_checkpoints/quarantine_{table}", wait=False))
    return dec.valid


def sensor_rolling_average(spark: SparkSession, source: Source, work: str | None = None, n: int = 5,
                           max_files_per_trigger: int | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Per valid reading in arrival order: the mean of its sensor's last ``n`` readings and a message."""
    base = _work(spark, "sensor_rolling_average", work)
    for streams in _in_order(spark, source, ["sensor_messages"], base, max_files_per_trigger, batch_rows):
        running = []
        readings = _decoded(streams["sensor_messages"], "sensor_messages", base, running)
        running.append(run_append(J.rolling_average(readings, n), f"{base}/out", f"{base}/_checkpoints/out",
                                  wait=False))
        await_all(running)
    return spark.read.parquet(f"{base}/out")


def user_session_tracking(spark: SparkSession, source: Source, work: str | None = None, gap_ms: int = GAP_MS,
                          max_files_per_trigger: int | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """'started' and 'ended' rows per user in arrival order, with messages."""
    base = _work(spark, "user_session_tracking", work)
    for streams in _in_order(spark, source, ["user_event_messages"], base, max_files_per_trigger, batch_rows):
        running = []
        events = _decoded(streams["user_event_messages"], "user_event_messages", base, running)
        running.append(run_changelog(events, f"{base}/sessions", f"{base}/_checkpoints/out", wait=False,
                                     step=L.sessions_by_arrival(gap_ms), schema=L.ARRIVED))
        await_all(running)
    return _session_rows(changelog(spark, f"{base}/sessions", L.ARRIVED), gap_ms)


def _session_rows(log, gap_ms, delay=None):
    return L.session_rows(log, gap_ms, delay).withColumn("message", session_message(F.col("kind"), F.col("user_id"), F.col("n_events")))


def user_session_timeout(spark: SparkSession, source: Source, work: str | None = None, gap_ms: int = GAP_MS,
                         delay: str = "3 days", max_files_per_trigger: int | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Session tracking that also closes idle sessions with 'timeout' once event time passes them.

    That is when the latest event time is ``delay`` past them; later events of the user open
    a new session.  A session still open when the input ends stays open.
    """
    base = _work(spark, "user_session_timeout", work)
    for streams in _in_order(spark, source, ["user_event_messages"], base, max_files_per_trigger, batch_rows):
        running = []
        events = _decoded(streams["user_event_messages"], "user_event_messages", base, running)
        running.append(run_changelog(events.withWatermark("event_time", delay), f"{base}/sessions", f"{base}/_checkpoints/out", wait=False,
                                     step=L.sessions_by_arrival(gap_ms, delay), schema=L.ARRIVED))
        await_all(running)
    return _session_rows(changelog(spark, f"{base}/sessions", L.ARRIVED), gap_ms, delay)


def order_enrichment(spark: SparkSession, source: Source, work: str | None = None,
                     max_files_per_trigger: int | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Each order at once with the customer's latest record or as pending; a notice per record."""
    base = _work(spark, "order_enrichment", work)
    for streams in _in_order(spark, source, ["order_messages", "customer_messages"], base, max_files_per_trigger, batch_rows):
        running = []
        orders = _decoded(streams["order_messages"], "order_messages", base, running)
        customers = _decoded(streams["customer_messages"], "customer_messages", base, running)
        running.append(run_changelog(L.both_sides(orders, customers), f"{base}/out", f"{base}/_checkpoints/out", wait=False,
                                     step=L.latest_records, schema=L.ENRICHED))
        await_all(running)
    out = changelog(spark, f"{base}/out", L.ENRICHED).drop("batch_id")
    return out.withColumn("message", enrichment_message(*(F.col(c) for c in ("kind", "order_id", "amount", "name", "email"))))


def raw_message_ingest(spark: SparkSession, source: Source, work: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Every message of the four topics, unchanged, in one raw table partitioned by ``ingest_date``."""
    base = _work(spark, "raw_message_ingest", work)
    streams = [_stream(spark, source, t, max_files_per_trigger).select(
        F.lit(t).alias("topic"), "seq", "part_no", "msg_offset",
        F.col("msg_time").cast("timestamp").alias("msg_time"), "msg_key", "value",
        F.col("msg_time").cast("date").alias("ingest_date")) for t in MESSAGE_TABLES]
    allm = streams[0]
    for s in streams[1:]:
        allm = allm.unionByName(s)
    allm = allm.repartition("ingest_date", "part_no")  # few files for each date
    run_append(allm, f"{base}/raw", f"{base}/_checkpoints/raw", partition_by=["ingest_date"])
    return spark.read.parquet(f"{base}/raw").select(
        "topic", "seq", "part_no", "msg_offset", "msg_time", "msg_key", "value", "ingest_date")


def stream_word_count(spark: SparkSession, source: Source, work: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of every token of the log lines; returns the latest counts."""
    base = _work(spark, "stream_word_count", work)
    lines = _stream(spark, source, "log_lines", max_files_per_trigger, "file_name string, line_no bigint, value string")
    run_changelog(J.word_counts(lines), f"{base}/counts", f"{base}/_checkpoints/counts")
    return latest_per_key(spark, f"{base}/counts", ["word"], "word string, n bigint")


def stream_event_type_counts(spark: SparkSession, source: Source, work: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of valid events per user and event type; returns the latest counts."""
    base = _work(spark, "stream_event_type_counts", work)
    running = []
    events = _decoded(_stream(spark, source, "user_event_messages", max_files_per_trigger), "user_event_messages", base, running)
    running.append(run_changelog(J.keyed_counts(events, ["user_id", "event_type"]), f"{base}/counts",
                                 f"{base}/_checkpoints/counts", wait=False))
    await_all(running)
    return latest_per_key(spark, f"{base}/counts", ["user_id", "event_type"],
                          "user_id string, event_type string, n bigint")


def stream_event_windows(spark: SparkSession, source: Source, work: str | None = None, size: str = "5 minutes",
                         delay: str = "3 days", max_files_per_trigger: int | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Valid events per event type in tumbling event-time windows; returns the final counts."""
    base = _work(spark, "stream_event_windows", work)
    for streams in _in_order(spark, source, ["user_event_messages"], base, max_files_per_trigger, batch_rows):
        running = []
        events = _decoded(streams["user_event_messages"], "user_event_messages", base, running)
        running.append(run_changelog(J.window_counts(events, size, delay=delay), f"{base}/counts",
                                     f"{base}/_checkpoints/counts", wait=False))
        await_all(running)
    return latest_per_key(spark, f"{base}/counts", ["event_type", "window_start"],
                          "event_type string, window_start timestamp, window_end timestamp, n bigint").select(
        "event_type", "window_start", "window_end", "n")


def stream_sliding_event_windows(spark: SparkSession, source: Source, work: str | None = None,
                                 size: str = "10 minutes", slide: str = "5 minutes", delay: str = "3 days",
                                 max_files_per_trigger: int | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Valid events and distinct users per event type in sliding windows; returns the final counts."""
    base = _work(spark, "stream_sliding_event_windows", work)
    for streams in _in_order(spark, source, ["user_event_messages"], base, max_files_per_trigger, batch_rows):
        running = []
        events = _decoded(streams["user_event_messages"], "user_event_messages", base, running)
        running.append(run_changelog(J.window_counts(events, size, slide, delay, by=("event_type", "user_id")),
                                     f"{base}/counts", f"{base}/_checkpoints/counts", wait=False))
        await_all(running)
    # State holds a count for each user of a window, never the set of them; users are counted here.
    users = latest_per_key(spark, f"{base}/counts", ["event_type", "user_id", "window_start"],
                           "event_type string, user_id string, window_start timestamp, window_end timestamp, n bigint")
    return users.groupBy("event_type", "window_start", "window_end").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_users"))


def stream_session_summary(spark: SparkSession, source: Source, work: str | None = None, gap_ms: int = GAP_MS,
                           delay: str = "3 days", max_files_per_trigger: int | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Event-time sessions per user over the stream: first and last event time and count.

    The result is every session the watermark has closed plus those still open at the end
    of the input.  An event that comes after its session was closed is joined with it there.
    """
    base = _work(spark, "stream_session_summary", work)
    for streams in _in_order(spark, source, ["user_event_messages"], base, max_files_per_trigger, batch_rows):
        running = []
        events = _decoded(streams["user_event_messages"], "user_event_messages", base, running)
        running.append(run_changelog(events.withWatermark("event_time", delay), f"{base}/sessions", f"{base}/_checkpoints/sessions", wait=False,
                                     step=L.sessions_by_time(gap_ms, delay), schema=L.SESSIONS))
        await_all(running)
    sessions = L.join_sessions(L.closed_and_open(changelog(spark, f"{base}/sessions", L.SESSIONS)), gap_ms)
    return sessions.select("user_id", millis_to_timestamp(F.col("first_ms")).alias("first_ts"), millis_to_timestamp(F.col("last_ms")).alias("last_ts"), "n_events")


def order_ledger(spark: SparkSession, source: Source, work: str | None = None,
                 max_files_per_trigger: int | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Every order once, as it first arrived, however often and however late the queue delivers it again."""
    base = _work(spark, "order_ledger", work)
    for streams in _in_order(spark, source, ["order_messages"], base, max_files_per_trigger, batch_rows):
        running = []
        orders = _decoded(streams["order_messages"], "order_messages", base, running)
        running.append(run_changelog(orders, f"{base}/out", f"{base}/_checkpoints/out", wait=False, step=L.first_arrivals, schema=L.LEDGER))
        await_all(running)
    return changelog(spark, f"{base}/out", L.LEDGER).select("order_id", "customer_id", "amount", "ts_ms", "seq")


def _orders_and_customers(step, schema, spark, source, base, max_files, batch_rows):
    """Run a stream over both topics, decoded with their time of arrival, and return the changes it has written."""
    for streams in _in_order(spark, source, ["order_messages", "customer_messages"], base, max_files, batch_rows):
        running = []
        orders, customers = (
            _decoded(streams[t], t, base, running, ["msg_time"]).withColumn("arrived", numeric_key(F.col("msg_time"), TimestampNTZType())).drop("msg_time")
            for t in ("order_messages", "customer_messages"))
        running.append(run_changelog(L.both_sides(orders, customers), f"{base}/changes", f"{base}/_checkpoints/changes", wait=False, step=step, schema=schema))
        await_all(running)
    return changelog(spark, f"{base}/changes", schema)


def pending_order_followup(spark: SparkSession, source: Source, work: str | None = None,
                           max_files_per_trigger: int | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Orders that arrived before any record of their customer, each with the first record that came, and how long it waited."""
    base = _work(spark, "pending_order_followup", work)
    changes = _orders_and_customers(L.held_orders, L.HELD, spark, source, base, max_files_per_trigger, batch_rows)
    return L.completed_orders(changes).select("seq", "order_id", "customer_id", "amount", "customer_seq", "name", "email", "waited_us")


def stream_order_enrichment_by_event_time(spark: SparkSession, source: Source, work: str | None = None, keep_days: int = 7,
                                          max_files_per_trigger: int | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Every order with the customer record current at the order's own time, corrected when that record comes late.

    A record corrects the orders that arrived up to ``keep_days`` before it.
    """
    base = _work(spark, "stream_order_enrichment_by_event_time", work)
    return L.final_matches(_orders_and_customers(L.versions_by_time(keep_days), L.MATCHED, spark, source, base, max_files_per_trigger, batch_rows))


def queue_records(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored message tables as one stream with the columns of a queue source."""
    tables = [stream_table(spark, folder, t, ENVELOPE, max_files_per_trigger).withColumn("topic", F.lit(t)) for t in MESSAGE_TABLES]
    return reduce(DataFrame.unionByName, tables).select(
        "topic", F.encode("msg_key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), F.col("part_no").alias("partition"),
        F.col("msg_offset").alias("offset"), F.col("msg_time").cast("timestamp").alias("timestamp"))


def queue_topic_health(spark: SparkSession, source: str | DataFrame, work: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per topic and hour of arrival: messages, undecodable ones and the longest delay.

    ``source`` is a folder of message tables or one stream that carries all topics.
    """
    base = _work(spark, "queue_topic_health", work)
    records = queue_records(spark, source, max_files_per_trigger) if isinstance(source, str) else source
    run_changelog(J.topic_health(records), f"{base}/hours", f"{base}/_checkpoints/hours")
    return latest_per_key(spark, f"{base}/hours", ["topic", "hour_start"],
                          "topic string, hour_start timestamp, n_messages bigint, n_invalid bigint, max_delay_ms bigint")


def abandoned_carts(spark: SparkSession, source: Source, work: str | None = None, gap_ms: int = GAP_MS, delay: str = "3 days",
                    max_files_per_trigger: int | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """User sessions that ended with something in the cart that was not bought afterwards.

    A session is reported once the watermark has passed its end, while the stream runs.  The
    result also has the sessions that are open when the input ends.
    """
    base = _work(spark, "abandoned_carts", work)
    for streams in _in_order(spark, source, ["user_event_messages"], base, max_files_per_trigger, batch_rows):
        running = []
        events = _decoded(streams["user_event_messages"], "user_event_messages", base, running)
        running.append(run_changelog(events.withWatermark("event_time", delay), f"{base}/carts", f"{base}/_checkpoints/carts", wait=False,
                                     step=carts(gap_ms, delay), schema=CARTS))
        await_all(running)
    return final_carts(changelog(spark, f"{base}/carts", CARTS), gap_ms)


def user_peak_activity(spark: SparkSession, source: Source, work: str | None = None, span_ms: int = 3_600_000,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's events, most events within ``span_ms``, and the first time at which that many were reached.

    The stream lands each event's user and time once, however late it comes.  Loads are counted
    over ranges of time, so that a crawler's events are spread over many tasks.
    """
    base = _work(spark, "user_peak_activity", work)
    running = []
    events = _decoded(_stream(spark, source, "user_event_messages", max_files_per_trigger), "user_event_messages", base, running)
    running.append(run_append(events.select("user_id", "ts_ms"), f"{base}/events", f"{base}/_checkpoints/events", wait=False))
    await_all(running)
    at = materialize(spark.read.parquet(f"{base}/events").groupBy("user_id", "ts_ms").agg(F.count(F.lit(1)).alias("n")), "events_at")
    loads = range_frame_sum(at, ["user_id"], "ts_ms", span_ms, {"load": "n"})
    return loads.groupBy("user_id").agg(F.sum("n").alias("n_events"), F.max("load").alias("peak_events"),
                                        F.max_by("ts_ms", F.struct("load", -F.col("ts_ms"))).alias("peak_ts"))


# DuckDB statements of the final results, over the tables as views.

STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL

STREAM_EVENT_TYPE_COUNTS_SQL = f"""
SELECT user_id, event_type, count(*) AS n FROM ({_EVENTS}) GROUP BY user_id, event_type
"""

STREAM_EVENT_WINDOWS_SQL = f"""
SELECT event_type, time_bucket(INTERVAL 5 MINUTE, make_timestamp(ts_ms * 1000)) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, make_timestamp(ts_ms * 1000)) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS n
FROM ({_EVENTS}) GROUP BY 1, 2, 3
"""

STREAM_SLIDING_EVENT_WINDOWS_SQL = f"""
SELECT event_type, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n,
       count(DISTINCT user_id) AS n_users
FROM (SELECT event_type, user_id,
             unnest([time_bucket(INTERVAL 5 MINUTE, make_timestamp(ts_ms * 1000)),
                     time_bucket(INTERVAL 5 MINUTE, make_timestamp(ts_ms * 1000)) - INTERVAL 5 MINUTE])
               AS window_start
      FROM ({_EVENTS}))
GROUP BY 1, 2, 3
"""

STREAM_SESSION_SUMMARY_SQL = USER_SESSION_SUMMARY_SQL

RAW_MESSAGE_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS topic, seq, part_no, msg_offset, msg_time, msg_key, value, "
    f"CAST(msg_time AS DATE) AS ingest_date FROM {t}" for t in MESSAGE_TABLES)

USER_SESSION_TRACKING_SQL = f"""
SELECT user_id, kind, seq, n_events,
       CASE kind WHEN 'started' THEN 'New session started for user ' || user_id
                 ELSE 'Session ended for user ' || user_id || ' with ' || n_events || ' events' END AS message
FROM ({_SESSION_ROWS}) WHERE kind <> 'timeout'
"""

ORDER_LEDGER_SQL = f"""
SELECT order_id, r.customer_id, r.amount, r.ts_ms, r.seq FROM (
  SELECT order_id, min_by({{'customer_id': customer_id, 'amount': amount, 'ts_ms': ts_ms, 'seq': seq}}, seq) AS r
  FROM ({ORDERS_SQL}) GROUP BY order_id)
"""

PENDING_ORDER_FOLLOWUP_SQL = f"""
WITH first AS (SELECT customer_id, min_by({{'seq': seq, 'name': name, 'email': email}}, seq) AS r FROM ({CUSTOMERS_SQL}) GROUP BY customer_id)
SELECT o.seq, o.order_id, o.customer_id, o.amount, r.seq AS customer_seq, r.name, r.email,
       epoch_us(cm.msg_time) - epoch_us(om.msg_time) AS waited_us
FROM ({ORDERS_SQL}) o JOIN order_messages om ON om.seq = o.seq
LEFT JOIN first ON first.customer_id = o.customer_id LEFT JOIN customer_messages cm ON cm.seq = r.seq
WHERE r.seq IS NULL OR r.seq > o.seq
"""

STREAM_ORDER_ENRICHMENT_BY_EVENT_TIME_SQL = ORDER_ENRICHMENT_BY_EVENT_TIME_SQL

_VALID = {"user_event_messages": _EVENTS, "sensor_messages": SENSOR_READINGS_SQL, "order_messages": ORDERS_SQL, "customer_messages": CUSTOMERS_SQL}
QUEUE_TOPIC_HEALTH_SQL = " UNION ALL ".join(f"""
SELECT '{topic}' AS topic, date_trunc('hour', m.msg_time) AS hour_start, count(*) AS n_messages, count(*) - count(v.seq) AS n_invalid,
       max(epoch_us(m.msg_time) // 1000 - v.ts_ms) AS max_delay_ms
FROM {topic} m LEFT JOIN ({valid}) v ON v.seq = m.seq GROUP BY 1, 2
""" for topic, valid in _VALID.items())

ABANDONED_CARTS_SQL = f"""
WITH e AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS gap FROM ({_EVENTS})),
s AS (SELECT *, count(CASE WHEN gap > 1800000 OR gap IS NULL THEN 1 END)
                OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS n FROM e),
p AS (SELECT *, count(CASE WHEN event_type = 'purchase' THEN 1 END)
                OVER (PARTITION BY user_id, n ORDER BY ts_ms, seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bought,
             max(ts_ms) OVER (PARTITION BY user_id, n) + 1800000 AS timeout_ts FROM s)
SELECT user_id, min(ts_ms) AS cart_ts, count(*) AS n_added, timeout_ts
FROM p WHERE event_type = 'add_to_cart' AND bought = 0 GROUP BY user_id, n, timeout_ts
"""

USER_PEAK_ACTIVITY_SQL = f"""
WITH l AS (SELECT user_id, ts_ms, count(*) OVER (PARTITION BY user_id ORDER BY ts_ms RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW) AS load
           FROM ({_EVENTS}))
SELECT user_id, count(*) AS n_events, max(load) AS peak_events, arg_max(ts_ms, {{'load': load, 'first': -ts_ms}}) AS peak_ts
FROM l GROUP BY user_id
"""
