"""Jobs over the raw queue dumps: decoding, duplicates, late events and activity.

The four message tables share the envelope ``seq, part_no, msg_offset,
msg_time, msg_key, value``; ``seq`` is the arrival order across all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.functions.time import millis_to_utc_date
from orderly.operators.ordered import Agg, running
from orderly.session import materialize, run_dir
from orderly.sources import messages as M
from orderly.sources.sinks import write_quarantine
from orderly.sources.tables import MESSAGE_TABLES, RAW_TABLES, read_table


def _decode_and_quarantine(spark: SparkSession, tables_dir: str, table: str,
                           quarantine_path: str | None) -> DataFrame:
    raw = read_table(spark, tables_dir, table)
    dec = M.DECODERS[table](raw)
    write_quarantine(dec.invalid, quarantine_path or run_dir(spark, f"quarantine/{table}"), table)
    return dec.valid


def decode_sensor_readings(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed sensor readings; undecodable messages go to the quarantine table."""
    return _decode_and_quarantine(spark, tables_dir, "sensor_messages", quarantine_path)


def decode_user_events(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed user events; undecodable messages go to the quarantine table."""
    return _decode_and_quarantine(spark, tables_dir, "user_event_messages", quarantine_path)


def decode_orders(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed orders; undecodable messages go to the quarantine table."""
    return _decode_and_quarantine(spark, tables_dir, "order_messages", quarantine_path)


def decode_customer_updates(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed customer records; undecodable messages go to the quarantine table."""
    return _decode_and_quarantine(spark, tables_dir, "customer_messages", quarantine_path)


# Valid-message predicates in DuckDB, shared by the statements below.
USER_EVENTS_SQL = """
SELECT seq, json_extract_string(value, '$.userId') AS user_id,
       json_extract_string(value, '$.eventType') AS event_type,
       CAST(json_extract(value, '$.timestamp') AS BIGINT) AS ts_ms
FROM user_event_messages
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.userId') = 'VARCHAR' AND json_type(value, '$.eventType') = 'VARCHAR'
  AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
"""

SENSOR_READINGS_SQL = r"""
SELECT seq, f[1] AS sensor_id, CAST(trim(f[2], ' ') AS DOUBLE) AS value, CAST(f[3] AS BIGINT) AS ts_ms
FROM (SELECT seq, string_split(value, ',') AS f FROM sensor_messages WHERE value IS NOT NULL)
WHERE len(f) >= 3
  AND regexp_full_match(trim(f[2], ' '), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
  AND regexp_full_match(f[3], '[+-]?[0-9]+')
"""

ORDERS_SQL = """
SELECT seq, json_extract_string(value, '$.orderId') AS order_id,
       json_extract_string(value, '$.customerId') AS customer_id,
       CAST(json_extract(value, '$.amount') AS DOUBLE) AS amount,
       CAST(json_extract(value, '$.timestamp') AS BIGINT) AS ts_ms
FROM order_messages
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.orderId') = 'VARCHAR' AND json_type(value, '$.customerId') = 'VARCHAR'
  AND json_type(value, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
"""

CUSTOMERS_SQL = """
SELECT seq, json_extract_string(value, '$.customerId') AS customer_id,
       json_extract_string(value, '$.name') AS name,
       json_extract_string(value, '$.email') AS email,
       CAST(json_extract(value, '$.timestamp') AS BIGINT) AS ts_ms
FROM customer_messages
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.customerId') = 'VARCHAR'
  AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
"""

DECODE_SENSOR_READINGS_SQL = SENSOR_READINGS_SQL
DECODE_USER_EVENTS_SQL = f"""
SELECT seq, user_id, event_type, ts_ms, make_timestamp(ts_ms * 1000) AS event_time FROM ({USER_EVENTS_SQL})
"""
DECODE_ORDERS_SQL = ORDERS_SQL
DECODE_CUSTOMER_UPDATES_SQL = CUSTOMERS_SQL


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_user_events(read_table(spark, tables_dir, "user_event_messages")).valid


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once, per topic, with first and last ``seq``."""
    parts = [read_table(spark, tables_dir, t).select(F.lit(t).alias("topic"), "value", "seq")
             for t in MESSAGE_TABLES]
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    return (allm.where(F.col("value").isNotNull())
            .groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("n_copies") >= 2))


DUPLICATE_MESSAGES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS topic, value, count(*) AS n_copies, min(seq) AS first_seq, max(seq) AS last_seq "
    f"FROM {t} WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"
    for t in MESSAGE_TABLES)


def late_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events that arrived after a later-timestamped event of the same user.

    ``behind_ms`` is the largest earlier-arrived timestamp of the user minus
    the event's own; a running maximum folded over ``seq`` ranges, so a busy
    user is spread over many tasks.
    """
    raw = read_table(spark, tables_dir, "user_event_messages")
    ev = materialize(M.decode_user_events(raw).valid.select("seq", "user_id", "ts_ms"), "decoded/user_events")
    r = running(ev, ["user_id"], ["seq"], {"__prev_max": Agg("max", "ts_ms")}, exclusive=True)
    behind = F.col("__prev_max") - F.col("ts_ms")
    return r.where(behind > 0).select("seq", "user_id", "ts_ms", behind.alias("behind_ms"))


LATE_USER_EVENTS_SQL = f"""
SELECT seq, user_id, ts_ms, prev_max - ts_ms AS behind_ms FROM (
  SELECT *, max(ts_ms) OVER (PARTITION BY user_id ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ({USER_EVENTS_SQL}))
WHERE prev_max - ts_ms > 0
"""


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of event time: distinct users and valid events."""
    ev = user_events(spark, tables_dir)
    return (ev.groupBy(millis_to_utc_date(F.col("ts_ms")).alias("event_date"))
            .agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_events")))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_date, count(DISTINCT user_id) AS n_users,
       count(*) AS n_events
FROM ({USER_EVENTS_SQL}) GROUP BY 1
"""


def approx_daily_active_users(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: a HyperLogLog estimate of distinct users (relative standard
    deviation ``rsd``) and the exact number of valid events."""
    ev = user_events(spark, tables_dir)
    return (ev.groupBy(millis_to_utc_date(F.col("ts_ms")).alias("event_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
                 F.count(F.lit(1)).alias("n_events")))


def weekly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many are active in that week and in each later one.

    A user's weeks are collected before the shuffle, so each task sends a user once,
    however many events there are.
    """
    week = F.trunc(millis_to_utc_date(F.col("ts_ms")), "week")
    users = user_events(spark, tables_dir).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("n_active"))
    # All users of a cohort are active in its first week.
    return active.select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
                         F.max("n_active").over(Window.partitionBy("cohort_week")).alias("n_users"), "n_active")


WEEKLY_USER_RETENTION_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(ts_ms * 1000)) AS DATE) AS week FROM ({USER_EVENTS_SQL})),
c AS (SELECT user_id, min(week) AS cohort_week FROM e GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS n_users FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, n_users, count(*) AS n_active
FROM e JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY ALL
"""


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each raw table, repeats and NULLs included."""
    counts = [read_table(spark, tables_dir, t).select(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(t).alias("table_name"), "n_rows") for t in RAW_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in RAW_TABLES)
