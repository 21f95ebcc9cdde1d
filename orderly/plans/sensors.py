"""Rolling average of the last readings per sensor, in arrival or reading-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.operators.ordered import with_previous_rows
from orderly.operators.rolling import rolling_mean_last_n
from orderly.operators.series import hourly_means
from orderly.plans.messages import SENSOR_READINGS_SQL
from orderly.session import materialize
from orderly.sources import messages as M
from orderly.sources.tables import read_table

OUT = ["seq", "sensor_id", "value", "ts_ms", "average", "n_values"]


def decoded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings, decoded once and written to the work folder (read several times later)."""
    raw = read_table(spark, tables_dir, "sensor_messages")
    return materialize(M.decode_sensor_readings(raw).valid, "decoded/sensor_readings")


def sensor_rolling_average_batch(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For every valid reading: mean and count of its sensor's last ``n`` readings by arrival."""
    out = rolling_mean_last_n(decoded_readings(spark, tables_dir), ["sensor_id"], ["seq"], "value", n)
    return out.select(*OUT)


SENSOR_ROLLING_AVERAGE_BATCH_SQL = f"""
SELECT seq, sensor_id, value, ts_ms, avg(value) OVER w AS average, count(value) OVER w AS n_values
FROM ({SENSOR_READINGS_SQL})
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def sensor_rolling_average_by_event_time(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For every valid reading: mean and count of its sensor's last ``n`` readings by reading time."""
    out = rolling_mean_last_n(decoded_readings(spark, tables_dir), ["sensor_id"], ["ts_ms", "seq"], "value", n)
    return out.select(*OUT)


SENSOR_ROLLING_AVERAGE_BY_EVENT_TIME_SQL = f"""
SELECT seq, sensor_id, value, ts_ms, avg(value) OVER w AS average, count(value) OVER w AS n_values
FROM ({SENSOR_READINGS_SQL})
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def sensor_gaps(spark: SparkSession, tables_dir: str, limit_minutes: int = 30) -> DataFrame:
    """Readings that arrived more than ``limit_minutes`` after the same sensor's previous one."""
    raw = read_table(spark, tables_dir, "sensor_messages")
    arrived = raw.select("seq", F.col("msg_time").cast("timestamp").alias("arrived_at"))
    readings = materialize(M.decode_sensor_readings(raw).valid.select("seq", "sensor_id").join(arrived, "seq"), "sensor_arrivals")
    before = with_previous_rows(readings, ["sensor_id"], ["seq"], 1, ["seq", "arrived_at"], "previous")
    gap = F.unix_micros("arrived_at") - F.unix_micros("previous_at")
    return (before.select("seq", "sensor_id", "arrived_at", F.get("previous", 0)["seq"].alias("previous_seq"),
                          F.get("previous", 0)["arrived_at"].alias("previous_at"))
            .withColumn("gap_us", gap).where(F.col("gap_us") > limit_minutes * 60_000_000))


SENSOR_GAPS_SQL = f"""
SELECT *, epoch_us(arrived_at) - epoch_us(previous_at) AS gap_us FROM (
  SELECT seq, sensor_id, msg_time AS arrived_at, lag(seq) OVER w AS previous_seq, lag(msg_time) OVER w AS previous_at
  FROM ({SENSOR_READINGS_SQL}) JOIN (SELECT seq, msg_time FROM sensor_messages) USING (seq)
  WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
WHERE epoch_us(arrived_at) - epoch_us(previous_at) > 1800000000
"""


def sensor_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gapless hourly series per sensor: readings of each hour and the mean over the time that each value held."""
    readings = M.decode_sensor_readings(read_table(spark, tables_dir, "sensor_messages")).valid
    return hourly_means(readings, "sensor_id")


SENSOR_HOURLY_SERIES_SQL = f"""
WITH v AS MATERIALIZED ({SENSOR_READINGS_SQL}),
r AS (SELECT sensor_id, ts_ms, arg_max(value, seq) AS value FROM v WHERE isfinite(value) GROUP BY ALL),
s AS (SELECT *, ts_ms // 3600000 AS h,
             coalesce(lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms), (ts_ms // 3600000 + 1) * 3600000) AS until FROM r),
p AS (SELECT *, unnest(range(h, (until - 1) // 3600000 + 1)) AS hour FROM s)
SELECT sensor_id, make_timestamp(hour * 3600000000) AS hour_start, count(CASE WHEN hour = h THEN 1 END) AS n_readings,
       sum(value * (least(until, (hour + 1) * 3600000) - greatest(ts_ms, hour * 3600000)))
         / sum(least(until, (hour + 1) * 3600000) - greatest(ts_ms, hour * 3600000)) AS mean_value
FROM p GROUP BY sensor_id, hour
"""
