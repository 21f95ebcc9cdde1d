"""Regular series from irregular readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.operators.ordered import with_previous_rows
from orderly.session import materialize

HOUR_MS = 3_600_000


def hourly_means(readings: DataFrame, key: str, ts: str = "ts_ms", value: str = "value", seq: str = "seq") -> DataFrame:
    """A gapless hourly series of each key: ``key``, ``hour_start``, ``n_readings`` and ``mean_value``.

    A value holds until the key's next reading, the last one until its hour ends, and an hour's
    mean weighs values by the time they hold.  Hours run from the key's first reading to its last.
    Of several readings with one time, only the one with the largest ``seq`` counts; NaN, infinite
    and null values don't count at all.

    The previous reading comes from a one-row halo over time ranges, so that a busy key is spread
    over many tasks, and each stretch of time is cut at full hours before anything is added up.
    """
    usable = readings.where(F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))))
    once = materialize(usable.groupBy(key, F.col(ts).alias("at")).agg(F.max_by(value, seq).alias("held")), "series_readings")
    before = with_previous_rows(once, [key], ["at"], 1, ["at", "held"], "previous").select(
        key, F.get("previous", 0)["at"].alias("start"), F.col("at").alias("end"), F.get("previous", 0)["held"].alias("held"))
    last = once.groupBy(key).agg(F.max("at").alias("start"), F.max_by("held", "at").alias("held"))
    last = last.select(key, "start", F.expr(f"start - pmod(start, {HOUR_MS}) + {HOUR_MS}").alias("end"), "held")

    stretches = before.where(F.col("start").isNotNull()).unionByName(last)
    first_hour, last_hour = (F.expr(f"({c} - pmod({c}, {HOUR_MS})) div {HOUR_MS}") for c in ("start", "`end` - 1"))
    cut = stretches.withColumn("first_hour", first_hour).withColumn("hour", F.explode(F.sequence("first_hour", last_hour)))
    share = (F.least("end", (F.col("hour") + 1) * HOUR_MS) - F.greatest("start", F.col("hour") * HOUR_MS)) / HOUR_MS
    return cut.withColumn("share", share).groupBy(key, "hour").agg(
        F.count_if(F.col("hour") == F.col("first_hour")).alias("n_readings"),
        (F.sum(F.col("held") * F.col("share")) / F.sum("share")).alias("mean_value")).select(
        key, F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "n_readings", "mean_value")
