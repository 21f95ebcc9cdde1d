"""Forecasts of daily amounts from each key's days of the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_forecast(known: DataFrame, wanted: DataFrame, today: Column, key: str, day: str, amount: str, recent_days: int = 365) -> DataFrame:
    """``wanted`` with a column ``forecast``, for keys that have a known day.

    ``known`` has one row for each key and known ``day`` up to ``today``, and ``wanted`` has later
    days.  The forecast is the median of the key's same weekdays in the last ``recent_days``,
    which single very good or bad days don't move.  Where there is none, it is the median of all
    its recent days, or else of all its days.  Days without a row are unknown, not zero.

    Medians come from sketches that Spark merges, so a long history is never sorted in one task.
    """
    amounts = known.select(key, F.weekday(day).alias("weekday"), F.col(amount).cast("double").alias("all"),
                           F.when(F.datediff(today, day) < recent_days, F.col(amount).cast("double")).alias("recent"))
    median = {c: F.percentile_approx(c, 0.5) for c in ("recent", "all")}
    weekdays = amounts.groupBy(key, "weekday").agg(median["recent"].alias("same_weekday"))
    levels = amounts.groupBy(key).agg(F.coalesce(median["recent"], median["all"]).alias("level"))
    return (wanted.withColumn("weekday", F.weekday(day)).join(levels, key).join(weekdays, [key, "weekday"], "left")
            .select(*wanted.columns, F.coalesce("same_weekday", "level").alias("forecast")))
