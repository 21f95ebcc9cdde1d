"""Daily snapshot backfill: the date grid, the missing part, and the current numbers.

The numbers written for a past date are the repository's current numbers
when fetched (with ``fetched_at`` kept beside them), not history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.sources.messages import once

REPO_SCHEMA = ("full_name string, stargazers_count long, forks_count long, open_issues_count long, "
               "updated_at string")


def date_grid(entities: DataFrame, start: date, end: date, out: str = "snapshot_date") -> DataFrame:
    """Every entity row paired with every date from ``start`` to ``end`` (both included).

    Generated per entity row with ``explode(sequence(...))``: no join, and the
    work is spread with the entities.
    """
    return entities.withColumn(out, F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))))


def missing_pairs(grid: DataFrame, existing: DataFrame, grid_name: str, existing_name: str,
                  date_col: str = "snapshot_date") -> DataFrame:
    """Grid pairs with no existing row of that date whose name matches ignoring letter case."""
    g = grid.withColumn("__k", F.lower(F.col(grid_name)))
    e = existing.select(F.col(date_col).alias("__d"), F.lower(F.col(existing_name)).alias("__k")).distinct()
    return (g.join(e, (g[date_col] == e["__d"]) & (g["__k"] == e["__k"]), "left_anti").drop("__k"))


def current_numbers(responses: DataFrame, key: str = "repo_id") -> DataFrame:
    """Latest good answer per repository.

    A good answer has status 200 and a JSON object body with integer
    ``stargazers_count`` and ``forks_count``; the latest is the largest
    ``fetched_at``, ties by the largest ``response_id``.  Returns ``key,
    stars, forks, open_issues, last_updated, fetched_at``.
    """
    t = F.trim(F.col("body"), F.lit(" \t\r\n"))
    parsed = once(responses.select(key, "response_id", "fetched_at", "status", "body"),
                  F.when(t.startswith("{") & t.endswith("}"), F.from_json("body", REPO_SCHEMA)), "j")
    good = parsed.where((F.col("status") == 200) & F.col("j.stargazers_count").isNotNull()
                        & F.col("j.forks_count").isNotNull())
    rec = F.struct(
        F.col("j.stargazers_count").alias("stars"), F.col("j.forks_count").alias("forks"),
        F.col("j.open_issues_count").alias("open_issues"),
        F.col("j.updated_at").try_cast("timestamp").alias("last_updated"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    latest = good.groupBy(key).agg(F.max_by(rec, F.struct("fetched_at", "response_id")).alias("r"))
    return latest.select(key, "r.*")
