"""Repository statistics: current numbers, the 2023 daily backfill and star changes.

Tables: ``tracked_repos(repo_id, full_name, tracked_since, active)``,
``repo_responses(response_id, repo_id, fetched_at, status, body)`` and the
snapshot target ``repo_snapshots(snapshot_date, repo, stars, forks,
open_issues, last_updated, fetched_at)``.  Snapshot names match tracked
names up to letter case.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.operators import backfill as B
from orderly.operators.ordered import with_previous_rows
from orderly.session import run_dir
from orderly.sources.sinks import sink_snapshot_partitions
from orderly.sources.tables import read_table, table_path

START, END = date(2023, 1, 1), date(2023, 12, 31)
SNAPSHOT_COLS = ["snapshot_date", "repo", "stars", "forks", "open_issues", "last_updated", "fetched_at"]


def _active(spark, tables_dir):
    return read_table(spark, tables_dir, "tracked_repos").where(F.col("active")).select("repo_id", "full_name")


def repo_stats_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stars, forks, open issues and update time of each tracked repository."""
    tracked = read_table(spark, tables_dir, "tracked_repos").select("repo_id", "full_name")
    cur = B.current_numbers(read_table(spark, tables_dir, "repo_responses"))
    return tracked.join(cur, "repo_id").select("repo_id", "full_name", "stars", "forks", "open_issues",
                                               "last_updated", "fetched_at")


def backfill_grid(spark: SparkSession, tables_dir: str, start: date = START, end: date = END) -> DataFrame:
    """Every date of the range paired with every active tracked repository."""
    g = B.date_grid(_active(spark, tables_dir), start, end)
    return g.select("snapshot_date", F.col("full_name").alias("repo"), "repo_id")


def backfill_missing_days(spark: SparkSession, tables_dir: str, start: date = START, end: date = END,
                          snapshots: DataFrame | None = None) -> DataFrame:
    """The grid pairs that the snapshot table does not hold yet."""
    snaps = snapshots if snapshots is not None else read_table(spark, tables_dir, "repo_snapshots")
    grid = backfill_grid(spark, tables_dir, start, end)
    return B.missing_pairs(grid, snaps, "repo", "repo")


def repo_stats_backfill(spark: SparkSession, tables_dir: str, target_path: str | None = None,
                        start: date = START, end: date = END) -> DataFrame:
    """Fill every missing day of the range for each active repository with its current numbers.

    The snapshot table is the given ``repo_snapshots`` plus the rows already
    in ``target_path`` (partitioned by ``snapshot_date``; by default a fresh
    folder).  New rows are appended into their date partitions of the
    target, so every existing row stays, partly filled dates included, and a
    second run with the same target finds nothing missing and writes
    nothing.  Point ``target_path`` at the snapshot table itself to fill it
    in place.  Returns the rows written.
    """
    given_path = table_path(tables_dir, "repo_snapshots")
    target = target_path or run_dir(spark, "repo_snapshots")
    existing = read_table(spark, tables_dir, "repo_snapshots").select("snapshot_date", "repo")
    if target.rstrip("/") != given_path.rstrip("/") and _exists(spark, target):
        existing = existing.unionByName(spark.read.parquet(target).select("snapshot_date", "repo"))
    missing = backfill_missing_days(spark, tables_dir, start, end, snapshots=existing)
    cur = B.current_numbers(read_table(spark, tables_dir, "repo_responses"))
    new = missing.join(cur, "repo_id").select(*SNAPSHOT_COLS)
    # Materialise once: the rows written and the rows returned are the same.
    staged = run_dir(spark, "repo_snapshots_new")
    new.write.mode("errorifexists").parquet(staged)
    written = spark.read.parquet(staged)
    sink_snapshot_partitions(written, target, "snapshot_date")
    return written.select(*SNAPSHOT_COLS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def repo_daily_star_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and stored day, the change in stars since its previous stored day.

    A pair stored twice keeps the row with the latest ``fetched_at`` (then
    more stars).  The previous day comes from a one-row halo over date
    ranges, so a repository with a long history is not sorted in one task.
    """
    snaps = read_table(spark, tables_dir, "repo_snapshots")
    best = (snaps.groupBy("snapshot_date", "repo")
            .agg(F.max_by("stars", F.struct("fetched_at", "stars")).alias("stars")))
    prev = with_previous_rows(best, ["repo"], ["snapshot_date"], 1, ["snapshot_date", "stars"], "__prev")
    p = F.get(F.col("__prev"), 0)
    return prev.select("repo", "snapshot_date", "stars", p["snapshot_date"].alias("prev_date"),
                       (F.col("stars") - p["stars"]).alias("star_change"))


CURRENT_NUMBERS_SQL = """
good AS (
  SELECT repo_id, response_id, fetched_at,
         CAST(json_extract(body, '$.stargazers_count') AS BIGINT) AS stars,
         CAST(json_extract(body, '$.forks_count') AS BIGINT) AS forks,
         CAST(json_extract(body, '$.open_issues_count') AS BIGINT) AS open_issues,
         CAST(json_extract_string(body, '$.updated_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_updated
  FROM repo_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.stargazers_count') IN ('BIGINT', 'UBIGINT')
    AND json_type(body, '$.forks_count') IN ('BIGINT', 'UBIGINT')),
cur AS (
  SELECT repo_id, c.stars, c.forks, c.open_issues, c.last_updated, c.fetched_at FROM (
    SELECT repo_id, arg_max({'stars': stars, 'forks': forks, 'open_issues': open_issues,
                             'last_updated': last_updated, 'fetched_at': fetched_at},
                            {'f': fetched_at, 'r': response_id}) AS c
    FROM good GROUP BY repo_id))
"""

REPO_STATS_SNAPSHOT_SQL = f"""
WITH {CURRENT_NUMBERS_SQL}
SELECT t.repo_id, t.full_name, cur.stars, cur.forks, cur.open_issues, cur.last_updated, cur.fetched_at
FROM tracked_repos t JOIN cur ON t.repo_id = cur.repo_id
"""

BACKFILL_GRID_SQL = """
SELECT CAST(d AS DATE) AS snapshot_date, full_name AS repo, repo_id
FROM tracked_repos, range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY) r(d)
WHERE active
"""

BACKFILL_MISSING_DAYS_SQL = f"""
SELECT g.* FROM ({BACKFILL_GRID_SQL}) g
WHERE NOT EXISTS (SELECT 1 FROM repo_snapshots s
                  WHERE s.snapshot_date = g.snapshot_date AND lower(s.repo) = lower(g.repo))
"""

REPO_STATS_BACKFILL_SQL = f"""
WITH {CURRENT_NUMBERS_SQL}
SELECT m.snapshot_date, m.repo, cur.stars, cur.forks, cur.open_issues, cur.last_updated, cur.fetched_at
FROM ({BACKFILL_MISSING_DAYS_SQL}) m JOIN cur ON m.repo_id = cur.repo_id
"""

REPO_DAILY_STAR_CHANGES_SQL = """
WITH best AS (SELECT snapshot_date, repo,
                     first(stars ORDER BY fetched_at DESC NULLS LAST, stars DESC NULLS LAST) AS stars
              FROM repo_snapshots GROUP BY snapshot_date, repo)
SELECT repo, snapshot_date, stars, lag(snapshot_date) OVER w AS prev_date, stars - lag(stars) OVER w AS star_change
FROM best WINDOW w AS (PARTITION BY repo ORDER BY snapshot_date)
"""
