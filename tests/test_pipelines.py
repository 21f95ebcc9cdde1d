"""API load and repository backfill jobs: DuckDB, fixtures and reruns."""

import json
import os
from datetime import date, datetime

import pyarrow as pa
import pytest
from orderly.plans import repos as R
from tests.helpers import  write_tables


RESP = pa.schema([("request_id", pa.int64()), ("run_id", pa.int64()), ("url", pa.string()),
                  ("status", pa.int32()), ("fetched_at", pa.timestamp("us")), ("body", pa.string())])
T = datetime(2024, 3, 1)


def _api_dir():
    # made-up stored responses: run 1 is good, run 2 has a 503, run 3 has a quoted number
    good = '[{"id":1,"name":"a","value":10.0,"note":"x"},{"id":2,"name":null,"value":1.0,"note":"x"},' \
           '{"id":3,"name":"c","value":NaN,"note":"x"},{"id":4,"name":"","value":3.0,"note":"x"},' \
           '{"id":5,"name":"e","value":5.0,"note":null}]'
    rows = [(1, 1, "u", 200, T, good), (2, 1, "u", 200, T, '[{"id":6,"name":"f","value":2,"note":"y"}]'),
            (3, 2, "u", 200, T, '[{"id":7,"name":"g","value":1.0}]'), (4, 2, "u", 503, T, '{"error":"x"}'),
            (5, 3, "u", 200, T, '[{"id":8,"name":"h","value":"2.5"}]'), (6, 4, "u", 204, T, ""),
            (7, 5, "u", 200, T, '[{"id":9,"name":"i","value":1.0},{"id":10')]
    return write_tables({"api_responses": (rows, RESP)})


SNAP = pa.schema([("snapshot_date", pa.date32()), ("repo", pa.string()), ("stars", pa.int64()),
                  ("forks", pa.int64()), ("open_issues", pa.int64()), ("last_updated", pa.timestamp("us")),
                  ("fetched_at", pa.timestamp("us"))])
TRACKED = pa.schema([("repo_id", pa.int64()), ("full_name", pa.string()), ("tracked_since", pa.date32()),
                     ("active", pa.bool_())])
REPO_RESP = pa.schema([("response_id", pa.int64()), ("repo_id", pa.int64()), ("fetched_at", pa.timestamp("us")),
                       ("status", pa.int32()), ("body", pa.string())])


def test_backfill_fixture_and_rerun(spark, tmp_path):
    body = lambda n: json.dumps({"full_name": n, "stargazers_count": 5, "forks_count": 1,
                                 "open_issues_count": None, "updated_at": "2024-01-02T03:04:05Z"})
    d = write_tables({
        "tracked_repos": ([(1, "org/a", date(2022, 1, 1), True), (2, "org/b", date(2022, 1, 1), True),
                           (3, "org/c", date(2022, 1, 1), False)], TRACKED),
        "repo_responses": ([(1, 1, T, 200, body("org/a")), (2, 2, T, 200, body("org/b")),
                            (3, 2, datetime(2024, 3, 2), 502, None)], REPO_RESP),
        "repo_snapshots": ([(date(2023, 1, 1), "ORG/A", 1, 1, 1, T, T), (date(2023, 1, 1), "org/b", 1, 1, 1, T, T),
                            (date(2023, 1, 2), "org/a", 1, 1, 1, T, T)], SNAP),
    })
    target = str(tmp_path / "snaps")
    first = R.repo_stats_backfill(spark, d, target, date(2023, 1, 1), date(2023, 1, 3)).collect()
    assert sorted((r.snapshot_date.day, r.repo) for r in first) == [(2, "org/b"), (3, "org/a"), (3, "org/b")]
    assert all(r.open_issues is None and r.stars == 5 for r in first)
    assert spark.read.parquet(target).count() == 3
    again = R.repo_stats_backfill(spark, d, target, date(2023, 1, 1), date(2023, 1, 3)).collect()
    assert again == []
    assert spark.read.parquet(target).count() == 3


def test_backfill_in_place_keeps_partly_filled_dates(spark, tmp_path):
    body = json.dumps({"full_name": "org/a", "stargazers_count": 5, "forks_count": 1, "open_issues_count": 2,
                       "updated_at": "2024-01-02T03:04:05Z"})
    d = write_tables({
        "tracked_repos": ([(1, "org/a", date(2022, 1, 1), True), (2, "org/b", date(2022, 1, 1), True)], TRACKED),
        "repo_responses": ([(1, 1, T, 200, body), (2, 2, T, 200, body.replace("org/a", "org/b"))], REPO_RESP),
        "repo_snapshots": ([(date(2023, 1, 1), "org/a", 1, 1, 1, T, T)], SNAP),
    })
    table = str(tmp_path / "snapshots")
    spark.read.parquet(os.path.join(d, "repo_snapshots.parquet")).write.partitionBy("snapshot_date").parquet(table)
    new = R.repo_stats_backfill(spark, d, table, date(2023, 1, 1), date(2023, 1, 2)).collect()
    assert sorted((r.snapshot_date.day, r.repo) for r in new) == [(1, "org/b"), (2, "org/a"), (2, "org/b")]
    kept = spark.read.parquet(table)
    assert kept.count() == 4 and kept.where("stars = 1").count() == 1
