"""Connectors: executor-side fetching, JDBC loads and text lines."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from orderly.sources.sinks import sink_jdbc_all_or_nothing, sink_jdbc_append


@pytest.fixture
def derby_url(tmp_path):
    # an in-process, in-memory database: no server, no port
    return f"jdbc:derby:memory:orderly{abs(hash(str(tmp_path)))};create=true"


def test_jdbc_append_and_atomic_load(spark, derby_url):
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    at = datetime(2024, 5, 1)
    df = spark.createDataFrame([(1, "a", 12.0, at), (4, "", 3.6, at)],
                               "id long, name string, value double, processed_at timestamp")
    cols = ["id", "name", "value", "processed_at"]
    sink_jdbc_append(df, derby_url, "LOADED", cols, props)
    sink_jdbc_append(df, derby_url, "LOADED", cols, props)
    back = spark.read.jdbc(derby_url, "LOADED", properties=props)
    assert back.count() == 4
    sink_jdbc_all_or_nothing(df.where(F.col("id") == 1), derby_url, "LOADED", cols, "LOADED_STAGE", props)
    assert spark.read.jdbc(derby_url, "LOADED", properties=props).count() == 5
    # the staging table made by the load is gone, so a second load works too
    sink_jdbc_all_or_nothing(df.where(F.col("id") == 1), derby_url, "LOADED", cols, "LOADED_STAGE", props)
    assert spark.read.jdbc(derby_url, "LOADED", properties=props).count() == 6


def test_snapshot_partitions_keep_stored_rows(spark, tmp_path):
    from datetime import date

    from orderly.sources.sinks import sink_snapshot_partitions

    path = str(tmp_path / "snaps")
    first = spark.createDataFrame([(date(2023, 1, 1), "a", 1), (date(2023, 1, 2), "a", 2)],
                                  "snapshot_date date, repo string, stars long")
    sink_snapshot_partitions(first, path)
    # a partly filled day gets its missing row; the stored one stays as it is
    sink_snapshot_partitions(spark.createDataFrame([(date(2023, 1, 2), "b", 5)],
                                                   "snapshot_date date, repo string, stars long"), path)
    got = sorted((r.snapshot_date.day, r.repo, r.stars) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a", 1), (2, "a", 2), (2, "b", 5)]
