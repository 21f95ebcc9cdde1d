"""Abandoned carts and busiest hours, in one batch, in many and across a restart."""

import os

import pytest
from pyspark.sql import functions as F

from orderly.plans import streams as ST
from tests.helpers import assert_same_rows, duck_rows, spark_rows

JOBS = {"carts": (ST.abandoned_carts, ST.ABANDONED_CARTS_SQL), "peaks": (ST.user_peak_activity, ST.USER_PEAK_ACTIVITY_SQL)}


@pytest.mark.parametrize("name", JOBS)
def test_one_batch_equals_sql(spark, data_root, name):
    job, sql = JOBS[name]
    odd = os.path.join(data_root, "odd")
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(sql, odd))


@pytest.mark.parametrize("name", JOBS)
def test_many_batches_and_a_restart_equal_sql(spark, data_root, tmp_path, name):
    job, sql = JOBS[name]
    small = os.path.join(data_root, "sf0.001")
    table = spark.read.parquet(f"{small}/user_event_messages.parquet")
    middle = table.approxQuantile("seq", [0.5], 0)[0]
    steps = {"batch_rows": 400} if name == "carts" else {"max_files_per_trigger": 1}
    for k, part in enumerate((F.col("seq") <= middle, F.col("seq") > middle)):
        table.where(part).repartition(2, "msg_offset").write.parquet(f"{tmp_path}/tables/user_event_messages-{k}.parquet")
        got = job(spark, f"{tmp_path}/tables", work=f"{tmp_path}/work", **steps)
    assert_same_rows(spark_rows(got), duck_rows(sql, small))
    if name == "carts":  # most sessions are reported while the stream still runs
        assert not spark.read.parquet(f"{tmp_path}/work/carts/*/*").where("closed").isEmpty()
