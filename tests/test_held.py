"""Stream jobs whose state outlives micro-batches, in one batch, in many and across a restart."""

import os

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from orderly.plans import streams as ST
from orderly.streaming.io import read_changelog
from tests.helpers import assert_same_rows, duck_rows, spark_rows

JOBS = {
    "ledger": (ST.order_ledger, ST.ORDER_LEDGER_SQL),
    "followup": (ST.pending_order_followup, ST.PENDING_ORDER_FOLLOWUP_SQL),
    "by event time": (ST.stream_order_enrichment_by_event_time, ST.STREAM_ORDER_ENRICHMENT_BY_EVENT_TIME_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_one_batch_equals_sql(spark, data_root, name):
    job, sql = JOBS[name]
    odd = os.path.join(data_root, "odd")
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(sql, odd))


@pytest.mark.parametrize("name", JOBS)
def test_many_batches_and_a_restart_equal_sql(spark, data_root, tmp_path, name):
    job, sql = JOBS[name]
    small = os.path.join(data_root, "sf0.001")
    tables = {t: spark.read.parquet(f"{small}/{t}.parquet") for t in ("order_messages", "customer_messages")}
    middle = tables["order_messages"].approxQuantile("seq", [0.5], 0)[0]
    for k, part in enumerate((F.col("seq") <= middle, F.col("seq") > middle)):
        for t, df in tables.items():
            df.where(part).repartition(2, "msg_offset").write.parquet(f"{tmp_path}/tables/{t}-{k}.parquet")
        got = job(spark, f"{tmp_path}/tables", work=f"{tmp_path}/work", batch_rows=150)
    assert_same_rows(spark_rows(got), duck_rows(sql, small))
    if name == "ledger":  # the output table itself holds each order once
        assert spark.read.parquet(f"{tmp_path}/work/out").count() == got.select("order_id").distinct().count()


def test_topic_health_equals_sql(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(spark_rows(ST.queue_topic_health(spark, odd)), duck_rows(ST.QUEUE_TOPIC_HEALTH_SQL, odd))


@pytest.mark.parametrize("job", [ST.order_ledger, ST.pending_order_followup, ST.stream_order_enrichment_by_event_time, ST.order_enrichment,
                                 ST.stream_session_summary, ST.user_session_timeout, ST.abandoned_carts])
def test_no_function_is_called_for_each_key(spark, data_root, tmp_path, monkeypatch, job):
    def per_key(*args, **kwargs):
        raise AssertionError("the cost would grow with the number of keys")

    for name in ("transformWithState", "transformWithStateInPandas", "applyInPandasWithState", "applyInPandas"):
        monkeypatch.setattr(GroupedData, name, per_key)
    assert not job(spark, os.path.join(data_root, "sf0.001"), work=str(tmp_path)).isEmpty()


def test_a_batch_of_the_changelog_is_not_gathered_in_one_task(spark, tmp_path):
    spark.range(9).write.parquet(f"{tmp_path}/batch_id=0/attempt=1")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large changelog
    try:
        plan = read_changelog(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
