"""Decoders and message-table jobs against DuckDB and hand-made payloads."""

import os
from datetime import datetime

import pytest

from orderly.plans import messages as P
from orderly.sources import messages as M
from tests.helpers import assert_same_rows, duck_rows, spark_rows

T0 = datetime(2024, 3, 1)


def _msgs(values):
    return [(i + 1, 0, i, T0, None, v) for i, v in enumerate(values)]


def test_sensor_payload_rules(spark):
    # made-up payloads covering each rule
    values = ["s,1.5,10", "s,1.5,10,x", ",1,2", "s,x,10", "s,1.5", "s,1,1.0", '"a,b",1,2',
              "s, 2.5 ,7", "s,NaN,3", "s,ERR,3", "s,n/a,3", "s,,3", None, "s,-4e2,+5"]
    df = spark.createDataFrame(_msgs(values), "seq long, part_no int, msg_offset long, msg_time timestamp, "
                                              "msg_key string, value string")
    got = {r.seq: (r.sensor_id, r.value, r.ts_ms) for r in M.decode_sensor_readings(df).valid.collect()}
    assert got[1] == ("s", 1.5, 10)
    assert got[2] == ("s", 1.5, 10)
    assert got[3] == ("", 1.0, 2)
    assert got[8] == ("s", 2.5, 7)
    assert got[9][1] != got[9][1]  # NaN
    assert got[14] == ("s", -400.0, 5)
    assert sorted(got) == [1, 2, 3, 8, 9, 14]
    bad = {r.seq for r in M.decode_sensor_readings(df).invalid.collect()}
    assert bad == {4, 5, 6, 7, 10, 11, 12, 13}


def test_json_payload_rules(spark):
    # made-up payloads covering each rule
    values = ['{"userId":"u1","eventType":"click","timestamp":10}', '{"userId":"u1"}', "{",
              '{"userId":"u1","eventType":"click","timestamp":"10"}',
              '{"userId":null,"eventType":"click","timestamp":10}',
              '{"eventType": " Click", "timestamp": 11, "userId": "ü", "page": "/p"}',
              '{"userId":"u1","eventType":"click","timestamp":10.5}', '[1]', None]
    df = spark.createDataFrame(_msgs(values), "seq long, part_no int, msg_offset long, msg_time timestamp, "
                                              "msg_key string, value string")
    got = {r.seq: (r.user_id, r.event_type, r.ts_ms) for r in M.decode_user_events(df).valid.collect()}
    assert got == {1: ("u1", "click", 10), 6: ("ü", " Click", 11)}


CASES = {
    "decode_sensor_readings": (P.decode_sensor_readings, P.DECODE_SENSOR_READINGS_SQL),
    "decode_user_events": (P.decode_user_events, P.DECODE_USER_EVENTS_SQL),
    "decode_orders": (P.decode_orders, P.DECODE_ORDERS_SQL),
    "decode_customer_updates": (P.decode_customer_updates, P.DECODE_CUSTOMER_UPDATES_SQL),
    "duplicate_messages": (P.duplicate_messages, P.DUPLICATE_MESSAGES_SQL),
    "late_user_events": (P.late_user_events, P.LATE_USER_EVENTS_SQL),
    "daily_active_users": (P.daily_active_users, P.DAILY_ACTIVE_USERS_SQL),
    "table_row_counts": (P.table_row_counts, P.TABLE_ROW_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_equals_sql(spark, data_root, name, which):
    d = os.path.join(data_root, which)
    fn, sql = CASES[name]
    assert_same_rows(spark_rows(fn(spark, d)), duck_rows(sql, d))


def test_decoders_quarantine_the_rest(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    q = str(tmp_path / "q")
    valid = P.decode_orders(spark, d, quarantine_path=q).count()
    bad = spark.read.parquet(q)
    assert valid + bad.count() == spark.read.parquet(os.path.join(d, "order_messages.parquet")).count()
    assert set(bad.columns) >= {"seq", "value", "reason", "topic"}


def test_approx_daily_users_within_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    est = {r.event_date: (r.users_estimate, r.n_events) for r in P.approx_daily_active_users(spark, d).collect()}
    exact = {r.event_date: (r.n_users, r.n_events) for r in P.daily_active_users(spark, d).collect()}
    assert est.keys() == exact.keys()
    for k, (u, n) in exact.items():
        assert abs(est[k][0] - u) <= 0.05 * u
        assert est[k][1] == n
