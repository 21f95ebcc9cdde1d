"""Per-key ordered jobs: rolling averages, sessions and enrichment.

Hand-made messages check the arrival-order semantics; DuckDB checks the
jobs on the real and odd tables.
"""

import json
import os
from datetime import datetime

import pytest

from orderly.plans import orders as O
from orderly.plans import sensors as SN
from orderly.plans import sessions as SS
from orderly.sources.versioned import VersionedTable
from tests.helpers import MESSAGES, assert_same_rows, duck_rows, spark_rows, write_tables

T0 = datetime(2024, 3, 1)
BASE = 1_704_067_200_000  # 2024-01-01 UTC in ms


def _messages(rows):
    return [(seq, 0, seq, T0, None, v) for seq, v in rows]


def _ev(user, ts):
    # made-up user events for the test
    return json.dumps({"userId": user, "eventType": "click", "timestamp": ts})


def test_rolling_average_follows_arrival(spark):
    # sensor s1 sends 10..70 with falling timestamps; s2 is mixed in
    rows, seq = [], 0
    for i, v in enumerate([10, 20, 30, 40, 50, 60, 70]):
        seq += 1
        rows.append((seq, f"s1,{v},{1000 - i}"))
        seq += 1
        rows.append((seq, f"s2,{v * 100},{i}"))
    d = write_tables({"sensor_messages": (_messages(rows), MESSAGES)})
    got = sorted((r.seq, r.average, r.n_values) for r in SN.sensor_rolling_average_batch(spark, d).collect()
                 if r.sensor_id == "s1")
    assert [a for _, a, _ in got] == [10, 15, 20, 25, 30, 40, 50]
    assert [n for _, _, n in got] == [1, 2, 3, 4, 5, 5, 5]


def test_sessions_exact_gap_and_late_event(spark):
    rows = [(1, _ev("u1", BASE)), (2, _ev("u1", BASE + 1_800_000)), (3, _ev("u1", BASE + 3_600_001)),
            (4, _ev("u2", BASE + 1_000_000)), (5, _ev("u2", BASE)), (6, _ev("u2", BASE + 2_000_000))]
    d = write_tables({"user_event_messages": (_messages(rows), MESSAGES)})
    got = sorted(tuple(r) for r in SS.user_session_events_batch(spark, d).collect())
    assert got == sorted([("u1", "started", 1, None), ("u1", "ended", 3, 2), ("u1", "started", 3, None),
                          ("u1", "timeout", 3, 1), ("u2", "started", 4, None), ("u2", "ended", 6, 2),
                          ("u2", "started", 6, None), ("u2", "timeout", 6, 1)])
    by_time = {(r.user_id, r.n_events) for r in SS.user_session_summary(spark, d).collect()}
    assert by_time == {("u1", 2), ("u1", 1), ("u2", 3)}


def test_enrichment_fixture(spark):
    # made-up orders and customer records (names and e-mail addresses are invented)
    def order(o, c, t):
        return json.dumps({"orderId": o, "customerId": c, "amount": 1.5, "timestamp": t})

    def cust(c, name, t):
        return json.dumps({"customerId": c, "name": name, "email": f"{name}@x", "timestamp": t})

    o_rows = [(1, order("o1", "c1", 100)), (3, order("o2", "c1", 300)), (5, order("o3", "c1", 400)),
              (6, order("o4", "c1", 250)), (7, order("o5", "c2", 500))]
    c_rows = [(2, cust("c1", "Ann", 200)), (4, cust("c1", "Anne", 400))]
    d = write_tables({"order_messages": (_messages(o_rows), MESSAGES),
                      "customer_messages": (_messages(c_rows), MESSAGES)})
    by_seq = {r.order_id: r.name for r in O.order_enrichment_batch(spark, d).collect()}
    assert by_seq == {"o1": None, "o2": "Ann", "o3": "Anne", "o4": "Anne", "o5": None}
    by_time = {r.order_id: r.name for r in O.order_enrichment_by_event_time(spark, d).collect()}
    assert by_time == {"o1": None, "o2": "Ann", "o3": "Anne", "o4": "Ann", "o5": None}


def test_profile_merge_in_batches_equals_one_merge(spark, data_root, tmp_path):
    from orderly.sources import messages as M
    from orderly.sources.tables import read_table

    recs = M.decode_customer_updates(read_table(spark, os.path.join(data_root, "sf0.001"),
                                                "customer_messages")).valid
    one = VersionedTable(spark, str(tmp_path / "one"))
    want = spark_rows(O.merge_latest_profiles(one, recs))
    many = VersionedTable(spark, str(tmp_path / "many"))
    for part in recs.randomSplit([1.0, 1.0, 1.0], seed=3):
        got = O.merge_latest_profiles(many, part)
    assert_same_rows(spark_rows(got), want)
    assert many.versions() == [1, 2, 3]


CASES = {
    "sensor_gaps": (SN.sensor_gaps, SN.SENSOR_GAPS_SQL),
    "session_purchase_funnel": (SS.session_purchase_funnel, SS.SESSION_PURCHASE_FUNNEL_SQL),
    "sensor_rolling_average_batch": (SN.sensor_rolling_average_batch, SN.SENSOR_ROLLING_AVERAGE_BATCH_SQL),
    "sensor_rolling_average_by_event_time": (SN.sensor_rolling_average_by_event_time,
                                             SN.SENSOR_ROLLING_AVERAGE_BY_EVENT_TIME_SQL),
    "user_session_events_batch": (SS.user_session_events_batch, SS.USER_SESSION_EVENTS_BATCH_SQL),
    "user_session_events_by_event_time": (SS.user_session_events_by_event_time,
                                          SS.USER_SESSION_EVENTS_BY_EVENT_TIME_SQL),
    "user_session_summary": (SS.user_session_summary, SS.USER_SESSION_SUMMARY_SQL),
    "session_stats_per_user": (SS.session_stats_per_user, SS.SESSION_STATS_PER_USER_SQL),
    "order_enrichment_batch": (O.order_enrichment_batch, O.ORDER_ENRICHMENT_BATCH_SQL),
    "order_enrichment_by_event_time": (O.order_enrichment_by_event_time, O.ORDER_ENRICHMENT_BY_EVENT_TIME_SQL),
    "customer_latest_profile": (O.customer_latest_profile, O.CUSTOMER_LATEST_PROFILE_SQL),
    "customer_order_totals": (O.customer_order_totals, O.CUSTOMER_ORDER_TOTALS_SQL),
    "customer_profile_history": (O.customer_profile_history, O.CUSTOMER_PROFILE_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_equals_sql(spark, data_root, name, which):
    d = os.path.join(data_root, which)
    fn, sql = CASES[name]
    assert_same_rows(spark_rows(fn(spark, d)), duck_rows(sql, d))
