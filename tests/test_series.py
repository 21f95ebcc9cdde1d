"""Hourly series, forecasts, retention, the word index and merged API records."""

import json
import math
import os
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from orderly.plans import messages, sales, sensors, text
from tests.helpers import MESSAGES, SALES, assert_same_rows, dec, duck_rows, spark_rows, write_tables

CASES = {
    "weekly_user_retention": (messages.weekly_user_retention, messages.WEEKLY_USER_RETENTION_SQL),
    "word_index": (text.word_index, text.WORD_INDEX_SQL),
}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_equals_sql(spark, data_root, name, which):
    fn, sql = CASES[name]
    d = os.path.join(data_root, which)
    assert_same_rows(spark_rows(fn(spark, d)), duck_rows(sql, d))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_hourly_series_equals_sql(spark, data_root, which):
    d = os.path.join(data_root, which)
    got, want = sorted(spark_rows(sensors.sensor_hourly_series(spark, d))), sorted(duck_rows(sensors.SENSOR_HOURLY_SERIES_SQL, d))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], rel=1e-9)


def test_hourly_series_of_few_readings(spark):
    # made-up readings: a correction, a value that is no number, and a gap of two hours
    hour, t0 = 3_600_000, 1_704_067_200_000
    lines = [f"a,10,{t0 + hour // 2}", f"a,99,{t0 + 3 * hour}", f"a,30,{t0 + 3 * hour}", f"a,NaN,{t0 + 9 * hour}", f"a,40,{t0 + 3 * hour + hour // 4}", "b,1,-1"]
    d = write_tables({"sensor_messages": ([(k, 0, k, datetime(2024, 1, 1), None, v) for k, v in enumerate(lines)], MESSAGES)})
    got = sorted((r.sensor_id, r.hour_start, r.n_readings, r.mean_value) for r in sensors.sensor_hourly_series(spark, d).collect())
    start = datetime(2024, 1, 1)
    assert got == [("a", start, 1, 10.0), ("a", start + timedelta(hours=1), 0, 10.0), ("a", start + timedelta(hours=2), 0, 10.0),
                   ("a", start + timedelta(hours=3), 2, 37.5), ("b", datetime(1969, 12, 31, 23), 1, 1.0)]


def test_forecast_is_better_than_the_last_day_repeated(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.1")
    got = sales.store_sales_forecast(spark, d, forecast_path=f"{tmp_path}/coming").toPandas()
    daily = defaultdict(dict)
    entries = {r["entry_id"]: r for r in pq.read_table(f"{d}/store_daily_sales.parquet").to_pylist()}
    for r in entries.values():
        if r["daily_sales"] is not None:
            days = daily[r["store_id"]]
            days[r["sale_date"]] = days.get(r["sale_date"], 0) + r["daily_sales"]
    cut_off = max(max(days) for days in daily.values()) - timedelta(days=30)
    want, repeated = {}, 0
    for store, days in daily.items():
        before = [day for day in days if day <= cut_off]
        for day in days:
            if day > cut_off and before:
                want[store, day] = days[day]
                repeated += abs(days[day] - days[max(before)])
    assert {(r.store_id, r.sale_date): r.actual for r in got.itertuples()} == want
    assert (got.forecast - got.actual.astype(float)).abs().sum() < 0.8 * float(repeated)
    coming = spark.read.parquet(f"{tmp_path}/coming")
    assert coming.count() == 30 * len(daily) and coming.where("forecast is null").isEmpty()


def test_forecast_does_not_see_later_days(spark):
    # made-up takings of one store, and of one that closed long before
    first = date(2022, 1, 3)
    rows = [(k, 1, first + timedelta(days=k), dec(100 + k % 7)) for k in range(400)]
    later = [(k, s, day, dec(9e6) if day > first + timedelta(days=369) else amount) for k, s, day, amount in rows]
    closed = [(1000, 2, date(2015, 1, 1), dec(5))]
    a, b = (sales.store_sales_forecast(spark, write_tables({"store_daily_sales": (r + closed, SALES)})).collect() for r in (rows, later))
    assert {(r.sale_date, r.forecast) for r in a} == {(r.sale_date, r.forecast) for r in b} == {
        (first + timedelta(days=k), 100.0 + k % 7) for k in range(370, 400)}


def merged_by_hand(d):
    """Id to name, value and run of its latest version."""
    low = float("-inf")
    versions = defaultdict(list)
    for r in pq.read_table(f"{d}/loaded_records.parquet").to_pylist():
        value = (low, 0) if r["value"] is None else (0, math.inf, 1) if math.isnan(r["value"]) else (0, r["value"], 0)
        name = (r["name"] is not None, (r["name"] or "").encode())
        versions[r["id"]].append(((0, r["processed_at"], value, name), (r["name"], r["value"], None)))
    runs = defaultdict(list)
    for r in pq.read_table(f"{d}/api_responses.parquet").to_pylist():
        runs[r["run_id"]].append(r)
    for run, answers in runs.items():
        records, good = [], True
        for r in answers:
            try:
                found = json.loads(r["body"]) if r["status"] == 200 else None
            except (TypeError, ValueError):
                found = None
            if not isinstance(found, list) or not all(
                    isinstance(x, dict) and (x.get("value") is None or type(x["value"]) in (int, float)) for x in found):
                good = False
                break
            records += [((1, run, r["request_id"], k), x) for k, x in enumerate(found)]
        fields = {f for _, x in records for f in x}
        for at, x in records if good else ():
            if all(x.get(f) is not None and x[f] == x[f] for f in fields) and type(x.get("id")) is int:
                versions[x["id"]].append((at, (x["name"], x["value"] * 1.2, run)))
    return {k: max(v, key=lambda p: p[0])[1] for k, v in versions.items()}
