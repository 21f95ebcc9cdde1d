"""Sales frames: the gap fixture, and DuckDB on real and odd tables."""

import os
from datetime import date

import pytest

from orderly.plans import sales as S
from tests.helpers import SALES, assert_same_rows, dec, duck_rows, spark_rows, write_tables

JOBS = {
    "cumulative_daily_sales": (S.cumulative_daily_sales, S.CUMULATIVE_DAILY_SALES_SQL),
    "cumulative_sales_per_store": (S.cumulative_sales_per_store, S.CUMULATIVE_SALES_PER_STORE_SQL),
    "rolling_sales_30_rows": (S.rolling_sales_30_rows, S.ROLLING_SALES_30_ROWS_SQL),
    "rolling_sales_30_days": (S.rolling_sales_30_days, S.ROLLING_SALES_30_DAYS_SQL),
    "rolling_sales_30_days_per_store": (S.rolling_sales_30_days_per_store, S.ROLLING_SALES_30_DAYS_PER_STORE_SQL),
    "store_missing_days": (S.store_missing_days, S.STORE_MISSING_DAYS_SQL),
}

# Gaps, a repeated date and a NULL amount.
GAPS = [(1, 1, date(2024, 1, 1), dec(10)), (2, 1, date(2024, 1, 2), dec(20)), (3, 1, date(2024, 1, 30), dec(30)),
        (4, 1, date(2024, 1, 31), dec(40)), (5, 1, date(2024, 1, 31), dec(5)),
        (6, 1, date(2024, 3, 15), None), (7, 1, date(2024, 3, 16), dec(7))]


@pytest.fixture(scope="module")
def gap_dir():
    return write_tables({"store_daily_sales": (GAPS, SALES)})


def test_gap_fixture(spark, gap_dir):
    cum = {r.entry_id: r.cumulative_sum for r in S.cumulative_daily_sales(spark, gap_dir).collect()}
    assert [cum[i] for i in range(1, 8)] == [dec(x) for x in (10, 30, 60, 100, 105, 105, 112)]
    days = {r.entry_id: r.rolling_sum for r in S.rolling_sales_30_days(spark, gap_dir).collect()}
    assert [days[i] for i in range(1, 8)] == [dec(10), dec(30), dec(60), dec(95), dec(95), None, dec(7)]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_fixture_equals_sql(spark, gap_dir, name):
    fn, sql = JOBS[name]
    assert_same_rows(spark_rows(fn(spark, gap_dir)), duck_rows(sql, gap_dir))


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_equals_sql_on_tables(spark, data_root, name, which):
    d = os.path.join(data_root, which)
    fn, sql = JOBS[name]
    assert_same_rows(spark_rows(fn(spark, d)), duck_rows(sql, d, {"store_daily_sales"}))
