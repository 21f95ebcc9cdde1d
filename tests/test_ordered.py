"""The bucketed ordered scans must equal plain windows, whatever the bounds."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderly.operators import ordered
from orderly.operators.ordered import Agg, range_frame_sum, running, with_bucket, with_previous_rows


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # key "hot" holds about a third of the rows; some values are NULL
        key = "hot" if rnd.random() < 0.33 else rnd.choice(["a", "b", "c", None])
        val = None if rnd.random() < 0.1 else Decimal(rnd.randint(-500, 500)) / 10
        out.append((i * 3 + rnd.randint(0, 2), key, val, rnd.randint(0, 50)))
    return out


def test_ranges_match_bisect(spark):
    import bisect

    bounds = [3, 7, 7.5, 20, 100]
    df = spark.createDataFrame([(float(x),) for x in range(-2, 120)] + [(None,)], "x double")
    got = {r.x: r.b for r in with_bucket(df, F.col("x"), bounds, "b").collect()}
    for x, b in got.items():
        want = -1 if x is None else bisect.bisect_right(bounds, x)
        assert b == want, (x, b, want)


@pytest.mark.parametrize("n_buckets", [7, 300])
def test_running_sum_max_last_equal_plain_window(spark, n_buckets):
    df = spark.createDataFrame(_rows(), "seq long, k string, v decimal(18,1), t int")
    df = df.withColumn("tag", F.when(F.col("t") % 3 == 0, F.col("seq")))
    got = running(df, ["k"], ["seq"], {"s": Agg("sum", "v"), "m": Agg("max", "t"), "l": Agg("last", "tag")},
                  n_buckets=n_buckets)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.sum("v").over(w).alias("s"), F.max("t").over(w).alias("m"),
                     F.last("tag", ignorenulls=True).over(w).alias("l"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("n_buckets", [5, 200])
def test_running_exclusive_and_descending(spark, n_buckets):
    df = spark.createDataFrame(_rows(seed=3), "seq long, k string, v decimal(18,1), t int")
    got = running(df, [], ["v", "seq"], {"s": Agg("sum", "t")}, exclusive=True, n_buckets=n_buckets,
                  descending=True)
    w = (Window.orderBy(F.col("v").desc_nulls_last(), F.col("seq").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    want = df.select("*", F.sum("t").over(w).alias("s"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("n_buckets", [9, 250])
def test_previous_rows_equal_lag(spark, n_buckets):
    df = spark.createDataFrame(_rows(seed=11), "seq long, k string, v decimal(18,1), t int")
    got = with_previous_rows(df, ["k"], ["seq"], 3, ["v", "t"], "prev", n_buckets=n_buckets)
    got = got.select("seq", F.transform("prev", lambda x: x["t"]).alias("p"))
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(-3, -1)
    want = df.select("seq", F.collect_list("t").over(w).alias("p"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("n_buckets", [11, 180])
def test_range_frame_sum_equal_plain_window(spark, n_buckets):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y"]), rnd.randint(0, 200), rnd.choice([None, 1, 2, 5])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, d int, v int")
    got = range_frame_sum(df, ["k"], "d", 30, {"s": "v"}, n_buckets=n_buckets)
    w = Window.partitionBy("k").orderBy("d").rangeBetween(-29, 0)
    want = df.select("*", F.sum("v").over(w).alias("s"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_range_frame_copies_a_row_once_at_most(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(ordered, "with_bucket", lambda df, key, bounds, out: seen.append(bounds) or with_bucket(df, key, bounds, out))
    range_frame_sum(spark.range(730).withColumn("v", F.lit(1)), [], "id", 30, {"s": "v"}, n_buckets=400)
    assert len(seen[0]) > 10 and all(b - a >= 30 for a, b in zip(seen[0], seen[0][1:]))


@pytest.mark.parametrize("n_buckets", [6, 160])
def test_dates_and_timestamps_order_like_plain_window(spark, n_buckets):
    rnd = random.Random(9)
    rows = []
    for i in range(300):
        d = date(2023, 1, 1) + timedelta(days=rnd.randint(0, 400))
        rows.append((rnd.choice(["p", "q"]), d, datetime(2024, 1, 1) + timedelta(seconds=i * 97), rnd.randint(1, 9)))
    df = spark.createDataFrame(rows, "k string, d date, ts timestamp, v int").dropDuplicates(["k", "d"])
    got = with_previous_rows(df, ["k"], ["d"], 1, ["v"], "prev", n_buckets=n_buckets)
    got = got.select("k", "d", F.get("prev", 0)["v"].alias("p"))
    want = df.select("k", "d", F.lag("v").over(Window.partitionBy("k").orderBy("d")).alias("p"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    got = running(df, ["k"], ["ts"], {"s": Agg("sum", "v")}, n_buckets=n_buckets)
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.sum("v").over(w).alias("s"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
