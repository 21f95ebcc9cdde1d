"""Running and rolling totals of daily store takings, ``store_daily_sales``.

``store_daily_sales(entry_id bigint, store_id int, sale_date date,
daily_sales decimal(18,2))`` has gaps, store-days entered twice, exact
repeats and NULL amounts; all rows count.  Row frames order by
``(sale_date, entry_id)``; sums are exact decimals that skip NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.operators import rolling
from orderly.operators.forecast import daily_forecast
from orderly.session import materialize, run_dir
from orderly.sources.tables import read_table

COLS = ["entry_id", "store_id", "sale_date", "daily_sales"]


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_daily_sales").select(*COLS)


def cumulative_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total over all stores in date order (a row frame)."""
    out = rolling.cumulative_sum(sales(spark, tables_dir), "daily_sales", [], "sale_date", "entry_id",
                                 "cumulative_sum")
    return out.select(*COLS, "cumulative_sum")


CUMULATIVE_DAILY_SALES_SQL = """
SELECT *, sum(daily_sales) OVER (ORDER BY sale_date, entry_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sum
FROM store_daily_sales
"""


def cumulative_sales_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total within each store in date order."""
    out = rolling.cumulative_sum(sales(spark, tables_dir), "daily_sales", ["store_id"], "sale_date", "entry_id",
                                 "cumulative_sum")
    return out.select(*COLS, "cumulative_sum")


CUMULATIVE_SALES_PER_STORE_SQL = """
SELECT *, sum(daily_sales) OVER (PARTITION BY store_id ORDER BY sale_date, entry_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sum
FROM store_daily_sales
"""


def rolling_sales_30_rows(spark: SparkSession, tables_dir: str, rows: int = 30) -> DataFrame:
    """Sum of each row and the ``rows - 1`` rows before it, over all stores in date order."""
    out = rolling.rolling_rows_sum(sales(spark, tables_dir), "daily_sales", [], "sale_date", "entry_id",
                                   rows, "rolling_sum")
    return out.select(*COLS, "rolling_sum")


ROLLING_SALES_30_ROWS_SQL = """
SELECT *, sum(daily_sales) OVER (ORDER BY sale_date, entry_id
                                 ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_sum
FROM store_daily_sales
"""


def rolling_sales_30_days(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Sum over each row's date and the ``days - 1`` calendar days before it, all stores."""
    out = rolling.rolling_days_sum(sales(spark, tables_dir), "daily_sales", [], "sale_date", days, "rolling_sum")
    return out.select(*COLS, "rolling_sum")


ROLLING_SALES_30_DAYS_SQL = """
SELECT *, sum(daily_sales) OVER (ORDER BY sale_date
                                 RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS rolling_sum
FROM store_daily_sales
"""


def rolling_sales_30_days_per_store(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per store, sum over each row's date and the ``days - 1`` calendar days before it."""
    out = rolling.rolling_days_sum(sales(spark, tables_dir), "daily_sales", ["store_id"], "sale_date", days,
                                   "rolling_sum")
    return out.select(*COLS, "rolling_sum")


ROLLING_SALES_30_DAYS_PER_STORE_SQL = """
SELECT *, sum(daily_sales) OVER (PARTITION BY store_id ORDER BY sale_date
                                 RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS rolling_sum
FROM store_daily_sales
"""


def store_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, the calendar dates between its first and last stored day that have no row.

    Each store's span is generated from its own first and last date (at
    most the calendar between them), and the stored days are removed with
    an anti-join on ``(store_id, date)``.
    """
    df = sales(spark, tables_dir)
    spans = df.groupBy("store_id").agg(F.min("sale_date").alias("__a"), F.max("sale_date").alias("__b"))
    days = spans.select("store_id", F.explode(F.sequence("__a", "__b", F.expr("INTERVAL 1 DAY")))
                        .alias("missing_date"))
    stored = df.select("store_id", F.col("sale_date").alias("missing_date")).distinct()
    return days.join(stored, ["store_id", "missing_date"], "left_anti")


STORE_MISSING_DAYS_SQL = """
WITH spans AS (SELECT store_id, min(sale_date) AS a, max(sale_date) AS b FROM store_daily_sales GROUP BY 1)
SELECT s.store_id, CAST(d AS DATE) AS missing_date
FROM spans s, generate_series(s.a, s.b, INTERVAL 1 DAY) g(d)
WHERE NOT EXISTS (SELECT 1 FROM store_daily_sales x WHERE x.store_id = s.store_id AND x.sale_date = CAST(d AS DATE))
"""


def store_sales_forecast(spark: SparkSession, tables_dir: str, days: int = 30, forecast_path: str | None = None) -> DataFrame:
    """Forecast every store's next ``days`` days, and test the forecast on the last ``days`` days.

    The forecast of the days to come learns from all days and is saved to ``forecast_path``
    (``store_id``, ``sale_date``, ``forecast``).  Returned is the test: for each known day after the
    cut-off, its ``actual`` sales and what was forecast from the days up to the cut-off.
    Repeated entries count once, and days without an amount are unknown.
    """
    entries = sales(spark, tables_dir).dropDuplicates(["entry_id"]).where(F.col("daily_sales").isNotNull())
    daily = materialize(entries.groupBy("store_id", "sale_date").agg(F.sum("daily_sales").alias("actual")), "sales_by_day")
    last = F.lit(daily.agg(F.max("sale_date")).first()[0]).cast("date")
    entered = F.lit(read_table(spark, tables_dir, "store_daily_sales").agg(F.max("sale_date")).first()[0]).cast("date")

    coming = daily.select("store_id").distinct().withColumn("sale_date", F.explode(F.sequence(F.date_add(entered, 1), F.date_add(entered, days))))
    daily_forecast(daily, coming, last, "store_id", "sale_date", "actual").write.mode("errorifexists").parquet(
        forecast_path or run_dir(spark, "sales_forecast"))

    cut_off = F.date_sub(last, days)
    return daily_forecast(daily.where(F.col("sale_date") <= cut_off), daily.where(F.col("sale_date") > cut_off), cut_off, "store_id", "sale_date", "actual")
