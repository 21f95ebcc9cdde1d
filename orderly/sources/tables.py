"""Reading the raw tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderly.session import ship_package

MESSAGE_TABLES = ("user_event_messages", "sensor_messages", "order_messages", "customer_messages")

RAW_TABLES = (
    "user_event_messages", "sensor_messages", "order_messages", "customer_messages",
    "employees", "store_daily_sales", "log_lines", "api_responses", "loaded_records",
    "tracked_repos", "repo_responses", "repo_snapshots",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table, ``<tables_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))
