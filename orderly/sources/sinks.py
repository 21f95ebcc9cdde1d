"""Writers: quarantine tables, text lines, date-partitioned snapshots and JDBC appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_quarantine(invalid: DataFrame, path: str, topic: str | None = None) -> str:
    """Append undecodable messages (``seq``, raw ``value``, ``reason``) to a Parquet table."""
    out = invalid if topic is None else invalid.withColumn("topic", F.lit(topic))
    out.write.mode("append").parquet(path)
    return path


def format_pairs(df: DataFrame, key: str, count: str) -> DataFrame:
    """One text line per row, ``(key,count)``, as the word count saves its result."""
    return df.select(F.concat(F.lit("("), F.col(key), F.lit(","), F.col(count).cast("string"),
                              F.lit(")")).alias("value"))


def sink_text(lines: DataFrame, path: str) -> str:
    """Write a single string column as text files into a new folder (an existing one is an error)."""
    lines.write.mode("errorifexists").text(path)
    return path


def sink_snapshot_partitions(df: DataFrame, path: str, by: str = "snapshot_date") -> str:
    """Append rows to a table partitioned by ``by``; rows already stored are never rewritten.

    Rows are grouped by partition value first, so each partition gets one new file.
    """
    df.repartition(by).write.mode("append").partitionBy(by).parquet(path)
    return path


def sink_jdbc_append(df: DataFrame, url: str, table: str, columns: Sequence[str],
                     properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Insert ``columns`` of ``df`` into a database table in batches.

    Spark commits per partition; for an all-or-nothing load, append to a
    staging table and move it with one ``INSERT ... SELECT`` in the database.
    """
    (df.select(*columns).write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def sink_jdbc_all_or_nothing(df: DataFrame, url: str, table: str, columns: Sequence[str], staging: str,
                             properties: dict[str, str] | None = None) -> None:
    """Load ``columns`` of ``df`` into ``table`` completely or not at all.

    The executors write the rows into a new ``staging`` table (an existing
    one is an error); one ``INSERT ... SELECT`` then moves them in a single
    database transaction, and the staging table made here is dropped.  Only
    those statements run on the driver.
    """
    props = properties or {}
    (df.select(*columns).write.mode("errorifexists").jdbc(url, staging, properties=props))
    jvm = df.sparkSession.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        # Quoted as Spark quoted them when it created the tables.
        cols = ", ".join(dialect.quoteIdentifier(c) for c in columns)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
