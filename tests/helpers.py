"""Shared test helpers: small Parquet tables and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def write_tables(tables: dict[str, tuple[list[tuple], pa.Schema]]) -> str:
    """Write each table as ``<dir>/<name>.parquet`` in a fresh folder; return the folder."""
    d = tempfile.mkdtemp(prefix="orderly-test-")
    for name, (rows, schema) in tables.items():
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, schema)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema), os.path.join(d, f"{name}.parquet"))
    return d


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(sql: str, tables_dir: str, names=None) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            n = f[: -len(".parquet")]
            if names is None or n in names:
                con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got, want, limit=10):
    g, w = norm_rows(got), norm_rows(want)
    if g != w:
        extra = list((g - w).items())[:limit]
        missing = list((w - g).items())[:limit]
        raise AssertionError(f"rows differ: {sum((g - w).values())} extra {extra}; "
                             f"{sum((w - g).values())} missing {missing}")


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


EMPLOYEES = pa.schema([("employee_id", pa.int64()), ("department_id", pa.int32()),
                       ("salary", pa.decimal128(18, 2))])
SALES = pa.schema([("entry_id", pa.int64()), ("store_id", pa.int32()), ("sale_date", pa.date32()),
                   ("daily_sales", pa.decimal128(18, 2))])
MESSAGES = pa.schema([("seq", pa.int64()), ("part_no", pa.int32()), ("msg_offset", pa.int64()),
                      ("msg_time", pa.timestamp("us")), ("msg_key", pa.string()), ("value", pa.string())])

__all__ = ["write_tables", "duck_rows", "spark_rows", "assert_same_rows", "dec", "EMPLOYEES", "SALES",
           "MESSAGES", "date"]
