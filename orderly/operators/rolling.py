"""Cumulative and rolling aggregates: row frames, calendar-day frames and last-n means.

All of them avoid windows that hold a whole key (or the whole table) in one
task.  An order ``(primary, secondary)`` such as ``(sale_date, entry_id)`` is
handled in two levels: totals per ``primary`` value are folded over value
ranges, and rows sharing a ``primary`` value are folded over ``secondary``
ranges, so neither a busy key nor a busy day is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.operators.ordered import Agg, range_frame_sum, running, with_previous_rows


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def _add(a, b):
    """Sum of two partial sums where either may be NULL (nothing summed)."""
    return F.coalesce(a + b, a, b)


def cumulative_sum(df: DataFrame, value: str, keys: Sequence[str], primary: str, secondary: str,
                   out: str) -> DataFrame:
    """Running total of ``value`` per ``keys`` in ``(primary, secondary)`` order, a ROWS frame.

    NULL values are skipped; a frame with nothing summed gives NULL.  Rows
    tied on the whole order (exact copies) take consecutive places.
    """
    keys = list(keys)
    typ = df.select(F.sum(value)).schema.fields[0].dataType
    per_primary = df.groupBy(*keys, primary).agg(F.sum(value).alias("__p"))
    before = running(per_primary, keys, [primary], {"__before": Agg("sum", "__p")}, exclusive=True)
    within = running(df, [*keys, primary], [secondary], {"__within": Agg("sum", value)})
    joined = _null_safe_join(within, before.select(*keys, primary, "__before"), [*keys, primary])
    return joined.withColumn(out, _add(F.col("__before"), F.col("__within")).cast(typ)).drop("__before", "__within")


def row_index(df: DataFrame, keys: Sequence[str], primary: str, secondary: str, out: str) -> DataFrame:
    """1-based position of each row within ``keys`` in ``(primary, secondary)`` order."""
    keys = list(keys)
    ones = df.withColumn("__one", F.lit(1).cast("long"))
    per_primary = ones.groupBy(*keys, primary).agg(F.sum("__one").alias("__p"))
    before = running(per_primary, keys, [primary], {"__before": Agg("sum", "__p")}, exclusive=True)
    within = running(ones, [*keys, primary], [secondary], {"__within": Agg("sum", "__one")})
    joined = _null_safe_join(within, before.select(*keys, primary, "__before"), [*keys, primary])
    return (joined.withColumn(out, (F.coalesce(F.col("__before"), F.lit(0)) + F.col("__within")).cast("long"))
            .drop("__before", "__within", "__one"))


def rolling_rows_sum(df: DataFrame, value: str, keys: Sequence[str], primary: str, secondary: str,
                     rows: int, out: str) -> DataFrame:
    """Sum of each row and the ``rows - 1`` rows before it within ``keys``.

    Positions are dense integers, so a ROWS frame of ``rows`` rows equals a
    RANGE frame of width ``rows`` over the position.
    """
    typ = df.select(F.sum(value)).schema.fields[0].dataType
    pos = row_index(df, keys, primary, secondary, "__pos")
    r = range_frame_sum(pos, list(keys), "__pos", rows, {out: value})
    return r.withColumn(out, F.col(out).cast(typ)).drop("__pos")


def rolling_days_sum(df: DataFrame, value: str, keys: Sequence[str], date_col: str, days: int,
                     out: str) -> DataFrame:
    """Sum of ``value`` over rows of the same keys dated within the ``days`` days ending
    on the row's date (both ends included); rows of one date share the result."""
    keys = list(keys)
    typ = df.select(F.sum(value)).schema.fields[0].dataType
    daily = (df.groupBy(*keys, date_col).agg(F.sum(value).alias("__d"))
             .withColumn("__day", F.unix_date(F.col(date_col))))
    framed = range_frame_sum(daily, keys, "__day", days, {"__r": "__d"})
    joined = _null_safe_join(df, framed.select(*keys, date_col, "__r"), [*keys, date_col])
    return joined.withColumn(out, F.col("__r").cast(typ)).drop("__r")


def rolling_mean_last_n(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, n: int,
                        avg_out: str = "average", count_out: str = "n_values",
                        bounds_from: DataFrame | None = None, bounds_col: str | None = None) -> DataFrame:
    """Mean and count of each key's last ``n`` values (this one included), for every row.

    The sum runs from the oldest to the newest value each time; a NaN among
    them gives NaN.  The ``n - 1`` earlier values come from a halo, so a busy
    key is spread over many tasks.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n == 1:
        return df.withColumn(avg_out, F.col(value).cast("double")).withColumn(count_out, F.lit(1).cast("long"))
    prev = with_previous_rows(df, keys, order, n - 1, [value], "__prev", bounds_from=bounds_from,
                              bounds_col=bounds_col)
    vals = F.concat(F.transform(F.col("__prev"), lambda x: x[value].cast("double")),
                    F.array(F.col(value).cast("double")))
    return (prev.withColumn("__vals", vals)
            .withColumn(count_out, F.size("__vals").cast("long"))
            .withColumn(avg_out, F.aggregate("__vals", F.lit(0.0), lambda acc, x: acc + x) / F.col(count_out))
            .drop("__prev", "__vals"))
