"""Skew-safe ordered scans over keyed or unkeyed data.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, and a window without ``partitionBy`` sends the whole table to one
task.  When one key holds a large share of the rows (a crawler account, a
gateway sensor, a marketplace customer) that single task is the job's
critical path.

The functions here cut the ordering column into ranges whose bounds are
fixed once from an approximate quantile pass, and partition the work by
``(key, range)``.  Each range is processed by an ordinary window; what a
range needs from earlier ranges is brought in as a few extra rows:

* ``running``: distributive running aggregates (sum, max, min, last
  non-NULL value).  A per-(key, range) summary is folded over earlier
  ranges and injected as one *seed* row ahead of the range's own rows.
* ``with_previous_rows``: the ``n`` rows before each row (for ``lag`` and
  for ROWS frames).  Each range receives a *halo* of the last ``n`` rows of
  its key from earlier ranges; ``with_halo`` returns the rows with their
  halos for callers that run their own window over them.
* ``range_frame_sum``: RANGE frames over a numeric order column; each row
  is copied into the later ranges that its frame reaches.

The bounds only decide how evenly the work spreads; results are exact for
any bounds, including when the quantile pass sees a different sample of
the data than the rows being processed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

SEED = "__seed"
BUCKET = "__bucket"


def default_buckets(df: DataFrame) -> int:
    """Number of ranges: twice the shuffle partitions, so each task gets a few."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2, 2 * parts)


def numeric_key(col: Column, dtype: DataType) -> Column:
    """A number that sorts like ``col``: days for dates, microseconds for timestamps."""
    if isinstance(dtype, DateType):
        return F.unix_date(col)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, TimestampNTZType):
        return F.unix_micros(col.cast("timestamp"))
    return col


def _key_of(df: DataFrame, col: str) -> Column:
    return numeric_key(F.col(col), df.schema[col].dataType)


def range_bounds(df: DataFrame, col: str, n_buckets: int, accuracy: int | None = None) -> list:
    """Approximate quantile bounds of ``col`` (as a number) cutting it into ``n_buckets`` ranges.

    One aggregate pass over a single column; only ``n_buckets - 1`` values reach
    the driver.  The sketch accuracy grows with the number of ranges so that
    their sizes stay even.  Duplicate bounds are removed, so a column with few
    distinct values gets fewer ranges.
    """
    if n_buckets <= 1:
        return []
    accuracy = accuracy or max(10000, 10 * n_buckets)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.select(F.percentile_approx(_key_of(df, col), probs, accuracy).alias("q")).first()
    qs = row["q"] if row is not None else None
    if not qs:
        return []
    out: list = []
    for q in qs:
        if q is not None and (not out or q > out[-1]):
            out.append(q)
    return out


def with_bucket(df: DataFrame, key: Column, bounds: Sequence, out: str = "__bucket") -> DataFrame:
    """Add ``out``, the range index of the numeric ``key``: the number of bounds ``<= key``.

    NULL goes to range ``-1``, which comes first in ascending and last in
    descending scans, matching NULLS FIRST and NULLS LAST respectively.

    The lookup is a binary search over the bounds as doubles.  Converting to
    double keeps the order (equal doubles share a range), so results stay
    exact; only the balance of the ranges can shift slightly.
    """
    inner = sorted({float(b) for b in bounds})
    if not inner:
        return df.withColumn(out, F.when(key.isNull(), F.lit(-1)).otherwise(F.lit(0)))
    tmp = f"{out}__key"
    found = Bucketizer(splits=[float("-inf"), *inner, float("inf")], inputCol=tmp, outputCol=f"{out}__found",
                       handleInvalid="keep").transform(df.withColumn(tmp, key.cast("double")))
    return (found.withColumn(out, F.when(F.col(tmp).isNull(), F.lit(-1)).otherwise(F.col(f"{out}__found").cast("int")))
            .drop(tmp, f"{out}__found"))


@dataclass(frozen=True)
class Agg:
    """A running aggregate: ``kind`` is sum, max, min or last (non-NULL)."""

    kind: str
    source: str


def add_buckets(df: DataFrame, order_col: str, n_buckets: int | None = None,
                bounds_from: DataFrame | None = None, bounds_col: str | None = None,
                bounds: Sequence | None = None) -> DataFrame:
    """Add the ``__bucket`` column: the range of ``order_col``.

    ``bounds`` may be given (from :func:`range_bounds`, shared by several
    scans); otherwise they are computed from ``bounds_from``/``bounds_col``,
    a cheaper relation such as the raw table's ``seq``, or from ``df``.
    """
    if bounds is None:
        n = n_buckets or default_buckets(df)
        src = bounds_from if bounds_from is not None else df
        bounds = range_bounds(src, bounds_col or order_col, n)
    return with_bucket(df, _key_of(df, order_col), bounds, BUCKET)


def _agg_expr(kind: str, c: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    if kind == "last":
        return F.last(c, ignorenulls=True)
    raise ValueError(f"unknown running aggregate {kind!r}")


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            aggs: dict[str, Agg], exclusive: bool = False,
            n_buckets: int | None = None, bounds_from: DataFrame | None = None,
            bounds_col: str | None = None, descending: bool = False,
            bounds: Sequence | None = None) -> DataFrame:
    """Running aggregates per key in ``order``, without a single-task window.

    ``order`` lists ascending columns (NULLs first), or descending ones (NULLs
    last) when ``descending`` is set; the first is range-bucketed.  Rows tied
    on the whole ``order`` get frame results in an arbitrary but consistent
    sequence, as with a ROWS frame in a plain window, so callers make the
    order unique when it matters.  ``exclusive`` stops each frame one row
    before the current row.  Output columns are the input columns plus one
    per entry of ``aggs``; sums skip NULLs and are NULL when nothing was
    summed.
    """
    keys = list(keys)
    order = list(order)
    b = add_buckets(df, order[0], n_buckets, bounds_from, bounds_col, bounds)

    # Working copies of the sources, typed like the aggregate so carries fit.
    work = {}
    for name, a in aggs.items():
        col = f"__a_{name}"
        typ = b.select(_agg_expr(a.kind, F.col(a.source))).schema.fields[0].dataType
        b = b.withColumn(col, F.col(a.source).cast(typ))
        work[name] = col

    # One summary row per (key, range): the range's own aggregate.
    ord_struct = F.struct(*[F.col(c) for c in order])
    summ_exprs = []
    for name, a in aggs.items():
        c = F.col(work[name])
        if a.kind == "last":
            pick = F.min_by if descending else F.max_by
            e = pick(c, F.when(c.isNotNull(), ord_struct))
        else:
            e = _agg_expr(a.kind, c)
        summ_exprs.append(e.alias(work[name]))
    summary = b.groupBy(*keys, BUCKET).agg(*summ_exprs)

    # Fold earlier ranges into a carry for each range (at most n_buckets rows per key).
    wb = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc() if descending else F.col(BUCKET).asc())
    wb = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, BUCKET, *[
        _agg_expr(a.kind, F.col(work[name])).over(wb).alias(work[name]) for name, a in aggs.items()])
    any_carry = F.lit(False)
    for name in aggs:
        any_carry = any_carry | F.col(work[name]).isNotNull()
    carry = carry.where(any_carry)

    # Seed rows: the carry in the working columns, placed ahead of the range's rows.
    seed_select = []
    for f in b.schema.fields:
        if f.name in keys or f.name == BUCKET or f.name in work.values():
            seed_select.append(F.col(f.name))
        else:
            seed_select.append(F.lit(None).cast(f.dataType).alias(f.name))
    seeds = carry.select(*seed_select).withColumn(SEED, F.lit(0))
    unioned = b.withColumn(SEED, F.lit(1)).unionByName(seeds)

    sort = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*keys, BUCKET).orderBy(F.col(SEED).asc(), *sort)
    w = w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    out_cols = [_agg_expr(a.kind, F.col(work[name])).over(w).alias(name) for name, a in aggs.items()]
    return (unioned.select("*", *out_cols).where(F.col(SEED) == 1)
            .drop(SEED, BUCKET, *work.values()))


def with_halo(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int,
              value_cols: Sequence[str], n_buckets: int | None = None,
              bounds_from: DataFrame | None = None, bounds_col: str | None = None,
              bounds: Sequence | None = None) -> DataFrame:
    """The rows of ``df`` (``__seed`` = 1) plus, for each ``(key, range)``, the last ``n``
    rows of the key from earlier ranges (``__seed`` = 0, only ``keys``, ``order`` and
    ``value_cols`` filled), all with ``__bucket``.

    A window over ``partitionBy(keys, __bucket)`` ordered by ``order`` then sees
    every row's ``n`` predecessors; callers drop the halo rows afterwards.
    ``order`` is ascending and its first column is range-bucketed.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = list(keys)
    order = list(order)
    vals = list(value_cols)
    b = add_buckets(df, order[0], n_buckets, bounds_from, bounds_col, bounds)
    sort = [F.col(c).asc_nulls_first() for c in order]

    # The last n rows of each (key, range), then for every range the last n rows
    # of all earlier ranges of the key: a bounded window over the tails.
    wr = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    tails = (b.select(*keys, BUCKET, *order, *[c for c in vals if c not in order])
             .withColumn("__rk", F.row_number().over(wr)).where(F.col("__rk") <= n).drop("__rk"))
    item = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__v_{c}") for c in vals])
    wt = (Window.partitionBy(*keys).orderBy(F.col(BUCKET).asc(), *sort)
          .rowsBetween(-(n - 1), 0))
    upto = (tails.withColumn("__upto", F.collect_list(item).over(wt))
            .withColumn("__rk", F.row_number().over(wr))
            .where(F.col("__rk") == 1)
            .select(*keys, BUCKET, "__upto"))
    # The halo for a range is the "up to" list of the key's previous non-empty range.
    wp = Window.partitionBy(*keys).orderBy(BUCKET)
    halos = (upto.withColumn("__halo", F.lag("__upto").over(wp))
             .where(F.col("__halo").isNotNull())
             .select(*keys, BUCKET, F.explode("__halo").alias("__h")))
    halo_cols = []
    for f in b.schema.fields:
        if f.name in keys or f.name == BUCKET:
            halo_cols.append(F.col(f.name))
        elif f.name in order:
            halo_cols.append(F.col(f"__h.{f.name}").cast(f.dataType).alias(f.name))
        elif f.name in vals:
            halo_cols.append(F.col(f"__h.__v_{f.name}").cast(f.dataType).alias(f.name))
        else:
            halo_cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    halo_rows = halos.select(*halo_cols).withColumn(SEED, F.lit(0))
    return b.withColumn(SEED, F.lit(1)).unionByName(halo_rows)


def with_previous_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       n: int, value_cols: Sequence[str], out: str,
                       n_buckets: int | None = None, bounds_from: DataFrame | None = None,
                       bounds_col: str | None = None, bounds: Sequence | None = None) -> DataFrame:
    """Attach to each row an array ``out`` of the up to ``n`` previous rows of its key.

    Each element is a struct of ``value_cols``, oldest first.  ``order`` is
    ascending and its first column is range-bucketed; ``(keys, order)`` should
    be unique so that "previous" is well defined.
    """
    unioned = with_halo(df, keys, order, n, value_cols, n_buckets, bounds_from, bounds_col, bounds)
    sort = [F.col(c).asc_nulls_first() for c in order]
    w = (Window.partitionBy(*keys, BUCKET).orderBy(*sort, F.col(SEED).asc())
         .rowsBetween(-n, -1))
    prev = F.collect_list(F.struct(*[F.col(c).alias(c) for c in value_cols])).over(w)
    return unioned.withColumn(out, prev).where(F.col(SEED) == 1).drop(SEED, BUCKET)


def range_frame_sum(df: DataFrame, keys: Sequence[str], order_col: str, width: int,
                    sums: dict[str, str], n_buckets: int | None = None) -> DataFrame:
    """Sum each column of ``sums`` over rows of the same key whose integral ``order_col``
    lies in ``[v - width + 1, v]`` for the row's value ``v`` (a RANGE frame).

    ``order_col`` must be integral (for dates use ``unix_date``).  A row whose
    value reaches into the next range is also placed there, so every range sees
    all rows its frames need.  Ranges are at least ``width`` wide, which leaves
    two copies of a row at most.
    """
    keys = list(keys)
    bounds: list = []
    for b in range_bounds(df, order_col, n_buckets or default_buckets(df)):
        if not bounds or b >= bounds[-1] + width:
            bounds.append(b)
    ranged = with_bucket(df, F.col(order_col), bounds, "__home")
    ranged = with_bucket(ranged, F.col(order_col) + F.lit(width - 1), bounds, "__reach")
    reach = F.greatest(F.coalesce(F.col("__reach"), F.col("__home")), F.col("__home"))
    copies = (ranged.withColumn(BUCKET, F.explode(F.sequence(F.col("__home"), reach)))
              .withColumn(SEED, (F.col(BUCKET) == F.col("__home")).cast("int"))
              .drop("__reach"))
    w = (Window.partitionBy(*keys, BUCKET).orderBy(F.col(order_col))
         .rangeBetween(-(width - 1), 0))
    out = copies.select("*", *[F.sum(F.col(src)).over(w).alias(name) for name, src in sums.items()])
    return out.where(F.col(SEED) == 1).drop(SEED, BUCKET, "__home")
