"""Global positions from two passes: totals of each part, then the sums of the parts before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_base(rows: DataFrame, totals: DataFrame, part: str, total: str | Column) -> DataFrame:
    """Add ``base``, the sum of ``total`` over the parts of ``totals`` with a smaller number.

    A part is what one task wrote, so there are as many parts as tasks: two numbers
    for each, small enough to sum in one place and to send to every executor.
    """
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = totals.groupBy(part).agg(F.sum(total).alias("base"))
    sums = sums.select(part, F.coalesce(F.sum("base").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(sums), part)
