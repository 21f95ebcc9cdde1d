"""Enrichment of facts with the latest record of another input (a backward as-of join).

Each fact gets the whole latest update of its key that comes before it in
the given order; a fact with none is marked pending.  The update is carried
as one struct, so a NULL field of the latest record stays NULL instead of
falling back to an older record.

Facts and updates are merged into one tagged stream (updates first on equal
order values) and the "last update so far" is a running last-non-NULL
aggregate folded over order ranges, so a key with a huge share of the facts
is still spread over many tasks.  There is no join between the two inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.operators.ordered import Agg, running

UPDATE_SIDE, FACT_SIDE = 0, 1


def union_tagged(facts: DataFrame, updates: DataFrame, key: str, order: Sequence[str],
                 fact_cols: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """One frame of both inputs: ``key``, ``order`` columns, ``side``, ``fact`` struct, ``update`` struct."""
    f = facts.select(F.col(key), *[F.col(c) for c in order], F.lit(FACT_SIDE).alias("side"),
                     F.struct(*[F.col(c) for c in fact_cols]).alias("fact"),
                     F.lit(None).cast(updates.select(F.struct(*update_cols)).schema[0].dataType).alias("update"))
    u = updates.select(F.col(key), *[F.col(c) for c in order], F.lit(UPDATE_SIDE).alias("side"),
                       F.lit(None).cast(facts.select(F.struct(*fact_cols)).schema[0].dataType).alias("fact"),
                       F.struct(*[F.col(c) for c in update_cols]).alias("update"))
    return f.unionByName(u)


def enrich_latest(facts: DataFrame, updates: DataFrame, key: str, order: Sequence[str],
                  fact_cols: Sequence[str], update_cols: Sequence[str],
                  bounds_from: DataFrame | None = None, bounds_col: str | None = None) -> DataFrame:
    """Every fact with ``latest`` (the update struct, or NULL) and ``status``.

    ``order`` must contain the ordering columns of both inputs; the side tag
    is inserted after the first column so that updates precede facts with
    the same first ordering value.  Returns ``fact_cols``, ``latest`` and
    ``status`` ('enriched' or 'pending').
    """
    order = list(order)
    tagged = union_tagged(facts, updates, key, order, fact_cols, update_cols)
    full_order = [order[0], "side", *order[1:]]
    r = running(tagged, [key], full_order, {"latest": Agg("last", "update")},
                bounds_from=bounds_from, bounds_col=bounds_col)
    return (r.where(F.col("side") == FACT_SIDE)
            .select(*[F.col(f"fact.{c}").alias(c) for c in fact_cols], "latest",
                    F.when(F.col("latest").isNull(), F.lit("pending")).otherwise(F.lit("enriched")).alias("status")))


def latest_per_key(updates: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The last record of each key in ``order``, taken whole (partial aggregation, no sort)."""
    pos = F.struct(*[F.col(c) for c in order])
    rec = F.struct(*[F.col(c) for c in cols])
    return updates.groupBy(key).agg(F.max_by(rec, pos).alias("__r")).select(key, *[F.col(f"__r.{c}") for c in cols])
