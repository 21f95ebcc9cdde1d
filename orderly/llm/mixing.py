"""Mixing sources to target weights, down a tree such as domain, language, source.

A token budget is split among the children of each node by their weights.  A child that
cannot use its share, even when all its documents are repeated ``max_epochs`` times, leaves
the rest to its siblings; only what the siblings cannot use either goes back to the node
above.  Each leaf then takes whole epochs of its documents, and of one more epoch, in an order
drawn from a seed, the first documents that fill up its budget.

The order is that of a hash of the id, so the cut is a single number for each leaf.  It is
found from token totals of hash ranges and an exact sum within one range, and the documents
themselves are then selected as they are read, without a shuffle of texts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderly.session import materialize

Path = tuple[str | None, ...]

#: Hash ranges of a leaf, as a number of bits.  One range is summed row by row.
RANGE_BITS = 12


def n_words(text: str = "text") -> Column:
    """Words of a text, as the size that budgets count in unless a tokenizer's counts are given."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def allocate(capacity: Mapping[Path, float], weights: Mapping[Path, float], budget: float, node: Path = ()) -> dict[Path, float]:
    """Each leaf's share of the budget, by the weights of the nodes on its path (1 where none is given).

    A weight counts against those of the node's siblings; ``capacity`` is the most a leaf can use.
    """
    if node in capacity:
        return {node: min(budget, capacity[node])}
    inside: dict[Path, dict[Path, float]] = {}
    for leaf, size in capacity.items():
        inside.setdefault(leaf[: len(node) + 1], {})[leaf] = size
    most, weight = {c: sum(leaves.values()) for c, leaves in inside.items()}, {c: weights.get(c, 1.0) for c in inside}
    share, unmet, left = dict.fromkeys(inside, 0.0), {c for c in inside if weight[c] > 0}, budget
    while unmet:
        per_weight = left / sum(weight[c] for c in unmet)
        short = {c for c in unmet if most[c] <= per_weight * weight[c]}
        for c in short or unmet:
            share[c] = most[c] if short else per_weight * weight[c]
        left -= sum(share[c] for c in short)
        unmet = unmet - short if short else set()
    return {leaf: got for c, leaves in inside.items() for leaf, got in allocate(leaves, weights, share[c], c).items()}


def mix(docs: DataFrame, levels: Mapping[str, str], weights: Mapping[Path, float], budget: float | None = None, max_epochs: int = 4,
        seed: int = 0, size: Column | None = None, id: str = "doc_id", epoch: str | None = None) -> DataFrame:
    """Rows of ``docs``, each as often as its leaf's budget repeats it.

    ``levels`` names the tree's levels from the top and gives each level's value as an SQL expression; null is a value
    like any other.  ``weights`` are those of nodes by path, ``budget`` is the number of tokens
    wanted (default: as many as there are), ``size`` a row's tokens (default: its words).
    ``epoch`` names a column to add with the number of the repetition, from 1.

    A leaf gets its budget exactly but for the last document taken.  Rows without tokens are
    kept once for every whole epoch.  Rows that repeat an id are taken together.  The leaves'
    totals are summed on the driver, so leaves should number in the millions at most.
    """
    spark, leaf = docs.sparkSession, F.array(*(F.expr(v).cast("string") for v in levels.values()))
    place = F.xxhash64(docs[id], F.lit(seed)).bitwiseXOR(F.lit(-(1 << 63)))  # compares as a signed number like the hash as an unsigned one
    sized = materialize(docs.select(leaf.alias("leaf"), place.alias("place"), (n_words() if size is None else size).cast("long").alias("size"))
                        .withColumn("range", F.shiftright("place", 64 - RANGE_BITS)), "mixing-sizes")
    totals = {tuple(k): v or 0 for k, v in sized.groupBy("leaf").agg(F.sum("size")).collect()}
    shares = allocate({k: float(v * max_epochs) for k, v in totals.items()}, weights, float(sum(totals.values()) if budget is None else budget))
    epochs = {k: int(shares[k] // v) if v else 1 for k, v in totals.items()}
    wanted = [([*k], shares[k] - epochs[k] * v) for k, v in totals.items() if v and shares[k] > epochs[k] * v]

    before = Window.partitionBy("leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sized.groupBy("leaf", "range").agg(F.sum("size").alias("total")).withColumn("before", F.coalesce(F.sum("total").over(before), F.lit(0)))
    cut = (ranges.join(F.broadcast(spark.createDataFrame(wanted, "leaf array<string>, wanted double")), "leaf")
           .where("before < wanted and wanted <= before + total").drop("total"))
    running = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    last = (sized.join(F.broadcast(cut), ["leaf", "range"]).withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(running), F.lit(0)))
            .where("before < wanted").groupBy("leaf").agg(F.max("place")))
    last = {tuple(k): v for k, v in last.collect()}
    plan = spark.createDataFrame([([*k], n, last.get(k)) for k, n in epochs.items()], "__leaf array<string>, __epochs int, __last long")

    copies = F.col("__epochs") + F.coalesce((place <= F.col("__last")).cast("int"), F.lit(0))
    rows = docs.join(F.broadcast(plan), leaf == F.col("__leaf")).where(copies > 0)
    return rows.select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), copies)).alias(epoch or "__epoch")).drop("__epoch")
