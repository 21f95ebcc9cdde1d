"""Exact deduplication by distributed radix partitioning, most significant digit first.

A digit is the next run of bytes of a document.  Each round splits every group of documents
by their next digit; a document alone in its group has no copy and leaves, and documents that
end in the same group are equal, as every byte before has been compared.  Digits grow from
round to round, so a text of n bytes takes about log(n) rounds, and only documents that share
all their bytes so far carry the rest of their text into the next one.

A round counts each digit before the shuffle, so thousands of copies in one group cost one row
per task there.  The counts are stored before they are joined back, which lets Spark split the
rows of a very large group over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.session import materialize


def folded(text: str) -> Column:
    """The text in lower case as far as A-Z go; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _matches(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    return reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in keys])


def copies(docs: DataFrame, id: str = "doc_id", text: str = "text", first: int = 256, growth: int = 8) -> DataFrame:
    """The documents that have copies: ``id``, ``row``, ``keep_id`` and ``group_size``.

    ``row`` is a hash of the text that tells apart documents which share an id.
    ``first`` is the length of the first digit in bytes, ``growth`` the factor from one to the next.
    """
    rest = F.encode(folded(text), "UTF-8")
    left = docs.select(F.col(id).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("row"), F.lit(None).cast("long").alias("group"),
                       rest.alias("rest"))
    found, size = [], first
    while True:
        split = left.select("id", "row", "group", F.expr(f"substring(rest, 1, {size})").alias("digit"), (F.length("rest") <= size).alias("ended"),
                            F.expr(f"substring(rest, {size + 1})").alias("rest"))
        keys = ["group", "digit", "ended"]
        groups = materialize(split.groupBy(*keys).agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                             .where("group_size > 1").withColumn("next", F.monotonically_increasing_id()), "digit-groups")
        split = materialize(split.join(groups, _matches(split, groups, keys)).select(
            "id", "row", F.col("next").alias("group"), "rest", split["ended"], "keep_id", "group_size"), "digit-members")
        found.append(split.where("ended").select("id", "row", "keep_id", "group_size"))
        left, size = split.where("not ended").select("id", "row", "group", "rest"), size * growth
        if left.isEmpty():
            return reduce(DataFrame.unionAll, found)


def exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row, which row of equal text stays: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are the same after lower-casing A-Z; null counts as empty.  Of
    equal texts, the one with the largest id stays.  Rows that repeat both id and text are one
    document: they count in ``group_size`` and stay or go together.  A row with a null id stays
    only if no equal text has an id.  Other columns are not read; an empty table gives no rows.
    """
    found = copies(docs, id, text).groupBy("id", "row").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    rows = docs.select(F.col(id).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("row_hash"),
                       F.sha2(F.encode(folded(text), "UTF-8"), 256).alias("text_sha256"))
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["id"]) & (rows["row_hash"] == found["row"]), "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows, with all their columns, that stay when each text is kept once."""
    found = copies(docs, id, text).where("not id <=> keep_id").select(F.col("id").alias("__id"), F.col("row").alias("__row")).distinct()
    here = docs[id].eqNullSafe(found["__id"]) & (F.xxhash64(F.coalesce(docs[text], F.lit(""))) == found["__row"])
    return docs.join(found, here, "left_anti")
