"""Jaccard join of documents on their word n-grams, by recursive splitting on shared tokens.

A document is the set of its five-word windows (in lower case as far as A-Z go; of a shorter
text, all its words).  A node of the recursion holds documents that have shared every token
sampled so far.  It samples two more: a random hash order picks the first token of each set,
and two sets with similarity s agree on it with probability s.  The documents go on to the
nodes of their own picks.  A node that is small, or that a sample no longer divides, is a
bucket, in which all pairs are compared exactly.

Two samples a node keep a pair of similarity 0.8 or more together down to any depth with a
probability of over 0.93.  Independent runs make up for the rest; their number follows from
the recall wanted.

Sizes of nodes are counted before any shuffle.  Documents with equal sets are one member of
a bucket.  A very large bucket is compared block by block in as many tasks as it takes, and
tasks return counts of links and a spanning forest of them, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderly.llm.components import components
from orderly.llm.words import SMALL_PIECE, in_pieces, mix, windows, words
from orderly.session import materialize

#: Tokens sampled at a node, most levels of nodes, size up to which a node is a bucket, and documents in a block of a large one.
SAMPLES, LEVELS, SMALL, BLOCK = 2, 4, 64, 1024
#: A node with this share of the one above it is a bucket: its documents are alike, and more samples would hardly divide them.
DENSE = 0.64


def runs_for(recall: float, threshold: float) -> int:
    """Runs after which a pair at the threshold has met in a bucket with the wanted probability."""
    lost = 0.0
    for _ in range(LEVELS):
        lost = (1 - threshold + threshold * lost) ** SAMPLES
    return max(1, math.ceil(math.log(1 - recall) / math.log(lost)))


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct window of ``size`` words, by row and then hash; a shorter text has one of all its words."""
    w = words(column, fold_case=True)
    n = np.bincount(w.row, minlength=len(column))
    at, hashes = windows(w.hash, w.row, size)
    row = [w.row[at]]
    hashes = [hashes]
    for k in range(1, size):
        short = n[w.row] == k
        at, h = windows(w.hash[short], w.row[short], k)
        row.append(w.row[short][at])
        hashes.append(h)
    row, hashes = np.concatenate(row), np.concatenate(hashes)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def signatures(docs: DataFrame, size: int, picks: int, id: str, text: str) -> DataFrame:
    """Of each document with words: the size and a 128-bit digest of its set, and the first token in ``picks`` random orders."""
    def run(batches):
        for batch in in_pieces(batches, "text", SMALL_PIECE):
            row, tokens = shingles(batch["text"], size)
            has, first = np.unique(row, return_index=True)
            if not len(has):
                continue
            total = [np.add.reduceat(mix(tokens ^ np.uint64(k)), first).view(np.int64) for k in (1, 2)]
            orders = mix(np.arange(100, 100 + picks, dtype=np.uint64))
            pick = np.stack([np.minimum.reduceat((tokens ^ k) * (k | np.uint64(1)), first) for k in orders], axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(has)), pa.array(np.diff(np.append(first, len(row)))), *map(pa.array, total),
                 pa.ListArray.from_arrays(np.arange(0, pick.size + 1, picks, dtype=np.int32), pick.ravel())], ["id", "n", "d1", "d2", "picks"])

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null").mapInArrow(
        run, "id long, n long, d1 long, d2 long, picks array<long>")


def buckets(sets: DataFrame, runs: int) -> DataFrame:
    """``id``, ``bucket`` and its ``size``: the ends of the recursion that hold two sets or more."""
    nodes = sets.select("id", "picks", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")).select(
        "*", F.col("run").cast("long").alias("node"), F.lit(None).cast("long").alias("parent"))
    ends = []
    for level in range(LEVELS):
        pick = F.explode(F.expr(f"""transform(slice(picks, {SAMPLES} * ({LEVELS} * run + {level}) + 1, {SAMPLES}),
                                              (token, k) -> xxhash64(node, {level}, k, token))"""))
        split = materialize(nodes.select("id", "run", pick.alias("node"), "parent"), "join-picks")
        size = materialize(split.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "join-nodes")
        end = F.lit(level == LEVELS - 1) | (F.col("size") <= SMALL) | F.coalesce(F.col("size") >= DENSE * F.col("parent"), F.lit(False))
        split = materialize(split.join(size, "node").withColumn("ends", end), "join-split")
        ends.append(split.where("ends").select("id", F.col("node").alias("bucket"), "size"))
        nodes = split.where("not ends").select("id", "run", "node", F.col("size").alias("parent"))
        if nodes.isEmpty():
            break
        nodes = nodes.join(sets, "id")
    found = ends[0]
    for more in ends[1:]:
        found = found.unionAll(more)
    # Several samples often bring the same documents together; one of such buckets is enough.
    same = Window.partitionBy("size", "x", "y").orderBy("bucket")
    once = found.groupBy("bucket", "size").agg(F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    once = materialize(once.withColumn("k", F.row_number().over(same)).where("k = 1").select("bucket"), "join-buckets")
    return found.distinct().join(once, "bucket")


def compare(size: int, threshold: float):
    """Comparison of one block of a bucket with another or itself, for ``applyInArrow``."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        one, other, bucket = (table[k][0].as_py() for k in ("one", "other", "bucket"))
        ids, block, copies = (table[k].to_numpy() for k in ("id", "block", "copies"))
        row, tokens = shingles(table["text"], size)
        n, rows = np.bincount(row, minlength=len(ids)), len(ids)
        _, token, often = np.unique(tokens, return_inverse=True, return_counts=True)
        shared = often[token] > 1
        row, token = row[shared], np.unique(token[shared], return_inverse=True)[1]
        order = np.argsort(token, kind="stable")
        row, token, common = row[order], token[order], np.zeros((rows, rows), np.float32)
        width = max(256, (1 << 23) // rows)
        for a in range(0, int(token[-1]) + 1 if len(token) else 0, width):
            part = slice(*np.searchsorted(token, [a, a + width]))
            has = np.zeros((rows, min(width, int(token[-1]) + 1 - a)), np.float32)
            has[row[part], token[part] - a] = 1
            common += has @ has.T
        linked = common >= threshold * (n[:, None] + n[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        pair = (block == one)[:, None] & (block == other)[None, :]
        linked &= pair | pair.T
        earlier: dict[int, list[int]] = {}  # a pair counts in the first bucket that both are in
        for k, own in enumerate(table["buckets"].to_pylist()):
            for b in own:
                if b < bucket:
                    earlier.setdefault(b, []).append(k)
        for both in earlier.values():
            if len(both) > 1:
                linked[np.ix_(both, both)] = False
        root, now = np.arange(rows), None
        while now is None or (now != root).any():  # labels run along the links until none changes
            now = root
            root = np.minimum(now, np.where(linked, now[None, :], rows).min(axis=1, initial=rows))
            root = root[root]
        lowest = np.full(rows, np.iinfo(np.int64).max)
        np.minimum.at(lowest, root, ids)
        some = linked.any(axis=1)
        return pa.table({"id": ids[some], "links": (linked @ copies)[some].astype(np.int64), "low": lowest[root][some]})

    return run


def near_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.99999, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its class and number of links: ``doc_id``, ``class_id``, ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets is ``threshold`` or more.
    A class is what links connect, and is named by its smallest id.  Copies count as links
    like all others.  A null or blank text has no links and is a class of its own, and so is a
    row with a null id.  Ids must be whole numbers.  Rows that repeat an id count each as a copy, but belong to one
    class.  Other columns are not read; an empty table gives no rows.
    """
    runs = runs_for(recall, threshold)
    every = materialize(signatures(docs, size, runs * LEVELS * SAMPLES, id, text), "join-signatures")
    sets = materialize(every.groupBy("n", "d1", "d2").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("picks").alias("picks")),
                       "join-sets")
    found = materialize(buckets(sets.select(F.col("rep").alias("id"), "picks"), runs), "join-found")

    members = found.groupBy("id").agg(F.collect_list(F.struct("bucket", "size")).alias("own")).join(
        sets.select(F.col("rep").alias("id"), "copies"), "id")
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).join(members, "id")
    texts = texts.select("id", "text", "copies", F.col("own.bucket").alias("buckets"), F.explode("own").alias("at"))
    blocks = F.ceil(F.col("at.size") / BLOCK)
    texts = texts.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    texts = texts.withColumn("with", F.explode(F.expr("sequence(0, cast(blocks as int) - 1)"))).select(
        "id", "text", "copies", "buckets", "block", F.col("at.bucket").alias("bucket"), F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    linked = materialize(texts.groupBy("bucket", "one", "other").applyInArrow(compare(size, threshold), "id long, links long, low long"), "join-links")

    classes = components(linked.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    sets = materialize(sets.drop("picks").join(classes.withColumnRenamed("id", "rep"), "rep", "left").join(links.withColumnRenamed("id", "rep"), "rep", "left")
                       .select("n", "d1", "d2", F.coalesce("root", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
                       "join-classes")
    with_words = every.join(sets, ["n", "d1", "d2"]).select("id", "class_id", "n_links")
    blank = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is null or text is null or not text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return with_words.unionAll(blank.select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))).withColumnRenamed("id", "doc_id")


def one_of_each_class(docs: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The rows, with all their columns, whose id names their class."""
    others = near_copies(docs, id=id, text=text, **settings).where("doc_id <> class_id").select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(others, docs[id] == others["__id"], "left_anti")
