"""Removing repeated passages, found by recompression.

Recompression shortens a text of words in rounds.  First each run of one word becomes a
symbol, then each round replaces neighbouring pairs by new symbols.  Whether two neighbours
pair up depends only on their own names, and a new name is a hash of the old ones, so every
occurrence of a passage gets the same symbols in its interior, in whatever document it lies.
Each symbol carries the span of words that decides about it, its context.

A window of words can only occur twice if every symbol whose context lies in it does.  So
Spark first counts symbols, a fraction of the number of words, and rules out all windows
around those that occur once.  Only windows that are left, mostly true repeats, are named by
a hash of their own words and compared by place.

Texts are grouped in blocks of a few megabytes.  A block sends each symbol or window once,
however often it holds it, packed with others into arrays, and gets back those that other
blocks have too.  A passage that is in every document thus costs one entry for each block,
and a block sends nothing to groups that compare none of its symbols.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderly.llm.words import Words, in_pieces, mix, per_row, windows, words
from orderly.session import materialize

#: Rounds of pairing, and the most words of a symbol that still pairs up.
ROUNDS, PAIRED = 5, 4
#: Words of the corpus for each group of tasks' arrays that is compared at once.
GROUP_WORDS = 4_000_000
FAR = 1 << 40


def symbols(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after all rounds, and first and last word (exclusive) of their contexts.

    A text's edge counts as far away, since another occurrence may go on there.
    """
    if not len(hashes):
        return hashes, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def beside(left: np.ndarray, right: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Contexts of the symbols before and after each one."""
        same = row[1:] == row[:-1]
        return np.append(-FAR, np.where(same, left[:-1], -FAR)), np.append(np.where(same, right[1:], FAR), FAR)

    new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))
    at = np.flatnonzero(new)
    size = np.diff(np.append(at, len(hashes)))
    name, row = np.where(size > 1, mix(hashes[at] + size.astype(np.uint64)), hashes[at]), row[at]
    left, right = beside(at + size - 1, at + 1, row)  # a run ends where another word stands
    for k in range(ROUNDS):
        side = (mix(name ^ np.uint64(k + 1)) & np.uint64(1)).astype(np.int8)
        side[size > PAIRED] = 2
        pair = (side[:-1] == 0) & (side[1:] == 1) & (row[:-1] == row[1:])
        first, second = np.append(pair, False), np.append(False, pair)
        before, after = beside(left, right, row)
        left = np.where((side == 1) & ~second, np.minimum(left, before), left)
        right = np.where((side == 0) & ~first, np.maximum(right, after), right)
        i = np.flatnonzero(first)
        name[i] = mix(name[i] * np.uint64(3) + mix(name[i + 1]))
        left[i], right[i], size[i] = np.minimum(left[i], left[i + 1]), np.maximum(right[i], right[i + 1]), size[i] + size[i + 1]
        name, left, right, size, row = (x[~second] for x in (name, left, right, size, row))
    return name, left, right


class Parts:
    """Entries of a block by the group that compares them: the groups that get any, and the order that puts these together."""

    def __init__(self, keys: np.ndarray, groups: int):
        group = (mix(keys ^ np.uint64(7)) % np.uint64(groups)).astype(np.int64)
        self.order = np.argsort(group, kind="stable")
        self.groups, begin = np.unique(group[self.order], return_index=True)
        self.edges = np.append(begin, len(keys))

    def cut(self, values: np.ndarray) -> list[bytes]:
        values = values[self.order]
        return [values[a:b].tobytes() for a, b in zip(self.edges, self.edges[1:], strict=False)]


def _once(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First entry of each key, in order of place, and the entries whose key was there before."""
    first = np.sort(np.unique(keys, return_index=True)[1])
    later = np.ones(len(keys), bool)
    later[first] = False
    return first, np.flatnonzero(later)


def blocks(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Documents packed together: ``block``, the number of words, and the rows as a compressed Arrow stream ordered by id."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(in_pieces(batches, "text")):
            out = pa.BufferOutputStream()
            batch = batch.take(pc.sort_indices(batch["id"], null_placement="at_start"))
            with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([(TaskContext.get().partitionId() << 32) + k]), pa.array([len(words(batch["text"]).hash)]),
                                              pa.array([out.getvalue().to_pybytes()], pa.binary())], ["block", "words", "rows"])

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, "block long, words long, rows binary")


def _open(row: dict) -> tuple[pa.RecordBatch, Words]:
    batch = pa.ipc.open_stream(row["rows"]).read_next_batch()
    return batch, words(batch["text"])


def _sent_symbols(w: Words, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Parts]:
    """The block's symbols with their contexts, which of them are sent, and how they are dealt out."""
    name, left, right = symbols(w.hash, w.row)
    first, _ = _once(name)
    return name, left, right, first, Parts(name[first], groups)


def remove_repeats(docs: DataFrame, window: int = 20, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without passages that stand earlier in the corpus: ``doc_id``, ``text``, ``n_words``, ``n_removed``.

    A word goes if some ``window`` consecutive words around it also start earlier, in a
    document with a smaller id or further up in the same one.  Windows are those of the texts
    as given.  What is left is joined by single spaces.  A null or blank text has no words.  Ids must be whole
    numbers; rows with a null id come before all others, and among rows that repeat an id
    one of them comes first.  Other columns are not read; an empty table gives no rows.
    """
    stored = materialize(blocks(docs, id, text), "repeats-blocks")
    groups = max(1, math.ceil((stored.agg(F.sum("words")).first()[0] or 0) / GROUP_WORDS))

    def send_symbols(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name, _, _, first, parts = _sent_symbols(_open(row)[1], groups)
                keys = parts.cut((name[first] >> np.uint64(32)).astype("<u4"))
                yield pa.RecordBatch.from_arrays([pa.array(parts.groups), pa.array([row["block"]] * len(keys), pa.int64()), pa.array(keys, pa.binary())],
                                                 ["part", "block", "keys"])

    def shared_symbols(table: pa.Table) -> pa.Table:
        """For each block, a bit for every symbol it sent: whether another block sent it too."""
        sent = [np.frombuffer(k, "<u4") for k in table["keys"].to_pylist()]
        _, key, often = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        shared = np.split(often[key] > 1, np.cumsum([len(s) for s in sent])[:-1])
        return pa.table({"block": table["block"], "part": table["part"], "shared": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())})

    def send_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, w = _open(row)
                name, left, right, first, parts = _sent_symbols(w, groups)
                shared = np.zeros(len(first), bool)
                for reply in row["replies"] or []:
                    k = np.searchsorted(parts.groups, reply["part"])
                    a, b = parts.edges[k], parts.edges[k + 1]
                    shared[parts.order[a:b]] = np.unpackbits(np.frombuffer(reply["shared"], np.uint8), count=b - a).astype(bool)
                _, key, often = np.unique(name, return_inverse=True, return_counts=True)
                seen = np.zeros(len(often), bool)
                seen[key[first]] = shared
                alone = ~(seen | (often > 1))[key] & (right - left <= window)
                out = np.zeros(len(w.hash) + 1, np.int64)  # windows around the context of a symbol that occurs once
                np.add.at(out, np.maximum(right[alone] - window, 0), 1)
                np.add.at(out, left[alone] + 1, -1)
                at, hashes = windows(w.hash, w.row, window)
                may = np.cumsum(out)[at] == 0
                at, hashes = at[may], hashes[may]
                first, later = _once(hashes)
                dealt = Parts(hashes[first], groups)
                owner = pc.fill_null(docs["id"], np.iinfo(np.int64).min).to_numpy()[w.row[at[first]]]
                n = len(dealt.groups)
                own = [b""] * n  # repeats within the block travel with any one of its parts
                if n:
                    own[row["block"] % n] = at[later].astype("<u4").tobytes()
                sent = (dealt.cut(hashes[first]), dealt.cut(owner), dealt.cut(at[first].astype("<u4")), own)
                yield pa.RecordBatch.from_arrays([pa.array(dealt.groups), pa.array([row["block"]] * n, pa.int64()), *(pa.array(x, pa.binary()) for x in sent)],
                                                 ["part", "block", "keys", "ids", "at", "later"])

    def earlier_windows(table: pa.Table) -> pa.Table:
        """For each block, where the windows start that another block has in an earlier document, or the block itself further up."""
        keys, ids, at = (np.concatenate([np.frombuffer(x, kind) for x in table[c].to_pylist()]) for c, kind in (("keys", "<u8"), ("ids", "<i8"), ("at", "<u4")))
        sizes = [len(k) // 8 for k in table["keys"].to_pylist()]
        order = np.lexsort((np.repeat(table["block"].to_numpy(), sizes), ids, keys))
        repeat = np.zeros(len(keys), bool)
        repeat[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        found = [at[a:b][repeat[a:b]].tobytes() + own for a, b, own in
                 zip(np.cumsum([0, *sizes[:-1]]), np.cumsum(sizes), table["later"].to_pylist(), strict=True)]
        return pa.table({"block": table["block"], "repeats": pa.array(found, pa.binary())})

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, w = _open(row)
                at = np.frombuffer(b"".join(row["replies"] or []), "<u4").astype(np.int64)
                covered = np.cumsum(np.bincount(at, minlength=len(w.hash) + window) - np.bincount(at + window, minlength=len(w.hash) + window)[: len(w.hash) + window])
                kept = covered[: len(w.hash)] == 0
                start, end, owner = w.start[kept], w.end[kept], w.row[kept]
                inside = np.zeros(len(w.data) + 1, np.int8)
                inside[start] += 1
                inside[end] -= 1
                inside, data = np.cumsum(inside[:-1], dtype=np.int8).astype(bool), w.data.copy()
                space = start[1:][owner[1:] == owner[:-1]] - 1  # what stands before a word that is not its text's first
                inside[space], data[space] = True, 32
                offsets = np.concatenate([[0], np.cumsum(inside)])[w.offsets]
                left = pa.LargeStringArray.from_buffers(len(docs), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside].tobytes()))
                yield pa.RecordBatch.from_arrays([docs["id"], left.cast(pa.string()), pa.array(per_row(w.row, len(docs))), pa.array(per_row(w.row[~kept], len(docs)))],
                                                 ["doc_id", "text", "n_words", "n_removed"])

    def answered(replies: DataFrame, reply: str) -> DataFrame:
        """The blocks, each with all that was found out about it; null for a block that asked nothing."""
        return stored.select("block", "rows").join(replies.groupBy("block").agg(F.collect_list(F.expr(reply)).alias("replies")), "block", "left")

    shared = stored.select("block", "rows").mapInArrow(send_symbols, "part long, block long, keys binary").groupBy("part").applyInArrow(
        shared_symbols, "block long, part long, shared binary")
    repeats = answered(shared, "struct(part, shared)").mapInArrow(
        send_windows, "part long, block long, keys binary, ids binary, at binary, later binary").groupBy("part").applyInArrow(
        earlier_windows, "block long, repeats binary")
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return answered(repeats, "repeats").mapInArrow(remove, schema)
