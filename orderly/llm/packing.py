"""Packing documents into training sequences of equal length: concatenate, then cut.

All token streams are laid end to end and cut every ``length`` tokens, so that only the
very last sequence is short.  The first pass encodes each document once and stores its ids
with its position within the task; the second adds up the tasks' totals, which turns these
into global positions, and cuts each document where a sequence ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from orderly.llm.offsets import with_base
from orderly.llm.tokens import encoder
from orderly.llm.words import SMALL_PIECE, in_pieces
from orderly.session import materialize


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids with an end id, and where they start among those of its task.

    Returns ``part`` (the task), ``id``, ``start``, ``n`` and ``ids``, little-endian 32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, encode = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        for batch in in_pieces(batches, "text", SMALL_PIECE):
            ids = [encode(t or "") + end for t in batch["text"].to_pylist()]
            n = np.array([len(x) // 4 for x in ids], np.int64)
            starts = at + np.cumsum(n) - n
            at += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), part, np.int32)), batch["id"], pa.array(starts), pa.array(n), pa.array(ids, pa.binary())],
                ["part", "id", "start", "n", "ids"])

    schema = StructType([StructField("part", IntegerType()), StructField("id", docs.schema[id].dataType),
                         StructField("start", LongType()), StructField("n", LongType()), StructField("ids", BinaryType())])
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` and ``length`` of the piece in its document,
    its ``ids`` (little-endian 32-bit integers), ``doc_tokens`` of the whole document with
    its end id, ``sequence_id``, and ``offset`` in that sequence.  A null or empty text is
    its end id alone; repeated rows are packed as often as they occur; other columns are
    not read; an empty table gives no rows.
    """
    stored = materialize(encode_documents(docs, tokenizer, end_id, id, text), "packing")
    placed = with_base(stored, stored, "part", "n").withColumn("first", F.col("base") + F.col("start"))
    pieces = F.expr(f"""
        transform(transform(sequence(first div {length}, (first + n - 1) div {length}),
                            s -> struct(s, greatest(first, s * {length}) as a, least(first + n, (s + 1) * {length}) as b)),
                  p -> struct(p.a - first as start, p.b - p.a as length,
                              substring(ids, cast(4 * (p.a - first) + 1 as int), cast(4 * (p.b - p.a) as int)) as ids,
                              n as doc_tokens, p.s as sequence_id, p.a - p.s * {length} as offset))""")
    return placed.select(F.col("id").alias("doc_id"), F.inline(pieces))
