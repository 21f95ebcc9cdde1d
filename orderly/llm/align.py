"""Aligning the tokens of two tokenizers over the same texts, and counting which tokens go together.

Both token sequences of a text are laid over its bytes.  An as-of merge finds, for the start of
each token, the token of the other side that covers it; done from both sides, this gives every
overlapping pair, a link.  Where tokens of both sides end at the same byte, a group ends.

How many documents hold a pair is counted over the whole corpus.  Texts are worked on in blocks
of about two megabytes, and only a block's distinct pairs are exchanged, not those of each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from orderly.llm import bpe
from orderly.llm.tokens import encoder
from orderly.llm.words import in_pieces
from orderly.session import materialize


class Side(NamedTuple):
    """The tokens of some texts, laid end to end: text, id, first byte and last byte + 1 of each."""

    doc: np.ndarray
    id: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Tokenizers:
    """A byte-level BPE of the ``tokenizers`` library, and a ``sentencepiece`` model that puts a space before each text."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor

        self.first, self.second = encoder(first, plain=True), SentencePieceProcessor(model_file=second)
        self.first_bytes = bpe.encoder(first).vocabulary.bytes
        pieces = range(self.second.get_piece_size())
        self.second_bytes = [bytes([int(self.second.id_to_piece(k)[3:-1], 16)]) if self.second.is_byte(k)
                             else self.second.id_to_piece(k).replace("▁", " ").encode() for k in pieces]
        self.sizes = [np.array([len(t) for t in table], np.int64) for table in (self.first_bytes, self.second_bytes)]

    def lay(self, texts: list[str | None]) -> tuple[Side, Side]:
        """Both sides' tokens.  A text has none if it is null or empty, or if the bytes of either side aren't those of a space and the text."""
        found = []
        for k, (text, second) in enumerate(zip(texts, self.second.encode([t or "" for t in texts], num_threads=1), strict=True)):
            if text:
                first, raw = np.frombuffer(self.first(" " + text), np.int32).astype(np.int64), (" " + text).encode()
                if b"".join(map(self.second_bytes.__getitem__, second)) == raw == b"".join(map(self.first_bytes.__getitem__, first.tolist())):
                    found.append((k, first, np.array(second, np.int64)))
        sides = []
        for which, size in enumerate(self.sizes):
            ids = np.concatenate([f[1 + which] for f in found]) if found else np.zeros(0, np.int64)
            end = np.cumsum(size[ids])
            sides.append(Side(np.repeat([f[0] for f in found], [len(f[1 + which]) for f in found]).astype(np.int64), ids, end - size[ids], end))
        return tuple(sides)


@lru_cache(maxsize=1)
def tokenizers(first: str, second: str) -> Tokenizers:
    """The worker's two tokenizers, loaded once."""
    return Tokenizers(first, second)


def links(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of all pairs of tokens that share a byte."""
    left, right = (pd.DataFrame({"doc": s.doc, "start": s.start, name: np.arange(len(s.id))}) for s, name in ((a, "a"), (b, "b")))
    # The token that covers the other's start; where both start together, one direction is enough.
    down = pd.merge_asof(left, right, on="start", by="doc")
    up = pd.merge_asof(right, left, on="start", by="doc", allow_exact_matches=False)
    up = up[up["a"].notna()]
    up = up[a.end[up["a"].to_numpy(np.int64)] > up["start"].to_numpy()]
    return (np.concatenate([frame[name].to_numpy(np.int64) for frame in (down, up)]) for name in ("a", "b"))


@lru_cache(maxsize=1)
def decimals(ids: int) -> np.ndarray:
    """The decimal digits of every id below ``ids`` as a row of bytes, filled up with zero bytes and with room for a sign behind."""
    width = len(str(ids)) + 1
    return np.frombuffer(b"".join(str(k).encode().rjust(width - 1, b"\0") + b"\0" for k in range(ids)), np.uint8).reshape(ids, width)


def group_texts(a: Side, b: Side, texts: int) -> tuple[np.ndarray, list[bytes]]:
    """Groups of each text, and their ids as ``a1,a2|b1;a3|b2,b3``."""
    ends = np.intersect1d(a.end, b.end, assume_unique=True)
    group = np.concatenate([np.searchsorted(ends, s.end) for s in (a, b)])
    side = np.repeat([0, 1], [len(a.id), len(b.id)])
    order = np.argsort(2 * group + side, kind="stable")
    ids, doc, key = np.concatenate([a.id, b.id])[order], np.concatenate([a.doc, b.doc])[order], (2 * group + side)[order]
    after = np.full(len(ids), ord(","), np.uint8)
    turn = np.flatnonzero(np.diff(key, append=-1))
    after[turn] = np.where(key[turn] % 2 == 0, ord("|"), ord(";"))
    rows = decimals(1 << int(ids.max(initial=0)).bit_length())[ids]
    rows[:, -1] = after
    cuts = np.searchsorted(doc, np.arange(texts + 1))
    written = [rows[x:y].tobytes().translate(None, b"\0")[:-1] for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.bincount(b.doc[np.isin(b.end, ends, assume_unique=True)], minlength=texts), written


SECOND_IDS = 1 << 31  # a pair of ids as one number


def align_tokens(docs: DataFrame, first: str, second: str, digest: bool = False, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over every whole text.

    ``first`` is the file of a byte-level BPE, ``second`` of a ``sentencepiece`` model.  One row
    for each row: ``doc_id``; tokens ``n_a`` and ``n_b``; ``n_groups`` and ``n_links``; ``n_best``,
    the links whose pair of ids no other pair with the same first id exceeds in documents;
    ``count_sum``, the documents that hold a link's pair, summed over links; and ``groups``, the ids
    as ``a1,a2|b1;a3|b2,b3``, or their SHA-256 with ``digest``.

    Names of special tokens are ordinary text.  A text that is null or empty, or that a tokenizer
    changes, has zeros and empty ``groups``; repeated rows count as documents of their own; other
    columns are ignored; an empty table gives no rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(first, second)
        block = TaskContext.get().partitionId() << 32
        for batch in in_pieces(batches, "text"):
            texts = batch["text"].to_pylist()
            a, b = own.lay(texts)
            n_groups, groups = group_texts(a, b, len(texts))
            if digest:
                groups = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
            at, to = links(a, b)
            doc, pair = a.doc[at], a.id[at] * SECOND_IDS + b.id[to]
            pairs, which = np.unique(pair, return_inverse=True)
            held, times = np.unique(doc * max(1, len(pairs)) + which, return_counts=True)
            doc_of, pair_of = held // max(1, len(pairs)), held % max(1, len(pairs))
            counts = [np.bincount(x, minlength=len(texts)) for x in (a.doc, b.doc, doc)]
            rows = pa.StructArray.from_arrays(
                [batch["id"], *(pa.array(c.astype(np.int64)) for c in (counts[0], counts[1], n_groups, counts[2])), pa.array([g if digest else g.decode() for g in groups], pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.ListArray.from_arrays([0, len(texts)], rows), pa.array([pairs.tolist()], pa.list_(pa.int64())),
                 pa.array([np.bincount(pair_of, minlength=len(pairs)).tolist()], pa.list_(pa.int64())),
                 *(pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (np.bincount(doc_of, minlength=len(texts)), pair_of, times))],
                names)
            block += 1

    own_id = docs.schema[id].dataType
    row = StructType([StructField("doc_id", own_id), *(StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")), StructField("groups", StringType())])
    schema = StructType([StructField("block", LongType()), StructField("rows", ArrayType(row)), StructField("pairs", ArrayType(LongType())), StructField("docs", ArrayType(LongType())),
                         *(StructField(c, BinaryType()) for c in ("held", "pair", "times"))])
    names = schema.names
    blocks = materialize(docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema), "aligned-blocks")

    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "p")).select("block", "at", F.col("p.pairs").alias("pair"), F.col("p.docs").alias("docs"))
    totals = asked.groupBy("pair").agg(F.sum("docs").alias("total")).withColumn("a", F.shiftright("pair", 31))
    # One row for each id of the first vocabulary at most.
    most = F.broadcast(totals.groupBy("a").agg(F.max("total").alias("most")))
    totals = totals.join(most, "a").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    # A block's answers are as many as its distinct pairs.
    answers = asked.join(totals, "pair").groupBy("block").agg(F.collect_list(F.struct("at", "total", "best")).alias("answers"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                held, pair, times = (np.frombuffer(batch[c][k].as_py(), np.int32) for c in ("held", "pair", "times"))
                total, best = np.zeros((2, 1 + pair.max(initial=-1)), np.int64)
                if batch["answers"][k].is_valid:
                    found = batch["answers"][k].values
                    at = found.field("at").to_numpy()
                    total[at], best[at] = found.field("total").to_numpy(), found.field("best").to_numpy(zero_copy_only=False)
                doc, rows = np.repeat(np.arange(len(held)), held), batch["rows"][k].values
                sums = np.zeros((2, len(held)), np.int64)
                for out, worth in zip(sums, (best, total), strict=True):
                    np.add.at(out, doc, times * worth[pair])
                yield pa.RecordBatch.from_arrays([*(rows.field(c) for c in row.names[:-1]), *map(pa.array, sums), rows.field("groups")], result.names)

    result = StructType([*row.fields[:-1], StructField("n_best", LongType()), StructField("count_sum", LongType()), row.fields[-1]])
    return blocks.select("block", "rows", "held", "pair", "times").join(answers, "block", "left").drop("block").mapInArrow(score, result)
