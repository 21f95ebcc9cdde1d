"""Quality rules over whole texts, applied as a cascade that stops at the first rejection.

Counts that many rules share are made for every text in one pass over its bytes.  The rules
then run one after the other, each only on the texts that all rules before it have kept.
Their order comes from a sample: the rule that rejects most per second goes first.  The
order changes the cost, and which rule is named for a rejection, but never what is kept.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from orderly.llm.words import SMALL_PIECE, SPACE, buffers, in_pieces, mix, per_row, span_hashes, windows, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER, LOWER = ((np.arange(256) >= a) & (np.arange(256) < a + 26) for a in (65, 97))


class Texts(NamedTuple):
    """Some texts and their counts, one array entry for each."""

    column: pa.Array
    counts: dict[str, np.ndarray]

    def take(self, rows: np.ndarray) -> Texts:
        return Texts(self.column.take(pa.array(rows)), {k: v[rows] for k, v in self.counts.items()})


def repeated(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose key occurs before in the same row, and those whose key occurs there twice or more."""
    keys = mix(keys + mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = order[1:][same]
    every = np.zeros(len(keys), bool)
    every[later] = every[order[:-1][same]] = True
    return later, np.flatnonzero(every)


def counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Of each text (null: none): words, their characters, symbols, repeated lines, words in repeated three-word windows."""
    w, rows = words(column), len(column)
    inside = np.concatenate([[0], np.cumsum(~SPACE[w.data] & (w.data & 0xC0 != 0x80))])
    symbols = np.concatenate([[0], np.cumsum(SYMBOL[w.data])])
    newline = np.flatnonzero(w.data == 10)
    line_row = np.concatenate([np.arange(rows), np.searchsorted(w.offsets, newline, "right") - 1])
    start, end = np.concatenate([w.offsets[:-1], newline + 1]), np.concatenate([w.offsets[1:], newline])
    start, end = np.sort(start), np.sort(end)
    line_row.sort()
    full = inside[end] > inside[start]
    lines = span_hashes(w.data, start[full], end[full])
    first, hashes = windows(w.hash, w.row, 3)
    twice, covered = first[repeated(hashes, w.row[first])[1]], np.zeros(len(w.hash), bool)
    for k in range(3):
        covered[twice + k] = True
    return {"n_words": per_row(w.row, rows), "word_chars": np.diff(inside[w.offsets]), "n_symbols": np.diff(symbols[w.offsets]),
            "n_dup_lines": per_row(line_row[full][repeated(lines, line_row[full])[0]], rows),
            "n_repeat_words": per_row(w.row[covered], rows)}


def shouted(texts: Texts) -> np.ndarray:
    """More than half of the letters A-Z and a-z are capitals."""
    data, offsets = buffers(texts.column)
    upper, lower = (np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) for kind in (UPPER, LOWER))
    return upper > lower


def monotonous(texts: Texts) -> np.ndarray:
    """The text shrinks to under a tenth when compressed."""
    raw = [(t or "").encode() for t in texts.column.to_pylist()]
    return np.array([10 * len(zlib.compress(t, 1)) < len(t) for t in raw], bool)


Rule = Callable[[Texts], np.ndarray]

#: Texts that are too short, or mostly repeat themselves.
BASE_RULES: dict[str, Rule] = {
    "few words": lambda t: t.counts["n_words"] < 50,
    "repeated phrases": lambda t: 100 * t.counts["n_repeat_words"] > 50 * t.counts["n_words"],
}
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda t: 5 * t.counts["n_symbols"] > t.counts["n_words"],
    "repeated lines": lambda t: 10 * t.counts["n_dup_lines"] > t.counts["n_words"],
    "long words": lambda t: t.counts["word_chars"] > 20 * t.counts["n_words"],
    "capitals": shouted,
    "monotonous": monotonous,
}


def cascade(texts: Texts, rules: dict[str, Rule]) -> np.ndarray:
    """The first rule, in order, that rejects each text, or -1; later rules don't see the text any more."""
    by, left = np.full(len(texts.column), -1), np.arange(len(texts.column))
    for k, rule in enumerate(rules.values()):
        if not len(left):
            break
        rejected = rule(texts)
        by[left[rejected]] = k
        left, texts = left[~rejected], texts.take(np.flatnonzero(~rejected)) if rejected.any() else texts
    return by


def order_rules(docs: DataFrame, rules: dict[str, Rule] = RULES, sample: int = 2000, text: str = "text") -> dict[str, Rule]:
    """The same rules, those first that reject most per second on about ``sample`` random texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", SMALL_PIECE):
            texts = Texts(batch["text"], counts(batch["text"]))
            for name, rule in rules.items():
                began = time.perf_counter()
                rejected = int(rule(texts).sum())
                yield pa.RecordBatch.from_pydict({"rule": [name], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    share = min(1.0, 2 * sample / max(1, docs.count()))
    some = docs.select(F.col(text).alias("text")).sample(share, seed=1).limit(sample)
    seen = some.mapInArrow(run, "rule string, rejected long, seconds double").groupBy("rule").agg(F.sum("rejected"), F.sum("seconds"))
    worth = {name: rejected / max(seconds, 1e-9) for name, rejected, seconds in seen.collect()}
    return {name: rules[name] for name in sorted(rules, key=lambda name: -worth.get(name, 0.0))}


def quality_report(docs: DataFrame, rules: dict[str, Rule] = RULES, sample: int = 2000, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdict for every row: ``doc_id``, the five counts, ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` tells whether one of ``BASE_RULES`` rejects the text.  A null text counts
    as empty; repeated rows are reported each; an empty table gives no rows.
    """
    ordered = order_rules(docs, rules, sample, text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*ordered], pa.string())
        for batch in in_pieces(batches, "text", SMALL_PIECE):
            texts = Texts(batch["text"], counts(batch["text"]))
            by = cascade(texts, ordered)
            base = np.logical_or.reduce([rule(texts) for rule in BASE_RULES.values()])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(texts.counts[k]) for k in COUNTS), pa.array(base), names.take(pa.array(by, mask=by < 0)), pa.array(by < 0)],
                ["doc_id", *COUNTS, "base_failed", "rejected_by", "kept"])

    schema = StructType([StructField("doc_id", docs.schema[id].dataType), *(StructField(k, LongType()) for k in COUNTS),
                         StructField("base_failed", BooleanType()), StructField("rejected_by", StringType()), StructField("kept", BooleanType())])
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)


def keep_good(docs: DataFrame, rules: dict[str, Rule] = RULES, sample: int = 2000, text: str = "text") -> DataFrame:
    """The rows, with all their columns, that no rule rejects.

    A null text counts as empty, which the rules reject; of repeated rows all stay or none; an
    empty table gives no rows.
    """
    ordered = order_rules(docs, rules, sample, text)

    def good(column: pa.Array) -> pa.Array:
        pieces = in_pieces([pa.RecordBatch.from_arrays([column], ["text"])], "text", SMALL_PIECE)
        return pa.array(np.concatenate([cascade(Texts(p["text"], counts(p["text"])), ordered) < 0 for p in pieces]))

    # Only the text goes to Python, and only the verdict comes back.
    return docs.where(F.arrow_udf(good, "boolean")(text))
