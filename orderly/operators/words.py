"""Token streams, word frequencies and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.functions.tokens import space_tokens
from orderly.session import materialize


def tokenize(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``position`` (0-based int) and ``word``."""
    return lines.select(*keep, F.posexplode(space_tokens(F.col(value))).alias("position", "word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Frequency of every token: ``word``, ``n``.  A partial count runs before the shuffle."""
    words = lines.select(F.explode(space_tokens(F.col(value))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens; ties by word in code-point order."""
    return counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)


def heavy_hitters(lines: DataFrame, k: int = 100, epsilon: float = 0.001, value: str = "value") -> DataFrame:
    """Estimated top-``k`` tokens with each count within ``epsilon * N`` of the truth.

    Each task keeps a sketch of the most frequent items, and only sketches are
    shuffled and merged.  One that tracks m items is off by at most 3.5 / m of
    all tokens.  A token whose count exceeds the ``k``-th highest by more than
    ``2 * epsilon * N`` is always returned.  Returns ``word``, ``n_estimate``.
    """
    words = lines.select(F.explode(space_tokens(F.col(value))).alias("word"))
    tracked = max(k, math.ceil(4 / epsilon))
    top = words.select(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("word", "n_estimate")


def word_index(lines: DataFrame, file: str = "file_name", line: str = "line_no", value: str = "value") -> DataFrame:
    """For every token and file that holds it: ``word``, ``file``, ``n``, its lines ``line_nos``, and ``weight``.

    The weight is ``n`` times the logarithm of all files by those that hold the token, so a token
    that stands in every file weighs nothing.  Tokens are counted per file before the shuffle.
    """
    words = lines.select(F.col(file), F.col(line), F.explode(space_tokens(F.col(value))).alias("word"))
    places = materialize(words.groupBy("word", file).agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set(line)).alias("line_nos")), "word_places")
    files = lines.select(F.count_distinct(file)).first()[0]
    held = places.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    return places.join(held, "word").select("word", file, "n", "line_nos", (F.col("n") * F.ln(F.lit(files) / F.col("held"))).alias("weight"))
