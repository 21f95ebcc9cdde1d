"""Token and word-frequency jobs over ``log_lines(file_name, line_no, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderly.operators import words as W
from orderly.session import run_dir
from orderly.sources.sinks import format_pairs, sink_text
from orderly.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def word_count(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Count every token and save the counts as ``(word,n)`` text lines; returns the counts."""
    counts = W.word_count(lines(spark, tables_dir))
    path = output_path or run_dir(spark, "word_count")
    sink_text(format_pairs(counts, "word", "n"), path)
    return counts


TOKENS_SQL = """
SELECT file_name, line_no, value,
       CASE WHEN value = '' THEN ['']
            WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(value, ' '), ' ') END AS toks
FROM log_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM ({TOKENS_SQL})) GROUP BY word
"""


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its file, line and 0-based position."""
    return W.tokenize(lines(spark, tables_dir), keep=("file_name", "line_no"))


TOKENIZE_LINES_SQL = f"""
SELECT file_name, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
       unnest(toks) AS word
FROM ({TOKENS_SQL})
"""


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by word in code-point order."""
    return W.top_words(W.word_count(lines(spark, tables_dir)), k)


TOP_WORDS_SQL = f"SELECT word, n FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100"


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100, epsilon: float = 0.001) -> DataFrame:
    """Estimated most frequent tokens, each count within ``epsilon`` of all tokens."""
    return W.heavy_hitters(lines(spark, tables_dir), k, epsilon)


def word_index(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Save a search index of the text files: where each word stands, and its weight in each file.

    The saved files are sorted by word, so that looking up a word reads only a small part of them.
    """
    path = output_path or run_dir(spark, "word_index")
    index = W.word_index(lines(spark, tables_dir))
    index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


WORD_INDEX_SQL = f"""
WITH t AS (SELECT file_name, line_no, unnest(toks) AS word FROM ({TOKENS_SQL})),
p AS (SELECT word, file_name, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos FROM t GROUP BY word, file_name)
SELECT word, file_name, n, line_nos,
       n * ln((SELECT count(DISTINCT file_name) FROM log_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM p
"""
