"""Tokens, word counts and heavy hitters."""

import os
import random

import pyarrow as pa
import pytest

from orderly.operators import words as W
from orderly.plans import text as T
from orderly.sources.text import source_text_lines
from tests.helpers import assert_same_rows, duck_rows, spark_rows, write_tables

LINES = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("value", pa.string())])


def test_token_rule(spark):
    cases = {"a b": ["a", "b"], "a  b ": ["a", "", "b"], " a": ["", "a"], "": [""], "   ": [],
             "A\tb a,": ["A\tb", "a,"], "x\r": ["x\r"], "é é": ["é", "é"]}
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    from orderly.functions.tokens import space_tokens
    from pyspark.sql import functions as F
    got = {r.value: r.t for r in df.select("value", space_tokens(F.col("value")).alias("t")).collect()}
    assert got == cases


CASES = {
    "word_count": (T.word_count, T.WORD_COUNT_SQL),
    "tokenize_lines": (T.tokenize_lines, T.TOKENIZE_LINES_SQL),
    "top_words": (T.top_words, T.TOP_WORDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_equals_sql(spark, data_root, name, which):
    d = os.path.join(data_root, which)
    fn, sql = CASES[name]
    assert_same_rows(spark_rows(fn(spark, d)), duck_rows(sql, d, {"log_lines"}))


def test_word_count_saves_pairs_and_reads_text_files(spark, tmp_path):
    rows = [("f", 1, "b a b"), ("f", 2, ""), ("f", 3, "   "), ("g", 1, "a\r")]
    d = write_tables({"log_lines": (rows, LINES)})
    out = str(tmp_path / "counts")
    counts = {r.word: r.n for r in T.word_count(spark, d, output_path=out).collect()}
    assert counts == {"a": 1, "b": 2, "": 1, "a\r": 1}
    saved = {r.value for r in spark.read.option("lineSep", "\n").text(out).collect()}
    assert saved == {"(a,1)", "(b,2)", "(,1)", "(a\r,1)"}
    src = tmp_path / "in"
    src.mkdir()
    (src / "part.txt").write_bytes("b a b\n\n   \na\r\n".encode())
    from_files = {r.word: r.n for r in W.word_count(source_text_lines(spark, str(src))).collect()}
    assert from_files == counts


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(1)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) ** 1.1 for i in range(3000)]
    rows = [(" ".join(rnd.choices(vocab, weights, k=30)),) for _ in range(2000)]
    df = spark.createDataFrame(rows, "value string").repartition(6)
    exact = {r.word: r.n for r in W.word_count(df).collect()}
    total = sum(exact.values())
    eps = 0.001
    got = {r.word: r.n_estimate for r in W.heavy_hitters(df, 100, eps).collect()}
    assert len(got) <= 100
    for w, est in got.items():
        assert abs(exact[w] - est) <= eps * total
    c100 = sorted(exact.values(), reverse=True)[99]
    for w, n in exact.items():
        if n > c100 + 2 * eps * total:
            assert w in got


def test_approx_top_words_on_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {r.word: r.n for r in W.word_count(T.lines(spark, d)).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_estimate for r in T.approx_top_words(spark, d).collect()}
    assert 0 < len(got) <= 100
    assert all(abs(exact[w] - e) <= 0.001 * total for w, e in got.items())
