from collections import Counter

import pytest

from orderly.llm.mixing import allocate, mix

LEVELS = {"lang": "lang", "source": "source"}


def test_shortage_goes_to_siblings_before_ancestors():
    size = {("a", "x"): 10.0, ("a", "y"): 1000.0, ("b", "x"): 1000.0}
    assert allocate(size, {}, 400.0) == {("a", "x"): 10.0, ("a", "y"): 190.0, ("b", "x"): 200.0}
    small = {("a", "x"): 10.0, ("a", "y"): 20.0, ("b", "x"): 1000.0}
    assert allocate(small, {}, 400.0) == {("a", "x"): 10.0, ("a", "y"): 20.0, ("b", "x"): 370.0}
    assert allocate(small, {}, 9e9) == small
    assert allocate(size, {("a",): 3.0, ("b",): 1.0, ("a", "x"): 0.0}, 400.0) == {("a", "x"): 0.0, ("a", "y"): 300.0, ("b", "x"): 100.0}


@pytest.fixture
def docs(spark):
    rows = [(k, "word " * (k % 7 + 1), "en" if k < 800 else "de" if k < 990 else None, "s" + str(k % 3)) for k in range(1000)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_leaves_meet_their_budgets_with_whole_epochs_first(docs):
    rows = docs.select("*").collect()
    size = Counter()
    for r in rows:
        size[r["lang"], r["source"]] += len(r["text"].split())
    weights = {("en",): 2.0, ("de",): 2.0, (None,): 1.0}
    shares = allocate({k: 4.0 * v for k, v in size.items()}, weights, 3000.0)
    got, taken = mix(docs, LEVELS, weights, 3000.0, epoch="epoch").collect(), Counter()
    for r in got:
        taken[r["lang"], r["source"]] += len(r["text"].split())
    assert all(0 <= taken[k] - shares[k] < 7 for k in size)
    times = {k: Counter(Counter(r["doc_id"] for r in got if (r["lang"], r["source"]) == k).values()) for k in size}
    assert all(max(n) - min(n) <= 1 and max(n) <= 4 for n in times.values())


def test_same_seed_same_rows_and_larger_budget_keeps_them(docs):
    ids = lambda budget, seed: {r[0] for r in mix(docs, LEVELS, {}, budget, 1, seed).select("doc_id").collect()}
    assert ids(500.0, 1) == ids(500.0, 1) != ids(500.0, 2)
    assert ids(500.0, 1) < ids(900.0, 1)


def test_odd_tables(texts, odd):
    docs = texts(odd)
    levels = {"part": "part", "empty": "NULL"}
    got = mix(docs, levels, {}, max_epochs=1)
    assert got.columns == docs.columns and sorted(r["doc_id"] for r in got.collect()) == sorted(odd)
    assert mix(texts([]), levels, {}).collect() == []
