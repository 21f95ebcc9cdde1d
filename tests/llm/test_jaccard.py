import random
from itertools import combinations

from orderly.llm import jaccard
from orderly.llm.components import components
from orderly.llm.jaccard import near_copies, one_of_each_class, runs_for


def grams(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {k: grams(t) for k, t in rows.items()}
    root, links = {k: k for k in rows}, dict.fromkeys(rows, 0)
    find = lambda k: k if root[k] == k else find(root[k])
    for a, b in combinations(sorted(rows), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {k: (find(k), links[k]) for k in rows}


def edited(words, places, rng):
    words = list(words)
    for i in rng.sample(range(len(words)), places):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def result(docs, **settings):
    return {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_copies(docs, **settings).collect()}


def test_equals_brute_force(texts, odd, monkeypatch):
    rng, rows = random.Random(3), dict(odd)
    for group in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 300))]
        for _ in range(rng.randrange(1, 9)):
            rows[len(rows) + 100] = edited(base, rng.randrange(0, max(1, len(base) // 60)), rng)
    rows |= {900 + k: " ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for k in range(60)}
    assert result(texts(rows)) == brute(rows)


def test_large_dense_group_in_blocks(texts, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 40)
    monkeypatch.setattr(jaccard, "SMALL", 8)
    rng = random.Random(5)
    base = [f"w{k}" for k in range(200)]
    rows = {k: edited(base, k % 4, rng) for k in range(150)} | {500 + k: f"only {k} " * 9 for k in range(20)}
    assert result(texts(rows)) == brute(rows)


def test_one_of_each_class_stays_whole(texts):
    text = " ".join(f"w{k}" for k in range(100))
    docs = texts({1: text, 2: text + " more", 3: "other words", 4: None, 5: text.upper()})
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]


def test_repeated_rows_null_ids_and_empty_table(texts):
    rows = near_copies(texts([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a  b c")])).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (None, None, 0)]
    assert near_copies(texts([])).collect() == []


def test_runs_follow_from_recall():
    assert runs_for(0.9, 0.8) == 1 < runs_for(0.999, 0.8) <= runs_for(0.999, 0.5)


def test_components_of_long_chain_and_star(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 200)] + [(300, 300)]
    got = {r["id"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 200)}
