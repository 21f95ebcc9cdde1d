import random
import re
import zlib
from collections import Counter

from orderly.llm.variants import group_variants, near_pairs, words_with_slips


def distance_one(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def expected(n):
    """The same result by comparing all words with each other."""
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if distance_one(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    def root(w):
        return w if form[w] is None else root(form[w])
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_groups_equal_comparing_all_words(spark):
    rng = random.Random(3)
    # Invented words over few letters, so that many are near, with accents and a sign that is in the range of letters.
    words = ["".join(rng.choice("abeé÷À") for _ in range(rng.randint(4, 8))) for _ in range(1500)]
    words += ["colour", "color", "colours", "colouur", "xcolour", "aaaaa", "aaaaaa", "aaaaaaa"]
    counts = {w: rng.choice([1, 2, 3, 4, 9, 30, 70]) for w in words}
    rows = [(w, 1) for w, c in counts.items() for _ in range(c)] + [(None, 1)] * 5
    got = group_variants(spark.createDataFrame(rows, "word string, n int"))
    want = expected(counts)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert any(form != root for _, form, root, *_ in want if form)


def test_slips_follow_from_id_and_word(texts, odd):
    def slip(doc, run):
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
        h = zlib.crc32(f"{doc}:{w}".encode())
        return w if h % 7 else w[: h % len(w)] + w[h % len(w) + 1:]

    want = Counter(slip(k, run) for k, t in odd.items() for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter(r["word"] for r in words_with_slips(texts(odd), every=7).collect()) == want


def test_empty_table(texts):
    assert group_variants(words_with_slips(texts([]))).collect() == []


def test_signatures_are_not_collected_for_a_broadcast(spark, tmp_path):
    spark.createDataFrame([("colour", 3), ("color", 9)], "word string, n long").write.parquet(str(tmp_path / "words"))
    plan = near_pairs(spark.read.parquet(str(tmp_path / "words")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
