import random

from orderly.llm import repeats
from orderly.llm.repeats import remove_repeats


def brute(rows, window=20):
    seen, out = set(), {}
    for k in sorted(rows):
        words = (rows[k] or "").replace("\x1c", "_").replace("\x85", "_").replace("\xa0", "_").replace("　", "_").split()
        gone = set()
        for i in range(len(words) - window + 1):
            w = tuple(words[i:i + window])
            if w in seen:
                gone |= {*range(i, i + window)}
            seen.add(w)
        out[k] = (len(words), len(gone), [x for i, x in enumerate(words) if i not in gone])
    return out


def same(got, rows):
    want = brute(rows)
    assert len(got) == len(rows)
    for r in got:
        n, gone, left = want[r["doc_id"]]
        assert (r["n_words"], r["n_removed"]) == (n, gone), r["doc_id"]
        assert r["text"].replace("\x1c", "_").replace("\x85", "_").replace("\xa0", "_").replace("　", "_") == " ".join(left)


def test_equals_brute_force(texts, odd, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_WORDS", 3000)
    rng = random.Random(1)
    word = lambda: rng.choice(["the", "of", "a", f"w{rng.randrange(3000)}", f"w{rng.randrange(40)}"])
    shared = [[word() for _ in range(n)] for n in (18, 19, 20, 21, 25, 60, 300)]
    runs = [["same"] * n for n in (5, 19, 20, 30, 45)]
    rows = dict(odd)
    for k in range(100, 260):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += [word() for _ in range(rng.randrange(0, 40))] + rng.choice(shared + runs + [[]])
        rows[k] = rng.choice([" ", "\n", "  \t"]).join(parts)
    same(remove_repeats(texts(rows).repartition(5)).collect(), rows)


def test_windows_at_the_edges_of_texts(texts):
    words = [f"w{k}" for k in range(50)]
    rows = {1: " ".join(words), 2: " ".join(words[:20]), 3: " ".join(words[30:]), 4: " ".join(words[:19]), 5: " ".join(words[10:31] + ["x"])}
    same(remove_repeats(texts(rows).repartition(4)).collect(), rows)


def test_empty_table_and_null_id(texts):
    assert remove_repeats(texts([])).collect() == []
    text = " ".join(f"w{k}" for k in range(25))
    got = remove_repeats(texts([(None, text), (1, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, 25)]
