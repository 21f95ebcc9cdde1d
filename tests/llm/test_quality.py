import re
from collections import Counter

from orderly.llm.quality import COUNTS, RULES, keep_good, quality_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def prose(seed, n=120):
    return " ".join(f"w{(seed * 7919 + i * i) % 9973}" for i in range(n))


def test_counts_equal_brute_force(texts, odd):
    rows = odd | {50: "a b\na b\n\n\n a b\n" + "x # y\n" * 3, 51: prose(1), 52: "tail\n", 53: "\n"}
    for r in quality_report(texts(rows)).collect():
        assert tuple(r[k] for k in COUNTS) == brute(rows[r["doc_id"]]), r
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])


def test_verdicts_do_not_depend_on_the_order_of_rules(texts):
    rows = {1: prose(1), 2: prose(2).upper(), 3: prose(3).replace(" ", "%% "), 4: "few words", 5: "the same phrase " * 50, 6: prose(4) + "\nlast"}
    one, other = (sorted((r["doc_id"], r["kept"]) for r in quality_report(texts(rows), rules).collect())
                  for rules in (RULES, dict(reversed(RULES.items()))))
    assert one == other == [(1, True), (2, False), (3, False), (4, False), (5, False), (6, True)]


def test_keep_good_returns_whole_rows(texts, odd):
    docs = texts(odd | {50: prose(1)})
    kept = keep_good(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(50, prose(1), "x", 1.5)]


def test_empty_table(texts):
    assert quality_report(texts([])).collect() == [] and keep_good(texts([])).collect() == []
