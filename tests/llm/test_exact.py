import hashlib
from collections import defaultdict

from orderly.llm.exact import drop_copies, exact_copies


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_equals_brute_force(texts, odd):
    got = {r["doc_id"]: r for r in exact_copies(texts(odd)).collect()}
    groups = defaultdict(list)
    for k, t in odd.items():
        groups[fold(t)].append(k)
    assert len(got) == len(odd)
    for t, ids in groups.items():
        for k in ids:
            assert (got[k]["keep_id"], got[k]["group_size"], got[k]["kept"]) == (max(ids), len(ids), k == max(ids))
            assert got[k]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_drop_copies_keeps_one_of_each_text_and_all_columns(texts, odd):
    docs = texts(odd)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(fold(r["text"]) for r in left.collect()) == sorted({fold(t) for t in odd.values()})


def test_repeated_rows_and_null_ids(texts):
    rows = exact_copies(texts([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c")])).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in rows) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]


def test_large_group_and_shared_beginnings(texts):
    rows = {k: "start " * 200 + str(k % 3 if k < 900 else k) for k in range(1000)}
    got = exact_copies(texts(rows)).collect()
    assert {(r["keep_id"], r["group_size"]) for r in got if r["doc_id"] < 900} == {(897, 300), (898, 300), (899, 300)}
    assert all(r["group_size"] == 1 for r in got if r["doc_id"] >= 900)


def test_empty_table(texts):
    assert exact_copies(texts({}.items())).collect() == []
