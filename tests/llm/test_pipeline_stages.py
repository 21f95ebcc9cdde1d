"""Stages of a corpus, one after the other, on a small table of invented texts."""

import random

from orderly.llm.exact import drop_copies
from orderly.llm.jaccard import one_of_each_class
from orderly.llm.mixing import mix
from orderly.llm.packing import pack
from orderly.llm.quality import keep_good


def test_stages_keep_one_of_each_good_text_and_pack_it_all(spark, tokenizer):
    rng = random.Random(11)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    base = {k: " ".join(rng.choice(words) for _ in range(200)) for k in range(20)}
    rows = base | {100 + k: t.upper().lower() for k, t in list(base.items())[:5]}  # copies
    rows |= {200 + k: t + " " + words[k] for k, t in list(base.items())[5:10]}  # near copies
    rows |= {300: None, 301: "", 302: "too short", 303: "again and again " * 100}
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long")
    good = keep_good(docs)
    assert {r["doc_id"] for r in good.collect()} == {k for k in rows if k < 300} and good.columns == docs.columns
    distinct = drop_copies(good)
    assert {r["doc_id"] for r in distinct.collect()} == {k + 100 if k < 5 else k for k in base} | set(range(205, 210))
    apart = one_of_each_class(distinct)
    assert apart.count() == len(base) and apart.columns == docs.columns
    mixed = mix(apart, {"lang": "lang", "source": "source"}, {})
    pieces = pack(mixed, tokenizer).collect()
    assert {p["doc_id"] for p in pieces} == {r["doc_id"] for r in mixed.collect()} and max(p["length"] + p["offset"] for p in pieces) <= 1024
