import random

import numpy as np
from tokenizers import Tokenizer

from orderly.llm.bpe import Encoder, decode_ids, encode_texts


def test_ids_and_texts_equal_the_library(texts, odd, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    encoded = encode_texts(texts(odd), tokenizer, decoded="back")
    got = {r["doc_id"]: (r["ids"], r["back"]) for r in encoded.collect()}
    want = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in odd.items()}
    assert got == {k: (ids, library.decode(ids, skip_special_tokens=False)) for k, ids in want.items()}
    assert {r["doc_id"]: r["text"] for r in decode_ids(encoded, tokenizer).collect()} == {k: t or "" for k, t in odd.items()}


def test_random_texts_equal_the_library(tokenizer):
    rng, library, own = random.Random(5), Tokenizer.from_file(tokenizer), Encoder(tokenizer)
    # Invented texts of common letters, of repeated signs and of any characters, also unassigned ones.
    made = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 80))) for signs in ("etaoinsh rdlu ", "aab-- ", "th' se\n\t  r", "é中😀՘꟏ x1") for _ in range(1500)]
    made += ["".join(map(chr, (rng.randint(32, 0xD7FF) for _ in range(30)))) for _ in range(1000)]
    for ids, want in zip(own.encode(made), library.encode_batch(made, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == want.ids


def test_neighbours_stay_apart_if_the_merges_keep_them(tokenizer):
    rng, vocabulary = random.Random(7), Encoder(tokenizer).vocabulary
    plain = [k for k, raw in enumerate(vocabulary.bytes) if raw.isalpha()]
    a, b = (np.array([rng.choice(plain) for _ in range(5000)]) for _ in range(2))
    apart = vocabulary.apart(a, b)
    assert apart.tolist() == [vocabulary.merged(vocabulary.bytes[x] + vocabulary.bytes[y]) == [x, y] for x, y in zip(a, b)] and 0 < apart.sum() < 5000


def test_bytes_that_are_no_text(spark, tokenizer):
    library, half = Tokenizer.from_file(tokenizer), [Tokenizer.from_file(tokenizer).encode("😀").ids[0]]
    rows = spark.createDataFrame([(1, half), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert {r["doc_id"]: r["text"] for r in decode_ids(rows, tokenizer).collect()} == {1: library.decode(half), 2: "", 3: ""}
