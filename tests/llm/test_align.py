import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderly.llm.align import align_tokens
from orderly.llm.tokens import LETTERS


@pytest.fixture
def pieces(tokenizer):
    return os.path.join(os.path.dirname(tokenizer), "piece_bpe_32k.model")


def spans(raws, ids):
    """Id, first byte and end of each token."""
    out, at = [], 0
    for raw, k in zip(raws, ids):
        out.append((k, at, at + len(raw)))
        at += len(raw)
    return out


def expected(rows, first, second):
    """The same result by comparing all tokens of a text with each other."""
    a, b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    byte = {letter: k for k, letter in LETTERS.items()}
    laid = {}
    for doc, text in rows.items():
        raw = (" " + (text or "")).encode()
        x, y = a.encode(raw.decode(), add_special_tokens=False).ids, b.encode(text or "")
        x_raw = [bytes(byte[c] for c in a.id_to_token(k)) for k in x]
        y_raw = [bytes([int(b.id_to_piece(k)[3:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in y]
        laid[doc] = (spans(x_raw, x), spans(y_raw, y)) if text and b"".join(x_raw) == b"".join(y_raw) == raw else ([], [])
    pairs = {doc: [(i, j) for i, s, e in x for j, t, f in y if max(s, t) < min(e, f)] for doc, (x, y) in laid.items()}
    docs = Counter(p for own in pairs.values() for p in set(own))
    most = {i: max(n for (k, _), n in docs.items() if k == i) for i, _ in docs}
    out = set()
    for doc, (x, y) in laid.items():
        ends, groups, last = sorted({e for *_, e in x} & {e for *_, e in y}), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(k) for k, s, e in side if last <= s and e <= end) for side in (x, y)))
            last = end
        own = pairs[doc]
        out.add((doc, len(x), len(y), len(ends), len(own), sum(docs[p] == most[p[0]] for p in own), sum(docs[p] for p in own), ";".join(groups)))
    return out


def test_alignment_equals_comparing_all_tokens(texts, odd, tokenizer, pieces):
    rows = {k: t if t is None or len(t) < 5000 else t[:600] for k, t in odd.items()} | {
        30: "Tokenisation of naïve words, 12345 and 😀 emoji", 31: "  two spaces,\ttabs\r\nand lines ", 32: "▁ is a letter of its own", 33: "the cat and the hat", 34: "the hat"}
    got = align_tokens(texts(rows), tokenizer, pieces)
    assert {tuple(r) for r in got.collect()} == expected(rows, tokenizer, pieces)
    assert got.count() == len(rows)


def test_empty_table(texts, tokenizer, pieces):
    assert align_tokens(texts([]), tokenizer, pieces).collect() == []
