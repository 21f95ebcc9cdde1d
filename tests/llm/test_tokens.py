import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from tokenizers import Tokenizer

from orderly.llm.packing import pack
from orderly.llm.sequences import read_documents, write_sequences
from orderly.llm.tokens import encoder


def ids_of(tokenizer, text):
    """What the tokenizer's library gives, from a file loaded for this call."""
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [0]


def test_names_of_special_tokens_are_tokens_unless_plain(tokenizer):
    text = "one<|endoftext|>two"
    assert 50256 in np.frombuffer(encoder(tokenizer)(text), "<u4") and 50256 not in np.frombuffer(encoder(tokenizer, plain=True)(text), "<u4")


def test_encoding_by_pieces_equals_encoding_whole_texts(tokenizer, odd):
    for text in [t or "" for t in odd.values()] + ["a\xa0\n\nb_c, x_,y", " 's 't!", "1a2b ,,a", "  lead", "trail  "]:
        assert np.frombuffer(encoder(tokenizer)(text), "<u4").tolist() + [0] == ids_of(tokenizer, text)


def test_pieces_put_every_document_together_again(texts, odd, tokenizer):
    pieces = sorted(pack(texts(odd), tokenizer, length=64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    at = 0
    for p in pieces:
        assert p["sequence_id"] * 64 + p["offset"] == at and 0 < p["length"] and p["offset"] + p["length"] <= 64
        at += p["length"]
    for k, t in odd.items():
        own = sorted((p for p in pieces if p["doc_id"] == k), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == ids_of(tokenizer, t) and {p["doc_tokens"] for p in own} == {len(ids)}
        assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own[:-1]]).tolist()


def test_files_give_back_every_document_in_order(texts, odd, tokenizer, tmp_path):
    files = write_sequences(texts(odd), tokenizer, str(tmp_path / "new"), length=16)
    got, at = sorted(read_documents(files).collect(), key=lambda r: r["start"]), 0
    assert [r["doc_id"] for r in got] == sorted(odd)
    for r in got:
        ids = np.array(ids_of(tokenizer, odd[r["doc_id"]]), "<u4")
        assert (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_a_sequence_is_a_slice_of_the_mapped_file(texts, tokenizer, tmp_path):
    row = write_sequences(texts({1: "one two three four five"}), tokenizer, str(tmp_path / "new"), length=4).first()
    with pa.memory_map(fs.FileSystem.from_uri(row["sequence_file"])[1]) as f:
        batch = pa.ipc.open_file(f).get_batch(0)
    ids = ids_of(tokenizer, "one two three four five")
    assert batch["tokens"][0].as_py() == ids[:4]
    assert batch["mask"][1].as_py() == [True] * (len(ids) - 4) + [False] * (8 - len(ids))


def test_empty_table(texts, tokenizer):
    assert pack(texts([]), tokenizer).collect() == []
    assert read_documents(write_sequences(texts([]), tokenizer)).collect() == []
