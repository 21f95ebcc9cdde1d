"""Encoding texts with a byte-level BPE vocabulary, and decoding: speculate, then verify.

The tokens of a word are guessed by taking the longest token that fits, again and again.
Such a guess is what the merges give exactly if no merge would ever join two neighbouring
tokens across their border, so it is enough to test every pair of neighbours, for all new
words at once.  Only the words that fail go through the merges one by one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from orderly.llm.tokens import LETTERS
from orderly.llm.words import in_pieces

#: How the vocabulary's texts were cut into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside these ranges may be letters in newer versions of Unicode only; the tokenizer's own library cuts texts that have them.
KNOWN = r"\x00-՗֐-ࢎऀ-౛ഀ-₎₠-ꟍꭰ-\U000107ba\U0001f000-\U0002b739"
UNKNOWN = regex.compile(f"[^{KNOWN}]")
#: Distinct words remembered by a worker before it starts afresh, and the longest word worth remembering.
REMEMBERED, LONGEST = 200_000, 64
NEVER = np.iinfo(np.int64).max


class Vocabulary:
    """Tokens as bytes, how each is merged from two others, and which neighbours stay apart."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        splitter, model = spec["pre_tokenizer"] or {}, spec["model"]
        special = spec["added_tokens"]
        if (model["type"], splitter.get("type"), splitter.get("add_prefix_space"), splitter.get("use_regex"), spec["normalizer"]) != ("BPE", "ByteLevel", False, True, None) \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        self.library = Tokenizer.from_file(path)
        byte = {letter: bytes([b]) for b, letter in LETTERS.items()}
        vocab = model["vocab"]
        self.size = 1 + max([*vocab.values(), *(t["id"] for t in special)])
        self.bytes = [b""] * self.size
        for token, k in vocab.items():
            self.bytes[k] = b"".join(map(byte.__getitem__, token))
        self.ids = {token: k for k, token in enumerate(self.bytes) if token}
        self.special = {t["content"]: t["id"] for t in special}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if special else None
        for content, k in self.special.items():
            self.bytes[k] = content.encode()

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        a, b, made = (np.array([vocab[t] for t in ts], np.int64) for ts in ([m[0] for m in merges], [m[1] for m in merges], ["".join(m) for m in merges]))
        self.left, self.right, self.rank = (np.full(self.size, -1, np.int64) for _ in range(3))
        self.left[made], self.right[made], self.rank[made] = a, b, np.arange(len(merges))
        order = np.argsort(a * self.size + b)
        self.pairs, self.pair_rank = (a * self.size + b)[order], order
        # A token stands for itself only if its own halves do and no other merge comes first; the greedy guess may use others.
        sound = self.apart(a, b, np.arange(len(merges)))
        self.sound = np.ones(self.size, bool)
        for k, whole in enumerate(made.tolist()):
            self.sound[whole] = sound[k] and self.rank[whole] == k and self.sound[a[k]] and self.sound[b[k]]
        # The longest token that begins with two given bytes bounds the search for the longest that fits.
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            self.reach[token[:2]] = max(self.reach.get(token[:2], 0), len(token))

    def apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge of a rank under ``before`` joins token ``a`` with ``b`` behind it, or parts of them across the border.

        Both are taken apart from the latest merge back, always the younger of the two pieces at
        the border, so that every pair of pieces that ever meet there is seen.  A merge across the
        border happens if it comes before the merge that takes either piece away; of equal merges
        the left one comes first.
        """
        out, at = np.ones(len(a), bool), np.arange(len(a))
        x, y = a.copy(), b.copy()
        gone_x, gone_y = (np.broadcast_to(np.asarray(before, np.int64), len(a)).copy() for _ in range(2))
        first = True
        while len(at):
            key = x * self.size + y
            found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.where(self.pairs[found] == key, self.pair_rank[found], NEVER)
            joins = (rank < gone_x) & ((rank < gone_y) if first else (rank <= gone_y)) & (rank != NEVER)
            out[at[joins]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            more = ~joins & ((rank_x >= 0) | (rank_y >= 0))
            at, x, y, gone_x, gone_y, rank_x, rank_y = (v[more] for v in (at, x, y, gone_x, gone_y, rank_x, rank_y))
            open_x = rank_x >= rank_y
            gone_x, gone_y = np.where(open_x, rank_x, gone_x), np.where(open_x, gone_y, rank_y)
            x, y = np.where(open_x, self.right[x], x), np.where(open_x, y, self.left[y])
            first = False
        return out

    def guess(self, word: bytes) -> list[int]:
        """The longest token that fits, from the start to the end."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        out, at, ids, n = [], 0, self.ids, len(word)
        while at < n:
            end = min(n, at + max(1, self.reach.get(word[at:at + 2], 1)))
            while (k := ids.get(word[at:end])) is None:
                end -= 1
            out.append(k)
            at = end
        return out

    def merged(self, word: bytes) -> list[int]:
        """The tokens of a word by its merges, one after the other."""
        return [t.id for t in self.library.model.tokenize(word.decode("latin-1").translate(LETTERS))]

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word."""
        raw = [w.encode() for w in words]
        guesses = [self.guess(w) for w in raw]
        ids = np.array([k for guess in guesses for k in guess], np.int64)
        ends = np.cumsum([len(guess) for guess in guesses])
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        wrong = np.zeros(len(words), bool)
        wrong[word[~self.sound[ids]]] = True
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inside] * self.size + ids[inside + 1], return_inverse=True)
        wrong[word[inside[~self.apart(pairs // self.size, pairs % self.size)[which]]]] = True
        out = np.split(ids.astype(np.int32), ends[:-1]) if words else []
        for k in np.flatnonzero(wrong).tolist():
            out[k] = np.array(self.merged(raw[k]), np.int32)
        return out


class Encoder:
    """Encodes texts word by word, remembering words, and decodes ids."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        if UNKNOWN.search(text):
            return [text[a:b] for _, (a, b) in self.vocabulary.library.pre_tokenizer.pre_tokenize_str(text)]
        return WORD.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers; names of special tokens give these tokens."""
        special, cut = self.vocabulary.special, self.vocabulary.cut_special
        cuts = []
        for text in texts:
            if cut is not None and cut.search(text):
                cuts.append([w for part in cut.split(text) for w in ([part] if part in special else self.words(part))])
            else:
                cuts.append(self.words(text))
        if not self.known or len(self.known) > REMEMBERED:
            self.known = {name: np.int32(k).tobytes() for name, k in special.items()}
        known, long = self.known, {}
        new = [w for w in set().union(*cuts) if w not in known]
        for w, ids in zip(new, self.vocabulary.encode_words(new), strict=True):
            (known if len(w) <= LONGEST else long)[w] = ids.tobytes()
        find = known.__getitem__ if not long else lambda w: known.get(w) or long[w]
        return [b"".join(map(find, ws)) for ws in cuts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens by their names; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.vocabulary.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return Encoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, decoded: str | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the token ids ``ids`` of every row's whole text.

    ``tokenizer`` is the file of a byte-level BPE.  ``decoded`` names a column for the text that
    the ids stand for, as :func:`decode_ids` gives it, so that a round trip needs one pass.  A null
    or empty text has no ids and decodes to an empty text; repeated rows are encoded each;
    other columns are ignored; an empty table gives no rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in in_pieces(batches, "text"):
            found = own.encode([t or "" for t in batch["text"].to_pylist()])
            ids = np.frombuffer(b"".join(found), np.int32)
            ends = np.cumsum([0] + [len(x) // 4 for x in found])
            columns = [batch["id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]
            if decoded:
                columns.append(pa.array([own.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = StructType([StructField("doc_id", docs.schema[id].dataType), StructField("ids", ArrayType(IntegerType())),
                         *([StructField(decoded, StringType())] if decoded else [])])
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, tokenizer: str, id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id`` and the ``text`` that each row's ids stand for; null ids give an empty text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            texts = [own.decode(np.array(x or [], np.int64)) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    schema = StructType([StructField("doc_id", encoded.schema[id].dataType), StructField("text", StringType())])
    return encoded.select(F.col(id).alias("id"), F.col(ids).alias("ids")).mapInArrow(run, schema)
