"""Secrets in texts: fixed patterns, and literals that end up under a sensitive name.

Beside the patterns, assignments in source code and configuration (``name = "value"``,
``name: value``, ``"name": "value"``) are read as pairs of a name and an expression, also if a type is
declared between them (``name: type = "value"``, ``name type = "value"``).  Names
stand for the literals assigned to them before, so a literal is also found if it reaches a
sensitive name through other names or in several parts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from orderly.llm.words import in_pieces

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

TERM = r"""(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[^\s"'+,;(){}\[\]]+)"""
#: A declared type such as ``str``, ``&'static str``, ``Optional[str]`` or ``string | null``.
TYPE = r"""[&*]*+(?:'\w++[ \t]++)?[A-Za-z_][\w.]*+(?:\[(?:[^][\n=:]|\[[^][\n=:]*+\])*+\]|<[^<>\n=:]*+>)*+\??"""
#: ``name: type`` before ``=``, which is no padding of a value; or two words, of which either can be the type.
TYPED = rf"""[?!]?[ \t]*+:[ \t]*+{TYPE}(?:[ \t]*+\|[ \t]*+{TYPE})*+(?:[ \t]++(?==(?![=>]))|(?==[ \t]*+["']))|[ \t]++\*?(?:\[\w*+\])*+([A-Za-z_][\w.]*+)(?:\[\w*+\])*+(?=[ \t]*+=(?![=>]))"""
PAIR = re.compile(rf"""(?<![\w.-])([A-Za-z_][\w.-]*)["']?(?:{TYPED})?[ \t]*(?::=|=>|=(?!=)|:(?!//))[ \t]*({TERM}(?:[ \t]*\+[ \t]*{TERM})*)""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
#: Weights of words in a name; a literal counts if its name and its own form reach ``ENOUGH`` together.
NAME_SCORES = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 2, "apikey": 3, "key": 1, "api": 1, "private": 1,
               "access": 1, "credential": 2, "credentials": 2, "auth": 1, "count": -3, "length": -3, "size": -3, "name": -2, "file": -2, "path": -2,
               "url": -2, "hint": -3, "policy": -3, "public": -2, "type": -2, "id": -1}
ENOUGH = 4
#: What any assignment that the rules look for has in its name, in lower case.
HINTS = tuple(name for name, score in NAME_SCORES.items() if score > 0)
PLACEHOLDER = re.compile(r"(?i)^(?:\W*|.*(?:example|change.?me|your[_-]|placeholder|xxxx|\*\*\*|\$\{|<\w+>).*|none|null|true|false|undefined)$")


def literal_score(value: str) -> int:
    """How much a text looks made at random: its length, kinds of characters and entropy."""
    if len(value) < 8 or PLACEHOLDER.match(value) or " " in value.strip():
        return -9
    kinds = sum(bool(re.search(k, value)) for k in ("[a-z]", "[A-Z]", r"\d", r"[^\w]"))
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return (kinds >= 2) + (entropy >= 3) + (len(value) >= 16)


def name_score(name: str) -> int:
    return sum(NAME_SCORES.get(p.lower(), 0) for p in NAME_PARTS.findall(name))


def literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of literals whose value reaches a sensitive name."""
    known: dict[str, list[tuple[int, int]]] = {}
    for pair in PAIR.finditer(text):
        parts: list[tuple[int, int]] = []
        literal = False
        for term in re.finditer(TERM, pair[3]):
            start, end = pair.start(3) + term.start(), pair.start(3) + term.end()
            if term[0] in known:
                parts += known[term[0]]
                literal = True
            elif term[0][0] in "\"'":
                parts.append((start + 1, end - 1))
                literal = True
            else:
                parts.append((start, end))
        parts = list(dict.fromkeys(parts))  # each literal once, so that names built from themselves stay small
        known[pair[2] or pair[1]] = parts
        name = name_score(pair[2] or pair[1])
        if pair[2] and literal and name >= 0:  # the type may come second; a class that comes first is rarely given a literal
            known[pair[1]] = parts
            name = max(name, name_score(pair[1]))
        if name > 0 and name + literal_score("".join(text[a:b] for a, b in parts)) >= ENOUGH:
            yield from parts


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in characters) of all secrets, by start and then kind."""
    folded = text.lower()
    found = {("hex", *m.span()) for m in HEX.finditer(text)}
    if "AKIA" in text:
        found |= {("access", *m.span()) for m in ACCESS.finditer(text)}
    if any(hint in folded for hint in HINTS):
        found |= {("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12}
        found |= {("literal", a, b) for a, b in literals(text) if b > a}
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row; a null text counts as empty.

    Repeated rows are reported each; other columns are not read; an empty table gives no rows.
    """
    spans = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t or "")] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, arrow)], ["doc_id", "spans"])

    schema = StructType([StructField("doc_id", docs.schema[id].dataType), StructField("spans", ArrayType(spans))])
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)
