"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, what the stage before it has kept, and the folder of the
tables.  All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderly.llm.exact import drop_copies
from orderly.llm.jaccard import one_of_each_class
from orderly.llm.mixing import mix
from orderly.llm.packing import pack
from orderly.llm.quality import keep_good
from orderly.llm.queries import MIX_LEVELS, MIX_WEIGHTS
from orderly.llm.tokens import default_tokenizer
from orderly.session import materialize
from orderly.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return one_of_each_class(docs)


def weighted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of domains, languages and sources repeat them."""
    return mix(docs, MIX_LEVELS, MIX_WEIGHTS)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024 tokens."""
    return pack(docs, default_tokenizer())


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near copies", dissimilar_documents),
    ("source mixing", weighted_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each stage's result is stored and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
