"""The text operators applied to whole tables, each with the settings meant for production.

Every job takes a session and the folder of the tables and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.llm import align, bpe, chat, exact, html, jaccard, mixing, packing, quality, repeats, secrets, sequences, variants
from orderly.llm.tokens import default_tokenizer
from orderly.sources.tables import read_table


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact.exact_copies(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many documents are similar to it."""
    return jaccard.near_copies(read_table(spark, tables_dir, "documents"))


#: How documents are grouped for mixing, and the weights of the groups; groups without one weigh 1.
MIX_LEVELS = {"domain": "CASE WHEN length(text) < 1000 THEN 'notes' WHEN length(text) < 10000 THEN 'articles' ELSE 'books' END",
              "lang": "lang", "source": "source"}
MIX_WEIGHTS = {("notes",): 1.0, ("articles",): 5.0, ("books",): 4.0} | {
    (domain, lang): weight for domain in ("notes", "articles", "books") for lang, weight in (("en", 6.0), ("de", 1.5), ("fr", 1.5), ("es", 1.0))}


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents, and how often, make up a corpus of the same size with the target weights."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs, MIX_LEVELS, MIX_WEIGHTS, epoch="epoch").select("doc_id", "lang", "source", "epoch")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of 20 words or more, and a checksum of the rest."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality.quality_report(read_table(spark, tables_dir, "documents")).drop("rejected_by")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token sequences in Arrow files, and read every document's ids back."""
    files = sequences.write_sequences(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return sequences.read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html.extract_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a checksum of their places, and all places."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    base = F.expr(listed.format("filter(spans, s -> s.kind <> 'literal')"))
    return found.select("doc_id", *counts, F.sha2(F.encode(base, "UTF-8"), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))


def chat_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as turns in canonical form, with roles recovered where they are missing."""
    return chat.format_chats(read_table(spark, tables_dir, "conversations"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model lie over every document, with a checksum of the groups."""
    folder = os.path.dirname(default_tokenizer())
    return align.align_tokens(read_table(spark, tables_dir, "documents"), default_tokenizer(), os.path.join(folder, "piece_bpe_32k.model"),
                              digest=True).withColumnRenamed("groups", "groups_sha256")


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text that they stand for."""
    encoded = bpe.encode_texts(read_table(spark, tables_dir, "documents"), default_tokenizer(), decoded="text")
    listed = F.array_join("ids", ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.encode(listed, "UTF-8"), 256).alias("ids_sha256"),
                          F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual form of every frequent word of the documents, in which some words lack a letter."""
    return variants.group_variants(variants.words_with_slips(read_table(spark, tables_dir, "documents")))
