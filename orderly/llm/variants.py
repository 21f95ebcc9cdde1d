"""Grouping the spelling variants of frequent words: words that differ by one letter.

A word is seen as the multiset of its letters, that is, as a binary vector with a dimension
for each copy of each letter.  An inserted or deleted letter changes one dimension, a replaced
letter two.  Partition and enumerate: the letters fall into parts, and a change touches at
most one (two) of them, so near words agree exactly on the letters of some choice of parts.
A word's signatures are its letters in every such choice; an equi-join on signatures finds all
near words, and the edit distance confirms them.

A single change also leaves two thirds of a word as they are: the first two, the last two, or
the first and the last.  Each signature carries one of these, which keeps its groups small.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.session import materialize

#: A word is a longest run of these.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: All letters, the most common ones of English first; every k-th of them makes a part of k.
ALPHABET = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))


def words_with_slips(docs: DataFrame, every: int = 97, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every word of every text as ``word``, A-Z in lower case; about one in ``every`` lacks a letter.

    Which ones, and which letter, follows from a checksum of the document's id and the word, so
    the same table always gives the same words.
    """
    run = F.translate(F.col("run"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select(F.col(id).cast("string").alias("id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("run"))
    words = runs.select(run.alias("word"), F.crc32(F.encode(F.concat("id", F.lit(":"), run), "UTF-8")).alias("h"))
    at = (F.col("h") % F.length("word")).cast("int")
    short = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return words.select(F.when(F.col("h") % every == 0, short).otherwise(F.col("word")).alias("word"))


def signatures(word: Column, length: Column, parts: int, left_out: int) -> Column:
    """Hashes of a word's letters in every choice of ``parts`` but ``left_out``, each with two thirds of ``length`` as they stand."""
    third = F.floor(length / 3).cast("int")
    rest = (length - third).cast("int")
    first, last = (lambda n: F.substring(word, F.lit(1), n)), (lambda n: F.substring(word, -n, n))
    stay = [F.concat(F.lit("<"), first(rest)), F.concat(F.lit(">"), last(rest)), F.concat(first(third), F.lit("-"), last(third))]
    out = []
    for choice in combinations(range(parts), left_out):
        letters = F.array_sort(F.split(F.translate(word, "".join(ALPHABET[k::parts] for k in choice), ""), ""))
        out += [F.xxhash64(F.lit(str(choice)), length, part, F.array_join(letters, "")) for part in stay]
    return F.array(*out)


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced letter: ``word, n, other, other_n``, each once.

    Signatures are many times larger than the table of words by whose size Spark would judge
    them, so they are always merged, never collected for a broadcast.
    """
    def signed(length: Column, parts: int, left_out: int, names: tuple[str, str]) -> DataFrame:
        return words.select(F.explode(signatures(F.col("word"), length, parts, left_out)).alias("s"), F.col("word").alias(names[0]), F.col("n").alias(names[1]))

    own, other = ("word", "n"), ("other", "other_n")
    size = F.length("word")
    # One replaced letter: two dimensions, so two of three parts are left out.
    replaced = signed(size, 3, 2, own).join(signed(size, 3, 2, other).hint("merge"), "s").where("word < other")
    # One letter more: one dimension, so one of two parts; the longer word signs with the length of the shorter.
    longer = signed(size, 2, 1, own).join(signed(size - 1, 2, 1, other).hint("merge"), "s")
    pairs = replaced.unionByName(longer).where(F.levenshtein("word", "other", 1) == 1)
    return pairs.select(*own, *other).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms lead that start at each word; a form is at least twice as frequent, so they end."""
    at = materialize(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = at.join(ahead.hint("merge"), "root", "left")
        at = materialize(stepped.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant-roots")
        if not at.where("moved").limit(1).count():
            return at.select("word", "root")
        at = at.select("word", "root")


def group_variants(words: DataFrame, shortest: int = 5, least: int = 3, factor: int = 2) -> DataFrame:
    """The usual form of every frequent word: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row for each occurrence.  Words with ``shortest`` letters and ``least``
    occurrences take part.  ``n_near`` counts the near words.  ``form`` is the most frequent of
    them (ties: the first by code points) if it occurs ``factor`` times as often, else null;
    ``root`` is the end of the chain of forms.  Null words and other columns are ignored, and
    an empty table gives no rows.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    counted = materialize(counted, "variant-words")
    pairs = materialize(near_pairs(counted), "variant-pairs")
    both = pairs.unionAll(pairs.select("other", "other_n", "word", "n"))
    best = F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), "other"))
    near = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.col("best.other_n") >= factor * F.col("n")
    near = materialize(near.select("word", "n_near", F.when(usual, F.col("best.other")).alias("form"), F.when(usual, F.col("best.other_n")).alias("form_n")), "variant-forms")
    chains = roots(near.where("form is not null"))
    return counted.join(near.hint("merge"), "word", "left").join(chains.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
