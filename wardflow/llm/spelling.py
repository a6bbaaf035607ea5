"""Spelling variants: rare words that differ from a frequent one by a single letter.

Of two words that are one error apart, either the first or the second half of the longer
one stands unchanged in the other. So words are dealt by their halves, and each shard gets
a suffix index of its words. Every word of the shard is then matched exactly over one half
and with one error over the other: leftwards in an index of the words, rightwards in one of
the reversed words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.stage import map_groups, stage
from wardflow.llm.suffix_index import SuffixIndex

SHARD_WORDS = 40_000


def letter_runs(docs: DataFrame, letters: str = r"A-Za-zÀ-ÿ", least_length: int = 1) -> DataFrame:
    """Every maximal run of ``letters`` in the texts as ``doc_id, word``, with A-Z lower-cased.

    Runs of fewer than ``least_length`` letters are left out. Null texts have none.
    """
    pattern = f"[{letters}]{{{least_length},}}"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate("text", capitals, capitals.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("word"))


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """Lead each distinct word to the frequent word that it probably misspells.

    ``words`` has one row per occurrence in ``word``; other columns are ignored, and so are
    nulls and words with fewer than ``least_length`` (two at least) letters or
    ``least_count`` occurrences. Two words are near if one inserted, deleted or replaced
    letter makes one the other.

    Returns ``word``; ``form``, its near word with most occurrences (the first in code-point
    order, if several), null unless that has ``factor`` times the word's own; ``root``, the
    last word that forms lead to, or the word itself; ``n``, its occurrences; ``n_near``, the
    number of near words; and ``form_n``, the occurrences of ``form``.
    """
    known = stage(
        words.where(F.length("word") >= max(least_length, 2))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count),
        "vocabulary",
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(known).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    led = -F.col("best.n") >= factor * F.col("n")
    formed = stage(
        known.join(near, "word", "left").select(
            "word",
            F.when(led, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(led, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(known: DataFrame) -> DataFrame:
    """All ordered pairs of near words as ``word, near, near_n``; ``known`` has distinct ``word`` and ``n``."""
    entries = stage(_dealt(known), "spelling-shards")
    found = stage(map_groups(entries, ["shard", "block"], _matches, "a string, a_n long, b string, b_n long"), "near-words")
    return (
        found.select("a", F.col("b").alias("near"), F.col("b_n").alias("near_n"))
        .unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
        .distinct()
        .withColumnRenamed("a", "word")
    )


def _dealt(known: DataFrame) -> DataFrame:
    """Each word under the halves by which it is found, and under its own by which it searches.

    A word is found by words as long as itself and by words one letter longer. A shard with
    far more words than usual, as when very many share one half, is dealt in blocks, and
    those that search go to every block.
    """
    shards = known.count() * 4 // SHARD_WORDS + 1
    length = F.length("word")

    def half(side: str, searcher: Column) -> Column:
        """The unchanged half, on ``side``, of a searching word of length ``searcher``."""
        head = F.floor(searcher / 2).cast("int")
        size = head if side == "head" else searcher - head
        return F.substring("word", F.lit(1), size) if side == "head" else F.right("word", size)

    roles = []
    for side in ("head", "tail"):
        own, longer = half(side, length), half(side, length + 1)
        roles += [(side, own, True, True), (side, F.when(own != longer, longer), True, False)]
    entries = known.select(
        "word",
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(side == "head").alias("reversed"), key.alias("half"), F.lit(kept).alias("found"), F.lit(asks).alias("searches")
                    )
                    for side, key, kept, asks in roles
                ]
            )
        ).alias("role"),
    ).select("word", "n", "role.*").where("half is not null")
    entries = entries.withColumn("shard", 2 * F.pmod(F.xxhash64("half"), F.lit(shards)) + F.col("reversed").cast("int"))
    sizes = entries.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / (2 * SHARD_WORDS)).cast("int").alias("blocks"))
    placed = entries.join(sizes, "shard").withColumn("home", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    blocks = F.when(F.col("searches"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("home"))
    return placed.select(
        "shard", F.explode(blocks).alias("block"), "home", "word", "n", "reversed", "found", "searches"
    ).withColumn("found", F.col("found") & (F.col("home") == F.col("block"))).drop("home")


def _matches(group: pa.Table) -> pa.Table | None:
    """Near words among the rows of one shard; the searching word is the longer one or as long."""
    backwards = group["reversed"][0].as_py()
    words, n = group["word"].to_pylist(), group["n"].to_numpy()
    spelt = [w[::-1] for w in words] if backwards else words
    held: dict[str, int] = {}
    for at in np.flatnonzero(group["found"].to_numpy()).tolist():
        held.setdefault(spelt[at], at)
    asking = np.flatnonzero(group["searches"].to_numpy())
    if not held or not asking.size:
        return None
    lengths = np.fromiter((len(words[at]) for at in asking.tolist()), np.int64, asking.size)
    exact = lengths // 2 if backwards else lengths - lengths // 2
    pattern, word = SuffixIndex(list(held)).one_error([spelt[at] for at in asking.tolist()], exact)
    a, b = asking[pattern], np.fromiter(held.values(), np.int64, len(held))[word]
    names = group["word"].combine_chunks()
    return pa.table({"a": names.take(pa.array(a)), "a_n": n[a], "b": names.take(pa.array(b)), "b_n": n[b]})


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to their end; every turn doubles the steps taken, and counts rise at each."""
    now = stage(forms, "roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if now.join(further, "root", "left_semi").isEmpty():
            return now
        now = stage(
            now.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "roots"
        )
