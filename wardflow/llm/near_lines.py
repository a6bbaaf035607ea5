"""Removal of lines that repeat, exactly or nearly, within and across documents.

One pass over the texts normalises and hashes the lines and draws samples of them. A sample
is a group of neighbouring words. It is drawn by the hash of its first word, so that similar
lines draw the same ones; lines that share a sample share a bucket. Only lines that share a
bucket with another one get a 64-bit SimHash, which has in every bit the majority over the
line's word hashes; pairs of a bucket that differ in too many bits are left out. Each member
is first compared with its bucket's first and last line, which joins large groups of copies
at little cost. Members that are still in different groups are then compared with each
other, if they share enough words and the shared sample stands where similar lines have it:
a passage that many unlike lines quote brings all of them into one bucket. Edit similarity
confirms each pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.near_documents import mixed_buckets
from wardflow.llm.stage import stage
from wardflow.operators.joins import bounded_broadcast

# Samples that a line has on average, besides its first one.
DRAWS = 12
# Words from which samples are groups of four words, up to which they are groups of three,
# and up to which both forms of these are taken.
LONG, SHORT, TINY = 12, 15, 8
# Unlike lines differ in 32 bits on average, lines of five words with one changed in 13.
MOST_BITS = 26
BLOCK = 2000
# A letter of a script that is written without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
# Any letter from the first of these scripts on, which is quick to look for.
LATE = r"[^\x{0}-\x{DFF}]"
_LANES = 0x0000000100000001


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.9) -> DataFrame:
    """Keep one occurrence of each group of equal or similar lines.

    ``docs`` has ``doc_id`` (integer, unique) and ``text``; other columns are ignored.
    Lines end in a line feed. They are compared lower-cased, with every run of characters
    other than letters and digits as one space. Two lines are similar if their edit
    distance is at most 1 - ``similarity`` of the longer one's length and they share half
    of their distinct words; groups are connected by such pairs. The occurrence with the smallest ``doc_id``, then the first in
    the text, stays. Lines of fewer than ``min_words`` words, blank ones included, always
    stay. In scripts without spaces, such as Chinese, every letter is compared as a word,
    and lines with twice ``min_words`` of them take part.

    Returns ``doc_id``, ``text`` without the dropped lines (null stays null), ``n_lines``
    (before) and ``n_dropped``.
    """
    texts = docs.select("doc_id", "text")
    samples = stage(_samples(texts, min_words), "line-samples")
    lines = samples.where("place = 0").select("doc_id", "at", "line", "check")
    groups = _groups(texts, samples, lines, similarity)
    smallest = groups.select(F.col("component").alias("node"), "component").distinct()
    # Lines of no group are told apart by a second hash.
    grouped = lines.join(groups.unionByName(smallest), F.col("line") == F.col("node"), "left").select(
        "doc_id",
        "at",
        F.coalesce("component", "line").alias("group"),
        F.when(F.col("component").isNull(), F.col("check")).otherwise(0).alias("check"),
    )
    firsts = grouped.groupBy("group", "check").agg(
        F.min(F.struct("doc_id", "at")).alias("keep"), F.count(F.lit(1)).alias("members")
    )
    dropped = (
        grouped.join(firsts.where("members > 1"), ["group", "check"])
        .where(F.struct("doc_id", "at") != F.col("keep"))
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias("dropped"))
    )
    dropped = stage(dropped, "dropped-lines")
    split = F.split("text", "\n")
    left = F.filter(split, lambda _, at: ~F.array_contains("dropped", at))
    return texts.join(bounded_broadcast(dropped), "doc_id", "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )


def _normal(line: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")))


def _words(line: Column) -> Column:
    cuts = f" |(?<={UNSPACED})(?=[^ ])|(?<=[^ ])(?={UNSPACED})"
    # Plain ASCII, the only text with as many bytes as letters, needs no search.
    unspaced = (F.octet_length(line) > F.length(line)) & line.rlike(LATE) & line.rlike(UNSPACED)
    return F.when(unspaced, F.split(line, cuts)).otherwise(F.split(line, " "))


def _samples(texts: DataFrame, min_words: int) -> DataFrame:
    """Place, two hashes, length and samples of every line with enough words.

    A line has a row for its first word and one for each further word that begins a sample.
    Of a long line these are the words whose hash is below a limit that falls with the
    number of words, of a short line all words. Groups skip a word, so that a changed word
    leaves more of them whole, and go on from the last words to the first ones.
    """
    lines = texts.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("at", "raw")).select(
        "doc_id", "at", _normal(F.col("raw")).alias("line")
    )
    hashed = lines.select(
        "doc_id",
        "at",
        F.xxhash64("line").alias("line"),
        F.xxhash64(F.lit(1), "line").alias("check"),
        F.length("line").alias("letters"),
        F.size(F.split("line", " ")).alias("spaced"),
        _words(F.col("line")).alias("words"),
    )
    enough = (F.col("spaced") >= min_words) | (F.size("words") >= 2 * min_words)
    key = ["doc_id", "at", "line", "check", "letters"]
    counted = hashed.select(*key, F.when(enough, F.col("words")).alias("words")).select(
        *key, "words", F.size("words").alias("n"), (F.lit(DRAWS << 31) / F.size("words")).cast("long").alias("limit")
    )
    # The outer form keeps Spark from normalising each line again to filter before it.
    words = counted.select("*", F.posexplode_outer("words").alias("place", "word")).where("place is not null")
    drawn = (F.col("place") == 0) | (F.xxhash64("word").bitwiseAND(F.lit((1 << 31) - 1)) < F.col("limit"))

    def group(*steps: int) -> Column:
        return F.xxhash64("word", *[F.get("words", (F.col("place") + k) % F.col("n")) for k in steps])

    return words.where(drawn | (F.col("n") <= SHORT)).select(
        *key,
        "place",
        F.when(drawn & (F.col("n") >= LONG), group(1, 3, 4)).alias("four"),
        F.when(F.col("n") <= SHORT, group(1, 3)).alias("three"),
        F.when(F.col("n") <= TINY, group(1, 2)).alias("next"),
    )


def _simhashes(known: DataFrame) -> DataFrame:
    """Length and SimHash of every line of ``known``.

    Each of 32 sums counts two bits of the word hashes, one in each half of a long, so that
    no line has too many words for it.
    """
    words = known.select("line", F.length("words").alias("letters"), F.explode(_words(F.col("words"))).alias("word"))
    sums = words.select("line", "letters", F.xxhash64("word").alias("word")).groupBy("line", "letters").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.shiftrightunsigned("word", k).bitwiseAND(F.lit(_LANES))).alias(f"s{k}") for k in range(32)],
    )
    bits = []
    for at in range(64):
        count = F.shiftrightunsigned(f"s{at % 32}", at - at % 32).bitwiseAND(F.lit(0xFFFFFFFF))
        bits.append(F.when(count * 2 > F.col("n"), F.lit(_signed(1 << at))).otherwise(F.lit(0)))
    return sums.select("line", "letters", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long").alias("simhash"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _groups(texts: DataFrame, samples: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Smallest line that each distinct line is connected to by similar pairs, where not itself."""
    # Both uses of the entries read one shuffle.
    entries = (
        samples.select("line", "place", F.explode(F.array("four", "three", "next")).alias("bucket"))
        .where("bucket is not null")
        .repartition("bucket")
    )
    ends = entries.groupBy("bucket").agg(
        F.min("line").alias("first"), F.max("line").alias("last"), F.count(F.lit(1)).alias("members")
    ).where("first < last")
    placed = entries.join(ends.hint("shuffle_hash"), "bucket").groupBy("bucket", "line", "first", "last", "members")
    members = stage(placed.agg(F.min("place").alias("low"), F.max("place").alias("high")), "line-buckets")
    known = stage(_texts_of(texts, lines, members.select("line").distinct()), "line-texts")
    traits = stage(_simhashes(known), "line-traits")
    met = members.select(F.col("line").alias("a"), F.explode(F.array("first", "last")).alias("b")).where("a <> b")
    side = lambda end: traits.select(*[F.col(c).alias(f"{c}_{end}") for c in traits.columns])
    pairs = (
        met.select(F.greatest("a", "b").alias("line_a"), F.least("a", "b").alias("line_b"))
        .distinct()
        .join(side("a"), "line_a")
        .join(side("b"), "line_b")
        .where(_promising(similarity))
        .select(F.col("line_a").alias("a"), F.col("line_b").alias("b"))
    )
    groups = connected_components(_confirmed(known, stage(pairs, "line-pairs"), similarity))

    crowded = members.where("members > 2").select("bucket", F.col("line").alias("doc_id"), "low", "high")
    mixed = stage(mixed_buckets(crowded, groups), "mixed-line-buckets").withColumnRenamed("doc_id", "line")
    pairs = stage(_remaining_pairs(_outlined(mixed, traits, known), similarity), "more-line-pairs")
    links = stage(_confirmed(known, pairs, similarity), "more-line-links")
    return groups if links.isEmpty() else connected_components(links.unionByName(groups.toDF("a", "b")))


def _promising(similarity: float) -> Column:
    """Whether the lengths and SimHashes of lines ``_a`` and ``_b`` allow them to be similar."""
    return (F.bit_count(F.col("simhash_a").bitwiseXOR(F.col("simhash_b"))) <= MOST_BITS) & (
        F.least("letters_a", "letters_b") >= similarity * F.greatest("letters_a", "letters_b")
    )


def _outlined(mixed: DataFrame, traits: DataFrame, known: DataFrame) -> DataFrame:
    """Bucket members with their distinct words as hashes and the place of the sample they share.

    ``low`` and ``high`` become the letters before the sample's first and last place in the
    line, ``low_left`` and ``high_left`` those from there on; spaces don't count.
    """
    before = lambda place: F.length(F.array_join(F.slice("words", F.lit(1), F.col(place)), ""))
    return (
        mixed.join(traits, "line")
        .join(known.withColumn("words", _words(F.col("words"))), "line")
        .withColumns({"low": before("low"), "high": before("high"), "all": F.length(F.array_join("words", ""))})
        .withColumns({"low_left": F.col("all") - F.col("high"), "high_left": F.col("all") - F.col("low")})
        .withColumn("words", F.transform(F.array_distinct("words"), lambda word: F.hash(word)))
        .drop("all")
    )


def _in_place(similarity: float) -> Column:
    """Whether lines ``_a`` and ``_b`` can be similar with their common sample left where it is.

    Every letter that one line has more before the sample, or after it, takes an edit.
    """
    apart = [
        F.greatest(F.lit(0), F.col(f"{low}_a") - F.col(f"{high}_b"), F.col(f"{low}_b") - F.col(f"{high}_a"))
        for low, high in (("low", "high"), ("low_left", "high_left"))
    ]
    return apart[0] + apart[1] <= _most_edits(F.greatest("letters_a", "letters_b"), similarity)


def _most_edits(letters: Column, similarity: float) -> Column:
    return F.floor((1 - similarity) * letters).cast("int")


def _share_half(a: Column, b: Column) -> Column:
    return 2 * F.size(F.array_intersect(a, b)) >= F.greatest(F.size(a), F.size(b))


def _remaining_pairs(mixed: DataFrame, similarity: float) -> DataFrame:
    """Promising pairs of each line outside its bucket's largest group with all other groups.

    Large buckets are dealt in blocks of about ``BLOCK`` lines, each met by all lines outside
    the largest group, so that no task gets a whole bucket.
    """
    known = stage(mixed, "mixed-lines")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    columns = ["line", "component", "main", "simhash", "letters", "low", "high", "low_left", "high_left", "words"]
    side = lambda df, end: df.select("bucket", "block", *[F.col(c).alias(f"{c}_{end}") for c in columns])
    every = side(known.withColumn("block", F.pmod(F.xxhash64("line"), blocks).cast("int")), "a")
    minor = side(known.where("component <> main").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))), "b")
    once = (F.col("component_a") == F.col("main_a")) | (F.col("line_a") > F.col("line_b"))
    return (
        every.join(minor, ["bucket", "block"])
        .where((F.col("component_a") != F.col("component_b")) & once & _promising(similarity))
        .where(_in_place(similarity) & _share_half(F.col("words_a"), F.col("words_b")))
        .select(F.greatest("line_a", "line_b").alias("a"), F.least("line_a", "line_b").alias("b"))
        .distinct()
    )


def _texts_of(texts: DataFrame, lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Normalised text of each wanted line, from the first place where it stands."""
    places = lines.join(wanted, "line").groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    by_doc = places.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.at", "line")).alias("wanted"))
    return (
        texts.join(bounded_broadcast(stage(by_doc, "wanted-lines")), "doc_id")
        .withColumn("lines", F.split("text", "\n"))
        .select("lines", F.explode("wanted").alias("w"))
        .select("w.line", _normal(F.get("lines", F.col("w.at"))).alias("words"))
    )


def _confirmed(known: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    # Unlike lines are told apart by their words, which costs far less than an edit distance.
    split = [F.split(c, " ") for c in ("text_a", "text_b")]
    words = [F.array_distinct(_words(F.col(c))) for c in ("text_a", "text_b")]
    most = _most_edits(F.greatest(F.length("text_a"), F.length("text_b")), similarity)
    # Editing word by word is one way to edit, so its cost is never below the distance.
    costs = F.zip_with(*split, lambda a, b: F.when(a == b, 0).otherwise(F.levenshtein(a, b)))
    replaced = F.when(F.size(split[0]) == F.size(split[1]), F.aggregate(costs, F.lit(0), lambda total, c: total + c))
    return (
        pairs.join(known.toDF("a", "text_a"), "a")
        .join(known.toDF("b", "text_b"), "b")
        .withColumn("most", most)
        .where(
            F.when(~_share_half(*words), False)
            .when(replaced <= F.col("most"), True)
            # The time grows with the edits allowed, and most copies need few.
            .when(F.expr("levenshtein(text_a, text_b, most div 8)") >= 0, True)
            .otherwise(F.expr("levenshtein(text_a, text_b, most)") >= 0)
        )
        .select("a", "b")
    )
