"""Mixing document sources to target weights by Sainte-Laguë apportionment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.stage import stage

WORD = r"[^\x20\x09-\x0D]+"
SOURCE = ["known", "name"]


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_repeats: int = 3,
    block_words: int = 16,
    shard_docs: int = 4096,
    seed: int = 17,
) -> DataFrame:
    """Decide how many words of every document a mix of all sources takes.

    ``docs`` has ``doc_id`` (unique), ``text`` and ``source``; other columns are ignored.
    A document's size is its number of words (null text: 0). The mix is as large as all
    documents together. Sources in code point order, null last, weigh ``weights[0]``,
    ``weights[1]`` and so on, repeating, and share it by weight; a source gets at most
    ``most_repeats`` times its own size, and the excess is shared among the others.

    The mix is cut into blocks of ``block_words`` words. Sainte-Laguë apportionment gives
    each source a whole number of blocks, which its shards (about ``shard_docs`` documents
    of all sources each) share in proportion to their words. A shard takes its documents
    in an order drawn from ``seed``, as often as its quota lasts.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (both of the document's
    source) and ``taken`` (words taken, repeats counted; at most ``most_repeats`` times
    the size). Equal input gives equal output.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stage(
        docs.select(
            "doc_id",
            F.col("source").isNotNull().alias("known"),
            F.coalesce("source", F.lit("")).alias("name"),
            size.alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        ),
        "document-sizes",
    )
    shards = -(-sizes.count() // shard_docs) or 1
    sizes = sizes.withColumn("shard", F.pmod("draw", F.lit(shards)))
    cells = stage(sizes.groupBy(*SOURCE, "shard").agg(F.sum("size").alias("words")), "shard-sizes")
    sources = cells.groupBy(*SOURCE).agg(F.sum("words").alias("source_size"))
    quotas = stage(apportion(source_targets(sources, weights, most_repeats), block_words), "source-quotas")

    upto = F.sum("words").over(Window.partitionBy(*SOURCE).orderBy("shard"))
    blocks = lambda words: F.floor(F.col("seats") * words / F.col("source_size") + 0.5)
    quota = (blocks(upto) - blocks(upto - F.col("words"))) * block_words
    shares = cells.join(quotas, SOURCE).select(
        *SOURCE, "shard", "words", "source_size", "target",
        F.least(F.coalesce(quota, F.lit(0)), F.col("words") * most_repeats).alias("quota"),
    )
    order = Window.partitionBy(*SOURCE, "shard").orderBy("draw", "doc_id")
    begin = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rounds = F.coalesce(F.floor(F.try_divide("quota", "words")), F.lit(0))
    rest = F.col("quota") - rounds * F.col("words")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("begin")))
    return (
        sizes.join(shares, [*SOURCE, "shard"])
        .withColumn("begin", begin)
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Add each source's ``target``: its share by weight, with shares above the cap reshared.

    In ascending order of cap per weight, capped sources come first. The first source that
    stays below its cap when all before it are full sets the words per weight for the rest.
    """
    place = F.row_number().over(Window.orderBy(F.desc("known"), "name"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    order = Window.orderBy("fill", F.desc("known"), "name")
    level = (F.sum("source_size").over(everything) - F.sum("cap").over(order) + F.col("cap")) / F.sum("weight").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size").cast("double") * most_repeats)
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("per_weight", F.min(F.when(F.col("fill") >= F.col("level"), F.struct("fill", "level"))).over(everything))
        .withColumn("target", _capped(F.col("per_weight.level") * F.col("weight")))
        .select(*SOURCE, "source_size", "target")
    )


def _capped(share: Column) -> Column:
    return F.least("cap", F.coalesce(share, F.col("cap")))


def apportion(sources: DataFrame, block_words: int) -> DataFrame:
    """Add ``seats``: whole blocks per source by the highest quotients target / (2k - 1).

    A divisor slightly too large gives a first allocation that cannot exceed the total, one
    slightly too small an allocation that reaches it; only the few seats between the two
    are ranked by quotient.
    """
    everything = Window.partitionBy()
    counted = (
        sources.withColumn("total", F.sum("target").over(everything))
        .withColumn("house", F.round(F.col("total") / block_words))
        .withColumn("slack", (F.count(F.lit(1)).over(everything) + 1) / (2 * F.greatest("house", F.lit(1.0))))
        .withColumn("share", F.coalesce(F.try_divide(F.col("target") * F.col("house"), F.col("total")), F.lit(0.0)))
        .withColumn("sure", F.floor(F.col("share") * F.greatest(1 - F.col("slack"), F.lit(0.0)) + 0.5))
        .withColumn("most", F.floor(F.col("share") * (1 + F.col("slack")) + 0.5))
        .withColumn("open", F.col("house") - F.sum("sure").over(everything))
    )
    seats = counted.where("most > sure").select(
        *SOURCE, "share", "open", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))).alias("seat")
    )
    rank = F.row_number().over(
        Window.orderBy(F.desc(F.col("share") / (2 * F.col("seat") - 1)), F.desc("known"), "name", "seat")
    )
    won = seats.withColumn("rank", rank).where("rank <= open").groupBy(*SOURCE).agg(F.count(F.lit(1)).alias("won"))
    return counted.join(won, SOURCE, "left").select(
        *SOURCE, "source_size", "target", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("seats")
    )
