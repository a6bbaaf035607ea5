"""Exact medians per key, whatever share of the rows one key has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 32


def exact_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """The median of the non-null ``value`` per ``key``: ``key, n, median``.

    With an even number of values it is the mean of the two in the middle. Equal values are
    counted first. Approximate quantiles cut each key's values into ``PARTS`` ranges, and
    only the ranges that hold the middle are put in order; the cuts decide how much work
    that is, never the result.
    """
    counts = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("times"))
    cuts = counts.groupBy(key).agg(F.percentile_approx(value, [k / PARTS for k in range(1, PARTS)], 1000).alias("cuts"))
    part = F.size(F.filter("cuts", lambda cut: cut < F.col(value)))
    parted = counts.join(cuts, key).select(key, value, "times", part.alias("part"))
    sizes = parted.groupBy(key, "part").agg(F.sum("times").alias("size"))
    so_far = Window.partitionBy(key).orderBy("part")
    whole = Window.partitionBy(key)
    # Ranks from 1 of the two middle values, which are the same one for an odd number.
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = (
        sizes.select(key, "part", (F.sum("size").over(so_far) - F.col("size")).alias("before"), "size", F.sum("size").over(whole).alias("n"))
        .withColumns({"low": low, "high": high})
        .where((F.col("before") < F.col("high")) & (F.col("before") + F.col("size") >= F.col("low")))
    )
    up_to = F.col("before") + F.sum("times").over(Window.partitionBy(key, "part").orderBy(value))
    ranked = parted.join(middle, [key, "part"]).withColumn("up_to", up_to)
    holds = lambda rank: F.max(F.when((F.col("up_to") >= F.col(rank)) & (F.col("up_to") - F.col("times") < F.col(rank)), F.col(value)))
    return ranked.groupBy(key).agg(F.max("n").alias("n"), ((holds("low") + holds("high")) / 2).alias("median"))
