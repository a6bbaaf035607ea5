"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.stage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has a link to a smaller one.

    ``edges`` has two integer columns ``a`` and ``b``; self-links and repeats do no harm.
    Returns ``node``, ``component`` for all nodes but the smallest of each component.

    Each pass links a node's larger neighbours, then its smaller ones, to the smallest
    neighbour known. Only minima per node are aggregated, so a hub with very many
    neighbours is combined before the shuffle, and the number of edges never grows. The
    passes stop when the table no longer changes.
    """
    now = stage(_ordered(edges), "links")
    seen = _fingerprint(now)
    while seen[0]:
        now = stage(_small_star(_large_star(now)), "links")
        last, seen = seen, _fingerprint(now)
        if last == seen:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _ordered(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
