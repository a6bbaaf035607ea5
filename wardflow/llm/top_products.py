"""Exact search for the largest integer inner products.

Vectors are processed in descending length. Queries and vectors are rotated so that the
first coordinates hold most of the length; the product over those plus the largest
possible product of the rest (Cauchy-Schwarz) bounds a score from above. Only vectors
whose bound reaches a query's k-th best score so far are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.stage import stage
from wardflow.llm.vectors import matrix, usable_vector

HEAD = 16
CHUNK = 2048


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, query_block: int = 4096
) -> DataFrame:
    """The ``k`` highest-scoring other vectors of each query vector.

    ``vectors`` has ``vec_id`` (integer, unique) and ``embedding`` (array of numbers);
    other columns are ignored. Each component x becomes floor(``scale`` * x); a score is
    the integer inner product, which must fit in 64 bits. A shorter vector counts as
    ending in zeros. Vectors that are null, empty or hold a null or non-finite component
    take no part. Rows where ``is_query`` holds are queries, processed ``query_block`` at
    a time against all vectors.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; equal scores rank by
    ``vec_id``. A query with fewer than ``k`` other vectors has as many rows.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    ready = stage(
        vectors.where(usable_vector("embedding"))
        .select("vec_id", F.coalesce(is_query, F.lit(False)).alias("is_query"), whole.alias("embedding"))
        .withColumn("length", F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))),
        "integer-vectors",
    )
    width = ready.agg(F.max(F.size("embedding"))).first()[0] or 1
    rotation = _principal_axes(ready, width)
    queries = ready.where("is_query")
    blocks = max(1, -(-queries.count() // query_block))
    numbered = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    best = None
    for part in range(blocks):
        block = numbered.where(F.col("part") == part).select("vec_id", "embedding").toArrow()
        if block.num_rows == 0:
            continue
        sent = ready.sparkSession.sparkContext.broadcast(
            (block["vec_id"].to_numpy(), matrix(block["embedding"], width), rotation)
        )
        found = ready.mapInArrow(_search(sent, k, width), "query_id long, vec_id long, score long")
        best = found if best is None else best.unionByName(found)
    if best is None:
        best = ready.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0).cast("long").alias("score")).limit(0)
    order = F.struct((-F.col("score")).alias("lost"), F.col("vec_id").alias("vec_id"))
    ranked = best.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("top"))
    return ranked.select("query_id", F.posexplode("top").alias("at", "row")).select(
        "query_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("row.vec_id").alias("vec_id"),
        (-F.col("row.lost")).alias("score"),
    )


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the whole table, from sums of outer products."""

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            points = matrix(batch["embedding"], width)
            points = points / np.maximum(np.abs(points).max(axis=1, initial=0, keepdims=True), 1)
            total += points.T @ points
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"]
        )

    sums = vectors.mapInArrow(outer, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    _, axes = np.linalg.eigh(gram.reshape(width, width))
    return axes[:, ::-1]


def _search(sent, k: int, width: int):
    """Each task's best ``k`` vectors per query of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, rotation = sent.value
        head = min(HEAD, width)
        turned = queries @ rotation
        tails = np.linalg.norm(turned[:, head:], axis=1)
        top_ids = np.full((query_ids.size, k), np.iinfo(np.int64).max)
        top = np.full((query_ids.size, k), -np.inf)
        exact = np.full((query_ids.size, k), np.iinfo(np.int64).min)
        lengths = np.linalg.norm(queries, axis=1)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids, length = batch["vec_id"].to_numpy(), batch["length"].to_numpy()
            order = np.argsort(-length, kind="stable")
            points = matrix(batch["embedding"], width)[order]
            ids, length = ids[order], length[order]
            for at in range(0, ids.size, CHUNK):
                part, part_ids = points[at : at + CHUNK], ids[at : at + CHUNK]
                slack = 1e-9 * lengths * length[at] + 1e-6
                live = np.flatnonzero(lengths * length[at] + slack >= top[:, -1])
                if live.size == 0:
                    break
                rotated = part @ rotation
                bound = turned[live, :head] @ rotated[:, :head].T
                bound += tails[live, None] * np.linalg.norm(rotated[:, head:], axis=1)
                bound += slack[live, None]
                for q, row in zip(live, bound):
                    near = np.flatnonzero((row >= top[q, -1]) & (part_ids != query_ids[q]))
                    if near.size == 0:
                        continue
                    scores = _products(part[near], queries[q])
                    all_ids = np.concatenate([top_ids[q], part_ids[near]])
                    all_scores = np.concatenate([exact[q], scores])
                    first = np.lexsort((all_ids, ~all_scores))[:k]
                    top_ids[q], exact[q] = all_ids[first], all_scores[first]
                    top[q] = np.where(top_ids[q] == np.iinfo(np.int64).max, -np.inf, exact[q])
        full = top > -np.inf
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, full.sum(axis=1))), pa.array(top_ids[full]), pa.array(exact[full])],
            names=["query_id", "vec_id", "score"],
        )

    return run


def _products(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles serve while every partial sum stays below 2**53."""
    if np.abs(points).max(initial=0) * np.abs(query).max(initial=0) * query.size < 2**53:
        return (points @ query).astype(np.int64)
    return points.astype(np.int64) @ query.astype(np.int64)
