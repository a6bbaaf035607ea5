"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations learned from a bounded sample turn each vector into balanced binary codes in
which small angles flip few bits. The codes are cut into 16-bit pieces, one table each;
vectors that agree in any piece meet in a bucket and are compared by their original
components. At a cosine of 0.98 a bit flips with probability 0.064, so one of 16 pieces
agrees with probability 0.999.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.stage import in_blocks, local_roots, map_groups, stage
from wardflow.llm.vectors import matrix, usable_vector

TABLES = 16
PIECE_BITS = 16
BLOCK = 512


def fit_rotations(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (dimensions x ``bits``) whose signs are balanced codes.

    Each rotation starts at random within the principal axes and alternates between the
    codes nearest to the rotated sample and the rotation that best fits those codes. As
    many independent rotations are learned as ``bits`` needs.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    centred = centred @ axes
    width = sample.shape[1]
    found = []
    for _ in range(-(-bits // width)):
        rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(rounds):
            codes = np.where(centred @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(centred.T @ codes)
            rotation = left @ right
        found.append(axes @ rotation)
    return mean, np.concatenate(found, axis=1)[:, :bits]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, sample_rows: int = 20_000) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` (integer, unique), ``embedding`` (array of numbers) and
    ``label``; other columns are ignored. Cosines are taken in double precision; a shorter
    vector counts as ending in zeros. Rows with a null label, and vectors that are null,
    empty, zero or hold a null or non-finite component, link with nothing. The rotations
    are fitted on at most ``sample_rows`` vectors; every vector is indexed.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links, itself included) and
    ``kept`` (whether the vector is that smallest one).
    """
    usable = vectors.where(
        usable_vector("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    )
    copies = stage(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    width = copies.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = copies.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    points = matrix(sample["embedding"], width) if sample.num_rows else np.zeros((1, width))
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)
    mean, rotations = fit_rotations(points, TABLES * PIECE_BITS)

    coded = stage(copies.mapInArrow(_codes(mean, rotations, width), _CODED), "vector-codes")
    entries = coded.select("vec_id", "label", F.posexplode("pieces").alias("table", "piece"))
    groups = in_blocks(entries, ["label", "table", "piece"], "vec_id", BLOCK).drop("label").join(coded, "vec_id")
    met = stage(
        map_groups(
            groups,
            ["label", "table", "piece", "left", "right"],
            _compare(cosine, width),
            "vec_id long, root long, links long",
        ),
        "vector-links",
    )
    components = connected_components(met.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = met.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = (
        copies.join(links, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("root"),
        )
    )
    known = usable.select("vec_id", "label", "embedding").join(found, ["label", "embedding"]).select(
        "vec_id", "n_links", "root"
    )
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        (F.coalesce("root", "vec_id") == F.col("vec_id")).alias("kept"),
    )


_CODED = "vec_id long, label string, copies long, embedding array<double>, pieces array<int>"


def _codes(mean: np.ndarray, rotations: np.ndarray, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            points = matrix(batch["embedding"], width)
            points = points / np.abs(points).max(axis=1, keepdims=True)
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            bits = (points - mean) @ rotations >= 0
            pieces = np.packbits(bits, axis=1).view(np.uint16).astype(np.int32)
            lists = lambda x: pa.ListArray.from_arrays(
                np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].cast(pa.int64()),
                    batch["label"].cast(pa.string()),
                    batch["copies"],
                    lists(points),
                    lists(pieces),
                ],
                names=["vec_id", "label", "copies", "embedding", "pieces"],
            )

    return run


def _compare(cosine: float, width: int):
    """Links between the vectors of one bucket that no earlier table has found."""

    def work(group: pa.Table) -> pa.Table | None:
        ids, block, copies = (group[c].to_numpy() for c in ("vec_id", "block", "copies"))
        points = matrix(group["embedding"], width)
        linked = points @ points.T >= cosine
        np.fill_diagonal(linked, False)
        if group["left"][0].as_py() != group["right"][0].as_py():
            linked &= block[:, None] != block[None, :]
        pieces = matrix(group["pieces"], TABLES)
        for earlier in range(group["table"][0].as_py()):
            linked &= pieces[:, earlier, None] != pieces[None, :, earlier]
        some = linked.any(axis=1)
        if not some.any():
            return None
        order = np.argsort(ids)
        roots = np.empty(ids.size, np.int64)
        roots[order] = ids[order][local_roots(linked[np.ix_(order, order)])]
        return pa.table({"vec_id": ids[some], "root": roots[some], "links": (linked @ copies)[some]})

    return work
