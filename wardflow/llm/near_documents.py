"""Near-duplicate documents by one-permutation MinHash.

Documents are compared as sets of word shingles. Signatures from one hashing pass are cut
into bands; documents that agree in a whole band share a bucket. Within a bucket only the
pairs between one centre and the other members become rows (a star), so a bucket of n
documents gives n - 1 of them. A second star starts from the largest component that came
of the first. In buckets that still hold several components, the members outside the
largest one are compared with all others inside a task, which returns only the links that
join components. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.hashing import mix64, shingle_sets, split_words
from wardflow.llm.minhash import bands, signatures
from wardflow.llm.stage import in_blocks, map_groups, stage
from wardflow.operators.joins import bounded_broadcast

BINS = 256
BAND_ROWS = 5
BANDS = 40
BLOCK = 2_000_000


def near_duplicate_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more.

    ``docs`` has ``doc_id`` (integer, unique) and ``text``; other columns are ignored. A
    text's set is its distinct ``width``-word shingles, words being lower-cased (A-Z) runs
    other than space and 0x09-0x0D. Fewer words form one shingle. Null, empty and blank
    texts have empty sets and link with nothing. Two documents are linked if
    100 * |intersection| >= ``percent`` * |union|.

    Returns one row per document: ``doc_id``, ``n_shingles`` (set size), ``component_id``
    (smallest ``doc_id`` reachable by links, itself included) and ``kept`` (whether the
    document is that smallest one).
    """
    texts = docs.select("doc_id", "text")
    sketches = stage(texts.mapInArrow(_sketch(width), _SKETCH), "sketches")
    sets = ["n_shingles", "digest_a", "digest_b"]
    classes = stage(
        sketches.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("first_id")), "same-sets"
    )
    firsts = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    buckets = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stage(buckets.join(shared, "bucket"), "buckets")

    confirmed = lambda pairs: _confirmed(pairs, firsts, texts, width, percent)
    crowded = members.where("members > 2").select("bucket", "doc_id")
    groups = connected_components(stage(confirmed(_star_pairs(members)), "star-links"))
    joining = lambda mixed: _joining_links(mixed, firsts, texts, width, percent)
    for found in (lambda mixed: confirmed(_drawn_pairs(mixed)), joining):
        mixed = stage(mixed_buckets(crowded, groups), "mixed-buckets")
        links = stage(found(mixed), "more-links")
        if not links.isEmpty():
            groups = connected_components(links.unionByName(groups.toDF("a", "b")))

    roots = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        *sets, F.coalesce("component", "first_id").alias("root")
    )
    return sketches.select("doc_id", *sets).join(roots, sets, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        (F.coalesce("root", "doc_id") == F.col("doc_id")).alias("kept"),
    )


_SKETCH = "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"


def _sketch(width: int):
    """Set size, a 128-bit digest of the set and the band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            hashes, offsets = shingle_sets(split_words(batch["text"]), width)
            sizes = np.diff(offsets)
            bins = signatures(hashes, offsets, BINS)
            keys = bands(bins[:, : BANDS * BAND_ROWS], BAND_ROWS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    pa.array(sizes),
                    pa.array(_per_set_sum(mix64(hashes), offsets)),
                    pa.array(_per_set_sum(mix64(hashes ^ np.uint64(0x5BF03635)), offsets)),
                    pa.ListArray.from_arrays(
                        np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel().view(np.int64))
                    ),
                ],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands"],
            )

    return run


def _portions(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller pieces of each batch, to bound the memory of the arrays made from it."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _per_set_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)


def _star_pairs(members: DataFrame) -> DataFrame:
    """Pairs of each bucket's centre with its other members.

    The centre is the member that shares most rows over all its buckets: of many edited
    copies, that is the text they were made from.
    """
    rank = members.groupBy("doc_id").agg(F.sum("members").alias("met"))
    ranked = members.join(rank, "doc_id")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("id"))).alias("top"))
    return (
        members.join(centres, "bucket")
        .select(F.col("doc_id").alias("a"), (-F.col("top.id")).alias("b"))
        .where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with each bucket's size and largest one."""
    labelled = stage(
        members.join(groups, F.col("doc_id") == F.col("node"), "left").select(
            *members.columns, F.coalesce("component", "doc_id").alias("component")
        ),
        "labelled-buckets",
    )
    sizes = labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("size"), F.count(F.lit(1)).alias("parts")
    ).where("parts > 1")
    return labelled.join(mixed.select("bucket", "size", F.col("top.component").alias("main")), "bucket")


def _drawn_pairs(mixed: DataFrame) -> DataFrame:
    """Pairs of a random member of each bucket's largest component with all members outside it."""
    draw = F.struct(F.xxhash64("bucket", "doc_id").alias("draw"), "doc_id")
    centres = mixed.where("component = main").groupBy("bucket").agg(F.min(draw).alias("centre"))
    return (
        mixed.where("component <> main")
        .join(centres, "bucket")
        .select(F.greatest("doc_id", "centre.doc_id").alias("a"), F.least("doc_id", "centre.doc_id").alias("b"))
        .distinct()
    )


def _joining_links(mixed: DataFrame, firsts: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join the components of each bucket, from all pairs with a member outside the largest one.

    Large buckets are dealt in pairs of blocks of about ``BLOCK`` shingles. Two documents are
    compared in the first band they share only.
    """
    outside = mixed.select(
        "bucket", "doc_id", "component", (F.col("component") != F.col("main")).alias("outside")
    ).join(firsts.select("doc_id", "n_shingles", F.col("bands").alias("keys")), "doc_id")
    dealt = in_blocks(stage(outside, "mixed-sketches"), ["bucket"], "doc_id", BLOCK, "n_shingles")
    needed = stage(mixed.select("doc_id").distinct(), "compared")
    return map_groups(
        dealt.join(_full_sets(texts, needed, width), "doc_id"), ["bucket", "left", "right"], _joined(percent), "a long, b long"
    )


def _joined(percent: int):
    def work(group: pa.Table) -> pa.Table | None:
        column = lambda name: group[name].to_numpy()
        n, outside, block = column("n_shingles"), column("outside"), column("block")
        if not outside.any():
            return None
        keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(n), -1)
        band = int(np.flatnonzero(keys[0] == group["bucket"][0].as_py())[0])
        component = np.unique(column("component"), return_inverse=True)[1]
        sets = [np.frombuffer(h.as_buffer(), np.uint64) for h in group["hashes"]]
        shingles, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(numbers, np.cumsum(n)[:-1])
        apart = group["left"][0] != group["right"][0]
        held = np.zeros(shingles.size, bool)
        waiting = np.ones(len(n), bool)
        found = []
        for one in np.flatnonzero(outside).tolist():
            waiting[one] = False
            other = waiting & (component != component[one])
            other &= 100 * np.minimum(n, n[one]) >= percent * np.maximum(n, n[one])
            if apart:
                other &= block != block[one]
            other = np.flatnonzero(other)
            other = other[~(keys[other, :band] == keys[one, :band]).any(axis=1)]
            if not other.size:
                continue
            held[sets[one]] = True
            starts = np.cumsum(n[other]) - n[other]
            shared = np.add.reduceat(held[np.concatenate([sets[k] for k in other.tolist()])], starts, dtype=np.int64)
            held[sets[one]] = False
            for k in other[100 * shared >= percent * (n[one] + n[other] - shared)].tolist():
                if component[k] != component[one]:
                    found.append((one, k))
                    component[component == component[k]] = component[one]
        if not found:
            return None
        ids = column("doc_id")[np.array(found)]
        return pa.table({"a": ids.max(axis=1), "b": ids.min(axis=1)})

    return work


def _confirmed(pairs: DataFrame, firsts: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap by ``percent`` or more."""
    sizes = lambda end: firsts.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"size_{end}"))
    possible = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    sized = pairs.join(sizes("a"), "a").join(sizes("b"), "b").where(possible).select("a", "b")
    sized = stage(sized, "pairs")
    needed = stage(sized.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    sets = _full_sets(texts, needed, width)

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (both.size - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        sized.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .mapInArrow(overlap, "a long, b long")
    )


def _full_sets(texts: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """The sorted shingle hashes of the ``needed`` documents."""
    chosen = texts.join(bounded_broadcast(needed), "doc_id", "left_semi")
    return stage(chosen.mapInArrow(_sets(width), "doc_id long, hashes binary"), "sets")


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            hashes, offsets = shingle_sets(split_words(batch["text"]), width)
            parts = [hashes[b:e].tobytes() for b, e in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(parts, pa.binary())], names=["doc_id", "hashes"]
            )

    return run
