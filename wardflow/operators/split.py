"""Leakage-free splitting by entity (patient), with exact split sizes.

Membership is decided by a seeded hash of the entity id, so it depends only on the seed
and the id: reruns and repartitioning give the same assignment. Exact sizes need a
global rank by hash; instead of a single-partition ``row_number``, entities are counted
per hash bucket (a table of at most ``BUCKETS`` rows per stratum), the running offsets
of the buckets are joined back (as a broadcast once adaptive execution has measured
them), and each entity is ranked within its bucket only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ("train", "val", "test")
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
MAX_STRATA = 100_000


def check_ratios(ratios: Sequence[float]) -> tuple[float, float, float]:
    if len(ratios) != 3:
        raise ValueError("ratios must give train, val and test shares")
    if abs(sum(ratios) - 1.0) > 1e-6:
        raise ValueError(f"ratios must sum to 1 (got {sum(ratios)})")
    if any(r < 0 for r in ratios):
        raise ValueError("ratios must not be negative")
    return float(ratios[0]), float(ratios[1]), float(ratios[2])


def seeded_hash(id_col: Column | str, seed: int) -> Column:
    """A 60-bit non-negative hash of ``seed:id`` (first 15 hex digits of its MD5)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_rank(entities: DataFrame, id_col: str, seed: int, strata: Sequence[str] = ()) -> DataFrame:
    """Add ``h`` and ``rank`` (1-based) ordering entities by (hash, id) within each stratum.

    ``entities`` must hold each id once. The rank is exact and global within the stratum
    while every window only spans one hash bucket.
    """
    strata = list(strata)
    hashed = entities.withColumn("h", seeded_hash(id_col, seed)).withColumn(
        "bucket", F.shiftright(F.col("h"), 60 - BUCKET_BITS)
    )
    counts = hashed.groupBy(*strata, "bucket").agg(F.count(F.lit(1)).alias("bucket_rows"))
    before = Window.partitionBy(*strata).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("bucket_rows").over(before), F.lit(0))).drop("bucket_rows")
    within = Window.partitionBy(*strata, "bucket").orderBy("h", id_col)
    # The offsets table has at most BUCKETS rows per stratum; adaptive execution turns
    # this into a broadcast join once it has measured that size.
    ranked = hashed.join(offsets, [*strata, "bucket"]).withColumn(
        "rank", F.col("offset") + F.row_number().over(within)
    )
    return ranked.drop("bucket", "offset")


def split_sizes(n: int, ratios: Sequence[float]) -> tuple[int, int, int]:
    """Train gets ``floor(r0 n)``, val ``floor(r1 n)``, test the rest (double-precision floors)."""
    r0, r1, _ = check_ratios(ratios)
    train = int(math.floor(r0 * n))
    val = int(math.floor(r1 * n))
    return train, val, n - train - val


def _cut_point(hashed: DataFrame, id_col: str, bucket_sizes: list[tuple[int, int]], k: int):
    """``(h, id)`` of the entity of global rank ``k`` (1-based) in (hash, id) order.

    ``bucket_sizes`` are the ascending (bucket, entities) counts. Only the one bucket
    holding rank ``k`` - about ``1 / BUCKETS`` of the entities - is ranked.
    """
    before = 0
    for bucket, size in bucket_sizes:
        if before + size >= k:
            w = Window.orderBy("h", id_col)
            row = (
                hashed.where(F.col("bucket") == bucket)
                .withColumn("_r", F.row_number().over(w))
                .where(F.col("_r") == k - before)
                .select("h", id_col)
                .collect()[0]
            )
            return row["h"], row[id_col]
        before += size
    raise ValueError(f"rank {k} is beyond the {before} entities")


def _at_or_before(h: Column, ident: Column, cut) -> Column:
    if cut is None:
        return F.lit(False)
    ch, cid = cut
    return (h < F.lit(ch)) | ((h == F.lit(ch)) & (ident <= F.lit(cid)))


def group_split(
    df: DataFrame,
    group_key: str = "subject_id",
    ratios: Sequence[float] = (0.7, 0.15, 0.15),
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` so that every row of an entity shares one split, with exact entity counts.

    Entities are ordered by (seeded hash, id); train takes the first ``floor(r0 n)``,
    val the next ``floor(r1 n)``, test the rest. Only bucket counts (at most ``BUCKETS``
    rows) and two cut points reach the driver; each row then finds its split by
    comparing its own entity's hash with the cut points, so the rows are never joined
    or shuffled. Rows with a null entity get a null split.
    """
    check_ratios(ratios)
    entities = df.select(group_key).where(F.col(group_key).isNotNull()).distinct()
    hashed = entities.withColumn("h", seeded_hash(group_key, seed)).withColumn(
        "bucket", F.shiftright(F.col("h"), 60 - BUCKET_BITS)
    )
    sizes = sorted((r["bucket"], r["n"]) for r in hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(size for _, size in sizes)
    n_train, n_val, _ = split_sizes(n, ratios)
    cut_train = _cut_point(hashed, group_key, sizes, n_train) if n_train > 0 else None
    cut_val = _cut_point(hashed, group_key, sizes, n_train + n_val) if n_train + n_val > 0 else None
    h, ident = seeded_hash(group_key, seed), F.col(group_key)
    split_col = (
        F.when(ident.isNull(), F.lit(None).cast("string"))
        .when(_at_or_before(h, ident, cut_train), F.lit("train"))
        .when(_at_or_before(h, ident, cut_val), F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return df.withColumn("split", split_col)


def group_mode(df: DataFrame, group_key: str, label: str, unknown: str = "UNKNOWN") -> DataFrame:
    """Most frequent ``label`` per entity (ties to the smallest value), ``unknown`` if all null.

    Returns ``group_key, label, admissions`` where ``admissions`` counts the entity's rows.
    """
    counts = df.groupBy(group_key, label).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(group_key).agg(
        F.min(F.when(F.col(label).isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col(label).alias("v")))).alias("best"),
        F.sum("n").cast("bigint").alias("admissions"),
    )
    return best.select(group_key, F.coalesce(F.col("best.v"), F.lit(unknown)).alias("label"), "admissions")


def apportion(label_sizes: dict[str, int], ratios: Sequence[float]) -> dict[str, tuple[int, int, int]]:
    """Per-label (train, val, test) counts with exact totals and each near ``m * r``.

    Val and test get ``floor(r n)`` in total, train the remainder. Within each of val and
    test, labels first get ``floor(m r)``; the shortfall goes one by one to the labels
    with the largest fractional parts (ties by label), never beyond a label's size.
    """
    _, r_val, r_test = check_ratios(ratios)
    n = sum(label_sizes.values())
    labels = sorted(label_sizes)
    used = {lab: 0 for lab in labels}
    out: dict[str, list[int]] = {lab: [0, 0, 0] for lab in labels}
    for idx, r in ((1, r_val), (2, r_test)):
        target = int(math.floor(r * n))
        exact = {lab: label_sizes[lab] * r for lab in labels}
        take = {lab: min(int(math.floor(exact[lab])), label_sizes[lab] - used[lab]) for lab in labels}
        deficit = target - sum(take.values())
        order = sorted(labels, key=lambda lab: (-(exact[lab] - math.floor(exact[lab])), lab))
        while deficit > 0:
            moved = False
            for lab in order:
                if deficit == 0:
                    break
                if take[lab] < label_sizes[lab] - used[lab]:
                    take[lab] += 1
                    deficit -= 1
                    moved = True
            if not moved:
                break
        for lab in reversed(order):
            if deficit >= 0:
                break
            if take[lab] > 0:
                take[lab] -= 1
                deficit += 1
        for lab in labels:
            out[lab][idx] = take[lab]
            used[lab] += take[lab]
    for lab in labels:
        out[lab][0] = label_sizes[lab] - used[lab]
    return {lab: tuple(v) for lab, v in out.items()}


def stratified_group_split(
    df: DataFrame,
    labels: DataFrame,
    group_key: str = "subject_id",
    label: str = "label",
    ratios: Sequence[float] = (0.7, 0.15, 0.15),
    seed: int = 42,
) -> DataFrame:
    """Split by entity keeping each label's share alike across splits.

    ``labels`` holds one ``label`` per entity. Only the per-label entity counts reach the
    driver (bounded by ``MAX_STRATA`` labels), where the quotas are apportioned; entities
    are then ranked by hash within their label and cut at the label's quotas. Adds
    ``label`` and ``split`` to ``df``.
    """
    check_ratios(ratios)
    entities = labels.select(group_key, label).where(F.col(group_key).isNotNull())
    entities = entities.join(df.select(group_key).distinct(), group_key, "left_semi")
    sizes_rows = entities.groupBy(label).count().limit(MAX_STRATA + 1).collect()
    if len(sizes_rows) > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} labels; stratify on a coarser label")
    sizes = {r[label]: int(r["count"]) for r in sizes_rows}
    quotas = apportion(sizes, ratios)
    quota_df = df.sparkSession.createDataFrame(
        [(lab, q[0], q[1], q[2]) for lab, q in quotas.items()],
        f"{label} string, q_train bigint, q_val bigint, q_test bigint",
    )
    ranked = hash_rank(entities, group_key, seed, [label]).join(F.broadcast(quota_df), label)
    assigned = ranked.select(
        group_key,
        label,
        F.when(F.col("rank") <= F.col("q_val"), F.lit("val"))
        .when(F.col("rank") <= F.col("q_val") + F.col("q_test"), F.lit("test"))
        .otherwise(F.lit("train"))
        .alias("split"),
    )
    return df.join(assigned, group_key, "left")


def split_report(df: DataFrame, group_key: str = "subject_id", indicators: str = "indicators", prefix: str = "adm", names: Sequence[str] = ()) -> DataFrame:
    """Rows, entities and ``prefix`` indicator means (half-even to 4 places) per split and ``all``; an empty split has 0 rows."""
    means = F.create_map(
        *[x for name in names for x in (F.lit(name), F.bround(F.avg(F.col(indicators)[name].cast("double")), 4))]
    ) if names else F.create_map().cast("map<string,double>")
    aggs = [F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_distinct(group_key).cast("bigint").alias("patients"), means.alias("adm_means")]
    named = df.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    per_split = named.join(df.groupBy("split").agg(*aggs), "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
        F.coalesce("adm_means", F.create_map(*[x for name in names for x in (F.lit(name), F.lit(None).cast("double"))]).cast("map<string,double>")).alias("adm_means"),
    )
    overall = df.agg(*aggs).select(F.lit("all").alias("split"), "*")
    return per_split.unionByName(overall)
