"""Intermediate tables in the cluster's shared folder, and work on groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import scratch_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor instead of recomputing
    the steps before.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(members: DataFrame, bucket: list[str], item: str, size: int, weight: str | None = None) -> DataFrame:
    """Deal the members of each bucket to pairs of blocks, so that no group is unbounded.

    A bucket of n rows is cut by a hash of ``item`` into about n / ``size`` blocks. Each
    row is repeated for every pair of blocks (``left`` <= ``right``) that holds its own
    ``block``; two members meet in exactly one group if each group with ``left`` <
    ``right`` compares rows of different blocks only. Buckets with one row are dropped. With
    ``weight``, blocks hold about ``size`` of that column's sum instead of rows.
    """
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = members.groupBy(*bucket).agg(F.count(F.lit(1)).alias("members"), total.alias("total"))
    counts = counts.where("members > 1").drop("members")
    blocks = F.ceil(F.col("total") / size)
    return (
        members.join(counts, bucket)
        .withColumn("block", F.pmod(F.xxhash64(item), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .drop("total", "other")
    )


def map_groups(
    df: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str
) -> DataFrame:
    """Apply ``work`` to the rows of each key as one Arrow table; groups must be bounded.

    Rows are dealt and sorted by key, so a task streams through many small groups without
    the cost of a separate call from Spark for each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            table = pa.Table.from_batches([batch])
            cuts = [0, *_changes(table, keys), table.num_rows]
            if held and _key(held[-1], keys, -1) != _key(table, keys, 0):
                yield from _results(work, pa.concat_tables(held))
                held = []
            for b, e in zip(cuts[:-1], cuts[1:]):
                held.append(table.slice(b, e - b))
                if e < table.num_rows:
                    yield from _results(work, pa.concat_tables(held))
                    held = []
        if held:
            yield from _results(work, pa.concat_tables(held))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _changes(table: pa.Table, keys: list[str]) -> list[int]:
    changed = np.zeros(table.num_rows - 1, bool)
    for k in keys:
        column = table[k].to_numpy()
        changed |= column[1:] != column[:-1]
    return (np.flatnonzero(changed) + 1).tolist()


def _key(table: pa.Table, keys: list[str], row: int) -> tuple:
    return tuple(table[k][row].as_py() for k in keys)


def _results(work: Callable[[pa.Table], pa.Table | None], group: pa.Table) -> Iterator[pa.RecordBatch]:
    out = work(group.combine_chunks())
    if out is not None and out.num_rows:
        yield from out.to_batches()


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the smallest row number that each row is connected to."""
    roots = np.arange(linked.shape[0])
    reach = linked | np.eye(linked.shape[0], dtype=bool)
    while True:
        lower = np.where(reach, roots[None, :], linked.shape[0]).min(axis=1)
        if np.array_equal(lower, roots):
            return roots
        roots = lower[lower]
