"""A keyed Parquet table that takes upserts as numbered change sets.

Plain Parquet cannot update rows in place, and rewriting a whole table for every small
update does not scale. A :class:`KeyedTable` therefore stores each upsert as a new
``version=<n>`` folder holding only the changed rows; the current table is the latest
row per key across versions. Writing a version overwrites that one folder, so replaying
a version (a retried streaming micro-batch, a rerun update) is idempotent. ``compact``
writes a full snapshot (``base=<n>``) so reads need not go back through a long log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "version"
BASE = "base"
BUCKET = "_bucket"


class KeyedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] | str,
        schema: T.StructType | None = None,
        tombstone: str | None = None,
        buckets: int | None = None,
        bucket_key: Sequence[str] | str | None = None,
    ):
        """``tombstone`` names a boolean column marking a key as deleted as of its version.

        With ``buckets``, every version is partitioned by a hash of ``bucket_key`` (default
        the key), so a read limited to some buckets only opens their folders.
        """
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.schema = schema
        self.tombstone = tombstone
        self.buckets = buckets
        bk = bucket_key if bucket_key is not None else self.key
        self.bucket_key = [bk] if isinstance(bk, str) else list(bk)

    def bucket_of(self) -> Column:
        """The bucket of a row (needs the bucket key columns)."""
        return F.pmod(F.xxhash64(*[F.col(c) for c in self.bucket_key]), F.lit(self.buckets)).cast("int")

    def touched_buckets(self, df: DataFrame) -> list[int]:
        """Buckets that rows of ``df`` fall in (at most ``buckets`` values)."""
        return sorted(r[0] for r in df.select(self.bucket_of().alias(BUCKET)).distinct().collect())

    def _writer(self, df: DataFrame):
        if self.buckets:
            # One writer task per bucket, so each bucket folder holds one file per version.
            tagged = df.withColumn(BUCKET, self.bucket_of()).repartition(BUCKET)
            return tagged.write.mode("overwrite").partitionBy(BUCKET)
        return df.write.mode("overwrite")

    def _read(self, folder: str, only_buckets: Sequence[int] | None) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        part = reader.parquet(folder)
        if BUCKET in part.columns:
            if only_buckets is not None:
                part = part.where(F.col(BUCKET).isin(*only_buckets))
            part = part.drop(BUCKET)
        return part

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p

    def versions(self, marker: str = "_SUCCESS") -> list[int]:
        """Committed versions (folders with ``marker``), ascending."""
        fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{VERSION}="):
                if fs.exists(status.getPath().suffix(f"/{marker}")):
                    out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def _bases(self) -> list[int]:
        """Committed full snapshots (``base=<n>`` folders), ascending."""
        fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{BASE}=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` (changed rows only) as ``version``, replacing a partial or earlier write of it."""
        self._writer(df).parquet(f"{self.path}/{VERSION}={version}")

    def next_version(self) -> int:
        v = self.versions()
        return (v[-1] + 1) if v else 0

    def current(
        self, up_to: int | None = None, include_deleted: bool = False, only_buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """The latest row per key over committed versions (``<= up_to`` when given).

        Reads start from the latest full snapshot at or before ``up_to`` and add the change
        sets written after it. Keys whose latest row is a tombstone are left out unless
        ``include_deleted``. ``only_buckets`` limits a bucketed table to those buckets.
        """
        bases = [b for b in self._bases() if up_to is None or b <= up_to]
        base = bases[-1] if bases else None
        versions = [v for v in self.versions() if (up_to is None or v <= up_to) and (base is None or v > base)]
        parts = []
        if base is not None:
            parts.append(self._read(f"{self.path}/{BASE}={base}", only_buckets).withColumn(VERSION, F.lit(base)))
        for v in versions:
            parts.append(self._read(f"{self.path}/{VERSION}={v}", only_buckets).withColumn(VERSION, F.lit(v)))
        if not parts:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        cols = [c for c in rows.columns if c != VERSION]
        latest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*cols), F.col(VERSION)).alias("r"))
        out = latest.select(*[F.col(f"r.{c}").alias(c) for c in cols])
        if self.tombstone and not include_deleted:
            out = out.where(~F.coalesce(F.col(self.tombstone), F.lit(False))).drop(self.tombstone)
        return out

    def compact(self, as_of: int | None = None) -> int:
        """Write the table as of version ``as_of`` (default: latest) as a full snapshot.

        The snapshot goes to its own ``base=<n>`` folder and is built only from earlier
        snapshots and change sets, so no folder is overwritten while it is read. Once a
        snapshot is committed, compacting to the same version again does nothing; a
        partial snapshot (no success marker) is never read and is simply rewritten. Later
        reads start from it; older folders are left for the retention policy.
        """
        versions = self.versions()
        if as_of is None:
            if not versions:
                raise FileNotFoundError(f"no committed version under {self.path}")
            as_of = versions[-1]
        if as_of in self._bases():
            return as_of
        self._writer(self.current(up_to=as_of, include_deleted=True)).parquet(f"{self.path}/{BASE}={as_of}")
        return as_of
