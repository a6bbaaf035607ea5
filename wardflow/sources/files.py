"""Stage files: CSV for interchange, Parquet between stages, JSON for reports.

CSV follows RFC 4180 both ways: every field may be quoted, quotes are doubled (the
escape character is the quote itself), surrounding white space is kept, and records may
span lines. Timestamps are written with microseconds so a round trip loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, quote_all: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as UTF-8 CSV with a header; ``quote_all`` quotes every field."""
    (
        df.write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("quoteAll", "true" if quote_all else "false")
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema (no type guessing).

    A missing path raises, as Spark does for any absent input. Fields that do not parse
    as their declared type fail the read (``FAILFAST``) rather than turning into nulls.
    """
    df = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )
    if columns is not None:
        df = df.select(*columns)
    return df


def write_parquet(
    df: DataFrame, path: str, partition_by: Iterable[str] | None = None, mode: str = "overwrite"
) -> None:
    """Write ``df`` as Parquet, optionally partitioned by some columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a fresh read of it.

    This cuts the lineage of a stage: later stages and retries read the written files
    instead of recomputing the inputs, which is what makes multi-stage jobs survive the
    loss of executors.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Persist a small report table as JSON lines in one file.

    Reports are aggregates (a few rows per check, feature or split), so a single output
    file is safe at any input size.
    """
    df.coalesce(1).write.mode(mode).json(path)


def write_and_read_report(df: DataFrame, path: str) -> list[dict]:
    """Write a small report once and return its rows, read back from the written file.

    Collecting the written JSON instead of the report itself avoids computing the
    report a second time.
    """
    write_report(df, path)
    return [r.asDict(recursive=True) for r in read_report(df.sparkSession, path, df.schema).collect()]


def read_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a report written by :func:`write_report` with its declared schema."""
    return spark.read.schema(schema).json(path)
