"""Profiles of tables and columns: frequencies, numeric summaries, nulls and key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, n, rank`` for each column and non-null value, most frequent first.

    ``rank`` is 1 for the largest ``n``, ties broken by value ascending; a top-k report
    keeps ``rank <= k``. Counts are combined map-side; the ranking window then sees one
    row per distinct value.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column`` with ``n`` and ``rank`` (ties by value)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(column).asc())
    # A global window over distinct values is bounded here: the limit below is applied by
    # a per-partition top-k before rows are gathered.
    top = counts.orderBy(F.col("n").desc(), F.col(column).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max for each column, nulls ignored.

    Exact percentiles keep a map of distinct values per column, which suits integer-valued
    columns such as lengths and counts.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("bigint").alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__std")).alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__q")[0].alias("q1"),
                F.col(f"{c}__q")[1].alias("median"),
                F.col(f"{c}__q")[2].alias("q3"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return one.select(F.inline(rows))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, data_type, rows, nulls`` for every column; NaN counts as null."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"n__{f.name}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("__rows").cast("bigint").alias("rows"),
                F.col(f"`n__{f.name}`").cast("bigint").alias("nulls"),
            )
            for f in df.schema.fields
        ]
    )
    return one.select(F.inline(rows))


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """``table_name, key_column, rows, distinct_keys, duplicates`` (null counts as one value)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(key).cast("bigint").alias("distinct_keys"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
    )
