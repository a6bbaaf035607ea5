"""Group comparisons behind the bias plots: box statistics, top-k groups, trend line, density.

Box statistics never gather a group's rows: values are first counted per (group, value)
- combined map-side, so a group holding most rows reduces to its distinct values - and
the exact percentiles are then taken with those counts as frequencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.profile import top_values

BOX_COLUMNS = ("n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def group_box_stats(df: DataFrame, group: str, value: str, whisker: float = 1.5) -> DataFrame:
    """Per non-null group: ``n``, exact quartiles (linear interpolation), whiskers, outliers.

    Whiskers are the furthest values within ``whisker`` IQRs of the quartiles; outliers
    are the values beyond them. Null values are ignored.
    """
    counts = (
        df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    x = F.col(value).cast("double")
    stats = counts.groupBy(group).agg(
        F.sum("freq").cast("bigint").alias("n"),
        F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("freq")).alias("q"),
    ).select(group, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    fenced = stats.select(
        "*",
        (F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    joined = counts.join(fenced.select(group, "lo", "hi"), group)
    whiskers = joined.groupBy(group).agg(
        F.min(F.when(x >= F.col("lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("hi"), x)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((x < F.col("lo")) | (x > F.col("hi")), F.col("freq"))), F.lit(0)).cast("bigint").alias("outliers"),
    )
    return stats.join(whiskers, group).select(group, *BOX_COLUMNS)


def filter_top_categories(df: DataFrame, col: str, k: int = 8) -> DataFrame:
    """Rows whose non-null ``col`` is among the ``k`` most frequent values (ties by value)."""
    return top_group_rows(df, col, k).drop("rank")


def top_group_rows(df: DataFrame, group: str, k: int = 8, rank_col: str = "rank") -> DataFrame:
    """Rows whose non-null ``group`` is among the ``k`` most frequent values, with its rank.

    The ranked top-k table has at most ``k`` rows, so it is broadcast to the rows.
    """
    top = top_values(df, group, k).select(group, F.col("rank").alias(rank_col))
    return df.join(F.broadcast(top), group, "inner")


def top_group_box_stats(df: DataFrame, group: str, value: str, k: int = 8, rank_col: str = "rank") -> DataFrame:
    """Box statistics for the ``k`` largest groups, with each group's rank."""
    top = F.broadcast(top_values(df, group, k).select(group, F.col("rank").alias(rank_col)))
    stats = group_box_stats(df.join(top, group, "inner"), group, value)
    return stats.join(top, group).select(group, rank_col, *BOX_COLUMNS)


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over complete pairs, with closed-form standard errors.

    One row: ``n, slope, intercept, r2, slope_se, intercept_se``. Statistics are null when
    ``n < 2`` or ``x`` is constant; standard errors also when ``n < 3``. Everything comes
    from one aggregation of sums.
    """
    yv, xv = F.col(y).cast("double"), F.col(x).cast("double")
    one = df.agg(
        F.regr_count(yv, xv).alias("n"),
        F.regr_sxx(yv, xv).alias("sxx"),
        F.regr_syy(yv, xv).alias("syy"),
        F.regr_sxy(yv, xv).alias("sxy"),
        F.regr_avgx(yv, xv).alias("mx"),
        F.regr_avgy(yv, xv).alias("my"),
        F.regr_r2(yv, xv).alias("r2"),
    )
    n = F.col("n").cast("double")
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    ssr = F.greatest(F.lit(0.0), F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"))
    s2 = ssr / (n - 2)
    se_ok = ok & (F.col("n") >= 3)
    return one.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, F.col("r2")).alias("r2"),
        F.when(se_ok, F.sqrt(s2 / F.col("sxx"))).alias("slope_se"),
        F.when(se_ok, F.sqrt(s2 * (F.lit(1.0) / n + F.col("mx") * F.col("mx") / F.col("sxx")))).alias("intercept_se"),
    )


def scatter_density(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rows at each ``(x, y)`` point over complete pairs: ``x, y, n``."""
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(x, y)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
