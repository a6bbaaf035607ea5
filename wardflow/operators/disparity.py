"""How much a measure varies across groups, and whether the difference is significant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.statistics import f_upper_tail

# Lower bounds of the adult age groups and their names.
AGE_BRACKETS = ((18, "18-35"), (36, "36-50"), (51, "51-65"), (66, "66-80"), (81, "81+"))


def age_bracket(age: Column | str) -> Column:
    """The adult age group of ``age``; null below the first bound and for a null age."""
    years = F.col(age) if isinstance(age, str) else age
    found = F.lit(None).cast("string")
    for first, name in AGE_BRACKETS:
        found = F.when(years >= first, name).otherwise(found)
    return found


def group_disparity(df: DataFrame, dimensions: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Spread of each measure's group means and a one-way analysis of variance, per dimension.

    Only rows with both a group and a value count. ``cv_percent`` is the population
    deviation of the group means in percent of their plain mean; it is null with fewer than
    two groups or a mean of 0. ``f_value`` and ``p_value`` are null with fewer than two groups
    or if no group varies within itself. A pair without rows has 0 groups.

    Each group is reduced to its count, mean and variance on the map side, so a group with
    most of the rows costs no more than others.
    """
    label = lambda name, value: F.struct(F.lit(name).alias("name"), value.alias("value"))
    groups = F.array(*[label(d, F.col(d).cast("string")) for d in dimensions])
    values = F.array(*[label(m, F.col(m).cast("double")) for m in measures])
    rows = df.select(F.explode(groups).alias("g"), values.alias("values")).where("g.value is not null")
    rows = rows.select("g", F.explode("values").alias("m")).where("m.value is not null")
    per_group = rows.groupBy(F.col("g.name").alias("dimension"), F.col("m.name").alias("measure"), F.col("g.value").alias("group")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("m.value").alias("mean"), F.var_pop("m.value").alias("variance")
    )
    pair = Window.partitionBy("dimension", "measure")
    centre = F.sum(F.col("rows") * F.col("mean")).over(pair) / F.sum("rows").over(pair)
    spread = per_group.withColumn("centre", centre).groupBy("dimension", "measure").agg(
        F.count(F.lit(1)).alias("group_count"),
        F.sum("rows").alias("n"),
        F.avg("mean").alias("mean"),
        F.stddev_pop("mean").alias("deviation"),
        F.sum(F.col("rows") * F.pow(F.col("mean") - F.col("centre"), 2)).alias("between"),
        F.sum(F.col("rows") * F.col("variance")).alias("within"),
    )
    between, within = F.col("group_count") - 1, F.col("n") - F.col("group_count")
    several = F.col("group_count") >= 2
    tested = spread.select(
        "*",
        between.cast("double").alias("free_between"),
        within.cast("double").alias("free_within"),
        F.when(several & (F.col("within") > 0), F.col("between") / between / (F.col("within") / within)).alias("f_value"),
    )
    every = df.sparkSession.createDataFrame([(d, m) for d in dimensions for m in measures], "dimension string, measure string")
    return every.join(tested, ["dimension", "measure"], "left").select(
        "dimension",
        "measure",
        F.coalesce("group_count", F.lit(0)).cast("bigint").alias("group_count"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(several & (F.col("mean") != 0), 100 * F.col("deviation") / F.col("mean")).alias("cv_percent"),
        "f_value",
        F.round(f_upper_tail(F.col("f_value"), F.col("free_between"), F.col("free_within")), 6).alias("p_value"),
    )
