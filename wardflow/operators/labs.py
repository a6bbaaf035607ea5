"""Lab values: why a row cannot be used, outliers per item and readings per admission."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.scalar import coerce_decimal
from wardflow.operators.cohort import collapse_copies, join_dictionary
from wardflow.operators.joins import bounded_broadcast
from wardflow.operators.medians import exact_medians

# Reasons in the order they are reported.
REASONS = ("no_admission", "unknown_item", "no_value", "non_numeric")


def lab_reasons(labs: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``reasons``: every reason a lab row is unusable, comma-joined (empty when clean).

    The dictionary of known items is a lookup table, broadcast after a size check.
    """
    known = bounded_broadcast(items.select("itemid").distinct().withColumn("known", F.lit(True)))
    tagged = labs.join(known, "itemid", "left")
    blank = F.col("value").isNull() | F.col("value").rlike(r"^(?U)[\s\x1c-\x1f]*$")
    reasons = F.concat_ws(
        ",",
        F.when(F.col("hadm_id").isNull(), F.lit("no_admission")),
        F.when(F.col("known").isNull(), F.lit("unknown_item")),
        F.when(blank, F.lit("no_value")),
        F.when(~blank & coerce_decimal("value").isNull(), F.lit("non_numeric")),
    )
    return tagged.select(*labs.columns, reasons.alias("reasons"))


def quarantine_rows(labs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per ``row_id`` with its columns, ``reasons``, ``quarantined`` and ``repeats``.

    Copies of a row are identical, so rows are grouped by all their columns. That takes a
    hash aggregate, which combines copies before the shuffle and sorts nothing.
    """
    per_row = lab_reasons(labs, items)
    return (
        per_row.groupBy(*per_row.columns)
        .agg((F.count(F.lit(1)) - 1).cast("bigint").alias("repeats"))
        .withColumn("quarantined", F.col("reasons") != F.lit(""))
    )


def numeric_readings(labs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lab results with a finite ``valuenum``, each ``row_id`` once; null, NaN and infinite ones are left out."""
    value = F.col("valuenum")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    return collapse_copies(labs.where(finite).select("row_id", *columns, "valuenum"))


def outlier_bounds(readings: DataFrame, k: float = 5, key: str = "itemid", value: str = "valuenum") -> DataFrame:
    """Per ``key``: ``readings``, exact ``median``, ``mad`` and the bounds ``k`` of these from the median.

    ``mad`` is the exact median of the absolute differences from the median; bounds are
    rounded to 6 decimals.
    """
    medians = exact_medians(readings, key, value)
    apart = readings.join(medians, key).select(key, F.abs(F.col(value) - F.col("median")).alias("apart"))
    spread = exact_medians(apart, key, "apart").select(key, F.col("median").alias("mad"))
    return medians.join(spread, key).select(
        key,
        F.col("n").alias("readings"),
        "median",
        "mad",
        F.round(F.col("median") - k * F.col("mad"), 6).alias("lower"),
        F.round(F.col("median") + k * F.col("mad"), 6).alias("upper"),
    )


def admission_readings(labs: DataFrame, items: DataFrame) -> DataFrame:
    """Each admission's numeric readings per known lab item, first to last, and the number of their units.

    Ties in ``charttime`` go to the smallest ``row_id`` for the first reading and to the
    largest for the last. Readings are reduced per unit on the map side and then per item,
    so no list of readings or units is kept.
    """
    rows = numeric_readings(labs.where(F.col("hadm_id").isNotNull()), ["hadm_id", "itemid", "charttime", "valueuom"])
    place = F.struct("charttime", "row_id", "valuenum")
    per_unit = rows.groupBy("hadm_id", "itemid", "valueuom").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(place).alias("first"),
        F.max(place).alias("last"),
        F.min("valuenum").alias("low"),
        F.max("valuenum").alias("high"),
        F.sum("valuenum").alias("total"),
    )
    per_item = per_unit.groupBy("hadm_id", "itemid").agg(
        F.sum("readings").alias("readings"),
        F.min("first")["valuenum"].alias("first_value"),
        F.max("last")["valuenum"].alias("last_value"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        (F.sum("total") / F.sum("readings")).alias("mean_value"),
        F.count("valueuom").alias("units"),
    )
    return join_dictionary(per_item, items).select(
        "hadm_id", "itemid", "label", "readings", "first_value", "last_value", "min_value", "max_value", "mean_value", "units"
    )
