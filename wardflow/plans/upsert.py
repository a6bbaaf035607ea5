"""Refreshing a cohort table with newly filed notes instead of rebuilding it.

The cohort is kept as a :class:`~wardflow.sources.keyed.KeyedTable` keyed by admission
that also records which note each row was built from. An update only touches the
admissions whose new discharge note beats the kept one (longer, or equally long with a
smaller ``row_id``): their rows are rebuilt from the demographics, lab and diagnosis
tables restricted to those admissions, and written as one new version. An admission
whose better note no longer joins to its admission record is marked deleted, exactly as
a full rebuild would leave it out. Applying the same update again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators import cohort as co
from wardflow.plans.acquire import RAW_COHORT_COLUMNS, CohortSides, join_sides, note_side
from wardflow.sources.keyed import KeyedTable
from wardflow.sources.tables import Warehouse

NOTE_ID = "note_row_id"
DELETED = "deleted"


def cohort_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed cohort table: the 18 raw cohort columns, the source note id and a tombstone."""
    return KeyedTable(spark, path, "hadm_id", tombstone=DELETED)


def _rows_for(wh: Warehouse, notes: DataFrame) -> DataFrame:
    """Cohort rows for the admissions of ``notes`` (one note per admission), tombstones included."""
    ids = notes.select("hadm_id")
    sides = CohortSides(
        notes=notes,
        demographics=co.join_demographics(wh.table("patients"), wh.table("admissions")).join(ids, "hadm_id", "left_semi"),
        labs=co.lab_rollup(wh.table("labevents").join(ids, "hadm_id", "left_semi"), wh.table("d_labitems")),
        diagnoses=co.rollup_diagnoses(wh.table("diagnoses_icd").join(ids, "hadm_id", "left_semi")),
    )
    built = join_sides(CohortSides(sides.notes.withColumnRenamed("row_id", NOTE_ID), sides.demographics, sides.labs, sides.diagnoses), extra=(NOTE_ID,))
    live = built.withColumn(DELETED, F.lit(False))
    gone = (
        notes.join(built.select("hadm_id"), "hadm_id", "left_anti")
        .select(
            *[
                (F.col(c) if c in ("hadm_id", "subject_id", "original_length") else F.lit(None).cast(t)).alias(c)
                for c, t in RAW_COHORT_TYPES
            ],
            F.col("row_id").alias(NOTE_ID),
            F.lit(True).alias(DELETED),
        )
    )
    return live.unionByName(gone)


RAW_COHORT_TYPES = (
    ("subject_id", "bigint"),
    ("hadm_id", "bigint"),
    ("cleaned_text", "string"),
    ("original_length", "bigint"),
    ("cleaned_length", "bigint"),
    ("gender", "string"),
    ("ethnicity", "string"),
    ("insurance", "string"),
    ("language", "string"),
    ("marital_status", "string"),
    ("admission_type", "string"),
    ("admittime", "timestamp_ntz"),
    ("age_at_admission", "bigint"),
    ("lab_summary", "string"),
    ("abnormal_lab_count", "bigint"),
    ("total_labs", "bigint"),
    ("top_diagnoses", "string"),
    ("diagnosis_count", "bigint"),
)


def load_cohort(wh: Warehouse, table: KeyedTable, notes: DataFrame) -> int:
    """First load: build the cohort from ``notes`` as a new version; returns the version."""
    version = table.next_version()
    table.write(_rows_for(wh, note_side(notes)), version)
    return version


def upsert_notes(wh: Warehouse, table: KeyedTable, new_notes: DataFrame) -> int:
    """Merge newly filed notes into the cohort table; returns the number of rows changed."""
    candidates = note_side(new_notes)
    kept = table.current(include_deleted=True).select(
        "hadm_id", F.col("original_length").alias("kept_len"), F.col(NOTE_ID).alias("kept_row")
    )
    new_len = F.coalesce(F.col("original_length"), F.lit(-1))
    old_len = F.coalesce(F.col("kept_len"), F.lit(-1))
    better = candidates.join(kept, "hadm_id", "left").where(
        F.col("kept_row").isNull()
        | (new_len > old_len)
        | ((new_len == old_len) & (F.col("row_id") < F.col("kept_row")))
    ).drop("kept_len", "kept_row")
    rows = _rows_for(wh, better)
    version = table.next_version()
    staged = rows.cache()
    try:
        changed = staged.count()
        if changed:
            table.write(staged, version)
    finally:
        staged.unpersist()
    return changed


def current_cohort(table: KeyedTable) -> DataFrame:
    """The cohort as a full rebuild would give it: 18 columns, deleted admissions left out."""
    return table.current().select(*RAW_COHORT_COLUMNS)


def cohort_schema() -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"{c} {t}" for c, t in RAW_COHORT_TYPES))
