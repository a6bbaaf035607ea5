"""Acquisition: assemble one raw cohort row per admission from the six warehouse tables.

Stages, each materialised when the job runs with an output folder:

1. longest discharge summary per admission, markers removed;
2. demographics (admissions joined to patients) with age at admission;
3. lab rollup and diagnosis rollup per admission;
4. a one-to-one check of every join side (the job fails on a repeated key);
5. the joins: notes x demographics (inner), x labs and x diagnoses (left);
6. cohort checks (warnings only) and the raw cohort table, overwritten on rerun.

Rollups are computed before the joins, so the big lab and diagnosis tables are reduced
to one row per admission before anything is joined to the note text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators import cohort as co
from wardflow.operators.quality import cohort_checks
from wardflow.sources.files import materialize, write_and_read_report
from wardflow.sources.tables import Warehouse

RAW_COHORT_COLUMNS = (
    "subject_id",
    "hadm_id",
    "cleaned_text",
    "original_length",
    "cleaned_length",
    "gender",
    "ethnicity",
    "insurance",
    "language",
    "marital_status",
    "admission_type",
    "admittime",
    "age_at_admission",
    "lab_summary",
    "abnormal_lab_count",
    "total_labs",
    "top_diagnoses",
    "diagnosis_count",
)

# Columns never carried into the cohort even when an input provides them.
SENSITIVE_COLUMNS = ("dob", "charttime")


@dataclass
class CohortSides:
    notes: DataFrame
    demographics: DataFrame
    labs: DataFrame
    diagnoses: DataFrame

    def report(self) -> DataFrame:
        return co.join_sides_report(
            [
                ("notes", ["hadm_id"], self.notes),
                ("demographics", ["hadm_id", "subject_id"], self.demographics),
                ("labs", ["hadm_id"], self.labs),
                ("diagnoses", ["hadm_id"], self.diagnoses),
            ]
        )


def note_side(notes: DataFrame) -> DataFrame:
    """Longest discharge note per admission with markers removed and both lengths.

    Copies of a note cannot change a per-admission maximum, so the notes go straight
    into the grouped maximum without a separate dedupe of their text.
    """
    kept = co.filter_category(notes).where(F.col("hadm_id").isNotNull())
    best = co.longest_per_key(kept.select("row_id", "subject_id", "hadm_id", "text"))
    cleaned = co.strip_markers(F.col("text"))
    return best.select(
        "hadm_id",
        "subject_id",
        "row_id",
        cleaned.alias("cleaned_text"),
        "original_length",
        co.char_length(cleaned).alias("cleaned_length"),
    )


def cohort_sides(wh: Warehouse, note_rows: DataFrame | None = None) -> CohortSides:
    """The four join sides, lazily. ``note_rows`` replaces the note table when given."""
    notes = note_rows if note_rows is not None else wh.table("noteevents")
    return CohortSides(
        notes=note_side(notes),
        demographics=co.join_demographics(wh.table("patients"), wh.table("admissions")),
        labs=co.lab_rollup(wh.table("labevents"), wh.table("d_labitems")),
        diagnoses=co.rollup_diagnoses(wh.table("diagnoses_icd")),
    )


def join_sides(
    sides: CohortSides, extra: tuple[str, ...] = (), columns: Sequence[str] = RAW_COHORT_COLUMNS
) -> DataFrame:
    """Join the sides into the 18 raw cohort columns (plus ``extra`` note-side columns).

    The lab and diagnosis sides have one row per admission and cannot change the cohort's
    rows, so a side that provides none of ``columns`` is left out together with its columns.

    Every join is keyed by ``hadm_id`` alone, so all three reuse one partitioning of the
    note side and the note text is shuffled at most once. The demographics side must
    also agree on ``subject_id``; that is a residual condition of the same join, written
    as ``xor == 0`` so the optimizer keeps it out of the join keys (an equality would be
    turned into a second key and force a second shuffle of the text).
    """
    demo = sides.demographics.withColumnRenamed("hadm_id", "_demo_hadm_id").withColumnRenamed("subject_id", "_demo_subject_id")
    notes = sides.notes
    same_stay = (notes["hadm_id"] == demo["_demo_hadm_id"]) & (
        notes["subject_id"].bitwiseXOR(demo["_demo_subject_id"]) == F.lit(0)
    )
    joined = notes.join(demo, same_stay, "inner").drop("_demo_hadm_id", "_demo_subject_id")
    left_out: set[str] = set()
    for side in (sides.labs, sides.diagnoses):
        provided = set(side.columns) - {"hadm_id"}
        if provided & set(columns):
            joined = joined.join(side, "hadm_id", "left")
        else:
            left_out |= provided
    kept = [c for c in RAW_COHORT_COLUMNS if c not in left_out]
    return co.drop_sensitive(joined, SENSITIVE_COLUMNS).select(*kept, *extra)


def assemble_cohort(
    wh: Warehouse,
    limit: int | None = None,
    note_rows: DataFrame | None = None,
    columns: Sequence[str] = RAW_COHORT_COLUMNS,
) -> DataFrame:
    """The raw cohort as a lazy DataFrame (no checks, nothing written).

    ``limit`` keeps the admissions with the smallest ids, as a fixed, non-random cohort.
    Lab results and diagnoses are only read if ``columns`` names a column made from them.
    """
    sides = cohort_sides(wh, note_rows)
    if limit is not None:
        sides.notes = co.limit_cohort(sides.notes, limit)
    return join_sides(sides, columns=columns)


@dataclass
class CohortBuild:
    cohort: DataFrame
    join_report: list[dict]
    checks: list[dict]
    path: str


def build_cohort(
    wh: Warehouse,
    out_dir: str,
    limit: int | None = None,
    note_rows: DataFrame | None = None,
) -> CohortBuild:
    """Run the acquisition job, writing stage tables and the raw cohort under ``out_dir``.

    Fails with :class:`~wardflow.operators.cohort.JoinCardinalityError` when a join side
    repeats its key. Cohort checks are reported (``out_dir/reports/cohort_checks``) but
    never block the write. Rerunning overwrites ``out_dir/raw_cohort``.
    """
    sides = cohort_sides(wh, note_rows)
    notes = sides.notes if limit is None else co.limit_cohort(sides.notes, limit)
    stage = f"{out_dir}/stages"
    sides = CohortSides(
        notes=materialize(notes, f"{stage}/notes"),
        demographics=materialize(sides.demographics, f"{stage}/demographics"),
        labs=materialize(sides.labs, f"{stage}/lab_rollup"),
        diagnoses=materialize(sides.diagnoses, f"{stage}/diagnosis_rollup"),
    )
    join_rows = write_and_read_report(sides.report(), f"{out_dir}/reports/join_check")
    co.raise_on_repeated_keys(join_rows)
    path = f"{out_dir}/raw_cohort"
    cohort = materialize(join_sides(sides), path)
    checks = write_and_read_report(cohort_checks(cohort), f"{out_dir}/reports/cohort_checks")
    return CohortBuild(cohort, join_rows, checks, path)
