"""Whether rows point to existing patients and admissions that agree with each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import bounded_broadcast

UNKNOWN_PATIENT = "unknown_patient"
UNKNOWN_ADMISSION = "unknown_admission"
WRONG_PATIENT = "wrong_patient"
REFERENCE_RULES = (UNKNOWN_PATIENT, UNKNOWN_ADMISSION, WRONG_PATIENT)


def reference_violations(
    rows: DataFrame, patients: DataFrame, admissions: DataFrame, key: str, rules: Sequence[str] = REFERENCE_RULES
) -> DataFrame:
    """``key`` and ``rule`` of every reference of ``rows`` that breaks one, each once.

    ``rows`` has ``key``, ``subject_id`` and, unless only patients are checked, ``hadm_id``. A row's
    patient must exist, and its admission must exist and belong to the same patient. A null
    id points to nothing and breaks no rule. Copies of a row count once.
    """
    people = bounded_broadcast(patients.select(F.col("subject_id").alias("patient")).distinct())
    checked = rows.join(people, F.col("subject_id") == F.col("patient"), "left")
    broken = {UNKNOWN_PATIENT: F.col("subject_id").isNotNull() & F.col("patient").isNull()}
    if set(rules) - {UNKNOWN_PATIENT}:
        stays = bounded_broadcast(admissions.select(F.col("hadm_id").alias("stay"), F.col("subject_id").alias("stay_patient")))
        checked = checked.join(stays, F.col("hadm_id") == F.col("stay"), "left")
        broken[UNKNOWN_ADMISSION] = F.col("hadm_id").isNotNull() & F.col("stay").isNull()
        broken[WRONG_PATIENT] = F.col("stay_patient") != F.col("subject_id")
    found = F.array_compact(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in rules]))
    return checked.select(key, F.explode(found).alias("rule")).distinct()
