"""Release of patient rows, on texts and patients made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardflow.operators.release import identifier_residues, mark_releasable


def test_identifiers_left_in_text(spark):
    # All numbers and addresses are invented.
    cases = {
        "call 555-010-1234.": ["phone"],
        "x@y, then 000-12-3456 and [**": ["email", "marker", "ssn"],
        "1555-010-1234 or 555-010-12345 or 000-12-34567": [],
        "at @ home, a@ b, [*": [],
        "a555-010-1234b a@b a@b": ["email", "phone"],
        "": [],
        None: [],
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    got = {r["text"]: r["found"] for r in df.select("text", identifier_residues(F.col("text")).alias("found")).collect()}
    assert got == cases


def test_rows_of_rare_patients_are_held_back(spark):
    rows = [
        (1, "a", None, []),
        (2, "a", None, []),
        (2, "a", None, []),  # a second stay adds no patient
        (3, "a", None, ["email"]),
        (4, "a", 10, []),
        (5, "b", None, ["ssn"]),
    ]
    df = spark.createDataFrame(rows, "subject_id long, one string, two int, residues array<string>")
    got = sorted((r["subject_id"], r["patients"], r["released"]) for r in mark_releasable(df, ["one", "two"], 2).collect())
    assert got == [(1, 2, True), (2, 2, True), (2, 2, True), (3, 2, False), (4, 1, False), (5, 0, False)]
    assert mark_releasable(df.limit(0), ["one", "two"], 2).count() == 0
