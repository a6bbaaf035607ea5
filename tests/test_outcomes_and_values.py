"""Outcomes, sections, lab values, group differences and id checks against values worked out by hand.

All stays, notes and readings are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.functions.statistics import f_upper_tail
from wardflow.operators import quality
from wardflow.operators.disparity import age_bracket, group_disparity
from wardflow.operators.integrity import reference_violations
from wardflow.operators.labs import admission_readings, numeric_readings, outlier_bounds
from wardflow.operators.medians import exact_medians
from wardflow.operators.outcomes import readmissions
from wardflow.operators.sections import text_sections
from wardflow.plans.clean import clean_rows, dedupe_first


def test_f_distribution_tail(spark):
    # Critical values of the printed tables, and the closed form for two groups' degrees.
    cases = [(4.102821, 2, 10, 0.05), (4.10268, 5, 20, 0.01), (161.4476, 1, 1, 0.05), (0.0, 3, 9, 1.0), (3.841459, 1, 10**9, 0.05)]
    cases += [(f, 2, d, (1 + 2 * f / d) ** (-d / 2)) for f, d in ((1.5, 7), (3.5, 10**6), (40.0, 30))]
    df = spark.createDataFrame([(float(f), float(a), float(b), float(p)) for f, a, b, p in cases], "f double, a double, b double, p double")
    for row in df.select("p", f_upper_tail(F.col("f"), F.col("a"), F.col("b")).alias("got")).collect():
        assert row["got"] == pytest.approx(row["p"], abs=2e-7)


def test_group_differences(spark):
    rows = [("a", "x", 1.0, 5), ("a", "x", 3.0, 5), ("b", "x", 5.0, 6), ("b", "x", 7.0, 6), (None, "x", 90.0, 5), ("a", None, None, 5)]
    df = spark.createDataFrame(rows, "g string, one string, v double, w int")
    got = {(r["dimension"], r["measure"]): tuple(r)[2:] for r in group_disparity(df, ["g", "one"], ["v", "w"]).collect()}
    # Means 2 and 6, 16 between the groups and 4 within them, with 1 and 2 degrees of freedom.
    assert got["g", "v"] == (2, 4, pytest.approx(50.0), pytest.approx(8.0), pytest.approx(0.105573, abs=1e-6))
    assert got["g", "w"][:2] == (2, 5) and got["g", "w"][3:] == (None, None)
    assert got["one", "v"] == (1, 5, None, None, None)
    empty = group_disparity(df.limit(0), ["g"], ["v"]).collect()
    assert [tuple(r) for r in empty] == [("g", "v", 0, 0, None, None, None)]


def test_age_brackets(spark):
    ages = spark.createDataFrame([(a,) for a in (None, 17, 18, 35, 36, 50, 51, 65, 66, 80, 81, 89)], "age int")
    got = [r[0] for r in ages.select(age_bracket("age")).collect()]
    assert got == [None, None, *[name for name in ("18-35", "36-50", "51-65", "66-80", "81+") for _ in range(2)]]


def _at(day: int, hour: int = 0) -> datetime:
    return datetime(2135, 1, 1 + day, hour)


def test_next_stay_and_readmission(spark):
    stays = [
        (1, 1, _at(0), _at(10), 0),
        (2, 1, _at(5), _at(20), 0),  # begins before the first discharge
        (4, 1, _at(12, 12), _at(13), 0),
        (3, 1, _at(12, 12), _at(14), 0),  # begins with 4: the smaller id is next
        (5, 1, _at(20), _at(20), 0),  # begins at a discharge and ends at once
        (6, 2, _at(0), _at(1), 1),
        (7, 2, _at(3), _at(4), None),
        (8, 3, _at(0), _at(0), 0),  # ends at once and has no other stay
    ]
    schema = "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, hospital_expire_flag int"
    got = {r["hadm_id"]: tuple(r)[2:] for r in readmissions(spark.createDataFrame(stays, schema), 7).collect()}
    assert got == {
        1: (False, 3, 2.5, True),
        2: (False, 5, 0.0, True),
        3: (False, 5, 6.0, True),
        4: (False, 5, 7.0, True),
        5: (False, None, None, False),
        6: (True, None, None, None),
        7: (False, None, None, False),
        8: (False, None, None, False),
    }


def test_sections_of_a_note(spark):
    text = (
        "Intro with Service: in mid-line\r\n \tALLERGIES: none\x00  known\r\rService:\nPhysical exam:Allergies: no header\n"
        "my Social History: neither Service: nor here\nallergies:\n second list"
    )
    notes = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "no header"), (5, "Service: " + "x " * 200_000)], "row_id bigint, text string")
    rows = [tuple(r) for r in text_sections(notes).collect()]
    assert rows[:4] == [
        (1, 1, "Allergies", "none known"),
        (1, 2, "Service", ""),
        (1, 3, "Physical Exam", "Allergies: no header my Social History: neither Service: nor here"),
        (1, 4, "Allergies", "second list"),
    ]
    assert [(r[0], r[2], len(r[3])) for r in rows[4:]] == [(5, "Service", 399_999)]


def test_medians_are_exact(spark):
    rng = np.random.default_rng(5)
    values = {"hot": rng.normal(size=3001).round(3).tolist(), "even": [4.0, 1.0, 3.0, 2.0], "one": [7.5], "same": [2.0] * 50 + [9.0] * 49}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("even", None), (None, 1.0)]
    got = {r["k"]: (r["n"], r["median"]) for r in exact_medians(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()}
    assert got == {k: (len(vs), float(np.median(vs))) for k, vs in values.items()}


LABS = "row_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, valuenum double, valueuom string"


def test_outlier_bounds(spark):
    values = [1.0, 2.0, 2.0, 3.0, 40.0, float("nan"), float("inf"), None]
    labs = spark.createDataFrame([(i, None, 7, _at(0), v, None) for i, v in enumerate(values)] + [(0, None, 7, _at(0), 1.0, None)], LABS)
    readings = numeric_readings(labs, ["itemid"])
    assert [tuple(r) for r in outlier_bounds(readings).collect()] == [(7, 5, 2.0, 1.0, -3.0, 7.0)]


def test_first_and_last_readings(spark):
    labs = spark.createDataFrame(
        [
            (3, 1, 7, _at(0), 5.0, "mg"), (2, 1, 7, _at(0), 9.0, "MG"), (5, 1, 7, _at(2), 1.0, None), (4, 1, 7, _at(2), 4.0, "mg"),
            (6, 1, 8, _at(0), 4.0, "mg"), (7, None, 7, _at(0), 4.0, "mg"), (8, 2, 7, _at(0), None, "mg"), (3, 1, 7, _at(0), 5.0, "mg"),
        ],
        LABS,
    )
    items = spark.createDataFrame([(7, "Sodium")], "itemid bigint, label string")
    assert [tuple(r) for r in admission_readings(labs, items).collect()] == [(1, 7, "Sodium", 4, 9.0, 1.0, 1.0, 9.0, 4.75, 2)]


def test_broken_references(spark):
    patients = spark.createDataFrame([(1,), (2,)], "subject_id bigint")
    stays = spark.createDataFrame([(10, 1), (20, 9)], "hadm_id bigint, subject_id bigint")
    rows = [(1, 1, 10), (2, 2, 10), (3, 3, 30), (4, 1, None), (5, 9, 20), (3, 3, 30)]
    df = spark.createDataFrame(rows, "row_id bigint, subject_id bigint, hadm_id bigint")
    found = sorted(tuple(r) for r in reference_violations(df, patients, stays, "row_id").collect())
    assert found == [(2, "wrong_patient"), (3, "unknown_admission"), (3, "unknown_patient"), (5, "unknown_patient")]
    assert [tuple(r) for r in reference_violations(stays, patients, stays, "hadm_id", ["unknown_patient"]).collect()] == [(20, "unknown_patient")]


def test_repeated_admission_keeps_its_first_row(spark):
    rows = [(10, 2, "b" * 60), (10, 1, "z" * 60), (10, 1, "c" * 60), (20, 3, "short")]
    df = spark.createDataFrame(rows, "hadm_id bigint, subject_id bigint, cleaned_text string")
    kept = {r["hadm_id"]: tuple(r) for r in dedupe_first(df, "hadm_id", ["subject_id"]).collect()}
    assert kept == {10: (10, 1, "c" * 60), 20: (20, 3, "short")}
    (row,) = clean_rows(df.withColumn("language", F.lit(None).cast("string"))).collect()
    assert (row["subject_id"], row["hadm_id"], row["language"]) == (1, 10, "UNKNOWN")


def test_every_cleaned_check(spark):
    rows = [(1, "too short", 120, 2, "Sodium"), (1, "x" * 30, -1, 4, None), (None, "x" * 30, 50, 6, None), (2, "x" * 30, 110, None, "Sodium")]
    df = spark.createDataFrame(rows, "hadm_id bigint, cleaned_text string, age_at_admission bigint, text_tokens bigint, lab_summary string")
    got = {r["check_name"]: (r["value"], r["flagged"]) for r in quality.cleaned_checks(df).collect()}
    ones = ("null_hadm_id", "short_text", "age_below_0", "age_above_110")
    assert {name: got[name] for name in ones} == dict.fromkeys(ones, (1.0, True))
    assert got["mean_text_tokens"] == (4.0, True) and got["lab_summary_null_share"] == (0.5, True)
    assert got["duplicate_hadm_id"][1] is True


def test_every_value_of_the_validation_report(spark):
    rows = [(1, 0, 1.5, {"adm_A": 2, "adm_B": 0}), (1, 5, None, {"adm_A": 1, "adm_B": None}), (2, 3_000_000, 0.5, {"adm_A": 0, "adm_B": 1})]
    df = spark.createDataFrame(rows, "hadm_id bigint, text_chars bigint, abnormal_lab_ratio double, indicators map<string,tinyint>")
    report = {(r["check_name"], r["column_name"]): (r["value"], r["passed"]) for r in quality.validation_report(df, required=["hadm_id", "subject_id"], prefixes=["adm"]).collect()}
    assert report == {
        ("row_count", None): (3, True),
        ("duplicate_keys", "hadm_id"): (1, False),
        ("missing_column", "hadm_id"): (0, True),
        ("missing_column", "subject_id"): (1, False),
        ("out_of_range", "text_chars"): (2, False),
        ("out_of_range", "abnormal_lab_ratio"): (2, False),
        ("one_hot_nonbinary", "adm"): (2, False),
    }
