"""Operators on small tables built here, including odd rows (nulls, ties, copies)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.functions.scalar import abnormal_ratio, age_at_event, coerce_decimal, parse_code_list
from wardflow.operators import cohort as co
from wardflow.operators import profile, quality, scale
from wardflow.operators.encode import OneHotSpec, Vocabulary, decode_one_hot, fit_vocabulary

T0 = dt.datetime(2130, 1, 1)


def test_lab_rollup_counts_abnormal_flag_exactly(spark):
    labs = spark.createDataFrame(
        [(1, 10, 100, T0, "abnormal"), (2, 10, 101, T0, "delta"), (3, 10, 102, T0, None), (3, 10, 102, T0, None)],
        "row_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, flag string",
    ).withColumns({"subject_id": F.lit(1).cast("bigint"), "value": F.lit("1"), "valuenum": F.lit(1.0), "valueuom": F.lit(None).cast("string")})
    items = spark.createDataFrame([(100, "A"), (101, "B"), (102, "A")], "itemid bigint, label string")
    r = co.lab_rollup(labs, items).collect()[0]
    assert (r["abnormal_lab_count"], r["total_labs"]) == (1, 3)
    assert r["lab_summary"] == "A; B"


def test_lab_summary_orders_labels_by_first_event_and_keeps_ten(spark):
    rows = [(i, 1, 100 + i, T0 + dt.timedelta(hours=20 - i), None) for i in range(15)]
    labs = spark.createDataFrame(rows, "row_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, flag string")
    labs = labs.withColumns({"subject_id": F.lit(1).cast("bigint"), "value": F.lit("1"), "valuenum": F.lit(1.0), "valueuom": F.lit("x")})
    items = spark.createDataFrame([(100 + i, f"L{i:02d}") for i in range(15)], "itemid bigint, label string")
    r = co.lab_rollup(labs, items).collect()[0]
    assert r["lab_summary"] == "; ".join(f"L{i:02d}" for i in range(14, 4, -1))


def test_diagnosis_rollup_priority_nulls_and_repeats(spark):
    dx = spark.createDataFrame(
        [(1, 1, 1, 2, "0389"), (2, 1, 1, 1, " 4280"), (3, 1, 1, None, "V10"), (4, 1, 1, 3, "0389"), (4, 1, 1, 3, "0389"),
         (5, 1, 2, 1, None)],
        "row_id bigint, subject_id bigint, hadm_id bigint, seq_num bigint, icd9_code string",
    )
    got = {r["hadm_id"]: (r["top_diagnoses"], r["diagnosis_count"]) for r in co.rollup_diagnoses(dx).collect()}
    assert got == {1: (" 4280, 0389, V10", 3), 2: ("", 1)}


def test_longest_note_wins_by_raw_length_and_ties_by_row_id(spark):
    notes = spark.createDataFrame(
        [(1, 7, 1, "[**a**][**b**][**c**]"), (2, 7, 1, "plain prose"), (3, 7, 2, None), (4, 7, 2, ""),
         (5, 7, 3, "same"), (6, 7, 3, "tied")],
        "row_id bigint, subject_id bigint, hadm_id bigint, text string",
    )
    got = {r["hadm_id"]: r["row_id"] for r in co.longest_per_key(notes).collect()}
    assert got == {1: 1, 2: 4, 3: 5}


def test_age_calendar_years_cap_and_negative(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2000, 12, 31), dt.datetime(2001, 1, 1)), (dt.datetime(1800, 1, 1), dt.datetime(2100, 1, 1)),
         (dt.datetime(2101, 1, 1), dt.datetime(2100, 1, 1)), (None, dt.datetime(2100, 1, 1))],
        "dob timestamp_ntz, ts timestamp_ntz",
    )
    assert [r[0] for r in df.select(age_at_event("dob", "ts")).collect()] == [1, 89, None, None]


def test_abnormal_ratio_edges(spark):
    df = spark.createDataFrame([(3, 2), (1, 0), (None, None), (1, 4)], "a bigint, t bigint")
    assert [r[0] for r in df.select(abnormal_ratio("a", "t")).collect()] == [1.0, 0.0, 0.0, 0.25]


def test_code_list_parsing(spark):
    df = spark.createDataFrame([("b, a,,b",), (None,), ("  ",)], "c string")
    assert [r[0] for r in df.select(parse_code_list("c")).collect()] == [["a", "b"], [], []]


@pytest.mark.parametrize(
    "value,expected",
    [("12", 12.0), ("12.0", 12.0), (" 7.4 ", 7.4), ("-3", -3.0), (".5", 0.5), ("<5", None), ("1,200", None), ("ERROR", None), ("", None), (None, None)],
)
def test_coerce_decimal(spark, value, expected):
    got = spark.createDataFrame([(value,)], "v string").select(coerce_decimal("v")).collect()[0][0]
    assert got == expected


def test_one_hot_merges_rest_into_other_and_nulls_into_unknown(spark):
    df = spark.createDataFrame([("A",), ("A",), ("A",), (None,), (None,), ("B",)], "c string")
    specs = (OneHotSpec("c", 2, "p"),)
    vocab_df = fit_vocabulary(df, specs)
    got = {r["value"]: r["rows"] for r in vocab_df.collect()}
    assert got == {"A": 3, "UNKNOWN": 2, "OTHER": 1}
    vocab = Vocabulary.collect(vocab_df, specs)
    assert vocab.indicators() == ["p_A", "p_OTHER", "p_UNKNOWN"]
    enc = df.select(vocab.indicator_map().alias("m"))
    sums = [sum(r["m"].values()) for r in enc.collect()]
    assert sums == [1] * 6
    decoded = enc.select(decode_one_hot("m", "p").alias("d")).collect()
    assert sorted(r["d"] for r in decoded) == ["A", "A", "A", "OTHER", "UNKNOWN", "UNKNOWN"]


def test_scaler_uses_population_std_after_filling_zero(spark):
    train = spark.createDataFrame([(2.0,), (None,)], "x double")
    stats = scale.fit_scaler(train, ["x"])
    assert stats.mean["x"] == 1.0 and stats.std["x"] == 1.0
    z = [r["x"] for r in scale.standardize(train, stats).collect()]
    assert z == [1.0, -1.0]
    flat = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    stats = scale.fit_scaler(flat, ["x"])
    assert [r["x"] for r in scale.standardize(flat, stats).collect()] == [0.0, 0.0]


def test_key_profile_and_row_issues_on_repeated_keys(spark):
    df = spark.createDataFrame([(1, 10), (1, 20), (2, 30), (None, 40)], "hadm_id bigint, text_chars bigint")
    p = profile.key_profile(df, "t", "hadm_id").collect()[0]
    assert (p["rows"], p["distinct_keys"], p["duplicates"]) == (4, 2, 1)
    issues = quality.row_issues(df, indicators=None).collect()
    dup = [r for r in issues if r["issue"] == "hadm_id__duplicate"]
    assert len(dup) == 1 and dup[0]["occurrences"] == 2


def test_repeated_join_key_fails(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b")], "k bigint, v string")
    right = spark.createDataFrame([(1, "x")], "k bigint, w string")
    with pytest.raises(co.JoinCardinalityError):
        co.join_one_to_one(left, right, ["k"])


def test_range_check_counts_nan_and_bounds(spark):
    df = spark.createDataFrame([(0.4,), (20.0,), (float("nan"),), (None,), (21.0,)], "chars_per_token double")
    r = quality.range_check(df).collect()[0]
    assert (r["below"], r["above"], r["nulls"], r["bad"]) == (1, 1, 2, 4)


def test_describe_numeric_exact_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x bigint")
    r = profile.describe_numeric(df, ["x"]).collect()[0]
    assert (r["count"], r["q1"], r["median"], r["q3"], r["min"], r["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)


@pytest.mark.parametrize("n", [1, 10, 700, 5000, 20000])
def test_limit_cohort_keeps_smallest_ids(spark, n):
    df = spark.range(0, 9000, 1, 7).select(((F.col("id") * 7919) % 100003).alias("hadm_id")).distinct()
    got = sorted(r[0] for r in co.limit_cohort(df, n).collect())
    want = sorted(r[0] for r in df.collect())[:n]
    assert got == want


def test_cohort_join_requires_matching_subject(spark):
    from wardflow.plans.acquire import CohortSides, join_sides

    notes = spark.createDataFrame(
        [(1, 10, 100, "a", 1, 1), (2, 20, 101, "b", 1, 1), (3, None, 102, "c", 1, 1)],
        "hadm_id bigint, subject_id bigint, row_id bigint, cleaned_text string, original_length bigint, cleaned_length bigint",
    )
    demo = spark.createDataFrame(
        [(10, 1, "F", "E", "I", "L", "M", "T", T0, 50), (99, 2, "M", "E", "I", "L", "M", "T", T0, 60), (5, 3, "M", "E", "I", "L", "M", "T", T0, 70)],
        "subject_id bigint, hadm_id bigint, gender string, ethnicity string, insurance string, language string, "
        "marital_status string, admission_type string, admittime timestamp_ntz, age_at_admission bigint",
    )
    labs = spark.createDataFrame([(1, "x", 0, 1)], "hadm_id bigint, lab_summary string, abnormal_lab_count bigint, total_labs bigint")
    dx = spark.createDataFrame([(2, "y", 1)], "hadm_id bigint, top_diagnoses string, diagnosis_count bigint")
    got = join_sides(CohortSides(notes, demo, labs, dx)).collect()
    assert [(r["hadm_id"], r["subject_id"], r["lab_summary"]) for r in got] == [(1, 10, "x")]
