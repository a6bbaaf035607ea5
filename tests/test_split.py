"""Splitting: exact sizes, no patient in two splits, independence from partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardflow.operators import split


def _patients(spark, n, per_patient=2):
    rows = [(p * 10 + k, p, ["EMERGENCY", "ELECTIVE", "URGENT", "NEWBORN"][p % 4 if p % 7 else 0]) for p in range(n) for k in range(per_patient)]
    return spark.createDataFrame(rows, "hadm_id bigint, subject_id bigint, admission_type string")


def test_split_sizes_follow_double_floors():
    assert split.split_sizes(4784, (0.7, 0.15, 0.15)) == (3348, 717, 719)
    with pytest.raises(ValueError):
        split.split_sizes(10, (0.7, 0.2, 0.2))


def test_group_split_is_exact_disjoint_and_stable(spark):
    df = _patients(spark, 4784, 1)
    a = split.group_split(df, "subject_id", (0.7, 0.15, 0.15), 42)
    sizes = {r["split"]: r["n"] for r in a.groupBy("split").agg(F.count_distinct("subject_id").alias("n")).collect()}
    assert sizes == {"train": 3348, "val": 717, "test": 719}
    b = split.group_split(df.repartition(13), "subject_id", (0.7, 0.15, 0.15), 42)
    diff = a.select("hadm_id", "split").exceptAll(b.select("hadm_id", "split")).count()
    assert diff == 0


def test_rows_follow_their_patient(spark):
    df = _patients(spark, 300, 3)
    a = split.group_split(df, "subject_id")
    per_patient = a.groupBy("subject_id").agg(F.count_distinct("split").alias("k"))
    assert per_patient.where("k != 1").count() == 0
    assert a.count() == df.count()


def test_apportion_totals_and_label_shares():
    sizes = {"A": 3000, "B": 1200, "C": 500, "D": 84}
    q = split.apportion(sizes, (0.7, 0.15, 0.15))
    assert sum(v[1] for v in q.values()) == 717
    assert sum(v[2] for v in q.values()) == 717
    assert sum(v[0] for v in q.values()) == 4784 - 2 * 717
    for lab, (tr, va, te) in q.items():
        m = sizes[lab]
        assert tr + va + te == m
        for count, r in ((tr, 0.7), (va, 0.15), (te, 0.15)):
            assert abs(count - m * r) <= 2 + 2 * len(sizes)


def test_apportion_with_single_patient_labels():
    sizes = {f"L{i}": 1 for i in range(7)}
    q = split.apportion(sizes, (0.7, 0.15, 0.15))
    assert sum(v[1] for v in q.values()) == 1 and sum(v[2] for v in q.values()) == 1
    assert all(sum(v) == 1 and min(v) >= 0 for v in q.values())


def test_stratified_split_sizes(spark):
    df = _patients(spark, 4784, 1)
    labels = split.group_mode(df, "subject_id", "admission_type").select("subject_id", "label")
    a = split.stratified_group_split(df, labels, "subject_id", "label", (0.7, 0.15, 0.15), 42)
    sizes = {r["split"]: r["n"] for r in a.groupBy("split").agg(F.count_distinct("subject_id").alias("n")).collect()}
    assert sizes == {"train": 3350, "val": 717, "test": 717}


def test_group_mode_ties_to_smallest_and_unknown(spark):
    df = spark.createDataFrame([(1, "B"), (1, "A"), (2, None), (3, "C"), (3, "C"), (3, "A")], "subject_id bigint, t string")
    got = {r["subject_id"]: (r["label"], r["admissions"]) for r in split.group_mode(df, "subject_id", "t").collect()}
    assert got == {1: ("A", 2), 2: ("UNKNOWN", 1), 3: ("C", 3)}
