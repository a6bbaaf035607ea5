"""Approximate queries stay within their error bounds; stated laws of other queries hold."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from wardflow.plans import queries as q


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def _duck(mid):
    con = duckdb.connect()
    for t in ("noteevents", "labevents", "d_labitems"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(mid, t + '.parquet')}')")
    return con


def test_distinct_keys_within_five_percent(spark, mid):
    got = {r["month"]: r for r in q.distinct_keys_approx(spark, mid).collect()}
    exact = _duck(mid).execute(
        "SELECT date_trunc('month', charttime)::DATE AS m, count(*) AS rows, count(DISTINCT subject_id) AS p, "
        "count(DISTINCT hadm_id) AS a, count(DISTINCT itemid) AS i FROM (SELECT DISTINCT * FROM labevents) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for m, rows, p, a, i in exact:
        r = got[m]
        assert r["rows"] == rows
        for est, true in ((r["patients"], p), (r["admissions"], a), (r["items"], i)):
            assert abs(est - true) <= 0.05 * true


def _rank_ok(values, v, p):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - p * n) <= max(0.01 * n, 1) for r in ranks)


def test_note_length_quantiles_ranks(spark, mid):
    normed = q.normalize_note_text(spark, mid).join(
        spark.read.parquet(os.path.join(mid, "noteevents.parquet")).select("row_id", "category").distinct(), "row_id"
    )
    by_cat = {}
    for r in normed.select("category", "text_chars").collect():
        by_cat.setdefault(r["category"], []).append(r["text_chars"])
    for r in q.note_length_quantiles_approx(spark, mid).collect():
        vals = by_cat[r["category"]]
        assert r["n"] == len(vals) and r["min"] == min(vals) and r["max"] == max(vals)
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(vals, r[col], p)


def test_lab_value_quantiles_ranks(spark, mid):
    labs = spark.read.parquet(os.path.join(mid, "labevents.parquet")).distinct().where(F.col("valuenum").isNotNull())
    by_item = {}
    for r in labs.select("itemid", "valuenum").collect():
        by_item.setdefault(r["itemid"], []).append(r["valuenum"])
    for r in q.lab_value_quantiles_approx(spark, mid).collect():
        vals = by_item[r["itemid"]]
        assert r["n"] == len(vals)
        for p, col in ((0.05, "p05"), (0.5, "median"), (0.95, "p95")):
            assert _rank_ok(vals, r[col], p)


def test_stratified_split_label_shares(spark, mid):
    rows = q.stratified_patient_split(spark, mid)
    per = rows.select("subject_id", "label", "split").distinct().groupBy("label", "split").count().collect()
    labels = {r["label"] for r in per}
    sizes = {}
    for r in per:
        sizes.setdefault(r["label"], {})[r["split"]] = r["count"]
    for lab, by_split in sizes.items():
        m = sum(by_split.values())
        for s, ratio in (("train", 0.7), ("val", 0.15), ("test", 0.15)):
            assert abs(by_split.get(s, 0) - m * ratio) <= 2 + 2 * len(labels)
    n = rows.select("subject_id").distinct().count()
    counts = {r["split"]: r["c"] for r in rows.groupBy("split").agg(F.count_distinct("subject_id").alias("c")).collect()}
    assert counts.get("val", 0) == int(0.15 * n) and counts.get("test", 0) == int(0.15 * n)


def test_standardized_features_law(spark, mid):
    z = q.standardized_features(spark, mid)
    stats = z.groupBy("feature").agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s"), F.max(F.abs("z")).alias("a")).collect()
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert abs(r["s"] - 1) < 1e-9 or r["a"] == 0


def test_age_density_sums_to_trend_n(spark, mid):
    n = q.abnormal_labs_age_trend(spark, mid).collect()[0]["n"]
    total = q.age_abnormal_density(spark, mid).agg(F.sum("n")).collect()[0][0]
    assert n == total


def test_decode_admission_type_law(spark, mid):
    decoded = q.decode_admission_type(spark, mid)
    encoded = q.one_hot_demographics(spark, mid)
    vocab = {r["value"] for r in q.category_vocabulary(spark, mid).where("column_name = 'admission_type'").collect()}
    cleaned = q.clean_cohort(spark, mid).select("hadm_id", "admission_type")
    for r in decoded.join(cleaned, "hadm_id").collect():
        want = r["admission_type"] if r["admission_type"] in vocab else ("UNKNOWN" if r["admission_type"] is None and "UNKNOWN" in vocab else "OTHER")
        assert r["admission_type_code"] == want
    assert encoded.count() == decoded.count()
