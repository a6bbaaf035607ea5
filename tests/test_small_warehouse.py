"""Features, checks, profiles and splits of a small warehouse, against values worked out by hand.

All patients, notes and results are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from wardflow.operators import quality
from wardflow.plans import acquire, clean, queries
from wardflow.sources.tables import SCHEMAS, Warehouse

NOTES = {
    10: "Allergies: none known.  Patient has diabetes, takes metformin daily. No fever today!",
    20: "Brief hospital course: pain and chest pain resolved. Denies pain. Home medications unchanged",
    30: "Stable and comfortable at discharge with no complaints at all, follow up soon",
    40: "Too short.",
}
ROWS = {
    "patients": [
        dict(subject_id=1, gender="M", dob=datetime(2100, 1, 1)),
        dict(subject_id=2, gender="F", dob=datetime(2080, 6, 1)),
        dict(subject_id=3, gender=None, dob=datetime(2110, 1, 1)),
    ],
    "admissions": [
        dict(hadm_id=h, subject_id=s, admittime=datetime(2135, 3, 1), admission_type=t, insurance=i, language=lang, ethnicity=e)
        for h, s, t, i, lang, e in [
            (10, 1, "EMERGENCY", "Medicare", "ENGL", "WHITE"),
            (20, 2, "ELECTIVE", "Private", None, "ASIAN"),
            (30, 2, "EMERGENCY", "Private", "ENGL", "ASIAN"),
            (40, 3, "URGENT", "Private", "ENGL", "WHITE"),
        ]
    ],
    "noteevents": [
        *[
            dict(row_id=h, subject_id={10: 1, 40: 3}.get(h, 2), hadm_id=h, category="Discharge summary", text=text)
            for h, text in NOTES.items()
        ],
        dict(row_id=99, subject_id=2, hadm_id=20, category="Discharge summary", text="A shorter addendum"),
    ],
    "labevents": [
        dict(row_id=k, subject_id=1, hadm_id=h, itemid=7, charttime=datetime(2135, 3, 1, k), value="5", valuenum=5.0, flag=flag)
        for k, h, flag in [(1, 10, "abnormal"), (2, 10, None), (3, 10, "delta"), (4, 10, None), (5, 20, None), (6, 20, None)]
    ],
    "d_labitems": [dict(itemid=7, label="Sodium")],
    "diagnoses_icd": [
        dict(row_id=k, subject_id=1, hadm_id=h, seq_num=k, icd9_code=code)
        for k, h, code in [(1, 10, "4019"), (2, 10, "25000"), (3, 20, "4019"), (4, 30, "V290")]
    ],
    "note_lexicon": [
        dict(term_id=k, lexicon=lexicon, term=term)
        for k, (lexicon, term) in enumerate(
            [
                ("chronic_disease", "diabetes"),
                ("symptom", "fever"),
                ("symptom", "pain"),
                ("symptom", "chest pain"),
                ("medication", "metformin"),
                ("med_suffix", "formin"),
                ("negation", "no"),
                ("negation", "denies"),
                ("section_allergies", "allergies"),
                ("section_medications", "medications"),
                ("section_hospital_course", "hospital course"),
            ]
        )
    ],
}


@pytest.fixture(scope="module")
def ward(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("ward"))
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(f.name) for f in schema) for row in ROWS[name]]
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _by(df, key):
    return {row[key]: row.asDict(recursive=True) for row in df.collect()}


def test_features_with_sections(spark, ward):
    got = _by(queries.engineer_features_with_sections(spark, ward), "hadm_id")
    assert set(got) == {10, 20, 30}
    expected = {
        "text_chars": (83, 92, 77),
        "text_tokens": (12, 13, 13),
        "sentences": (3, 3, 1),
        "chars_per_token": (83 / 12, 92 / 13, 77 / 13),
        "long_note_flag": (0, 0, 0),
        "kw_chronic_disease": (1, 0, 0),
        "kw_symptoms": (1, 4, 0),
        "kw_medications": (1, 0, 0),
        "kw_med_suffix_hits": (1, 0, 0),
        "total_labs": (4, 2, None),
        "abnormal_lab_count": (1, 0, None),
        "diagnosis_count": (2, 1, 1),
        "diagnosis_unique_count": (2, 1, 1),
        "comorbidity_score": (2, 1, 1),
        "has_allergies_section": (1, 0, 0),
        "has_medications_section": (0, 1, 0),
        "has_brief_hospital_course": (0, 1, 0),
        "negation_density": (1 / 12, 1 / 13, 1 / 13),
        "age_at_admission": (35, 55, 55),
    }
    for column, values in expected.items():
        assert [got[h][column] for h in (10, 20, 30)] == pytest.approx(values), column
    assert [got[h]["abnormal_lab_ratio"] for h in (10, 20)] == [0.25, 0.0]
    assert {k for k, v in got[20]["indicators"].items() if v == 1} == {
        "gender_F", "eth_ASIAN", "ins_Private", "adm_ELECTIVE", "lang_UNKNOWN"
    }


def test_feature_order_and_scaler(spark, ward):
    order = {r["position"]: r["feature"] for r in queries.feature_order(spark, ward).collect()}
    assert sorted(order) == list(range(1, len(order) + 1)) and len(set(order.values())) == len(order)
    features = [order[k] for k in sorted(order)]
    assert features.index("text_chars") < features.index("text_tokens") < features.index("sentences")
    assert not {"subject_id", "hadm_id", "lab_summary", "marital_status"} & set(features)
    stats = _by(queries.feature_scaler_stats(spark, ward), "feature")
    assert set(stats) == set(features)
    assert stats["text_chars"]["mean"] == pytest.approx(84)
    assert stats["text_chars"]["std"] == pytest.approx(((1 + 64 + 49) / 3) ** 0.5)


def test_checks_of_clean_features(spark, ward):
    ranges = _by(queries.feature_range_check(spark, ward), "column_name")
    assert ranges["text_chars"] == {"column_name": "text_chars", "below": 0, "above": 0, "nulls": 0, "bad": 0}
    hot = _by(queries.one_hot_check(spark, ward), "prefix")
    assert {p: r["indicator_count"] for p, r in hot.items()} == {"gender": 2, "eth": 2, "ins": 2, "adm": 2, "lang": 2}
    assert all(r["nonbinary"] == r["nulls"] == 0 for r in hot.values())
    issues = {r["issue"] for r in queries.feature_row_issues(spark, ward).collect()}
    assert not issues - {"abnormal_lab_ratio__bad"}


def test_checks_find_bad_values(spark):
    rows = [
        (1, 0, 0.5, {"adm_A": 1, "adm_B": 0}),
        (2, 10, 1.5, {"adm_A": 2, "adm_B": None}),
        (3, None, float("nan"), {"adm_A": 0, "adm_B": 1}),
        (3, 5, -0.1, {"adm_A": 0, "adm_B": 1}),
    ]
    df = spark.createDataFrame(rows, "hadm_id bigint, text_chars bigint, abnormal_lab_ratio double, indicators map<string,tinyint>")
    ranges = {r["column_name"]: tuple(r)[1:] for r in quality.range_check(df).collect()}
    assert ranges == {"text_chars": (1, 0, 1, 2), "abnormal_lab_ratio": (1, 1, 1, 3)}
    assert _by(quality.one_hot_check(df), "prefix")["adm"] == {"prefix": "adm", "indicator_count": 2, "nonbinary": 2, "nulls": 1}
    assert {tuple(r) for r in quality.row_issues(df).collect()} == {
        (1, "text_chars__bad", 1),
        (2, "abnormal_lab_ratio__bad", 1),
        (2, "adm_A__nonbinary", 1),
        (2, "adm_B__nonbinary", 1),
        (2, "adm_B__nan", 1),
        (3, "text_chars__bad", 1),
        (3, "abnormal_lab_ratio__bad", 2),
        (3, "hadm_id__duplicate", 2),
    }


def test_profiles_and_bias(spark, ward):
    nulls = {(r["table_name"], r["column_name"]): (r["rows"], r["nulls"]) for r in queries.null_profile(spark, ward).collect()}
    assert nulls["patients", "gender"] == (3, 1) and nulls["admissions", "language"] == (4, 1)
    assert nulls["labevents", "flag"] == (6, 4) and nulls["noteevents", "text"] == (5, 0)
    languages = _by(queries.note_length_by_language(spark, ward), "language")
    assert languages["ENGL"] == {"language": "ENGL", "n": 2, "mean_chars": 80.0, "median_chars": 80.0, "mean_sentences": 2.0}
    assert languages["UNKNOWN"]["n"] == 1
    bias = {(r["analysis"], r["group_value"], r["statistic"]): r["value"] for r in queries.bias_report(spark, ward).collect()}
    assert bias["length_by_gender", "F", "n"] == 2 and bias["length_by_gender", "M", "median"] == 83
    assert bias["abnormal_labs_age_trend", None, "slope"] == pytest.approx(-1 / 20)
    assert bias["age_abnormal_density", "35,1", "n"] == 1


def test_csv_round_trip_equals_the_cohort(spark, ward):
    back, built = (_by(f(spark, ward), "hadm_id") for f in (queries.csv_roundtrip_cohort, queries.build_cohort))
    assert back == built and set(back) == {10, 20, 30, 40}


def test_split_summary_covers_every_admission(spark, ward):
    summary = _by(queries.split_summary(spark, ward), "split")
    assert set(summary) == {"train", "val", "test", "all"}
    assert (summary["all"]["rows"], summary["all"]["patients"]) == (3, 2)
    assert sum(summary[s]["rows"] for s in ("train", "val", "test")) == 3
    assert summary["all"]["adm_means"] == {"adm_EMERGENCY": 0.6667, "adm_ELECTIVE": 0.3333}


def test_exported_files_hold_the_packed_rows(spark, sf_mid):
    packed = _by(queries.notes_to_model_ready(spark, sf_mid), "hadm_id")
    exported = _by(queries.export_model_ready_files(spark, sf_mid), "hadm_id")
    assert packed and set(exported) == set(packed)
    assert all(exported[h]["split"] == packed[h]["split"] for h in packed)


def test_only_needed_tables_and_columns_are_read(spark, ward):
    columns = ["gender", "text_chars"]
    raw = acquire.assemble_cohort(Warehouse(spark, ward), columns=columns)
    rows = clean.clean_rows(raw, columns=columns)
    assert rows.columns == columns
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "itemid" not in plan and "icd9_code" not in plan
    assert sorted(map(tuple, rows.collect())) == [("F", 77), ("F", 92), ("M", 83)]
