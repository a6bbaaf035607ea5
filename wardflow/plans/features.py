"""Feature engineering: numeric note, lab and diagnosis features plus one-hot demographics.

One vocabulary fit (a small aggregation over the five category columns only, so the
text scans are pruned from it) and then one projection over the cleaned cohort that
computes every feature of a row in a single pass over its text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.scalar import abnormal_ratio, parse_code_list
from wardflow.operators.encode import DEMOGRAPHIC_ONE_HOT, Vocabulary, fit_vocabulary
from wardflow.operators.notes import Lexicon, text_features
from wardflow.sources.files import materialize, write_report

BASE_FEATURES = (
    "text_chars",
    "text_tokens",
    "sentences",
    "chars_per_token",
    "long_note_flag",
    "kw_chronic_disease",
    "kw_symptoms",
    "kw_medications",
    "kw_med_suffix_hits",
    "total_labs",
    "abnormal_lab_count",
    "abnormal_lab_ratio",
    "diagnosis_count",
    "diagnosis_unique_count",
    "comorbidity_score",
)
SECTION_FEATURES = ("has_allergies_section", "has_medications_section", "has_brief_hospital_course", "negation_density")
CARRIED = ("marital_status", "age_at_admission", "lab_summary", "top_diagnoses")


def feature_columns(with_sections: bool) -> list[str]:
    return ["subject_id", "hadm_id", *BASE_FEATURES, *(SECTION_FEATURES if with_sections else ()), *CARRIED, "indicators"]


def order_features(df: DataFrame, with_sections: bool) -> DataFrame:
    """Ids, base features, optional section features, carried columns, indicators; text dropped."""
    return df.select(*feature_columns(with_sections))


def engineer_rows(cleaned: DataFrame, lexicon: Lexicon, vocabulary: Vocabulary, with_sections: bool = False) -> DataFrame:
    """Feature rows for a cleaned cohort with a given lexicon and fitted vocabulary (lazy)."""
    if "cleaned_text" not in cleaned.columns:
        raise ValueError("the cleaned cohort must have a cleaned_text column")
    feats = text_features(cleaned, lexicon, "cleaned_text", with_sections=with_sections)
    codes = parse_code_list("top_diagnoses") if "top_diagnoses" in cleaned.columns else None
    feats = feats.select(
        "*",
        abnormal_ratio("abnormal_lab_count", "total_labs").alias("abnormal_lab_ratio"),
        (F.size(codes).cast("bigint") if codes is not None else F.lit(None).cast("bigint")).alias("diagnosis_unique_count"),
        (F.col("diagnosis_count") if "diagnosis_count" in cleaned.columns else F.size(codes)).cast("bigint").alias("comorbidity_score"),
        vocabulary.indicator_map().alias("indicators"),
    )
    return order_features(feats, with_sections)


@dataclass
class FeatureRun:
    features: DataFrame
    vocabulary: Vocabulary
    vocabulary_rows: DataFrame
    path: str


def engineer_features(
    cleaned: DataFrame,
    lexicon_table: DataFrame,
    out_dir: str,
    with_sections: bool = False,
    fit_rows: DataFrame | None = None,
) -> FeatureRun:
    """Run the feature job: fit the vocabulary (on ``fit_rows`` or all rows), write features.

    The fitted vocabulary is recorded under ``out_dir/vocabulary``; the feature table is
    overwritten on rerun.
    """
    lexicon = Lexicon.from_table(lexicon_table)
    vocab_rows = materialize(fit_vocabulary(fit_rows if fit_rows is not None else cleaned), f"{out_dir}/vocabulary")
    vocabulary = Vocabulary.collect(vocab_rows, DEMOGRAPHIC_ONE_HOT)
    name = "features_with_sections" if with_sections else "features"
    path = f"{out_dir}/{name}"
    features = materialize(engineer_rows(cleaned, lexicon, vocabulary, with_sections), path)
    write_report(vocab_rows, f"{out_dir}/reports/vocabulary")
    return FeatureRun(features, vocabulary, vocab_rows, path)
