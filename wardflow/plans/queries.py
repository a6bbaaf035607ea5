"""Named queries over a folder of warehouse tables.

Every function takes ``(spark, data_dir)`` - a session and a folder holding the tables as
``<name>.parquet`` - and returns a DataFrame. Queries that are jobs (they write tables
and reports) write under a fresh folder below the session's ``spark.checkpoint.dir``
and return what they wrote, re-read from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.scalar import abnormal_ratio, coerce_decimal, parse_code_list
from wardflow.functions.text import (
    char_length,
    count_markers,
    count_suffix_tokens,
    count_terms,
    has_any_word,
    normalize_text,
    sentence_count,
    strip_markers,
)
from wardflow.operators import bias, profile, quality, scale, split
from wardflow.operators import cohort as co
from wardflow.operators.encode import DEMOGRAPHIC_ONE_HOT, Vocabulary, decode_one_hot, fit_vocabulary
from wardflow.operators.joins import bounded_broadcast
from wardflow.operators.disparity import age_bracket, group_disparity
from wardflow.operators.integrity import REFERENCE_RULES, UNKNOWN_PATIENT, reference_violations
from wardflow.operators.labs import admission_readings, numeric_readings, outlier_bounds, quarantine_rows
from wardflow.operators.notes import (
    KEYWORD_LEXICONS,
    SECTION_LEXICONS,
    SUFFIX_LEXICON,
    Lexicon,
    negation_columns,
    normalize_notes,
    shape_columns,
)
from wardflow.operators.notes import note_text_features as note_features_of
from wardflow.operators.outcomes import readmissions
from wardflow.operators.release import identifier_residues, mark_releasable
from wardflow.operators.sections import text_sections
from wardflow.plans import acquire, clean, features as feat, model, reuse
from wardflow.session import scratch_dir
from wardflow.sources.files import materialize, read_csv, write_csv, write_report
from wardflow.sources.tables import WAREHOUSE_TABLES, Warehouse


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


def _lexicon(wh: Warehouse) -> Lexicon:
    return Lexicon.from_table(wh.table("note_lexicon"))


# --- notes ---------------------------------------------------------------------------

def discharge_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge summaries that belong to an admission, each note once."""
    return co.discharge_notes(_wh(spark, data_dir).table("noteevents"))


def longest_note_per_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest discharge summary per admission by raw length; ties to the smallest row_id."""
    return co.longest_note_per_admission(_wh(spark, data_dir).table("noteevents"))


def first_n_admissions(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """The ``n`` smallest admission ids after keeping one note per admission."""
    longest = materialize(longest_note_per_admission(spark, data_dir), scratch_dir(spark, "longest_notes") + "/longest")
    return co.limit_cohort(longest, n)


def strip_deid_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note with de-identification markers removed and lengths before and after."""
    notes = _wh(spark, data_dir).table("noteevents", ["row_id", "text"])
    stripped = co.strip_note_markers(co.dedupe_copies(notes))
    return stripped.select("row_id", "cleaned_text", "original_length", "cleaned_length", "markers")


def normalize_note_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note normalised, with characters and whitespace tokens."""
    notes = _wh(spark, data_dir).table("noteevents", ["row_id", "text"])
    return normalize_notes(co.dedupe_copies(notes)).select("row_id", "text_norm", "text_chars", "text_tokens")


def usable_notes(spark: SparkSession, data_dir: str, min_chars: int = 50) -> DataFrame:
    """Discharge notes whose normalised text has at least ``min_chars`` characters."""
    notes = co.discharge_notes(_wh(spark, data_dir).table("noteevents"))
    normed = normalize_notes(notes)
    return normed.where(F.col("text_chars") >= min_chars).select("row_id", "hadm_id", "text_norm", "text_chars", "text_tokens")


def _note_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lexicon]:
    wh = _wh(spark, data_dir)
    return wh.table("noteevents", ["row_id", "text"]), _lexicon(wh)


def sentence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences per note: non-blank pieces between runs of sentence punctuation."""
    notes, _ = _note_rows(spark, data_dir)
    return co.collapse_copies(notes.select("row_id", sentence_count("text").alias("sentences")))


def lexicon_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronic disease, symptom and medication lexicon hits per note."""
    notes, lex = _note_rows(spark, data_dir)
    low = F.lower("text")
    cols = [count_terms(low, lex.get(name)).alias(col) for col, name in KEYWORD_LEXICONS.items()]
    return co.collapse_copies(notes.select("row_id", *cols))


def med_suffix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per note that end with a drug-name suffix."""
    notes, lex = _note_rows(spark, data_dir)
    hits = count_suffix_tokens(F.lower("text"), lex.get(SUFFIX_LEXICON)).alias("kw_med_suffix_hits")
    return co.collapse_copies(notes.select("row_id", hits))


def section_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allergy, medication and brief-hospital-course section flags per note."""
    notes, lex = _note_rows(spark, data_dir)
    low = F.lower("text")
    cols = [has_any_word(low, lex.get(name)).alias(col) for col, name in SECTION_LEXICONS.items()]
    return co.collapse_copies(notes.select("row_id", *cols))


def negation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negation cues per token of each normalised note."""
    notes, lex = _note_rows(spark, data_dir)
    normed = normalize_notes(notes)
    cols = negation_columns(F.lower("text_norm"), F.col("text_tokens"), lex)
    return co.collapse_copies(normed.select("row_id", *cols))


def note_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters per token and long-note flag of each normalised note."""
    notes, _ = _note_rows(spark, data_dir)
    normed = normalize_notes(notes)
    return co.collapse_copies(normed.select("row_id", *shape_columns(F.col("text_chars"), F.col("text_tokens"))))


def note_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All per-note text features over normalised text, one row per note."""
    notes, lex = _note_rows(spark, data_dir)
    return note_features_of(notes, lex)


def note_length_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of normalised note length per category; n, min and max exact."""
    notes = _wh(spark, data_dir).table("noteevents", ["row_id", "category", "text"])
    normed = normalize_notes(notes).select("row_id", "category", "text_chars").distinct()
    q = F.percentile_approx("text_chars", [0.25, 0.5, 0.75], accuracy)
    return normed.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("text_chars").cast("bigint").alias("min"),
        q.alias("q"),
        F.max("text_chars").cast("bigint").alias("max"),
    ).select(
        "category", "n", "min",
        F.col("q")[0].cast("bigint").alias("q1"), F.col("q")[1].cast("bigint").alias("median"), F.col("q")[2].cast("bigint").alias("q3"),
        "max",
    )


def note_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every titled section of each discharge summary, markers removed, as a row of its own."""
    notes = discharge_notes(spark, data_dir).select("row_id", "hadm_id", strip_markers("text").alias("text"))
    return text_sections(notes)


def note_category_funnel(spark: SparkSession, data_dir: str, min_chars: int = 50) -> DataFrame:
    """Notes, usable notes, notes with markers and notes flagged in error, per category as stored.

    Texts are measured before copies are dropped, so only a few flags per note are shuffled.
    """
    notes = _wh(spark, data_dir).table("noteevents", ["row_id", "category", "iserror", "text"])
    flags = {
        "usable_notes": char_length(normalize_text("text")) >= min_chars,
        "with_markers": count_markers("text") > 0,
        "in_error": F.coalesce(F.col("iserror") == 1, F.lit(False)),
    }
    measured = co.dedupe_copies(notes.select("row_id", "category", *[flag.alias(name) for name, flag in flags.items()]))
    return measured.groupBy("category").agg(F.count(F.lit(1)).alias("notes"), *[F.count_if(F.col(name)).alias(name) for name in flags])


# --- labs and diagnoses ----------------------------------------------------------------

def labeled_lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission lab results labelled from the dictionary; unknown items drop out."""
    wh = _wh(spark, data_dir)
    return co.labeled_lab_events(wh.table("labevents"), wh.table("d_labitems"))


def lab_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten distinct test names, abnormal and total result counts per admission."""
    wh = _wh(spark, data_dir)
    return co.lab_rollup(wh.table("labevents"), wh.table("d_labitems"))


def diagnosis_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five distinct codes by priority and the coded-row count per admission."""
    return co.rollup_diagnoses(_wh(spark, data_dir).table("diagnoses_icd"))


def diagnosis_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission's top diagnosis codes as a sorted distinct set and its size."""
    dx = diagnosis_rollup(spark, data_dir)
    codes = parse_code_list("top_diagnoses")
    return dx.select("hadm_id", codes.alias("codes"), F.size(codes).cast("bigint").alias("diagnosis_unique_count"))


def lab_item_abnormal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab item: admission results, abnormal results, abnormal share and admissions."""
    labeled = labeled_lab_events(spark, data_dir)
    return labeled.groupBy("itemid", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("flag") == F.lit(co.ABNORMAL_FLAG)).cast("bigint").alias("abnormal"),
        F.count_distinct("hadm_id").cast("bigint").alias("admissions"),
    ).select("itemid", "label", "events", "abnormal", (F.col("abnormal") / F.col("events")).alias("abnormal_rate"), "admissions")


def coerce_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported lab values parsed as numbers, and whether they agree with ``valuenum``."""
    labs = _wh(spark, data_dir).table("labevents", ["row_id", "value", "valuenum"])
    parsed = labs.select("row_id", "value", coerce_decimal("value").alias("value_num"), "valuenum")
    return co.collapse_copies(parsed.select("row_id", "value", "value_num", F.equal_null("value_num", "valuenum").alias("agrees")))


def lab_value_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of numeric readings per lab item.

    ``percentile_approx`` merges fixed-size sketches map-side, so the item holding a
    tenth of all rows costs no more per task than any other.
    """
    wh = _wh(spark, data_dir)
    labs = co.collapse_copies(wh.table("labevents", ["row_id", "itemid", "valuenum"]).where(F.col("valuenum").isNotNull() & ~F.isnan("valuenum")))
    q = F.percentile_approx("valuenum", [0.05, 0.5, 0.95], accuracy)
    per_item = labs.groupBy("itemid").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    items = bounded_broadcast(wh.table("d_labitems", ["itemid", "label"]))
    return per_item.join(items, "itemid", "left").select(
        "itemid", "label", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p95")
    )


def distinct_keys_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per lab-event month: exact rows and HyperLogLog estimates of patients, admissions, items."""
    labs = co.collapse_copies(_wh(spark, data_dir).table("labevents", ["row_id", "subject_id", "hadm_id", "itemid", "charttime"]))
    month = F.trunc(F.to_date("charttime"), "month")
    return labs.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("subject_id", rsd).cast("bigint").alias("patients"),
        F.approx_count_distinct("hadm_id", rsd).cast("bigint").alias("admissions"),
        F.approx_count_distinct("itemid", rsd).cast("bigint").alias("items"),
    )


def lab_unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab item and reported unit: results, the unit's share of the item's results, units per item.

    Items charted in several units cannot have their values compared directly; this
    finds them. Counts combine map-side, so the item holding a tenth of all results
    reduces to one row per unit before the shuffle; the per-item totals are a second
    small aggregation joined back by item.
    """
    wh = _wh(spark, data_dir)
    labs = co.dedupe_copies(wh.table("labevents", ["row_id", "itemid", "valueuom"]))
    per_unit = labs.groupBy("itemid", "valueuom").agg(F.count(F.lit(1)).cast("bigint").alias("results"))
    per_item = per_unit.groupBy("itemid").agg(
        F.sum("results").alias("item_results"), F.count("valueuom").cast("bigint").alias("units")
    )
    items = bounded_broadcast(wh.table("d_labitems", ["itemid", "label"]))
    return (
        per_unit.join(per_item, "itemid")
        .join(items, "itemid", "left")
        .select("itemid", "label", "valueuom", "results", (F.col("results") / F.col("item_results")).alias("share"), "units")
    )


def lab_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and quarantined lab rows with reasons, written once with a folder for each kind."""
    wh = _wh(spark, data_dir)
    out = scratch_dir(spark, "lab_value_quarantine")
    rows = quarantine_rows(wh.table("labevents"), wh.table("d_labitems"))
    rows.write.partitionBy("quarantined").parquet(f"{out}/labs")
    return spark.read.schema(rows.schema).parquet(f"{out}/labs").select("row_id", "reasons", "quarantined", "repeats")


def lab_value_outliers(spark: SparkSession, data_dir: str, k: float = 5) -> DataFrame:
    """Readings beyond ``k`` median absolute deviations from their item's median (job: writes bounds per item)."""
    wh = _wh(spark, data_dir)
    out = scratch_dir(spark, "lab_value_outliers")
    readings = materialize(numeric_readings(wh.table("labevents"), ["hadm_id", "itemid"]), f"{out}/readings")
    bounds = materialize(outlier_bounds(readings, k), f"{out}/bounds")
    items = bounded_broadcast(wh.table("d_labitems", ["itemid", "label"]))
    outside = (F.col("valuenum") < F.col("lower")) | (F.col("valuenum") > F.col("upper"))
    found = materialize(
        readings.join(bounded_broadcast(bounds), "itemid").where(outside).join(items, "itemid", "left").select(
            "row_id", "hadm_id", "itemid", "label", "valuenum", "median", "mad", "lower", "upper"
        ),
        f"{out}/outliers",
    )
    counted = found.groupBy("itemid").agg(F.count(F.lit(1)).alias("outliers"))
    report = bounds.join(counted, "itemid", "left").withColumn("outliers", F.coalesce("outliers", F.lit(0)))
    write_report(report, f"{out}/reports/items")
    return found


def admission_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last, lowest, highest and mean reading of each lab item per admission."""
    wh = _wh(spark, data_dir)
    return admission_readings(wh.table("labevents"), wh.table("d_labitems"))


# --- demographics ----------------------------------------------------------------------

def readmission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death in hospital, the next stay and readmission within 30 days of each admission."""
    return readmissions(_wh(spark, data_dir).table("admissions"))


def identifier_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each table with unknown or contradicting ids (job: writes every violation)."""
    wh = _wh(spark, data_dir)
    out = scratch_dir(spark, "identifier_integrity")
    keys = {"noteevents": "row_id", "labevents": "row_id", "diagnoses_icd": "row_id", "admissions": "hadm_id"}
    rules = {table: (UNKNOWN_PATIENT,) if table == "admissions" else REFERENCE_RULES for table in keys}
    people, stays = wh.table("patients", ["subject_id"]), wh.table("admissions", ["hadm_id", "subject_id"])
    found, rows = [], []
    for table, key in keys.items():
        ids = wh.table(table, list(dict.fromkeys([key, "subject_id", "hadm_id"])))
        broken = reference_violations(ids, people, stays, key, rules[table])
        found.append(broken.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), "rule"))
        rows.append(ids.agg(F.lit(table).alias("table_name"), F.count_distinct(key).alias("rows")))
    violations = materialize(reduce(DataFrame.unionByName, found), f"{out}/violations")
    counted = violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    every = spark.createDataFrame([(t, r) for t in keys for r in rules[t]], "table_name string, rule string")
    return every.join(reduce(DataFrame.unionByName, rows), "table_name").join(counted, ["table_name", "rule"], "left").select(
        "table_name", "rule", "rows", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def admission_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at admission in calendar years, capped at 89."""
    wh = _wh(spark, data_dir)
    return co.admission_age(wh.table("admissions"), wh.table("patients"))


def admission_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions joined to their patient's demographics, values as stored."""
    wh = _wh(spark, data_dir)
    return co.join_demographics(wh.table("patients"), wh.table("admissions"))


def patient_admission_type_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's most frequent admission type (ties to the smallest value)."""
    adm = _wh(spark, data_dir).table("admissions", ["subject_id", "admission_type"])
    return split.group_mode(adm, "subject_id", "admission_type")


# --- cohort ----------------------------------------------------------------------------

def cohort_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and repeated keys of every join side; fails when a side repeats its key."""
    sides = acquire.cohort_sides(_wh(spark, data_dir))
    out = scratch_dir(spark, "cohort_join_check")
    report = materialize(sides.report(), f"{out}/report")
    co.assert_one_to_one(report)
    return report


def _built_cohort(spark: SparkSession, data_dir: str) -> acquire.CohortBuild:
    return acquire.build_cohort(_wh(spark, data_dir), scratch_dir(spark, "build_cohort"))


def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw cohort row per admission (job: checks, writes the raw cohort)."""
    return _built_cohort(spark, data_dir).cohort


def cohort_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-cohort warnings: rows, columns, empty texts, duplicate admissions."""
    return quality.cohort_checks(acquire.assemble_cohort(_wh(spark, data_dir)))


def cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the cohort has labs, diagnoses and demographics; mean note lengths."""
    c = acquire.assemble_cohort(_wh(spark, data_dir))
    n = F.count(F.lit(1))
    return c.agg(
        n.cast("bigint").alias("admissions"),
        F.count_distinct("subject_id").cast("bigint").alias("patients"),
        F.count("total_labs").cast("bigint").alias("with_labs"),
        F.count("diagnosis_count").cast("bigint").alias("with_diagnoses"),
        F.try_divide(F.count("total_labs").cast("double"), n.cast("double")).alias("lab_coverage"),
        F.avg("original_length").alias("mean_original_length"),
        F.avg("cleaned_length").alias("mean_cleaned_length"),
    )


def cohort_scoped_labs(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """Lab and diagnosis rollups for the first ``n`` admissions only.

    The cohort has at most ``n`` ids, so it is broadcast into semi-joins that cut the lab
    and diagnosis tables down before they are aggregated.
    """
    wh = _wh(spark, data_dir)
    ids = F.broadcast(first_n_admissions(spark, data_dir, n).select("hadm_id"))
    labs = wh.table("labevents").join(ids, "hadm_id", "left_semi")
    dx = wh.table("diagnoses_icd").join(ids, "hadm_id", "left_semi")
    lab = co.lab_rollup(labs, wh.table("d_labitems"))
    dxr = co.rollup_diagnoses(dx)
    return ids.join(lab, "hadm_id", "left").join(dxr, "hadm_id", "left").select(
        "hadm_id", "lab_summary", "abnormal_lab_count", "total_labs", "top_diagnoses", "diagnosis_count"
    )


def csv_roundtrip_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw cohort written as fully quoted CSV and read back with declared types."""
    built = _built_cohort(spark, data_dir)
    path = scratch_dir(spark, "csv_roundtrip") + "/raw_cohort_csv"
    write_csv(built.cohort, path, quote_all=True)
    return read_csv(spark, path, built.cohort.schema)


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and quartiles of the raw cohort's numeric columns."""
    cols = ["original_length", "cleaned_length", "age_at_admission", "abnormal_lab_count", "total_labs", "diagnosis_count"]
    return profile.describe_numeric(acquire.assemble_cohort(_wh(spark, data_dir)), cols)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and null count of every column of the six warehouse tables."""
    wh = _wh(spark, data_dir)
    parts = [profile.null_profile(wh.table(t), t) for t in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


KEY_COLUMNS = (
    ("patients", "subject_id"),
    ("admissions", "hadm_id"),
    ("noteevents", "row_id"),
    ("labevents", "row_id"),
    ("d_labitems", "itemid"),
    ("diagnoses_icd", "row_id"),
)


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and surplus duplicates of each table's identifying column."""
    wh = _wh(spark, data_dir)
    parts = [profile.key_profile(wh.table(t, [k]), t, k) for t, k in KEY_COLUMNS]
    parts.append(profile.key_profile(co.discharge_notes(wh.table("noteevents")).select("hadm_id"), "noteevents", "hadm_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- cleaning --------------------------------------------------------------------------

def _cleaned(spark: SparkSession, data_dir: str, columns: Sequence[str] = clean.CLEANED_COLUMNS) -> DataFrame:
    """Columns of the cleaned cohort, computed once and read back, for queries that scan them many times."""
    rows = clean.clean_rows(acquire.assemble_cohort(_wh(spark, data_dir), columns=columns), columns=columns)
    return materialize(rows, scratch_dir(spark, "cleaned") + "/cleaned_cohort")


def clean_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned cohort (job: funnel, checks, writes the raw and cleaned tables)."""
    built = _built_cohort(spark, data_dir)
    out = built.path.rsplit("/", 1)[0]
    return clean.clean_cohort(built.cohort, out).cleaned


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before cleaning, dropped as short, dropped as duplicate, and kept."""
    return clean.cleaning_funnel(acquire.assemble_cohort(_wh(spark, data_dir)))


def cleaned_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity checks of the cleaned cohort."""
    columns = ["hadm_id", "age_at_admission", "text_chars", "text_tokens", "lab_summary"]
    return quality.cleaned_checks(_cleaned(spark, data_dir, columns))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of each categorical column of the cleaned cohort, most frequent first."""
    cols = ["gender", "ethnicity", "insurance", "language", "marital_status", "admission_type"]
    return profile.value_counts(_cleaned(spark, data_dir, cols), cols)


def abnormal_lab_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cleaned admission's lab results flagged abnormal, in [0, 1]."""
    cleaned = _cleaned(spark, data_dir, ["hadm_id", "abnormal_lab_count", "total_labs"])
    return cleaned.select("hadm_id", abnormal_ratio("abnormal_lab_count", "total_labs").alias("abnormal_lab_ratio"))


# --- encoding and features -------------------------------------------------------------

def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted one-hot vocabulary of the five demographic columns."""
    return fit_vocabulary(_cleaned(spark, data_dir, [s.column for s in DEMOGRAPHIC_ONE_HOT]))


def _vocabulary(cleaned: DataFrame) -> Vocabulary:
    return Vocabulary.collect(fit_vocabulary(cleaned), DEMOGRAPHIC_ONE_HOT)


def one_hot_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of each cleaned admission over the fitted vocabulary."""
    cleaned = _cleaned(spark, data_dir, ["hadm_id", *[s.column for s in DEMOGRAPHIC_ONE_HOT]])
    return cleaned.select("hadm_id", _vocabulary(cleaned).indicator_map().alias("indicators"))


def decode_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission type recovered from the ``adm`` indicators."""
    return one_hot_demographics(spark, data_dir).select("hadm_id", decode_one_hot("indicators", "adm").alias("admission_type_code"))


def _features(spark: SparkSession, data_dir: str, with_sections: bool) -> DataFrame:
    """The feature rows, computed once and read back."""
    wh = _wh(spark, data_dir)
    cleaned = _cleaned(spark, data_dir)
    rows = feat.engineer_rows(cleaned, _lexicon(wh), _vocabulary(cleaned), with_sections)
    return materialize(rows, scratch_dir(spark, "features") + "/features")


def _feature_job(spark: SparkSession, data_dir: str, with_sections: bool) -> feat.FeatureRun:
    wh = _wh(spark, data_dir)
    built = acquire.build_cohort(wh, scratch_dir(spark, "features"))
    out = built.path.rsplit("/", 1)[0]
    cleaned = clean.clean_cohort(built.cohort, out).cleaned
    return feat.engineer_features(cleaned, wh.table("note_lexicon"), out, with_sections)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features and indicators per cleaned admission (job: writes features, vocabulary)."""
    return _feature_job(spark, data_dir, False).features


def engineer_features_with_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features plus section flags and negation density (job: writes features, vocabulary)."""
    return _feature_job(spark, data_dir, True).features


def note_length_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note length and sentence count per admission language among usable cleaned notes."""
    raw = acquire.assemble_cohort(_wh(spark, data_dir), columns=["language", "cleaned_text", "text_chars"])
    cleaned = clean.clean_rows(raw, columns=["language", "cleaned_text", "text_chars"])
    measured = cleaned.select("language", "text_chars", sentence_count("cleaned_text").alias("sentences"))
    return measured.groupBy("language").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("text_chars").alias("mean_chars"),
        F.percentile(F.col("text_chars").cast("double"), 0.5).alias("median_chars"),
        F.avg("sentences").alias("mean_sentences"),
    )


def feature_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features in their fixed order.

    Only the category columns are computed, for the vocabulary; of the features themselves
    the schema is enough.
    """
    wh = _wh(spark, data_dir)
    vocab = _vocabulary(_cleaned(spark, data_dir, [s.column for s in DEMOGRAPHIC_ONE_HOT]))
    feats = feat.engineer_rows(clean.clean_rows(acquire.assemble_cohort(wh)), _lexicon(wh), vocab, True)
    order = model.model_feature_order(feats, vocab)
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(order)], "position int, feature string")


def _fitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, scale.ScalerStats]:
    feats = _features(spark, data_dir, True)
    return feats, scale.fit_scaler(feats, scale.numeric_features(feats), model.vocabulary_from_features(feats).indicators())


def feature_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of every model feature over all feature rows."""
    feats, stats = _fitted(spark, data_dir)
    return scale.stats_table(feats, stats)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model feature of every row standardised with the fitted statistics (long form)."""
    feats, stats = _fitted(spark, data_dir)
    return scale.standardized_long(feats, stats)


# --- validation ------------------------------------------------------------------------

def feature_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bound, null or non-numeric values of each range-checked feature."""
    return quality.range_check(_features(spark, data_dir, True))


def one_hot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator names and null or non-0/1 cells per prefix."""
    return quality.one_hot_check(_features(spark, data_dir, True))


def feature_row_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows that break a rule, one row per admission and issue."""
    return quality.row_issues(_features(spark, data_dir, True))


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of the feature table (job: writes report JSON and row issues)."""
    run = _feature_job(spark, data_dir, True)
    out = run.path.rsplit("/", 1)[0]
    return model.validate_features(run.features, out, strict=False).report


# --- bias ------------------------------------------------------------------------------

AGE_AND_LABS = ("age_at_admission", "abnormal_lab_count")


def note_length_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of cleaned note length by gender."""
    return bias.group_box_stats(_cleaned(spark, data_dir, ["gender", "text_chars"]), "gender", "text_chars")


def deidentified_release(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cleaned admissions that can be released, and why others can't (job: writes the released table).

    The released table has ten-year age bands for exact ages, and no ids, insurance or marital status.
    """
    band = (F.floor(F.col("age_at_admission") / 10) * 10).cast("bigint")
    cleaned = _cleaned(spark, data_dir).withColumns(
        {"age_band": band, "residues": identifier_residues(F.col("cleaned_text"))}
    )
    attributes = ["gender", "ethnicity", "language", "age_band"]
    out = scratch_dir(spark, "deidentified_release")
    marked = mark_releasable(cleaned.select("hadm_id", "subject_id", "residues", *attributes), attributes, k)
    marked = materialize(
        marked.select("hadm_id", "subject_id", "residues", "age_band", "patients", "released"), f"{out}/decisions"
    )
    hidden = ["subject_id", "hadm_id", "age_at_admission", "insurance", "marital_status", "residues"]
    released = cleaned.join(marked.where("released").select("hadm_id"), "hadm_id", "left_semi").drop(*hidden)
    released.write.parquet(f"{out}/released")
    return marked


def top_ethnicity_rows(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cleaned admissions whose ethnicity is among the ``k`` most frequent, with its rank."""
    rows = bias.top_group_rows(_cleaned(spark, data_dir, ["hadm_id", "ethnicity", "text_chars"]), "ethnicity", k, "eth_rank")
    return rows.select("hadm_id", "ethnicity", "eth_rank", "text_chars")


def note_length_by_top_ethnicity(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Box statistics of cleaned note length for the ``k`` largest ethnic groups."""
    cleaned = _cleaned(spark, data_dir, ["ethnicity", "text_chars"])
    return bias.top_group_box_stats(cleaned, "ethnicity", "text_chars", k, "eth_rank")


def abnormal_labs_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of abnormal lab count on age, with standard errors."""
    return bias.linear_trend(_cleaned(spark, data_dir, AGE_AND_LABS), *AGE_AND_LABS)


def age_abnormal_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned admissions at each (age, abnormal lab count) point."""
    return bias.scatter_density(_cleaned(spark, data_dir, AGE_AND_LABS), *AGE_AND_LABS)


def bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bias tables over the cleaned cohort as one long table."""
    return model.bias_report(_cleaned(spark, data_dir, ["gender", "ethnicity", "text_chars", *AGE_AND_LABS]))


def documentation_disparity(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Spread of note length and lab testing across groups of patients, with p-values.

    Ethnicity has the ``k`` most frequent groups only, and insurance ignores case and outer
    white space.
    """
    measures = ["text_chars", "total_labs", "abnormal_lab_count"]
    cleaned = _cleaned(spark, data_dir, ["gender", "ethnicity", "insurance", "age_at_admission", *measures])
    largest = F.broadcast(profile.top_values(cleaned, "ethnicity", k).select(F.col("ethnicity").alias("large_group")))
    groups = cleaned.join(largest, F.col("ethnicity") == F.col("large_group"), "left").select(
        "gender",
        F.col("large_group").alias("ethnicity"),
        F.lower(normalize_text("insurance")).alias("insurance"),
        age_bracket("age_at_admission").alias("age_bracket"),
        *measures,
    )
    return group_disparity(groups, ["gender", "ethnicity", "insurance", "age_bracket"], measures)


# --- split and pack ----------------------------------------------------------------------

def _split_job(spark: SparkSession, data_dir: str, stratified: bool) -> tuple[feat.FeatureRun, model.SplitRun, str]:
    run = _feature_job(spark, data_dir, True)
    out = run.path.rsplit("/", 1)[0]
    labels = None
    if stratified:
        labels = patient_admission_type_mode(spark, data_dir).select("subject_id", "label")
    return run, model.split_dataset(run.features, out, labels=labels), out


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, val and test by patient with fixed sizes (job: writes splits and report)."""
    _, s, _ = _split_job(spark, data_dir, False)
    return s.assigned.select("hadm_id", "subject_id", "split")


def stratified_patient_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient split keeping admission-type label shares alike (job: writes splits)."""
    _, s, _ = _split_job(spark, data_dir, True)
    return s.assigned.select("hadm_id", "subject_id", "label", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, patients and admission-type indicator means per split and overall."""
    _, s, _ = _split_job(spark, data_dir, False)
    return s.report


def _pack_job(spark: SparkSession, data_dir: str) -> model.PackRun:
    run, s, out = _split_job(spark, data_dir, False)
    texts = spark.read.parquet(f"{out}/cleaned_cohort").select("hadm_id", "cleaned_text")
    return model.pack_dataset(s.assigned, texts, out)


def pack_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text attached and every feature standardised with train-only statistics (job)."""
    return _pack_job(spark, data_dir).packed


def export_model_ready_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed splits as CSV and Parquet plus JSON reports; returns the CSV read back."""
    run = _pack_job(spark, data_dir)
    parts = [read_csv(spark, run.paths[f"csv_{name}"], run.csv_schema) for name in split.SPLITS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stratified_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised CSV files per split, stratified by the admission types that the indicators tell."""
    run = _feature_job(spark, data_dir, True)
    out = run.path.rsplit("/", 1)[0]
    assigned = model.split_dataset(run.features, out, stratify=True).assigned
    texts = spark.read.parquet(f"{out}/cleaned_cohort").select("hadm_id", "cleaned_text")
    return model.read_model_csv(spark, model.pack_dataset(assigned, texts, out))


def pack_new_admissions(spark: SparkSession, data_dir: str, cutoff: str = "2140-01-01") -> DataFrame:
    """Features of admissions from ``cutoff`` on, with vocabulary and scaler saved from earlier ones."""
    wh = _wh(spark, data_dir)
    out = scratch_dir(spark, "pack_new_admissions")
    cleaned = _cleaned(spark, data_dir, [*clean.CLEANED_COLUMNS, "admittime"])
    earlier = F.col("admittime") < F.lit(cutoff).cast("timestamp_ntz")
    reuse.fit_features(cleaned.where(earlier), _lexicon(wh), f"{out}/fitted")
    return reuse.pack_admissions(cleaned.where(~earlier), _lexicon(wh), reuse.load_features(spark, f"{out}/fitted"))


def notes_to_model_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: acquisition, cleaning, features, validation, bias, split and packing."""
    run, s, out = _split_job(spark, data_dir, False)
    model.validate_features(run.features, out, strict=True)
    cleaned = spark.read.parquet(f"{out}/cleaned_cohort")
    write_report(model.bias_report(cleaned), f"{out}/reports/bias")
    texts = cleaned.select("hadm_id", "cleaned_text")
    return model.pack_dataset(s.assigned, texts, out).packed
