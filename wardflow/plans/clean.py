"""Cleaning: normalise note text, drop short notes, one row per admission, 17 fixed columns.

The funnel (rows before, dropped as short, dropped as duplicate, kept) is counted per
admission on the raw cohort, the checks on the cleaned table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.scalar import coerce_integer
from wardflow.functions.text import char_length, normalize_text, normalized_token_count
from wardflow.operators.quality import cleaned_checks
from wardflow.sources.files import materialize, write_and_read_report

CLEANED_COLUMNS = (
    "subject_id",
    "hadm_id",
    "gender",
    "ethnicity",
    "insurance",
    "language",
    "marital_status",
    "admission_type",
    "age_at_admission",
    "cleaned_text",
    "text_chars",
    "text_tokens",
    "lab_summary",
    "total_labs",
    "abnormal_lab_count",
    "diagnosis_count",
    "top_diagnoses",
)

INTEGER_COLUMNS = ("subject_id", "hadm_id", "age_at_admission", "total_labs", "abnormal_lab_count", "diagnosis_count", "text_chars", "text_tokens")
MIN_CHARS = 50


def normalize_cohort_text(raw: DataFrame, text: str = "cleaned_text") -> DataFrame:
    """Replace ``text`` by its normalised form and add ``text_chars`` and ``text_tokens``."""
    normed = raw.withColumn(text, normalize_text(text))
    return normed.withColumn("text_chars", char_length(text)).withColumn("text_tokens", normalized_token_count(text))


def filter_short_text(df: DataFrame, min_chars: int = MIN_CHARS, chars: str = "text_chars") -> DataFrame:
    """Rows with at least ``min_chars`` characters of normalised text."""
    return df.where(F.col(chars) >= min_chars)


def dedupe_first(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """First row per ``key`` by ``order_by`` (ascending), as a grouped minimum over a struct.

    Unlike ``dropDuplicates`` the kept row is fixed by the order; unlike a window the
    grouped minimum is combined map-side, so a key with many copies stays cheap.
    """
    others = [c for c in df.columns if c != key and c not in order_by]
    best = df.groupBy(key).agg(F.min(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in others])).alias("b"))
    return best.select(key, *[F.col(f"b.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def conform_schema(df: DataFrame, columns: Sequence[str] = CLEANED_COLUMNS) -> DataFrame:
    """Select ``columns`` in order, skipping absent ones."""
    return df.select(*[c for c in columns if c in df.columns])


def coerce_numeric(df: DataFrame, columns: Sequence[str] = INTEGER_COLUMNS) -> DataFrame:
    """Integer columns as ``bigint``; unparseable values become null.

    Columns already stored as integers are only widened, so large ids keep every digit.
    """
    def fix(f: T.StructField) -> F.Column:
        if f.name not in columns:
            return F.col(f.name)
        if isinstance(f.dataType, T.IntegralType):
            return F.col(f.name).cast("bigint").alias(f.name)
        return coerce_integer(f.name).alias(f.name)

    return df.select(*[fix(f) for f in df.schema.fields])


def fill_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls (and NaN in floating columns) of the given columns by their defaults.

    Columns that are absent are skipped.
    """
    cols = []
    for f in df.schema.fields:
        if f.name in defaults:
            c = F.col(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                c = F.when(F.isnan(c), None).otherwise(c)
            cols.append(F.coalesce(c, F.lit(defaults[f.name]).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def fill_language(df: DataFrame, value: str = "UNKNOWN") -> DataFrame:
    """Missing admission language becomes ``value``; other columns keep their nulls."""
    return fill_missing(df, {"language": value})


def clean_rows(raw: DataFrame, min_chars: int = MIN_CHARS, columns: Sequence[str] = CLEANED_COLUMNS) -> DataFrame:
    """The cleaned cohort, or some of its ``columns``, as a lazy DataFrame."""
    kept = filter_short_text(normalize_cohort_text(raw), min_chars)
    if "cleaned_text" not in columns:
        kept = kept.drop("cleaned_text")
    kept = dedupe_first(kept, "hadm_id", ["subject_id"])
    return fill_language(coerce_numeric(conform_schema(kept, columns)))


def cleaning_funnel(raw: DataFrame, min_chars: int = MIN_CHARS, key: str = "hadm_id") -> DataFrame:
    """One row: ``rows_before, dropped_short, dropped_duplicate, rows_after``; the length filter runs first."""
    chars = char_length(normalize_text("cleaned_text"))
    long_enough = chars >= min_chars
    per_key = raw.select(key, long_enough.alias("ok")).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ok").alias("kept")
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(F.col("n") - F.col("kept")), F.lit(0)).cast("bigint").alias("dropped_short"),
        F.coalesce(F.sum(F.greatest(F.col("kept") - 1, F.lit(0))), F.lit(0)).cast("bigint").alias("dropped_duplicate"),
        F.coalesce(F.sum(F.least(F.col("kept"), F.lit(1))), F.lit(0)).cast("bigint").alias("rows_after"),
    )


@dataclass
class CleanRun:
    cleaned: DataFrame
    funnel: dict
    checks: list[dict]
    path: str


def clean_cohort(raw: DataFrame, out_dir: str, min_chars: int = MIN_CHARS) -> CleanRun:
    """Run the cleaning job: funnel, cleaned table (overwritten on rerun) and checks report."""
    funnel = write_and_read_report(cleaning_funnel(raw, min_chars), f"{out_dir}/reports/cleaning_funnel")[0]
    cleaned = clean_rows(raw, min_chars)
    path = f"{out_dir}/cleaned_cohort"
    cleaned = materialize(cleaned, path)
    checks = write_and_read_report(cleaned_checks(cleaned), f"{out_dir}/reports/cleaned_checks")
    return CleanRun(cleaned, funnel, checks, path)
