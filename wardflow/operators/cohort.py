"""Cohort assembly: note selection, demographics, lab and diagnosis rollups, guarded joins.

All operators are ``DataFrame -> DataFrame`` and lazy. Aggregations are written so that
Spark can combine map-side before shuffling (per-key maxima instead of windows, two-level
rollups), which keeps a hot key - one admission or lab item holding a large share of the
rows - from landing whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.scalar import age_at_event
from wardflow.functions.text import char_length, count_markers, strip_markers
from wardflow.operators.joins import bounded_broadcast

DISCHARGE_CATEGORY = "Discharge summary"
ABNORMAL_FLAG = "abnormal"


class JoinCardinalityError(ValueError):
    """Raised when a side of a one-to-one join repeats its key."""


def dedupe_copies(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Keep one row per ``key`` when rows sharing it are exact copies.

    Copies agree in every column, so a plain ``distinct`` over the selected columns keeps
    exactly one row per ``key``. It plans as a hash aggregate with no buffers (unlike
    ``dropDuplicates``, whose ``first()`` buffers force a sort-based aggregate for string
    columns) and combines map-side, so even a huge group of copies shuffles at most one
    row per input partition. ``key`` documents the identifying column.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column")
    return df.distinct()


_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def collapse_copies(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per ``key`` for rows that are copies of each other, keeping column order.

    When every other column is fixed-width (numbers, flags, dates), a grouped minimum per
    ``key`` recovers the row with a single-key hash aggregate; otherwise this falls back
    to :func:`dedupe_copies`.
    """
    others = [f for f in df.schema.fields if f.name != key]
    if all(isinstance(f.dataType, _FIXED_WIDTH) for f in others):
        return df.groupBy(key).agg(*[F.min(f.name).alias(f.name) for f in others]).select(*df.columns)
    return dedupe_copies(df, key)


def filter_category(df: DataFrame, value: str = DISCHARGE_CATEGORY, col: str = "category") -> DataFrame:
    """Rows whose category equals ``value`` exactly (case and spaces count)."""
    return df.where(F.col(col) == F.lit(value))


def discharge_notes(notes: DataFrame, category: str = DISCHARGE_CATEGORY) -> DataFrame:
    """Discharge summaries that belong to an admission, one row per ``row_id``."""
    kept = filter_category(notes, category).where(F.col("hadm_id").isNotNull())
    return dedupe_copies(kept.select("row_id", "subject_id", "hadm_id", "charttime", "text"))


def longest_per_key(
    df: DataFrame,
    key: str = "hadm_id",
    text: str = "text",
    tie_break: str = "row_id",
    carry: Sequence[str] = ("row_id", "subject_id"),
    keep_text: bool = True,
) -> DataFrame:
    """One row per ``key``: the longest ``text`` in code points, ties to the smallest ``tie_break``.

    Null text ranks below every non-null text (including the empty one). Written as a
    grouped ``max`` over a struct so Spark keeps only the current winner per key on the
    map side; a key with very many rows never reaches one task whole. Returns ``key``,
    the ``carry`` columns, ``original_length`` and, with ``keep_text``, ``text``; without
    it no text is shuffled.
    """
    kept_text = [text] if keep_text else []
    rank = F.struct(
        F.coalesce(char_length(text), F.lit(-1)).alias("len"),
        (-F.col(tie_break)).alias("neg_tie"),
        *[F.col(c).alias(c) for c in dict.fromkeys([*carry, *kept_text])],
    )
    best = df.groupBy(key).agg(F.max(rank).alias("best"))
    return best.select(
        key,
        *[F.col(f"best.{c}").alias(c) for c in carry],
        F.when(F.col("best.len") >= 0, F.col("best.len")).alias("original_length"),
        *[F.col(f"best.{c}").alias(c) for c in kept_text],
    )


def longest_note_per_admission(notes: DataFrame) -> DataFrame:
    """Longest discharge summary per admission: ``hadm_id, row_id, subject_id, original_length``.

    Copies of a note cannot change the maximum, so no dedupe runs before it.
    """
    kept = filter_category(notes).where(F.col("hadm_id").isNotNull())
    best = longest_per_key(kept.select("row_id", "subject_id", "hadm_id", "text"), keep_text=False)
    return best.select("hadm_id", "row_id", "subject_id", "original_length")


def limit_cohort(df: DataFrame, n: int = 5000, key: str = "hadm_id") -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (all rows if fewer); not a random sample.

    Spark plans ``orderBy().limit()`` as a top-n per partition and a merge of those, so no
    task holds more than ``n`` rows of each partition.
    """
    return df.orderBy(F.col(key).asc()).limit(n)


def drop_sensitive(df: DataFrame, cols: Sequence[str] = ("dob", "charttime")) -> DataFrame:
    """Drop identifying or unneeded columns (birth date, note chart time) if present."""
    return df.drop(*[c for c in cols if c in df.columns])


def attach_text(features: DataFrame, texts: DataFrame, key: str = "hadm_id", text: str = "cleaned_text") -> DataFrame:
    """Left-join each row's text by ``key``; rows without a text keep a null."""
    return features.join(texts.select(key, text), key, "left")


def strip_note_markers(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``cleaned_text``, ``original_length``, ``cleaned_length`` and ``markers``."""
    cleaned = strip_markers(text)
    return df.select(
        "*",
        cleaned.alias("cleaned_text"),
        char_length(text).alias("original_length"),
        char_length(cleaned).alias("cleaned_length"),
        count_markers(text).alias("markers"),
    )


def admission_age(admissions: DataFrame, patients: DataFrame, cap: int = 89) -> DataFrame:
    """Each admission's patient age in calendar years, capped at ``cap``."""
    joined = admissions.select("hadm_id", "subject_id", "admittime").join(
        patients.select("subject_id", "dob"), "subject_id", "inner"
    )
    return joined.select("hadm_id", "subject_id", age_at_event("dob", "admittime", cap).alias("age_at_admission"))


DEMOGRAPHIC_COLUMNS = (
    "subject_id",
    "hadm_id",
    "gender",
    "ethnicity",
    "insurance",
    "language",
    "marital_status",
    "admission_type",
    "admittime",
    "age_at_admission",
)


def join_demographics(patients: DataFrame, admissions: DataFrame, cap: int = 89) -> DataFrame:
    """Admissions joined to their patient: demographic and admission attributes, values as stored."""
    adm = admissions.select(
        "hadm_id", "subject_id", "ethnicity", "insurance", "language", "marital_status",
        "admission_type", "admittime",
    )
    pat = patients.select("subject_id", "gender", "dob")
    joined = adm.join(pat, "subject_id", "inner")
    return joined.select(
        *[c for c in DEMOGRAPHIC_COLUMNS if c != "age_at_admission"],
        age_at_event("dob", "admittime", cap).alias("age_at_admission"),
    ).select(*DEMOGRAPHIC_COLUMNS)


def join_dictionary(events: DataFrame, items: DataFrame, key: str = "itemid") -> DataFrame:
    """Label events from a dictionary; events of unknown items drop out.

    The dictionary is a lookup table of hundreds of rows; after a size check it is
    broadcast, so the large event side is never shuffled for this join.
    """
    return events.join(bounded_broadcast(items.select(key, "label")), key, "inner")


def labeled_lab_events(labs: DataFrame, items: DataFrame) -> DataFrame:
    """Admission lab results of known items with their dictionary label, one row per ``row_id``."""
    events = labs.where(F.col("hadm_id").isNotNull()).select(
        "row_id", "hadm_id", "itemid", "value", "valueuom", "flag", "charttime"
    )
    labeled = join_dictionary(dedupe_copies(events), items)
    return labeled.select("row_id", "hadm_id", "itemid", "label", "value", "valueuom", "flag", "charttime")


def first_n_joined(per_value: DataFrame, key: str, order: str, value: str, n: int, sep: str, sums: Sequence[str] = ()) -> DataFrame:
    """Per ``key``: the first ``n`` values by ``order`` joined by ``sep``, plus totals of ``sums``.

    ``per_value`` holds one row per (key, value). A window over each key's values keeps
    the list of the last ``n`` values up to each row; at position ``min(n, values)`` that
    list is exactly the first values, so no grouped ``collect_list`` is needed and no
    list grows beyond ``n``. Each window partition holds one key's distinct values, a set
    bounded by the value dictionary.
    """
    w = Window.partitionBy(key).orderBy(order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = per_value.select(
        key,
        F.row_number().over(w).alias("_pos"),
        F.collect_list(value).over(w.rowsBetween(-(n - 1), Window.currentRow)).alias("_values"),
        F.count(F.lit(1)).over(whole).alias("_count"),
        *[F.sum(c).over(whole).cast("bigint").alias(c) for c in sums],
    )
    last = ranked.where(F.col("_pos") == F.least(F.lit(n), F.col("_count")))
    return last.select(key, F.array_join("_values", sep).alias("_joined"), *sums)


def _is_abnormal() -> Column:
    """1 for results flagged abnormal, 0 for all others, those without a flag included."""
    return F.coalesce(F.col("flag") == F.lit(ABNORMAL_FLAG), F.lit(False)).cast("int")


def lab_events_per_row(labs: DataFrame) -> DataFrame:
    """Admission lab results, one row per ``row_id``, keeping only what the rollup uses.

    Events are dealt by admission once; removing copies (which agree in every column) and
    all later steps per admission reuse that partitioning.
    """
    return (
        labs.where(F.col("hadm_id").isNotNull())
        .select("hadm_id", "row_id", "itemid", "charttime", "flag")
        .repartition("hadm_id")
        .groupBy("hadm_id", "row_id")
        .agg(
            F.min("itemid").alias("itemid"),
            F.min("charttime").alias("charttime"),
            F.max(_is_abnormal()).alias("abnormal"),
        )
    )


def rollup_labs(labeled: DataFrame, n: int = 10, key: str = "hadm_id") -> DataFrame:
    """Per admission: first ``n`` distinct labels, abnormal count and total count.

    ``labeled`` has one row per result with ``label``, ``charttime``, ``itemid``,
    ``row_id`` and either ``flag`` or a 0/1 ``abnormal``. Labels are ordered by each
    label's earliest event (``charttime``, then ``itemid``, then ``row_id``). The first
    level aggregates by (admission, label) with map-side combining; the second level
    is a window over each admission's labels.
    """
    abnormal = F.col("abnormal") if "abnormal" in labeled.columns else _is_abnormal()
    per_label = labeled.groupBy(key, "label").agg(
        F.min(F.struct("charttime", "itemid", "row_id")).alias("first"),
        F.count(F.lit(1)).alias("total_labs"),
        F.sum(abnormal).alias("abnormal_lab_count"),
    )
    out = first_n_joined(per_label, key, "first", "label", n, "; ", ["abnormal_lab_count", "total_labs"])
    return out.select(key, F.col("_joined").alias("lab_summary"), "abnormal_lab_count", "total_labs")


def lab_rollup(labs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Lab rollup straight from the lab and dictionary tables."""
    return rollup_labs(join_dictionary(lab_events_per_row(labs), items), n)


def rollup_diagnoses(diagnoses: DataFrame, n: int = 5, key: str = "hadm_id") -> DataFrame:
    """Per admission: first ``n`` distinct codes by priority and the count of coded rows.

    Codes keep their stored form (leading zeros and spaces); they are ordered by each
    code's smallest ``seq_num`` (null last), then by code. ``diagnosis_count`` counts rows
    with a ``seq_num``, a code listed twice counting twice. An admission whose codes are
    all null gets the empty string.
    """
    dx = dedupe_copies(diagnoses.select("row_id", key, "seq_num", "icd9_code"))
    big = F.lit(9223372036854775807)
    per_code = dx.groupBy(key, "icd9_code").agg(
        F.coalesce(F.min("seq_num"), big).alias("first_seq"),
        F.count("seq_num").alias("diagnosis_count"),
    )
    counts = per_code.groupBy(key).agg(F.sum("diagnosis_count").cast("bigint").alias("diagnosis_count"))
    coded = per_code.where(F.col("icd9_code").isNotNull()).withColumn("order", F.struct("first_seq", "icd9_code"))
    tops = first_n_joined(coded, key, "order", "icd9_code", n, ", ")
    return counts.join(tops, key, "left").select(
        key, F.coalesce(F.col("_joined"), F.lit("")).alias("top_diagnoses"), "diagnosis_count"
    )


def scope_to_cohort(df: DataFrame, cohort: DataFrame, key: str = "hadm_id") -> DataFrame:
    """Rows whose ``key`` is in the cohort, as a semi-join (the ids never leave the cluster)."""
    return df.join(cohort.select(key).distinct(), key, "left_semi")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows`` and ``repeated_keys`` (key values occurring more than once, null keys ignored).

    A single grouped count per key (combined map-side) followed by a global sum, so the
    check costs one pass over the side.
    """
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if((F.col("n") > 1) & ~any_null).cast("bigint").alias("repeated_keys"),
    )


def join_sides_report(sides: Sequence[tuple[str, Sequence[str], DataFrame]]) -> DataFrame:
    """``side, key_columns, rows, repeated_keys, ok`` for each named join side."""
    parts = [
        repeated_keys(df, keys).select(
            F.lit(name).alias("side"), F.lit(",".join(keys)).alias("key_columns"), "rows", "repeated_keys"
        )
        for name, keys, df in sides
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", F.col("repeated_keys") == 0)


def raise_on_repeated_keys(rows: Sequence[dict]) -> None:
    """Raise :class:`JoinCardinalityError` if a row of a join-side report is not ok."""
    bad = [r for r in rows if not r["ok"]]
    if bad:
        desc = ", ".join(f"{r['side']} ({r['key_columns']}): {r['repeated_keys']} repeated" for r in bad)
        raise JoinCardinalityError(f"one-to-one join violated: {desc}")


def assert_one_to_one(report: DataFrame) -> list[dict]:
    """Collect a (small) join-side report and raise if any side repeats a key."""
    rows = [r.asDict() for r in report.collect()]
    raise_on_repeated_keys(rows)
    return rows


def join_one_to_one(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join after checking that neither side repeats a key; raises :class:`JoinCardinalityError`."""
    assert_one_to_one(join_sides_report([("left", list(on), left), ("right", list(on), right)]))
    return left.join(right, list(on), how)
