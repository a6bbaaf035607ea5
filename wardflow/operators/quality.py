"""Data-quality checks. Each returns a small report table computed in one aggregation.

Reports are built by aggregating once over the input and unpivoting the single result
row, so a check costs one pass no matter how many columns it looks at.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _unpivot_one_row(one_row: DataFrame, names: Sequence[str], name_col: str, value_col: str, value_type: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(n).cast(value_type).alias(value_col)) for n in names])
    return one_row.select(F.explode(pairs).alias("p")).select(f"p.{name_col}", f"p.{value_col}")


def _distinct_count(key: str) -> Column:
    """Distinct values of ``key`` with null counted as one value."""
    return F.count_distinct(key) + F.max(F.col(key).isNull().cast("int"))


def cohort_checks(cohort: DataFrame, key: str = "hadm_id", text: str = "cleaned_text") -> DataFrame:
    """Raw-cohort warnings: rows, columns, empty texts and duplicate keys (never blocking)."""
    agg = cohort.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(cohort.columns)).alias("columns"),
        F.count_if(F.col(text).isNull() | (F.length(text) == 0)).alias("empty_text"),
        (F.count(F.lit(1)) - F.coalesce(_distinct_count(key), F.lit(0))).alias("duplicate_hadm_id"),
    )
    long = _unpivot_one_row(agg, ["rows", "columns", "empty_text", "duplicate_hadm_id"], "check_name", "value", "bigint")
    warn = (
        F.when(F.col("check_name").isin("empty_text", "duplicate_hadm_id"), F.col("value") > 0)
        .when(F.col("check_name") == "rows", F.col("value") == 0)
        .otherwise(F.lit(False))
    )
    return long.withColumn("warning", warn)


def cleaned_checks(cleaned: DataFrame, key: str = "hadm_id") -> DataFrame:
    """Sanity checks of the cleaned cohort, one row per check with ``value`` and ``flagged``.

    ``text_chars``, if present, tells the length of the text, which is then not read.
    """
    n = F.count(F.lit(1))
    chars = F.col("text_chars") if "text_chars" in cleaned.columns else F.length("cleaned_text")
    agg = cleaned.agg(
        F.count_if(F.col(key).isNull()).alias("null_hadm_id"),
        F.count_if(chars < 20).alias("short_text"),
        (n - F.coalesce(_distinct_count(key), F.lit(0))).alias("duplicate_hadm_id"),
        F.count_if(F.col("age_at_admission") < 0).alias("age_below_0"),
        F.count_if(F.col("age_at_admission") > 110).alias("age_above_110"),
        F.avg("text_tokens").alias("mean_text_tokens"),
        F.try_divide(F.count_if(F.col("lab_summary").isNull()).cast("double"), n.cast("double")).alias("lab_summary_null_share"),
    )
    names = ["null_hadm_id", "short_text", "duplicate_hadm_id", "age_below_0", "age_above_110", "mean_text_tokens", "lab_summary_null_share"]
    long = _unpivot_one_row(agg, names, "check_name", "value", "double")
    flagged = (
        F.when(F.col("check_name") == "mean_text_tokens", F.col("value") < 50)
        .when(F.col("check_name") == "lab_summary_null_share", F.col("value") > 0.15)
        .otherwise(F.col("value") > 0)
    )
    return long.withColumn("flagged", F.coalesce(flagged, F.lit(False)))


@dataclass(frozen=True)
class RangeRule:
    column: str
    lo: float
    hi: float
    lo_inclusive: bool = True
    hi_inclusive: bool = True

    def below(self, c: Column) -> Column:
        return c < self.lo if self.lo_inclusive else c <= self.lo

    def above(self, c: Column) -> Column:
        return c > self.hi if self.hi_inclusive else c >= self.hi


# Plausible bounds of the range-checked model features (all inclusive).
FEATURE_RANGES = (
    RangeRule("text_chars", 1, 2_000_000),
    RangeRule("text_tokens", 1, 300_000),
    RangeRule("sentences", 0, 100_000),
    RangeRule("chars_per_token", 0.5, 20),
    RangeRule("abnormal_lab_ratio", 0, 1),
    RangeRule("diagnosis_unique_count", 0, 10_000),
    RangeRule("comorbidity_score", 0, 10_000),
)

# Columns a feature table must have: both ids, the range-checked columns, the keyword counts.
CRITICAL_COLUMNS = (
    "subject_id",
    "hadm_id",
    *[r.column for r in FEATURE_RANGES],
    "kw_chronic_disease",
    "kw_symptoms",
    "kw_medications",
    "kw_med_suffix_hits",
)

ONE_HOT_PREFIXES = ("gender", "eth", "ins", "adm", "lang")


def _numeric(df: DataFrame, column: str) -> Column:
    """The column as double; values that are not numbers become null (and count as bad)."""
    if isinstance(df.schema[column].dataType, T.NumericType):
        return F.col(column).cast("double")
    return F.col(column).cast("string").try_cast("double")


def range_check(df: DataFrame, rules: Sequence[RangeRule] = FEATURE_RANGES) -> DataFrame:
    """Per present column: ``below``, ``above``, ``nulls`` (null, NaN or non-numeric) and ``bad``."""
    present = [r for r in rules if r.column in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column_name string, below bigint, above bigint, nulls bigint, bad bigint")
    aggs = []
    for r in present:
        x = _numeric(df, r.column)
        missing = x.isNull() | F.isnan(x)
        aggs += [
            F.count_if(~missing & r.below(x)).alias(f"{r.column}__below"),
            F.count_if(~missing & r.above(x)).alias(f"{r.column}__above"),
            F.count_if(missing).alias(f"{r.column}__nulls"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r.column).alias("column_name"),
                F.col(f"{r.column}__below").cast("bigint").alias("below"),
                F.col(f"{r.column}__above").cast("bigint").alias("above"),
                F.col(f"{r.column}__nulls").cast("bigint").alias("nulls"),
            )
            for r in present
        ]
    )
    out = one.select(F.explode(rows).alias("r")).select("r.*")
    return out.withColumn("bad", F.col("below") + F.col("above") + F.col("nulls"))


def presence_check(df: DataFrame, required: Sequence[str] = CRITICAL_COLUMNS) -> list[tuple[str, int]]:
    """``(column, 1 if absent else 0)`` for each required column; schema only, no job."""
    return [(c, 0 if c in df.columns else 1) for c in required]


def one_hot_check(df: DataFrame, indicators: str = "indicators", prefixes: Sequence[str] = ONE_HOT_PREFIXES) -> DataFrame:
    """Per prefix: distinct indicator names, cells not 0/1 (null included) and null cells."""
    entries = df.select(F.explode(F.map_entries(indicators)).alias("e")).select(
        F.col("e.key").alias("key"), F.col("e.value").alias("value")
    )
    prefix_df = df.sparkSession.createDataFrame([(p,) for p in prefixes], "prefix string")
    tagged = entries.withColumn("prefix", F.substring_index("key", "_", 1))
    per_prefix = tagged.groupBy("prefix").agg(
        F.count_distinct("key").alias("indicator_count"),
        F.count_if(F.col("value").isNull() | ~F.col("value").isin(0, 1)).alias("nonbinary"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    )
    return prefix_df.join(F.broadcast(per_prefix), "prefix", "left").select(
        "prefix",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("indicator_count", "nonbinary", "nulls")],
    )


def row_issues(
    df: DataFrame,
    key: str = "hadm_id",
    rules: Sequence[RangeRule] = FEATURE_RANGES,
    indicators: str | None = "indicators",
) -> DataFrame:
    """Rows that break a rule as ``key, issue, occurrences``; clean rows do not appear.

    Issues: ``<col>__bad`` (null, NaN, non-numeric or out of bounds), ``<key>__duplicate``
    (every copy of a repeated key), ``<indicator>__nonbinary`` and ``<indicator>__nan``.
    """
    issues: list[Column] = []
    for r in rules:
        if r.column not in df.columns:
            continue
        x = _numeric(df, r.column)
        bad = x.isNull() | F.isnan(x) | r.below(x) | r.above(x)
        issues.append(F.when(bad, F.lit(f"{r.column}__bad")))
    base = df.select(key, F.filter(F.array(*issues), lambda s: s.isNotNull()).alias("flags"), *( [F.col(indicators)] if indicators and indicators in df.columns else []))
    flagged = base.select(key, F.explode("flags").alias("issue"))
    parts = [flagged]
    if indicators and indicators in df.columns:
        ind = base.select(key, F.explode(F.map_entries(indicators)).alias("e"))
        ind_issues = ind.select(
            key,
            F.explode(
                F.filter(
                    F.array(
                        F.when(F.col("e.value").isNull() | ~F.col("e.value").isin(0, 1), F.concat(F.col("e.key"), F.lit("__nonbinary"))),
                        F.when(F.col("e.value").isNull(), F.concat(F.col("e.key"), F.lit("__nan"))),
                    ),
                    lambda s: s.isNotNull(),
                )
            ).alias("issue"),
        )
        parts.append(ind_issues)
    dup = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(key, F.lit(f"{key}__duplicate").alias("issue"), F.col("n").alias("occurrences"))
    )
    issues_df = parts[0]
    for p in parts[1:]:
        issues_df = issues_df.unionByName(p)
    counted = issues_df.groupBy(key, "issue").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.unionByName(dup).select(key, "issue", F.col("occurrences").cast("bigint"))


VALIDATION_SCHEMA = "check_name string, column_name string, value bigint, passed boolean"


def validation_report(
    df: DataFrame,
    key: str = "hadm_id",
    required: Sequence[str] = CRITICAL_COLUMNS,
    rules: Sequence[RangeRule] = FEATURE_RANGES,
    indicators: str = "indicators",
    prefixes: Sequence[str] = ONE_HOT_PREFIXES,
) -> DataFrame:
    """Shape, duplicate keys, missing columns, out-of-range values and non-binary indicators.

    One row per check (``check_name, column_name, value, passed``). The numeric checks are
    fused into one aggregation over the table, the indicator check into a second.
    """
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if key in df.columns:
        aggs.append((F.count(F.lit(1)) - F.coalesce(_distinct_count(key), F.lit(0))).alias("duplicate_keys"))
    present = [r for r in rules if r.column in df.columns]
    for r in present:
        x = _numeric(df, r.column)
        aggs.append(F.count_if(x.isNull() | F.isnan(x) | r.below(x) | r.above(x)).alias(f"oor__{r.column}"))
    one = df.agg(*aggs)
    def check(name: str, column: str | None, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            value.cast("bigint").alias("value"),
        )

    structs = [check("row_count", None, F.col("row_count"))]
    dup_value = F.col("duplicate_keys") if key in df.columns else F.lit(-1)
    structs.append(check("duplicate_keys", key, dup_value))
    for c, missing in presence_check(df, required):
        structs.append(check("missing_column", c, F.lit(missing)))
    for r in present:
        structs.append(check("out_of_range", r.column, F.col(f"oor__{r.column}")))
    main = one.select(F.inline(F.array(*structs)))
    if indicators in df.columns:
        oh = one_hot_check(df, indicators, prefixes).select(
            F.lit("one_hot_nonbinary").alias("check_name"), F.col("prefix").alias("column_name"), F.col("nonbinary").alias("value")
        )
    else:
        oh = spark.createDataFrame([("one_hot_nonbinary", p, 0) for p in prefixes], "check_name string, column_name string, value bigint")
    report = main.unionByName(oh)
    passed = F.when(F.col("check_name") == "row_count", F.col("value") > 0).otherwise(F.col("value") == 0)
    return report.withColumn("passed", passed)


class ValidationError(RuntimeError):
    """Raised in strict mode when a critical column is missing or keys repeat."""


def enforce_strict(report_rows: Sequence[dict]) -> None:
    """Fail after reporting when a critical column is missing or keys repeat."""
    bad = [
        r for r in report_rows
        if r["check_name"] in ("missing_column", "duplicate_keys") and not r["passed"]
    ]
    if bad:
        desc = ", ".join(f"{r['check_name']}({r['column_name']})={r['value']}" for r in bad)
        raise ValidationError(f"validation failed: {desc}")
