"""Validation, bias tables, splitting and packing of the feature table.

Each job writes its tables and JSON reports under a given folder and returns the
written data re-read from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators import bias, quality, scale, split
from wardflow.operators.cohort import attach_text
from wardflow.operators.encode import DEMOGRAPHIC_ONE_HOT, OTHER, Vocabulary, decode_one_hot
from wardflow.sources.files import materialize, read_csv, read_report, write_and_read_report, write_csv, write_parquet, write_report

ADM_PREFIX = "adm"


def model_feature_order(features: DataFrame, vocabulary: Vocabulary) -> list[str]:
    """Numeric non-id columns in table order, then indicators grouped by prefix, values ascending."""
    names = [*scale.numeric_features(features), *vocabulary.indicators()]
    if not names:
        raise ValueError("the feature table has no numeric feature")
    return names


def vocabulary_from_features(features: DataFrame, specs=DEMOGRAPHIC_ONE_HOT) -> Vocabulary:
    """Recover the vocabulary from the indicator names present in a feature table.

    The names are read from the distinct map keys, a set bounded by the vocabulary.
    """
    limit = sum(s.k + 1 for s in specs)
    keys = features.select(F.explode(F.map_keys("indicators")).alias("k")).distinct().limit(limit + 1).collect()
    if len(keys) > limit:
        raise ValueError("more indicator names than the vocabulary allows")
    by_prefix = {s.prefix: s for s in specs}
    values: dict[str, list[str]] = {s.column: [] for s in specs}
    for r in keys:
        prefix, _, value = r["k"].partition("_")
        if prefix in by_prefix:
            values[by_prefix[prefix].column].append(value)
    return Vocabulary(tuple(specs), {c: tuple(sorted(v)) for c, v in values.items()})


@dataclass
class ValidationRun:
    report: DataFrame
    issues: DataFrame
    rows: list[dict]


def validate_features(features: DataFrame, out_dir: str, strict: bool = False) -> ValidationRun:
    """Write the validation report (JSON) and row issues; in strict mode fail afterwards on
    missing critical columns or repeated keys."""
    path = f"{out_dir}/reports/validation"
    rows = write_and_read_report(quality.validation_report(features), path)
    report = read_report(features.sparkSession, path, quality.VALIDATION_SCHEMA)
    issues = materialize(quality.row_issues(features), f"{out_dir}/row_issues")
    if strict:
        quality.enforce_strict(rows)
    return ValidationRun(report, issues, rows)


def bias_tables(cleaned: DataFrame, k: int = 8) -> dict[str, DataFrame]:
    """The tables behind the three bias plots over the cleaned cohort."""
    value = "cleaned_length" if "cleaned_length" in cleaned.columns else "text_chars"
    return {
        "length_by_gender": bias.group_box_stats(cleaned, "gender", value),
        "length_by_top_ethnicity": bias.top_group_box_stats(cleaned, "ethnicity", value, k, "eth_rank"),
        "abnormal_labs_age_trend": bias.linear_trend(cleaned, "age_at_admission", "abnormal_lab_count"),
        "age_abnormal_density": bias.scatter_density(cleaned, "age_at_admission", "abnormal_lab_count"),
    }


def bias_report(cleaned: DataFrame, k: int = 8) -> DataFrame:
    """All bias tables in one long table: ``analysis, group_value, statistic, value``."""
    t = bias_tables(cleaned, k)
    parts = []
    for name, group in (("length_by_gender", "gender"), ("length_by_top_ethnicity", "ethnicity")):
        stats = t[name]
        parts.append(
            stats.select(
                F.lit(name).alias("analysis"),
                F.col(group).alias("group_value"),
                F.inline(F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(c).cast("double").alias("value")) for c in bias.BOX_COLUMNS])),
            )
        )
    trend = t["abnormal_labs_age_trend"]
    cols = ["n", "slope", "intercept", "r2", "slope_se", "intercept_se"]
    parts.append(
        trend.select(
            F.lit("abnormal_labs_age_trend").alias("analysis"),
            F.lit(None).cast("string").alias("group_value"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(c).cast("double").alias("value")) for c in cols])),
        )
    )
    dens = t["age_abnormal_density"]
    parts.append(
        dens.select(
            F.lit("age_abnormal_density").alias("analysis"),
            F.concat_ws(",", F.col("age_at_admission").cast("string"), F.col("abnormal_lab_count").cast("string")).alias("group_value"),
            F.lit("n").alias("statistic"),
            F.col("n").cast("double").alias("value"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class SplitRun:
    assigned: DataFrame
    report: DataFrame
    paths: dict[str, str]


def split_dataset(
    features: DataFrame,
    out_dir: str,
    ratios: Sequence[float] = (0.7, 0.15, 0.15),
    seed: int = 42,
    labels: DataFrame | None = None,
    group_key: str = "subject_id",
    stratify: bool = False,
) -> SplitRun:
    """Split rows by patient; stratified when ``labels`` (one label per patient) is given.

    With ``stratify`` and no ``labels``, each patient's label is the admission type most
    frequent among their rows' ``adm_*`` indicators, so a feature table alone is enough.

    Writes one table per split (partitions of one Parquet table by ``split``) and the
    split report as JSON.
    """
    if labels is None and stratify:
        kind = F.coalesce(decode_one_hot("indicators", ADM_PREFIX), F.lit(OTHER))
        types = features.select(group_key, kind.alias("type"))
        labels = split.group_mode(types, group_key, "type")
    if labels is None:
        assigned = split.group_split(features, group_key, ratios, seed)
    else:
        assigned = split.stratified_group_split(features, labels, group_key, "label", ratios, seed)
    path = f"{out_dir}/splits"
    write_parquet(assigned, path, partition_by=["split"])
    assigned = features.sparkSession.read.parquet(path)
    adm = [n for n in vocabulary_from_features(assigned).indicators() if n.startswith(ADM_PREFIX + "_")] if "indicators" in assigned.columns else []
    report_df = split.split_report(assigned, group_key, names=adm)
    report_path = f"{out_dir}/reports/split"
    write_report(report_df, report_path)
    report = read_report(features.sparkSession, report_path, report_df.schema)
    return SplitRun(assigned, report, {s: f"{path}/split={s}" for s in split.SPLITS})


@dataclass
class PackRun:
    packed: DataFrame
    stats: scale.ScalerStats
    feature_order: list[str]
    paths: dict[str, str]
    csv_schema: T.StructType
    csv_columns: dict[str, str]


PACK_KEYS = ("subject_id", "hadm_id", "split", "cleaned_text")


def csv_names(features: Sequence[str]) -> dict[str, str]:
    """A CSV column for each feature: its own name, numbered if an earlier one differs only in case."""
    taken = {name.lower() for name in PACK_KEYS}
    names: dict[str, str] = {}
    for feature in features:
        name, number = feature, 1
        while name.lower() in taken:
            number += 1
            name = f"{feature}~{number}"
        taken.add(name.lower())
        names[feature] = name
    return names


def read_model_csv(spark: SparkSession, run: PackRun) -> DataFrame:
    """All splits' CSV files as one table, with the indicators as a map under their own names."""
    parts = [read_csv(spark, run.paths[f"csv_{name}"], run.csv_schema).withColumn("split", F.lit(name)) for name in split.SPLITS]
    rows = reduce(DataFrame.unionByName, parts)
    entries = [x for name in run.stats.map_features for x in (F.lit(name), F.col(f"`{run.csv_columns[name]}`"))]
    indicators = F.create_map(*entries) if entries else F.create_map().cast("map<string,double>")
    return rows.select(*PACK_KEYS, *run.stats.columns, indicators.alias("indicators"))


def _check_features(assigned: DataFrame, columns: Sequence[str]) -> None:
    if not columns:
        raise ValueError("no numeric feature to pack")
    for row in assigned.groupBy("split").agg(*[F.count(c).alias(c) for c in columns]).collect():
        missing = [c for c in columns if row[c] == 0]
        if missing:
            raise ValueError(f"split {row['split']} lacks features {missing}")


def pack_dataset(assigned: DataFrame, texts: DataFrame, out_dir: str, key: str = "hadm_id") -> PackRun:
    """Attach text, fit the scaler on train rows only and standardise every split.

    Writes the packed rows as Parquet partitioned by split and as one CSV folder per split
    (``csv_train`` and so on in ``paths``; indicators spread into one column each, in feature
    order; a split without rows has a header), the feature order with the name of each
    feature's CSV column, and the scaler statistics as JSON. Fails before writing if there is
    no numeric feature or if a split with rows has no value of one.
    """
    vocabulary = vocabulary_from_features(assigned)
    columns = [c for c in scale.numeric_features(assigned) if c not in ("split",)]
    order = [*columns, *vocabulary.indicators()]
    _check_features(assigned, columns)
    csv_columns = csv_names(order)
    stats = scale.fit_scaler(assigned.where(F.col("split") == "train"), columns, vocabulary.indicators())
    with_text = attach_text(assigned, texts, key)
    packed = scale.standardize(with_text, stats, keep=PACK_KEYS)
    path = f"{out_dir}/packed"
    write_parquet(packed, f"{path}/parquet", partition_by=["split"])
    packed = assigned.sparkSession.read.parquet(f"{path}/parquet")
    wide = packed.select(
        *PACK_KEYS, *columns, *[F.col("indicators")[n].alias(csv_columns[n]) for n in vocabulary.indicators()]
    )
    csv = {name: f"{path}/csv/{name}" for name in split.SPLITS}
    for name, folder in csv.items():
        write_csv(wide.where(F.col("split") == name), folder, quote_all=False)
    spark = assigned.sparkSession
    named = [(i + 1, feature, csv_columns[feature]) for i, feature in enumerate(order)]
    write_report(
        spark.createDataFrame(named, "position int, feature string, csv_column string"), f"{out_dir}/reports/feature_order"
    )
    write_report(scale.stats_table(assigned, stats), f"{out_dir}/reports/scaler_stats")
    return PackRun(
        packed.select(*PACK_KEYS, *columns, "indicators"),
        stats,
        order,
        {"parquet": f"{path}/parquet", **{f"csv_{name}": folder for name, folder in csv.items()}},
        wide.schema,
        csv_columns,
    )
