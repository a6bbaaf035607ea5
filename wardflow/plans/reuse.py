"""Features of new admissions for an existing model, with what was fitted on earlier ones.

The indicator vocabulary, the feature order and the scaler statistics are fitted once, saved
as JSON and read back whenever new admissions arrive. A new row then depends on this state
and its own data only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import scale
from wardflow.operators.cohort import attach_text
from wardflow.operators.encode import VOCABULARY_SCHEMA, Vocabulary, fit_vocabulary
from wardflow.operators.notes import Lexicon
from wardflow.plans.features import engineer_rows
from wardflow.sources.files import read_report, write_report

STATS_SCHEMA = "position int, feature string, indicator boolean, mean double, std double"
KEPT = ("subject_id", "hadm_id", "cleaned_text")


@dataclass(frozen=True)
class FittedFeatures:
    """What the features of a model were fitted to."""

    vocabulary: Vocabulary
    stats: scale.ScalerStats


def fit_features(history: DataFrame, lexicon: Lexicon, path: str) -> None:
    """Fit vocabulary and scaler on the cleaned admissions ``history`` and save both under ``path``."""
    vocabulary_rows = fit_vocabulary(history)
    write_report(vocabulary_rows, f"{path}/vocabulary")
    vocabulary = _read_vocabulary(history.sparkSession, path)
    features = engineer_rows(history, lexicon, vocabulary, with_sections=True)
    stats = scale.fit_scaler(features, scale.numeric_features(features), vocabulary.indicators())
    rows = [(at + 1, name, name in stats.map_features, mean, std) for at, (name, mean, std) in enumerate(stats.rows())]
    write_report(history.sparkSession.createDataFrame(rows, STATS_SCHEMA), f"{path}/scaler")


def _read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    return Vocabulary.collect(read_report(spark, f"{path}/vocabulary", VOCABULARY_SCHEMA))


def load_features(spark: SparkSession, path: str) -> FittedFeatures:
    """Read what :func:`fit_features` saved."""
    rows = read_report(spark, f"{path}/scaler", STATS_SCHEMA).orderBy("position").collect()
    names = lambda indicator: tuple(r["feature"] for r in rows if r["indicator"] == indicator)
    stats = scale.ScalerStats(
        names(False), names(True), {r["feature"]: r["mean"] for r in rows}, {r["feature"]: r["std"] for r in rows}
    )
    return FittedFeatures(_read_vocabulary(spark, path), stats)


def pack_admissions(cleaned: DataFrame, lexicon: Lexicon, fitted: FittedFeatures) -> DataFrame:
    """Ids, text and every fitted feature of each cleaned admission, standardised with the fitted statistics.

    A category outside the fitted vocabulary counts as ``OTHER``; if that was not fitted
    either, all of the column's indicators are 0. Features with a single fitted value are 0.0.
    """
    features = engineer_rows(cleaned, lexicon, fitted.vocabulary, with_sections=True)
    packed = scale.standardize(attach_text(features, cleaned), fitted.stats, keep=KEPT)
    if not fitted.stats.map_features:
        packed = packed.withColumn("indicators", F.create_map().cast("map<string,double>"))
    return packed
