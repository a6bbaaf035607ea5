"""Feature selection and standardisation with statistics fitted on one split only.

The fitted statistics are one mean and one population standard deviation per feature:
a table with as many rows as features, computed by a single aggregation and held on the
driver. Applying them is a projection with the statistics as literals, so the data is
never joined or shuffled to scale it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_COLUMNS = ("subject_id", "hadm_id")


def numeric_features(df: DataFrame, exclude: Sequence[str] = ID_COLUMNS) -> list[str]:
    """Numeric, non-id columns in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


@dataclass(frozen=True)
class ScalerStats:
    """Mean and population std per feature; ``map_features`` live in the indicator map."""

    columns: tuple[str, ...]
    map_features: tuple[str, ...]
    mean: dict[str, float]
    std: dict[str, float]

    def features(self) -> list[str]:
        return [*self.columns, *self.map_features]

    def rows(self) -> list[tuple[str, float, float]]:
        return [(f, self.mean[f], self.std[f]) for f in self.features()]


def _value(df_col: Column) -> Column:
    x = df_col.cast("double")
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def feature_value(name: str, columns: Sequence[str], indicators: str) -> Column:
    if name in columns:
        return _value(F.col(name))
    return _value(F.col(indicators)[name])


def fit_scaler(
    train: DataFrame, columns: Sequence[str], map_features: Sequence[str] = (), indicators: str = "indicators"
) -> ScalerStats:
    """Mean and population std of each feature over ``train`` after nulls become 0."""
    names = [*columns, *map_features]
    if not names:
        raise ValueError("no numeric feature to scale")
    aggs = []
    for i, name in enumerate(names):
        v = feature_value(name, columns, indicators)
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = train.agg(*aggs).collect()[0]
    mean = {name: row[f"m{i}"] for i, name in enumerate(names)}
    std = {name: row[f"s{i}"] for i, name in enumerate(names)}
    return ScalerStats(tuple(columns), tuple(map_features), mean, std)


def _z(v: Column, mean: float | None, std: float | None) -> Column:
    if mean is None or std is None or std != std or std == 0.0:
        return F.lit(0.0)
    return (v - F.lit(mean)) / F.lit(std)


def standardize(df: DataFrame, stats: ScalerStats, indicators: str = "indicators", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then every feature as ``(x - mean) / std`` (0.0 when std is 0 or undefined).

    Indicator features are returned as a ``map<string, double>`` under ``indicators``.
    """
    cols = [F.col(c) for c in keep]
    for c in stats.columns:
        cols.append(_z(feature_value(c, stats.columns, indicators), stats.mean[c], stats.std[c]).alias(c))
    if stats.map_features:
        entries = []
        for name in stats.map_features:
            entries += [F.lit(name), _z(feature_value(name, stats.columns, indicators), stats.mean[name], stats.std[name])]
        cols.append(F.create_map(*entries).alias(indicators))
    return df.select(*cols)


def stats_table(like: DataFrame, stats: ScalerStats) -> DataFrame:
    """The statistics as a ``feature, mean, std`` table (in the session of ``like``)."""
    return like.sparkSession.createDataFrame(stats.rows(), "feature string, mean double, std double")


def standardized_long(df: DataFrame, stats: ScalerStats, key: str = "hadm_id", indicators: str = "indicators") -> DataFrame:
    """``key, feature, z`` with one row per row and feature."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), _z(feature_value(name, stats.columns, indicators), stats.mean[name], stats.std[name]).alias("z"))
            for name in stats.features()
        ]
    )
    return df.select(key, F.inline(pairs))
