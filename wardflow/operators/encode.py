"""Top-k one-hot encoding of categorical columns.

Fitting produces a small vocabulary table (at most ``k + 1`` values per column). Ranking
runs on per-value counts that Spark combines map-side, and ``row_number() <= k`` lets the
planner keep only the top ``k`` per column in each partition before the shuffle, so a
column with many distinct values never lands whole in one task. Applying the vocabulary
is a single projection of equality flags into a ``map<string, tinyint>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
OTHER = "OTHER"


@dataclass(frozen=True)
class OneHotSpec:
    column: str
    k: int
    prefix: str


# The demographic columns encoded for the model, with how many values each keeps.
DEMOGRAPHIC_ONE_HOT = (
    OneHotSpec("gender", 2, "gender"),
    OneHotSpec("ethnicity", 6, "eth"),
    OneHotSpec("insurance", 5, "ins"),
    OneHotSpec("admission_type", 4, "adm"),
    OneHotSpec("language", 4, "lang"),
)

VOCABULARY_SCHEMA = "column_name string, value string, indicator string, rows bigint"


def _long_form(df: DataFrame, specs: Sequence[OneHotSpec]) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(F.lit(s.column).alias("column_name"), F.coalesce(F.col(s.column).cast("string"), F.lit(UNKNOWN)).alias("value"))
            for s in specs
        ]
    )
    return df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")


def fit_vocabulary(df: DataFrame, specs: Sequence[OneHotSpec] = DEMOGRAPHIC_ONE_HOT) -> DataFrame:
    """Vocabulary rows ``column_name, value, indicator, rows`` for every mapped value a row takes."""
    spec_df = df.sparkSession.createDataFrame(
        [(s.column, s.k, s.prefix) for s in specs], "column_name string, k int, prefix string"
    )
    counts = _long_form(df.select(*[s.column for s in specs]), specs).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    # A literal bound lets Spark keep only the top values of each column per partition
    # before the shuffle; the per-column k is applied after.
    max_k = max(s.k for s in specs)
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_k)
    top = ranked.join(F.broadcast(spec_df), "column_name").where(F.col("rank") <= F.col("k"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    kept_real = top.where(F.col("value") != F.lit(OTHER)).groupBy("column_name").agg(F.sum("n").alias("kept"))
    other = (
        totals.join(kept_real, "column_name", "left")
        .join(F.broadcast(spec_df), "column_name")
        .select("column_name", F.lit(OTHER).alias("value"), (F.col("total") - F.coalesce("kept", F.lit(0))).alias("n"), "prefix")
        .where(F.col("n") > 0)
    )
    kept = top.where(F.col("value") != F.lit(OTHER)).select("column_name", "value", "n", "prefix")
    vocab = kept.unionByName(other)
    return vocab.select(
        "column_name",
        "value",
        F.concat(F.col("prefix"), F.lit("_"), F.col("value")).alias("indicator"),
        F.col("n").cast("bigint").alias("rows"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary held on the driver: kept values and indicator names per column."""

    specs: tuple[OneHotSpec, ...]
    values: dict[str, tuple[str, ...]]

    @classmethod
    def collect(cls, vocab: DataFrame, specs: Sequence[OneHotSpec] = DEMOGRAPHIC_ONE_HOT) -> Vocabulary:
        """Bring a fitted vocabulary to the driver (bounded by ``k + 1`` rows per column)."""
        limit = sum(s.k + 1 for s in specs)
        rows = vocab.select("column_name", "value").limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError("vocabulary is larger than its top-k bound")
        values: dict[str, list[str]] = {s.column: [] for s in specs}
        for r in rows:
            values[r["column_name"]].append(r["value"])
        return cls(tuple(specs), {c: tuple(sorted(v)) for c, v in values.items()})

    def indicators(self) -> list[str]:
        """Indicator names grouped by column in spec order, values ascending within each."""
        return [f"{s.prefix}_{v}" for s in self.specs for v in self.values[s.column]]

    def prefixes(self) -> list[str]:
        return [s.prefix for s in self.specs]

    def mapped(self, spec: OneHotSpec) -> Column:
        """The column after null -> UNKNOWN and outside-top-k -> OTHER."""
        v = F.coalesce(F.col(spec.column).cast("string"), F.lit(UNKNOWN))
        kept = [x for x in self.values[spec.column] if x != OTHER]
        if not kept:
            return F.lit(OTHER)
        return F.when(v.isin(*kept), v).otherwise(F.lit(OTHER))

    def indicator_map(self) -> Column:
        """``map<string, tinyint>`` with one 0/1 entry per indicator."""
        entries: list[Column] = []
        for s in self.specs:
            m = self.mapped(s)
            for v in self.values[s.column]:
                entries += [F.lit(f"{s.prefix}_{v}"), (m == F.lit(v)).cast("tinyint")]
        if not entries:
            return F.create_map().cast("map<string,tinyint>")
        return F.create_map(*entries)


def one_hot(df: DataFrame, vocabulary: Vocabulary, out: str = "indicators", drop_source: bool = True) -> DataFrame:
    """Add the indicator map and (by default) drop the encoded source columns."""
    encoded = df.withColumn(out, vocabulary.indicator_map())
    if drop_source:
        encoded = encoded.drop(*[s.column for s in vocabulary.specs])
    return encoded


def decode_one_hot(indicators: Column | str, prefix: str) -> Column:
    """Value of the highest ``prefix_*`` entry (first name ascending on ties), prefix removed.

    Null when the map has no entry with that prefix.
    """
    m = F.col(indicators) if isinstance(indicators, str) else indicators
    start = f"{prefix}_"
    entries = F.filter(F.map_entries(m), lambda e: e["key"].startswith(start))
    ordered = F.array_sort(
        F.transform(entries, lambda e: F.struct((-e["value"].cast("double")).alias("neg"), e["key"].alias("key")))
    )
    best = F.element_at(ordered, 1)["key"]
    return F.when(F.size(entries) > 0, F.substring(best, len(start) + 1, 1 << 30))
