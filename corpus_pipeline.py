"""A training corpus from a folder of tables: filtered, deduplicated, mixed and encoded.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame, which ``run`` writes as Parquet and reads again as the next step's documents.
All steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.near_documents import near_duplicate_documents
from wardflow.llm.near_lines import drop_repeated_lines
from wardflow.llm.pieces import encode_pieces
from wardflow.llm.quality import fit_quality, score_quality
from wardflow.llm.queries import GOOD_SCORE
from wardflow.llm.source_mix import mix_sources
from wardflow.llm.stage import stage
from wardflow.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a classifier fitted on the quality labels rejects.

    Null and empty texts are scored like any other; further columns play no part.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    read = ["doc_id", "text", "n_chars"]
    model = fit_quality(docs.select(read), labels, ["n_chars"])
    scored = score_quality(docs.select(*read, F.struct("*").alias("row")), model, ["n_chars"])
    return scored.where(F.col("score") >= GOOD_SCORE).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop repeated lines, and documents of which nothing is left.

    Null and empty texts have no line to drop and stay. ``n_chars`` follows the new text.
    """
    cleaned = drop_repeated_lines(docs).where("n_dropped = 0 or text <> ''").select("doc_id", "text")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return docs.drop("text", "n_chars").join(cleaned, "doc_id").select(
        *[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns]
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; null, empty and blank texts are in no group."""
    kept = near_duplicate_documents(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources' words near their targets.

    A null source is a source of its own. Texts without words, null ones included, add
    nothing to a mix and are left out.
    """
    times = F.round(F.try_divide("taken", "size")).cast("int")
    mix = mix_sources(docs).select("doc_id", times.alias("times")).where("times > 0")
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(mix, "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", good_documents),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("pieces", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
