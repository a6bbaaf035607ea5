"""The training-data operators applied to a folder of ``<table>.parquet`` tables.

Each function takes ``(spark, data_dir)`` and covers the whole of its table. Tokenizer
files are read from the folder that the environment variable ``TOKENIZER_DIR`` names in
every Python process.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.collocations import phrase_collocations
from wardflow.llm.language import fit_languages, identify_language
from wardflow.llm.near_documents import near_duplicate_documents
from wardflow.llm.near_lines import drop_repeated_lines
from wardflow.llm.near_vectors import near_duplicate_vectors
from wardflow.llm.pieces import decode_pieces, encode_pieces
from wardflow.llm.quality import fit_quality, score_quality
from wardflow.llm.source_mix import mix_sources
from wardflow.llm.token_store import describe_token_shards, write_token_shards
from wardflow.llm.top_products import top_inner_products
from wardflow.llm.url_rules import judge_urls
from wardflow.session import scratch_dir
from wardflow.sources.tables import table_path

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
GOOD_SCORE = 0.3


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """A fixed fold of each document, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by five-word shingles that overlap by three quarters."""
    return near_duplicate_documents(_read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3 over the sources takes of each document."""
    return mix_sources(_read(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of the same label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(_read(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked by the longest rule for its url."""
    return judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest integer inner products of every hundredth vector with all others."""
    return top_inner_products(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = _read(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    model = fit_languages(docs, docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four of five folds."""
    docs = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs, labels.where(_fold(5) != 0), ["n_chars"])
    return score_quality(docs, model, ["n_chars"]).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written as wavelet-matrix files, described from those files."""
    path = scratch_dir(spark, "token-shards")
    write_token_shards(
        _read(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return describe_token_shards(spark.read.parquet(path))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text restored from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(_read(spark, data_dir, "documents"), model), model)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat another, exactly or nearly."""
    return drop_repeated_lines(_read(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return phrase_collocations(_read(spark, data_dir, "documents"))
