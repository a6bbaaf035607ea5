"""Bounded, repeatable samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, seed: int) -> DataFrame:
    """``docs`` joined with at most ``rows`` rows of ``labels``, drawn by a hash of ``doc_id``.

    The draw reads ids and labels only; texts are read once, for the drawn documents.
    """
    drawn = labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(drawn), "doc_id")
