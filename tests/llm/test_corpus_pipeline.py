"""Stages of the corpus pipeline on made-up documents whose extra columns clash with the operators' own."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as pipeline

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "l")]
COLUMNS = ["score", "label", "n_dropped", "times", "time", "row", "size"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in COLUMNS)


def _text(seed: int, n: int = 40) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    line = _text(99, 12)
    texts = [_text(0), _text(0), f"{_text(2)}\n{line}", f"{_text(3)}\n{line}", line, None, "", *[_text(s) for s in range(7, 20)]]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), *[f"{c} {i}" for c in COLUMNS]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _extra_columns_survive(docs, kept):
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in COLUMNS)
    return {r["doc_id"]: r["text"] for r in rows}


def test_good_documents(spark, docs, tmp_path):
    labels = [(i, int(i % 4 != 3), 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = _extra_columns_survive(docs, pipeline.good_documents(spark, docs, str(tmp_path)))
    assert {i for i in range(20) if i % 4 != 3 and i > 6} <= set(kept)


def test_repeated_lines_go(spark, docs):
    kept = _extra_columns_survive(docs, pipeline.without_repeated_lines(spark, docs, ""))
    assert 1 not in kept and 4 not in kept and kept[5] is None and kept[6] == ""
    assert "\n" in kept[2] and kept[3] == _text(3)


def test_one_of_each_group_stays(spark, docs):
    kept = _extra_columns_survive(docs, pipeline.one_of_each_group(spark, docs, ""))
    assert set(range(20)) - set(kept) == {1}


def test_sources_are_mixed(spark, docs):
    kept = _extra_columns_survive(docs, pipeline.mixed_sources(spark, docs, ""))
    assert kept and not {5, 6} & set(kept)
