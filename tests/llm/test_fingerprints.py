"""Fingerprints on texts made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wardflow.llm.fingerprints import LEAST, SPAN, containment, fingerprint, likeness, merged

LETTERS = np.array(list("abcdefghij klmnop"))


def _text(seed: int, n: int) -> str:
    return "".join(np.random.default_rng(seed).choice(LETTERS, n))


def _shingles(text: str) -> set[bytes]:
    raw = text.lower().encode()
    return {raw[i : i + SPAN] for i in range(max(1, len(raw) - SPAN + 1))} if raw else set()


def _measured(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id int, a string, b string")
    marks = rows.select("id", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    return marks.select(
        "*", likeness("a", "b").alias("alike"), containment("a", "b").alias("held"), merged("a", "b").alias("both")
    ).orderBy("id").collect()


def test_short_texts_are_compared_exactly(spark):
    short = [_text(s, n) for s, n in ((1, 3), (2, 8), (3, 9), (4, 40), (5, LEAST + SPAN - 2))]
    pairs = [(a, b) for a in short for b in (a[:-2] + "zz", a.upper(), a[: len(a) // 2], a + a)]
    pairs = [(a, b) for a, b in pairs if len(_shingles(b)) < LEAST]
    for (a, b), row in zip(pairs, _measured(spark, pairs)):
        a, b = _shingles(a), _shingles(b)
        assert row["alike"] == len(a & b) / len(a | b) and row["held"] == len(a & b) / len(a)


def test_long_texts_are_estimated(spark):
    long = _text(6, 400_000)
    pairs = [(long, long[:300_000] + _text(7, 100_000)), (long[:60_000], long), (long, _text(8, 400_000)), (long[:2500], long)]
    edited, part, other, small = _measured(spark, pairs)
    assert abs(edited["alike"] - 0.6) < 0.03
    assert part["held"] == 1 and abs(part["alike"] - 0.15) < 0.02
    assert other["alike"] < 0.01 and small["held"] == 1


def test_merged_fingerprint_is_that_of_the_whole(spark):
    # Texts that end and begin with the same shingle-long run have no shingle across their seam alone.
    seam = "x" * SPAN
    for n in (20, 500, 9000):
        one, other = _text(9, n) + seam, seam + _text(10, n // 3)
        (row,) = _measured(spark, [(one, other)])
        whole = one + other[SPAN:]
        assert row["both"] == _measured(spark, [(whole, "")])[0]["a"]


def test_null_empty_and_equal_texts(spark):
    rows = _measured(spark, [(None, ""), ("", "a"), ("Same", "same"), ("日本語の文書です", "日本語の文書です")])
    assert [r["alike"] for r in rows] == [1, 0, 1, 1] and [r["a"] == r["b"] for r in rows] == [True, False, True, True]
    assert rows[0]["a"] == "" and rows[0]["held"] is None


def test_empty_table_and_null_fingerprint(spark):
    none = spark.createDataFrame([], "text string")
    assert none.select(fingerprint("text")).collect() == []
    assert spark.range(1).select(likeness(F.lit(None).cast("string"), F.lit(""))).first()[0] is None
