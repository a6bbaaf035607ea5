"""Spelling variants of made-up words, compared with a search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from wardflow.llm import spelling
from wardflow.llm.spelling import letter_runs, near_words, spelling_variants
from wardflow.llm.suffix_index import SuffixIndex


def _one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _words(seed: int, n: int, letters: str = "abé日") -> list[str]:
    rng = np.random.default_rng(seed)
    return sorted({"".join(rng.choice(list(letters), rng.integers(2, 9))) for _ in range(n)})


def test_index_finds_words_with_one_error_in_the_first_letters():
    words = _words(1, 300)
    exact = np.array([len(w) - len(w) // 2 for w in words])
    a, b = SuffixIndex(words).one_error(words, exact)
    found = {(words[i], words[j]) for i, j in zip(a, b)}
    want = {(x, y) for x, e in zip(words, exact) for y in words if len(x) >= len(y) and _one_error(x, y) and any(
        x[:i] + y[i : i + len(y) - len(x) + 1] + x[i + 1 :] == y for i in range(len(x) - e))}
    assert found == want


@pytest.mark.parametrize("shard_words", [spelling.SHARD_WORDS, 20])
def test_near_words_equal_all_pairs(spark, monkeypatch, shard_words):
    # Small shards split the many words that share a half into several blocks.
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    words = [*_words(2, 250), *[f"stem{a}{b}" for a in "abcdefg" for b in "hijklmn"]]
    known = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")
    found = {(r["word"], r["near"]): r["near_n"] for r in near_words(known).collect()}
    assert found == {(a, b): words.index(b) for a in words for b in words if _one_error(a, b)}


def test_forms_lead_to_the_most_frequent_word(spark):
    counts = {
        "parliament": 200, "parliment": 20, "parlimnt": 4, "parlimen": 2, "Parliament": 1,
        "colour": 30, "colours": 30, "colouts": 6, "velour": 5, "abcde": 90, "abcdef": 5, "lonely": 1,
    }
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    words = spark.createDataFrame(rows, "word string, form int")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(words, 6, 2).collect()}
    assert got == {
        "parliament": (None, "parliament", 200, 1, None),
        "parliment": ("parliament", "parliament", 20, 3, 200),
        "parlimnt": ("parliment", "parliament", 4, 1, 20),
        "parlimen": ("parliment", "parliament", 2, 1, 20),
        "colour": (None, "colour", 30, 1, None),
        "colours": (None, "colours", 30, 2, None),
        "colouts": ("colours", "colours", 6, 1, 30),
        "velour": (None, "velour", 5, 0, None),
        "abcdef": (None, "abcdef", 5, 0, None),
    }


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀB-çd  x2Y"), (2, None), (3, ""), (4, "ß" * 100_000)], "doc_id bigint, text string")
    rows = [tuple(r) for r in letter_runs(docs).collect()]
    assert rows == [(1, "Àb"), (1, "çd"), (1, "x"), (1, "y"), (4, "ß" * 100_000)]


def test_no_words(spark):
    none = spark.createDataFrame([], "word string")
    assert spelling_variants(none).collect() == []
