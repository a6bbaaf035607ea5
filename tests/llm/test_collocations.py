"""Phrase collocations of made-up texts, compared with plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wardflow.llm import collocations
from wardflow.llm.collocations import phrase_collocations
from wardflow.llm.quotient_filter import Counters, Permutation, restored, stored

WORDS = ["alpha", "Beta", "gamma", "délta", "ε", "zeta", "e-t-a", "theta x"]


def _counted(rows, least, percent, top):
    texts = defaultdict(list)
    for _, text, lang in rows:
        texts[lang or "und"].append(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    result = []
    for lang, group in texts.items():
        counts = [Counter() for _ in range(4)]
        for piece in (p for text in group for p in re.split(r"[.,;:!?\n-\r]", text)):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[size].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
        held = defaultdict(int)
        for phrase, f in counts[3].items():
            for part in (phrase[:2], phrase[1:]):
                held[part] = max(held[part], f if f >= least else 0)
        found = []
        for phrase, a in [*counts[2].items(), *counts[3].items()]:
            if a < least or (held[phrase] and 100 * held[phrase] >= percent * a):
                continue
            parts = [(counts[k][phrase[:k]], counts[len(phrase) - k][phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        n = counts[1].total()
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(result)


def _rows(n: int):
    rng = np.random.default_rng(3)
    chances = 1 / np.arange(1, len(WORDS) + 1)
    marks = [" ", " ", " ", " ", " ", " \t ", ", ", ".", "\n"]
    rows = []
    for i in range(n):
        words = rng.choice(WORDS, rng.integers(1, 60), p=chances / chances.sum())
        text = "".join(w + m for w, m in zip(words, rng.choice(marks, words.size)))
        rows.append((i, text, [None, "en", "en", "en", "fr"][i % 5]))
    return [*rows, (n, None, "en"), (n + 1, "", "fr"), (n + 2, " .\t,", "de"), (n + 3, "New " * 50_000, "en")]


@pytest.mark.parametrize("merged, turn", [(collocations.MERGED, collocations.TURN), (500, 2)])
def test_phrases_equal_plain_counting(spark, monkeypatch, merged, turn):
    # Small bounds make the filters go through several turns of merging.
    monkeypatch.setattr(collocations, "MERGED", merged)
    monkeypatch.setattr(collocations, "TURN", turn)
    rows = _rows(300)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(5)
    for least, percent, top in ((10, 50, 2000), (3, 90, 7)):
        got = sorted(tuple(r) for r in phrase_collocations(docs, least, percent, top).collect())
        assert got == _counted(rows, least, percent, top)


def test_rare_words_do_not_widen_the_filters(spark):
    rare = " ".join(f"rare{i}" for i in range(5000))
    docs = spark.createDataFrame([(0, f"one two {rare}", "en"), (1, "one two. " * 20, "en")], "doc_id int, text string, lang string")
    widths = []
    with pytest.MonkeyPatch.context() as patch:
        counted = collocations._counted
        patch.setattr(collocations, "_counted", lambda coded, bits, *rest: widths.append(bits) or counted(coded, bits, *rest))
        assert [r["phrase"] for r in phrase_collocations(docs).collect()] == ["one two"]
    assert widths[0] <= 2


def test_filters_of_a_large_corpus_are_written_once():
    assert collocations._depths(22, 2_000_000_000) == [10]


def test_no_documents_and_no_phrases(spark):
    docs = spark.createDataFrame([(1, "one word", "en")], "doc_id bigint, text string, lang string")
    assert phrase_collocations(docs).collect() == [] and phrase_collocations(docs.limit(0)).collect() == []


@pytest.mark.parametrize("size, bits", [(2, 1), (2, 17), (3, 8), (3, 32)])
def test_filters_lose_nothing(size, bits):
    rng = np.random.default_rng(bits)
    ids = [rng.integers(0, 1 << bits, 4000) for _ in range(size)]
    form = Permutation(size, bits)
    quotients, remainders = form.quotients(ids)
    assert all((x == y).all() for x, y in zip(form.ids(quotients, remainders), ids))
    first, slots = 0, 1 << bits
    if bits > 20:
        first, slots = (int(quotients[0]) >> 12) << 12, 1 << 12
    inside = (quotients >= first) & (quotients < first + slots)
    counters = Counters.summed(quotients[inside], remainders[inside])
    again = restored(*stored(counters, first, slots, bits * (size - 1)), first, slots, bits * (size - 1))
    both = Counters.summed(*(np.concatenate([x, x]) for x in (again.quotients, again.remainders, again.counts)))
    want = Counter(zip(*(x[inside].tolist() for x in ids)))
    found = zip(*(x.tolist() for x in form.ids(both.quotients, both.remainders)), both.counts.tolist())
    assert {tuple(row[:-1]): row[-1] for row in found} == {k: 2 * v for k, v in want.items()}
