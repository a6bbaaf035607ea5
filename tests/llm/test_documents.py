"""Document operators on small tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wardflow.llm import near_lines, piece_transducer
from wardflow.llm.language import fit_languages, identify_language
from wardflow.llm.near_documents import near_duplicate_documents
from wardflow.llm.near_lines import drop_repeated_lines
from wardflow.llm.pieces import decode_pieces, encode_pieces
from wardflow.llm.quality import fit_quality, score_quality
from wardflow.llm.source_mix import mix_sources
from wardflow.llm.token_store import describe_token_shards, write_token_shards
from wardflow.llm.wavelet import WaveletMatrix

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "l")]
ODD = [None, "", " \t\n", "one", "Two Words", "tab\tand  spaces   here", "naïve café 日本語 😀", "a\x00b don't, <|endoftext|> x"]
# Beside the needed columns, one whose name an operator also returns.
SCHEMA = "doc_id bigint, text string, source string, score string"


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _docs(spark, texts, source=None):
    return spark.createDataFrame([(i, t, source(i) if source else None, "x") for i, t in enumerate(texts)], SCHEMA)


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_documents_equal_brute_force(spark):
    base = [_text(s, 60 + 7 * s) for s in range(12)]
    edited = []
    for s, text in enumerate(base):
        for e in range(4):
            words = text.split()
            for at in np.random.default_rng(100 * s + e).choice(len(words), e, replace=False):
                words[at] = "changed"
            edited.append(" ".join(words))
    texts = [*ODD, *base, *edited, "one", "ONE", "two words"]
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r["doc_id"]: r for r in near_duplicate_documents(_docs(spark, texts)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == root
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_very_short_near_documents_are_linked(spark):
    texts = [_text(s, 8) for s in range(200)]
    shorter = [text.rsplit(" ", 1)[0] for text in texts]
    got = near_duplicate_documents(_docs(spark, [*texts, *shorter])).collect()
    assert all(r["component_id"] == r["doc_id"] % 200 for r in got)


def test_lines_keep_one_of_each_group(spark):
    long = _text(1, 60)
    near = long.replace(long.split()[30], "changed", 1)
    texts = [f"{long}\nshort line", f"own words stand here alone\n{long.upper()}!", near, None, "", "short line"]
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got[0] == (texts[0], 0) and got[1] == ("own words stand here alone", 1)
    assert got[3] == (None, 0) and got[4] == ("", 0) and got[5] == ("short line", 0)


def _misspelt(text: str, n: int, seed: int) -> str:
    words = text.split()
    for at in np.random.default_rng(seed).choice(len(words), n, replace=False):
        words[at] = words[at][:-1] + "z"
    return " ".join(words)


def test_lines_of_any_length_meet_their_near_copies(spark):
    lines = [(_text(1000 * n + s, n), n) for n in (5, 6, 8, 12, 20, 50, 200) for s in range(20)]
    copies = [_misspelt(line, max(1, n // 6), s) for s, (line, n) in enumerate(lines)]
    got = drop_repeated_lines(_docs(spark, [*[line for line, _ in lines], *copies])).collect()
    assert all(r["n_dropped"] == 0 for r in got if r["doc_id"] < len(lines))
    assert sum(r["n_dropped"] for r in got) >= 0.98 * len(lines)


def test_similar_lines_meet_among_unlike_ones_with_the_same_phrase(spark):
    own = [_text(s, 12) for s in range(40)]
    lines = [f"{_text(99, 20)} {words}" for words in own]
    copies = [f"{_text(99, 20)} {' '.join(w[:-1] + 'z' for w in words.split())}" for words in own]
    got = drop_repeated_lines(_docs(spark, [*lines, *copies])).collect()
    assert sorted(r["doc_id"] for r in got if r["n_dropped"]) == [40 + s for s in range(40)]


def test_unlike_lines_with_a_common_passage_are_told_apart_early(spark, monkeypatch):
    own = [[f"{word}{s}" for word in _text(s, 30).split()] for s in range(150)]
    lines = [" ".join([*words[: s % 30], _text(99, 20), *words[s % 30 :]]) for s, words in enumerate(own)]
    compared, confirmed = [], near_lines._confirmed

    def counted(known, pairs, similarity):
        compared.append(pairs.count())
        return confirmed(known, pairs, similarity)

    monkeypatch.setattr(near_lines, "_confirmed", counted)
    assert all(r["n_dropped"] == 0 for r in drop_repeated_lines(_docs(spark, lines)).collect())
    assert compared[-1] < len(lines)


def test_lines_without_spaces_are_compared_by_letters(spark):
    letters = [chr(0x4E00 + at) for at in np.random.default_rng(4).integers(0, 3000, 60)]
    line = "".join(letters[:30]) + "，" + "".join(letters[30:]) + "。"
    near = line.replace(letters[12], "改", 1)
    got = drop_repeated_lines(_docs(spark, [line, line, near, "你好，世界", "你好，世界"])).collect()
    assert sorted((r["doc_id"], r["n_dropped"]) for r in got) == [(0, 0), (1, 1), (2, 1), (3, 0), (4, 0)]


def test_long_lines_meet_whatever_their_number_of_words(spark):
    lines = [_text(1000 * n + s, n) for n in (127, 191, 255) for s in range(10)]
    got = drop_repeated_lines(_docs(spark, [*lines, *[f"{line} added" for line in lines]])).collect()
    assert sum(r["n_dropped"] for r in got) >= 0.8 * len(lines)


def test_lines_meet_their_copies_with_a_letter_changed_in_every_third_word(spark):
    lines = [(_text(1000 * n + s, n), n) for n in (6, 12, 15, 30, 60) for s in range(30)]
    copies = [" ".join(w[:-1] + "z" if at % 3 == 0 else w for at, w in enumerate(line.split())) for line, _ in lines]
    got = drop_repeated_lines(_docs(spark, [*[line for line, _ in lines], *copies])).collect()
    found = {n: sum(r["n_dropped"] for r in got if lines[r["doc_id"] % len(lines)][1] == n) for _, n in lines}
    assert all(n_found >= 27 for n_found in found.values()), found


def test_lines_of_one_repeated_word_meet_their_near_copies(spark):
    lines = [" ".join([word] * 60) for word in ("barn", "delst", "fikol", "gunar", "kimest")]
    got = drop_repeated_lines(_docs(spark, [*lines, *[f"{line} other" for line in lines]])).collect()
    assert [r["n_dropped"] for r in sorted(got, key=lambda r: r["doc_id"])] == [0] * 5 + [1] * 5


def test_mix_meets_reshared_targets(spark):
    texts = [_text(i, 40 + i) for i in range(90)] + [None, ""]
    names = ["b", "a", None]
    docs = _docs(spark, texts, lambda i: "tiny" if i == 0 else names[i % 3])
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs).collect()))
    sizes = {r["doc_id"]: r["size"] for r in rows}
    assert all(sizes[i] == len((t or "").split()) for i, t in enumerate(texts))
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    order = ["a", "b", "tiny", None]
    own = {s: sum(sizes[i] for i in sizes if ("tiny" if i == 0 else names[i % 3]) == s) for s in order}
    weight, target, free = dict(zip(order, (1, 2, 3, 1))), {}, set(order)
    while True:
        rest = sum(own.values()) - sum(target[s] for s in order if s not in free)
        target |= {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if target[s] > 3 * own[s]}
        if not over:
            break
        free -= over
        target |= {s: 3 * own[s] for s in over}
    for s in order:
        mine = [r for r in rows if ("tiny" if r["doc_id"] == 0 else names[r["doc_id"] % 3]) == s]
        assert mine[0]["target"] == pytest.approx(target[s])
        assert abs(sum(r["taken"] for r in mine) - target[s]) <= 16


def test_token_files_hold_the_tokenizers_ids(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It'S 'tis,'s H̱a ẖa İ", _text(3, 300)]
    write_token_shards(_docs(spark, texts).repartition(3), str(tmp_path / "ids"), path)
    got = sorted(map(tuple, describe_token_shards(spark.read.parquet(str(tmp_path / "ids"))).collect()))
    library, start, want = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


@pytest.mark.parametrize("size", [0, 1, 511, 5000])
def test_wavelet_matrix_answers_like_the_sequence(size):
    ids = np.random.default_rng(size).integers(0, 40, size)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.from_ids(ids, 6).to_bytes())
    assert (matrix.ids() == ids).all()
    assert all(matrix[i] == ids[i] for i in range(0, size, 37))
    assert all(matrix.count(t, size // 3, size) == (ids[size // 3 :] == t).sum() for t in range(64))
    assert all(matrix.find(int(ids[i]), int((ids[:i] == ids[i]).sum())) == i for i in range(0, size, 97))


def test_pieces_equal_the_library_and_come_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD, " lead  and   trail ", "x" + " " * 20 + "y", _text(5, 200)]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in decode_pieces(encode_pieces(_docs(spark, texts), path), path).collect():
        text = texts[row["doc_id"]] or ""
        assert (row["pieces"], row["text"]) == (library.encode(text), text)


def test_encoder_remembers_a_bounded_number_of_words(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    monkeypatch.setattr(piece_transducer, "_MOST_CACHED", 50)
    text = " ".join(f"{a}{b}" for a in WORDS[:30] for b in WORDS[:30])
    machine = piece_transducer.compile_transducer(path)
    assert machine.encode(f"{text} {text}") == sentencepiece.SentencePieceProcessor(model_file=path).encode(f"{text} {text}")
    assert len(machine.cache) + len(machine.older) <= 100


def test_quality_separates_marked_texts_and_scores_odd_ones(spark):
    texts = [_text(i, 50) if i % 3 else _text(i, 50).replace(" ", "### ").upper() for i in range(300)]
    docs = _docs(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id bigint, label int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))


def test_language_is_learned_and_unknown_without_letters(spark):
    texts = [_text(i, 40) if i % 2 else _text(i, 40).translate(str.maketrans("aeiou", "öäüéñ")) for i in range(200)]
    docs = _docs(spark, [*texts, *ODD, "123 ..."], lambda i: "x" if i % 2 else "y")
    labels = docs.where("doc_id < 100").selectExpr("doc_id", "source as lang")
    got = {r["doc_id"]: r for r in identify_language(docs, fit_languages(docs, labels)).collect()}
    assert np.mean([got[i]["lang_pred"] == ("x" if i % 2 else "y") for i in range(100, 200)]) > 0.95
    assert [got[200 + i]["lang_pred"] == "und" for i in (0, 1, 2, 8)] == [True] * 4


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    assert near_duplicate_documents(docs).count() == 0
    assert drop_repeated_lines(docs).count() == 0
    assert mix_sources(docs).count() == 0
    assert score_quality(docs, fit_quality(docs, labels)).count() == 0
    assert identify_language(docs, fit_languages(docs, docs.selectExpr("doc_id", "source as lang"))).count() == 0
