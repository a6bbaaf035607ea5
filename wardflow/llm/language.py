"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions, gives every position a distribution
over the languages, and pools these over a whole text. Texts are read in windows of fixed
length, many at a time. It is trained here by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.hashing import capitals, text_bytes
from wardflow.llm.sampling import labelled_sample

WINDOW = 48
HIDDEN = 8
PAD = 256
_ROWS = 1024


@dataclass
class Reader:
    """A gated recurrent layer for one direction.

    Arrays are laid out (unit, row), and each step writes to buffers made once, since new
    arrays would cost more than the arithmetic.
    """

    inputs: np.ndarray  # update, reset and candidate inputs of every byte value
    gates: np.ndarray
    candidate: np.ndarray
    trace: list = field(default_factory=list)

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Reader:
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(draw(3 * HIDDEN, PAD + 1), draw(2 * HIDDEN, HIDDEN), draw(HIDDEN, HIDDEN))

    def run(self, codes: np.ndarray, order: range, keep: bool = False) -> np.ndarray:
        """States (position, unit, row) at every position of codes (position, row)."""
        rows = codes.shape[1]
        states = np.empty((codes.shape[0], HIDDEN, rows), np.float32)
        given = np.empty((3 * HIDDEN, rows), np.float32)
        gate = np.empty((2 * HIDDEN, rows), np.float32)
        update, reset = gate[:HIDDEN], gate[HIDDEN:]
        new, mixed = np.empty((2, HIDDEN, rows), np.float32)
        state = np.zeros((HIDDEN, rows), np.float32)
        self.trace = []
        for t in order:
            np.take(self.inputs, codes[t], axis=1, out=given, mode="clip")
            np.matmul(self.gates, state, out=gate)
            gate += given[: 2 * HIDDEN]
            gate *= 0.5  # the logistic function as a hyperbolic tangent
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            np.multiply(reset, state, out=mixed)
            np.matmul(self.candidate, mixed, out=new)
            new += given[2 * HIDDEN :]
            np.tanh(new, out=new)
            if keep:
                self.trace.append((t, state, gate.copy(), new.copy()))
            np.subtract(new, state, out=new)
            new *= update
            state = np.add(state, new, out=states[t])
        return states

    def slopes(self, codes: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the layer's arrays, from those of its states, backwards in time."""
        by_input, gates, candidate = (np.zeros_like(a) for a in (self.inputs, self.gates, self.candidate))
        carried = np.zeros(wanted.shape[1:], np.float32)
        one_hot = np.zeros((codes.shape[1], PAD + 1), np.float32)
        row = np.arange(codes.shape[1])
        for t, state, gate, new in reversed(self.trace):
            update, reset = gate[:HIDDEN], gate[HIDDEN:]
            carried = carried + wanted[t]
            by_new = carried * update * (1 - new**2)
            by_mixed = self.candidate.T @ by_new
            by_gate = np.concatenate(
                [carried * (new - state) * update * (1 - update), by_mixed * state * reset * (1 - reset)]
            )
            candidate += by_new @ (reset * state).T
            gates += by_gate @ state.T
            one_hot[row, codes[t]] = 1
            by_input += np.concatenate([by_gate, by_new]) @ one_hot
            one_hot[row, codes[t]] = 0
            carried = carried * (1 - update) + by_mixed * reset + self.gates.T @ by_gate
        return [by_input, gates, candidate]


class LanguageModel:
    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = [Reader.fresh(rng), Reader.fresh(rng)]
        self.output = rng.normal(0, 0.3, (len(languages), 2 * HIDDEN)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def positions(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Probabilities (position, language, row) of codes (position, row), and the states."""
        steps = range(codes.shape[0])
        states = [r.run(codes, o, keep) for r, o in zip(self.readers, (steps, steps[::-1]))]
        level = np.matmul(self.output[:, :HIDDEN], states[0])
        level += np.matmul(self.output[:, HIDDEN:], states[1])
        level += self.bias
        np.clip(level, -40, 40, out=level)
        np.exp(level, out=level)
        level /= level.sum(axis=1, keepdims=True)
        return level, states

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 300, rows: int = 256, rate: float = 0.02) -> None:
        """Train on windows (row, position) of known language with adaptive moments."""
        rng = np.random.default_rng(2)
        arrays = [a for r in self.readers for a in (r.inputs, r.gates, r.candidate)] + [self.output, self.bias]
        moments = [(np.zeros_like(a), np.zeros_like(a)) for a in arrays]
        for step in range(1, steps + 1):
            drawn = rng.integers(0, labels.size, rows)
            codes, truth = np.ascontiguousarray(windows[drawn].T), labels[drawn]
            error, states = self.positions(codes, keep=True)
            error[:, truth, np.arange(rows)] -= 1
            error *= (codes != PAD)[:, None] / np.float32(rows * codes.shape[0])
            by_state = np.matmul(self.output.T, error)
            found = [
                *self.readers[0].slopes(codes, by_state[:, :HIDDEN]),
                *self.readers[1].slopes(codes, by_state[:, HIDDEN:]),
                np.concatenate([np.matmul(error, s.transpose(0, 2, 1)).sum(axis=0) for s in states], axis=1),
                error.sum(axis=(0, 2))[:, None],
            ]
            pace = rate * min(1.0, 3 * (1 - step / steps) + 0.05)
            for array, slope, (mean, square) in zip(arrays, found, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                array -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        for reader in self.readers:
            reader.trace = []

    def documents(self, texts: pa.Array) -> np.ndarray:
        """Mean language probabilities over all positions of every text; zeros if empty."""
        codes, owner = windows_of(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, owner.size, _ROWS):
            part = np.ascontiguousarray(codes[at : at + _ROWS].T)
            level, _ = self.positions(part)
            level *= (part != PAD)[:, None]
            np.add.at(total, owner[at : at + _ROWS], level.sum(axis=0).T)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts in windows (row, position), A-Z as a-z, and each window's text."""
    raw, bounds = text_bytes(texts)
    data = np.append(raw + (capitals(raw).astype(np.uint8) << np.uint8(5)), np.zeros(WINDOW, np.uint8))
    size = np.diff(bounds)
    each = -(-size // WINDOW)
    owner = np.repeat(np.arange(size.size), each)
    start = (np.arange(owner.size) - np.repeat(np.cumsum(each) - each, each)) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    codes = data[bounds[owner][:, None] + at].astype(np.int64)
    codes[at >= size[owner][:, None]] = PAD
    return codes, owner


def fit_languages(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, windows_each: int = 6
) -> LanguageModel:
    """Train on at most ``windows_each`` windows, spread over the text, of ``sample_rows`` documents.

    ``labels`` has ``doc_id`` and ``lang``; null languages are left out. The network learns
    the languages that the sample holds; without any it knows none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, owner = windows_of(batch["text"])
            starts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            picked = [
                np.unique(np.linspace(b, e - 1, windows_each).astype(np.int64))
                for b, e in zip(starts[:-1], starts[1:])
                if e > b
            ]
            rows = np.concatenate(picked) if picked else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(owner[rows])), pa.array([codes[r].astype(np.int16).tobytes() for r in rows], pa.binary())],
                names=["lang", "codes"],
            )

    known = labels.where("lang is not null").select("doc_id", "lang")
    sample = labelled_sample(docs.select("doc_id", "text"), known, sample_rows, 5).select("text", "lang")
    rows = sample.mapInArrow(cut, "lang string, codes binary").orderBy("codes", "lang").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    model = LanguageModel(languages)
    if languages:
        codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.int16).reshape(-1, WINDOW).astype(np.int64)
        model.fit(codes, np.searchsorted(languages, rows["lang"].to_pylist()))
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``lang_pred`` and ``score``, the pooled probability of that language. A null text, or
    one without any letter, is ``und`` with score 0, as is every text if the model knows
    no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), 500):
            level = sent.value.documents(texts.slice(at, 500))
            names += [sent.value.languages[k] for k in level.argmax(axis=1)]
            scores.append(level.max(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else np.zeros(0))],
            names=["lang_pred", "score"],
        )

    if not model.languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", lettered.alias("lettered"), predict("text").alias("found"))
    return found.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("found.lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.least(F.col("found.score"), F.lit(1.0))).otherwise(0.0).alias("score"),
    )
