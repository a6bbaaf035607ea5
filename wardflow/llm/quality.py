"""Document quality by a factorisation machine over words, structure and metadata.

Every word occurrence is a feature, hashed to a slot. Structure statistics (shares of
capitals, marks, digits, repeated words and so on) and numeric metadata are cut into levels, one
slot each. Each slot has a weight and a short vector; the product of two slots' vectors
weighs their occurring together. The sum over all pairs equals half the square of the sum
minus the sum of squares, so that a text is scored in time linear in its length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.hashing import split_words, text_bytes
from wardflow.llm.sampling import labelled_sample

WORD_SLOTS = 1 << 16
LEVELS = 32
_PORTION = 1000


@dataclass
class Features:
    """Slots of all texts in a row, where each text's slots start, and their values."""

    slots: np.ndarray
    offsets: np.ndarray
    values: np.ndarray


def _byte_classes() -> np.ndarray:
    kinds = np.zeros((5, 256), np.float32)
    kinds[0, 65:91] = 1  # capitals
    kinds[1, [*range(65, 91), *range(97, 123), *range(128, 256)]] = 1  # letters
    kinds[2, 48:58] = 1  # digits
    kinds[3, [c for c in range(33, 127) if not chr(c).isalnum()]] = 1  # marks
    kinds[4, [10, 13]] = 1  # line ends
    return kinds


_CLASSES = _byte_classes()


def text_features(texts: pa.Array, metadata: Sequence[pa.Array] = ()) -> Features:
    """Features of every text; a null text counts as empty, null metadata as its own level."""
    raw, bounds = text_bytes(texts)
    words = split_words(texts)
    counts, size = words.counts, np.maximum(np.diff(bounds), 1)
    histogram = np.stack(
        [np.bincount(raw[b:e], minlength=256) for b, e in zip(bounds[:-1], bounds[1:])] or [np.zeros(256)]
    )[: len(texts)]
    capital, letter, digit, mark, line = (histogram @ _CLASSES.T).T if len(texts) else np.zeros((5, 0))
    owner = np.repeat(np.arange(counts.size), counts)

    def repeated(back: int) -> np.ndarray:
        same = (words.hashes[back:] == words.hashes[:-back]) & (owner[back:] == owner[:-back])
        return np.bincount(owner[back:][same], minlength=counts.size) / np.maximum(counts, 1)

    ends = raw[words.starts + words.lengths - 1] if words.starts.size else raw[:0]
    marked = np.bincount(owner[_CLASSES[3, ends] > 0], minlength=counts.size) / np.maximum(counts, 1)
    stats = [
        capital / np.maximum(letter, 1),
        digit / size,
        4 * mark / size,
        letter / size,
        10 * line / size,
        marked,
        repeated(1),
        repeated(2),
        np.log1p(counts) / 14,
        np.log1p(letter / np.maximum(counts, 1)) / 6,
    ]
    levels = [np.minimum(np.clip(s, 0, 1) * (LEVELS - 2), LEVELS - 2).astype(np.int64) for s in stats]
    for column in metadata:
        known = column.is_valid().to_numpy(zero_copy_only=False)
        value = column.cast(pa.float64()).fill_null(0).to_numpy()
        scaled = np.log1p(np.abs(np.nan_to_num(value))) / 25
        levels.append(np.where(known, np.minimum(scaled * (LEVELS - 2), LEVELS - 2).astype(np.int64), LEVELS - 1))
    structure = WORD_SLOTS + np.arange(len(levels)) * LEVELS + np.stack(levels, axis=1)

    width = len(levels)
    offsets = words.offsets + np.arange(counts.size + 1) * width
    slots = np.empty(int(offsets[-1]), np.int64)
    values = np.ones(slots.size, np.float32)
    at = np.arange(words.hashes.size) + owner * width
    slots[at] = (words.hashes & np.uint64(WORD_SLOTS - 1)).astype(np.int64)
    values[at] = np.repeat(8 / np.maximum(counts, 1), counts)
    slots[(offsets[1:, None] - width + np.arange(width)).ravel()] = structure.ravel()
    return Features(slots, offsets, values)


class FactorisationMachine:
    """Probability of label 1; fitted by mini-batches with per-slot step sizes."""

    def __init__(self, slots: int, factors: int = 8, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.table = np.zeros((slots, factors + 1), np.float32)
        self.table[:, 1:] = rng.normal(0, 0.02, (slots, factors))
        self.bias = 0.0

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = self.table[x.slots] * x.values[:, None]
        starts = x.offsets[:-1]
        total = np.add.reduceat(rows, starts, axis=0)
        squares = np.add.reduceat(rows[:, 1:] ** 2, starts, axis=0)
        margin = self.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(axis=1)
        return margin, total, rows

    def scores(self, x: Features) -> np.ndarray:
        if x.offsets.size < 2:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[0].astype(np.float64), -30, 30)))

    def fit(self, batches: Sequence[tuple[Features, np.ndarray]], steps: int = 240, step: float = 0.05) -> None:
        steepness = np.full(self.table.shape, 1e-4, np.float32)
        for x, label in islice(cycle(batches), steps):
            margin, total, rows = self._sums(x)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) / label.size
            self.bias -= step * float(error.sum())
            owner = np.repeat(np.arange(label.size), np.diff(x.offsets))
            share = (error[owner] * x.values).astype(np.float32)
            used, place = np.unique(x.slots, return_inverse=True)
            slope = np.empty((used.size, self.table.shape[1]), np.float32)
            slope[:, 0] = np.bincount(place, share, used.size)
            for f in range(1, self.table.shape[1]):
                slope[:, f] = np.bincount(place, share * (total[owner, f] - rows[:, f]), used.size)
            slope += 1e-5 * self.table[used]
            steepness[used] += slope**2
            self.table[used] -= step * slope / np.sqrt(steepness[used])


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), sample_rows: int = 8000) -> FactorisationMachine:
    """Fit the model on at most ``sample_rows`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1).

    Without labelled documents every score is 0.5.
    """
    sample = labelled_sample(docs.select("doc_id", "text", *metadata), labels.where("label in (0, 1)"), sample_rows, 3)
    rows = sample.orderBy("doc_id").toArrow()
    model = FactorisationMachine(WORD_SLOTS + LEVELS * (10 + len(metadata)))
    order = np.random.default_rng(11).permutation(rows.num_rows)
    batches = []
    for at in range(0, rows.num_rows, 250):
        part = rows.take(pa.array(order[at : at + 250])).combine_chunks()
        columns = [part[c].combine_chunks() for c in ("text", *metadata)]
        batches.append((text_features(columns[0], columns[1:]), part["label"].to_numpy().astype(np.float32)))
    model.fit(batches)
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """Add ``score``, the probability of label 1, to every document.

    ``docs`` has ``text`` and the ``metadata`` columns; all columns are returned, and one
    already called ``score`` is replaced. Null and empty texts are scored by their
    structure like any other.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = ["text", *metadata]

    @F.arrow_udf("double")
    def score(text: pa.Array, *rest: pa.Array) -> pa.Array:
        parts = [
            sent.value.scores(text_features(text.slice(at, _PORTION), [c.slice(at, _PORTION) for c in rest]))
            for at in range(0, len(text), _PORTION)
        ]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", score(*names))
