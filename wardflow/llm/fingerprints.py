"""Document fingerprints that tell how much of one text another one holds.

A text's shingles are its runs of 8 bytes. Their hashes spread evenly over the numbers
below 2**40, and a fingerprint retains every hash below a fixed fraction of them. So a long
text keeps more than a short one, both keep the same part of what they share, and the
fingerprint of a whole is that of its merged parts. Texts with too few such hashes keep
their smallest ones beyond the threshold as well, which makes short texts comparable too.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from wardflow.llm.hashing import capitals, mix64, portions, text_bytes

SPAN = 8
ONE_IN = 32
LEAST = 64
HASH_BYTES = 5
THRESHOLD = np.uint64((1 << (8 * HASH_BYTES)) // ONE_IN)
PORTION = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_DROPPED = np.uint64(64 - 8 * HASH_BYTES)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each text, as a base64 string; equal texts have equal ones.

    A-Z count as a-z. Null and empty texts have the empty string, texts of up to 8 bytes
    one hash of the whole.
    """
    return _fingerprint(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Estimated share, 0 to 1, of two texts' distinct shingles that both hold.

    It is exact where both texts have fewer than ``LEAST`` shingles. Two empty fingerprints
    are alike (1), an empty and another one are not (0). Null if a fingerprint is null.
    """
    return _likeness(one, other)


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimated share, 0 to 1, of the distinct shingles of ``part`` that ``whole`` holds.

    Null if ``part`` retains no hash that ``whole`` would retain as well.
    """
    return _containment(part, whole)


def merged(one: Column | str, other: Column | str) -> Column:
    """The fingerprint of two texts' shingles together, from their fingerprints alone."""
    return _merged(one, other)


def shingle_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of all shingles of each text, repeats included."""
    raw, bounds = text_bytes(texts)
    data = np.zeros(raw.size + SPAN, np.uint8)
    data[: raw.size] = raw + (capitals(raw).astype(np.uint8) << np.uint8(5))
    spans = np.ndarray((raw.size,), dtype="<u8", buffer=data, strides=(1,)).copy()
    lengths = np.diff(bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < SPAN))
    # What follows a short text in the buffer is no part of it.
    spans[bounds[short]] &= (np.uint64(1) << (8 * lengths[short]).astype(np.uint64)) - np.uint64(1)
    counts = np.where(lengths >= SPAN, lengths - SPAN + 1, lengths > 0)
    hashes = mix64(spans + _ODD) >> _DROPPED
    return [hashes[begin : begin + n] for begin, n in zip(bounds[:-1].tolist(), counts.tolist())]


def retained(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes below the threshold, or the ``LEAST`` smallest if they are fewer."""
    low = np.unique(hashes[hashes < THRESHOLD])
    return low if low.size >= LEAST else np.unique(hashes)[:LEAST]


def _limit(kept: np.ndarray) -> int:
    """Below this number a fingerprint holds every hash of its text."""
    return 1 << (8 * HASH_BYTES) if kept.size < LEAST else max(int(kept[-1]) + 1, int(THRESHOLD))


def _encoded(kept: np.ndarray) -> str:
    wide = kept.astype(">u8").view(np.uint8).reshape(-1, 8)
    return base64.b64encode(wide[:, 8 - HASH_BYTES :].tobytes()).decode()


def _decoded(text: str) -> np.ndarray:
    packed = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, HASH_BYTES)
    wide = np.zeros((len(packed), 8), np.uint8)
    wide[:, 8 - HASH_BYTES :] = packed
    return wide.view(">u8").ravel().astype(np.uint64)


def fingerprints_of(texts: pa.Array) -> pa.Array:
    """:func:`fingerprint` for work on Arrow batches."""
    return pa.array(
        [_encoded(retained(h)) for p in portions(texts, PORTION) for h in shingle_hashes(texts[p])], pa.string()
    )


def _of_pairs(measure: Callable[[np.ndarray, np.ndarray], object], kind: pa.DataType) -> Callable:
    def run(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if a is None or b is None else measure(_decoded(a), _decoded(b))
                for a, b in zip(ones.to_pylist(), others.to_pylist())
            ],
            kind,
        )

    return run


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """How many hashes both, ``a`` and ``b`` hold where both are complete."""
    limit = min(_limit(a), _limit(b))
    a, b = (x[: np.searchsorted(x, np.uint64(limit))] for x in (a, b))
    return np.intersect1d(a, b, assume_unique=True).size, a.size, b.size


def _alike(a: np.ndarray, b: np.ndarray) -> float:
    if not a.size or not b.size:
        return float(a.size == b.size)
    both, n_a, n_b = _shared(a, b)
    return both / (n_a + n_b - both)


def _held(a: np.ndarray, b: np.ndarray) -> float | None:
    both, n_a, _ = _shared(a, b)
    return both / n_a if n_a else None


likeness_of = _of_pairs(_alike, pa.float64())

_fingerprint = arrow_udf(fingerprints_of, StringType())
_likeness = arrow_udf(likeness_of, DoubleType())
_containment = arrow_udf(_of_pairs(_held, pa.float64()), DoubleType())
_merged = arrow_udf(
    _of_pairs(lambda a, b: _encoded(retained(np.concatenate([a, b]))), pa.string()), StringType()
)
