"""Words and word shingles of whole text columns, hashed with numpy over the raw bytes.

A batch of texts is one byte buffer with offsets, so words are found and hashed for all
texts at once instead of one Python string at a time. A word is a run of bytes other than
space and the control characters 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Constants of the public splitmix64 finaliser, an invertible mixing of 64 bits.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)

# Masks that keep the first n bytes of a little-endian 8-byte load.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX_A
    x ^= x >> np.uint64(27)
    x *= _MIX_B
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a batch: 64-bit hash, byte length and, per text, where its words start."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offsets of each text; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + texts.offset + 1)[texts.offset :]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def capitals(raw: np.ndarray) -> np.ndarray:
    """Where the bytes A-Z stand."""
    return (raw - np.uint8(65)) < 26


def portions(texts: pa.Array, most: int) -> list[slice]:
    """Cut texts into runs of at most ``most`` bytes, or of one longer text, to bound arrays made from them."""
    ends = text_bytes(texts)[1][1:]
    cuts, at = [], 0
    while at < len(ends):
        begin = at
        at = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        cuts.append(slice(begin, at))
    return cuts


def split_words(
    texts: pa.Array,
    folded: Callable[[np.ndarray], np.ndarray] | None = capitals,
    cuts: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Words:
    """Find and hash the words of every text.

    ``folded`` tells which capitals are hashed as small letters (none if null). ``cuts``
    may mark further bytes at which a new word begins.
    """
    raw, bounds = text_bytes(texts)
    n = raw.size
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, np.zeros(len(bounds), np.int64), raw, none)
    data = np.zeros(n + 8, np.uint8)
    data[:n] = raw
    if folded is not None:
        data[:n] += folded(raw).astype(np.uint8) << np.uint8(5)
    blank = np.ones(n + 2, bool)
    blank[1:-1] = (raw == 32) | ((raw - np.uint8(9)) < 5)
    solid = ~blank[1:-1]
    first, last = blank[:-2].copy(), blank[2:].copy()
    first[bounds[:-1][bounds[:-1] < n]] = True
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    if cuts is not None:
        begins = np.flatnonzero(cuts(raw))
        first[begins] = True
        last[begins[begins > 0] - 1] = True
    starts = np.flatnonzero(solid & first)
    lengths = np.flatnonzero(solid & last) + 1 - starts
    return Words(hash_spans(data, starts, lengths), lengths, np.searchsorted(starts, bounds), raw, starts)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans eight bytes at a time; ``data`` has 8 spare bytes at its end."""
    eight = np.ndarray((data.size - 7,), dtype="<u8", buffer=data, strides=(1,))
    out = lengths.astype(np.uint64) * _STEP
    live, at, left = np.arange(starts.size), starts, lengths
    while live.size:
        chunk = eight[at] & _KEEP[np.minimum(left, 8)]
        out[live] = mix64((out[live] + _STEP) ^ chunk)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def _chain(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """One hash for the ``width`` consecutive word hashes that begin at each ``first``."""
    out = np.full(first.size, width, np.uint64)
    for k in range(width):
        out = out * _MIX_B + hashes[first + k]
        out ^= out >> np.uint64(29)
    return mix64(out)


def shingle_sets(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every text, sorted within the text, and their offsets.

    A text with fewer than ``width`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    counts = words.counts
    n_raw = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    ends = np.cumsum(n_raw)
    begins = ends - n_raw
    hashes = np.empty(int(ends[-1]) if ends.size else 0, np.uint64)
    owner = np.repeat(np.arange(counts.size), n_raw)
    first = words.offsets[:-1][owner] + np.arange(hashes.size) - begins[owner]
    spans = np.minimum(counts, width)[owner]
    for w in range(1, width + 1):
        of_width = spans == w
        if of_width.any():
            hashes[of_width] = _chain(words.hashes, first[of_width], w)
    for b, e in zip(begins.tolist(), ends.tolist()):
        if e - b > 1:
            hashes[b:e].sort()
    fresh = np.ones(hashes.size, bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[fresh], minlength=counts.size))])
    return hashes[fresh], offsets.astype(np.int64)
