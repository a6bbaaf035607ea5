"""One-permutation MinHash signatures with optimal densification, cut into bands."""

from __future__ import annotations

import numpy as np

from wardflow.llm.hashing import mix64

_SALT = np.uint64(0x9E3779B97F4A7C15)


def signatures(hashes: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """Smallest hash per bin of every set, empty bins filled from others of the same set.

    One pass puts each hash into one of ``bins`` bins (a power of two) by its top bits.
    An empty bin takes the value of another bin that a hash of the empty bin's own number
    and the attempt picks, tried until a filled one is met, so that two sets agree in any
    bin with the probability of their Jaccard similarity. ``hashes`` are sorted within
    each set; an empty set keeps zeros.
    """
    n = offsets.size - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    cell = owner * bins + (hashes >> np.uint64(64 - int(np.log2(bins)))).astype(np.int64)
    first = np.ones(cell.size, bool)
    first[1:] = cell[1:] != cell[:-1]
    out = np.zeros(n * bins, np.uint64)
    filled = np.zeros(n * bins, bool)
    out[cell[first]] = hashes[first]
    filled[cell[first]] = True
    gaps = np.flatnonzero(~filled & np.repeat(np.diff(offsets) > 0, bins))
    salt = np.zeros(1, np.uint64)
    while gaps.size:
        salt += _SALT
        pick = mix64((gaps % bins).astype(np.uint64) + salt) & np.uint64(bins - 1)
        donor = gaps - gaps % bins + pick.astype(np.int64)
        hit = filled[donor]
        out[gaps[hit]] = out[donor[hit]]
        gaps = gaps[~hit]
    return out.reshape(n, bins)


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit bucket key per band of ``rows`` bins; the band's number is part of the key."""
    count = signature.shape[1] // rows
    cut = signature[:, : count * rows].reshape(-1, count, rows)
    key = np.broadcast_to(np.arange(count, dtype=np.uint64) * _SALT, cut.shape[:2]).copy()
    for k in range(rows):
        key = mix64(key ^ cut[:, :, k]) + _SALT
    return key
