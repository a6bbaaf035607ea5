"""Exact counters of word sequences in compact, sorted filters that can be merged.

A sequence of word ids is a number of fixed width. An invertible permutation spreads these
numbers evenly; the permuted number is cut into a quotient and a remainder. A filter is a
table with one slot per quotient: it stores how many remainders each slot has, the
remainders in full and their counters, but no quotient. Nothing is lost, so two filters are
merged by adding counters, and the word ids can be restored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardflow.llm.hashing import mix64

_ROUNDS = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


@dataclass
class Counters:
    """Permuted sequences as quotients and remainders, sorted and distinct, with their counts."""

    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(cls, quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray | None = None) -> Counters:
        """Sort and add up equal sequences; each stands for one if ``counts`` is null."""
        order = np.lexsort((remainders, quotients))
        quotients, remainders = quotients[order], remainders[order]
        fresh = np.ones(order.size, bool)
        fresh[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
        first = np.flatnonzero(fresh)
        if counts is None:
            total = np.diff(np.append(first, order.size))
        else:
            total = np.add.reduceat(counts[order], first) if first.size else np.zeros(0, np.int64)
        return cls(quotients[first], remainders[first], total)


class Permutation:
    """Packs ``size`` word ids below 2**``bits`` and permutes them; ``bits`` may be 32 at most."""

    def __init__(self, size: int, bits: int):
        if bits > 32 or size not in (2, 3):
            raise ValueError(f"cannot pack {size} word ids of {bits} bits")
        self.size, self.bits = size, bits
        self.masks = [(1 << bits) - 1, (1 << (bits * (size - 1))) - 1]

    def quotients(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Quotients of ``bits`` bits and remainders that hold the rest."""
        first, *others = (x.astype(np.uint64) for x in ids)
        rest = others[0] if self.size == 2 else (others[0] << np.uint64(self.bits)) | others[1]
        for turn, step in enumerate(_ROUNDS):
            first, rest = self._turned(first, rest, turn, step)
        return first, rest

    def ids(self, quotients: np.ndarray, remainders: np.ndarray) -> list[np.ndarray]:
        """The word ids of permuted sequences."""
        first, rest = quotients.astype(np.uint64), remainders.astype(np.uint64)
        for turn, step in reversed(list(enumerate(_ROUNDS))):
            first, rest = self._turned(first, rest, turn, step)
        others = [rest] if self.size == 2 else [rest >> np.uint64(self.bits), rest & np.uint64(self.masks[0])]
        return [x.astype(np.int64) for x in (first, *others)]

    def _turned(self, first, rest, turn: int, step: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """Change one part by a hash of the other; doing so twice changes nothing."""
        if turn % 2:
            return first ^ (mix64(rest + step) & np.uint64(self.masks[0])), rest
        return first, rest ^ (mix64(first + step) & np.uint64(self.masks[1]))


def stored(counters: Counters, first: int, slots: int, width: int) -> tuple[bytes, bytes, bytes]:
    """The filter of ``slots`` quotients from ``first`` on; remainders take ``width`` bits."""
    runs = np.bincount((counters.quotients - np.uint64(first)).astype(np.int64), minlength=slots)
    taken = (width + 7) // 8
    full = np.ascontiguousarray(counters.remainders, "<u8").view(np.uint8).reshape(-1, 8)[:, :taken]
    return _narrow(runs), full.tobytes(), _narrow(counters.counts)


def restored(runs: bytes, remainders: bytes, counts: bytes, first: int, slots: int, width: int) -> Counters:
    """What :func:`stored` was given."""
    run = _wide(runs, slots)
    n = int(run.sum())
    taken = (width + 7) // 8
    full = np.zeros((n, 8), np.uint8)
    full[:, :taken] = np.frombuffer(remainders, np.uint8).reshape(n, taken)
    quotients = np.repeat(np.arange(slots, dtype=np.uint64) + np.uint64(first), run)
    return Counters(quotients, full.view("<u8").ravel(), _wide(counts, n))


def _narrow(values: np.ndarray) -> bytes:
    """Numbers in the fewest bytes that hold the largest."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _wide(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // n}").astype(np.int64) if n else np.zeros(0, np.int64)
