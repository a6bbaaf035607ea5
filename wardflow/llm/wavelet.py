"""A wavelet matrix: a sequence of ids as bit-planes with rank directories.

Plane by plane, from the highest bit, ids with a 0 bit move before those with a 1 bit,
order kept. One bit per id and plane, plus a running count per 512 bits, then answers
which id stands at a position, how often an id occurs before a position, and where its
k-th occurrence is, without restoring the sequence.
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np

_BLOCK = 64  # bytes per entry of the rank directory
_HEAD = struct.Struct("<4sIQ")
_MAGIC = b"WVM1"


def _width(bits: int) -> type:
    """The smaller type that holds ids of ``bits`` bits; half the memory is moved with it."""
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size = size
        self.planes = planes
        self.zeros = [size - int(np.bitwise_count(p).sum(dtype=np.int64)) for p in planes]

    @cached_property
    def ranks(self) -> list[np.ndarray]:
        """The rank directories, made at the first lookup; reading the whole sequence needs none."""
        return [self._directory(p) for p in self.planes]

    @staticmethod
    def _directory(plane: np.ndarray) -> np.ndarray:
        starts = np.arange(0, plane.size, _BLOCK)
        sums = np.add.reduceat(np.bitwise_count(plane), starts, dtype=np.int64) if plane.size else np.zeros(0, np.int64)
        return np.concatenate([np.zeros(1, np.int64), np.cumsum(sums)])

    @classmethod
    def from_ids(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """Encode ids below 2 ** ``bits``."""
        if ids.size and int(ids.max()) >> bits:
            raise ValueError(f"an id needs more than {bits} bits")
        now = ids.astype(_width(bits))
        planes = []
        for level in range(bits - 1, -1, -1):
            one = (now & now.dtype.type(1 << level)).astype(bool)
            planes.append(np.packbits(one, bitorder="little"))
            now = np.concatenate([now[~one], now[one]])
        return cls(now.size, planes)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(_MAGIC, len(self.planes), self.size) + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, bits, size = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        width = -(-size // 8)
        flat = np.frombuffer(data, np.uint8, bits * width, _HEAD.size)
        return cls(size, [flat[k * width : (k + 1) * width] for k in range(bits)])

    def ids(self) -> np.ndarray:
        """The whole sequence, restored from the lowest plane upwards."""
        now = np.zeros(self.size, _width(len(self.planes)))
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            one = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            above = np.empty_like(now)
            above[~one] = now[:zeros]
            above[one] = now[zeros:] | now.dtype.type(1 << level)
            now = above
        return now

    def _ones_before(self, level: int, at: int) -> int:
        plane, block = self.planes[level], at // (8 * _BLOCK)
        whole = at // 8
        count = int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * _BLOCK : whole]).sum(dtype=np.int64))
        return count + ((int(plane[whole]) & ((1 << at % 8) - 1)).bit_count() if at % 8 else 0)

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        found = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> (at % 8) & 1
            ones = self._ones_before(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in a range end up below the last plane."""
        for level in range(len(self.planes)):
            low, high = self._ones_before(level, begin), self._ones_before(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                begin, end = self.zeros[level] + low, self.zeros[level] + high
            else:
                begin, end = begin - low, end - high
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in positions ``begin`` to ``end`` (exclusive)."""
        if token >> len(self.planes):
            return 0
        low, high = self._range(token, begin, self.size if end is None else end)
        return high - low

    def find(self, token: int, k: int = 0) -> int:
        """Position of the occurrence number ``k`` (from 0) of ``token``, or -1."""
        if not 0 <= k < self.count(token):
            return -1
        at = self._range(token, 0, self.size)[0] + k
        for level in range(len(self.planes) - 1, -1, -1):
            if token >> (len(self.planes) - 1 - level) & 1:
                at = self._select(level, at - self.zeros[level], True)
            else:
                at = self._select(level, at, False)
        return at

    def _select(self, level: int, k: int, ones: bool) -> int:
        ranks = self.ranks[level]
        before = ranks if ones else np.arange(ranks.size) * (8 * _BLOCK) - ranks
        block = int(np.searchsorted(before, k, side="right")) - 1
        part = self.planes[level][block * _BLOCK : (block + 1) * _BLOCK]
        bits = np.unpackbits(part, bitorder="little").view(bool)
        return block * 8 * _BLOCK + int(np.flatnonzero(bits == ones)[k - int(before[block])])
