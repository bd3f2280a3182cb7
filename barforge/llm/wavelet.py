"""A wavelet matrix: bit-planes of a token sequence with rank and select support."""

from __future__ import annotations

import numpy as np

BLOCK = 512  # bits between two entries of a plane's rank directory


class WaveletMatrix:
    """Token sequence as one bit-plane per bit of the largest id, high bit first.

    Each plane holds that bit of every token in the order the planes above leave:
    tokens with a 0 bit first, then those with a 1 bit, each in their old order.
    Access, count and occurrence lookup walk one position per plane, and never
    rebuild the sequence.
    """

    def __init__(self, size: int, planes: list[bytes]):
        self.size, self.planes = size, [np.frombuffer(p, np.uint8) for p in planes]
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> "WaveletMatrix":
        row = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for shift in range(bits - 1, -1, -1):
            ones = (row & row.dtype.type(1 << shift)) != 0
            planes.append(np.packbits(ones).tobytes())
            row = np.concatenate([row.compress(~ones), row.compress(ones)])  # faster than by index here
        return cls(len(tokens), planes)

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane upwards."""
        row = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size).view(bool)
            zeros = self.size - int(np.count_nonzero(ones))
            above = np.empty_like(row)
            above[~ones] = row[:zeros]
            above[ones] = row[zeros:] | row.dtype.type(1 << shift)
            row = above
        return row

    @property
    def ranks(self) -> list[np.ndarray]:
        """Per plane, the ones before each block of BLOCK bits, and the total last."""
        if self._ranks is None:
            step = BLOCK // 8
            self._ranks = [
                np.concatenate([[0], np.cumsum(np.add.reduceat(np.bitwise_count(p), np.arange(0, len(p), step), dtype=np.int64))])
                if len(p) else np.zeros(1, np.int64)
                for p in self.planes
            ]
        return self._ranks

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (end + 7) // 8], count=end - block * BLOCK)
        return int(self.ranks[level][block]) + int(bits.sum())

    def _zeros(self, level: int) -> int:
        return self.size - int(self.ranks[level][-1])

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i // 8]) >> (7 - i % 8) & 1

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        token = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, i), self._ones(level, i)
            token = token << 1 | bit
            i = self._zeros(level) + ones if bit else i - ones
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the lowest order keeps the occurrences of a token within [start, end)."""
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self._zeros(level) + a, self._zeros(level) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token within [start, end)."""
        a, b = self._range(token, start, self.size if end is None else end)
        return b - a

    def find(self, token: int, nth: int = 0) -> int:
        """Position of the ``nth`` occurrence (from 0) of a token; -1 if there are fewer."""
        first, end = self._range(token, 0, self.size)
        if nth < 0 or first + nth >= end:
            return -1
        i = first + nth
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = self._select(level, bit, i - self._zeros(level) * bit)
        return i

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` bit of this value in a plane."""
        before = self.ranks[level]
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.size) - before
        block = int(np.searchsorted(before, nth, side="right")) - 1
        start = block * BLOCK
        bits = np.unpackbits(self.planes[level][start // 8 : start // 8 + BLOCK // 8], count=min(BLOCK, self.size - start))
        return start + int(np.flatnonzero(bits == bit)[nth - int(before[block])])
