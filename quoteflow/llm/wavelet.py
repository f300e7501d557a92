"""Wavelet matrix: a sequence of ids as bit-planes that answer access, count and lookup."""

from __future__ import annotations

import numpy as np

_HEADER = np.dtype([("length", "<u8"), ("planes", "<u8")])
# Bits between two stored running counts.
_STRIDE = 512


def _narrowest(bits: int) -> type:
    """The smallest type that holds ids of so many bits: less memory to move for each plane."""
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """Bit-planes from the highest bit down. After each plane the ids are
    parted, those with a 0 first, so the occurrences of an id end up together.
    """

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length, self.planes = length, planes
        self.counts, self.zeros = [], []
        for plane in planes:
            ones = np.concatenate(([0], np.cumsum(np.bitwise_count(plane).astype(np.int64))))
            self.counts.append(ones[::_STRIDE // 8])
            self.zeros.append(length - int(ones[-1]))

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> "WaveletMatrix":
        kind = _narrowest(bits)
        ids, planes = np.asarray(ids).astype(kind), []
        for bit in range(bits - 1, -1, -1):
            ones = (ids & kind(1 << bit)).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            ids = np.concatenate((np.compress(~ones, ids), np.compress(ones, ids)))
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        head = np.array((self.length, len(self.planes)), _HEADER).tobytes()
        return head + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        head = np.frombuffer(data, _HEADER, 1)[0]
        length, n = int(head["length"]), int(head["planes"])
        body = np.frombuffer(data, np.uint8, offset=_HEADER.itemsize).reshape(n, (length + 7) // 8)
        return cls(length, list(body))

    def _ones(self, level: int, end: int) -> int:
        """Set bits of a plane before position `end`."""
        block, plane = end // _STRIDE, self.planes[level]
        total = int(self.counts[level][block])
        total += int(np.bitwise_count(plane[block * _STRIDE // 8:end // 8]).sum())
        if end % 8:
            total += int(plane[end // 8] & ((1 << end % 8) - 1)).bit_count()
        return total

    def access(self, i: int) -> int:
        """The id at position i."""
        if not 0 <= i < self.length:
            raise IndexError(i)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> i % 8 & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if value >> len(self.planes) - 1 - level & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs between two positions."""
        if value >> len(self.planes):
            return 0
        a, b = self._range(value, start, self.length if end is None else end)
        return b - a

    def locate(self, value: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of an id, or -1."""
        if k < 0 or k >= self.count(value):
            return -1
        low, high = 0, self.length - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(value, 0, middle + 1) > k else (middle + 1, high)
        return low

    def decode(self) -> np.ndarray:
        """All ids, undoing the partings from the last plane up."""
        kind = _narrowest(len(self.planes))
        ids = np.zeros(self.length, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(ids)
            if self.zeros[level]:
                np.place(above, ~ones, ids[:self.zeros[level]])
            if self.zeros[level] < self.length:
                np.place(above, ones, ids[self.zeros[level]:] | kind(1 << len(self.planes) - 1 - level))
            ids = above
        return ids.astype(np.uint32)
