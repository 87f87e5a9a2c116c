"""Elias-Fano coding of ascending numbers: about 2 + log2(largest / count) bits for each."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SAMPLE = 256


@dataclass
class EliasFano:
    """``count`` ascending numbers: low bits packed side by side, high parts as gaps in a bit string.

    ``samples`` holds where every 256th one-bit stands, so that ``select``
    looks at a short stretch only.
    """

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        if values[0] < 0 or (np.diff(values) < 0).any():
            raise ValueError("Elias-Fano coding needs ascending numbers from 0 on")
        width = max(0, int(values[-1] // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(n, width, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::_SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """Number ``i``, without decoding the others."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(np.frombuffer(self.samples, "<u4")[i // _SAMPLE])
        left, byte = i % _SAMPLE, at // 8
        bits = self.high[byte] >> at % 8 << at % 8
        while (ones := bits.bit_count()) <= left:
            left, byte = left - ones, byte + 1
            bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        one = byte * 8 + (bits & -bits).bit_length() - 1
        first = i * self.low_bits
        low = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little") >> first % 8
        return one - i << self.low_bits | low & (1 << self.low_bits) - 1

    def decode(self) -> np.ndarray:
        """All numbers."""
        if not self.count:
            return np.zeros(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:self.count]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:self.count * self.low_bits]
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.count) << self.low_bits) + low
