"""Elias-Fano codes: a rising sequence in near-minimal space, with direct access by rank."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The position of every so many-th set bit is kept, so a lookup scans only a short stretch.
SAMPLE = 64


@dataclass
class EliasFano:
    """``count`` numbers in rising order: low bits packed, high parts as unary gaps with samples."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a rising (not strictly) sequence of non-negative numbers."""
        values = np.asarray(values, dtype=np.int64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
        high[ones] = 1
        packed = [np.packbits(x.astype(np.uint8), bitorder="little").tobytes() for x in (low.ravel(), high)]
        return cls(count, low_bits, *packed, ones[::SAMPLE].astype("<u4").tobytes())

    def select(self, rank: int) -> int:
        """The number at a rank, read from its few bytes."""
        if not 0 <= rank < self.count:
            raise IndexError(rank)
        at = int(np.frombuffer(self.samples, "<u4", 1, rank // SAMPLE * 4)[0])
        left, byte = rank % SAMPLE, at // 8
        bits = self.high[byte] >> (at % 8) << (at % 8)
        while left >= bits.bit_count():
            left -= bits.bit_count()
            byte += 1
            bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        one = 8 * byte + (bits & -bits).bit_length() - 1
        first = rank * self.low_bits
        window = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return (one - rank) << self.low_bits | (window >> first % 8) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All numbers at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[: self.count]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.count * self.low_bits]
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) << np.arange(self.low_bits)
        return ((ones - np.arange(self.count)) << self.low_bits) | low.sum(axis=1)
