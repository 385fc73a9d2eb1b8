"""Elias-Fano coding of sorted whole numbers, with direct access to any of them.

Each number is split: its low bits are stored as they are, and the high parts, which
never fall, as a bit array with a one for every number behind as many zeros as its
high part. That takes about two bits a number more than the low bits alone. The place
of every 256th one is kept, so that reading the i-th number touches a few bytes.

Layout, little-endian: count and number of low bits (unsigned 32-bit), length of the high
bits in bytes and number of samples (unsigned 32-bit), samples (unsigned 32-bit), low
bits, high bits.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 256


def encode(values: np.ndarray) -> bytes:
    """Codes numbers from 0 upwards that are sorted; repeats are allowed."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    high[places] = 1
    packed = np.packbits(high, bitorder="little").tobytes()
    samples = places[::SAMPLE].astype("<u4")
    return (np.array([n, low_bits, len(packed), len(samples)], "<u4").tobytes() + samples.tobytes()
            + np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes() + packed)


class Reader:
    """Reads a coded list from ``data`` starting at ``at``; ``end`` is where it stops."""

    def __init__(self, data: bytes, at: int = 0):
        self.n, self.low_bits, n_high, n_samples = (int(x) for x in np.frombuffer(data, "<u4", 4, at))
        self.samples = np.frombuffer(data, "<u4", n_samples, at + 16)
        at += 16 + 4 * n_samples
        n_low = -(-self.n * self.low_bits // 8)
        self.low = np.frombuffer(data, np.uint8, n_low, at)
        self.high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        self.end = at + n_low + n_high

    def __len__(self) -> int:
        return self.n

    def _low(self, i: int) -> int:
        first = i * self.low_bits
        part = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return part >> first % 8 & ((1 << self.low_bits) - 1)

    def __getitem__(self, i: int) -> int:
        """The i-th number, found from the sample before it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        at, skip = place // 8, place % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[at:at + 64], bitorder="little")[skip:])
            if left < len(ones):
                return (at * 8 + skip + int(ones[left]) - i) << self.low_bits | self._low(i)
            left, at, skip = left - len(ones), at + 64, 0

    def all(self) -> np.ndarray:
        """All numbers at once."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits) | low
