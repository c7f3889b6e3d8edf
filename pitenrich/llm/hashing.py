"""Hashes of byte ranges with numpy, for operators that work inside tasks."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(BASE, -1, 1 << 64)
# A fixed random number for each byte value.
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    if len(_powers[0]) < size:
        for i, base in enumerate((BASE, _INVERSE)):
            steps = np.full(max(size, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RangeHasher:
    """Hashes of any ranges of one byte array; equal bytes have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverses = _tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * self.powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])
