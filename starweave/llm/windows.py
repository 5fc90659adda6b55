"""Fingerprints of byte windows, computed for whole buffers of documents at once with numpy.

A buffer holds the UTF-8 bytes of one or more documents one after another. The fingerprint of a
byte string is a polynomial over 64-bit words, so the fingerprint of any slice follows from two
prefix sums. Fingerprints of equal strings are equal wherever the strings stand.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240607)
BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 2**64)
_powers: dict[str, np.ndarray] = {}


def _power(base: int, n: int, name: str) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; grown once per process and then reused."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base & (2**64 - 1), dtype=np.uint64)
        steps[0] = 1
        _powers[name] = have = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit words over all their bits (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


class Fingerprints:
    """Fingerprints of slices of one buffer."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUE[data] * _power(BASE, len(data), "base"), out=self.sums[1:])

    def all_of_length(self, length: int) -> np.ndarray:
        """The fingerprint of each slice of ``length`` bytes, by start."""
        x = self.sums[length:] - self.sums[:-length]
        x *= _power(_INVERSE, len(x), "inverse")
        return mix(x)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The fingerprint of each slice ``[start, end)``; length counts too."""
        x = self.sums[ends] - self.sums[starts]
        x *= _power(_INVERSE, len(self.sums), "inverse")[starts]
        x += (ends - starts).astype(np.uint64) * np.uint64(0x8CB92BA72F3D8DD7)
        return mix(x)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values, in linear time for any width."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    after = np.minimum.accumulate(padded, axis=1).ravel()
    before = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:n], after[width - 1 : width - 1 + n])


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def word_prints(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, fingerprint, start and stop of every word of a block of texts.

    Words are what white space separates; A-Z count as lower case.
    """
    inner = ~_SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    start = np.flatnonzero(inner & (np.r_[True, ~inner[:-1]][: len(data)] | begins[:-1]))
    stop = np.flatnonzero(inner & (np.r_[~inner[1:], True][: len(data)] | begins[1:])) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    prints = Fingerprints(_LOWER[data]).slices(start, stop) if len(start) else np.zeros(0, np.uint64)
    return row, prints, start, stop
