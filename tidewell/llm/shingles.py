"""Shingle sets of whole texts as sorted 64-bit hashes, computed over byte arrays."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashed sets of ``size`` consecutive words, A-Z lower-cased; fewer words make one shingle."""

    def __init__(self, size: int):
        self.size = size
        self._powers(1 << 12)

    def _powers(self, n: int) -> None:
        with np.errstate(over="ignore"):
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(_BASE, -1, 2**64), np.uint64)], dtype=np.uint64)

    def word_hashes(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
        if len(raw) >= len(self.up):
            self._powers(2 * len(raw))
        gap = np.concatenate(([True], _GAP[raw], [True]))
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTES[raw] * self.up[:len(raw)], dtype=np.uint64)))
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def shingles(self, text: str | None) -> np.ndarray:
        """The distinct shingles, sorted; empty without words."""
        words = self.word_hashes(text)
        size = min(self.size, len(words))
        if not size:
            return words
        total = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            total = mix(total * np.uint64(_BASE) + words[k:len(words) - size + 1 + k])
        return np.unique(total)
