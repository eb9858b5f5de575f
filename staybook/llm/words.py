"""Hashes of words and of runs of words, for many texts at once.

A word is a run of bytes other than the space and U+0009 to U+000D, with A-Z
lowered. Two different words or shingles share a 64-bit hash with a chance of
about one in 2**60, which is taken as never.
"""

from __future__ import annotations

import numpy as np

MASK = (1 << 64) - 1
STEP = 0x9E3779B97F4A7C15
PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Word hashes as polynomials over the bytes, read off running sums."""

    def __init__(self):
        lower = np.arange(256)
        lower[65:91] += 32
        codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(STEP))
        self.codes = codes[lower]
        self.space = np.zeros(256, bool)
        self.space[[32, *range(9, 14)]] = True
        self.base = 0xD6E8FEB86659FD93
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.powers) <= n:
            for name, base in (("powers", self.base), ("inverses", pow(self.base, -1, 1 << 64))):
                steps = np.full(n + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word, and the text it is in. `starts` has where each
        text begins in `data`, and the end."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        solid = ~self.space[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[starts] = True
        opens = solid.copy()
        opens[1:] &= ~solid[:-1] | edge[1:-1]
        closes = solid.copy()
        closes[:-1] &= ~solid[1:] | edge[1:-1]
        first, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        owner = np.searchsorted(starts, first, "right") - 1
        out = np.empty(len(first), np.uint64)
        at = 0
        while at < len(first):  # pieces keep the running sums short for very long texts
            to = max(at + 1, int(np.searchsorted(end, first[at] + PIECE, "right")))
            low, high = first[at], end[to - 1]
            self._reach(high - low)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self.codes[data[low:high]] * self.powers[:high - low], out=sums[1:])
            out[at:to] = (sums[end[at:to] - low] - sums[first[at:to] - low]) * self.inverses[first[at:to] - low]
            at = to
        return mix(out), owner


def shingles(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words of one text, and its first word's
    place in `words`."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(STEP) + words[i:i + n]
    at = np.flatnonzero(owner[:n] == owner[size - 1:])
    return mix(total[at]), at


def shingle_sets(words: np.ndarray, owner: np.ndarray, texts: int, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text with fewer words has
    its whole sequence as one, a text without words none."""
    hashes, at = shingles(words, owner, size)
    rows = np.arange(texts + 1)
    cuts = np.searchsorted(owner[at], rows).tolist()
    spans = np.searchsorted(owner, rows).tolist()
    out = []
    for i in range(texts):
        if cuts[i] < cuts[i + 1]:
            out.append(np.unique(hashes[cuts[i]:cuts[i + 1]]))
        elif spans[i] < spans[i + 1]:
            total = spans[i + 1] - spans[i]
            for w in words[spans[i]:spans[i + 1]].tolist():
                total = (total * STEP + w) & MASK
            out.append(mix(np.array([total], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
