"""Vectorised hashing of the words in a batch of texts."""

from __future__ import annotations

import numpy as np

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


class Words:
    """The white-space separated words of several UTF-8 texts, one after another.

    ``starts`` and ``ends`` are byte offsets in ``buffer``; ``first[i]`` is the number of words
    before text ``i``, with one entry more at the end.
    """

    def __init__(self, texts: list[bytes]):
        self.buffer = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_ends = np.cumsum(sizes + 1)
        inside = self.buffer > 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(self.buffer) and inside[0]:
            edges = np.append(0, edges)
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.append(0, np.searchsorted(self.starts, self.text_ends))

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        raw = LOWER[self.buffer] if fold_case else self.buffer
        place = np.arange(len(raw), dtype=np.int32)
        place -= np.repeat(np.append(0, self.starts).astype(np.int32), np.diff(np.concatenate([[0], self.starts, [len(raw)]])))
        values = POWERS[place & 63]
        values *= np.where(self.buffer > 32, raw, 0)
        return mix(np.add.reduceat(values, self.starts))

    def endings(self) -> np.ndarray:
        """A hash of the last three bytes of each word."""
        last = self.ends - 1
        found = self.buffer[last].astype(np.uint64) + 1
        for back in (1, 2):
            at = last - back
            found = found * np.uint64(257) + np.where(at >= self.starts, self.buffer[np.maximum(at, 0)], 0)
        return mix(found)

    def stems(self, size: int) -> np.ndarray:
        """A hash of the first ``size`` bytes of each word, in lower case."""
        found = np.full(len(self.starts), size, np.uint64)
        for on in range(size):
            at = self.starts + on
            found = found * np.uint64(257) + np.where(at < self.ends, LOWER[self.buffer[np.minimum(at, len(self.buffer) - 1)]], 0)
        return mix(found)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; 0 for an empty stretch."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
