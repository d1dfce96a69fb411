"""Compress blocks of token ids with a context-mixing range coder.

An id is four 4-bit symbols, highest first.  Three predictions of the next symbol, from the ids of the
block alone, from the previous id, and from the previous two ids, are averaged with weights that follow
how well each has done, and the result drives a range coder.  Every block starts from a fresh model, so
any block can be read alone.

A block is cut into segments of equal length that are coded side by side, one numpy row each, sharing the
block's statistics.  Several blocks can run together; that changes speed and not what they decode to.
"""

from __future__ import annotations

import numpy as np

SEGMENT = 512
NODES = 1 + 16 + 256 + 4096
FIRST_NODE = (0, 1, 17, 273)
HASH_BITS = 14
ROWS = NODES + 2 * (1 << HASH_BITS)
TOP = 32767
TOTAL_BITS = 15
COLUMNS = np.arange(1, 17, dtype=np.int16)
EVEN = (COLUMNS.astype(int) * 2048 - 1).astype(np.int16)
# What a symbol's cumulative counts move towards: nothing below it, everything from it on.
TARGETS = np.where(COLUMNS[None, :] > np.arange(16)[:, None], TOP, 0).astype(np.int16)
# How fast the three predictions follow what they see: the higher, the slower.
RATES = (5, 3, 2)
LOW_32 = np.uint64(0xFFFFFFFF)
BYTES_SUM = np.uint64(0x0101010101010101)


def segments(n: int) -> tuple[int, int]:
    """Number of segments of a block of ``n`` ids, and their length."""
    count = max(1, -(-n // SEGMENT))
    return count, -(-n // count)


class _Model:
    """Predictions for the next symbol of many segments at once."""

    def __init__(self, block_of: np.ndarray):
        n = len(block_of)
        # Each row of counts is one item of 32 bytes, as numpy reads and writes those at random places twice as fast.
        self.rows = np.tile(EVEN, (int(block_of.max()) + 1) * ROWS).view("V32")
        self.base = block_of.astype(np.int64) * ROWS
        self.start = np.arange(n) * 16
        self.weights = [np.full(n, w, np.float32) for w in (0.2, 0.3, 0.5)]
        self.before = np.zeros(n, np.int64), np.zeros(n, np.int64)

    def start_id(self) -> None:
        one, two = self.before
        self.seeds = one * 0x9E3779B1, one * 0x85EBCA6B + two * 0xC2B2AE35 + 1

    def predict(self, node: np.ndarray) -> np.ndarray:
        """Cumulative counts up to and including each symbol, below 2**15; every symbol has at least one."""
        step = node * 0x27D4EB2F
        first, self.at = self.base + NODES, [self.base + node]
        for k, seed in enumerate(self.seeds):
            self.at.append(((seed + step) * 0x165667B1 & 0xFFFFFFFF) >> (32 - HASH_BITS))
            self.at[-1] += first + (k << HASH_BITS)
        self.found = [self.rows.take(at).view(np.int16).reshape(-1, 16) for at in self.at]
        # A context that was never met still predicts evenly and has no say.
        one, two = (w * (f[:, 7] != EVEN[7]) for w, f in zip(self.weights[1:], self.found[1:]))
        total = self.weights[0] + one + two
        self.used = self.weights[0] / total, one / total, two / total
        a, b = ((u * 16).astype(np.int16) for u in self.used[1:])
        bounds = (self.found[0] >> 4) * (16 - a - b)[:, None]
        bounds += (self.found[1] >> 4) * a[:, None]
        bounds += (self.found[2] >> 4) * b[:, None]
        bounds -= bounds >> 11
        bounds += COLUMNS
        bounds[:, 15] = TOP
        self.bounds = bounds
        return bounds

    def range_of(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count below a symbol and count of the symbol."""
        self.place, self.above = self.start + symbol, symbol > 0
        flat = self.bounds.reshape(-1)
        lower = flat.take(self.place - self.above) * self.above
        return lower.astype(np.uint64), (flat.take(self.place) - lower).astype(np.uint64)

    def learn(self, symbol: np.ndarray) -> None:
        shares = []
        below = self.place - self.above
        for used, found in zip(self.used, self.found):
            flat = found.reshape(-1)
            shares.append(used * (flat.take(self.place) - flat.take(below) * self.above + np.float32(8)))
        total = shares[0] + shares[1] + shares[2]
        for weight, share, used in zip(self.weights, shares, self.used):
            weight += (share / total - used) * np.float32(0.03)
            np.maximum(weight, np.float32(0.01), out=weight)
        target = TARGETS.take(symbol, axis=0)
        for at, found, rate in zip(self.at, self.found, RATES):
            step = target - found
            step >>= rate
            step += found
            self.rows[at] = step.view("V32").reshape(-1)

    def end_id(self, ids: np.ndarray) -> None:
        self.before = ids, self.before[0]


def _lanes(sizes: list[int]) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), [segments(n)[0] for n in sizes])


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Compress blocks of ids below 65536; an empty block gives no bytes."""
    full = [b for b in blocks if len(b)]
    if not full:
        return [b"" for _ in blocks]
    block_of = _lanes([len(b) for b in full])
    steps = max(segments(len(b))[1] for b in full)
    ids = np.zeros((len(block_of), steps), np.int64)
    row = 0
    for b in full:
        count, length = segments(len(b))
        ids[row:row + count, :length] = np.pad(b, (0, count * length - len(b))).reshape(count, length)
        row += count
    model, lane = _Model(block_of), np.arange(len(block_of))
    low, width = np.zeros(len(lane), np.uint64), np.full(len(lane), (1 << 48) - 1, np.uint64)
    words = np.zeros((len(lane), 4 * steps + 4), np.uint32)
    sent = np.zeros(len(lane), np.int64)

    def send(at: np.ndarray) -> None:
        # Bit 16 of a word is a carry into the word before it; they are added up at the end.
        words[at, sent[at]] = low[at] >> np.uint64(32)
        low[at] = (low[at] & LOW_32) << np.uint64(16)
        sent[at] += 1

    for t in range(steps):
        value, prefix = ids[:, t], np.zeros(len(lane), np.int64)
        model.start_id()
        for j in range(4):
            symbol = value >> (12 - 4 * j) & 15
            model.predict(prefix + FIRST_NODE[j])
            lower, count = model.range_of(symbol)
            unit = width >> np.uint64(TOTAL_BITS)
            low += unit * lower
            width = unit * count
            short = np.flatnonzero(width <= LOW_32)
            if len(short):
                send(short)
                width[short] <<= np.uint64(16)
            model.learn(symbol)
            prefix = prefix * 16 + symbol
        model.end_id(value)
    for _ in range(3):
        send(lane)
    while (carry := words[:, 1:] >> 16).any():
        words &= 0xFFFF
        words[:, :-1] += carry
    out, row, packed = [], 0, words.astype("<u2")
    for b in blocks:
        count = segments(len(b))[0] if len(b) else 0
        own = range(row, row + count)
        out.append(sent[row:row + count].astype("<u2").tobytes() + b"".join(packed[i, :sent[i]].tobytes() for i in own))
        row += count
    return out


def decode(payloads: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """The ids of each block, given what ``encode`` made of it and its number of ids."""
    full = [(p, n) for p, n in zip(payloads, sizes) if n]
    if not full:
        return [np.zeros(0, np.uint16) for _ in sizes]
    block_of = _lanes([n for _, n in full])
    steps = max(segments(n)[1] for _, n in full)
    words = np.zeros((len(block_of), 4 * steps + 8), np.uint64)
    row = 0
    for payload, n in full:
        count = segments(n)[0]
        sent = np.frombuffer(payload, "<u2", count)
        data = np.frombuffer(payload, "<u2", offset=2 * count)
        for i, (a, b) in enumerate(zip(np.cumsum(sent, dtype=np.int64) - sent, np.cumsum(sent, dtype=np.int64))):
            words[row + i, :b - a] = data[a:b]
        row += count
    model, lane = _Model(block_of), np.arange(len(block_of))
    width = np.full(len(lane), (1 << 48) - 1, np.uint64)
    code = words[:, 0] << np.uint64(32) | words[:, 1] << np.uint64(16) | words[:, 2]
    read = np.full(len(lane), 3)
    ids = np.zeros((len(lane), steps), np.int64)
    for t in range(steps):
        prefix = np.zeros(len(lane), np.int64)
        model.start_id()
        for j in range(4):
            bounds = model.predict(prefix + FIRST_NODE[j])
            unit = width >> np.uint64(TOTAL_BITS)
            place = np.minimum(code // unit, TOP - 1).astype(np.int16)
            passed = (bounds <= place[:, None]).view(np.uint64)
            symbol = ((passed[:, 0] + passed[:, 1]) * BYTES_SUM >> np.uint64(56)).astype(np.int64)
            lower, count = model.range_of(symbol)
            code -= unit * lower
            width = unit * count
            short = np.flatnonzero(width <= LOW_32)
            if len(short):
                code[short] = code[short] << np.uint64(16) | words[short, np.minimum(read[short], words.shape[1] - 1)]
                read[short] += 1
                width[short] <<= np.uint64(16)
            model.learn(symbol)
            prefix = prefix * 16 + symbol
        ids[:, t] = prefix
        model.end_id(prefix)
    out, row = [], 0
    for n in sizes:
        count, length = segments(n) if n else (0, 0)
        out.append(ids[row:row + count, :length].reshape(-1)[:n].astype(np.uint16))
        row += count
    return out
