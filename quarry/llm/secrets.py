"""Find secrets: fixed rules plus a character convolutional network over everything that looks like a key.

The rules find assignments to telling names, access keys and long hexadecimal values.  The network reads
every other candidate, a run of letters, digits and a few marks long enough for a password, together with
the text around it.  It learns from labelled findings; held-out ones calibrate its probabilities and set the threshold, the
highest one that still finds the required share of secrets.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import materialize, pieces

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
NAMES = re.compile("(?ai:passw|secret|token|api_?key)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 8
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
LETTER = re.compile("[A-Za-z]")
KINDS = ("assign", "access", "hex", "model")

AROUND, INSIDE = 16, 40
WIDTH = 2 * AROUND + INSIDE
# Character classes: one for each printable ASCII character, line ends, letters beyond ASCII, nothing.
SYMBOLS = 98


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every match of the rules, in order."""
    found = []
    if NAMES.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, rules: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Runs of at least ``SHORTEST`` key characters, a letter among them, that no finding of the rules overlaps."""
    found, at, covered = [], 0, 0
    for m in CANDIDATE.finditer(text):
        # Both lists are in order: of the rules' findings that begin before this run's end, the furthest end decides.
        while at < len(rules) and rules[at][0] < m.end():
            covered = max(covered, rules[at][2])
            at += 1
        if covered <= m.start() and LETTER.search(m[0]):
            found.append(m.span())
    return found


def window(text: str, start: int, end: int) -> str:
    """A candidate between the characters around it, each part padded to its width."""
    return (text[max(0, start - AROUND):start].rjust(AROUND, "\0") + text[start:end].ljust(INSIDE, "\0")
            + text[end:end + AROUND].ljust(AROUND, "\0"))


def windows(text: str, start: int, end: int) -> list[str]:
    """Windows that together show the whole of a candidate, however long."""
    return [window(text, at, min(end, at + INSIDE)) for at in range(start, end, INSIDE)]


def symbols(texts: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).reshape(len(texts), WIDTH).astype(np.int64)
    return np.where(codes == 0, 97, np.where(codes == 10, 95, np.where((codes < 32) | (codes > 126), 96, codes - 32)))


@dataclass
class CharacterNetwork:
    """Embedded characters, one convolution, its largest and mean response in each part of the window, one logistic unit."""
    embed: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    top: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    SPAN = 5

    @classmethod
    def new(cls, rng: np.random.Generator, size: int = 8, filters: int = 24) -> CharacterNetwork:
        return cls(rng.normal(0, 0.5, (SYMBOLS, size)), rng.normal(0, 0.25, (cls.SPAN * size, filters)), np.zeros(filters),
                   rng.normal(0, 0.1, 4 * filters + 1))

    def forward(self, x: np.ndarray):
        e = self.embed[x]
        columns = np.concatenate([e[:, i:WIDTH - self.SPAN + 1 + i] for i in range(self.SPAN)], axis=2)
        response = np.maximum(columns @ self.kernel + self.bias, 0)
        parts = slice(0, AROUND), slice(AROUND, WIDTH - AROUND)
        best = [response[:, p].argmax(axis=1) + p.start for p in parts]
        pooled = [np.take_along_axis(response, b[:, None], axis=1)[:, 0] for b in best] + [response[:, p].mean(axis=1) for p in parts]
        features = np.hstack([*pooled, np.ones((len(x), 1))])
        return features @ self.top, features, response, columns, best, parts

    def fit(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator, passes: int = 12, batch: int = 64, rate: float = 0.004) -> CharacterNetwork:
        values = [self.embed, self.kernel, self.bias, self.top]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        step = 0
        for _ in range(passes):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                rows = order[at:at + batch]
                z, features, response, columns, best, parts = self.forward(x[rows])
                error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[rows]) / len(rows)
                n = len(self.bias)
                back = np.zeros_like(response)
                for i, (b, p) in enumerate(zip(best, parts)):
                    np.put_along_axis(back, b[:, None], np.take_along_axis(back, b[:, None], 1) + (error[:, None] * self.top[i * n:(i + 1) * n])[:, None], 1)
                    back[:, p] += (error[:, None] * self.top[(2 + i) * n:(3 + i) * n])[:, None] / (p.stop - p.start)
                back *= response > 0
                to_columns = back @ self.kernel.T
                embed = np.zeros_like(self.embed)
                size = self.embed.shape[1]
                for i in range(self.SPAN):
                    np.add.at(embed, x[rows][:, i:WIDTH - self.SPAN + 1 + i], to_columns[:, :, i * size:(i + 1) * size])
                slopes = [embed, np.tensordot(columns, back, ([0, 1], [0, 1])), back.sum(axis=(0, 1)), features.T @ error]
                step += 1
                for value, slope, (m, v) in zip(values, slopes, moments):
                    m += 0.1 * (slope - m)
                    v += 0.01 * (slope ** 2 - v)
                    value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self

    def chances(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        # Half the precision takes half the time.
        short = replace(self, **{name: getattr(self, name).astype(np.float32) for name in ("embed", "kernel", "bias", "top")})
        z = np.concatenate([np.zeros(0), *(short.forward(x[i:i + 128])[0] for i in range(0, len(x), 128))])
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * z + self.scale[1], -30, 30)))

    def calibrate(self, x: np.ndarray, y: np.ndarray, recall: float) -> CharacterNetwork:
        """Scale the outputs to held-out labels; set the highest threshold that finds ``recall`` of the secrets."""
        z, (a, b) = self.forward(x)[0], (1.0, 0.0)
        for _ in range(300):
            p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
            a, b = a - 0.05 * ((p - y) * z).mean() - 0.0005 * (a - 1), b - 0.05 * (p - y).mean()
        self.scale = float(a), float(b)
        secret = np.sort(self.chances(x[y > 0]))
        self.threshold = min(0.5, float(secret[int((1 - recall) * len(secret))])) if len(secret) else 0.5
        return self


def made_up_findings(rng: np.random.Generator, contexts: list[str], count: int = 3000) -> tuple[list[str], list[int]]:
    """Labelled windows, each in the surroundings of one of ``contexts``: random keys in common alphabets, and harmless runs.

    Harmless are long words, words joined by marks, counters, dates with names, and a few characters over and over.
    """
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_uppercase + string.digits,
                 "0123456789abcdef", "0123456789ABCDEF", string.ascii_letters + string.digits + "_-", string.ascii_letters, string.ascii_lowercase]
    out, labels = [], []
    pick = lambda options: options[int(rng.integers(len(options)))]
    letters = lambda n: "".join(pick("aeiou" if i % 2 else "bcdfghlmnprstv") for i in range(n))
    for i in range(count):
        if i % 2:
            run = "".join(map(pick, [pick(alphabets)] * int(rng.integers(SHORTEST, 72))))
            run = pick(["", "", "sk_", "key-", "gh_"]) + run
        else:
            words = [letters(int(rng.integers(3, 9))) for _ in range(int(rng.integers(2, 6)))]
            number = str(rng.integers(1, 10 ** int(rng.integers(1, 7))))
            run = pick([pick("-_/").join([*words, number]), "".join(w.title() for w in words) + number, pick("-_").join([number, *words]),
                        "".join(words[:2]), "".join(words[:2]).title(), (letters(2) + number[:2]) * 9, f"{words[0]}-20{rng.integers(10, 30)}-{rng.integers(10, 13)}-{words[1]}"]).ljust(SHORTEST, "0")
        shown = pick(contexts) if contexts else window("  ", 1, 1)
        out.append(shown[:AROUND] + run[:INSIDE].ljust(INSIDE, "\0") + (run[INSIDE:] + shown[-AROUND:])[:AROUND])
        labels.append(i % 2)
    return out, labels


def labelled_findings(docs: DataFrame, limit: int = 2000, text_col: str = "text") -> list[tuple[str, int]]:
    """Windows of the corpus to learn from, at most ``limit`` of each label, chosen by hash.

    What the rules find is labelled a secret.  All other candidates are labelled harmless; the few secrets
    among them hardly count.
    """
    rank = lambda row: (zlib.crc32(row["shown"].encode()), row["shown"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = []
        for piece in pieces(batches, 0):
            rows = []
            for text in piece.column(0).to_pylist():
                text = text or ""
                rules = rule_spans(text)
                for start, kind, end in rules:
                    begin = ASSIGN.match(text, start).start(2) if kind == 0 else start
                    key = max(CANDIDATE.finditer(text, begin, end), key=lambda m: len(m[0]), default=None)
                    if key:
                        rows.append({"shown": window(text, key.start(), min(key.end(), key.start() + INSIDE)), "label": 1})
                rows += [{"shown": window(text, start, min(end, start + INSIDE)), "label": 0} for start, end in candidates(text, rules)]
            # What is not among the first of a part is not among the first of all.
            best += rows
            best = [row for y in (0, 1) for row in nsmallest(limit, (r for r in best if r["label"] == y), key=rank)]
        yield pa.RecordBatch.from_pylist([{**row, "rank": rank(row)[0]} for row in best],
                                         pa.schema([("shown", pa.string()), ("label", pa.int32()), ("rank", pa.int64())]))

    found = materialize(docs.select(F.col(text_col).cast("string")).mapInArrow(run, "shown string, label int, rank long"), "findings")
    both = [found.where(F.col("label") == y).orderBy("rank", "shown").limit(limit) for y in (0, 1)]
    return [(r.shown, r.label) for r in both[0].union(both[1]).collect()]


def train_network(findings: list[tuple[str, int]], recall: float = 0.98, seed: int = 7) -> CharacterNetwork:
    """Train on labelled windows and made-up ones in the same surroundings; every fifth is held out for calibration."""
    rng = np.random.default_rng(seed)
    findings = sorted(findings)
    more = made_up_findings(rng, [shown for shown, _ in findings])
    x = symbols([shown for shown, _ in findings] + more[0])
    y = np.array([label for _, label in findings] + more[1], float)
    order = rng.permutation(len(y))
    x, y, held = x[order], y[order], np.arange(len(y)) % 5 == 4
    return CharacterNetwork.new(rng).fit(x[~held], y[~held], rng).calibrate(x[held], y[held], recall)


def find_secrets(docs: DataFrame, network: CharacterNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document.

    Returns ``doc_id``; ``n_assign, n_access, n_hex, n_model``, the findings of each rule and of the network;
    ``base_sha256``, a digest of the rules' findings; and ``spans``, all findings as ``kind:start:end``, in
    characters, end exclusive, comma-joined in order.  The network only adds findings that no rule's finding
    overlaps.  A null text counts as empty.  Repeated rows appear as often as they came, and an empty table
    gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            spans, open_spans, shown, owner = [], [], [], []
            for i, text in enumerate(piece.column(1).to_pylist()):
                text = text or ""
                rules = rule_spans(text)
                spans.append(rules)
                for start, end in candidates(text, rules):
                    parts = windows(text, start, end)
                    owner += [len(open_spans)] * len(parts)
                    shown += parts
                    open_spans.append((i, start, end))
            best = np.zeros(len(open_spans))
            if shown:
                np.maximum.at(best, owner, network.chances(symbols(shown)))
            extra: dict[int, list] = {}
            for (i, start, end), chance in zip(open_spans, best):
                if chance >= network.threshold:
                    extra.setdefault(i, []).append((start, 3, end))
            join = lambda found: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in found)
            rows = [sorted(rules + extra.get(i, [])) for i, rules in enumerate(spans)]
            counts = [pa.array([sum(k == kind for _, k, _ in row) for row in rows], pa.int64()) for kind in range(4)]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), *counts, pa.array([hashlib.sha256(join(r).encode()).hexdigest() for r in spans]), pa.array([join(r) for r in rows])],
                ["doc_id", "n_assign", "n_access", "n_hex", "n_model", "base_sha256", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, n_model long, base_sha256 string, spans string")
