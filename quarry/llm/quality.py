"""Document quality by co-training two classifiers that see different sides of a document.

One classifier reads the content: hashed words, stems and endings.  The other reads what is known about
the page: language, source, length and layout.  Both learn from labelled documents.  Over a few
rounds both score all unlabelled documents, and each hands some that it is sure about to the other as
extra training rows.
Held-out labelled documents then calibrate the two views and weigh them against each other, and every
document gets the combined probability that it is worth keeping.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import materialize, utf8
from quarry.llm.features import Words, mix, sums

SLOTS = 1 << 18
NAMES = 1 << 16
# Bytes by kind: upper case, digit, other ASCII mark, line end, beyond ASCII.
KINDS = np.array([0 if 65 <= b <= 90 else 1 if 48 <= b <= 57 else 3 if b == 10 else 4 if b >= 128
                  else 2 if 32 < b < 127 and not 97 <= b <= 122 else 5 for b in range(256)], np.uint8)
SCORE = "struct<text: double, page: double, score: double, keep: boolean>"


def content(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, Words]:
    """Slots of the distinct words, stems and endings of each text, and where each text's slots begin."""
    words = Words(texts)
    of = words.text_of_word().astype(np.uint64) << np.uint64(18)
    hashes = words.hashes(), words.stems(4), words.stems(6), words.endings()
    slots = np.unique(np.concatenate([of | (h >> np.uint64(46)) for h in hashes]))
    begin = np.searchsorted(slots, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(18))
    return (slots & np.uint64(SLOTS - 1)).astype(np.int32), begin, words


def page(words: Words, begin: np.ndarray, langs: list, sources: list) -> np.ndarray:
    """Length and layout of each text, with hash slots of its language and source in the last two columns."""
    n = np.maximum(np.diff(words.first), 1)
    bounds = np.append(0, words.text_ends)
    size = np.maximum(np.diff(bounds) - 1, 1)
    kinds = KINDS[words.buffer]
    shares = [sums(kinds == k, bounds) / size for k in range(5)]
    rows = [np.log1p(size), *shares, np.log(size / n), np.minimum(3, np.diff(begin) / n)]
    names = [[name_slot(v) for v in vs] for vs in (langs, sources)]
    return np.array([*rows, *names], np.float64).T


def name_slot(name: str | None) -> int:
    """Slot of a whole name; a missing one has the first for itself."""
    return 0 if name is None else 1 + xxhash.xxh64_intdigest(name.encode()) % (NAMES - 1)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Rows:
    """Training rows of both views: sparse content slots and dense page columns."""
    slots: np.ndarray
    begin: np.ndarray
    page: np.ndarray

    def take(self, at: np.ndarray) -> Rows:
        slots = [self.slots[a:b] for a, b in zip(self.begin[at], self.begin[at + 1])]
        return Rows(np.concatenate([self.slots[:0], *slots]), np.append(0, np.cumsum(np.diff(self.begin)[at])), self.page[at])

    def parts(self, slots: int = 1 << 18) -> list[tuple[int, int]]:
        """Ranges of rows with about so many slots each, as temporaries for all rows take several times their memory."""
        cuts = np.searchsorted(self.begin, np.arange(slots, self.begin[-1], slots))
        edges = np.unique(np.concatenate([[0], cuts, [len(self.page)]])).tolist()
        return list(zip(edges, edges[1:]))

    def __add__(self, more: Rows) -> Rows:
        return Rows(np.concatenate([self.slots, more.slots]), np.append(self.begin, more.begin[1:] + self.begin[-1]), np.vstack([self.page, more.page]))


class ContentView:
    """Logistic regression over the distinct slots of a text, each scaled by how unevenly the classes use it."""

    def fit(self, rows: Rows, y: np.ndarray, steps: int = 80, penalty: float = 1e-6) -> ContentView:
        counts = np.zeros((2, SLOTS), np.int64)
        for a, b in rows.parts():
            kind = np.repeat(y[a:b] == 0, np.diff(rows.begin[a:b + 1])) * SLOTS
            counts += np.bincount(kind + rows.slots[rows.begin[a]:rows.begin[b]], minlength=2 * SLOTS).reshape(2, SLOTS)
        good, bad = counts + 0.5
        ratio = np.log(good / (y.sum() + 1)) - np.log(bad / (len(y) - y.sum() + 1))
        # Slots that the classes use alike, or too rarely to tell, carry only noise.
        useful = (np.abs(ratio) > 3 * np.sqrt(1 / good + 1 / bad)) & (good + bad >= 4)
        place, value = np.cumsum(useful) - 1, ratio[useful]
        parts = []
        for a, b in rows.parts():
            slots = rows.slots[rows.begin[a]:rows.begin[b]]
            kept = useful[slots]
            parts.append((a, b, sums(kept, rows.begin[a:b + 1] - rows.begin[a]).astype(int), place[slots[kept]]))
        n = len(value)
        w, m, v = (np.zeros(n + 1) for _ in range(3))
        balance = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
        error = np.zeros(len(y))
        for t in range(1, steps + 1):
            weighted, grad = value * w[:n], np.zeros(n)
            for a, b, sizes, column in parts:
                of_entry = np.repeat(np.arange(b - a), sizes)
                error[a:b] = balance[a:b] * (_sigmoid(np.bincount(of_entry, weighted[column], b - a) + w[n]) - y[a:b])
                np.add.at(grad, column, value[column] * error[a:b][of_entry])
            grad = np.append(grad, error.sum()) + penalty * w
            m = 0.9 * m + 0.1 * grad
            v = 0.99 * v + 0.01 * grad ** 2
            w = w - 0.2 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-7)
        self.weights = np.zeros(SLOTS, np.float32)
        self.weights[useful] = w[:n] * value
        self.bias = float(w[n])
        return self

    def logits(self, rows: Rows) -> np.ndarray:
        return sums(self.weights[rows.slots], rows.begin) + self.bias


class PageView:
    """Logistic regression over standardised page columns, their squares, and one weight per language and source."""

    def design(self, page: np.ndarray) -> np.ndarray:
        x = np.clip((page[:, :-2] - self.mean) / self.spread, -6, 6)
        return np.hstack([x, x ** 2, np.abs(x), np.ones((len(x), 1))])

    def fit(self, rows: Rows, y: np.ndarray, rounds: int = 12) -> PageView:
        self.mean, self.spread = rows.page[:, :-2].mean(0), rows.page[:, :-2].std(0) + 1e-6
        # Names get their smoothed log odds as one more column, so a name seen once weighs little.
        prior = y.mean()
        self.names = np.zeros((2, NAMES))
        for i in range(2):
            slot = rows.page[:, i - 2].astype(int)
            rate = (np.bincount(slot, y, NAMES) + 20 * prior) / (np.bincount(slot, minlength=NAMES) + 20)
            self.names[i] = np.log(np.maximum(rate, 1e-6) / np.maximum(1 - rate, 1e-6))
        x = self.columns(rows.page)
        self.weights = np.zeros(x.shape[1])
        for _ in range(rounds):
            p = _sigmoid(x @ self.weights)
            hessian = (x * (p * (1 - p) + 1e-4)[:, None]).T @ x + 1.0 * np.eye(x.shape[1])
            self.weights -= np.linalg.solve(hessian, x.T @ (p - y) + 1.0 * self.weights)
        return self

    def columns(self, page: np.ndarray) -> np.ndarray:
        names = [self.names[i][page[:, i - 2].astype(int)] for i in range(2)]
        return np.hstack([self.design(page), np.array(names).T])

    def logits(self, rows: Rows) -> np.ndarray:
        return self.columns(rows.page) @ self.weights


def _platt(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, rounds: int = 30) -> np.ndarray:
    """Logistic weights of a few columns, by Newton's method with the step halved while it overshoots."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    loss = lambda w: np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).sum() + penalty * (w[:-1] ** 2).sum()
    for _ in range(rounds):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 2 * penalty * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (p - y) + 2 * penalty * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    return w


@dataclass
class QualityModel:
    content: ContentView
    page: PageView
    content_scale: np.ndarray
    page_scale: np.ndarray
    weights: np.ndarray

    def views(self, rows: Rows) -> np.ndarray:
        """Calibrated log odds of the content view and of the page view, and of both being right to keep a document."""
        a, b = (np.clip(view.logits(rows) * scale + shift, -12, 12) for view, (scale, shift) in (
            (self.content, self.content_scale), (self.page, self.page_scale)))
        return np.array([a, b, -np.logaddexp(-a, -b)]).T

    def score(self, rows: Rows) -> np.ndarray:
        """Probabilities from the content, the page, and both."""
        z = self.views(rows)
        return _sigmoid(np.hstack([z[:, :2], z @ self.weights[:-1, None] + self.weights[-1]]))


@dataclass
class ShareModel:
    """Gives every document the same probability, for want of labels to learn from."""
    share: float

    def score(self, rows: Rows) -> np.ndarray:
        return np.full((len(rows.page), 3), self.share)


# For the content view and the page view, the rows it borrows and how the other view labels them.
Lent = tuple[tuple[Rows, np.ndarray], tuple[Rows, np.ndarray]]


def train(labelled: Rows, y: np.ndarray, lend: Callable[[QualityModel], Lent], rounds: int = 2) -> QualityModel | ShareModel:
    """Co-train both views.  Every fourth labelled row is held out to calibrate and combine them.

    After each round but the last, ``lend`` gets the views so far and returns extra rows for each.  With
    fewer than eight labelled rows, or rows of one class alone, nothing can be learnt: the share of good
    rows is then every document's probability, and 1 if there are no rows.
    """
    if len(y) < 8 or y.min() == y.max():
        return ShareModel((y.sum() + 1) / (len(y) + 1))
    held = np.arange(len(y)) % 4 == 3
    base = ~held
    if min(np.ptp(y[held]), np.ptp(y[base])) == 0:
        held[:] = base[:] = True
    fit, test = labelled.take(np.flatnonzero(base)), labelled.take(np.flatnonzero(held))
    none = fit.take(np.zeros(0, int)), np.zeros(0)
    lent = none, none
    for left in range(rounds, -1, -1):
        views = [view.fit(fit + rows, np.append(y[base], guess)) for view, (rows, guess) in zip((ContentView(), PageView()), lent)]
        model = QualityModel(*views, *(_platt(view.logits(test)[:, None], y[held]) for view in views), np.zeros(4))
        if left:
            lent = lend(model)
            if not any(len(guess) for _, guess in lent):
                break
    model.weights = _platt(model.views(test), y[held])
    return model


def _features(docs: DataFrame) -> DataFrame:
    """``doc_id, slots, page`` of documents given as doc_id, text, lang, source."""
    @F.arrow_udf("struct<slots: array<int>, page: array<double>>")
    def features(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        slots, pages = [], []
        for text, lang, source in zip(utf8(texts), langs.to_pylist(), sources.to_pylist()):
            found, begin, words = content([text])
            slots.append(found)
            pages.append(page(words, begin, [lang], [source])[0])
        return pa.StructArray.from_arrays([pa.array(slots, pa.list_(pa.int32())), pa.array(pages, pa.list_(pa.float64()))], ["slots", "page"])

    return docs.select("doc_id", features("text", "lang", "source").alias("f")).select("doc_id", "f.slots", "f.page")


def _collected(docs: DataFrame, chosen: DataFrame) -> tuple[Rows, pa.Table]:
    """Features of the few chosen documents, one row for each row of ``chosen``, in an order that reruns repeat."""
    found = _features(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")).dropDuplicates(["doc_id"])
    table = found.join(F.broadcast(chosen), "doc_id").toArrow()
    order = np.argsort(mix(table["doc_id"].to_numpy().view(np.uint64)), kind="stable")
    # Views of the rows as they came, so that their slots are copied only once.
    slots = [row for chunk in table["slots"].chunks if len(chunk)
             for row in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())[:-1])]
    begin = np.append(0, np.cumsum([len(slots[i]) for i in order])).astype(np.int64)
    pages = np.array(table["page"].to_pylist(), float)[order] if len(table) else np.zeros((0, 10))
    rows = Rows(np.concatenate([np.zeros(0, np.int32), *(slots[i] for i in order)]), begin, pages)
    return rows, table.drop_columns(["slots", "page"]).take(order)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000, max_lent: int = 400, sure: float = 0.97) -> QualityModel | ShareModel:
    """Train on a bounded sample of labelled documents and on unlabelled ones that a view is sure about.

    ``labels`` has ``doc_id, quality, toxic`` (0 or 1); a document is worth keeping if its quality is
    1 and it is not toxic.  Labels with a null are left out; of several for one document the worst counts.
    At most ``max_labelled`` labelled documents are used.

    In each round both views score every unlabelled document.  Of those that a view gives at least
    probability ``sure`` of either class, it lends the ``max_lent`` surest to the other view.  Lend few:
    the page says nothing about some faults of a text, so many of its guesses would drown the labels.
    Ties and samples go by a hash of the id, so reruns choose the same.  Documents and labels may be
    missing altogether.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text", "lang", "source")
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    marked = (labels.where("doc_id is not null and quality is not null and toxic is not null")
              .groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("y")))
    known = materialize(marked.join(texts.select("doc_id"), "doc_id", "left_semi").orderBy(*by_hash).limit(max_labelled), "labelled")

    def lend(model: QualityModel) -> Lent:
        scored = materialize(texts.select("doc_id", quality_column(model, F.col("text"), F.col("lang"), F.col("source")).alias("q"))
                             .select("doc_id", F.col("q.text").alias("content"), F.col("q.page").alias("page")), "scored")
        unlabelled = scored.join(labels.select("doc_id"), "doc_id", "left_anti")
        certain = F.greatest("p", 1 - F.col("p"))
        chosen = [unlabelled.groupBy("doc_id").agg(F.min(lender).alias("p")).where(certain >= sure)
                  .orderBy(certain.desc(), *by_hash).limit(max_lent).select("doc_id", (F.col("p") > 0.5).cast("int").alias("y"), F.lit(to).alias("to"))
                  for to, lender in enumerate(("page", "content"))]
        rows, table = _collected(texts, materialize(chosen[0].union(chosen[1]), "lent"))
        to, guess = table["to"].to_numpy(), table["y"].to_numpy().astype(float)
        return tuple((rows.take(np.flatnonzero(to == i)), guess[to == i]) for i in (0, 1))

    rows, table = _collected(texts, known)
    return train(rows, table["y"].to_numpy().astype(float), lend)


def quality_column(model: QualityModel | ShareModel, text: Column, lang: Column, source: Column, threshold: float = 0.5) -> Column:
    """Struct of the text, page and combined probabilities, and whether to keep the document."""
    @F.arrow_udf(SCORE)
    def score(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        out, start = [np.zeros((0, 3))], 0
        texts, langs, sources = utf8(texts), langs.to_pylist(), sources.to_pylist()
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop]) < 1 << 19):
                size += len(texts[stop])
                stop += 1
            slots, begin, words = content(texts[start:stop])
            out.append(model.score(Rows(slots, begin, page(words, begin, langs[start:stop], sources[start:stop]))))
            start = stop
        p = np.vstack(out)
        return pa.StructArray.from_arrays([pa.array(p[:, 0]), pa.array(p[:, 1]), pa.array(p[:, 2]), pa.array(p[:, 2] >= threshold)],
                                          ["text", "page", "score", "keep"])

    return score(text, lang, source)


def quality_scores(docs: DataFrame, model: QualityModel | ShareModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, text_score, page_score, score, keep`` for every document.

    Null and empty texts are scored by what is known of the page and an empty content.  Null
    languages and sources are names of their own.  Rows that repeat get the same scores, and an empty table
    gives an empty one.
    """
    scored = docs.select("doc_id", quality_column(model, F.col("text"), F.col("lang"), F.col("source"), threshold).alias("q"))
    return scored.select("doc_id", F.col("q.text").alias("text_score"), F.col("q.page").alias("page_score"), "q.score", "q.keep")
