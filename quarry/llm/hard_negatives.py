"""Hard negatives: for an anchor and each of its positives, rows of other labels that score nearly as high.

The search is exact.  Vectors are cut into halves, each half has a codebook, and the two codes of a vector
name its cell.  A code's score with an anchor plus the anchor's length times the code's radius bounds what
any vector under it can score on that half, so the sum over both halves bounds a whole cell.  Each anchor
walks the cells from the highest bound down and stops once no cell left can change its windows.

Rows are stored in order of their cells, so a task holds few of them.  Anchors are sent to the tasks in blocks
of fixed size, and each block is one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import materialize
from quarry.llm.multi_index import by_cost, codebooks, matrix, padded, sample, usable
from quarry.operators.relational import top_k_per_group

# Anchors in a pass over the rows, rows searched together, and rows in a cell on average.
BLOCK, ROWS, CELL = 16_384, 16_384, 4096
SCALE = 256.0
# Sums of products below this are exact in single precision.
EXACT = 1 << 24


class Shelf:
    """Some rows in order of their cells, with what is needed to bound the scores of each cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        half = books[0].shape[1]
        parts = vectors[:, :half], vectors[:, half:]
        codes = [np.argmin((book ** 2).sum(axis=1) - 2 * part @ book.T, axis=1) for part, book in zip(parts, books)]
        self.radii = [np.zeros(len(book)) for book in books]
        for radius, part, book, code in zip(self.radii, parts, books, codes):
            np.maximum.at(radius, code, np.sqrt(((part - book[code]) ** 2).sum(axis=1)))
        cells = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cells, kind="stable")
        self.books, self.used = books, [np.unique(code) for code in codes]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.bounds = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()
        self.length = float(np.sqrt((vectors ** 2).sum(axis=1).max()))
        self.single = self.vectors.astype(np.float32)

    def costs(self, anchors: np.ndarray) -> list[np.ndarray]:
        """Minus the highest score that each used code allows each anchor, for both halves."""
        half = self.books[0].shape[1]
        return [-(part @ book[used].T + np.sqrt((part ** 2).sum(axis=1, keepdims=True)) * radius[used])
                for part, book, radius, used in zip((anchors[:, :half], anchors[:, half:]), self.books, self.radii, self.used)]

    def walk(self, costs: list[np.ndarray]) -> Iterator[tuple[float, list[slice]]]:
        """Cells from the highest bound down, in growing batches, each with the bound of those left."""
        orders = [np.argsort(cost) for cost in costs]
        codes = [used[order].tolist() for used, order in zip(self.used, orders)]
        batch, size = [], 1
        for cost, i, j in by_cost(*(cost[order].tolist() for cost, order in zip(costs, orders))):
            if len(batch) >= size:
                # Bounds are rounded; scores are whole numbers.
                yield 1 - cost, batch
                batch, size = [], 2 * size
            cell = codes[0][i] * len(self.books[1]) + codes[1][j]
            if self.bounds[cell] < self.bounds[cell + 1]:
                batch.append(slice(self.bounds[cell], self.bounds[cell + 1]))
        yield -np.inf, batch


class Search:
    """An anchor's windows, each with the best rows found so far."""

    def __init__(self, anchor: int, label: int, highs: list[float], lows: list[float], k: int):
        self.anchor, self.label, self.k = anchor, label, k
        self.highs, self.lows = highs, lows
        self.scores = [np.zeros(0)] * len(highs)
        self.ids = [np.zeros(0, np.int64)] * len(highs)

    def needed(self, window: int) -> float:
        """Scores below this don't matter any more."""
        full = len(self.scores[window]) == self.k
        return max(self.lows[window], self.scores[window][-1]) if full else self.lows[window]

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for w, high in enumerate(self.highs):
            fits = np.flatnonzero((scores <= high) & (scores >= self.needed(w)))
            if not len(fits):
                continue
            if len(fits) > 4 * self.k:
                fits = fits[scores[fits] >= np.partition(scores[fits], -self.k)[-self.k]]
            found = np.append(self.scores[w], scores[fits]), np.append(self.ids[w], ids[fits])
            best = np.lexsort((found[1], -found[0]))[:self.k]
            self.scores[w], self.ids[w] = found[0][best], found[1][best]

    def run(self, shelf: Shelf, vector: np.ndarray, costs: list[np.ndarray], same: bool) -> None:
        exact = shelf.length * float(np.sqrt(vector @ vector)) < EXACT
        rows, query = (shelf.single, vector.astype(np.float32)) if exact else (shelf.vectors, vector)
        least = min(map(self.needed, range(len(self.highs))))
        for left, cells in shelf.walk(costs):
            if cells:
                scores = np.concatenate([rows[c] @ query for c in cells])
                hits = np.flatnonzero(scores >= least)
                at = np.concatenate([np.arange(c.start, c.stop) for c in cells])[hits]
                fits = ((shelf.labels[at] == self.label) == same) & (shelf.ids[at] != self.anchor)
                self.add(scores[hits[fits]].astype(np.float64), shelf.ids[at[fits]])
                least = min(map(self.needed, range(len(self.highs))))
            if left < least:
                return


def _best(rows: DataFrame, anchors: DataFrame, books: tuple[np.ndarray, np.ndarray], same: bool, k: int) -> DataFrame:
    """The first ``k`` rows in each window of each anchor: ``anchor_id, high, rank, found_id, score``.

    ``anchors`` has ``vec_id, label, vec`` and the windows ``highs`` and ``lows``; ``same`` says whether rows
    of the anchor's label count or those of other labels.
    """
    def search(batches: Iterator[pa.RecordBatch], block: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(block):
            return
        vectors = np.floor(SCALE * matrix(block.column("vec").combine_chunks()))
        searches = [Search(*row, k) for row in zip(*(block.column(c).to_pylist() for c in ("vec_id", "label", "highs", "lows")))]
        for shelf in _shelves(batches, books):
            costs = shelf.costs(vectors)
            for i, one in enumerate(searches):
                one.run(shelf, vectors[i], [cost[i] for cost in costs], same)
        for one in searches:
            for high, scores, ids in zip(one.highs, one.scores, one.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), one.anchor)), pa.array(np.full(len(ids), high)), pa.array(ids), pa.array(scores.astype(np.int64))],
                    ["anchor_id", "high", "found_id", "score"])

    found = []
    for b in range((anchors.agg(F.max("block")).first()[0] or 0) + 1):
        block = anchors.where(F.col("block") == b).toArrow()
        found.append(materialize(rows.select("vec_id", "label", "vec").mapInArrow(
            lambda batches, block=block: search(batches, block), "anchor_id long, high double, found_id long, score long"), "found"))
    return top_k_per_group(reduce(DataFrame.union, found), ["anchor_id", "high"], [F.col("score").desc(), F.col("found_id")], k)


def _shelves(batches: Iterator[pa.RecordBatch], books: tuple[np.ndarray, np.ndarray]) -> Iterator[Shelf]:
    ready: list[pa.RecordBatch] = []

    def shelf() -> Shelf:
        table = pa.Table.from_batches(ready).combine_chunks()
        return Shelf(table.column(0).to_numpy(), table.column(1).to_numpy(), np.floor(SCALE * matrix(table.column(2).chunk(0))), books)

    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            ready.append(batch.slice(start, ROWS))
            if sum(b.num_rows for b in ready) >= ROWS:
                yield shelf()
                ready = []
    if ready:
        yield shelf()


def _placed(rows: DataFrame, books: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The rows, stored in order of their cells; a cell with many rows spans several files."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.floor(SCALE * matrix(batch.column(2)))
            half = books[0].shape[1]
            first, second = (np.argmin((book ** 2).sum(axis=1) - 2 * part @ book.T, axis=1)
                             for part, book in zip((vectors[:, :half], vectors[:, half:]), books))
            yield batch.append_column("cell", pa.array((first * len(books[1]) + second).astype(np.int32)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    placed = rows.mapInArrow(place, f"{schema}, cell int")
    return materialize(placed.repartitionByRange("cell", F.xxhash64("vec_id")), "placed")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows that are easily taken for an anchor's positives.

    A vector's components count as ``floor(256 * x)`` and a row's score is its inner product with the anchor.
    Higher scores come first, of equal ones the smaller id.  The anchors are the rows that meet the condition
    ``anchors``.  An anchor's positives are its first other rows of the same label; for each, the negatives
    are the first rows of other labels that score at most as high and at least ``percent`` of it.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Rows without an
    id or a label, and vectors that are null or have null or non-finite components take no part; shorter
    vectors count as filled up with zeros.  Rows that share the anchor's id are never its results, and of
    anchors that share an id one is used.  Scores are exact below 2**53.  An empty table gives an empty result.
    """
    rows = materialize(vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vec"),
        anchors.alias("anchor")), "vectors")
    n, size = rows.agg(F.count(F.lit(1)), F.max(F.size("vec"))).first()
    rows = rows.withColumn("vec", padded(F.col("vec"), max(2, size or 0)))
    result = "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    if not n:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    books = codebooks(np.floor(SCALE * sample(rows, "vec_id", "vec")), int(min(512, max(8, (n / CELL) ** 0.5))))
    placed = _placed(rows.select("vec_id", "label", "vec"), books)

    asked = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vec")).alias("a")).select("vec_id", "a.*")
    blocks = -(-asked.count() // BLOCK)
    asked = materialize(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks or 1)).cast("int")), "anchors")
    anywhere = asked.withColumn("highs", F.array(F.lit(float("inf")))).withColumn("lows", F.array(F.lit(float("-inf"))))
    near = materialize(_best(placed, anywhere, books, True, positives).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    highs = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set(F.col("positive_score").cast("double")).alias("highs"))
    windows = asked.join(highs, "vec_id").withColumn("lows", F.transform("highs", lambda high: F.ceil(high * percent / 100).cast("double")))
    found = _best(placed, materialize(windows, "windows"), books, False, negatives)
    return near.join(found.select("anchor_id", F.col("high").cast("long").alias("positive_score"), "rank", F.col("found_id").alias("negative_id"),
                                  F.col("score").alias("negative_score")), ["anchor_id", "positive_score"]).select(*result)
