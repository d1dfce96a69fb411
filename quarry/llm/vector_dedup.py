"""Near-duplicate vectors of one label, found through an inverted multi-index.

Every vector lives in the cell of its nearest codes and also visits the next cells, in order of distance,
until the extra distance passes a limit.  The limit is set so that of two vectors just similar enough, one
visits the other's cell with the wanted probability.  Vectors that meet in a cell are compared exactly.

A pair can meet twice, once in either cell.  All distances to codes are whole numbers, so every task finds
the same visits, and of two meetings the one that the smaller row number pays for counts.

Crowded cells are cut into parts, and each pair of parts is compared in a task of its own.  Tasks return
counts and one link for each vector, never the pairs.  Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import connected_components, materialize
from quarry.llm.multi_index import SAMPLE, by_cost, codebooks, matrix, padded, sample, usable

# Vectors in a cell, on average, and those from which a cell is cut into parts.
CELL, PART = 256, 2048
WHOLE = 4096.0


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors with length one."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Cells:
    """Codebooks in whole numbers: ``extra`` gives the cost of each code beyond the nearest one."""

    def __init__(self, vectors: np.ndarray, k: int):
        self.books = [np.rint(book * WHOLE) for book in codebooks(vectors, k)]
        self.norms = [(book * book).sum(axis=1) for book in self.books]
        self.limit = 0.0

    def extra(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = np.rint(vectors * WHOLE)
        half = self.books[0].shape[1]
        costs = [norm - 2 * part @ book.T for norm, part, book in zip(self.norms, (whole[:, :half], whole[:, half:]), self.books)]
        return tuple(cost - cost.min(axis=1, keepdims=True) for cost in costs)

    def set_limit(self, vectors: np.ndarray, cosine: float, recall: float) -> None:
        """Visit as far as it takes for ``recall`` of the pairs that are just similar enough to meet."""
        turn = np.random.default_rng(11).standard_normal(vectors.shape)
        turn = unit(turn - (turn * vectors).sum(axis=1, keepdims=True) * vectors + 1e-12)
        pair = [self.extra(vectors), self.extra(cosine * vectors + np.sqrt(1 - cosine * cosine) * turn)]
        row = np.arange(len(vectors))
        costs = [a[0][row, b[0].argmin(axis=1)] + a[1][row, b[1].argmin(axis=1)] for a, b in (pair, pair[::-1])]
        self.limit = float(np.quantile(np.minimum(*costs), recall)) if len(vectors) else 0.0

    def visits(self, vectors: np.ndarray) -> Iterator[list[int]]:
        """The cells that each vector visits, its own first."""
        size = len(self.books[1])
        costs = self.extra(vectors)
        orders = [np.argsort(cost, axis=1, kind="stable") for cost in costs]
        ranked = [np.take_along_axis(cost, order, axis=1) for cost, order in zip(costs, orders)]
        near = [(cost <= self.limit).sum(axis=1).tolist() for cost in costs]
        for row in range(len(vectors)):
            a, b = (ranked[h][row, :near[h][row]].tolist() for h in (0, 1))
            i, j = (orders[h][row].tolist() for h in (0, 1))
            yield [i[x] * size + j[y] for _, x, y in takewhile(lambda cell: cell[0] <= self.limit, by_cost(a, b))]


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest place that each of ``n`` places reaches over the links ``a`` to ``b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, root[side], least)
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cells: Cells, cosine: float, table: pa.Table) -> pa.Table:
    """Links in one pair of parts of a cell: how many each row has, and a row it is connected with."""
    table = table.combine_chunks()
    row, own, cell, guest, host, times = (table.column(c).to_numpy() for c in ("row", "own", "cell", "guest", "host", "times"))
    vectors = unit(matrix(table.column("vec").chunk(0)))
    guests, hosts = np.flatnonzero(guest), np.flatnonzero(host)
    costs = cells.extra(vectors[hosts])
    first, second = np.divmod(own, len(cells.books[1]))
    counts, root = np.zeros(len(row), np.int64), np.arange(len(row))
    for start in range(0, len(guests), 256):
        some = guests[start:start + 256]
        g, h = np.nonzero(vectors[some] @ vectors[hosts].T >= cosine)
        g, at = some[g], h
        h = hosts[h]
        # Does the host visit the guest's cell as well?  Then the smaller row counts the pair.
        back = (own[g] == cell[g]) | (costs[0][at, first[g]] + costs[1][at, second[g]] <= cells.limit)
        counted = (row[g] < row[h]) | ((row[g] > row[h]) & ~back)
        g, h = g[counted], h[counted]
        np.add.at(counts, g, times[h])
        np.add.at(counts, h, times[g])
        root = _roots(np.concatenate([g, np.arange(len(row))]), np.concatenate([h, root]), len(row))
    found = counts > 0
    return pa.table({"row": row[found], "n": counts[found], "link": row[root[found]]})


def vector_groups(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.99, id_col: str = "vec_id",
                  vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is ``cosine`` or more, and group what the links connect.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id in the group) and ``kept`` (whether that is the row's own id).  Links
    are exact; about ``1 - recall`` of those just above ``cosine`` can be missed, fewer of closer ones.

    Vectors that are null, empty or zero, or have null or non-finite components, and rows without a label
    link with nothing.  Shorter vectors count as filled up with zeros.  Repeated rows link with each other;
    a null id never names a group that has another id.  An empty table gives an empty result.
    """
    vec = F.col(vector_col)
    valid = F.col(label_col).isNotNull() & usable(vec) & F.coalesce(F.exists(vec, lambda x: x != 0), F.lit(False))
    rows = materialize(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("vec_id"), F.when(valid, F.col(label_col)).alias("label"),
        F.when(valid, vec).alias("vec")), "vectors")
    known = rows.where("vec is not null")
    n, size = known.agg(F.count(F.lit(1)), F.max(F.size("vec"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    known = known.withColumn("vec", padded(F.col("vec"), max(2, size)))

    same = ["label", "h1", "h2"]
    hashed = known.select("row", "label", F.xxhash64("vec").alias("h1"), F.xxhash64(F.lit(1), "vec").alias("h2"))
    equal = materialize(hashed.groupBy(*same).agg(F.min("row").alias("head"), F.count(F.lit(1)).alias("times")).where("times > 1"), "equal")
    copies = materialize(hashed.join(equal, same).select("row", "head", "times"), "copies")

    k = int(min(4096, max(4, (n / CELL) ** 0.5)))
    points = unit(sample(known, "row", "vec", SAMPLE))
    cells = Cells(points, k)
    cells.set_limit(points, cosine, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                visits = list(cells.visits(unit(matrix(part.column(1)))))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(visits, pa.list_(pa.int32()))], ["row", "cells"])

    visits = materialize(known.select("row", "vec").mapInArrow(place, "row long, cells array<int>"), "visits")
    heads = known.join(copies.where("row <> head").select("row"), "row", "left_anti").join(
        copies.where("row = head").select("row", "times"), "row", "left")
    visitors = heads.join(visits, "row").select(
        "row", "label", "vec", F.coalesce("times", F.lit(1)).alias("times"), F.col("cells")[0].alias("own"), F.explode("cells").alias("cell"))
    crowded = materialize(known.select("row", "label").join(visits, "row").select("label", F.explode("cells").alias("cell"))
                          .groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")).where("parts > 1"), "crowded")
    dealt = visitors.join(crowded, ["label", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.xxhash64("row"), "parts").cast("int"))
    # As a guest a vector meets every part of the cell; as a host, at home, it is met by every part.
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    meetings = F.array_union(F.transform(others, lambda p: F.struct(F.col("part").alias("g"), p.alias("h"))),
                             F.when(F.col("own") == F.col("cell"), F.transform(others, lambda p: F.struct(p.alias("g"), F.col("part").alias("h"))))
                             .otherwise(F.array()))
    met = dealt.withColumn("at", F.explode(meetings)).select(
        "label", "cell", "at.g", "at.h", "row", "own", "times", "vec", (F.col("at.g") == F.col("part")).alias("guest"),
        ((F.col("own") == F.col("cell")) & (F.col("at.h") == F.col("part"))).alias("host"))
    found = materialize(met.groupBy("label", "cell", "g", "h").applyInArrow(
        lambda table: _compare(cells, cosine, table), "row long, n long, link long"), "found")

    roots = connected_components(found.select(F.col("row").alias("a"), F.col("link").alias("b")).union(copies.select("row", "head")))
    counts = found.groupBy("row").agg(F.sum("n").alias("n"))
    heads = rows.select("row", "vec_id").join(copies, "row", "left").join(roots, F.col("row") == F.col("node"), "left").select(
        "row", "vec_id", F.coalesce("head", "row").alias("head"), F.coalesce("times", F.lit(1)).alias("times"), F.coalesce("root", "row").alias("root"))
    named = heads.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return heads.join(counts.withColumnRenamed("row", "head"), "head", "left").join(named, "root").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("times") - 1).alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
