"""Inverted multi-index: one codebook for each half of the vectors, whose codes together name a cell.

``k`` codes a half give ``k * k`` cells for the price of ``2 * k`` comparisons.  Each cell has a cost that
is the sum of what its two codes cost, so the cells can be walked in order of cost from two sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors that the codebooks are fitted on, at most.  Every vector is indexed.
SAMPLE = 65_536


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    return vector.isNotNull() & F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def padded(vector: Column, size: int) -> Column:
    """The vector filled up with zeros to ``size`` components."""
    return F.when(F.size(vector) == size, vector).otherwise(F.concat(vector, F.array_repeat(F.lit(0).cast("float"), size - F.size(vector))))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors in double precision, one a row."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def sample(rows: DataFrame, by: str, vector: str, size: int = SAMPLE) -> np.ndarray:
    """Up to ``size`` vectors, the same ones whenever the rows are the same."""
    few = rows.select(vector, F.xxhash64(by).alias("order")).orderBy("order").limit(size).select(vector)
    return matrix(few.toArrow().column(0).combine_chunks())


def _codebook(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.random.default_rng(7).permutation(len(points))[:k]]
    for _ in range(rounds):
        nearest = np.concatenate([np.argmin((centres ** 2).sum(1) - 2 * part @ centres.T, axis=1)
                                  for part in np.array_split(points, len(points) // 4096 + 1)])
        counts = np.bincount(nearest, minlength=len(centres))
        order = np.argsort(nearest, kind="stable")
        total = np.add.reduceat(points[order], np.append(0, np.cumsum(counts[counts > 0]))[:-1])
        centres[counts > 0] = total / counts[counts > 0, None]
    return centres


def codebooks(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A codebook of up to ``k`` centres for each half of the vectors."""
    half = vectors.shape[1] // 2
    return _codebook(vectors[:, :half].copy(), k), _codebook(vectors[:, half:].copy(), k)


def by_cost(first: Sequence[float], second: Sequence[float]) -> Iterator[tuple[float, int, int]]:
    """Walk two ascending lists of costs: ``(cost, i, j)`` for every pair of places, cheapest sum first."""
    if not len(first) or not len(second):
        return
    ready = [(first[0] + second[0], 0, 0)]
    while ready:
        cost, i, j = heappop(ready)
        yield cost, i, j
        if j + 1 < len(second):
            heappush(ready, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(ready, (first[i + 1] + second[0], i + 1, 0))
