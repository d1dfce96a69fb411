"""A large set of 64-bit keys as a bitmap of bounded size, to find the rows that need a closer look."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import filter_bits, repeated_cells, touched
from quarry.llm.features import mix
from quarry.session import materialize


class KeySet:
    """Knows every key of a one-column frame, and takes a few others for known."""

    def __init__(self, keys: DataFrame):
        self.bits = filter_bits(keys.count())

        def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            # The bitmap holds what it was shown more than once.
            return (np.repeat(batch.column(0).to_numpy(), 2) for batch in batches if batch.num_rows)

        self.bitmap = keys.sparkSession.sparkContext.broadcast(repeated_cells(keys, self.bits, twice))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return touched(self.bitmap.value, keys, self.bits)


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose BIGINT ``key``, which is never null, is not in the one-column frame ``dropped``.

    Only rows that the bitmap takes for dropped are joined; all others pass where they are, however large.
    """
    known = KeySet(dropped)

    @F.pandas_udf("boolean")
    def listed(keys: pd.Series) -> pd.Series:
        return pd.Series(known(keys.to_numpy()))

    return rows.where(~listed(key)).union(rows.where(listed(key)).join(dropped, key, "left_anti").select(*rows.columns))


def told_apart(inside: DataFrame, outside: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for arrays of BIGINTs that is true for the values of ``inside`` and false for those of ``outside``.

    Both frames have one column without nulls, and no value in common.  A bitmap of the first takes a few
    of the second for its own.  Another bitmap knows those, and takes fewer of the first for them, and so
    on until no value is mistaken.  Tasks can so tell large rows apart without a join.
    """
    tests: list[Callable[[np.ndarray], np.ndarray]] = []

    def test(values: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
        # Every bitmap has hashes of its own, so that values which look alike in one differ in the next.
        seed = mix(np.array([len(tests) + 1], np.uint64))

        def hashed(keys: np.ndarray) -> np.ndarray:
            return mix(mix(keys.view(np.uint64) + seed)).view(np.int64)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (pa.RecordBatch.from_arrays([pa.array(hashed(batch.column(0).to_numpy()))], ["key"]) for batch in batches)

        known = KeySet(values.mapInArrow(run, "key long"))
        return lambda keys: known(hashed(keys))

    def taken(values: DataFrame, known: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (batch.filter(pa.array(known(batch.column(0).to_numpy()))) for batch in batches)

        return materialize(values.mapInArrow(run, values.schema), "mistaken")

    while not tests or not inside.isEmpty():
        tests.append(test(inside))
        inside, outside = taken(outside, tests[-1]), inside

    def is_inside(keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), np.bool_)
        for known in reversed(tests):
            found = known(keys) & ~found
        return found

    return is_inside
