"""User functions applied to tables.

Built-in jobs use native expressions; these helpers let a user bring their
own Python function.  They use Arrow batches (vectorised transfer) rather than
row-at-a-time pickling.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ship_by_value(fn: Callable) -> Callable:
    """Send a function defined in this package to executors by value.

    Executor Python workers then need not import the package themselves
    (when it is not installed there or not shipped with ``--py-files``).
    """
    module = getattr(fn, "__module__", None) or ""
    if module.split(".")[0] == __name__.split(".")[0] and module in sys.modules:
        cloudpickle.register_pickle_by_value(sys.modules[module])
    return fn


def arrow_udf(fn: Callable, return_type: T.DataType):
    """Wrap a scalar Python function as an Arrow-batched user function."""
    return F.udf(ship_by_value(fn), return_type, useArrow=True)


def register_udf(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType):
    """Register ``fn`` for use by name in SQL text, with its result type."""
    return spark.udf.register(name, arrow_udf(fn, return_type))


def udf_column(df: DataFrame, fn: Callable, return_type: T.DataType, cols: Iterable[str],
               out: str) -> DataFrame:
    """Project a user function of the given columns as a new column."""
    f = arrow_udf(fn, return_type)
    return df.withColumn(out, f(*[F.col(c) for c in cols]))


FILTER_BITS = 1 << 24


def filter_slots(values: pd.Series) -> np.ndarray:
    """Two filter slots for each text, from 1 on; one row per slot choice."""
    hashes = pd.util.hash_array(values.fillna("").to_numpy(dtype=object), categorize=False)
    return np.stack([hashes % FILTER_BITS, (hashes >> 32) % FILTER_BITS]).astype(np.int64) + 1


def membership_udf(keys: DataFrame, key: str):
    """A vectorised user function that tells whether a text may be among the keys.

    Executors set the bits of a Bloom filter of 2 MB, whose pieces are collected and broadcast.  All
    keys pass; of other texts about one in 70 does at a million keys, and NULL never.
    """
    @F.pandas_udf("array<bigint>")
    def slots(values: pd.Series) -> pd.Series:
        return pd.Series(list(filter_slots(values).T))

    bits = keys.where(F.col(key).isNotNull()).select(F.explode(slots(key)).alias("slot"))
    pieces = bits.groupBy(F.bitmap_bucket_number("slot").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    found = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in pieces.collect():
        found[row["piece"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(found.reshape(-1))
    slots_of = ship_by_value(filter_slots)

    @F.pandas_udf(T.BooleanType())
    def is_member(values: pd.Series) -> pd.Series:
        at = slots_of(values) - 1
        passed = (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        return pd.Series(passed.all(axis=0), index=values.index) & values.notna()

    return is_member


def udf_sql_filter(df: DataFrame, view: str, predicate_sql: str) -> DataFrame:
    """Filter a table with SQL text that may call registered user functions."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"SELECT * FROM {view} WHERE {predicate_sql}")


def udf_broadcast_filter(df: DataFrame, col: Column, udf) -> DataFrame:
    """Filter rows with a Boolean user function of one column."""
    return df.where(udf(col))
