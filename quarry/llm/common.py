"""Helpers shared by the corpus operators: stored intermediates, text pieces and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize

# Text that one step inside a task works on; numpy temporaries are a few dozen times as large.
PIECE_BYTES = 1 << 20
# Rows handed to a task at a time; texts can be long, and each side of the exchange holds a copy.
BATCH_ROWS = 500
BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Exchange at most ``BATCH_ROWS`` rows at a time with Python while an action runs."""
    before = spark.conf.get(BATCH_KEY)
    spark.conf.set(BATCH_KEY, str(min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_KEY, before)


def pieces(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text each (always at least one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest node reachable from each node of an undirected graph.

    ``edges`` has two BIGINT columns ``a`` and ``b``; loops and repeats do no harm.  Returns
    ``node, root`` for every node that can reach a smaller one.

    Alternates two steps until nothing changes: every node links its larger neighbours to the
    smallest node it knows, then its smaller neighbours and itself.  The links end up as one star
    per component.  A hot node is never gathered in one task: its minimum is an aggregate with
    map-side combining, stored, and joined back by a join whose hot keys Spark splits.
    """
    links = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    for _ in range(max_rounds):
        both = links.union(links.select("b", "a"))
        least = materialize(both.groupBy("a").agg(F.min("b").alias("m"))
                            .select(F.col("a").alias("u"), F.least("a", "m").alias("m")), "least")
        links = materialize(both.join(least, both.a == least.u).where("b > a")
                            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = materialize(links.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u"), "least")
        joined = links.join(least, links.a == least.u)
        links = materialize(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(least.select("u", "m")).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
