"""Exact duplicates: two Bloom filter passes find texts that may repeat, and only those are shuffled.

Pass one lets every task note which filter cells its texts touch, once or more than once, and merges
the notes.  A text can only repeat if all of its cells were touched more than once.  Pass two tests
every text against that filter: texts that cannot repeat go straight to the result, the others are
grouped by their hash.  A false positive costs one shuffled row and never changes the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import materialize

PROBES = 2
SEGMENT_BITS = 1 << 20
MIN_BITS, MAX_BITS = 1 << 20, 1 << 30


def filter_bits(rows: int, bits_per_row: int = 16) -> int:
    """Filter size for a row count: a power of two, at most 2**30 bits (128 MB)."""
    return min(MAX_BITS, max(MIN_BITS, 1 << (max(1, rows * bits_per_row) - 1).bit_length()))


def _cells(keys: np.ndarray, bits: int) -> np.ndarray:
    """The filter cells of 64-bit keys, one row per probe."""
    keys = keys.view(np.uint64)
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return np.stack([(keys + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(PROBES)])


def touched(repeated: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    """Whether all cells of each key are set in the bitmap."""
    cells = _cells(keys, bits).astype(np.int64)
    return ((repeated[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).all(axis=0)


def _merge(once: np.ndarray, again: np.ndarray, more_once: np.ndarray, more_again: np.ndarray) -> None:
    again |= more_again | (once & more_once)
    once |= more_once


def first_column(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch.column(0).to_numpy() for batch in batches if batch.num_rows)


def gathered(arrays: Iterator[np.ndarray], size: int = 1 << 20) -> Iterator[np.ndarray]:
    """The same values in arrays of at least ``size``, the last one aside, as each array costs a pass over the filter."""
    ready = []
    for array in arrays:
        ready.append(array)
        if sum(map(len, ready)) >= size:
            yield np.concatenate(ready)
            ready = []
    if ready:
        yield np.concatenate(ready)


def repeated_cells(rows: DataFrame, bits: int, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]] = first_column) -> np.ndarray:
    """Bitmap of the filter cells that more than one key touches.

    ``keys_of`` gets the record batches of a task and yields arrays of 64-bit keys; by default they are
    the first column.
    """
    size = min(SEGMENT_BITS, bits)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for keys in gathered(keys_of(batches)):
            cells = _cells(keys, bits)
            # Two probes of one key can meet in one cell; that must not look like two rows.
            cells = np.concatenate([cells[0], cells[1][cells[1] != cells[0]]])
            values, counts = np.unique(cells, return_counts=True)
            segments = (values // np.uint64(size)).astype(np.int64)
            for s in np.unique(segments):
                mine = segments == s
                once = np.zeros(size, np.bool_)
                again = np.zeros(size, np.bool_)
                at = (values[mine] % np.uint64(size)).astype(np.int64)
                once[at] = True
                again[at] = counts[mine] > 1
                new = np.packbits(once), np.packbits(again)
                if int(s) in notes:
                    _merge(*notes[int(s)], *new)
                else:
                    notes[int(s)] = new
        for s, (once, again) in notes.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([s], pa.int32()), pa.array([zlib.compress(once.tobytes(), 1)], pa.binary()),
                 pa.array([zlib.compress(again.tobytes(), 1)], pa.binary())], ["segment", "once", "again"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once, again = (np.zeros(size // 8, np.uint8) for _ in range(2))
        for a, b in zip(rows["once"], rows["again"]):
            _merge(once, again, *(np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b)))
        return pd.DataFrame({"segment": [rows["segment"].iloc[0]], "once": [zlib.compress(once.tobytes(), 1)],
                             "again": [zlib.compress(again.tobytes(), 1)]})

    schema = "segment int, once binary, again binary"
    notes = rows.mapInArrow(note, schema).withColumn("part", F.spark_partition_id() % 64)
    merged = notes.groupBy("segment", "part").applyInPandas(merge, schema).groupBy("segment").applyInPandas(merge, schema)
    out = np.zeros(bits // 8, np.uint8)
    for row in merged.select("segment", "again").toLocalIterator():
        out[row.segment * (size // 8):(row.segment + 1) * (size // 8)] = np.frombuffer(zlib.decompress(row.again), np.uint8)
    return out


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are identical and mark the one of each group that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the UTF-8 text).

    A null text counts as empty.  If rows repeat with the same id and text, exactly one of them is
    kept.  Null ids sort below all others: such a row is kept only if its group has no other id.
    An empty table gives an empty result; other columns are ignored.
    """
    hashed = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("sha"))
        .select("doc_id", F.unhex("sha").alias("sha"), F.xxhash64("sha").alias("key"),
                F.monotonically_increasing_id().alias("row")), "hashed")
    bits = filter_bits(hashed.count())
    repeated = hashed.sparkSession.sparkContext.broadcast(repeated_cells(hashed.select("key"), bits))

    @F.pandas_udf("boolean")
    def may_repeat(keys: pd.Series) -> pd.Series:
        return pd.Series(touched(repeated.value, keys.to_numpy(), bits))

    tested = materialize(hashed.withColumn("maybe", may_repeat("key")), "tested")
    groups = materialize(tested.where("maybe").groupBy("sha").agg(
        F.max(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "row")).alias("top"),
        F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "groups")
    alone = tested.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "sha")
    shared = tested.where("maybe").join(groups, "sha", "left").select(
        "doc_id", F.when(F.col("top").isNull(), F.col("doc_id")).otherwise(F.col("top.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row") == F.col("top.row"), F.lit(True)).alias("kept"), "sha")
    return alone.union(shared).select("doc_id", "keep_id", "group_size", "kept",
                                      F.lower(F.hex("sha")).alias("text_sha256"))
