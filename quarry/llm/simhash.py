"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ.

Links are found by the pigeonhole rule.  A fingerprint is cut into ``b`` blocks; two fingerprints
that differ in at most ``d`` bits agree on at least ``b - d`` whole blocks, so joining on every
choice of ``b - d`` blocks and verifying the Hamming distance finds every close pair.

A key that very many fingerprints share would give all pairs of that bucket.  Such fingerprints are
linked another exact way: two fingerprints lie within ``d`` bits of each other exactly if some third
value lies within ``d / 2`` bits of both, rounded down for one and up for the other.  So each fingerprint
is listed under all values that near to it, and all fingerprints under one value are linked to the
smallest of those within the lower bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import connected_components, materialize, pieces, utf8

HASH_SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# A bucket with more fingerprints than this is not joined pair by pair.
BUCKET = 500


def _shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every shingle of a lower-cased text, repeats included."""
    joined = b" ".join(text.translate(LOWER).split())
    if not joined:
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)]
    n = max(1, len(starts) - words + 1)
    cut = map(slice, starts[:n], ends[min(words, len(ends)) - 1:])
    digests = map(xxhash.xxh64_digest, map(joined.__getitem__, cut), repeat(HASH_SEED))
    return np.frombuffer(b"".join(digests), ">u8").astype(np.uint64)


def _majority(hashes: np.ndarray) -> int:
    """Bits that more than half of the hashes set."""
    counts = np.zeros(64, np.int64)
    lanes = np.uint64(0x0101010101010101)
    for start in range(0, len(hashes), 255 * 4096):
        part = hashes[start:start + 255 * 4096]
        cuts = np.arange(0, len(part), 255)
        for bit in range(8):
            # Byte-wide counters: at most 255 hashes are added before they are widened.
            sums = np.add.reduceat((part >> np.uint64(bit)) & lanes, cuts)
            counts[bit::8] += sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.bitwise_or.reduce(np.where(2 * counts > len(hashes), np.uint64(1) << np.arange(64, dtype=np.uint64), np.uint64(0))))


def fingerprint(text: bytes, words: int = 4) -> int:
    """SimHash of a UTF-8 text; 0 if it has no words."""
    hashes = _shingle_hashes(text, words)
    return _majority(hashes) if len(hashes) else 0


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, print`` for every row; ``print`` holds the 64 bits as a signed BIGINT."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            prints = np.array([fingerprint(t, words) for t in utf8(piece.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, print long")


def block_masks(distinct: int, distance: int) -> list[int]:
    """Bit masks of the join keys: every choice of ``b - distance`` of ``b`` equal blocks.

    ``b`` is the smallest number for which random fingerprints put at most 16 in a bucket, so the
    number of candidates stays in proportion to the number of fingerprints.
    """
    for blocks in range(distance + 1, 4 * distance + 2):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        if blocks > distance + 1 and distinct >> (64 * (blocks - distance) // blocks) <= 16:
            break
    parts = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_pairs(prints: DataFrame, distance: int = 4, bucket: int = BUCKET) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``print``) within ``distance`` bits."""
    masks = block_masks(prints.count(), distance)
    keyed = materialize(prints.select("print", F.posexplode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("t", "mask"))
                        .select("print", "t", F.col("print").bitwiseAND(F.col("mask")).alias("key")), "keyed")
    full = materialize(keyed.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > bucket)
                       .select("t", "key"), "full")
    small = keyed.join(full, ["t", "key"], "left_anti")
    a, b = small.alias("a"), small.alias("b")
    pairs = a.join(b, (F.col("a.t") == F.col("b.t")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.print") < F.col("b.print"))
                   & (F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= distance))
    pairs = pairs.select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))
    crowded = materialize(keyed.join(full, ["t", "key"], "left_semi").select("print").distinct(), "crowded")
    if crowded.isEmpty():
        return pairs
    flips = [sum(1 << i for i in chosen) for k in range((distance + 1) // 2 + 1) for chosen in combinations(range(64), k)]
    listed = crowded.select("print", F.explode(F.array(*[F.lit(_signed(m)) for m in flips])).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"), (F.bit_count("flip") <= distance // 2).alias("near"))
    least = listed.groupBy("middle").agg(F.min(F.when(F.col("near"), F.col("print"))).alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1 and b is not null")
    return pairs.union(listed.join(materialize(least.select("middle", "b"), "middles"), "middle").where("print <> b")
                       .select(F.col("print").alias("a"), "b").distinct())


def simhash_groups(docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id`` (smallest id of the group).  Null and empty texts have fingerprint zero and are
    linked like any other; a text with fewer words than a shingle is one shingle.  Rows that repeat
    appear as often as they came; a null id never names a group that has another id.
    """
    found = materialize(fingerprints(docs, words, id_col, text_col), "prints")
    distinct = materialize(found.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct")
    roots = connected_components(close_pairs(distinct.select("print"), distance))
    linked = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    linked = materialize(linked, "linked")
    heads = materialize(linked.groupBy("root").agg(F.min("first").alias("component_id")), "heads")
    named = materialize(linked.join(heads, "root").select("print", "component_id"), "named")
    return found.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
