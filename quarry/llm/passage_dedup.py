"""Passages that repeat across documents, exactly or nearly.

Texts are cut into short paragraphs where a word's hash is the smallest around it.  The cuts depend on the
words alone, so a passage is cut alike wherever it stands, also in the middle of a line.  Paragraphs are
compared by their shingles of words: MinHash values are grouped in bands, tuned to find nearly all pairs
that are similar enough; paragraphs that share a band are joined and their exact Jaccard similarity is
verified; components of similar paragraphs are copies of one another, and all but the first are marked.

Most paragraphs are unique.  A Bloom filter of the bands finds those, and they are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import connected_components, materialize, pieces, utf8
from quarry.llm.exact_dedup import filter_bits, repeated_cells, touched
from quarry.llm.features import Words, mix

# A paragraph begins at a word whose hash is smaller than those of this many words on either side.
REACH = 6
ROWS = 2
# Paragraphs of a band that are all compared with each other.
CROWD = 100
SEEDS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Bands of ``rows`` MinHash values that let at least ``recall`` of the pairs at ``similarity`` meet."""
    return ceil(log(1 - recall) / log(1 - similarity ** rows)) if similarity < 1 else 1


def _least(values: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of the ``reach`` values after each position."""
    out = np.full(len(values), np.iinfo(np.uint64).max, np.uint64)
    for step in range(1, reach + 1):
        np.minimum(out[:-step], values[step:], out=out[:-step])
    return out


class Paragraphs:
    """The paragraphs of several texts: first word, text and hash of each, and the shingles in it."""

    def __init__(self, texts: list[bytes], shingle: int):
        self.words = words = Words(texts)
        hashes, n = words.hashes(), len(words.starts)
        self.of_word = of = words.text_of_word()
        # Words of different texts are kept apart by gaps that no window reaches over.
        spread = np.full(n + (len(texts) + 1) * REACH, np.iinfo(np.uint64).max, np.uint64)
        place = np.arange(n) + (of + 1) * REACH
        spread[place] = hashes
        cut = (spread < _least(spread[::-1], REACH)[::-1]) & (spread <= _least(spread, REACH))
        starts = cut[place]
        starts[words.first[:-1][np.diff(words.first) > 0]] = True
        self.starts = np.flatnonzero(starts)
        self.bounds = np.append(self.starts, n)
        self.sizes = np.diff(self.bounds)
        if not n:
            self.hashes = self.shingles = np.zeros(0, np.uint64)
            self.shingle_bounds = np.zeros(1, int)
            return
        inside = np.arange(n) - np.repeat(self.starts, self.sizes)
        self.hashes = mix(np.add.reduceat(hashes * mix((inside + 1).astype(np.uint64)), self.starts))
        # A shingle starts at each word that has enough words after it; a shorter paragraph is one shingle.
        joined = np.zeros(n, np.uint64)
        left = np.repeat(self.sizes, self.sizes) - inside
        for i in range(shingle):
            joined[:n - i] += np.where(left[:n - i] > i, hashes[i:], 0) * SEEDS[i]
        whole = (left >= shingle) | (inside == 0)
        self.shingles = mix(joined[whole])
        self.shingle_bounds = np.append(0, np.cumsum(whole))[self.bounds]

    def bands(self, count: int) -> np.ndarray:
        """Band keys, one row for each paragraph."""
        if not len(self.starts):
            return np.zeros((0, count), np.int64)
        keys = np.zeros((len(self.starts), count), np.uint64)
        for i in range(count * ROWS):
            least = np.minimum.reduceat(mix(self.shingles ^ SEEDS[i]), self.shingle_bounds[:-1])
            keys[:, i // ROWS] = mix(keys[:, i // ROWS] * np.uint64(31) + least + np.uint64(i // ROWS))
        return keys.view(np.int64)


def _candidates(docs: DataFrame, shingle: int, bands: int) -> DataFrame:
    """The paragraphs that share a band with another one, a few unique ones among them."""
    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for piece in pieces(batches, 1):
            found = Paragraphs(utf8(piece.column(1)), shingle)
            # Copies inside one text don't count.
            yield np.unique(np.stack([np.repeat(found.of_word[found.starts], bands), found.bands(bands).reshape(-1)]), axis=1)[1] \
                if len(found.starts) else np.zeros(0, np.int64)

    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = filter_bits(letters * bands // 80, 8)
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, bits, keys_of))
    schema = pa.schema([("doc_id", pa.int64()), ("number", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("n_words", pa.int64()),
                        ("content", pa.int64()), ("shingles", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            found = Paragraphs(utf8(piece.column(1)), shingle)
            keys = found.bands(bands)
            open_keys = touched(shared.value, keys.reshape(-1), bits).reshape(keys.shape) if len(keys) else np.zeros((0, bands), bool)
            chosen = np.flatnonzero(open_keys.any(axis=1))
            words, ids = found.words, piece.column(0).to_pylist()
            # Character offsets: bytes less those that continue a character, counted from the text's start.
            letters = np.append(0, np.cumsum((words.buffer & 0xC0) != 0x80))
            text_starts = np.append(0, words.text_ends[:-1])
            first_of_text = np.searchsorted(found.starts, words.first[:-1])
            rows = []
            for p in chosen.tolist():
                text = int(found.of_word[found.starts[p]])
                base = letters[text_starts[text]]
                rows.append({
                    "doc_id": ids[text], "number": p - int(first_of_text[text]), "start": int(letters[words.starts[found.bounds[p]]] - base),
                    "end": int(letters[words.ends[found.bounds[p + 1] - 1]] - base), "n_words": int(found.sizes[p]),
                    "content": int(found.hashes[p].view(np.int64)),
                    "shingles": np.unique(found.shingles[found.shingle_bounds[p]:found.shingle_bounds[p + 1]]).view(np.int64),
                    "keys": np.unique(keys[p][open_keys[p]])})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.mapInArrow(run, "doc_id long, number long, start long, end long, n_words long, content long, shingles array<long>, keys array<long>")


def _meetings(banded: DataFrame, similarity: float) -> DataFrame:
    """The paragraphs of each band, dealt so that similar ones meet in at least one ``key, rare``.

    In a band of more than ``CROWD`` paragraphs, comparing all with all would take most of the time.  Two that are
    similar enough share one of their rarest shingles: each can miss only a few of its own in the other.
    """
    crowded = banded.where(F.col("n") > CROWD)
    shingles = crowded.select("key", "content", F.explode("shingles").alias("rare"))
    counted = shingles.join(shingles.groupBy("key", "rare").agg(F.count(F.lit(1)).alias("often")), ["key", "rare"])
    # The small number makes up for rounding.
    telling = F.size("all") - F.ceil(F.size("all") * similarity - 1e-9).cast("int") + 1
    rarest = (counted.groupBy("key", "content").agg(F.sort_array(F.collect_list(F.struct("often", "rare"))).alias("all"))
              .select("key", "content", F.inline(F.slice("all", 1, telling))).where("often > 1").drop("often"))
    columns = ["key", "rare", "content", "shingles"]
    return (banded.where(F.col("n") <= CROWD).withColumn("rare", F.lit(0).cast("long")).select(*columns)
            .union(crowded.join(rarest, ["key", "content"]).select(*columns)))


def repeated_passages(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, min_words: int = 20, recall: float = 0.98,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that stand in more than one document.

    Returns one row per passage: ``doc_id``, ``start, end`` (characters of the text, end exclusive),
    ``n_words``, ``copies`` (how often its most frequent part occurs), ``passage_id`` (the same for the parts
    it shares with other passages' first parts) and ``removed``: false for the first copy, the one in the
    document with the smallest id, true for all others.

    Null and empty texts have no passages.  Repeats inside one document alone are not reported, nor are
    repeated rows with the same id.  Documents without an id are left out, as their passages can't be told apart.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    found = materialize(_candidates(texts, shingle, bands_for(similarity, recall)), "paragraphs")
    contents = materialize(found.groupBy("content").agg(F.first("shingles").alias("shingles"), F.first("keys").alias("keys")), "contents")
    keyed = contents.select("content", "shingles", F.explode("keys").alias("key"))
    shared = materialize(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared")
    met = materialize(_meetings(materialize(keyed.join(shared, "key"), "met"), similarity), "meetings")
    a, b = met.alias("a"), met.alias("b")
    common = F.size(F.array_intersect("a.shingles", "b.shingles"))
    alike = common >= similarity * (F.size("a.shingles") + F.size("b.shingles") - common)
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.rare") == F.col("b.rare")) & (F.col("a.content") < F.col("b.content")) & alike)
    roots = connected_components(pairs.select(F.col("a.content").alias("a"), F.col("b.content").alias("b")))
    rooted = materialize(found.drop("shingles", "keys").join(roots, found["content"] == roots["node"], "left")
                         .withColumn("root", F.coalesce("root", "content")).drop("node"), "rooted")
    groups = materialize(rooted.groupBy("root").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc").select("root", "copies", "first_doc"), "groups")
    marked = rooted.join(groups, "root").withColumn("removed", F.col("doc_id") > F.col("first_doc"))
    run = F.col("number") - F.row_number().over(Window.partitionBy("doc_id", "removed").orderBy("number"))
    return (marked.dropDuplicates(["doc_id", "number"]).withColumn("run", run).groupBy("doc_id", "removed", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"), F.max("copies").alias("copies"),
        F.min_by("root", "number").alias("passage_id")).where(F.col("n_words") >= min_words)
        .select("doc_id", "start", "end", "n_words", "copies", "passage_id", "removed"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents (``doc_id, text`` and others) with their removed passages cut out."""
    cuts = passages.where("removed").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end")), asc=False).alias("_cuts"))
    cut = F.expr("aggregate(_cuts, text, (t, c) -> concat(substring(t, 1, cast(c.start as int)), substring(t, cast(c.end as int) + 1)))")
    return docs.join(cuts, "doc_id", "left").withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(cut)).select(*docs.columns)
