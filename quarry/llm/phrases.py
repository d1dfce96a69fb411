"""Phrases whose words occur together far more often than apart.

Texts are parsed into chunks that begin where a word's hash says so, so a passage gives the same chunks
wherever it stands.  Neighbouring chunks overlap by the words a phrase can reach over, and a phrase belongs
to the chunk that owns its first word.  Equal chunks are stored once with the number of times they occur,
and phrases are counted inside the stored chunks only, each weighted by that number.

Most phrases are rare.  Hashes are counted first, short phrases before long ones, as a phrase can only be
frequent if the shorter phrases inside it are.  A bitmap of bounded size remembers the frequent hashes, and
only the phrases it lets through are counted by their words.  That count decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import materialize, pieces, utf8
from quarry.llm.features import mix
from quarry.llm.keysets import KeySet
from quarry.operators.relational import top_k_per_group

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Bytes between words: blanks, and marks that end a piece.
GAPS = np.isin(np.arange(256), np.frombuffer(b" \t.,;:!?\n\v\f\r", np.uint8))
ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
# One word in so many begins a chunk.
CHUNK_WORDS = 32
TEXT_BYTES = 4 << 20
WIDE = np.uint64(0x9E3779B97F4A7C15)
# Words longer than this are hashed one by one, and the bits that the last bytes of a word fill.
LONG = 64
MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """The words of several texts, with ``joined`` holding them again with one byte after each.

    That byte is a space, or a line feed where a piece ends; phrases are slices of ``joined``.
    """

    def __init__(self, texts: list[bytes]):
        raw = np.frombuffer(b"\n".join(texts).translate(LOWER) + b"\n", np.uint8)
        gap = GAPS[raw]
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        self.n = n = len(starts)
        ended = np.cumsum(ENDS[raw], dtype=np.int32)
        last = np.ones(n, bool)
        last[:-1] = ended[starts[1:]] != ended[ends[:-1] - 1]
        stops = np.flatnonzero(last)
        self.piece_end = np.repeat(stops, np.diff(stops, prepend=-1))
        sizes = ends - starts
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        kept = ~gap
        letters = raw[kept]
        kept[ends] = True
        joined = raw[kept]
        joined[self.ends] = np.where(last, 10, 32)
        self.joined = joined.tobytes()
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        self.first = np.append(0, np.searchsorted(starts, text_ends))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.letters = letters

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time; very long words are hashed one by one."""
        windows = np.ndarray(len(self.joined), np.uint64, self.joined + bytes(8), strides=(1,))
        sizes = self.ends - self.starts
        found = sizes.astype(np.uint64)
        at = np.arange(self.n)
        for step in range(0, LONG, 8):
            at = at[sizes[at] > step]
            found[at] = mix(found[at] * WIDE + (windows[self.starts[at] + step] & MASKS[np.minimum(sizes[at] - step, 8)]))
        for i in at[sizes[at] > LONG].tolist():
            found[i] = xxhash.xxh64_intdigest(self.joined[self.starts[i]:self.ends[i]])
        return found

    def ids(self) -> tuple[np.ndarray, int]:
        """Numbers that are equal exactly for equal words, and how many there are."""
        offsets = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int64)
        listed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), self.n, [None, pa.py_buffer(offsets), pa.py_buffer(self.letters)])
        coded = listed.dictionary_encode()
        return coded.indices.to_numpy(), len(coded.dictionary)


def _lang_hashes(column: pa.Array) -> np.ndarray:
    coded = column.dictionary_encode()
    known = np.fromiter((xxhash.xxh64_intdigest(x) for x in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return known[coded.indices.to_numpy()]


def chunks(docs: DataFrame, reach: int = 4, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The distinct chunks of all texts: ``lang, own, chunk, times``.

    The first ``own`` words of a chunk are its own; up to ``reach - 1`` words that follow them in the same
    piece come after.  Rows without a language are under ``und``.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1, TEXT_BYTES):
            words = Words(utf8(piece.column(1)))
            if not words.n:
                continue
            begins = words.hashes() % np.uint64(CHUNK_WORDS) == 0
            begins[words.first[:-1][np.diff(words.first) > 0]] = True
            first = np.flatnonzero(begins)
            last = np.append(first[1:], words.n) - 1
            reached = np.minimum(last + reach - 1, words.piece_end[last])
            cut = map(slice, words.starts[first].tolist(), words.ends[reached].tolist())
            yield pa.RecordBatch.from_arrays(
                [piece.column(0).take(pa.array(words.text[first])), pa.array(last - first + 1, pa.int32()),
                 pa.array(map(words.joined.__getitem__, cut), pa.binary())], ["lang", "own", "chunk"])

    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(parse, "lang string, own int, chunk binary").groupBy("lang", "own", "chunk").agg(
        F.count(F.lit(1)).alias("times"))


def _codes(langs: np.ndarray, ids: np.ndarray, words: int, at: np.ndarray, size: int) -> np.ndarray:
    """Numbers that are equal exactly for equal phrases of one language; ``ids`` are below ``words``."""
    codes, distinct = langs[at].astype(np.int64), int(langs.max(initial=0)) + 1
    for step in range(size):
        if distinct * words >= 1 << 62:
            known, codes = np.unique(codes, return_inverse=True)
            distinct = len(known)
        codes = codes * words + ids[at + step]
        distinct *= words
    return codes


class Chunks:
    """A batch of stored chunks, ready to count the phrases that belong to them."""

    def __init__(self, batch: pa.RecordBatch):
        self.lang, self.own, chunk, self.times = (batch.column(i) for i in range(4))
        self.words = words = Words(utf8(chunk))
        self.word_hashes = words.hashes()
        self.hashed = [_lang_hashes(self.lang)[words.text]]
        place = np.arange(words.n)
        self.mine = place - words.first[words.text] < self.own.to_numpy()[words.text]
        self.left = words.piece_end - place
        self.weights = self.times.to_numpy()[words.text]

    def keys(self, size: int) -> np.ndarray:
        """A hash of the language and the next ``size`` words at each place where so many are left."""
        while len(self.hashed) <= size:
            more = self.word_hashes[len(self.hashed) - 1:]
            self.hashed.append(mix(self.hashed[-1][:len(more)] * WIDE + more))
        return self.hashed[size]

    def places(self, size: int) -> np.ndarray:
        """Where a phrase of ``size`` words begins that belongs to its chunk."""
        return np.flatnonzero(self.mine & (self.left >= size - 1))


def _runs(ranked: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)])


def _sums(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct value, and the sum of its weights."""
    order = np.argsort(values)
    starts = _runs(values[order])
    return order[starts], np.add.reduceat(weights[order], starts) if len(starts) else weights[:0]


def likely_phrases(parsed: DataFrame, sizes: range, least: int, shorter: KeySet | None = None) -> KeySet:
    """The phrases of the given sizes that occur ``least`` times or more, told apart by a hash only.

    ``shorter`` knows the phrases of one word less than ``sizes`` begins with.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 2, TEXT_BYTES):
            chunk, found, weights = Chunks(piece), [], []
            known = shorter(chunk.keys(sizes[0] - 1)) if shorter else None
            for size in sizes:
                at = chunk.places(size)
                if shorter:
                    at = at[np.logical_and.reduce([known[at + step] for step in range(size - sizes[0] + 2)])]
                found.append(chunk.keys(size)[at])
                weights.append(chunk.weights[at])
            keys, weights = np.concatenate(found), np.concatenate(weights)
            # Most chunks occur once; sorting their keys alone is far quicker than sorting places.
            once = np.sort(keys[weights == 1])
            starts = _runs(once)
            keys, weights = keys[weights > 1], weights[weights > 1]
            first, total = _sums(keys, weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(once[starts], keys[first]).view(np.int64)),
                                              pa.array(np.append(np.diff(starts, append=len(once)), total))], ["key", "f"])

    counted = parsed.select("lang", "own", "chunk", "times").mapInArrow(count, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))
    return KeySet(materialize(counted.where(F.col("f") >= least).select("key"), "likely"))


def phrase_counts(parsed: DataFrame, likely: dict[int, KeySet]) -> DataFrame:
    """How often the phrases of each size occur that ``likely`` lets through: ``lang, phrase, f``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 2, TEXT_BYTES):
            chunk = Chunks(piece)
            words, langs = chunk.words, chunk.lang.dictionary_encode().indices.to_numpy()[chunk.words.text]
            ids, distinct = words.ids()
            for size, known in likely.items():
                at = chunk.places(size)
                at = at[known(chunk.keys(size)[at])]
                first, total = _sums(_codes(langs, ids, distinct, at, size), chunk.weights[at])
                some = at[first]
                cut = map(slice, words.starts[some].tolist(), words.ends[some + size - 1].tolist())
                yield pa.RecordBatch.from_arrays(
                    [chunk.lang.take(pa.array(words.text[some])), pa.array(map(words.joined.__getitem__, cut), pa.binary()).cast(pa.string()),
                     pa.array(total)], ["lang", "phrase", "f"])

    rows = parsed.select("lang", "own", "chunk", "times").mapInArrow(count, "lang string, phrase string, f long")
    return rows.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _inner(words: F.Column, sizes: range) -> F.Column:
    """The phrases of the given sizes inside an array of words."""
    def of(size: int) -> F.Column:
        starts = F.sequence(F.lit(1), F.size(words) - size + 1)
        return F.when(F.size(words) > size, F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " ")))
    return F.flatten(F.filter(F.array(*map(of, sizes)), lambda found: found.isNotNull()))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, inside_percent: int = 80, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of each language that stick together most.

    Texts are lower-cased in A-Z, split into pieces at ``.,;:!?`` and line ends, and pieces into words at
    blanks.  A phrase has 2 to ``longest`` words of one piece and occurs ``least`` times or more.  It is cut
    in two where that gives the lowest score ``floor(2000000 * a / (l + r))``, of equal ones the first: ``a``,
    ``l`` and ``r`` count the phrase and the two parts.  A phrase is left out if a longer one around it occurs
    ``inside_percent`` of its times or more.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for the first ``top`` phrases of each language by
    score, count and text; ``n`` counts the language's words.  Null and empty texts have no words, rows
    without a language are under ``und``, repeated rows count each, and an empty table gives an empty result.
    """
    parsed = materialize(chunks(docs, longest, text_col, lang_col), "chunks")
    likely: dict[int, KeySet] = {}
    for size in range(1, longest + 1, 2):
        sizes = range(size, min(size + 2, longest + 1))
        likely |= dict.fromkeys(sizes, likely_phrases(parsed, sizes, least, likely.get(size - 1)))
    known = materialize(phrase_counts(parsed, likely).where(F.col("f") >= least), "phrases")
    found = known.select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words")).where(F.size("words") > 1)

    around = found.where(F.size("words") > 2).select(
        "lang", F.col("a").alias("f"), F.explode(_inner(F.col("words"), range(2, longest))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    big = "decimal(38,0)"
    kept = found.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast(big) * 100 < F.col("a").cast(big) * inside_percent))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    part = F.explode(F.array(F.struct(F.lit(True).alias("left"), F.array_join(F.slice("words", 1, F.col("k")), " ").alias("part")),
                             F.struct(F.lit(False).alias("left"), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("part"))))
    parts = cuts.select("lang", "phrase", "a", "k", part.alias("p")).select("lang", "phrase", "a", "k", "p.*")
    sized = parts.join(known.select("lang", F.col("phrase").alias("part"), "f"), ["lang", "part"])
    scored = sized.groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("left"), F.col("f"))).alias("l"), F.max(F.when(~F.col("left"), F.col("f"))).alias("r"))
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    lowest = scored.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    totals = parsed.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    best = top_k_per_group(lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                           [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
