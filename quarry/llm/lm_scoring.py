"""Cross-entropy difference: how much more a document resembles chosen texts than the corpus at large.

Two bigram models are compared, one of the target documents and one of the whole corpus.  They are
matched: same vocabulary, order and smoothing, and the corpus counts are scaled to the size of the
target.  The vocabulary is every word of the corpus in lower case; words and pairs of words are known by
64-bit hashes.  A document's score is the mean difference of the two models' losses over its words; below
zero means closer to the target.

The counts grow with the corpus, so they stay in Spark.  Documents are dealt into blocks of a few
megabytes.  Each block sends its words and pairs with their counts, and gets back their sums over all
blocks in the same order.  Both go as compressed columns of numbers, one for each range of the hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import materialize, pieces, small_batches, utf8
from quarry.llm.features import Words, mix, sums
from quarry.llm.keysets import told_apart

BLOCK_BYTES = 1 << 22
# Fewest ranges of hashes, as a power of two.
RANGE_BITS = 6
# Keys of words are even, keys of pairs odd.  The first word of a text follows a start sign.
START = np.uint64(0)


def keys_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key of each word, of the pair it forms with the word before it, and where each text's words begin."""
    words = Words(texts)
    found = words.hashes() & ~np.uint64(1)
    pairs = mix(mix(shifted(found, words.first, START)) + found) | np.uint64(1)
    return found, pairs, words.first


def shifted(values: np.ndarray, first: np.ndarray, start) -> np.ndarray:
    """The value of the word before each word, ``start`` for the first word of a text."""
    before = np.append(values[:1], values[:-1])
    before[first[:-1][np.diff(first) > 0]] = start
    return before


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers in few bytes: first bytes come first, then second ones, as the higher ones are mostly zero."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    raw = pa.decompress(data, decompressed_size=8 * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, size).T).reshape(-1).view(np.int64)


def in_blocks(texts: DataFrame, is_chosen: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``block, docs``: compressed documents, each marked as chosen or not, stored, so that all steps see the same blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0

        def row() -> pa.RecordBatch:
            options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
            with pa.ipc.new_stream(sink := pa.BufferOutputStream(), ready[0].schema, options=options) as stream:
                for piece in ready:
                    stream.write_batch(piece)
            return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["docs"])

        for piece in pieces(batches, 1):
            ids = piece.column(0)
            chosen = is_chosen(ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(zero_copy_only=False)
            ready.append(pa.RecordBatch.from_arrays([*piece.columns, pa.array(chosen)], ["doc_id", "text", "chosen"]))
            size += piece.column(1).nbytes
            if size >= BLOCK_BYTES:
                yield row()
                ready, size = [], 0
        if ready:
            yield row()

    with small_batches(texts.sparkSession):
        return materialize(texts.select("doc_id", "text").mapInArrow(run, "docs binary")
                           .select(F.monotonically_increasing_id().alias("block"), "docs"), "blocks")


def texts_of(docs: bytes) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """The documents of a block piece by piece, each with the keys of its words and pairs and where its texts begin."""
    for piece in pa.ipc.open_stream(docs):
        yield piece, *keys_of(utf8(piece.column(1)))


def all_keys(found: np.ndarray, pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What some texts count: their words, pairs and one start sign for each text with words."""
    return np.concatenate([found, pairs, np.full(np.count_nonzero(np.diff(first)), START)])


def count_words(blocks: DataFrame, bits: int) -> DataFrame:
    """How often each word and pair of a block occurs in it, and in its chosen documents.

    Returns ``block, part, size, keys, n, mine``, a row for each of the ``2 ** bits`` ranges of keys in
    which the block has some.  Keys ascend, and the distances between them are packed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, docs in ((b, d.as_py()) for batch in batches for b, d in zip(batch.column(0), batch.column(1))):
            every, own = [], []
            for piece, found, pairs, first in texts_of(docs):
                chosen = piece.column(2).to_numpy(zero_copy_only=False)
                words = np.repeat(chosen, np.diff(first))
                every.append(all_keys(found, pairs, first))
                own.append(every[-1][np.concatenate([words, words, chosen[np.diff(first) > 0]])])
            keys, n = np.unique(np.concatenate(every), return_counts=True)
            some, counts = np.unique(np.concatenate(own), return_counts=True)
            mine = np.zeros(len(keys), np.int64)
            mine[np.searchsorted(keys, some)] = counts
            cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist()
            rows = [(part, b - a, packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(n[a:b]), packed(mine[a:b]))
                    for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)])) if b > a]
            if rows:
                columns = [[block.as_py()] * len(rows), *zip(*rows)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, COUNTS.types)], schema=COUNTS)

    return blocks.select("block", "docs").mapInArrow(run, "block long, part int, size int, keys binary, n binary, mine binary")


COUNTS = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("size", pa.int32()), ("keys", pa.binary()), ("n", pa.binary()), ("mine", pa.binary())])


def add_up(counts: pa.Table) -> pa.Table:
    """Answer each block's counts of one range of keys with their sums over all blocks.

    The first row also has the number of different words in the range, and how often they occur.
    """
    sizes = counts["size"].to_pylist()
    keys = [np.cumsum(unpacked(k, size).view(np.uint64)) for k, size in zip(counts["keys"].to_pylist(), sizes)]
    known = np.unique(np.concatenate(keys))
    spots = [np.searchsorted(known, k) for k in keys]
    out, words = {}, known & np.uint64(1) == 0
    totals = {"vocabulary": int(words.sum())}
    for name in ("n", "mine"):
        sums_of = np.zeros(len(known), np.int64)
        for at, data, size in zip(spots, counts[name].to_pylist(), sizes):
            sums_of[at] += unpacked(data, size)
        out[name] = pa.array([packed(sums_of[at]) for at in spots], pa.binary())
        totals[f"{name}_words"] = int(sums_of[words].sum())
    for name, total in totals.items():
        out[name] = pa.array([total] + [0] * (len(sizes) - 1), pa.int64())
    return pa.table({"block": counts["block"], "part": counts["part"], "size": counts["size"], **out})


@dataclass
class Bigrams:
    """A bigram model, smoothed towards single words and those towards even odds."""
    total: float
    vocabulary: int
    weight: float = 4.0

    def losses(self, word: np.ndarray, context: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Loss of each word from the counts of it, of the word before and of the pair."""
        alone = (word + 0.1) / (self.total + 0.1 * self.vocabulary)
        return -np.log((pair + self.weight * alone) / (np.maximum(context, pair) + self.weight))


def places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands among the sorted keys; looking them up in order is several times as fast."""
    some, back = np.unique(wanted, return_inverse=True)
    return np.searchsorted(keys, some)[back]


def own_counts(at: np.ndarray, of: np.ndarray) -> np.ndarray:
    """How often each word or pair occurs in the document it stands in."""
    _, place, counts = np.unique(of << 32 | at, return_inverse=True, return_counts=True)
    return counts[place]


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by how much better the target model predicts it than the corpus model.

    ``target_ids`` names the target documents (column ``doc_id``); all of them train the target model.
    The corpus model counts all documents.

    A document's own words are taken out of the counts that it is scored by, so documents in the target
    are measured like all others.

    Returns ``doc_id, n_words, target_loss, corpus_loss`` (nats a word) and ``score``, their difference.
    Texts without words, null ones too, have no losses and score 0.
    """
    chosen = materialize(target_ids.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct(), "chosen")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    others = texts.where("doc_id is not null").select("doc_id").join(chosen, "doc_id", "left_anti")
    blocks = in_blocks(texts, told_apart(chosen, others))
    # A range holds about as many keys as two blocks.
    bits = max(RANGE_BITS, (blocks.count() // 2).bit_length())
    known = materialize(count_words(blocks, bits).groupBy("part").applyInArrow(
        add_up, "block long, part int, size int, n binary, mine binary, vocabulary long, n_words long, mine_words long"), "known")
    sizes = known.agg(*(F.sum(c).cast("double") for c in ("n_words", "mine_words", "vocabulary"))).first()
    corpus_words, target_words, vocabulary = (x or 0.0 for x in sizes)
    scale = target_words / max(corpus_words, 1)
    model = Bigrams(target_words, vocabulary)

    def run(block: pa.Table, counts: pa.Table) -> pa.Table:
        texts = list(texts_of(block["docs"][0].as_py()))
        keys = np.unique(np.concatenate([all_keys(*found) for _, *found in texts]))
        parts = counts.sort_by("part")
        table = [np.concatenate([np.zeros(0, np.int64), *map(unpacked, parts[c].to_pylist(), parts["size"].to_pylist())]) for c in ("mine", "n")]
        start = np.searchsorted(keys, START)
        out = []
        for piece, found, pairs, first in texts:
            n = np.diff(first)
            of = np.repeat(np.arange(len(n)), n)
            mine = np.repeat(piece.column(2).to_numpy(zero_copy_only=False).astype(np.int64), n)
            word, pair = places(keys, found), places(keys, pairs)
            own_word, own_pair = own_counts(word, of), own_counts(pair, of)
            used = (word, own_word), (shifted(word, first, start), shifted(own_word, first, 1)), (pair, own_pair)
            losses = [sums(model.losses(*(np.maximum(row[at] - own * share, 0) * by for at, own in used)), first) / np.maximum(n, 1)
                      for row, share, by in ((table[0], mine, 1.0), (table[1], 1, scale))]
            out.append(pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, (n, *losses, losses[0] - losses[1]))],
                                                  ["doc_id", "n_words", "target_loss", "corpus_loss", "score"]))
        return pa.Table.from_batches(out, SCORES)

    return blocks.groupBy("block").cogroup(known.select("block", "part", "size", "n", "mine").groupBy("block")).applyInArrow(
        run, "doc_id long, n_words long, target_loss double, corpus_loss double, score double")


SCORES = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("target_loss", pa.float64()), ("corpus_loss", pa.float64()), ("score", pa.float64())])
