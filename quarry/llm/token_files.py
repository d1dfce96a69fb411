"""Write a corpus as compressed token ids, and read it back.

The output is a folder with one Parquet row per block of ids, so it lies in any store that Spark
reaches.  Documents follow each other by id, also across files.  A block holds whole documents and is
coded on its own: see ``idcoder``.  Its row has

* ``part, block``: place of the block in the corpus,
* ``first``: number of ids before the block in its part,
* ``n_ids, ids_crc32``: number and CRC-32 of the ids, as little-endian 32-bit integers,
* ``docs``: id and length of each document in it,
* ``data``: the compressed ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.common import pieces, small_batches
from quarry.llm.idcoder import decode, encode

# How byte-level vocabularies cut a text into words before they look for pairs to merge.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_IDS = 1 << 16
# Blocks that are coded side by side.
GROUP = 8
KNOWN_WORDS = 50_000
# Text tokenised in one step; the ids and pieces of its words take some thirty times as much memory.
TEXT_BYTES = 1 << 18

BLOCKS = ("part int, block int, first long, n_ids long, ids_crc32 long, "
          "docs array<struct<doc_id: long, n_tokens: long>>, data binary")
BLOCKS_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("ids_crc32", pa.int64()),
    ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))), ("data", pa.binary())])


def crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


class TextEncoder:
    """Ids of texts from a tokenizer's JSON.

    A byte-level vocabulary never merges across words, so each distinct word is encoded once and
    looked up afterwards.  Other tokenizers get whole texts, and so do all for texts that hold the
    string of an added token such as an end sign, which has an id of its own.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the file format holds ids below 65536")
        self.by_word = self.tokenizer.normalizer is None and str(self.tokenizer.pre_tokenizer) == (
            "ByteLevel(add_prefix_space=False, trim_offsets=True, use_regex=True)")
        self.split = regex.compile(WORDS).findall
        added = [regex.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_added = regex.compile("|".join(added) or r"(?!)").search
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one sequence, which takes half the time and memory of one result a word."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, np.uint16).tobytes()
        ends = 2 * np.searchsorted(np.array(found.word_ids), np.arange(len(words)), side="right")
        begin = 0
        for word, end in zip(words, ends.tolist()):
            self.known[word] = ids[begin:end]
            begin = end

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint16).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str], end: int) -> list[np.ndarray]:
        """Ids of each text, ``end`` appended."""
        last = np.uint16(end).tobytes()
        if self.by_word:
            whole = {i: t for i, t in enumerate(texts) if self.has_added(t)}
            words = [[] if i in whole else self.split(t) for i, t in enumerate(texts)]
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            if new := list(set().union(*words) - self.known.keys()):
                self._learn(new)
            found = [b"".join(map(self.known.__getitem__, w)) for w in words]
            for i, ids in zip(whole, self._whole(list(whole.values()))):
                found[i] = ids
        else:
            found = self._whole(texts)
        return [np.frombuffer(f + last, np.uint16) for f in found]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending order of document id.

    A null text counts as empty.  Documents without an id come first; equal ids follow each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on each core already; threads of the tokenizer would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part = TextEncoder(tokenizer_json), TaskContext.get().partitionId()
        ready: list[tuple[list[dict], np.ndarray]] = []
        docs_in, ids_in, size, before, number = [], [], 0, 0, 0

        def rows() -> pa.RecordBatch:
            nonlocal before, number
            out = []
            for (names, ids), data in zip(ready, encode([ids for _, ids in ready])):
                out.append({"part": part, "block": number, "first": before, "n_ids": len(ids), "ids_crc32": crc(ids),
                            "docs": names, "data": data})
                before, number = before + len(ids), number + 1
            ready.clear()
            return pa.RecordBatch.from_pylist(out, BLOCKS_ARROW)

        for piece in pieces(batches, 1, TEXT_BYTES):
            texts = [t or "" for t in piece.column(1).to_pylist()]
            for doc_id, ids in zip(piece.column(0).to_pylist(), encoder(texts, end_id)):
                docs_in.append({"doc_id": doc_id, "n_tokens": len(ids)})
                ids_in.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    ready.append((docs_in, np.concatenate(ids_in)))
                    docs_in, ids_in, size = [], [], 0
                    if sum(len(ids) for _, ids in ready) >= GROUP * BLOCK_IDS:
                        yield rows()
        if docs_in:
            ready.append((docs_in, np.concatenate(ids_in)))
        if ready:
            yield rows()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    with small_batches(docs.sparkSession):
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCKS).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCKS).parquet(path)


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    """Decode blocks a few at a time and check each against its checksum."""
    for batch in batches:
        for at in range(0, batch.num_rows, GROUP):
            rows = batch.slice(at, GROUP).to_pylist()
            for row, ids in zip(rows, decode([r["data"] for r in rows], [r["n_ids"] for r in rows])):
                if crc(ids) != row["ids_crc32"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                yield row, ids


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, ids`` of every document in the files; ids without order among the rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in _each_block(batches):
            ends = np.cumsum([d["n_tokens"] for d in row["docs"]])
            yield pa.RecordBatch.from_arrays(
                [pa.array([d["doc_id"] for d in row["docs"]], pa.int64()),
                 pa.array([x.astype(np.int32) for x in np.split(ids, ends[:-1])], pa.list_(pa.int32()))], ["doc_id", "ids"])

    return read_blocks(spark, path).mapInArrow(run, "doc_id long, ids array<int>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the files, from the ids read back.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` (with the end id) and
    ``ids_crc32`` (of its ids as little-endian 32-bit integers).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in _each_block(batches):
            sizes = np.array([d["n_tokens"] for d in row["docs"]], np.int64)
            starts = np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(sizes), pa.int32()), pa.array([d["doc_id"] for d in row["docs"]], pa.int64()),
                 pa.array(row["first"] + starts), pa.array(sizes), pa.array([crc(ids[a:a + n]) for a, n in zip(starts, sizes)], pa.int64())],
                ["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    blocks = read_blocks(spark, path)
    by_part = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
              .select(F.col("part").alias("of"), F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("before")))
    found = blocks.mapInArrow(run, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(before, found["part"] == before["of"]).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
