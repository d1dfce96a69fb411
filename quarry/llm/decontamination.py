"""Find benchmark passages in documents with one Aho-Corasick automaton.

Every benchmark text is cut into windows of consecutive words, and all windows go into one
automaton.  A document is normalised the same way and read once; each match marks the words it
covers and the items it belongs to, and marked words are mapped back to offsets in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import materialize, pieces, utf8

# A-Z in lower case; digits, a-z and everything beyond ASCII stay; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Benchmark text that one automaton holds; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 256 << 10


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def windows_of(items: list[tuple[str, bytes]], size: int) -> dict[str, list[str]]:
    """Each window of words, space-framed, with the ids of the items it comes from."""
    windows: dict[str, list[str]] = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            key = f" {b' '.join(words[i:i + size]).decode('latin-1')} "
            if item not in windows.setdefault(key, []):
                windows[key].append(item)
    return windows


def automaton_of(windows: dict[str, list[str]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for window, items in windows.items():
        found.add_word(window, (len(window), items))
    found.make_automaton()
    return found


def matches(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, which of them lie in a window, and the items that own the windows."""
    words = words_of(text)
    framed = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(framed)) if words and len(automaton) else []
    hit = np.zeros(len(words), np.bool_)
    if found:
        gaps = np.flatnonzero(np.frombuffer(framed.encode("latin-1"), np.uint8) == 32)
        ends = np.array([end for end, _ in found])
        starts = ends - np.array([length for _, (length, _) in found]) + 1
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, np.searchsorted(gaps, starts), 1)
        np.add.at(edges, np.searchsorted(gaps, ends), -1)
        hit = np.cumsum(edges)[:-1] > 0
    return len(words), hit, {item for _, (_, items) in found for item in items}


def runs_of(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of marked words: first word, word after the last, and their character offsets in the text as it was."""
    if not hit.any():
        return []
    offsets = [m.span() for m in WORD.finditer(text)]
    steps = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return [{"first": int(a), "after": int(b), "start": offsets[a][0], "end": offsets[b - 1][1]}
            for a, b in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1))]


RUN = "struct<first: long, after: long, start: long, end: long>"
FOUND = f"row long, doc_id long, n_words long, items array<string>, runs array<{RUN}>"
FOUND_ARROW = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("items", pa.list_(pa.string())),
    ("runs", pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "after", "start", "end")])))])
# Runs found by different automata can overlap: sort them and join each to the last one it touches.
JOINED_RUNS = f"""aggregate(array_sort(flatten(collect_list(runs))), cast(array() as array<{RUN}>), (done, r) ->
    if(size(done) = 0 or r.first > element_at(done, -1).after, concat(done, array(r)),
       concat(slice(done, 1, size(done) - 1), array(named_struct(
           'first', element_at(done, -1).first, 'after', greatest(element_at(done, -1).after, r.after),
           'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, r.end))))))"""


def _search(docs: DataFrame, tests: DataFrame, size: int) -> DataFrame:
    """Search ``docs`` (row, doc_id, text) for the texts of one block of the benchmark."""
    items = [(r.item, bytes(r.text)) for r in tests.collect()]
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(windows_of(shared.value, size))
        for piece in pieces(batches, 2):
            rows = []
            for row, doc_id, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), utf8(piece.column(2))):
                n, hit, found = matches(text, automaton)
                rows.append({"row": row, "doc_id": doc_id, "n_words": n, "items": sorted(found),
                             "runs": runs_of(text.decode(), hit) if found else []})
            yield pa.RecordBatch.from_pylist(rows, FOUND_ARROW)

    return docs.mapInArrow(run, FOUND)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 13, share: int = 20,
                      block_bytes: int = BLOCK_BYTES, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id") -> DataFrame:
    """How much of each document repeats benchmark text.

    Returns one row per input row: ``doc_id, n_words, n_hit`` (words inside a repeated window of
    ``size`` words), ``n_items, items_sha256`` (of the sorted, comma-joined item ids),
    ``contaminated`` (at least one word in ``share`` is hit) and ``runs`` (hit stretches: first word
    and the one after the last, and their character offsets in the original text, end exclusive).

    A benchmark text of fewer than ``size`` words is one window; one without words never matches.
    Null texts have no words.  An item without an id goes by the name "null".  A benchmark beyond
    ``block_bytes`` is searched block by block, so no task and no driver holds more than a block.
    """
    tests = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"),
                             F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    blocks = -(-(tests.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes) or 1
    if blocks == 1:
        found = _search(texts, tests, size)
    else:
        texts = materialize(texts, "texts")
        parts = [materialize(_search(texts, tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block), size), "overlap")
                 for block in range(blocks)]
        found = reduce(DataFrame.union, parts).groupBy("row", "doc_id", "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.expr(JOINED_RUNS).alias("runs"))
    return (found.withColumn("n_hit", F.expr("aggregate(runs, 0L, (n, r) -> n + r.after - r.first)")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "runs"))
