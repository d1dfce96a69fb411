from pyspark.sql import functions as F

from quarry.llm.passage_dedup import _meetings


def test_few_paragraphs_of_a_crowded_band_are_compared(spark):
    # 1,500 paragraphs share two shingles of ten; each has one other that shares nine.
    rows = [(i, [1, 2, *range(100 * (i // 2) + 10, 100 * (i // 2) + 17), 1_000_000 + i], 7, 1500) for i in range(1500)]
    banded = spark.createDataFrame(rows, "content long, shingles array<long>, key long, n long")
    met = _meetings(banded, 0.8)
    a, b = met.alias("a"), met.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.rare") == F.col("b.rare")) & (F.col("a.content") < F.col("b.content")))
    compared = {(r[0], r[1]) for r in pairs.select("a.content", "b.content").collect()}
    sets = {i: set(s) for i, s, _, _ in rows}
    alike = {(i, j) for i in sets for j in range(i + 1, 1500) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert len(alike) == 750 and alike <= compared
    assert len(compared) < 5000


def test_a_small_band_is_compared_whole(spark):
    banded = spark.createDataFrame([(i, [i], 7, 3) for i in range(3)], "content long, shingles array<long>, key long, n long")
    assert {r.rare for r in _meetings(banded, 0.8).collect()} == {0}
