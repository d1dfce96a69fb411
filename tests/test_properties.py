"""Column expressions checked against plain-Python versions on generated inputs."""

import random
import re
import string

from pyspark.sql import functions as F

from quarry.functions.parse import fitting_decimal, whole_number
from quarry.functions.text import count_occurrences, split_literal, strip_space

ALPHABET = string.digits + " +-.,~#ab\t 　&lt;"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _samples(n=400, seed=7):
    rng = random.Random(seed)
    out = ["", " ", "12", " 12 ", "+5", "-0", "2147483647", "2147483648", "-2147483649", "1.5", "n/a"]
    while len(out) < n:
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))))
    return out


def _py_int(s):
    if re.fullmatch(r" *[+-]?[0-9]+ *", s):
        v = int(s.strip(" "))
        return v if INT_MIN <= v <= INT_MAX else None
    return None


def _py_decimal(s):
    return s if re.fullmatch(r"[+-]?[0-9]{1,16}(\.[0-9]{1,2})?", s) else None


def test_whole_number_and_decimal(spark):
    values = _samples()
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", whole_number(F.col("v"), "int").alias("i"),
                     fitting_decimal(F.col("v")).alias("d")).collect()
    for r in rows:
        assert r["i"] == _py_int(r["v"]), r["v"]
        want = _py_decimal(r["v"])
        assert (r["d"] is None) == (want is None), r["v"]
        if want is not None:
            assert float(r["d"]) == float(want)


def test_split_and_count(spark):
    values = _samples(seed=11)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", split_literal("v", "~").alias("parts"),
                     count_occurrences("v", "&lt;").alias("n")).collect()
    for r in rows:
        assert list(r["parts"]) == r["v"].split("~")
        assert r["n"] == r["v"].count("&lt;")


def test_strip_space_matches_unicode_white_space(spark):
    rng = random.Random(3)
    spaces = [" ", "\t", "\r", "\n", " ", " ", "　", "\u000b"]
    values = []
    for _ in range(200):
        core = "".join(rng.choice("ab cé") for _ in range(rng.randint(0, 5)))
        values.append("".join(rng.choice(spaces) for _ in range(rng.randint(0, 3))) + core
                      + "".join(rng.choice(spaces) for _ in range(rng.randint(0, 3))))
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", strip_space("v").alias("s")).collect():
        assert r["s"] == r["v"].strip("".join(spaces)), repr(r["v"])


def test_range_partitioning_splits_a_hot_group(spark):
    from quarry.operators.relational import positions_within_groups
    rows = [(0, i) for i in range(6000)] + [(k, i) for k in range(1, 101) for i in range(20)]
    df = spark.createDataFrame(rows, "g int, v int")
    spread = (df.repartitionByRange(16, "g", "v").where("g = 0")
              .select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread >= 8
    out = positions_within_groups(df, ["g"], [F.col("v")], num_partitions=16)
    assert out.where(F.col("position") != F.col("v") + 1).count() == 0
    assert out.count() == len(rows)


def test_sweep_windows_equal_direct_expansion(spark):
    import datetime as dt
    from collections import Counter
    from quarry.streaming.jobs import windows_from_panes
    rng = random.Random(5)
    epoch = dt.datetime(2026, 3, 2, 0, 0, 0)
    for length, slide in ((20, 5), (60, 5), (3600, 5)):
        n = length // slide
        rows = []
        for symbol in ("A", "B", "C"):
            slots = set()
            for _ in range(40):
                h = rng.randint(0, 6)
                # slots at, just before and just after bucket edges, plus random ones
                slots.add(h * n + rng.choice([0, 1, n - 1, rng.randint(0, n - 1)]))
            for slot in slots:
                rows.append((symbol, epoch + dt.timedelta(seconds=slot * slide),
                             rng.choice([0, 0, 1, 5, 100]), rng.randint(1, 3)))
        panes = spark.createDataFrame(rows, "symbol string, pane_start timestamp, volume bigint, orders bigint")
        sweep = Counter(tuple(r) for r in windows_from_panes(panes, length, slide, "sweep").collect())
        direct = Counter(tuple(r) for r in windows_from_panes(panes, length, slide, "expand").collect())
        assert sweep == direct and len(sweep) > 0, (length, slide)


def test_positions_equal_row_number(spark):
    from collections import Counter
    from pyspark.sql import Window
    from quarry.operators.relational import positions_within_groups
    rng = random.Random(9)
    rows = [(rng.choice([None, 1, 2, 3, 0, 0, 0]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    order = [F.col("v"), F.col("id")]
    want = Counter(tuple(r) for r in df.withColumn(
        "position", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect())
    for parts in (1, 7, 32):
        got = Counter(tuple(r) for r in positions_within_groups(df, ["g"], order, num_partitions=parts).collect())
        assert got == want, parts
