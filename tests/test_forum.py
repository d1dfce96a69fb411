import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.forum import meeting_words, similar_titles
from quarry.plans import forum
from tests.oracle import assert_same_rows, spark_rows

CASES = [
    ("post_export_fields", False), ("post_export_ingest", False), ("posts_after_export", False),
    ("vote_ingest_strict", False), ("posts_saved_table", False), ("post_id_body", False),
    ("posts_containing_word", False), ("unanswered_questions", False), ("owner_range_posts", False),
    ("view_score_ratio", True), ("posts_without_nulls", False), ("posts_with_accepted_answer", False),
    ("posts_views_filled", False), ("posts_ids_replaced", False), ("posts_with_votes", False),
    ("post_score_summary", False), ("unescaped_posts", False), ("post_counts_by_owner_tags_type", False),
    ("post_rollup_counts", False), ("post_cube_counts", False), ("owner_latest_best", False),
    ("owner_score_flag", False), ("owner_score_gap", False), ("owner_question_neighbors", True),
    ("top_questions_per_owner", False), ("question_active_days", True),
    ("longest_active_questions", True), ("question_tag_counts", False),
]
SQL = {"posts_saved_table": forum.POSTS_SQL, "tag_count_udf": forum.QUESTION_TAG_COUNTS_SQL}


@pytest.mark.parametrize("name,ordered", CASES)
def test_matches_sql(spark, odd, name, ordered):
    df = getattr(forum, name)(spark, odd)
    sql = SQL.get(name) or getattr(forum, name.upper() + "_SQL")
    assert_same_rows(df, odd, sql, ordered=ordered)


def test_tag_count_udf_equals_native(spark, odd):
    assert Counter(spark_rows(forum.tag_count_udf(spark, odd))) == Counter(
        spark_rows(forum.question_tag_counts(spark, odd)))


def test_rollup_levels_sum_to_rows(spark, odd):
    df = forum.post_rollup_counts(spark, odd)
    total = forum.post_id_body(spark, odd).count()
    levels = {r["grouping_id"]: r["s"] for r in df.groupBy("grouping_id").agg(F.sum("posts").alias("s")).collect()}
    assert set(levels) == {0, 1, 3, 7} and all(v == total for v in levels.values())


def test_unescape_examples(spark):
    from quarry.functions.text import unescape_angle_brackets
    df = spark.createDataFrame([("&lt;b&gt; &amp;",), ("&amp;lt;",), (None,)], "t string")
    got = [r[0] for r in df.select(unescape_angle_brackets("t")).collect()]
    assert got == ["<b> &amp;", "&amp;lt;", None]


def test_lenient_typing_examples(spark):
    from quarry.functions.parse import strict_timestamp, whole_number
    df = spark.createDataFrame([(v,) for v in ["null", "", "1.5", "2147483648", " 14", "n/a", "-3"]], "v string")
    got = [r[0] for r in df.select(whole_number(F.col("v"), "int")).collect()]
    assert got == [None, None, None, None, 14, None, -3]
    ts = spark.createDataFrame([("2016",), ("2026-02-30 10:00:00.0",), ("2026-03-01 10:00:00.5",)], "v string")
    got = [r[0] for r in ts.select(strict_timestamp(F.col("v"))).collect()]
    assert got[:2] == [None, None] and got[2].microsecond == 500000


def test_ingest_fails_on_bad_id(spark, tmp_path):
    from quarry import tables
    from quarry.sources import ingest
    path = tmp_path / "export.txt"
    # made-up export lines for the test; the second has a non-numeric id
    good = "~".join(["1", "", "", "b"] + [""] * 7 + ["1", "7"])
    bad = "~".join(["1", "", "", "b"] + [""] * 7 + ["1", "x"])
    path.write_text(good + "\n")
    ok = ingest.ingest_lenient(spark, str(path), "~", tables.POST_SCHEMA, required=["id"])
    assert [r["id"] for r in ok.collect()] == [7]
    path.write_text(good + "\n" + bad + "\n")
    df = ingest.ingest_lenient(spark, str(path), "~", tables.POST_SCHEMA, required=["id"])
    with pytest.raises(Exception):
        df.collect()


def test_strict_votes_fail_on_missing_field(spark, tmp_path):
    from quarry import tables
    from quarry.sources import ingest
    path = tmp_path / "votes.txt"
    # made-up vote lines for the test; the second lacks its post id
    path.write_text("900~42~2~2024-01-06 00:00:00.0\n901~~2~2024-01-06 00:00:00.0\n")
    with pytest.raises(Exception):
        ingest.ingest_strict(spark, str(path), "~", tables.VOTE_SCHEMA).collect()
    path.write_text("900~42~2~2024-01-06 00:00:00.0\n")
    assert ingest.ingest_strict(spark, str(path), "~", tables.VOTE_SCHEMA).count() == 1


def test_neighbors_survive_repartition(spark, odd):
    from quarry import tables
    from quarry.operators import forum as ops
    posts = tables.load(spark, odd, "posts")
    a = Counter(spark_rows(ops.owner_question_neighbors(posts)))
    b = Counter(spark_rows(ops.owner_question_neighbors(posts.repartition(13))))
    assert a == b


def test_udf_column_equals_native(spark, odd):
    from pyspark.sql import types as T
    from quarry import tables
    from quarry.functions.udfs import udf_column
    from quarry.operators import forum as ops
    questions = ops.questions(tables.load(spark, odd, "posts"))
    by_udf = udf_column(questions, forum.count_escaped_tags, T.IntegerType(), ["tags"], "tag_count")
    assert Counter(spark_rows(by_udf.select("id", "tags", "tag_count"))) == Counter(
        spark_rows(ops.tag_counts(questions)))


def test_view_score_ratio_examples(spark):
    from quarry import tables
    from quarry.operators import forum as ops
    rows = [(70, 2, 1), (68, 2, 2), (5, 0, 3), (9, -3, 4), (None, 4, 5), (8, None, 6)]
    data = [(0, None, None, "", s, None, v, "t", "", None, None, 1, i) for v, s, i in rows]
    posts = spark.createDataFrame(data, tables.POST_SCHEMA)
    got = [(r["id"], r["ratio"]) for r in ops.view_score_ratio(posts).collect()]
    assert got == [(2, 34.0), (4, -3.0)]


def test_similar_titles_are_found_among_common_words(spark):
    # Made-up titles: all words are common, so single words tell few titles apart.
    rnd = random.Random(5)
    titles = [" ".join(rnd.choices([f"w{i}" for i in range(30)], k=rnd.choice([1, 2, 3, 4, 5, 6, 8, 9, 12, 30, 60]))) for _ in range(700)]
    titles += [" ".join(f"x{i}" for i in range(start, start + size)) for start, size in ((0, 40), (5, 40), (2, 28), (0, 25), (9, 26), (11, 40))]
    posts = spark.createDataFrame([(i, 1, t) for i, t in enumerate(titles)], "id long, post_type_id long, title string")
    words = [set(t.split()) for t in titles]
    pairs = {(i, j): len(a & b) / len(a | b) for i, a in enumerate(words) for j, b in enumerate(words) if i < j}
    got = similar_titles(posts).collect()
    assert len(got) == len({(r.id_a, r.id_b) for r in got})
    assert {(r.id_a, r.id_b): r.similarity for r in got} == {p: s for p, s in pairs.items() if s >= 0.6}


def test_titles_of_common_words_are_compared_with_few_others(spark):
    rnd = random.Random(6)
    rows = [(i, sorted(rnd.sample(range(60), 8)), 8) for i in range(2000)]
    keyed = meeting_words(spark.createDataFrame(rows, "set long, words array<long>, size int"), 0.6)
    groups = keyed.groupBy("w1", "w2", "w3", F.least("size", "other_size"), F.greatest("size", "other_size")).count()
    compared = groups.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    assert compared < 2000 * 1999 / 2 / 3
