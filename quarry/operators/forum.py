"""Forum operators over typed posts and votes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import count_occurrences
from quarry.operators import relational as rel
from quarry.session import materialize

QUESTION = 1
GROUP_KEYS = ["owner_user_id", "tags", "post_type_id"]


def questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("post_type_id") == QUESTION)


def unanswered_questions(posts: DataFrame) -> DataFrame:
    """Questions without an accepted answer id."""
    return questions(posts).where(F.col("accepted_answer_id").isNull())


def view_score_ratio(posts: DataFrame, below: float = 35) -> DataFrame:
    """Questions with views per score point below a threshold, highest first.

    A zero or NULL score gives a NULL ratio, which drops out.
    """
    ratio = F.try_divide(F.col("view_count").cast("double"), F.col("score").cast("double"))
    return (questions(posts).withColumn("ratio", ratio)
            .where(F.col("ratio") < F.lit(float(below)))
            .orderBy(F.col("ratio").desc(), F.col("id")))


def active_days(posts: DataFrame) -> DataFrame:
    """Questions with the UTC calendar days from creation to last activity."""
    days = F.datediff(F.to_date("last_activity_date"), F.to_date("creation_date"))
    return questions(posts).select("id", "title", "creation_date", "last_activity_date",
                                   days.alias("active_days"))


def tag_counts(posts: DataFrame) -> DataFrame:
    """Tags per question, counted as '&lt;' in the still-escaped tag text."""
    return questions(posts).select("id", "tags", count_occurrences("tags", "&lt;").alias("tag_count"))


def posts_with_votes(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Each post joined to every vote on it; vote columns renamed to avoid clashes."""
    v = votes.select(F.col("id").alias("vote_id"), F.col("post_id"),
                     F.col("vote_type_id"), F.col("creation_date").alias("vote_creation_date"))
    joined = posts.join(v, posts["id"] == v["post_id"], "inner")
    return joined.select(*[posts[c] for c in posts.columns], "vote_id", "vote_type_id",
                         "vote_creation_date")


def score_summary(posts: DataFrame) -> DataFrame:
    return posts.agg(F.avg("score").cast("double").alias("avg_score"),
                     F.max("score").alias("max_score"),
                     F.count("score").alias("scored_posts"))


def latest_and_best(posts: DataFrame) -> DataFrame:
    return posts.groupBy("owner_user_id").agg(F.max("last_activity_date").alias("last_activity"),
                                              F.max("score").alias("best_score"))


def score_flag(posts: DataFrame, above: int = 5) -> DataFrame:
    return posts.groupBy("owner_user_id").agg(
        F.max("last_activity_date").alias("last_activity"),
        (F.max("score") > F.lit(above)).alias("high_score"))


def owner_score_gap(posts: DataFrame) -> DataFrame:
    q = questions(posts).select("id", "owner_user_id", "accepted_answer_id", "score")
    return rel.gap_to_group_max(q, ["owner_user_id"], "score", "best_owner_score", "gap")


def owner_question_neighbors(posts: DataFrame) -> DataFrame:
    q = questions(posts).select("owner_user_id", "id", "creation_date")
    out = rel.previous_and_next(q, ["owner_user_id"], [F.col("creation_date"), F.col("id")],
                                "id", "prev_id", "next_id")
    return out.select("owner_user_id", "id", "creation_date", "prev_id", "next_id"
                      ).orderBy("owner_user_id", "id")


def top_questions_per_owner(posts: DataFrame, k: int = 5) -> DataFrame:
    q = questions(posts).select("owner_user_id", "id", "score")
    ranked = rel.top_k_per_group(q, ["owner_user_id"],
                                 [F.col("score").desc_nulls_last(), F.col("id")], k)
    return ranked.select("owner_user_id", "rank", "id", "score")


def meeting_words(sets: DataFrame, threshold: float) -> DataFrame:
    """Every set under each group of up to three words in which a set of ``other_size`` words may meet it.

    Adds ``other_size``, the words ``need``ed in both, and the group ``w1, w2, w3`` (-1: no more words).
    """
    size, other, need, n, prefix = (F.col(c) for c in ("size", "other_size", "need", "n", "prefix"))
    # A little less or more than the products, which rounding may have moved past a whole number.
    sized = sets.withColumn("other_size", F.explode(F.sequence(
        F.ceil(size * threshold - 1e-9).cast("int"), F.floor(size / threshold + 1e-9).cast("int"))))
    sized = sized.withColumn("need", F.greatest(F.lit(1), F.ceil((size + other) * (threshold / (1 + threshold)) - 1e-9)).cast("int"))
    # Long titles have many groups, so theirs are smaller; both sides of a pair find the same number.
    spare = F.greatest(size, other) - need
    sized = sized.withColumn("n", F.least(need, F.when(spare <= 5, 3).when(spare <= 10, 2).otherwise(1)))
    keyed = sized.withColumn("prefix", size - need + n).withColumn("at0", F.lit(0))
    for i in (1, 2, 3):
        later = F.when(n >= i, F.sequence(F.col(f"at{i - 1}") + 1, prefix - n + i))
        keyed = keyed.withColumn(f"at{i}", F.explode(F.coalesce(later, F.array(F.lit(0)))))
    group = [F.coalesce(F.get("words", F.col(f"at{i}") - 1), F.lit(-1)).alias(f"w{i}") for i in (1, 2, 3)]
    return keyed.select("set", "words", "size", "other_size", "need", *group)


def similar_titles(posts: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Pairs of questions whose titles share enough words: ``id_a, id_b, similarity``.

    A title is its set of lower-cased words between white space; the similarity of two titles is the share of
    their words that both have.  Every set lists its words from the rarest to the most common one.  Two sets that
    reach ``threshold`` then share three of their first few words, and how many these are follows from both
    sizes.  Only sets that meet in such a group of words are compared, which stays selective where every single word is
    common.  Titles with the same words are compared once, and every pair is found.
    """
    split = F.filter(F.split(F.lower("title"), "[ \\t\\r\\n]+"), lambda w: w != "")
    titles = questions(posts).select("id", F.array_sort(F.array_distinct(split)).alias("title")).where(F.size("title") > 0)
    texts = materialize(titles.select("title").distinct().withColumn("set", F.monotonically_increasing_id()), "titles")
    used = texts.select("set", F.explode("title").alias("word"))
    # Numbers that rise with a word's uses.
    numbers = materialize(used.groupBy("word").agg(F.count(F.lit(1)).alias("uses")).orderBy("uses", "word")
                          .select("word", F.monotonically_increasing_id().alias("number")), "words")
    sets = materialize(used.join(numbers, "word").groupBy("set").agg(F.sort_array(F.collect_list("number")).alias("words"))
                       .withColumn("size", F.size("words")), "sets")
    keyed = meeting_words(sets, threshold)
    a, b = keyed.where("size <= other_size").alias("a"), keyed.where("size >= other_size").alias("b")
    both = F.array_intersect("a.words", "b.words")
    similarity = F.size(both) / (F.col("a.size") + F.col("b.size") - F.size(both))
    same = [F.col(f"a.{x}") == F.col(f"b.{y}") for x, y in (("w1", "w1"), ("w2", "w2"), ("w3", "w3"), ("size", "other_size"), ("other_size", "size"))]
    # Sets can meet in several groups; the first words that both have count.
    first = [F.coalesce(F.get(both, F.lit(i - 1)), F.lit(-1)) == F.col(f"a.w{i}") for i in (1, 2, 3)]
    meet = same[0]
    for condition in [*same[1:], (F.col("a.size") < F.col("b.size")) | (F.col("a.set") < F.col("b.set")), F.size(both) >= F.col("a.need"),
                      first[0], *[(F.col(f"a.w{i}") == -1) | first[i - 1] for i in (2, 3)], similarity >= threshold]:
        meet = meet & condition
    close = a.join(b, meet).select(F.col("a.set").alias("set"), F.col("b.set").alias("other"), similarity.alias("similarity"))
    close = close.union(texts.select("set", F.col("set").alias("other"), F.lit(1.0)))
    members = materialize(titles.join(texts, "title").select("set", "id"), "members")
    left, right = members.select("set", F.col("id").alias("l")), members.select(F.col("set").alias("other"), F.col("id").alias("r"))
    pairs = close.join(left, "set").join(right, "other").where((F.col("set") != F.col("other")) | (F.col("l") < F.col("r")))
    return pairs.select(F.least("l", "r").alias("id_a"), F.greatest("l", "r").alias("id_b"), "similarity")
