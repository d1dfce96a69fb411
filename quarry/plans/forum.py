"""Jobs over forum posts, the raw post export and votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import tables
from quarry.operators import cleaning, forum
from quarry.operators import relational as rel
from quarry.functions.udfs import register_udf
from quarry.sources import files, ingest


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "posts")


def _export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.split_fields(tables.load(spark, data_dir, "post_export"), "~", tables.POST_COLUMNS)


def _typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.type_fields(_export_fields(spark, data_dir), tables.POST_SCHEMA, required=["id"])


# The 13 export fields in DuckDB, 1-based: string_split keeps empty fields and
# an index past the end gives NULL.
_FIELDS_SQL = ",\n       ".join(f"p[{i + 1}] AS {name}" for i, name in enumerate(tables.POST_COLUMNS))
POST_EXPORT_FIELDS_SQL = f"""
SELECT {_FIELDS_SQL}
FROM (SELECT string_split(line, '~') AS p FROM post_export)
"""

_SQL_TYPES = {"comment_count": "INTEGER", "owner_user_id": "BIGINT", "score": "INTEGER",
              "view_count": "INTEGER", "answer_count": "INTEGER", "accepted_answer_id": "BIGINT",
              "post_type_id": "BIGINT", "id": "BIGINT"}
_TIMESTAMPS = ("last_activity_date", "creation_date")


def _typed_field_sql(i: int, name: str) -> str:
    field = f"p[{i + 1}]"
    if name in _SQL_TYPES:
        return (f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') "
                f"THEN try_cast(trim({field}) AS {_SQL_TYPES[name]}) END AS {name}")
    if name in _TIMESTAMPS:
        return (f"coalesce(try_strptime({field}, '%Y-%m-%d %H:%M:%S.%f'), "
                f"try_strptime({field}, '%Y-%m-%d %H:%M:%S')) AS {name}")
    return f"{field} AS {name}"


_TYPED_SQL = ",\n       ".join(_typed_field_sql(i, n) for i, n in enumerate(tables.POST_COLUMNS))
POST_EXPORT_INGEST_SQL = f"""
SELECT {_TYPED_SQL}
FROM (SELECT string_split(line, '~') AS p FROM post_export)
"""


def post_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export split on '~' into 13 untyped text fields."""
    return _export_fields(spark, data_dir)


def post_export_ingest(spark: SparkSession, data_dir: str,
                       table: str = "post_export_typed") -> DataFrame:
    """Type the raw export leniently (bad values become NULL) and save it as a table.

    The id field is required: a line whose id does not parse fails the job.
    """
    files.write_table(_typed_export(spark, data_dir), table)
    return spark.table(table)


def posts_after_export(spark: SparkSession, data_dir: str, table: str = "posts") -> DataFrame:
    """Stored posts followed by the typed export, saved as the posts table."""
    combined = _posts(spark, data_dir).select(*tables.POST_COLUMNS).unionByName(
        _typed_export(spark, data_dir))
    files.write_table(combined, table)
    return spark.table(table)


POSTS_AFTER_EXPORT_SQL = f"""
SELECT {', '.join(tables.POST_COLUMNS)} FROM posts
UNION ALL
{POST_EXPORT_INGEST_SQL}
"""


def vote_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes with every field required: any NULL fails the whole job."""
    return ingest.require_all(tables.load(spark, data_dir, "votes"))


VOTE_INGEST_STRICT_SQL = "SELECT id, post_id, vote_type_id, creation_date FROM votes"


def posts_saved_table(spark: SparkSession, data_dir: str, table: str = "posts_saved") -> DataFrame:
    """Save posts as a catalog table and read it back by name through SQL."""
    posts = _posts(spark, data_dir)
    files.write_table(posts, table)
    posts.createOrReplaceTempView("posts_view")
    return spark.sql(f"SELECT * FROM {table}")


POSTS_SQL = "SELECT * FROM posts"


def post_id_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's id and body, the body still escaped."""
    return _posts(spark, data_dir).select("id", "body")


POST_ID_BODY_SQL = "SELECT id, body FROM posts"


def posts_containing_word(spark: SparkSession, data_dir: str, text: str = "perché") -> DataFrame:
    """Number of posts whose body contains the text (case-sensitive substring)."""
    return rel.count_rows(_posts(spark, data_dir).where(F.col("body").contains(text))
                          ).select(F.col("rows").alias("posts"))


POSTS_CONTAINING_WORD_SQL = "SELECT count(*) AS posts FROM posts WHERE contains(body, 'perché')"


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions (post type 1) with no accepted answer id."""
    return forum.unanswered_questions(_posts(spark, data_dir))


UNANSWERED_QUESTIONS_SQL = "SELECT * FROM posts WHERE post_type_id = 1 AND accepted_answer_id IS NULL"


def owner_range_posts(spark: SparkSession, data_dir: str, lo: int = 13, hi: int = 15) -> DataFrame:
    """Posts whose owner id lies between lo and hi, both included."""
    return _posts(spark, data_dir).where(F.col("owner_user_id").between(lo, hi))


OWNER_RANGE_POSTS_SQL = "SELECT * FROM posts WHERE owner_user_id BETWEEN 13 AND 15"


def view_score_ratio(spark: SparkSession, data_dir: str, threshold: float = 35) -> DataFrame:
    """Questions whose views per score point are below a threshold, highest ratio first."""
    return forum.view_score_ratio(_posts(spark, data_dir), threshold)


VIEW_SCORE_RATIO_SQL = """
SELECT * FROM (
  SELECT *, CAST(view_count AS DOUBLE) / CAST(NULLIF(score, 0) AS DOUBLE) AS ratio
  FROM posts WHERE post_type_id = 1)
WHERE ratio < 35 ORDER BY ratio DESC, id
"""


def posts_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with a value in every column."""
    return cleaning.drop_nulls_any(_posts(spark, data_dir))


POSTS_WITHOUT_NULLS_SQL = "SELECT * FROM posts WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in tables.POST_COLUMNS)


def posts_with_accepted_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose accepted answer id is present."""
    return cleaning.drop_nulls_in(_posts(spark, data_dir), ["accepted_answer_id"])


POSTS_WITH_ACCEPTED_ANSWER_SQL = "SELECT * FROM posts WHERE accepted_answer_id IS NOT NULL"


def posts_views_filled(spark: SparkSession, data_dir: str, default_views: int = 0) -> DataFrame:
    """Posts with a missing view count replaced by a default."""
    return cleaning.fill_nulls(_posts(spark, data_dir), {"view_count": default_views})


POSTS_VIEWS_FILLED_SQL = "SELECT * REPLACE (coalesce(view_count, 0) AS view_count) FROM posts"


def posts_ids_replaced(spark: SparkSession, data_dir: str, old: int = 1177,
                       new: int = 3300) -> DataFrame:
    """Posts with one id value replaced in the id and accepted-answer columns only."""
    return cleaning.replace_values(_posts(spark, data_dir), ["id", "accepted_answer_id"], old, new)


POSTS_IDS_REPLACED_SQL = """
SELECT * REPLACE (CASE WHEN id = 1177 THEN 3300 ELSE id END AS id,
                  CASE WHEN accepted_answer_id = 1177 THEN 3300 ELSE accepted_answer_id END
                    AS accepted_answer_id)
FROM posts
"""


def posts_with_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post joined to every vote cast on it."""
    return forum.posts_with_votes(_posts(spark, data_dir), tables.load(spark, data_dir, "votes"))


POSTS_WITH_VOTES_SQL = """
SELECT p.*, v.id AS vote_id, v.vote_type_id, v.creation_date AS vote_creation_date
FROM posts p JOIN votes v ON p.id = v.post_id
"""


def post_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, maximum and count of the non-NULL scores over all posts."""
    return forum.score_summary(_posts(spark, data_dir))


POST_SCORE_SUMMARY_SQL = """
SELECT avg(score)::DOUBLE AS avg_score, max(score) AS max_score, count(score) AS scored_posts FROM posts
"""


def _unescaped(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.unescape_markup(_posts(spark, data_dir), ["body", "tags"])


def unescaped_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with '&lt;' and '&gt;' in body and tags turned back into markup."""
    return _unescaped(spark, data_dir)


_UNESCAPE = "replace(replace({c}, '&lt;', '<'), '&gt;', '>')"
UNESCAPED_POSTS_SQL = f"""
SELECT * REPLACE ({_UNESCAPE.format(c='body')} AS body, {_UNESCAPE.format(c='tags')} AS tags)
FROM posts
"""


def post_counts_by_owner_tags_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (owner, unescaped tags, post type), NULL keys grouped, owners descending."""
    posts = _unescaped(spark, data_dir)
    return (posts.groupBy(*forum.GROUP_KEYS).agg(F.count(F.lit(1)).alias("posts"))
            .orderBy(F.col("owner_user_id").desc()))


POST_COUNTS_BY_OWNER_TAGS_TYPE_SQL = f"""
SELECT owner_user_id, {_UNESCAPE.format(c='tags')} AS tags, post_type_id, count(*) AS posts
FROM posts GROUP BY ALL ORDER BY owner_user_id DESC NULLS LAST
"""


def post_rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post counts at every prefix level of (owner, tags, type) with a grouping id."""
    return rel.grouping_counts(_unescaped(spark, data_dir), forum.GROUP_KEYS, "rollup", "posts"
                               ).select(*forum.GROUP_KEYS, "grouping_id", "posts")


def post_cube_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post counts for all eight subsets of (owner, tags, type) with a grouping id."""
    return rel.grouping_counts(_unescaped(spark, data_dir), forum.GROUP_KEYS, "cube", "posts"
                               ).select(*forum.GROUP_KEYS, "grouping_id", "posts")


def _grouping_sql(kind: str) -> str:
    return f"""
SELECT owner_user_id, tags, post_type_id,
       CAST(grouping(owner_user_id, tags, post_type_id) AS INTEGER) AS grouping_id, count(*) AS posts
FROM (SELECT owner_user_id, {_UNESCAPE.format(c='tags')} AS tags, post_type_id FROM posts)
GROUP BY {kind}(owner_user_id, tags, post_type_id)
"""


POST_ROLLUP_COUNTS_SQL = _grouping_sql("ROLLUP")
POST_CUBE_COUNTS_SQL = _grouping_sql("CUBE")


def owner_latest_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, the latest activity time and the best score."""
    return forum.latest_and_best(_posts(spark, data_dir))


OWNER_LATEST_BEST_SQL = """
SELECT owner_user_id, max(last_activity_date) AS last_activity, max(score) AS best_score
FROM posts GROUP BY owner_user_id
"""


def owner_score_flag(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Per owner, the latest activity and whether the best score exceeds a threshold."""
    return forum.score_flag(_posts(spark, data_dir), threshold)


OWNER_SCORE_FLAG_SQL = """
SELECT owner_user_id, max(last_activity_date) AS last_activity, max(score) > 5 AS high_score
FROM posts GROUP BY owner_user_id
"""


def owner_score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question with its owner's best question score and the distance to it."""
    return forum.owner_score_gap(_posts(spark, data_dir))


OWNER_SCORE_GAP_SQL = """
SELECT id, owner_user_id, accepted_answer_id, score,
       max(score) OVER (PARTITION BY owner_user_id) AS best_owner_score,
       max(score) OVER (PARTITION BY owner_user_id) - score AS gap
FROM posts WHERE post_type_id = 1
"""


def owner_question_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question with its owner's previous and next question by creation time."""
    return forum.owner_question_neighbors(_posts(spark, data_dir))


OWNER_QUESTION_NEIGHBORS_SQL = """
SELECT owner_user_id, id, creation_date,
       lag(id) OVER w AS prev_id, lead(id) OVER w AS next_id
FROM posts WHERE post_type_id = 1
WINDOW w AS (PARTITION BY owner_user_id ORDER BY creation_date, id)
ORDER BY owner_user_id NULLS FIRST, id
"""


def top_questions_per_owner(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each owner's k best-scored questions, NULL scores last."""
    return forum.top_questions_per_owner(_posts(spark, data_dir), k)


TOP_QUESTIONS_PER_OWNER_SQL = """
SELECT owner_user_id, rank, id, score FROM (
  SELECT owner_user_id, id, score,
         CAST(row_number() OVER (PARTITION BY owner_user_id ORDER BY score DESC NULLS LAST, id)
              AS INTEGER) AS rank
  FROM posts WHERE post_type_id = 1)
WHERE rank <= 5
"""


def question_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions with the UTC calendar days from creation to last activity, longest first."""
    return (forum.active_days(_posts(spark, data_dir))
            .select("id", "creation_date", "last_activity_date", "active_days")
            .orderBy(F.col("active_days").desc(), F.col("id")))


_ACTIVE_DAYS = ("CAST(date_diff('day', CAST(timezone('UTC', creation_date) AS DATE), "
                "CAST(timezone('UTC', last_activity_date) AS DATE)) AS INTEGER)")
QUESTION_ACTIVE_DAYS_SQL = f"""
SELECT id, creation_date, last_activity_date, {_ACTIVE_DAYS} AS active_days
FROM posts WHERE post_type_id = 1 ORDER BY active_days DESC, id
"""


def longest_active_questions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k questions active for the most days."""
    days = forum.active_days(_posts(spark, data_dir))
    return rel.top_k(days, [F.col("active_days").desc(), F.col("id")], k
                     ).select("rank", "id", "title", "active_days")


LONGEST_ACTIVE_QUESTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY active_days DESC, id) AS INTEGER) AS rank, id, title, active_days
FROM (SELECT id, title, {_ACTIVE_DAYS} AS active_days FROM posts WHERE post_type_id = 1)
ORDER BY active_days DESC, id LIMIT 3
"""


def question_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags per question, counted in the escaped tag text."""
    return forum.tag_counts(_posts(spark, data_dir))


QUESTION_TAG_COUNTS_SQL = """
SELECT id, tags, CAST((length(tags) - length(replace(tags, '&lt;', ''))) / 4 AS INTEGER) AS tag_count
FROM posts WHERE post_type_id = 1
"""


def count_escaped_tags(tags: str | None) -> int | None:
    """Tags in escaped tag text such as '&lt;a&gt;&lt;b&gt;' (a user-style function)."""
    if tags is None:
        return None
    return tags.count("&lt;")


def tag_count_udf(spark: SparkSession, data_dir: str, name: str = "count_tags") -> DataFrame:
    """Tag counts from a user function registered with an integer result type."""
    fn = register_udf(spark, name, count_escaped_tags, T.IntegerType())
    return forum.questions(_posts(spark, data_dir)).select("id", "tags", fn("tags").alias("tag_count"))



# Vote types counted in their own column, in id order: 1 accepted, 2 up, 3 down, 5 favourite.
VOTE_TYPE_COLUMNS = {1: "accepted", 2: "up", 3: "down", 5: "favourite"}


def votes_by_type_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per voted post: distinct votes of each common type and of all other types.

    Copies of a vote share its id and count once.  The pivot values are a
    fixed list, so no extra pass is needed to find them.
    """
    votes = tables.load(spark, data_dir, "votes").select("id", "post_id", "vote_type_id").distinct()
    kind = F.coalesce(*[F.when(F.col("vote_type_id") == t, F.lit(name))
                        for t, name in VOTE_TYPE_COLUMNS.items()], F.lit("other"))
    names = [*VOTE_TYPE_COLUMNS.values(), "other"]
    counts = votes.withColumn("kind", kind).groupBy("post_id").pivot("kind", names).agg(F.count(F.lit(1)))
    return counts.select("post_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


VOTES_BY_TYPE_PER_POST_SQL = """
SELECT post_id,
       count(*) FILTER (WHERE vote_type_id = 1) AS accepted,
       count(*) FILTER (WHERE vote_type_id = 2) AS up,
       count(*) FILTER (WHERE vote_type_id = 3) AS down,
       count(*) FILTER (WHERE vote_type_id = 5) AS favourite,
       count(*) FILTER (WHERE vote_type_id NOT IN (1, 2, 3, 5)) AS other
FROM (SELECT DISTINCT id, post_id, vote_type_id FROM votes)
GROUP BY post_id
"""


def question_answer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question with an accepted answer present in the table: hours from question to answer.

    A self-join of questions to answers on the accepted answer id; ids are
    unique, so the join has no hot key.  Accepted ids pointing to posts that
    are not stored give no row.
    """
    posts = _posts(spark, data_dir)
    q = forum.questions(posts).where(F.col("accepted_answer_id").isNotNull()).select(
        "id", "owner_user_id", "accepted_answer_id", F.col("creation_date").alias("asked_at"))
    a = posts.select(F.col("id").alias("answer_id"), F.col("creation_date").alias("answered_at"))
    joined = q.join(a, q["accepted_answer_id"] == a["answer_id"], "inner")
    hours = (F.unix_micros("answered_at") - F.unix_micros("asked_at")) / F.lit(3_600_000_000.0)
    return joined.select("id", "owner_user_id", "accepted_answer_id", "asked_at", "answered_at",
                         hours.alias("delay_hours"))


QUESTION_ANSWER_DELAY_SQL = """
SELECT q.id, q.owner_user_id, q.accepted_answer_id, q.creation_date AS asked_at, a.creation_date AS answered_at,
       (epoch_us(a.creation_date) - epoch_us(q.creation_date)) / 3600000000.0 AS delay_hours
FROM posts q JOIN posts a ON q.accepted_answer_id = a.id
WHERE q.post_type_id = 1
"""


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per individual tag, most used first.

    The escaped tag text ('&lt;spark&gt;&lt;sql&gt;') is unescaped and split
    into its tags; a tag repeated on one question counts once.
    """
    q = cleaning.unescape_markup(forum.questions(_posts(spark, data_dir)), ["tags"])
    tags = q.select("id", F.explode(F.regexp_extract_all("tags", F.lit(r"<([^<>]+)>"), 1)).alias("tag"))
    return (tags.groupBy("tag").agg(F.count_distinct("id").alias("questions"))
            .orderBy(F.col("questions").desc(), F.col("tag")))


TAG_POPULARITY_SQL = r"""
SELECT tag, count(DISTINCT id) AS questions
FROM (SELECT id, unnest(regexp_extract_all(replace(replace(tags, '&lt;', '<'), '&gt;', '>'), '<([^<>]+)>', 1)) AS tag
      FROM posts WHERE post_type_id = 1)
GROUP BY tag ORDER BY questions DESC, tag
"""


def duplicate_questions(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Pairs of questions whose titles say nearly the same, as candidates for merging."""
    return forum.similar_titles(_posts(spark, data_dir), threshold)


DUPLICATE_QUESTIONS_SQL = r"""
WITH t AS (SELECT id, list_distinct(list_filter(regexp_split_to_array(lower(title), '[ \t\r\n]+'), lambda w: w <> '')) AS words
           FROM posts WHERE post_type_id = 1 AND title IS NOT NULL),
     p AS (SELECT a.id AS id_a, b.id AS id_b, len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS total
           FROM t a JOIN t b ON a.id < b.id WHERE len(a.words) > 0 AND len(b.words) > 0)
SELECT id_a, id_b, shared / (total - shared) AS similarity FROM p WHERE shared / (total - shared) >= 0.6
"""
