"""Jobs over the activity log and the member roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.operators import activity as ops
from quarry.session import scratch_path
from quarry.sources import files

# Roster clean-up in DuckDB: strip Unicode white space at both ends.
MEMBERS_SQL = r"""
SELECT DISTINCT login FROM (
  SELECT regexp_replace(line, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS login
  FROM member_roster) WHERE login <> ''
"""


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.clean_keys(tables.load(spark, data_dir, "member_roster"))


def roster_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw member list as a clean set of logins."""
    return _members(spark, data_dir)


ROSTER_LOGINS_SQL = MEMBERS_SQL


def member_push_report(spark: SparkSession, data_dir: str, event_type: str = "PushEvent",
                       output_path: str | None = None, fmt: str = "json") -> DataFrame:
    """Push events per listed member, most first, saved in a format chosen at run time.

    The ranking is written to ``output_path`` (a new folder under the shared
    checkpoint folder by default); writing fails if the path exists.  The
    rows read back from the output are returned.
    """
    events = tables.load(spark, data_dir, "activity_log")
    report = ops.member_pushes(events, _members(spark, data_dir), event_type)
    path = output_path or scratch_path(spark, "member-push-report")
    files.write_format(report.orderBy(*ops.ranking_order()), path, fmt)
    schema = report.schema
    back = files.read_format(spark, path, fmt, schema)
    return back.select(F.col("login").cast("string"), F.col("pushes").cast("bigint")
                       ).orderBy(*ops.ranking_order())


MEMBER_PUSH_REPORT_SQL = f"""
SELECT a.actor.login AS login, count(DISTINCT a.event_id) AS pushes
FROM activity_log a
WHERE a.type = 'PushEvent' AND a.actor.login IN ({MEMBERS_SQL})
GROUP BY a.actor.login
ORDER BY pushes DESC, login
"""


def activity_event_counts(spark: SparkSession, data_dir: str,
                          event_type: str = "PushEvent") -> DataFrame:
    """All rows, distinct events and distinct events of one type, in one pass."""
    return ops.event_counts(tables.load(spark, data_dir, "activity_log"), event_type)


ACTIVITY_EVENT_COUNTS_SQL = """
SELECT count(*) AS all_rows, count(DISTINCT event_id) AS all_events,
       count(DISTINCT CASE WHEN type = 'PushEvent' THEN event_id END) AS typed_events
FROM activity_log
"""


def pushes_per_login(spark: SparkSession, data_dir: str, event_type: str = "PushEvent") -> DataFrame:
    """Every actor login (NULL included) ranked by its distinct push events."""
    counts = ops.pushes_per_login(tables.load(spark, data_dir, "activity_log"), event_type)
    return counts.orderBy(*ops.ranking_order())


PUSHES_PER_LOGIN_SQL = """
SELECT actor.login AS login, count(DISTINCT event_id) AS pushes
FROM activity_log WHERE type = 'PushEvent'
GROUP BY actor.login
ORDER BY pushes DESC, login NULLS LAST
"""


def top_pushers(spark: SparkSession, data_dir: str, event_type: str = "PushEvent",
                k: int = 5) -> DataFrame:
    """The k logins with the most distinct push events."""
    return ops.top_pushers(tables.load(spark, data_dir, "activity_log"), event_type, k)


TOP_PUSHERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pushes DESC, login) AS INTEGER) AS rank, login, pushes
FROM (SELECT actor.login AS login, count(DISTINCT event_id) AS pushes
      FROM activity_log WHERE type = 'PushEvent' AND actor.login IS NOT NULL
      GROUP BY actor.login)
ORDER BY pushes DESC, login LIMIT 5
"""


def member_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows of listed members, as a semi join."""
    return ops.keep_members(tables.load(spark, data_dir, "activity_log"), _members(spark, data_dir))


MEMBER_EVENTS_SQL = f"""
SELECT * FROM activity_log WHERE actor.login IN ({MEMBERS_SQL})
"""


def member_events_sql_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows of listed members, tested by a user function called from SQL."""
    return ops.keep_members_sql_udf(tables.load(spark, data_dir, "activity_log"),
                                    _members(spark, data_dir))


def member_events_broadcast_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows of listed members, tested by a user function over a broadcast set."""
    return ops.keep_members_broadcast_udf(tables.load(spark, data_dir, "activity_log"),
                                          _members(spark, data_dir))


def event_type_like(spark: SparkSession, data_dir: str, pattern: str = "%Comment%") -> DataFrame:
    """Distinct events per type for the types matching a LIKE pattern."""
    return ops.events_per_type_like(tables.load(spark, data_dir, "activity_log"), pattern)


EVENT_TYPE_LIKE_SQL = """
SELECT type, count(DISTINCT event_id) AS events
FROM activity_log WHERE type LIKE '%Comment%' GROUP BY type
"""


def activity_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n rows of the activity log, in no particular order."""
    return tables.load(spark, data_dir, "activity_log").limit(n)


def activity_json_roundtrip(spark: SparkSession, data_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """Write the activity log as line-delimited JSON and read it back with its nested schema."""
    events = tables.load(spark, data_dir, "activity_log")
    path = output_path or scratch_path(spark, "activity-json")
    files.write_format(events, path, "json")
    return files.scan_json(spark, path, tables.ACTIVITY_SCHEMA)


ACTIVITY_JSON_ROUNDTRIP_SQL = "SELECT * FROM activity_log"


def member_commit_counts(spark: SparkSession, data_dir: str, event_type: str = "PushEvent") -> DataFrame:
    """Per listed member: distinct push events and the commits they carry.

    The commit count of an event is the length of the ``commits`` array in its
    JSON payload (0 when absent); copies of one event count once.
    """
    events = ops.events_of_type(tables.load(spark, data_dir, "activity_log"), event_type)
    commits = F.coalesce(F.json_array_length(F.get_json_object("payload", "$.commits")), F.lit(0))
    per_event = (events.where(ops.login_col().isNotNull())
                 .groupBy(ops.login_col().alias("login"), "event_id")
                 .agg(F.max(commits).alias("commits")))
    per_login = per_event.groupBy("login").agg(F.count(F.lit(1)).alias("pushes"),
                                               F.sum("commits").cast("bigint").alias("commits"))
    return per_login.join(_members(spark, data_dir), "login", "left_semi")


MEMBER_COMMIT_COUNTS_SQL = f"""
SELECT login, count(*) AS pushes, CAST(sum(commits) AS BIGINT) AS commits
FROM (SELECT actor.login AS login, event_id,
             max(coalesce(json_array_length(payload, '$.commits'), 0)) AS commits
      FROM activity_log WHERE type = 'PushEvent' AND actor.login IS NOT NULL
      GROUP BY actor.login, event_id)
WHERE login IN ({MEMBERS_SQL})
GROUP BY login
"""


def member_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed member, UTC day and event type: distinct events (copies count once)."""
    events = tables.load(spark, data_dir, "activity_log").where(F.col("type").isNotNull())
    members = _members(spark, data_dir)
    mine = ops.keep_members(events, members)
    return (mine.groupBy(ops.login_col().alias("login"), F.to_date("created_at").alias("day"), "type")
            .agg(F.count_distinct("event_id").alias("events")))


MEMBER_ACTIVITY_BY_DAY_SQL = f"""
SELECT actor.login AS login, CAST(timezone('UTC', created_at) AS DATE) AS day, type,
       count(DISTINCT event_id) AS events
FROM activity_log
WHERE type IS NOT NULL AND actor.login IN ({MEMBERS_SQL})
GROUP BY ALL
"""


def activity_sessions(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Working sessions per login, separated by pauses of at least ``pause_minutes``."""
    return ops.sessions(tables.load(spark, data_dir, "activity_log"), pause_minutes)


ACTIVITY_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) actor.login AS login, created_at, type, repo.id AS repo FROM activity_log
           WHERE actor.login IS NOT NULL ORDER BY event_id),
     g AS (SELECT *, CASE WHEN created_at - lag(created_at) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
           FROM e WINDOW w AS (PARTITION BY login ORDER BY created_at)),
     s AS (SELECT *, sum(fresh) OVER (PARTITION BY login ORDER BY created_at) AS n FROM g)
SELECT login, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events,
       count(*) FILTER (type = 'PushEvent') AS pushes, count(DISTINCT repo) AS repos
FROM s GROUP BY login, n
"""
