"""Activity-log operators: push counts per login and member filters.

Repeated deliveries of one event share an ``event_id``, so every count here
is a count of distinct event ids.  Counting distinct ids per login is planned
as two aggregations (first on (login, event_id), then on login), each with
map-side partial aggregation, so the heavy bot login is combined before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.udfs import membership_udf, udf_sql_filter
from quarry.operators.relational import top_k



def login_col() -> Column:
    """The nested actor login."""
    return F.col("actor.login")


def events_of_type(events: DataFrame, event_type: str) -> DataFrame:
    """Events whose type equals ``event_type`` exactly (case-sensitive)."""
    return events.where(F.col("type") == F.lit(event_type))


def pushes_per_login(events: DataFrame, event_type: str = "PushEvent",
                     keep_null_login: bool = True) -> DataFrame:
    """Distinct event ids of one type per actor login."""
    typed = events_of_type(events, event_type)
    if not keep_null_login:
        typed = typed.where(login_col().isNotNull())
    return (typed.groupBy(login_col().alias("login"))
            .agg(F.count_distinct("event_id").alias("pushes")))


def ranking_order() -> list[Column]:
    return [F.col("pushes").desc(), F.col("login").asc_nulls_last()]


def top_pushers(events: DataFrame, event_type: str = "PushEvent", k: int = 5) -> DataFrame:
    counts = pushes_per_login(events, event_type, keep_null_login=False)
    return top_k(counts, ranking_order(), k).select("rank", "login", "pushes")


def keep_members(events: DataFrame, members: DataFrame) -> DataFrame:
    """Rows whose actor login is a member, as a left semi join.

    Catalyst broadcasts the member side when its measured size is under the
    broadcast threshold and shuffles both sides otherwise.
    """
    return events.join(members, login_col() == members["login"], "left_semi")


def member_pushes(events: DataFrame, members: DataFrame, event_type: str = "PushEvent") -> DataFrame:
    """Distinct events of one type per member login (members without events give no row)."""
    typed = events_of_type(events, event_type)
    counts = typed.groupBy(login_col().alias("login")).agg(F.count_distinct("event_id").alias("pushes"))
    return counts.join(members, "login", "left_semi")


def event_counts(events: DataFrame, event_type: str = "PushEvent") -> DataFrame:
    """Rows as delivered, distinct events and distinct events of one type, in one scan.

    Copies share an event id and a type, so one aggregation by event id
    followed by a global aggregate gives all three counts.
    """
    per_event = (events.groupBy("event_id")
                 .agg(F.count(F.lit(1)).alias("_copies"),
                      F.max((F.col("type") == F.lit(event_type)).cast("int")).alias("_typed")))
    return per_event.agg(F.sum("_copies").cast("bigint").alias("all_rows"),
                         F.count(F.lit(1)).alias("all_events"),
                         F.count_if(F.col("_typed") == 1).alias("typed_events"))


def events_per_type_like(events: DataFrame, pattern: str) -> DataFrame:
    """Distinct events per type for the types matching a LIKE pattern; a backslash in it stands for itself."""
    return (events.where(F.col("type").like(pattern.replace("\\", "\\\\")))
            .groupBy("type").agg(F.count_distinct("event_id").alias("events")))


def keep_members_sql_udf(events: DataFrame, members: DataFrame,
                         udf_name: str = "is_member", view: str = "activity_events") -> DataFrame:
    """Member filter through a user function registered by name and called from SQL.

    The function tests a Bloom filter of fixed size, whatever the number of members; the few other
    rows that pass it are removed by an exact semi join.
    """
    events.sparkSession.udf.register(udf_name, membership_udf(members, "login"))
    return keep_members(udf_sql_filter(events, view, f"{udf_name}(actor.login)"), members)


def keep_members_broadcast_udf(events: DataFrame, members: DataFrame) -> DataFrame:
    """Member filter through a user function reading a broadcast Bloom filter, made exact by a semi join."""
    return keep_members(events.where(membership_udf(members, "login")(login_col())), members)


def sessions(events: DataFrame, pause_minutes: int = 30, block_hours: int = 6) -> DataFrame:
    """Working sessions of each login: a pause of ``pause_minutes`` or more begins a new one.

    Sessions are first formed inside blocks of ``block_hours``, so the events of a busy login are spread
    over many tasks.  Only the beginnings and ends of those parts, a bounded number a day, are then put in
    line to join parts that no pause separates.  Repeated events count once; events without a login are left out.
    """
    micros = F.unix_micros("created_at")
    pause = pause_minutes * 60_000_000
    block = F.floor(micros / F.lit(block_hours * 3_600_000_000))
    known = events.where(login_col().isNotNull()).select(
        "event_id", login_col().alias("login"), micros.alias("at"), block.alias("block"), (F.col("type") == "PushEvent").alias("push"),
        F.col("repo.id").alias("repo")).dropDuplicates(["event_id"])

    def begun(at: str, before: Column) -> Column:
        return F.when(before.isNull() | (F.col(at) - before >= pause), F.col(at)).alias("begun")

    in_block = Window.partitionBy("login", "block").orderBy("at")
    parts = known.withColumn("begun", begun("at", F.lag("at").over(in_block))).withColumn("part", F.max("begun").over(in_block))
    in_line = Window.partitionBy("login").orderBy("part")
    joined = (parts.groupBy("login", "part").agg(F.max("at").alias("until"))
              .withColumn("begun", begun("part", F.lag("until").over(in_line)))
              .select("login", "part", F.max("begun").over(in_line).alias("session")))
    return parts.join(joined, ["login", "part"]).groupBy("login", "session").agg(
        F.max("at").alias("until"), F.count(F.lit(1)).alias("events"), F.count_if("push").alias("pushes"),
        F.count_distinct("repo").alias("repos")).select(
        "login", F.timestamp_micros("session").alias("session_start"), F.timestamp_micros("until").alias("session_end"),
        "events", "pushes", "repos")
