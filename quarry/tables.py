"""Named input tables and their schemas.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import configure

ACTOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("display_login", T.StringType()),
])
REPO = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
ORG = T.StructType([T.StructField("id", T.LongType()), T.StructField("login", T.StringType())])

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", ACTOR),
    T.StructField("repo", REPO),
    T.StructField("org", ORG),
    T.StructField("payload", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

POST_SCHEMA = T.StructType([
    T.StructField("comment_count", T.IntegerType()),
    T.StructField("last_activity_date", T.TimestampType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("view_count", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("answer_count", T.IntegerType()),
    T.StructField("accepted_answer_id", T.LongType()),
    T.StructField("post_type_id", T.LongType()),
    T.StructField("id", T.LongType()),
])
POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

VOTE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("vote_type_id", T.IntegerType()),
    T.StructField("creation_date", T.TimestampType()),
])

PURCHASE_SCHEMA = T.StructType([
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_time", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])
PURCHASE_COLUMNS = [f.name for f in PURCHASE_SCHEMA.fields]

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("stock", T.IntegerType()),
])

ORDER_FEED_SCHEMA = T.StructType([
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ORDER_TOPIC_SCHEMA = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

FEATURE_COLUMNS = [f"f{i:02d}" for i in range(1, 11)]

TRAINING_SCHEMA = T.StructType(
    [T.StructField("sample_id", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURE_COLUMNS]
    + [T.StructField("label", T.IntegerType())])

LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

# Declared schemas of the named tables: reading with them skips schema
# inference (a footer read on the driver for every load).
KNOWN_SCHEMAS = {
    "activity_log": ACTIVITY_SCHEMA,
    "member_roster": LINES_SCHEMA,
    "products": PRODUCT_SCHEMA,
    "purchases": PURCHASE_SCHEMA,
    "posts": POST_SCHEMA,
    "post_export": LINES_SCHEMA,
    "votes": VOTE_SCHEMA,
    "order_feed": ORDER_FEED_SCHEMA,
    "order_topic": ORDER_TOPIC_SCHEMA,
    "training_set": TRAINING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a data folder, with its declared schema if known."""
    configure(spark)
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
