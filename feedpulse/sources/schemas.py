"""Declared schemas of the input logs, the reference tables and the tables the jobs write."""

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("os", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("os", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
    ]
)

EXPERIMENT_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("test_group", T.IntegerType()),
        T.StructField("control_group", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("metric", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

CAMPAIGN_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("description", T.StringType()),
    ]
)

# The persisted per-dimension daily table: six counters per (event_date, dimension, value).
DIMENSION_COUNTERS = [
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
]

DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
    ]
    + [T.StructField(name, T.LongType()) for name in DIMENSION_COUNTERS]
)

# Text rows produced by reports and alerts, kept in an outbox table for delivery.
OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("run_key", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
    ]
)
