"""Input validation counts for the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import LIKE, VIEW

QUALITY_COLUMNS = [
    "rows",
    "repeated_rows",
    "null_target",
    "null_demographics",
    "odd_action",
    "self_messages",
    "odd_age",
]


def _quality(df: DataFrame, log: str, target: str, odd_action, self_message, min_age: int, max_age: int) -> DataFrame:
    # Identical rows are collapsed first (null equals null in a grouping); every flag is constant
    # within such a group, so all counters come from the collapsed rows weighted by their count.
    # Few rows have a copy, so they are dealt out first: a task that reads the log holds none of them.
    groups = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    null_demo = F.col("os").isNull() | F.col("gender").isNull() | F.col("age").isNull()
    odd_age = F.col("age").isNotNull() & ((F.col("age") < min_age) | (F.col("age") > max_age))
    return groups.groupBy(F.to_date("time").alias("event_date")).agg(
        F.sum(n).cast("long").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        weighted(F.col(target).isNull()).alias("null_target"),
        weighted(null_demo).alias("null_demographics"),
        weighted(odd_action).alias("odd_action"),
        weighted(self_message).alias("self_messages"),
        weighted(odd_age).alias("odd_age"),
    ).select(F.lit(log).alias("log"), "event_date", *QUALITY_COLUMNS)


def log_quality(feed: DataFrame, messages: DataFrame, min_age: int = 10, max_age: int = 100) -> DataFrame:
    """Per (log, event_date): row and repeat counts, missing values, odd actions and ages."""
    feed_q = _quality(
        feed,
        "feed",
        "post_id",
        F.col("action").isNull() | ~F.col("action").isin(VIEW, LIKE),
        F.lit(False),
        min_age,
        max_age,
    )
    msg_q = _quality(
        messages,
        "messages",
        "receiver_id",
        F.lit(False),
        F.coalesce(F.col("user_id") == F.col("receiver_id"), F.lit(False)),
        min_age,
        max_age,
    )
    return feed_q.unionByName(msg_q)
