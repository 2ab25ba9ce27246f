"""Weekly new, retained and gone users, kept current from the feed log read as a stream.

Whether a user stayed, came or left depends on two neighbouring weeks, and rows may arrive late for
either. The stream therefore keeps no verdicts, only who was active: per user, the weeks, and the pairs of
neighbouring weeks with activity in either one. Each of them counts once, when it is first seen. With
``active(w)`` users in week ``w`` and ``either(w)`` users in ``w`` or the week before::

    new(w) = either(w) - active(w - 1)      gone(w) = either(w) - active(w)

so a late row corrects its own week and the next by adding to these counts, and nothing is ever taken back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import week_start
from feedpulse.session import table_path
from feedpulse.sources.readers import stream_feed
from feedpulse.sources.sinks import ensure_table, overwrite_partitions, read_table
from feedpulse.streaming.common import run_until_caught_up, stream_paths

WEEK_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("span", T.StringType()),
        T.StructField("week_dt", T.DateType()),
        T.StructField("users", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("slot", T.IntegerType()),
    ]
)


def first_seen(feed: DataFrame) -> DataFrame:
    """Streaming ``(user_id, span, week_dt, first, last)``: when each user was first and last seen in a span.

    ``span`` is 'active' for the week itself and 'either' for the week or the one before it. Times are those of
    the micro-batches, so a row with ``first = last`` is new in its batch. Rows are merged before they are
    shuffled, however many a user has.
    """
    week = week_start(F.to_date("time"))
    spans = F.array(*[
        F.struct(F.lit(span).alias("span"), week_dt.alias("week_dt"))
        for span, week_dt in (("active", week), ("either", week), ("either", F.date_add(week, 7)))
    ])
    rows = feed.select("user_id", F.current_timestamp().alias("at"), F.inline(spans))
    return rows.groupBy("user_id", "span", "week_dt").agg(F.min("at").alias("first"), F.max("at").alias("last"))


def lifecycle_counts(counts: DataFrame) -> DataFrame:
    """``(week_dt, status, cnt_users)`` from the users of each span; one row per week, so the join is small."""
    by_week = counts.groupBy("week_dt").pivot("span", ["active", "either"]).agg(F.sum("users")).fillna(0)
    before = by_week.select(F.date_add("week_dt", 7).alias("week_dt"), F.col("active").alias("before"))
    latest = counts.where("span = 'active'").agg(F.max("week_dt").alias("latest"))
    weeks = by_week.join(before, "week_dt", "left").fillna(0).join(F.broadcast(latest), F.col("week_dt") <= F.col("latest"))
    new = F.col("either") - F.col("before")
    statuses = F.array(*[
        F.struct(F.lit(status).alias("status"), users.alias("cnt_users"))
        for status, users in (("new", new), ("retained", F.col("active") - new), ("gone", F.col("active") - F.col("either")))
    ])
    return weeks.select("week_dt", F.inline(statuses)).where("cnt_users <> 0")


def stream_user_lifecycle(
    spark: SparkSession, data_dir: str, feed_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New, retained and gone (negative) users per week, after all feed rows that have arrived so far.

    A user is active in a week, from Monday on, with any feed row in it. Late rows correct earlier weeks however
    late they are, so the state holds every user's weeks; on a cluster, keep it in the RocksDB state store.
    Totals are carried from batch to batch in two alternating partitions: a repeated batch starts from the totals
    before it and replaces its own, and the number of files stays the same however long the stream runs.
    """
    source = feed_path or table_path(data_dir, "feed_actions")
    checkpoint, out = stream_paths(spark, "stream_user_lifecycle", source)
    table = f"{out}/week_counts"
    ensure_table(spark, table, WEEK_COUNTS_SCHEMA, ["slot"])

    def totals(before: int | None = None) -> DataFrame:
        """The latest totals, or those before a batch."""
        rows = read_table(spark, table, WEEK_COUNTS_SCHEMA)
        rows = rows if before is None else rows.where(F.col("batch_id") < before)
        return rows.join(F.broadcast(rows.agg(F.max("batch_id").alias("batch_id"))), "batch_id", "left_semi")

    def add(batch: DataFrame, batch_id: int) -> None:
        found = batch.where("first = last").groupBy("span", "week_dt").agg(F.count("*").alias("users"))
        carried = totals(batch_id).select(found.columns)
        added = found.union(carried).groupBy("span", "week_dt").agg(F.sum("users").alias("users"))
        numbered = added.withColumns({"batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)})
        overwrite_partitions(numbered.coalesce(1), table, ["slot"])

    seen = first_seen(stream_feed(spark, source, max_files_per_trigger))
    run_until_caught_up(seen.writeStream.outputMode("update").foreachBatch(add), f"{checkpoint}/weeks")
    return lifecycle_counts(totals())


# Reference SQL (DuckDB dialect) for the tests.

STREAM_USER_LIFECYCLE_SQL = """
WITH w AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week_dt FROM feed_actions
), s AS (
    SELECT a.week_dt, CASE WHEN b.user_id IS NULL THEN 'new' ELSE 'retained' END AS status, 1 AS sign
    FROM w a LEFT JOIN w b ON b.user_id = a.user_id AND b.week_dt = a.week_dt - 7
    UNION ALL
    SELECT CAST(a.week_dt + 7 AS DATE), 'gone', -1
    FROM w a LEFT JOIN w b ON b.user_id = a.user_id AND b.week_dt = a.week_dt + 7
    WHERE b.user_id IS NULL AND a.week_dt < (SELECT max(week_dt) FROM w)
)
SELECT week_dt, status, CAST(sum(sign) AS BIGINT) AS cnt_users FROM s GROUP BY ALL
"""
