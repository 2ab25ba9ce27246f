"""Table loads: the per-dimension daily table and the landed raw logs.

The dimension table is Parquet partitioned by ``event_date``. Loads compute whole dates and
replace exactly those date partitions (dynamic partition overwrite), so a retried or repeated
run cannot duplicate rows and other dates stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import in_days
from feedpulse.operators import metrics as m
from feedpulse.operators.audience import first_days
from feedpulse.session import job_folder, materialize
from feedpulse.sources.batches import date_files, merge_batches
from feedpulse.sources.readers import read_feed, read_messages
from feedpulse.sources.schemas import DIMENSION_COUNTERS, DIMENSION_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA
from feedpulse.sources.sinks import ensure_table, land_partitions, overwrite_partitions, read_table

DIMENSION_COLUMNS = ["event_date", "dimension", "dimension_value", *DIMENSION_COUNTERS]


def dimension_rows(feed: DataFrame, messages: DataFrame, start=None, end=None) -> DataFrame:
    """The dimension table rows for every date in ``[start, end]`` (all dates when open)."""
    feed_daily = m.user_feed_daily(feed, start, end)
    msg_daily = m.user_message_daily(messages, start, end)
    user_daily = m.user_activity_daily(feed_daily, msg_daily)
    return m.dimension_metrics(user_daily).select(*DIMENSION_COLUMNS)


def _table(spark: SparkSession, data_dir: str, table_path: str | None, name: str) -> str:
    path = table_path or job_folder(spark, name, data_dir)
    ensure_table(spark, path, DIMENSION_SCHEMA, ["event_date"])
    return path


def read_dimension_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, DIMENSION_SCHEMA).select(*DIMENSION_COLUMNS)


def daily_dimension_load(
    spark: SparkSession, data_dir: str, day: str = "2024-07-14", table_path: str | None = None
) -> DataFrame:
    """Nightly load: compute ``day`` from both logs and replace that date's partition.

    Returns the partition as written.
    """
    path = _table(spark, data_dir, table_path, "dimension_metrics")
    rows = dimension_rows(read_feed(spark, data_dir), read_messages(spark, data_dir), day, day)
    overwrite_partitions(rows, path, ["event_date"])
    return read_dimension_table(spark, path).where(F.col("event_date") == F.lit(day).cast("date"))


def dimension_load_backfill(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Backfill every date present in either log in one job; returns the whole table after it.

    All dates are computed in one pass: the per-user grouping keys include the date, so a
    message and a view of different dates never combine, and each date's rows equal a
    single-date load of that date.
    """
    path = _table(spark, data_dir, table_path, "dimension_metrics_backfill")
    rows = dimension_rows(read_feed(spark, data_dir), read_messages(spark, data_dir))
    overwrite_partitions(rows, path, ["event_date"])
    return read_dimension_table(spark, path)


def log_ingest(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Land both raw logs as tables partitioned by ``event_date = date(time)``.

    Rows are written unchanged (repeats, nulls and odd spellings kept). Files whose columns or
    types differ from the declared schemas are rejected before anything is written. Only dates
    present in the input are replaced. Returns rows written per (log, event_date).
    """
    root = target_dir or job_folder(spark, "landed_logs", data_dir)
    counts = []
    for log, name, source, schema in (
        ("feed", "feed_actions", read_feed(spark, data_dir), FEED_SCHEMA),
        ("messages", "message_actions", read_messages(spark, data_dir), MESSAGE_SCHEMA),
    ):
        path = f"{root}/{name}"
        landed_schema = T.StructType([*schema.fields, T.StructField("event_date", T.DateType())])
        ensure_table(spark, path, landed_schema, ["event_date"])
        rows = source.withColumn("event_date", F.to_date("time"))
        # Each task writes all its dates at once, so the rows are neither shuffled nor sorted.
        land_partitions(rows, path, ["event_date"])
        touched = rows.select("event_date").distinct()
        landed = read_table(spark, path, landed_schema).join(F.broadcast(touched), "event_date", "left_semi")
        counts.append(landed.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(log).alias("log"), "event_date", "rows"
        ))
    return counts[0].unionByName(counts[1])


def log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the small files of both logs, landed by batches as ``folder/feed`` and ``folder/messages``.

    Returns, per log and date, its rows and the files that readers open for it before and after.
    """
    reports = []
    for log, schema in (("feed", FEED_SCHEMA), ("messages", MESSAGE_SCHEMA)):
        path = f"{folder}/{log}"
        before = materialize(date_files(spark, path, schema).select("event_date", F.col("files").alias("files_before")), "compaction")
        merge_batches(spark, path, schema)
        after = date_files(spark, path, schema).select(F.lit(log).alias("log"), "event_date", "rows", F.col("files").alias("files_after"))
        reports.append(after.join(F.broadcast(before), "event_date").select("log", "event_date", "rows", "files_before", "files_after"))
    return reports[0].union(reports[1])


FIRST_DAY_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("event_date", T.DateType())])


def first_day_load(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, table_path: str | None = None
) -> DataFrame:
    """Bring the table of users' first days up to date for the dates in ``[start, end]``; all when open.

    A date's partition holds the users who were active on it and not known from earlier dates, so a nightly run
    reads one day of the log. Dates may be loaded in any order and again: a user's first day is the earliest
    one that they stand under. Returns ``(user_id, first_day)`` of all users known so far.
    """
    path = table_path or job_folder(spark, "user_first_days", data_dir)
    ensure_table(spark, path, FIRST_DAY_SCHEMA, ["event_date"])
    table = read_table(spark, path, FIRST_DAY_SCHEMA)
    found = first_days(read_feed(spark, data_dir).where(in_days(F.col("time"), start, end)))
    if start is not None:
        found = found.join(table.where(F.col("event_date") < F.lit(start).cast("date")), "user_id", "left_anti")
    # Sorted by date, a task writes few partitions, however many dates there are.
    dated = found.select("user_id", F.col("first_day").alias("event_date")).repartitionByRange("event_date", "user_id")
    overwrite_partitions(dated, path, ["event_date"])
    return read_table(spark, path, FIRST_DAY_SCHEMA).groupBy("user_id").agg(F.min("event_date").alias("first_day"))


def _dimension_sql(day_filter: str) -> str:
    """Reference SQL (DuckDB dialect) of the dimension rows for the dates passing ``day_filter``."""
    return f"""
WITH f AS (
    SELECT CAST(time AS DATE) AS event_date, user_id, os, gender, age,
           count(*) FILTER (WHERE action = 'like') AS likes,
           count(*) FILTER (WHERE action = 'view') AS views
    FROM feed_actions WHERE {day_filter} GROUP BY ALL
), m AS (
    SELECT *, CAST(time AS DATE) AS event_date FROM message_actions WHERE {day_filter}
), sent AS (
    SELECT event_date, user_id, os, gender, age,
           count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM m GROUP BY ALL
), recv AS (
    SELECT event_date, receiver_id AS user_id,
           count(*) AS messages_received, count(DISTINCT user_id) AS users_received
    FROM m WHERE receiver_id IS NOT NULL GROUP BY ALL
), s AS (
    SELECT s.*, coalesce(messages_received, 0) AS messages_received,
           coalesce(users_received, 0) AS users_received
    FROM sent s LEFT JOIN recv r ON s.event_date = r.event_date AND s.user_id = r.user_id
), u AS (
    SELECT coalesce(f.event_date, s.event_date) AS event_date,
           coalesce(f.os, s.os) AS os, coalesce(f.gender, s.gender) AS gender, coalesce(f.age, s.age) AS age,
           coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
           coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
           coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
    FROM f FULL JOIN s
      ON f.event_date = s.event_date AND f.user_id = s.user_id AND f.os IS NOT DISTINCT FROM s.os
     AND f.gender IS NOT DISTINCT FROM s.gender AND f.age IS NOT DISTINCT FROM s.age
), sums AS (
    SELECT event_date, 'os' AS dimension, os AS dimension_value, * EXCLUDE (event_date, os, gender, age)
    FROM u WHERE os IS NOT NULL
    UNION ALL
    SELECT event_date, 'gender', CAST(gender AS VARCHAR), * EXCLUDE (event_date, os, gender, age)
    FROM u WHERE gender IS NOT NULL
    UNION ALL
    SELECT event_date, 'age', CAST(age AS VARCHAR), * EXCLUDE (event_date, os, gender, age)
    FROM u WHERE age IS NOT NULL
)
SELECT event_date, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM sums GROUP BY 1, 2, 3
"""


DAILY_DIMENSION_LOAD_SQL = _dimension_sql("CAST(time AS DATE) = DATE '2024-07-14'")

DIMENSION_LOAD_BACKFILL_SQL = _dimension_sql("TRUE")

LOG_INGEST_SQL = """
SELECT 'feed' AS log, CAST(time AS DATE) AS event_date, count(*) AS rows FROM feed_actions GROUP BY 2
UNION ALL
SELECT 'messages', CAST(time AS DATE), count(*) FROM message_actions GROUP BY 2
"""
