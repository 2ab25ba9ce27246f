"""Streaming jobs over the feed and message logs read as file streams.

* ``stream_interval_metrics`` -- 15-minute metrics of both logs, each bucket appended once it
  closes (a lateness allowance after its end in event time).
* ``stream_alerts`` -- scores the closed buckets of that stream against the buckets before them
  and writes alerts once per micro-batch.
* ``stream_daily_load`` -- keeps the per-dimension daily table current by recomputing whole
  dates that received rows.
* ``stream_daily_kpi`` -- exact daily users, views, likes and ctr kept current.
* ``stream_approx_dau`` -- sketch-based daily users in constant state per date.

Every job runs until it has caught up with the available input and stops; run it on a schedule
or with a processing-time trigger. Restarts resume from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import count_likes, count_views, floor_minutes, ntz, ratio, width_minutes
from feedpulse.operators.anomaly import interval_metrics, score_history, to_long
from feedpulse.plans.loads import DIMENSION_COLUMNS, dimension_rows
from feedpulse.session import table_path
from feedpulse.sources.batches import append_batch, batch_dates, gather_dates, merge_batches, read_batches
from feedpulse.sources.readers import stream_feed, stream_messages
from feedpulse.sources.schemas import DIMENSION_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA
from feedpulse.sources.sinks import ensure_table, overwrite_partitions, read_table
from feedpulse.streaming.common import batch_writer, run_until_caught_up, stream_paths

BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("feed_users", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("message_users", T.LongType()),
        T.StructField("messages", T.LongType()),
    ]
)

CLOSED_SCHEMA = T.StructType([*BUCKET_SCHEMA.fields, T.StructField("batch_id", T.LongType())])

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("log", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("up", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

KPI_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("dau", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
    ]
)

APPROX_DAU_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("dau_approx", T.LongType()),
    ]
)


def _sources(data_dir: str, feed_path: str | None, messages_path: str | None) -> tuple[str, str]:
    return (feed_path or table_path(data_dir, "feed_actions"), messages_path or table_path(data_dir, "message_actions"))


# -- 15-minute buckets ---------------------------------------------------------------------------


def _run_interval_stream(
    spark: SparkSession, feed_src: str, msg_src: str, width: str, lateness: str, max_files: int | None, job: str
) -> str:
    """Run the bucket stream of ``job``; each job has its own, so that jobs can run at the same time.

    Micro-batches land their rows by date. Buckets that end ``lateness`` before the latest event time landed are closed:
    they are computed from whole rows and appended once, so distinct users are exact and no task holds state for
    each user. A batch closes what the batches before it made due, and the end of the run what the last one did. Rows of a
    bucket that is closed come too late and count nowhere.
    """
    checkpoint, out = stream_paths(spark, job, feed_src, msg_src, settings=(width, lateness))
    landed, buckets, minutes = f"{out}/landed_rows", f"{out}/closed_buckets", width_minutes(width)
    ensure_table(spark, landed, LANDED_SCHEMA, ["event_date", "batch_id"])
    ensure_table(spark, buckets, CLOSED_SCHEMA, ["batch_id"])

    def due() -> tuple[DataFrame, dt.datetime | None, int]:
        """Landed rows that are not in closed buckets, the end of the buckets that are due, and the next free number."""
        last, number = read_table(spark, buckets, CLOSED_SCHEMA).agg(F.max("ts"), F.max("batch_id")).first()
        rows = read_table(spark, landed, LANDED_SCHEMA)
        if last is not None:
            start = last + dt.timedelta(minutes=minutes)
            rows = rows.where((F.col("event_date") >= F.lit(start.date())) & (F.col("time") >= ntz(start)))
        end = rows.agg(floor_minutes(F.max("time") - F.expr(f"INTERVAL '{lateness}'"), minutes)).first()[0]
        return rows, end, 0 if number is None else number + 1

    def close(end: dt.datetime | None) -> None:
        rows, _, number = due()
        if end is None:
            return
        rows = rows.where((F.col("event_date") <= F.lit(end.date())) & (F.col("time") < ntz(end)))
        closed = interval_metrics(rows.where("log = 'feed'"), rows.where("log = 'messages'"), width=width)
        numbered = closed.select(*BUCKET_SCHEMA.names, F.lit(number).cast("long").alias("batch_id"))
        # One row per bucket; in a single file they appear all at once.
        overwrite_partitions(numbered.repartition(1), buckets, ["batch_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        end = due()[1]
        dated = batch.withColumns({"event_date": F.to_date("time"), "batch_id": F.lit(batch_id).cast("long")})
        overwrite_partitions(dated, landed, ["event_date", "batch_id"])
        close(end)

    columns = ["log", "user_id", "time", "action"]
    feed = stream_feed(spark, feed_src, max_files).withColumn("log", F.lit("feed"))
    messages = stream_messages(spark, msg_src, max_files).withColumns({"log": F.lit("messages"), "action": F.lit(None).cast("string")})
    both = feed.select(*columns).union(messages.select(*columns))
    run_until_caught_up(both.writeStream.foreachBatch(batch_writer(handle)), f"{checkpoint}/closed_buckets")
    close(due()[1])
    return buckets


def stream_interval_metrics(
    spark: SparkSession,
    data_dir: str,
    feed_path: str | None = None,
    messages_path: str | None = None,
    width: str = "15 minutes",
    lateness: str = "4 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the bucket stream until caught up; return every bucket emitted so far."""
    feed_src, msg_src = _sources(data_dir, feed_path, messages_path)
    sink = _run_interval_stream(spark, feed_src, msg_src, width, lateness, max_files_per_trigger, "stream_interval_metrics")
    return read_table(spark, sink, CLOSED_SCHEMA).select(*BUCKET_SCHEMA.names)


# -- alerts on closed buckets -------------------------------------------------------------------


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    feed_path: str | None = None,
    messages_path: str | None = None,
    a: float = 4.0,
    window: int = 3,
    width: str = "15 minutes",
    lateness: str = "4 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score each closed bucket of the bucket stream against the ``window`` buckets before it.

    The alert query reads the closed buckets as a stream. Each micro-batch records its
    buckets in a history table and its alerts in an alert table, both in a partition named by
    the batch id, so a replayed batch overwrites its own rows instead of adding new ones.
    """
    feed_src, msg_src = _sources(data_dir, feed_path, messages_path)
    sink = _run_interval_stream(spark, feed_src, msg_src, width, lateness, max_files_per_trigger, "stream_alert_buckets")
    checkpoint, out = stream_paths(spark, "closed_bucket_alerts", feed_src, msg_src, settings=(width, lateness, str(a), str(window)))
    history, alerts = f"{out}/history", f"{out}/alerts"
    ensure_table(spark, alerts, ALERT_SCHEMA, ["batch_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), history, ["batch_id"])
        # The earliest new bucket, as a wall-clock literal (independent of the session zone).
        first_ts = ntz(batch.agg(F.min("ts")).first()[0])
        earlier = (
            read_table(spark, history, CLOSED_SCHEMA)
            .where(F.col("ts") < first_ts)
            .orderBy(F.col("ts").desc())
            .limit(window)
            .drop("batch_id")
        )
        scored = score_history(to_long(earlier.unionByName(batch)), a, window)
        found = scored.where(F.col("is_alert") & (F.col("ts") >= first_ts)).select(
            "metric", "ts", "value", "low", "up", F.lit(batch_id).cast("long").alias("batch_id")
        )
        overwrite_partitions(found, alerts, ["batch_id"])
        batch.unpersist()

    source = spark.readStream.schema(CLOSED_SCHEMA).parquet(sink).select(*BUCKET_SCHEMA.names)
    run_until_caught_up(source.writeStream.foreachBatch(batch_writer(handle)), f"{checkpoint}/alerts")
    return read_table(spark, alerts, ALERT_SCHEMA).select("metric", "ts", "value", "low", "up")


# -- the dimension table, recomputed per touched date -------------------------------------------


def stream_daily_load(
    spark: SparkSession,
    data_dir: str,
    feed_path: str | None = None,
    messages_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the dimension table current from both logs read as streams.

    Each micro-batch lands its raw rows (replaced on replay), then recomputes every date it touched from all rows
    landed for that date, and replaces those date partitions of the dimension table. Distinct partner counts are
    not additive across batches, hence the recompute of whole dates rather than an incremental merge. Once the
    stream has caught up, the files of its batches are merged, so that a date never has more than one run's
    small files to read again. A batch lands with few files per date, so what one batch brought needs no merge.
    """
    feed_src, msg_src = _sources(data_dir, feed_path, messages_path)
    checkpoint, out = stream_paths(spark, "stream_daily_load", feed_src, msg_src)
    table = f"{out}/dimension_metrics"
    logs = {"feed": (f"{out}/landed_feed", FEED_SCHEMA), "messages": (f"{out}/landed_messages", MESSAGE_SCHEMA)}
    ensure_table(spark, table, DIMENSION_SCHEMA, ["event_date"])

    feed_s = stream_feed(spark, feed_src, max_files_per_trigger).withColumn("log", F.lit("feed"))
    msg_s = stream_messages(spark, msg_src, max_files_per_trigger).withColumn("log", F.lit("messages"))
    both = feed_s.unionByName(msg_s, allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("event_date", F.to_date("time"))
        for log, (path, schema) in logs.items():
            rows = batch.where(F.col("log") == log).select(*schema.names, "event_date")
            append_batch(gather_dates(rows, "user_id"), path, batch_id)
        # All else reads what has landed. Dates are few: the tables are partitioned by them.
        own = [batch_dates(spark, path, batch_id) for path, _ in logs.values()]
        touched = F.broadcast(own[0].union(own[1]).distinct())
        feed, messages = (
            read_batches(spark, path, schema).join(touched, "event_date", "left_semi").select(*schema.names) for path, schema in logs.values()
        )
        overwrite_partitions(dimension_rows(feed, messages), table, ["event_date"])

    run_until_caught_up(both.writeStream.foreachBatch(batch_writer(handle)), f"{checkpoint}/load")
    for path, schema in logs.values():
        merge_batches(spark, path, schema)
    return read_table(spark, table, DIMENSION_SCHEMA).select(*DIMENSION_COLUMNS)


# -- daily KPIs ---------------------------------------------------------------------------------


def stream_daily_kpi(
    spark: SparkSession, data_dir: str, feed_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Exact daily users, views, likes and ctr kept current from the feed stream.

    Each micro-batch stores its per-(date, user) counts in a partials table (partition per date
    and batch id, replaced on replay), then recomputes the touched dates from the partials: users
    are regrouped across batches, so a user active in several batches counts once. Partials hold
    one row per user, date and batch, far fewer than the raw rows.
    """
    feed_src = feed_path or table_path(data_dir, "feed_actions")
    checkpoint, out = stream_paths(spark, "stream_daily_kpi", feed_src)
    partials, result = f"{out}/user_day_partials", f"{out}/daily_kpi"
    partial_schema = T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("views", T.LongType()),
            T.StructField("likes", T.LongType()),
            T.StructField("event_date", T.DateType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    result_schema = T.StructType([*[f for f in KPI_SCHEMA.fields if f.name != "date"], T.StructField("date", T.DateType())])
    ensure_table(spark, partials, partial_schema, ["event_date", "batch_id"])
    ensure_table(spark, result, result_schema, ["date"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Range partitioning keeps each date in a few contiguous partitions, so a batch spanning
        # many dates writes about (partitions + dates) files rather than partitions x dates.
        part = (
            batch.groupBy(F.to_date("time").alias("event_date"), "user_id")
            .agg(count_views().alias("views"), count_likes().alias("likes"))
            .repartitionByRange("event_date", "user_id")
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .persist()
        )
        overwrite_partitions(part, partials, ["event_date", "batch_id"])
        touched = part.select("event_date").distinct()
        earlier = (
            read_table(spark, partials, partial_schema)
            .where(F.col("batch_id") < batch_id)
            .join(F.broadcast(touched), "event_date", "left_semi")
        )
        rows = part.unionByName(earlier.select(*part.columns))
        per_user = rows.groupBy("event_date", "user_id").agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
        daily = per_user.groupBy(F.col("event_date").alias("date")).agg(
            F.count(F.lit(1)).alias("dau"),
            F.sum("views").cast("long").alias("views"),
            F.sum("likes").cast("long").alias("likes"),
        ).withColumn("ctr", ratio(F.col("likes"), F.col("views")))
        overwrite_partitions(daily, result, ["date"])
        part.unpersist()

    feed_s = stream_feed(spark, feed_src, max_files_per_trigger)
    run_until_caught_up(feed_s.writeStream.foreachBatch(batch_writer(handle)), f"{checkpoint}/kpi")
    return read_table(spark, result, result_schema).select("date", "dau", "views", "likes", "ctr")


def stream_approx_dau(
    spark: SparkSession,
    data_dir: str,
    feed_path: str | None = None,
    lg_k: int = 16,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily rows and sketch-estimated daily users from the feed stream.

    Streaming state is one row count and one HLL sketch (at most ``2^lg_k`` bytes) per date;
    updated dates are written to the result table, replacing their previous estimate.
    """
    feed_src = feed_path or table_path(data_dir, "feed_actions")
    checkpoint, out = stream_paths(spark, "stream_approx_dau", feed_src, settings=(str(lg_k),))
    result = f"{out}/approx_dau"
    result_schema = T.StructType([*[f for f in APPROX_DAU_SCHEMA.fields if f.name != "date"], T.StructField("date", T.DateType())])
    ensure_table(spark, result, result_schema, ["date"])
    agg = stream_feed(spark, feed_src, max_files_per_trigger).groupBy(F.to_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("user_id", lg_k).alias("sketch")
    )
    estimates = agg.select("date", "rows", F.hll_sketch_estimate("sketch").alias("dau_approx"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch, result, ["date"])

    run_until_caught_up(
        estimates.writeStream.outputMode("update").foreachBatch(batch_writer(handle)), f"{checkpoint}/dau"
    )
    return read_table(spark, result, result_schema).select("date", "rows", "dau_approx")
