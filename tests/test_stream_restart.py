"""Streams that start together, and outputs that must not depend on where or how often a job runs."""

import os
import threading

from pyspark.sql import functions as F

from feedpulse.session import dataset_tag
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedpulse.sources.sinks import read_outbox, write_outbox
from feedpulse.streaming import jobs
from feedpulse.streaming.common import stream_paths


def test_bucket_and_alert_streams_run_at_the_same_time(spark, data_root):
    folder, found = os.path.join(data_root, "sf0.001"), {}

    def start(name):
        found[name] = getattr(jobs, name)(spark, folder).count()

    threads = [threading.Thread(target=start, args=(n,)) for n in ("stream_interval_metrics", "stream_alerts")]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    assert found["stream_interval_metrics"] > 0 and "stream_alerts" in found
    assert jobs.stream_alerts(spark, folder).count() == found["stream_alerts"]


def test_settings_do_not_depend_on_the_working_directory(tmp_path, monkeypatch):
    before = dataset_tag("/data", settings=("15 minutes", "4.0"))
    monkeypatch.chdir(tmp_path)
    assert dataset_tag("/data", settings=("15 minutes", "4.0")) == before


def test_rerun_without_texts_clears_the_earlier_ones(spark, tmp_path):
    texts = spark.createDataFrame([("ctr", "2024-07-01 10:00", "low")], "item string, ts string, text string")
    for rows, left in ((texts, 1), (texts.where(F.lit(False)), 0)):
        write_outbox(rows, str(tmp_path), "alert", "2024-07-01")
        write_outbox(texts, str(tmp_path), "alert", "2024-07-02")
        assert read_outbox(spark, str(tmp_path), "alert", "2024-07-01").count() == left
    assert read_outbox(spark, str(tmp_path), "alert").count() == 1


def test_late_rows_count_until_their_bucket_closes(spark, tmp_path):
    """Rows made up for the test: a late one before the boundary passes its bucket, and one after."""
    arrivals = [
        [(1, "2024-06-03 10:00"), (2, "2024-06-05 10:00")],
        [(3, "2024-06-03 10:05"), (4, "2024-06-09 10:15")],
        [(5, "2024-06-03 10:10"), (6, "2024-06-10 10:00")],
    ]
    folders = {"feed_path": str(tmp_path / "feed"), "messages_path": str(tmp_path / "messages")}
    for number, rows in enumerate(arrivals):
        sent = spark.createDataFrame(rows, "user_id long, at string").withColumn("time", F.col("at").cast("timestamp_ntz"))
        nothing = F.lit(None)
        feed = sent.select("user_id", nothing.cast("long").alias("post_id"), F.lit("view").alias("action"), "time", *[
            nothing.cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields[4:]
        ])
        feed.coalesce(1).write.mode("append").parquet(folders["feed_path"])
        messages = sent.select("user_id", F.lit(9).cast("long").alias("receiver_id"), "time", *[
            nothing.cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields[3:]
        ])
        messages.coalesce(1).write.mode("append").parquet(folders["messages_path"])
        found = jobs.stream_interval_metrics(spark, str(tmp_path), **folders)
        got = {str(row.ts): (row.feed_users, row.views, row.message_users, row.messages) for row in found.collect()}
        closed = {"2024-06-03 10:00:00": (2, 2, 2, 2), "2024-06-05 10:00:00": (1, 1, 1, 1)}
        assert got == (closed if number else {})
    # Users are counted from rows, not from state that a task holds for each of them.
    job = stream_paths(spark, "stream_interval_metrics", *folders.values(), settings=("15 minutes", "4 days"))[1]
    assert not [folder for folder, _, _ in os.walk(job.removeprefix("file:")) if os.path.basename(folder) == "state"]
