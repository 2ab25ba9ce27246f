"""Merging small files: nothing is lost or doubled, whenever it stops."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedpulse.plans.loads import log_compaction
from feedpulse.sources import batches
from feedpulse.sources.readers import read_feed, read_messages
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA


def land(rows, path, first, last):
    dealt = rows.withColumns({"event_date": F.to_date("time"), "batch": F.pmod(F.xxhash64("time", "user_id"), F.lit(6))})
    for number in range(first, last):
        batches.append_batch(dealt.where(F.col("batch") == number).drop("batch"), path, number)


def content(df, schema=FEED_SCHEMA):
    return Counter(map(tuple, df.select(*schema.names).collect()))


class Stopped(Exception):
    pass


def test_merging_survives_stops_and_takes_later_batches(spark, data_root, tmp_path, monkeypatch):
    path, feed = str(tmp_path / "feed"), read_feed(spark, f"{data_root}/odd")
    feed = feed.where(F.to_date("time") < F.lit("2024-06-20").cast("date"))
    land(feed, path, 0, 4)
    part = content(feed.where(F.pmod(F.xxhash64("time", "user_id"), F.lit(6)) < 4))
    files = {r.event_date: r.files for r in batches.date_files(spark, path, FEED_SCHEMA).collect()}
    assert max(files.values()) == 4

    # Stop before, while and after the merged files are written; the new version is what comes last.
    write = batches.overwrite_partitions

    def half(df, path, by):
        write(df.where(F.dayofmonth("event_date") % 2 == 0), path, by)
        raise Stopped

    def whole(df, path, by):
        write(df, path, by)
        raise Stopped

    for stop in (half, whole):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(batches, "overwrite_partitions", stop)
            batches.merge_batches(spark, path, FEED_SCHEMA)
        assert content(batches.read_batches(spark, path, FEED_SCHEMA)) == part
        assert batches.latest_version(spark, path)[0] == 0

    old_reader = batches.read_batches(spark, path, FEED_SCHEMA)
    assert batches.merge_batches(spark, path, FEED_SCHEMA) == sum(n > 1 for n in files.values())
    assert {r.files for r in batches.date_files(spark, path, FEED_SCHEMA).collect()} == {1}
    assert content(batches.read_batches(spark, path, FEED_SCHEMA)) == content(old_reader) == part
    first = batches.latest_version(spark, path)[0]
    assert batches.merge_batches(spark, path, FEED_SCHEMA) == 0 and batches.latest_version(spark, path)[0] == first

    land(feed, path, 4, 6)
    assert content(batches.read_batches(spark, path, FEED_SCHEMA)) == content(feed)
    assert batches.merge_batches(spark, path, FEED_SCHEMA) > 0
    assert content(batches.read_batches(spark, path, FEED_SCHEMA)) == content(feed)
    assert {r.files for r in batches.date_files(spark, path, FEED_SCHEMA).collect()} == {1}
    unused = {r.folder for r in batches.superseded_folders(spark, path).collect()}
    assert "batches/event_date=2024-06-10/batch_id=0" in unused and f"merged/event_date=2024-06-10/version={first}" in unused
    assert f"merged/event_date=2024-06-10/version={batches.latest_version(spark, path)[0]}" not in unused


def test_large_dates_keep_several_files(spark, sample_dir, tmp_path):
    path, feed = str(tmp_path / "feed"), read_feed(spark, sample_dir).where(F.to_date("time") == F.lit("2024-07-24").cast("date"))
    land(feed, path, 0, 6)
    before = batches.date_files(spark, path, FEED_SCHEMA).first()
    assert batches.merge_batches(spark, path, FEED_SCHEMA, file_bytes=before.bytes // 3) == 1
    assert batches.date_files(spark, path, FEED_SCHEMA).first().files == 3
    assert content(batches.read_batches(spark, path, FEED_SCHEMA)) == content(feed)


def test_compaction_reports_both_logs(spark, data_root, tmp_path):
    logs = {"feed": (read_feed(spark, f"{data_root}/sf0.001"), FEED_SCHEMA), "messages": (read_messages(spark, f"{data_root}/sf0.001"), MESSAGE_SCHEMA)}
    for log, (rows, _) in logs.items():
        land(rows, f"{tmp_path}/{log}", 0, 6)
    found = log_compaction(spark, str(tmp_path)).collect()
    for log, (rows, schema) in logs.items():
        counts = dict(rows.groupBy(F.to_date("time")).count().collect())
        assert {r.event_date: r.rows for r in found if r.log == log} == counts
        assert content(batches.read_batches(spark, f"{tmp_path}/{log}", schema), schema) == content(rows, schema)
    assert all(r.files_after == 1 <= r.files_before <= 6 for r in found)


def test_gathered_dates_land_in_the_files_that_their_size_needs(spark, tmp_path):
    path = str(tmp_path / "feed")
    # Made-up rows: one large date and two small ones, in tasks that hold some of each.
    day = F.when(F.col("id") < 900, "2024-07-01").when(F.col("id") < 950, "2024-07-02").otherwise("2024-07-03").cast("date")
    made = {"user_id": F.pmod("id", F.lit(50)), "time": day.cast("timestamp_ntz"), "event_date": day}
    rows = spark.range(1000).select("*", *[c.alias(n) for n, c in made.items()]).repartition(8)
    rows = rows.select(*[F.col(f.name) if f.name in made else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA], "event_date")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream; else such small pieces are put together
    try:
        batches.append_batch(batches.gather_dates(rows, "user_id", file_rows=400), path, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    files = {r.event_date.day: (r.rows, r.files) for r in batches.date_files(spark, path, FEED_SCHEMA).collect()}
    assert files[2] == files[3] == (50, 1)
    assert files[1][0] == 900 and 1 < files[1][1] <= 3
    landed = spark.read.parquet(f"{path}/batches").where(F.col("event_date") == "2024-07-01")
    assert landed.groupBy("user_id").agg(F.count_distinct("_metadata.file_path").alias("files")).where("files > 1").isEmpty()
    assert content(batches.read_batches(spark, path, FEED_SCHEMA)) == content(rows)
