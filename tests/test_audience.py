"""Audiences and user lifecycles that are kept current, whatever order the log arrives in."""

import datetime as dt
import random

from pyspark.sql import functions as F

from feedpulse.operators import retention
from feedpulse.operators.audience import app_audience
from feedpulse.plans.loads import first_day_load
from feedpulse.sources.readers import read_feed
from feedpulse.sources.schemas import FEED_SCHEMA
from feedpulse.streaming.lifecycle import stream_user_lifecycle


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_lifecycle_stream_corrects_weeks_across_batches_and_restarts(spark, sample_dir, tmp_path):
    """Files arrive in random order, each with rows of all weeks; the job stops between two deliveries."""
    feed = read_feed(spark, sample_dir).withColumn("file", F.pmod(F.xxhash64("time", "post_id"), F.lit(6))).cache()
    folder = tmp_path / "feed"
    for delivery in ((3, 0), (5,), (1, 2, 4)):
        for number in delivery:
            feed.where(F.col("file") == number).drop("file").coalesce(1).write.mode("append").parquet(str(folder))
        found = stream_user_lifecycle(spark, sample_dir, str(folder), max_files_per_trigger=1)
        arrived = spark.read.schema(FEED_SCHEMA).parquet(str(folder))
        latest = arrived.agg(F.to_date(F.max("time"))).first()[0]
        assert rows_of(found) == rows_of(retention.weekly_lifecycle(arrived, latest))
    assert rows_of(stream_user_lifecycle(spark, sample_dir, str(folder))) == rows_of(found)
    feed.unpersist()


def test_rolling_audience_equals_sets_of_users(spark):
    draw, start = random.Random(6), dt.datetime(2024, 2, 20)
    logs = [[(draw.randint(1, 12), start + dt.timedelta(days=draw.choice([0, 1, 2, 3, 9, 10, 17, 30, 31, 45, 46, 60]))) for _ in range(40)] for _ in range(2)]
    logs[0].append((1, start))
    found = app_audience(*(spark.createDataFrame(log, "user_id long, time timestamp_ntz") for log in logs), week=7, month=28)
    rows = {r.date: r for r in found.collect()}
    active = {(user, time.date()) for log in logs for user, time in log}
    assert set(rows) == {day for _, day in active}
    for day, row in rows.items():
        for width, got in ((7, row.wau), (28, row.mau)):
            users = {u for u, d in active if 0 <= (day - d).days < width}
            assert got == (len(users) if (day - start.date()).days >= width - 1 else None)


def test_first_days_do_not_depend_on_the_order_of_loads(spark, sample_dir, tmp_path):
    whole = rows_of(first_day_load(spark, sample_dir, table_path=str(tmp_path / "whole")))
    parts = [("2024-07-01", "2024-07-20"), ("2024-06-03", "2024-06-30"), ("2024-07-21", "2024-08-25"), ("2024-06-20", "2024-07-05")]
    for start, end in parts:
        found = first_day_load(spark, sample_dir, start, end, str(tmp_path / "parts"))
    assert rows_of(found) == whole
