"""Time bucketing follows the wall clock whatever the session time zone is."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.columns import floor_minutes, floor_time, in_days, ntz
from feedpulse.streaming.common import utc_instant


@pytest.fixture
def nepal_time(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def test_buckets_and_instants_ignore_session_zone(nepal_time):
    spark = nepal_time
    t = dt.datetime(2024, 7, 22, 10, 44, 59, 999999)
    df = spark.createDataFrame([(t,)], "time timestamp_ntz")
    r = df.select(
        floor_minutes(F.col("time"), 15).alias("q"),
        floor_time(F.col("time"), "15 minutes").alias("w"),
        F.unix_micros(utc_instant(F.col("time"))).alias("micros"),
        in_days(F.col("time"), "2024-07-22", "2024-07-22").alias("inside"),
        (F.col("time") < ntz(dt.datetime(2024, 7, 22, 10, 45))).alias("before"),
    ).first()
    assert r.q == r.w == dt.datetime(2024, 7, 22, 10, 30)
    assert r.micros == int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    assert r.inside and r.before
