"""Interval metrics and interquartile-band anomaly detection.

A metric series has one row per time bucket, so its length is bounded by the time span and the
bucket width, not by the number of events. Windows over a series are partitioned by metric (and
any extra keys) and ordered by time; events are reduced to buckets before any window runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_likes, count_views, floor_time, in_span, ratio

INTERVAL_METRICS = ["feed_users", "views", "likes", "ctr", "message_users", "messages"]


def interval_metrics(
    feed: DataFrame, messages: DataFrame, start=None, end=None, width: str = "15 minutes"
) -> DataFrame:
    """Per bucket with rows in either log: feed users, views, likes, ctr, senders and messages.

    Metrics of a log without rows in a bucket are null, not zero.
    """
    if start is not None and end is not None:
        feed = feed.where(in_span(F.col("time"), start, end))
        messages = messages.where(in_span(F.col("time"), start, end))
    f = feed.groupBy(floor_time(F.col("time"), width).alias("ts")).agg(
        F.count_distinct("user_id").alias("feed_users"),
        count_views().alias("views"),
        count_likes().alias("likes"),
    ).withColumn("ctr", ratio(F.col("likes"), F.col("views")))
    m = messages.groupBy(floor_time(F.col("time"), width).alias("ts")).agg(
        F.count_distinct("user_id").alias("message_users"),
        F.count(F.lit(1)).alias("messages"),
    )
    return f.join(m, "ts", "full").select(
        "ts",
        F.date_format("ts", "HH:mm").alias("hm"),
        F.to_date("ts").alias("date"),
        *INTERVAL_METRICS,
    )


def to_long(wide: DataFrame, metrics: Sequence[str] = INTERVAL_METRICS, time_col: str = "ts") -> DataFrame:
    """``(metric, ts, value)`` rows, value as double, nulls kept."""
    return wide.unpivot([time_col], [F.col(m).cast("double").alias(m) for m in metrics], "metric", "value")


def _bands(q25: Column, q75: Column, a: float) -> list[Column]:
    iqr = q75 - q25
    return [
        q25.alias("q25"),
        q75.alias("q75"),
        iqr.alias("iqr"),
        (q25 - F.lit(a) * iqr).alias("low"),
        (q75 + F.lit(a) * iqr).alias("up"),
    ]


def iqr_bands(series: DataFrame, a: float = 4.0, n: int = 4, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Bands drawn around a series: quartiles of the previous values in a centred window of ``n``.

    Row ``i`` uses the values before it inside a centred window of ``n`` rows over the
    previous-value series, i.e. values ``i - n//2 - 1 .. i + (n - 1)//2 - 1``, truncated at both
    ends of the series; the last row therefore sees only rows before it. Quartiles interpolate
    linearly between order statistics and skip nulls.
    """
    order = Window.partitionBy(*keys).orderBy("ts")
    frame = order.rowsBetween(-(n // 2), (n - 1) // 2)
    prev = series.withColumn("_prev", F.lag("value").over(order))
    q25 = F.percentile("_prev", 0.25).over(frame)
    q75 = F.percentile("_prev", 0.75).over(frame)
    return prev.select(*keys, "ts", "value", *_bands(q25, q75, a))


def score_history(series: DataFrame, a: float = 4.0, window: int = 3, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Score every bucket against the non-null values of the ``window`` buckets before it."""
    frame = Window.partitionBy(*keys).orderBy("ts").rowsBetween(-window, -1)
    q25 = F.percentile("value", 0.25).over(frame)
    q75 = F.percentile("value", 0.75).over(frame)
    scored = series.select(*keys, "ts", "value", *_bands(q25, q75, a))
    return scored.withColumn("is_alert", is_outside(F.col("value"), F.col("low"), F.col("up")))


def alert_multipliers(series: DataFrame, a: float = 4.0, window: int = 3, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Score every bucket and give the smallest band ``multiplier`` at which it raises no alert.

    The multiplier is null where the quartiles are equal or missing. Differences of the size of
    rounding errors count as none.
    """

    def above(x: Column, y: Column) -> Column:
        return F.when(F.abs(x - y) <= F.greatest(F.abs(x), F.abs(y)) * 1e-12, 0.0).otherwise(x - y)

    value, q25, q75 = F.col("value"), F.col("q25"), F.col("q75")
    iqr = above(q75, q25)
    excess = F.greatest(F.lit(0.0), above(q25, value), above(value, q75))
    alert = (above(value, F.col("up")) > 0) | (above(F.col("low"), value) > 0)
    return score_history(series, a, window, keys).select(
        *keys, "ts", "value", "low", "up",
        F.coalesce(alert, F.lit(False)).alias("is_alert"),
        F.when(value.isNotNull() & (iqr > 0), excess / iqr).alias("multiplier"),
    )


def is_outside(value: Column, low: Column, up: Column) -> Column:
    """True when ``value`` is strictly outside ``[low, up]``; false when any of them is null."""
    return F.coalesce((value < low) | (value > up), F.lit(False))


def deviation(value: Column, previous: Column) -> Column:
    """``abs(1 - value / previous)``; null when the previous value is zero or null."""
    return F.abs(F.lit(1.0) - ratio(value, previous))


def detect_anomalies(series: DataFrame, a: float = 4.0, window: int = 3, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """For the latest bucket of each series: value, previous value, band from the ``window``
    buckets before it, ``is_alert`` and relative change from the previous bucket."""
    order = Window.partitionBy(*keys).orderBy("ts")
    scored = score_history(series, a, window, keys).withColumn("previous_value", F.lag("value").over(order))
    latest = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    return (
        scored.withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
        .select(
            *keys,
            "ts",
            "value",
            "previous_value",
            "q25",
            "q75",
            "low",
            "up",
            "is_alert",
            deviation(F.col("value"), F.col("previous_value")).alias("deviation"),
        )
    )


def alert_texts(flags: DataFrame, only_alerts: bool = True) -> DataFrame:
    """One text per metric: its name, value to two places and change from the previous bucket."""
    rows = flags.where(F.col("is_alert")) if only_alerts else flags
    pct = F.format_string("%.2f%%", F.col("deviation") * 100)
    text = F.concat(
        F.lit("Metric "),
        F.col("metric"),
        F.lit(": value "),
        F.coalesce(F.format_string("%.2f", F.col("value")), F.lit("n/a")),
        F.lit(", change from previous bucket "),
        F.coalesce(pct, F.lit("n/a")),
        F.when(F.col("is_alert"), F.lit(" -- outside its normal band")).otherwise(F.lit("")),
    )
    return rows.withColumn("text", text)
