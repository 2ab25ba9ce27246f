"""Alert jobs: 15-minute metrics of both logs, bands, the daily alert run and history backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import anomaly as an
from feedpulse.session import job_folder, materialize
from feedpulse.sources.readers import read_feed, read_messages
from feedpulse.sources.sinks import write_outbox

SLICE = ("2024-07-22 00:00:00", "2024-07-23 00:00:00")


def interval_metrics(spark: SparkSession, data_dir: str, start: str = SLICE[0], end: str = SLICE[1]) -> DataFrame:
    """Feed and messenger activity per 15-minute bucket in ``[start, end)``."""
    return an.interval_metrics(read_feed(spark, data_dir), read_messages(spark, data_dir), start, end)


def iqr_bands(
    spark: SparkSession, data_dir: str, start: str = SLICE[0], end: str = SLICE[1], a: float = 4.0, n: int = 4
) -> DataFrame:
    """Rolling interquartile bands on every bucket of each of the six metrics."""
    series = an.to_long(an.interval_metrics(read_feed(spark, data_dir), read_messages(spark, data_dir), start, end))
    return an.iqr_bands(series, a, n).select("metric", "ts", "value", "q25", "q75", "iqr", "low", "up")


def _latest_flags(spark: SparkSession, data_dir: str, start: str, end: str, a: float, window: int) -> DataFrame:
    series = an.to_long(an.interval_metrics(read_feed(spark, data_dir), read_messages(spark, data_dir), start, end))
    # Six rows, computed once: the outbox write and the returned frame read the written rows.
    return materialize(an.detect_anomalies(series, a, window), "alerts")


def anomaly_alert_job(
    spark: SparkSession,
    data_dir: str,
    start: str = SLICE[0],
    end: str = SLICE[1],
    a: float = 4.0,
    window: int = 3,
    outbox_path: str | None = None,
) -> DataFrame:
    """Daily alert run: flag each metric whose latest bucket leaves its band; write alert texts."""
    flags = _latest_flags(spark, data_dir, start, end, a, window)
    texts = an.alert_texts(flags, only_alerts=True).select(F.col("metric").alias("item"), "ts", "text")
    write_outbox(texts, outbox_path or job_folder(spark, "outbox", data_dir), "anomaly_alert", start.replace(":", ""))
    return flags.select("metric", "ts", "value", "previous_value", "q25", "q75", "low", "up", "is_alert", "deviation")


def alert_digest_all_metrics(
    spark: SparkSession,
    data_dir: str,
    start: str = SLICE[0],
    end: str = SLICE[1],
    a: float = 4.0,
    window: int = 3,
    outbox_path: str | None = None,
) -> DataFrame:
    """The alert run as scheduled: one text per metric on every run, alerting or not."""
    flags = _latest_flags(spark, data_dir, start, end, a, window)
    digest = an.alert_texts(flags, only_alerts=False)
    write_outbox(
        digest.select(F.col("metric").alias("item"), "ts", "text"),
        outbox_path or job_folder(spark, "outbox", data_dir),
        "alert_digest",
        start.replace(":", ""),
    )
    return digest.select("metric", "value", "deviation", "is_alert", "text")


def anomaly_history(spark: SparkSession, data_dir: str, a: float = 4.0, window: int = 3) -> DataFrame:
    """Score every bucket of the whole log against the buckets before it, for all six metrics."""
    series = an.to_long(an.interval_metrics(read_feed(spark, data_dir), read_messages(spark, data_dir)))
    return an.score_history(series, a, window).select("metric", "ts", "value", "low", "up", "is_alert")


def anomaly_history_hourly(spark: SparkSession, data_dir: str, a: float = 4.0, window: int = 3) -> DataFrame:
    """Score every hour of the whole log, with the band multiplier at which each alert would stop."""
    hourly = an.interval_metrics(read_feed(spark, data_dir), read_messages(spark, data_dir), width="1 hour")
    return an.alert_multipliers(an.to_long(hourly), a, window)


# Reference SQL (DuckDB dialect) for the tests.

def _interval_sql(where: str, width: str = "15 MINUTE") -> str:
    return f"""
WITH f AS (
    SELECT time_bucket(INTERVAL {width}, time) AS ts, count(DISTINCT user_id) AS feed_users,
           count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions WHERE {where} GROUP BY 1
), m AS (
    SELECT time_bucket(INTERVAL {width}, time) AS ts, count(DISTINCT user_id) AS message_users,
           count(*) AS messages
    FROM message_actions WHERE {where} GROUP BY 1
)
SELECT coalesce(f.ts, m.ts) AS ts, strftime(coalesce(f.ts, m.ts), '%H:%M') AS hm,
       CAST(coalesce(f.ts, m.ts) AS DATE) AS date, feed_users, views, likes,
       CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr, message_users, messages
FROM f FULL JOIN m ON f.ts = m.ts
"""


_SLICE_WHERE = "time >= TIMESTAMP '2024-07-22 00:00:00' AND time < TIMESTAMP '2024-07-23 00:00:00'"

INTERVAL_METRICS_SQL = _interval_sql(_SLICE_WHERE)


def _long_sql(where: str, width: str = "15 MINUTE") -> str:
    return f"""
WITH i AS ({_interval_sql(where, width)})
SELECT 'feed_users' AS metric, ts, CAST(feed_users AS DOUBLE) AS value FROM i
UNION ALL SELECT 'views', ts, CAST(views AS DOUBLE) FROM i
UNION ALL SELECT 'likes', ts, CAST(likes AS DOUBLE) FROM i
UNION ALL SELECT 'ctr', ts, ctr FROM i
UNION ALL SELECT 'message_users', ts, CAST(message_users AS DOUBLE) FROM i
UNION ALL SELECT 'messages', ts, CAST(messages AS DOUBLE) FROM i
"""


IQR_BANDS_SQL = f"""
WITH s AS ({_long_sql(_SLICE_WHERE)}), p AS (
    SELECT *, lag(value) OVER (PARTITION BY metric ORDER BY ts) AS prev FROM s
), q AS (
    SELECT metric, ts, value,
           quantile_cont(prev, 0.25) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS q25,
           quantile_cont(prev, 0.75) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS q75
    FROM p
)
SELECT metric, ts, value, q25, q75, q75 - q25 AS iqr, q25 - 4 * (q75 - q25) AS low, q75 + 4 * (q75 - q25) AS up
FROM q
"""


def _history_sql(where: str) -> str:
    return f"""
WITH s AS ({_long_sql(where)}), q AS (
    SELECT metric, ts, value,
           lag(value) OVER (PARTITION BY metric ORDER BY ts) AS previous_value,
           quantile_cont(value, 0.25) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS q25,
           quantile_cont(value, 0.75) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS q75
    FROM s
)
SELECT metric, ts, value, previous_value, q25, q75, q25 - 4 * (q75 - q25) AS low, q75 + 4 * (q75 - q25) AS up,
       coalesce(value < q25 - 4 * (q75 - q25) OR value > q75 + 4 * (q75 - q25), false) AS is_alert,
       row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS rn
FROM q
"""


ANOMALY_HISTORY_SQL = f"""
SELECT metric, ts, value, low, up, is_alert FROM ({_history_sql('TRUE')})
"""

ANOMALY_ALERT_JOB_SQL = f"""
SELECT metric, ts, value, previous_value, q25, q75, low, up, is_alert,
       CASE WHEN previous_value = 0 THEN NULL ELSE abs(1 - value / previous_value) END AS deviation
FROM ({_history_sql(_SLICE_WHERE)}) WHERE rn = 1
"""

ANOMALY_HISTORY_HOURLY_SQL = f"""
WITH s AS ({_long_sql('TRUE', '1 HOUR')}), q AS (
    SELECT *, quantile_cont(value, 0.25) OVER w AS q25, quantile_cont(value, 0.75) OVER w AS q75
    FROM s WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), d AS (
    SELECT *, CASE WHEN q75 - q25 > 1e-12 * q75 THEN q75 - q25 ELSE 0 END AS iqr,
           CASE WHEN abs(value - q25) > 1e-12 * greatest(value, q25) THEN q25 - value ELSE 0 END AS under,
           CASE WHEN abs(value - q75) > 1e-12 * greatest(value, q75) THEN value - q75 ELSE 0 END AS over_
    FROM q
)
SELECT metric, ts, value, q25 - 4 * (q75 - q25) AS low, q75 + 4 * (q75 - q25) AS up,
       coalesce(greatest(under, over_) - 4 * iqr > 1e-12 * value, FALSE) AS is_alert,
       CASE WHEN iqr > 0 AND value IS NOT NULL THEN greatest(0, under, over_) / iqr END AS multiplier
FROM d
"""
