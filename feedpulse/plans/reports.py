"""Daily metric jobs: per-user counters, daily and hourly series, the KPI report and log checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date
from feedpulse.operators import metrics as m
from feedpulse.operators.audience import app_audience
from feedpulse.operators import stretches
from feedpulse.operators.quality import log_quality
from feedpulse.session import job_folder, materialize
from feedpulse.sources.readers import read_experiments, read_feed, read_messages
from feedpulse.sources.sinks import write_outbox

DEFAULT_LOAD_DAY = "2024-07-14"
DEFAULT_REPORT_RUN = "2024-07-29"


def user_feed_daily(spark: SparkSession, data_dir: str, day: str = DEFAULT_LOAD_DAY) -> DataFrame:
    """Likes and views per user and day for ``day``, keyed by the logged demographics."""
    return m.user_feed_daily(read_feed(spark, data_dir), day, day)


def user_message_daily(spark: SparkSession, data_dir: str, day: str = DEFAULT_LOAD_DAY) -> DataFrame:
    """Messages and partners sent and received per sending user on ``day``."""
    return m.user_message_daily(read_messages(spark, data_dir), day, day)


def user_activity_daily(spark: SparkSession, data_dir: str, day: str = DEFAULT_LOAD_DAY) -> DataFrame:
    """Feed and messenger counters on one zero-filled row per user-day key for ``day``."""
    feed = m.user_feed_daily(read_feed(spark, data_dir), day, day)
    msgs = m.user_message_daily(read_messages(spark, data_dir), day, day)
    return m.user_activity_daily(feed, msgs)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed series over the whole log."""
    return m.daily_metrics(read_feed(spark, data_dir))


def daily_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users, views, likes and CTR per os and acquisition source."""
    return m.daily_segment_metrics(read_feed(spark, data_dir), ("os", "source")).select(
        "date", "os", "source", "dau", "views", "likes", "ctr"
    )


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly actions and distinct users over the whole log."""
    return m.hourly_activity(read_feed(spark, data_dir))


def _report_period(run_date: str, days: int) -> tuple[dt.date, dt.date]:
    end = as_date(run_date) - dt.timedelta(days=1)
    return end - dt.timedelta(days=days - 1), end


def daily_kpi_report(
    spark: SparkSession,
    data_dir: str,
    run_date: str = DEFAULT_REPORT_RUN,
    days: int = 7,
    outbox_path: str | None = None,
) -> DataFrame:
    """Morning report: dau, views, likes and ctr for the ``days`` days ending the day before
    ``run_date``, plus one summary text for the latest day present, written to the outbox."""
    start, end = _report_period(run_date, days)
    report = m.daily_kpis(read_feed(spark, data_dir), start, end).select("date", "dau", "views", "likes", "ctr")
    # Computed once: the outbox text and the returned rows both read the written report.
    report = materialize(report, "kpi_report")
    latest = report.orderBy(F.col("date").desc()).limit(1)
    text = latest.select(
        F.date_format("date", "dd.MM.yyyy").alias("item"),
        F.col("date").cast("timestamp_ntz").alias("ts"),
        F.format_string(
            "Feed report for %s: DAU %d, views %d, likes %d, CTR %s",
            F.date_format("date", "dd.MM.yyyy"),
            F.col("dau"),
            F.col("views"),
            F.col("likes"),
            F.coalesce(F.format_number(F.col("ctr") * 100, 2), F.lit("n/a")),
        ).alias("text"),
    )
    path = outbox_path or job_folder(spark, "outbox", data_dir)
    write_outbox(text, path, "kpi_report", str(as_date(run_date)))
    return report


def app_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users of feed, messenger or both, weekly and monthly audience, and how often monthly users come."""
    return app_audience(read_feed(spark, data_dir), read_messages(spark, data_dir))


def session_report(spark: SparkSession, data_dir: str, pause: int = 30) -> DataFrame:
    """Daily sessions over feed and messenger, their length, and the most open at once, which the servers must carry."""
    sessions = stretches.activity_stretches(read_feed(spark, data_dir), read_messages(spark, data_dir), pause)
    return stretches.session_days(materialize(sessions, "sessions"))


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts active around the clock for a week or more, their weight in the feed and the experiments they distort."""
    logs = read_feed(spark, data_dir), read_messages(spark, data_dir)
    return stretches.automated_accounts(*logs, read_experiments(spark, data_dir))


def kpi_metric_series(
    spark: SparkSession, data_dir: str, start: str = "2024-07-22", end: str = "2024-07-28"
) -> DataFrame:
    """Report KPIs as long rows (metric, date, label dd.MM, value) for line charts."""
    daily = m.daily_kpis(read_feed(spark, data_dir), start, end)
    return m.metric_series(daily, "date", ["dau", "views", "likes", "ctr"], "dd.MM")


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between hourly actions, users, views and likes."""
    hourly = m.hourly_feed_series(read_feed(spark, data_dir))
    return m.metric_correlation(hourly, ["actions", "users", "views", "likes"])


def approx_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views with sketch-estimated daily users and viewed posts."""
    return m.approx_daily_metrics(read_feed(spark, data_dir))


def message_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily messenger series over the whole log: messages, senders, receivers, self-messages."""
    return m.message_daily_metrics(read_messages(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and day: rows, repeats, missing values, unknown actions, self-messages, odd ages."""
    return log_quality(read_feed(spark, data_dir), read_messages(spark, data_dir))



# Reference SQL (DuckDB dialect) over tables registered under their own names; the tests run
# each job against it on the bundled sample folders.

_FEED_DAY_SQL = """
SELECT CAST(time AS DATE) AS event_date, user_id, os, gender, age,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views
FROM feed_actions
WHERE CAST(time AS DATE) = DATE '2024-07-14'
GROUP BY ALL
"""

_MESSAGE_DAY_SQL = """
WITH m AS (
    SELECT *, CAST(time AS DATE) AS event_date FROM message_actions
    WHERE CAST(time AS DATE) = DATE '2024-07-14'
), sent AS (
    SELECT event_date, user_id, os, gender, age,
           count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM m GROUP BY ALL
), recv AS (
    SELECT event_date, receiver_id AS user_id,
           count(*) AS messages_received, count(DISTINCT user_id) AS users_received
    FROM m WHERE receiver_id IS NOT NULL GROUP BY ALL
)
SELECT s.event_date, s.user_id, s.os, s.gender, s.age, messages_sent, users_sent,
       coalesce(messages_received, 0) AS messages_received,
       coalesce(users_received, 0) AS users_received
FROM sent s LEFT JOIN recv r ON s.event_date = r.event_date AND s.user_id = r.user_id
"""

USER_FEED_DAILY_SQL = _FEED_DAY_SQL

USER_MESSAGE_DAILY_SQL = _MESSAGE_DAY_SQL

USER_ACTIVITY_DAILY_SQL = f"""
WITH f AS ({_FEED_DAY_SQL}), s AS ({_MESSAGE_DAY_SQL})
SELECT coalesce(f.event_date, s.event_date) AS event_date, coalesce(f.user_id, s.user_id) AS user_id,
       coalesce(f.os, s.os) AS os, coalesce(f.gender, s.gender) AS gender, coalesce(f.age, s.age) AS age,
       coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
FROM f FULL JOIN s
  ON f.event_date = s.event_date AND f.user_id = s.user_id AND f.os IS NOT DISTINCT FROM s.os
 AND f.gender IS NOT DISTINCT FROM s.gender AND f.age IS NOT DISTINCT FROM s.age
"""

DAILY_METRICS_SQL = """
SELECT date, likes, views, dau,
       CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS ctr,
       CAST(actions AS DOUBLE) / dau AS actions_per_user, viewed_posts, liked_posts
FROM (
    SELECT CAST(time AS DATE) AS date,
           count(*) FILTER (WHERE action = 'like') AS likes,
           count(*) FILTER (WHERE action = 'view') AS views,
           count(DISTINCT user_id) AS dau, count(*) AS actions,
           count(DISTINCT post_id) FILTER (WHERE action = 'view') AS viewed_posts,
           count(DISTINCT post_id) FILTER (WHERE action = 'like') AS liked_posts
    FROM feed_actions GROUP BY 1
)
"""

DAILY_METRICS_BY_SEGMENT_SQL = """
SELECT date, os, source, dau, views, likes,
       CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS ctr
FROM (
    SELECT CAST(time AS DATE) AS date, os, source, count(DISTINCT user_id) AS dau,
           count(*) FILTER (WHERE action = 'view') AS views,
           count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions GROUP BY ALL
)
"""

HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', time) AS hour_time, count(*) AS actions, count(DISTINCT user_id) AS users
FROM feed_actions GROUP BY 1
"""

_KPI_SQL = """
SELECT date, dau, views, likes,
       CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS ctr
FROM (
    SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS dau,
           count(*) FILTER (WHERE action = 'view') AS views,
           count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions
    WHERE CAST(time AS DATE) BETWEEN DATE '2024-07-22' AND DATE '2024-07-28'
    GROUP BY 1
)
"""

DAILY_KPI_REPORT_SQL = _KPI_SQL

KPI_METRIC_SERIES_SQL = f"""
WITH k AS ({_KPI_SQL})
SELECT metric, date, strftime(date, '%d.%m') AS label, value
FROM (
    SELECT 'dau' AS metric, date, CAST(dau AS DOUBLE) AS value FROM k
    UNION ALL SELECT 'views', date, CAST(views AS DOUBLE) FROM k
    UNION ALL SELECT 'likes', date, CAST(likes AS DOUBLE) FROM k
    UNION ALL SELECT 'ctr', date, ctr FROM k
)
"""

METRIC_CORRELATION_SQL = """
WITH h AS (
    SELECT date_trunc('hour', time) AS hour_time, CAST(count(*) AS DOUBLE) AS actions,
           CAST(count(DISTINCT user_id) AS DOUBLE) AS users,
           CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes
    FROM feed_actions GROUP BY 1
)
SELECT 'actions' AS metric_a, 'users' AS metric_b, corr(actions, users) AS corr FROM h
UNION ALL SELECT 'actions', 'views', corr(actions, views) FROM h
UNION ALL SELECT 'actions', 'likes', corr(actions, likes) FROM h
UNION ALL SELECT 'users', 'views', corr(users, views) FROM h
UNION ALL SELECT 'users', 'likes', corr(users, likes) FROM h
UNION ALL SELECT 'views', 'likes', corr(views, likes) FROM h
"""

MESSAGE_DAILY_METRICS_SQL = """
SELECT date, messages, senders, receivers, self_messages, CAST(messages AS DOUBLE) / senders AS messages_per_sender
FROM (
    SELECT CAST(time AS DATE) AS date, count(*) AS messages, count(DISTINCT user_id) AS senders,
           count(DISTINCT receiver_id) AS receivers, count(*) FILTER (WHERE user_id = receiver_id) AS self_messages
    FROM message_actions GROUP BY 1
)
"""

LOG_QUALITY_REPORT_SQL = """
WITH f AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, post_id, action, time, os, gender, age, source, exp_group) AS n
    FROM feed_actions
), g AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, receiver_id, time, os, gender, age) AS n
    FROM message_actions
)
SELECT 'feed' AS log, CAST(time AS DATE) AS event_date, count(*) AS rows,
       CAST(round(sum(1 - 1.0 / n)) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE post_id IS NULL) AS null_target,
       count(*) FILTER (WHERE os IS NULL OR gender IS NULL OR age IS NULL) AS null_demographics,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')) AS odd_action,
       CAST(0 AS BIGINT) AS self_messages,
       count(*) FILTER (WHERE age < 10 OR age > 100) AS odd_age
FROM f GROUP BY 2
UNION ALL
SELECT 'messages', CAST(time AS DATE), count(*),
       CAST(round(sum(1 - 1.0 / n)) AS BIGINT),
       count(*) FILTER (WHERE receiver_id IS NULL),
       count(*) FILTER (WHERE os IS NULL OR gender IS NULL OR age IS NULL),
       CAST(0 AS BIGINT),
       count(*) FILTER (WHERE user_id = receiver_id),
       count(*) FILTER (WHERE age < 10 OR age > 100)
FROM g GROUP BY 2
"""

APP_AUDIENCE_REPORT_SQL = """
WITH a AS (
    SELECT DISTINCT user_id, CAST(time AS DATE) AS date, 'feed' AS log FROM feed_actions
    UNION SELECT user_id, CAST(time AS DATE), 'messenger' FROM message_actions
), u AS (
    SELECT user_id, date, bool_or(log = 'feed') AS f, bool_or(log = 'messenger') AS m FROM a GROUP BY ALL
), d AS (
    SELECT date, count(*) FILTER (WHERE f AND NOT m) AS feed_only, count(*) FILTER (WHERE m AND NOT f) AS messenger_only,
           count(*) FILTER (WHERE f AND m) AS feed_and_messenger, count(*) AS dau
    FROM u GROUP BY ALL
), r AS (
    SELECT d.date, count(DISTINCT user_id) FILTER (WHERE u.date > d.date - 7) AS wau, count(DISTINCT user_id) AS mau
    FROM d JOIN u ON u.date BETWEEN d.date - 27 AND d.date GROUP BY ALL
), e AS (SELECT min(date) AS first FROM d)
SELECT date, feed_only, messenger_only, feed_and_messenger, dau, CASE WHEN date - first >= 6 THEN wau END AS wau,
       CASE WHEN date - first >= 27 THEN mau END AS mau, CASE WHEN date - first >= 27 THEN dau / mau END AS stickiness
FROM d JOIN r USING (date) CROSS JOIN e
"""

AUTOMATED_ACCOUNTS_SQL = """
WITH actions AS (
    SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions
), marked AS (
    SELECT *, CASE WHEN lag(time) OVER w + INTERVAL 4 HOUR < time THEN 1 ELSE 0 END AS starts
    FROM actions WINDOW w AS (PARTITION BY user_id ORDER BY time)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS run FROM marked
), runs AS (
    SELECT user_id, min(time) AS a, max(time) AS b FROM numbered GROUP BY user_id, run HAVING max(time) >= min(time) + INTERVAL 168 HOUR
), longest AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date_diff('microsecond', a, b) DESC, a) = 1
)
SELECT user_id, a AS stretch_start, b AS stretch_end, count(f.user_id) AS feed_rows,
       count(f.user_id) / (SELECT count(*) FROM feed_actions) AS feed_share,
       (SELECT coalesce(list(DISTINCT experiment_id ORDER BY experiment_id), []) FROM experiments e JOIN feed_actions g
          ON g.exp_group IN (e.test_group, e.control_group) AND CAST(g.time AS DATE) BETWEEN e.start_date AND e.end_date
        WHERE g.user_id = l.user_id) AS experiment_ids
FROM longest l LEFT JOIN feed_actions f USING (user_id) GROUP BY ALL
"""

SESSION_REPORT_SQL = """
WITH actions AS (
    SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions
), marked AS (
    SELECT *, CASE WHEN lag(time) OVER w + INTERVAL 30 MINUTE < time THEN 1 ELSE 0 END AS starts
    FROM actions WINDOW w AS (PARTITION BY user_id ORDER BY time)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS run FROM marked
), sessions AS (
    SELECT user_id, min(time) AS a, max(time) AS b, count(*) AS n FROM numbered GROUP BY user_id, run
), daily AS (
    SELECT CAST(a AS DATE) AS date, count(*) AS sessions, count(DISTINCT user_id) AS users, CAST(sum(n) AS BIGINT) AS actions,
           count(*) FILTER (WHERE a = b) AS single, median(date_diff('microsecond', a, b)) FILTER (WHERE b > a) / 6e7 AS median_minutes
    FROM sessions GROUP BY 1
), covered AS (
    SELECT a, b, unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS midnight FROM sessions
), changes AS (
    SELECT midnight, greatest(a, midnight) AS moment, 1 AS change FROM covered
    UNION ALL SELECT midnight, b + INTERVAL 1 MICROSECOND, -1 FROM covered WHERE b + INTERVAL 1 MICROSECOND < midnight + INTERVAL 1 DAY
), levels AS (
    SELECT midnight, moment, sum(sum(change)) OVER (PARTITION BY midnight ORDER BY moment) AS open FROM changes GROUP BY midnight, moment
), peaks AS (
    SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY midnight ORDER BY open DESC, moment) = 1
)
SELECT CAST(midnight AS DATE) AS date, coalesce(sessions, 0) AS sessions, coalesce(users, 0) AS users, coalesce(actions, 0) AS actions,
       coalesce(single, 0) AS single, median_minutes, CAST(open AS BIGINT) AS peak_sessions, moment AS peak_at
FROM peaks LEFT JOIN daily ON daily.date = CAST(midnight AS DATE)
"""
