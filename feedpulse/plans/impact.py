"""Campaign jobs: observed period metrics and causal impact of campaigns on daily feed metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import in_days
from feedpulse.operators import impact as im
from feedpulse.operators.audience import audience_origin, campaign_days
from feedpulse.operators.metrics import daily_metrics
from feedpulse.plans.loads import first_day_load
from feedpulse.session import materialize
from feedpulse.sources.readers import read_campaigns, read_feed

CAMPAIGN = 7


def _inputs(spark: SparkSession, data_dir: str, campaign_id: int | None, pre_days: int, after_days: int):
    """The campaigns, and the daily series over the days that their analyses read."""
    campaigns = read_campaigns(spark, data_dir)
    if campaign_id is not None:
        campaigns = campaigns.where(F.col("campaign_id") == campaign_id)
    first, last, running = campaigns.agg(
        F.date_sub(F.min("start_date"), pre_days),
        F.date_add(F.max("end_date"), after_days),
        F.count_if(F.col("end_date").isNull()),
    ).first()
    daily = daily_metrics(read_feed(spark, data_dir), first, None if running else last)
    return campaigns, materialize(daily, "impact")


def campaign_period_metrics(spark: SparkSession, data_dir: str, pre_days: int = 21, after_days: int = 14) -> DataFrame:
    """Observed daily metrics before, during and after each ended campaign, with relative changes."""
    campaigns, daily = _inputs(spark, data_dir, None, pre_days, after_days)
    return im.period_metrics(daily, im.campaign_periods(campaigns, pre_days, after_days))


def _impact(spark, data_dir, campaign_id, analyses, pre_days=21, after_days=14, open_end=None):
    campaigns, daily = _inputs(spark, data_dir, campaign_id, pre_days, after_days)
    if open_end is None:
        last_day = daily.agg(F.max("date")).first()[0]
        open_end = str(last_day) if last_day else None
    windows = im.impact_windows(campaigns, pre_days, after_days, open_end).where(F.col("analysis").isin(analyses))
    return im.causal_impact(daily, windows)


def campaign_impact(spark: SparkSession, data_dir: str, campaign_id: int = CAMPAIGN, pre_days: int = 21) -> DataFrame:
    """Pointwise and cumulative effect of the campaign week on seven daily metrics."""
    return _impact(spark, data_dir, campaign_id, ["campaign"], pre_days)


def impact_summary(spark: SparkSession, data_dir: str, campaign_id: int = CAMPAIGN, pre_days: int = 21) -> DataFrame:
    """Average and total actual vs predicted, effects with intervals and tail probability."""
    return im.impact_summary(_impact(spark, data_dir, campaign_id, ["campaign"], pre_days))


def campaign_persistence(
    spark: SparkSession, data_dir: str, campaign_id: int = CAMPAIGN, pre_days: int = 21, after_days: int = 14
) -> DataFrame:
    """Effect of the days after the campaign against the campaign week, and against the
    original pre-campaign period."""
    impact = _impact(spark, data_dir, campaign_id, ["after_vs_campaign", "after_vs_pre"], pre_days, after_days)
    return im.impact_summary(impact)


def all_campaigns_impact(spark: SparkSession, data_dir: str, pre_days: int = 21, after_days: int = 14) -> DataFrame:
    """Impact summaries of every campaign and metric in one job (running campaigns end at the
    last day of data)."""
    impact = _impact(spark, data_dir, None, ["campaign", "after_vs_campaign", "after_vs_pre"], pre_days, after_days)
    return im.impact_summary(impact)


def campaign_audience_origin(spark: SparkSession, data_dir: str, before: int = 21, after: int = 14) -> DataFrame:
    """Daily feed users around every ended campaign, by whether they first came before, during or after it."""
    days = campaign_days(read_campaigns(spark, data_dir), before, after)
    first, last = days.agg(F.min("date"), F.max("date")).first()
    feed = read_feed(spark, data_dir)
    feed = feed.limit(0) if first is None else feed.where(in_days(F.col("time"), first, last))
    return audience_origin(feed, first_day_load(spark, data_dir), days)


# Reference SQL (DuckDB dialect) for the tests.

CAMPAIGN_AUDIENCE_ORIGIN_SQL = """
WITH f AS (SELECT user_id, min(CAST(time AS DATE)) AS first_day FROM feed_actions GROUP BY ALL),
a AS (SELECT user_id, CAST(time AS DATE) AS date, count(*) AS n FROM feed_actions GROUP BY ALL)
SELECT campaign_id, date,
       CASE WHEN first_day < start_date THEN 'before' WHEN first_day <= end_date THEN 'campaign' ELSE 'after' END AS origin,
       count(*) AS users, count(*) FILTER (WHERE first_day = date) AS new_users, CAST(sum(n) AS BIGINT) AS actions
FROM campaigns JOIN a ON date BETWEEN start_date - 21 AND end_date + 14 JOIN f USING (user_id)
GROUP BY ALL
"""

CAMPAIGN_PERIOD_METRICS_SQL = """
WITH d AS (
    SELECT CAST(time AS DATE) AS date,
           CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
           CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
           CAST(count(DISTINCT user_id) AS DOUBLE) AS dau,
           CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
                ELSE count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') END AS ctr,
           count(*) / count(DISTINCT user_id) AS actions_per_user,
           CAST(count(DISTINCT post_id) FILTER (WHERE action = 'view') AS DOUBLE) AS viewed_posts,
           CAST(count(DISTINCT post_id) FILTER (WHERE action = 'like') AS DOUBLE) AS liked_posts
    FROM feed_actions GROUP BY 1
), l AS (
    UNPIVOT d ON likes, views, dau, ctr, actions_per_user, viewed_posts, liked_posts
    INTO NAME metric VALUE value
), p AS (
    SELECT campaign_id, 'pre' AS period, start_date - 21 AS s, start_date - 1 AS e FROM campaigns WHERE end_date IS NOT NULL
    UNION ALL SELECT campaign_id, 'campaign', start_date, end_date FROM campaigns WHERE end_date IS NOT NULL
    UNION ALL SELECT campaign_id, 'after', end_date + 1, end_date + 14 FROM campaigns WHERE end_date IS NOT NULL
), days AS (
    SELECT p.campaign_id, p.period, d.date FROM p LEFT JOIN d ON d.date BETWEEN p.s AND p.e
), metrics AS (
    SELECT DISTINCT metric FROM l
), a AS (
    SELECT days.campaign_id, days.period, m.metric, count(days.date) AS days, avg(l.value) AS mean_value
    FROM days CROSS JOIN metrics m
    LEFT JOIN l ON l.date = days.date AND l.metric = m.metric
    GROUP BY ALL
), b AS (
    SELECT campaign_id, metric,
           max(mean_value) FILTER (WHERE period = 'pre') AS pre_mean,
           max(mean_value) FILTER (WHERE period = 'campaign') AS camp_mean
    FROM a GROUP BY ALL
)
SELECT a.campaign_id, a.period, a.metric, a.days, a.mean_value,
       CASE WHEN a.period <> 'pre' AND pre_mean <> 0 THEN a.mean_value / pre_mean - 1 END AS change_vs_pre,
       CASE WHEN a.period <> 'campaign' AND camp_mean <> 0 THEN a.mean_value / camp_mean - 1 END AS change_vs_campaign
FROM a JOIN b USING (campaign_id, metric)
"""
