"""Retention jobs: cohorts by acquisition source, retention cells and weekly lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import retention as r
from feedpulse.sources.readers import read_feed

AS_OF = "2024-08-01"
COHORTS = ("2024-07-08", "2024-07-14")
LIFECYCLE_AS_OF = "2024-08-21"


def assign_cohorts(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = 30) -> DataFrame:
    """Each user's cohort per source: first active day inside the lookback, with cohort size."""
    return r.assign_cohorts(read_feed(spark, data_dir), as_of, lookback_days)


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, cohorts: tuple = COHORTS, lookback_days: int = 30
) -> DataFrame:
    """Retention cells for days 1 to 7 of the daily cohorts in ``cohorts``."""
    return r.cohort_retention(read_feed(spark, data_dir), as_of, lookback_days, cohorts, (1, 7))


def cohort_retention_dense(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, cohorts: tuple = COHORTS, lookback_days: int = 30
) -> DataFrame:
    """Retention cells with explicit zero cells for observed days nobody returned."""
    return r.cohort_retention(read_feed(spark, data_dir), as_of, lookback_days, cohorts, (1, 7), dense=True)


def cohort_retention_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of every cohort by true first activity, for every later day."""
    return r.cohort_retention(read_feed(spark, data_dir), None, None, None, None)


def retention_ads_vs_organic(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, cohorts: tuple = COHORTS, lookback_days: int = 30
) -> DataFrame:
    """Weighted day 1-7 retention per acquisition source, in whole percent."""
    cells = r.cohort_retention(read_feed(spark, data_dir), as_of, lookback_days, cohorts, (1, 7))
    return r.weighted_retention(cells)


def retention_by_segment(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, cohorts: tuple = COHORTS, lookback_days: int = 30
) -> DataFrame:
    """Day 1 to 7 retention cells by acquisition source, operating system and age band."""
    return r.retention_by_segment(read_feed(spark, data_dir), as_of, lookback_days, cohorts)


def weekly_lifecycle(spark: SparkSession, data_dir: str, as_of: str = LIFECYCLE_AS_OF) -> DataFrame:
    """Weekly new, retained and (negative) gone users."""
    return r.weekly_lifecycle(read_feed(spark, data_dir), as_of)


def weekly_lifecycle_resurrected(spark: SparkSession, data_dir: str, as_of: str = LIFECYCLE_AS_OF) -> DataFrame:
    """Weekly lifecycle with truly new users separated from resurrected ones."""
    return r.weekly_lifecycle(read_feed(spark, data_dir), as_of, split_resurrected=True)


def user_active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the sorted active weeks with first week, count and longest gap."""
    return r.user_active_weeks(read_feed(spark, data_dir))


# Reference SQL (DuckDB dialect) for the tests.

_COHORTS_SQL = """
WITH f AS (
    SELECT user_id, source, CAST(time AS DATE) AS day FROM feed_actions
    WHERE CAST(time AS DATE) BETWEEN DATE '2024-07-02' AND DATE '2024-08-01'
), c AS (
    SELECT user_id, source, min(day) AS start_dt FROM f WHERE source IS NOT NULL GROUP BY ALL
)
SELECT user_id, source, start_dt, count(*) OVER (PARTITION BY source, start_dt) AS cohort_size FROM c
"""

ASSIGN_COHORTS_SQL = _COHORTS_SQL

_CELLS_SQL = f"""
WITH c AS ({_COHORTS_SQL}), a AS (
    SELECT DISTINCT user_id, CAST(time AS DATE) AS day FROM feed_actions
    WHERE CAST(time AS DATE) BETWEEN DATE '2024-07-02' AND DATE '2024-08-01'
)
SELECT source, start_dt, cohort_size, day AS action_dt, CAST(day - start_dt AS INTEGER) AS days,
       count(*) AS retained_users, count(*) / cohort_size AS retention_rate
FROM c JOIN a USING (user_id)
WHERE start_dt BETWEEN DATE '2024-07-08' AND DATE '2024-07-14' AND day - start_dt BETWEEN 1 AND 7
GROUP BY source, start_dt, cohort_size, day
"""

COHORT_RETENTION_SQL = _CELLS_SQL

COHORT_RETENTION_DENSE_SQL = f"""
WITH cells AS ({_CELLS_SQL}), c AS ({_COHORTS_SQL}), grid AS (
    SELECT DISTINCT source, start_dt, cohort_size, CAST(d AS INTEGER) AS days,
           CAST(start_dt + CAST(d AS INTEGER) AS DATE) AS action_dt
    FROM c, range(1, 8) t(d)
    WHERE start_dt BETWEEN DATE '2024-07-08' AND DATE '2024-07-14'
      AND start_dt + CAST(d AS INTEGER) <= DATE '2024-08-01'
)
SELECT g.source, g.start_dt, g.cohort_size, g.action_dt, g.days,
       coalesce(retained_users, 0) AS retained_users, coalesce(retention_rate, 0.0) AS retention_rate
FROM grid g LEFT JOIN cells USING (source, start_dt, action_dt)
"""

COHORT_RETENTION_FULL_HISTORY_SQL = """
WITH c AS (
    SELECT user_id, source, min(CAST(time AS DATE)) AS start_dt FROM feed_actions
    WHERE source IS NOT NULL GROUP BY ALL
), s AS (
    SELECT *, count(*) OVER (PARTITION BY source, start_dt) AS cohort_size FROM c
), a AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS day FROM feed_actions)
SELECT source, start_dt, cohort_size, day AS action_dt, CAST(day - start_dt AS INTEGER) AS days,
       count(*) AS retained_users, count(*) / cohort_size AS retention_rate
FROM s JOIN a USING (user_id) WHERE day > start_dt
GROUP BY source, start_dt, cohort_size, day
"""

RETENTION_ADS_VS_ORGANIC_SQL = f"""
WITH cells AS ({_CELLS_SQL})
SELECT source, CAST(round_even(100.0 * sum(retained_users) / sum(cohort_size), 0) AS DOUBLE) AS weighted_retention
FROM cells GROUP BY source
"""

_WEEKS_SQL = """
SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week_dt FROM feed_actions
"""

WEEKLY_LIFECYCLE_SQL = f"""
WITH w AS ({_WEEKS_SQL}), s AS (
    SELECT a.week_dt,
           CASE WHEN EXISTS (SELECT 1 FROM w b WHERE b.user_id = a.user_id AND b.week_dt = a.week_dt - 7)
                THEN 'retained' ELSE 'new' END AS status, 1 AS sign
    FROM w a
    UNION ALL
    SELECT CAST(a.week_dt + 7 AS DATE), 'gone', -1 FROM w a
    WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.user_id = a.user_id AND b.week_dt = a.week_dt + 7)
      AND a.week_dt + 7 <= DATE '2024-08-19'
)
SELECT week_dt, status, CAST(sum(sign) AS BIGINT) AS cnt_users FROM s GROUP BY ALL
"""

WEEKLY_LIFECYCLE_RESURRECTED_SQL = f"""
WITH w AS ({_WEEKS_SQL}), s AS (
    SELECT a.week_dt,
           CASE WHEN EXISTS (SELECT 1 FROM w b WHERE b.user_id = a.user_id AND b.week_dt = a.week_dt - 7)
                THEN 'retained'
                WHEN EXISTS (SELECT 1 FROM w b WHERE b.user_id = a.user_id AND b.week_dt < a.week_dt)
                THEN 'resurrected' ELSE 'new' END AS status, 1 AS sign
    FROM w a
    UNION ALL
    SELECT CAST(a.week_dt + 7 AS DATE), 'gone', -1 FROM w a
    WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.user_id = a.user_id AND b.week_dt = a.week_dt + 7)
      AND a.week_dt + 7 <= DATE '2024-08-19'
)
SELECT week_dt, status, CAST(sum(sign) AS BIGINT) AS cnt_users FROM s GROUP BY ALL
"""

USER_ACTIVE_WEEKS_SQL = f"""
WITH w AS ({_WEEKS_SQL}), g AS (
    SELECT user_id, week_dt,
           CAST((week_dt - lag(week_dt) OVER (PARTITION BY user_id ORDER BY week_dt)) / 7 - 1 AS INTEGER) AS gap
    FROM w
)
SELECT user_id, list(week_dt ORDER BY week_dt) AS weeks, min(week_dt) AS first_week,
       CAST(count(*) AS INTEGER) AS n_weeks, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_weeks
FROM g GROUP BY user_id
"""

RETENTION_BY_SEGMENT_SQL = f"""
WITH c AS ({_COHORTS_SQL}), first_day AS (
    SELECT c.user_id, c.source, start_dt,
           (SELECT os FROM feed_actions f WHERE f.user_id = c.user_id AND f.source = c.source
            AND CAST(time AS DATE) = start_dt AND os IS NOT NULL ORDER BY time, os LIMIT 1) AS os,
           (SELECT age FROM feed_actions f WHERE f.user_id = c.user_id AND f.source = c.source
            AND CAST(time AS DATE) = start_dt AND age IS NOT NULL ORDER BY time, age LIMIT 1) AS age
    FROM c WHERE start_dt BETWEEN DATE '2024-07-08' AND DATE '2024-07-14'
), a AS (
    SELECT DISTINCT user_id, CAST(time AS DATE) AS day FROM feed_actions
), m AS (
    SELECT f.*, CAST(d AS INTEGER) AS days, a.user_id IS NOT NULL AS kept,
           CASE WHEN age < 18 THEN 'under 18' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
                WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age >= 55 THEN '55+' END AS age_band
    FROM first_day f CROSS JOIN range(1, 8) t(d)
    LEFT JOIN a ON a.user_id = f.user_id AND a.day = f.start_dt + CAST(d AS INTEGER)
)
SELECT source, os, age_band, start_dt, days, count(*) AS cohort_size, count_if(kept) AS retained_users,
       count_if(kept) / count(*) AS retention_rate
FROM m GROUP BY source, os, age_band, start_dt, days
"""
