"""Forecast jobs on the hourly feed series: preparation, splits, baselines, damped trends, scores.

The series is built from the whole feed log (one row per hour, gap-free). Baselines are joins on
hour positions; damped-trend models are fitted from sums over the hours of each split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import damped_trend as dt
from feedpulse.operators import forecast as fc
from feedpulse.operators.metrics import hourly_activity
from feedpulse.session import materialize
from feedpulse.sources.readers import read_feed

CUTOFF = "2024-08-12 00:00:00"
MIN_TRAIN, STEP, HORIZON = 336, 24, 720


def hourly_series(spark: SparkSession, data_dir: str, materialized: bool = True) -> DataFrame:
    """Gap-free hourly ``(hour_time, pos, actions, users)`` over the whole feed log.

    Hourly counts are written once to the checkpoint folder, so the log is read once for both the
    first and last hour and the counts. By default the filled series is written too: every split,
    model and score then starts from that short scan.
    """
    counts = materialize(hourly_activity(read_feed(spark, data_dir)), "forecast")
    series = fc.fill_hourly(counts, ["actions", "users"])
    return materialize(series, "forecast") if materialized else series


def hourly_series_filled(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Every hour from the first to the last with feed rows, zero-filled, labelled train/test."""
    return fc.label_split(hourly_series(spark, data_dir, materialized=False), cutoff).select(
        "hour_time", "actions", "users", "split"
    )


def _series_length(series: DataFrame) -> int:
    return int(series.agg(F.count(F.lit(1))).first()[0])


def backtest_splits(
    spark: SparkSession, data_dir: str, min_train: int = MIN_TRAIN, step: int = STEP, horizon: int = HORIZON
) -> DataFrame:
    """Expanding-window splits with their hour ranges and total test actions."""
    series = hourly_series(spark, data_dir)
    splits = fc.split_table(spark, fc.expanding_splits(_series_length(series), min_train, step, horizon))
    tests = fc.test_rows(series, splits, "actions")
    agg = tests.groupBy("split_id", "train_hours", "test_hours").agg(
        F.min("hour_time").alias("test_start"),
        F.max("hour_time").alias("test_end"),
        F.sum("y").cast("long").alias("test_actions"),
    )
    # Training is the train_hours hours right before the first test hour.
    return agg.select(
        "split_id",
        (F.col("test_start") - F.make_dt_interval(F.lit(0), F.col("train_hours"))).alias("train_start"),
        (F.col("test_start") - F.make_dt_interval(F.lit(0), F.lit(1))).alias("train_end"),
        "test_start",
        "test_end",
        "train_hours",
        "test_hours",
        "test_actions",
    )


def _cutoff_split(spark: SparkSession, series: DataFrame, cutoff: str) -> DataFrame:
    """The single split at ``cutoff``: hours before it train, hours from it on test."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    counts = series.agg(
        F.count_if(F.col("hour_time") < cut).alias("train"), F.count_if(F.col("hour_time") >= cut).alias("test")
    ).first()
    return fc.split_table(spark, [(0, int(counts["train"]), int(counts["test"]))])


def seasonal_naive_scores(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Seasonal naive (24 h) forecast of the holdout scored by RMSSE, sMAPE and MAE."""
    series = hourly_series(spark, data_dir)
    split = _cutoff_split(spark, series, cutoff)
    preds = fc.baseline_predictions(series, split, "actions", ["seasonal_naive_24"])
    scores = fc.score_forecasts(preds, fc.train_stats(series, split, "actions"))
    return scores.select("model", "n_test", "rmsse", "smape", "mae")


def baseline_backtest_ranking(
    spark: SparkSession, data_dir: str, min_train: int = MIN_TRAIN, step: int = STEP, horizon: int = HORIZON
) -> DataFrame:
    """Four baseline forecasters backtested over the expanding splits and ranked by error."""
    series = hourly_series(spark, data_dir)
    splits = fc.split_table(spark, fc.expanding_splits(_series_length(series), min_train, step, horizon))
    preds = fc.baseline_predictions(series, splits, "actions")
    scores = fc.score_forecasts(preds, fc.train_stats(series, splits, "actions"))
    return fc.rank_models(scores).select("model", "splits", "smape", "rmsse", "rank")


# -- Damped local trend --------------------------------------------------------------------------


def _holdout(spark: SparkSession, data_dir: str, models: Sequence[str], cutoff: str) -> DataFrame:
    series = hourly_series(spark, data_dir)
    split = _cutoff_split(spark, series, cutoff)
    return dt.forecast(series, split, dt.fit(series, split, models))


def _past_forecasts(spark: SparkSession, series: DataFrame, hours: int, horizon: int, model: str) -> DataFrame:
    """Forecasts from every day of the first ``hours`` hours, as far as those hours reach."""
    starts = range(MIN_TRAIN, hours, STEP)
    splits = spark.createDataFrame(
        [(i, start, min(horizon, hours - start)) for i, start in enumerate(starts)],
        "split_id int, train_hours int, test_hours int",
    )
    return dt.forecast(series, splits, dt.fit(series, splits, [model]))


def dlt_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Damped local trend with 24-hour seasonality fitted before the cutoff; predictions for the hours after it."""
    return _holdout(spark, data_dir, ["dlt"], cutoff).select("model", "hour_time", "y", "prediction")


def dlt_regression(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The same with hourly users as regressor: plain, and never negative with a N(0.6, 0.1) prior."""
    return _holdout(spark, data_dir, ["dlt_users", "dlt_users_prior"], cutoff).select(
        "model", "hour_time", "y", "prediction", "beta"
    )


def dlt_penalized(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Regression on users with ridge or lasso shrinkage tuned to the data."""
    return _holdout(spark, data_dir, ["dlt_users_ridge", "dlt_users_lasso"], cutoff).select(
        "model", "hour_time", "y", "prediction", "beta"
    )


def activity_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """All five models fitted before the cutoff, with holdout predictions."""
    return _holdout(spark, data_dir, dt.MODELS, cutoff).select(
        "model", "hour_time", "y", "prediction", "beta", "sigma"
    )


def forecast_intervals(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, model: str = "dlt") -> DataFrame:
    """5th and 95th percentile bands per forecast hour, from the errors of daily forecasts before the cutoff."""
    series = hourly_series(spark, data_dir)
    split = _cutoff_split(spark, series, cutoff)
    train, test = split.select("train_hours", "test_hours").first()
    predictions = dt.forecast(series, split, dt.fit(series, split, [model]))
    return dt.with_bands(predictions, _past_forecasts(spark, series, train, test, model)).select(
        "model", "hour_time", "y", "prediction", "lower", "upper"
    )


def model_bic(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Information criterion and fitted parameters of each of the five models."""
    series = hourly_series(spark, data_dir)
    return dt.fit(series, _cutoff_split(spark, series, cutoff)).select("model", "bic", "sigma", "beta", "slope")


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    shortlist: int = 3,
    min_train: int = MIN_TRAIN,
    step: int = STEP,
    horizon: int = HORIZON,
) -> DataFrame:
    """Refit the ``shortlist`` models with the lowest BIC on every expanding split; pooled scores.

    The models are chosen on the hours that train the first split, which no split tests.
    """
    series = hourly_series(spark, data_dir)
    splits = fc.split_table(spark, fc.expanding_splits(_series_length(series), min_train, step, horizon))
    first = dt.fit(series, splits.where("split_id = 0"))
    chosen = [r.model for r in first.orderBy("bic", "model").limit(shortlist).collect()]
    preds = dt.forecast(series, splits, dt.fit(series, splits, chosen)).withColumnRenamed("prediction", "yhat")
    scores = fc.score_forecasts(preds, fc.train_stats(series, splits, "actions"))
    return fc.rank_models(scores).select("model", "splits", "n_test", "smape", "rmsse", "wmape", "mape", "mse", "mae", "rank")


def activity_forecast_next_month(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Hourly actions for the ``days`` days after the log ends, with 5-95% bands.

    Uses the model without users, since future users are unknown.
    """
    series = hourly_series(spark, data_dir)
    hours, horizon = _series_length(series), days * 24
    last = series.agg(F.max("hour_time").alias("_last"))
    future = last.select("_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_ahead")).select(
        (F.col("_last") + F.make_dt_interval(F.lit(0), F.col("_ahead"))).alias("hour_time"),
        (F.col("_ahead") + (hours - 1)).alias("pos"),
        F.lit(None).cast("long").alias("actions"),
        F.lit(None).cast("long").alias("users"),
    )
    split = fc.split_table(spark, [(0, hours, horizon)])
    predictions = dt.forecast(future, split, dt.fit(series, split, ["dlt"]))
    return dt.with_bands(predictions, _past_forecasts(spark, series, hours, horizon, "dlt")).select(
        "model", "hour_time", "prediction", "lower", "upper"
    )


# Reference SQL (DuckDB dialect) for the tests.

HOURLY_SERIES_FILLED_SQL = """
WITH h AS (
    SELECT date_trunc('hour', time) AS hour_time, count(*) AS actions, count(DISTINCT user_id) AS users
    FROM feed_actions GROUP BY 1
), grid AS (
    SELECT unnest(range(min(hour_time), max(hour_time) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_time FROM h
)
SELECT g.hour_time, coalesce(actions, 0) AS actions, coalesce(users, 0) AS users,
       CASE WHEN g.hour_time < TIMESTAMP '2024-08-12 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM grid g LEFT JOIN h USING (hour_time)
"""
