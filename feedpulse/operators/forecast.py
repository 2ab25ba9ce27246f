"""Hourly series preparation, backtest splits, baseline forecasters and forecast scores.

A series is gap-free and indexed by ``pos`` (hours since its first hour), so every lookup
between hours is an equi-join on ``pos`` instead of a window over the whole series. Splits are
expanded with ``explode``: each hour meets only the splits it trains or tests, so the work is
hours x splits-per-hour and runs in parallel over hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def one_hour() -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(1))


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return F.timestamp_diff("HOUR", start, end)


def fill_hourly(hourly: DataFrame, values: Sequence[str], time_col: str = "hour_time") -> DataFrame:
    """Every hour from the first to the last present, missing hours zero-filled, with ``pos``."""
    bounds = hourly.agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    grid = bounds.select(
        "_first", F.explode(F.sequence(F.col("_first"), F.col("_last"), one_hour())).alias(time_col)
    )
    filled = grid.join(hourly, time_col, "left")
    return filled.select(
        time_col,
        hours_between(F.col("_first"), F.col(time_col)).cast("int").alias("pos"),
        *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values],
    )


def label_split(series: DataFrame, cutoff: str, time_col: str = "hour_time") -> DataFrame:
    """``split`` = 'train' before ``cutoff``, 'test' from it on."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return series.withColumn("split", F.when(F.col(time_col) < cut, "train").otherwise("test"))


def expanding_splits(n: int, min_train: int, step: int, horizon: int) -> list[tuple[int, int, int]]:
    """``(split_id, train_hours, test_hours)`` of expanding-window splits of a series of ``n``."""
    count = (n - min_train - horizon) // step + 1
    if count < 1:
        raise ValueError(
            f"series of {n} points is too short for min_train={min_train}, horizon={horizon}"
        )
    return [(j, min_train + j * step, horizon) for j in range(count)]


def split_table(spark, splits: list[tuple[int, int, int]]) -> DataFrame:
    return spark.createDataFrame(splits, "split_id int, train_hours int, test_hours int")


def test_rows(series: DataFrame, splits: DataFrame, value: str) -> DataFrame:
    """``(split_id, train_hours, pos, hour_time, y)`` for every test hour of every split.

    Splits are few (one per step) and broadcast; each hour is matched by an equi-join on the
    split ids whose test window can contain it.
    """
    ids = splits.select(
        "split_id", "train_hours", "test_hours",
        F.explode(F.sequence(F.col("train_hours"), F.col("train_hours") + F.col("test_hours") - 1)).alias("pos"),
    )
    return ids.join(series.select("pos", "hour_time", F.col(value).alias("y")), "pos")


def train_stats(series: DataFrame, splits: DataFrame, value: str) -> DataFrame:
    """Per split: training mean and mean squared one-step difference (the RMSSE scale)."""
    prev = series.select((F.col("pos") + 1).alias("pos"), F.col(value).alias("_prev"))
    diffs = series.select("pos", F.col(value).alias("_y")).join(prev, "pos")
    rows = splits.select(
        "split_id", "train_hours", F.explode(F.sequence(F.lit(0), F.col("train_hours") - 1)).alias("pos")
    )
    joined = rows.join(series.select("pos", F.col(value).alias("_y")), "pos").join(
        diffs.select("pos", ((F.col("_y") - F.col("_prev")) ** 2).alias("_d2")), "pos", "left"
    )
    return joined.groupBy("split_id").agg(
        F.avg("_y").alias("train_mean"),
        F.avg("_d2").alias("scale"),
    )


BASELINES = ["naive", "seasonal_naive_24", "seasonal_naive_168", "mean"]


def baseline_predictions(series: DataFrame, splits: DataFrame, value: str, models: Sequence[str] = BASELINES) -> DataFrame:
    """Predictions ``(model, split_id, pos, hour_time, y, yhat)`` of deterministic baselines.

    ``naive``: last training value. ``seasonal_naive_m``: the value ``m`` hours back, repeated, i.e.
    the latest training hour with the same position in the season. ``mean``: training mean.
    """
    tests = test_rows(series, splits, value)
    stats = train_stats(series, splits, value)
    values = series.select(F.col("pos").alias("_src"), F.col(value).alias("yhat"))
    lead = F.col("pos") - F.col("train_hours")
    parts = []
    for model in models:
        if model == "mean":
            p = tests.join(F.broadcast(stats.select("split_id", F.col("train_mean").alias("yhat"))), "split_id")
        else:
            season = 1 if model == "naive" else int(model.rsplit("_", 1)[1])
            src = F.col("pos") - F.lit(season) * (F.floor(lead / F.lit(season)) + 1)
            p = tests.withColumn("_src", src.cast("int")).join(values, "_src").drop("_src")
        parts.append(p.select(F.lit(model).alias("model"), "split_id", "pos", "hour_time", "y", F.col("yhat").cast("double")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _smape_term(y: Column, yhat: Column) -> Column:
    both_zero = (y == 0) & (yhat == 0)
    return F.when(~both_zero, F.lit(2.0) * F.abs(y - yhat) / (F.abs(y) + F.abs(yhat)))


def score_forecasts(preds: DataFrame, scales: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Scores over ``(by..., split_id, y, yhat)`` rows.

    ``smape`` and the other point scores pool all rows; ``rmsse`` is the mean over splits of
    ``sqrt(MSE_split / scale_split)`` (null when a split's scale is zero). Sums are taken per
    split first and pooled after, so one aggregation chain yields both kinds of score.
    """
    by = list(by)
    y, yhat = F.col("y").cast("double"), F.col("yhat")
    err = F.abs(y - yhat)
    sm = _smape_term(y, yhat)
    ape = F.when(y != 0, err / F.abs(y))
    per_split = preds.groupBy(*by, "split_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(sm).alias("sm_sum"),
        F.count(sm).alias("sm_n"),
        F.sum(err).alias("abs_sum"),
        F.sum((y - yhat) ** 2).alias("sq_sum"),
        F.sum(F.abs(y)).alias("y_sum"),
        F.sum(ape).alias("ape_sum"),
        F.count(ape).alias("ape_n"),
    )
    scaled = per_split.join(F.broadcast(scales.select("split_id", "scale")), "split_id", "left").withColumn(
        "rmsse", F.when(F.col("scale") > 0, F.sqrt(F.col("sq_sum") / F.col("n") / F.col("scale")))
    )
    return scaled.groupBy(*by).agg(
        F.sum("n").alias("n_test"),
        (F.sum("sm_sum") / F.sum("sm_n")).alias("smape"),
        (F.sum("abs_sum") / F.sum("n")).alias("mae"),
        (F.sum("sq_sum") / F.sum("n")).alias("mse"),
        (F.sum("abs_sum") / F.sum("y_sum")).alias("wmape"),
        (F.sum("ape_sum") / F.sum("ape_n")).alias("mape"),
        F.avg("rmsse").alias("rmsse"),
        F.count(F.lit(1)).cast("int").alias("splits"),
    )


def rank_models(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``rank`` 1 for the lowest smape; ties broken by lower rmsse, then model name."""
    w = Window.partitionBy(*by).orderBy(F.col("smape").asc_nulls_last(), F.col("rmsse").asc_nulls_last(), "model")
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))

