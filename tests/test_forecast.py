"""Forecast preparation, baselines and scores on small hand-built series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import damped_trend as trend
from feedpulse.operators import forecast as fc
from feedpulse.plans import forecasting as FC


def _series(spark, values, start=dt.datetime(2024, 6, 3)):
    rows = [(start + dt.timedelta(hours=i), i, int(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "hour_time timestamp_ntz, pos int, actions long")


def test_scores_worked_case(spark):
    # Train 1, 2, 4; actual 5, 7; predicted 4, 9.
    series = _series(spark, [1, 2, 4, 5, 7])
    split = fc.split_table(spark, [(0, 3, 2)])
    preds = spark.createDataFrame([("m", 0, 5.0, 4.0), ("m", 0, 7.0, 9.0)], "model string, split_id int, y double, yhat double")
    r = fc.score_forecasts(preds, fc.train_stats(series, split, "actions")).first()
    assert r.rmsse == pytest.approx(1.0)
    assert r.smape == pytest.approx(0.236111, abs=1e-6)


def test_fill_hourly_zero_fills_gaps(spark):
    rows = [(dt.datetime(2024, 6, 3, 0), 3), (dt.datetime(2024, 6, 3, 3), 5)]
    hourly = spark.createDataFrame(rows, "hour_time timestamp_ntz, actions long")
    got = [(r.pos, r.actions) for r in fc.fill_hourly(hourly, ["actions"]).orderBy("pos").collect()]
    assert got == [(0, 3), (1, 0), (2, 0), (3, 5)]


def test_split_count_and_error():
    assert len(fc.expanding_splits(336 + 720 + 48, 336, 24, 720)) == 3
    with pytest.raises(ValueError):
        fc.expanding_splits(1000, 336, 24, 720)


def test_seasonal_baselines_repeat_last_season(spark):
    values = list(range(10))
    series = _series(spark, values)
    split = fc.split_table(spark, [(0, 6, 4)])
    preds = fc.baseline_predictions(series, split, "actions", ["naive", "seasonal_naive_3", "mean"])
    got = {}
    for r in preds.collect():
        got.setdefault(r.model, {})[r.pos] = r.yhat
    assert got["naive"] == {6: 5.0, 7: 5.0, 8: 5.0, 9: 5.0}
    assert got["seasonal_naive_3"] == {6: 3.0, 7: 4.0, 8: 5.0, 9: 3.0}
    assert got["mean"] == pytest.approx({6: 2.5, 7: 2.5, 8: 2.5, 9: 2.5})


def _daily_wave(spark, days, beta=0.0, seed=0):
    """Hours with a daily wave, a slow rise, noise and, with ``beta``, a share of the users' own noise."""
    rng = np.random.default_rng(seed)
    hours = np.arange(24 * days)
    users = np.exp(5 + 0.3 * np.sin(hours / 7) + rng.normal(0, 0.2, len(hours)))
    y = np.exp(6 + 0.5 * np.sin(2 * np.pi * hours / 24) + 0.002 * hours / 24 + beta * np.log1p(users) + rng.normal(0, 0.05, len(hours)))
    rows = [(dt.datetime(2024, 6, 3) + dt.timedelta(hours=int(h)), int(h), int(a), int(u)) for h, a, u in zip(hours, y, users)]
    return spark.createDataFrame(rows, "hour_time timestamp_ntz, pos int, actions long, users long")


def test_fit_equals_weighted_least_squares(spark):
    series = _daily_wave(spark, 30, beta=0.7)
    split = fc.split_table(spark, [(0, 24 * 25, 24 * 5)])
    fits = {r.model: r for r in trend.fit(series, split).collect()}
    rows = series.where("pos < 600").orderBy("pos").toPandas()
    t = (rows.pos.to_numpy() - 599) / 24
    design = np.column_stack([np.eye(24)[rows.pos % 24], t, np.log1p(rows.users)])
    w = np.sqrt(2 ** (t / trend.HALF_LIFE_DAYS))
    best = np.linalg.lstsq(design * w[:, None], np.log1p(rows.actions) * w, rcond=None)[0]
    got = fits["dlt_users"]
    assert (got.slope, got.beta) == pytest.approx((best[24], best[25]), rel=1e-6)
    assert [got.levels[p] for p in range(24)] == pytest.approx(best[:24], rel=1e-6)
    assert fits["dlt"].beta is None and fits["dlt"].bic > got.bic
    for shrunk in ("dlt_users_ridge", "dlt_users_lasso", "dlt_users_prior"):
        assert 0.55 < fits[shrunk].beta < got.beta


def test_prior_model_never_takes_a_negative_coefficient(spark):
    series = _daily_wave(spark, 20, beta=-0.5)
    split = fc.split_table(spark, [(0, 24 * 20, 24)])
    fits = {r.model: r.beta for r in trend.fit(series, split).collect()}
    assert fits["dlt_users"] < -0.4 and fits["dlt_users_prior"] == 0.0


def test_forecast_beats_seasonal_naive(spark, sample_dir):
    naive = FC.seasonal_naive_scores(spark, sample_dir).first()
    rows = FC.forecast_intervals(spark, sample_dir).toPandas()
    assert (rows.y - rows.prediction).abs().mean() < naive.mae
    assert ((rows.lower >= 0) & (rows.lower < rows.upper)).all()


def test_bands_hold_nine_hours_in_ten(spark):
    series = _daily_wave(spark, 70).cache()
    train, test = 24 * 56, 24 * 14
    split = fc.split_table(spark, [(0, train, test)])
    predictions = trend.forecast(series, split, trend.fit(series, split, ["dlt"]))
    rows = trend.with_bands(predictions, FC._past_forecasts(spark, series, train, test, "dlt")).toPandas()
    assert len(rows) == test
    assert 0.80 <= ((rows.lower <= rows.y) & (rows.y <= rows.upper)).mean() <= 0.97


def test_next_month_continues_the_series(spark, sample_dir):
    last = FC.hourly_series_filled(spark, sample_dir).agg(F.max("hour_time")).first()[0]
    rows = FC.activity_forecast_next_month(spark, sample_dir).orderBy("hour_time").toPandas()
    assert len(rows) == 720 and rows.hour_time[0] == last + dt.timedelta(hours=1)
    assert ((rows.lower <= rows.prediction * 1.5) & (rows.lower < rows.upper)).all()


def test_backtest_ranks_three_models(spark, sample_dir):
    rows = FC.forecast_backtest(spark, sample_dir).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
    assert all(0 < r.smape < 2 and r.n_test == 720 * r.splits for r in rows)
