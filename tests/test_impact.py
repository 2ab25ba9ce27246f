"""Causal impact on planted campaign series."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from feedpulse.operators import impact as im


def test_local_level_recovers_flat_level():
    rng = np.random.default_rng(2)
    y = 100 + rng.normal(0, 2, 60)
    m, p, var_w, var_e = im.local_level_mle(y)
    assert m == pytest.approx(100, abs=2)
    assert var_e == pytest.approx(4, rel=0.6)


def test_planted_doubling_is_found(spark):
    rng = np.random.default_rng(4)
    start = dt.date(2024, 7, 1)
    values = list(100 + rng.normal(0, 3, 21)) + list(200 + rng.normal(0, 3, 7)) + list(100 + rng.normal(0, 3, 14))
    rows = [(start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    daily = spark.createDataFrame(rows, "date date, views double")
    campaigns = spark.createDataFrame(
        [(1, start + dt.timedelta(days=21), start + dt.timedelta(days=27))],
        "campaign_id long, start_date date, end_date date",
    )
    windows = im.impact_windows(campaigns)
    summary = {r.analysis: r for r in im.impact_summary(im.causal_impact(daily, windows, ["views"])).collect()}
    camp = summary["campaign"]
    assert camp.relative_effect == pytest.approx(1.0, abs=0.15)
    assert camp.total_effect_lower > 0
    assert camp.tail_probability < 0.01
    after = summary["after_vs_pre"]
    assert after.total_effect_lower < 0 < after.total_effect_upper
    assert summary["after_vs_campaign"].relative_effect == pytest.approx(-0.5, abs=0.1)


def test_days_between_the_periods_widen_the_intervals():
    rng = np.random.default_rng(5)
    days = pd.date_range("2024-07-01", periods=35)
    rows = pd.DataFrame({"campaign_id": 1, "analysis": "a", "metric": "views", "date": days,
                         "value": 100 + np.cumsum(rng.normal(0, 5, 35)), "is_post": np.arange(35) >= 21, "gap": 0})
    near, far = im.impact_group(rows), im.impact_group(rows.assign(gap=7))
    var_w = near.sigma_level[0] ** 2
    assert var_w > 0
    steps = np.arange(1, 15)
    assert (far.cum_sd**2 - near.cum_sd**2).to_numpy() == pytest.approx(7 * var_w * steps**2)
    assert far.predicted.equals(near.predicted)


def test_period_without_feed_rows_is_kept(spark):
    start = dt.date(2024, 7, 1)
    daily = spark.createDataFrame([(start, *[1.0] * 7)], "date date, " + ", ".join(f"{m} double" for m in im.DAILY_METRICS))
    campaigns = spark.createDataFrame([(1, start, start)], "campaign_id long, start_date date, end_date date")
    got = {(r.period, r.days, r.mean_value) for r in im.period_metrics(daily, im.campaign_periods(campaigns)).collect()}
    assert got == {("pre", 0, None), ("campaign", 1, 1.0), ("after", 0, None)}


def test_missing_days_show_no_effect_in_a_flat_series(spark):
    """Two days before the campaign and two of its days have no value: one is null, the other not in the log."""
    start, ctr = dt.date(2024, 7, 1), [0.5 + 0.001 * (-1) ** i for i in range(28)]
    rows = [(start + dt.timedelta(days=i), None if i in (5, 23) else v) for i, v in enumerate(ctr) if i not in (12, 25)]
    campaigns = spark.createDataFrame([(1, start + dt.timedelta(days=21), start + dt.timedelta(days=27))], "campaign_id long, start_date date, end_date date")
    windows = im.impact_windows(campaigns).where("analysis = 'campaign'")
    impact = im.causal_impact(spark.createDataFrame(rows, "date date, ctr double"), windows, ["ctr"]).cache()
    points = impact.orderBy("date").collect()
    assert [p.day for p in points] == list(range(1, 8)) and [p.observed for p in points] == [1, 2, 2, 3, 3, 4, 5]
    assert points[2].actual is None and points[2].point_effect is None and points[2].cum_effect == points[1].cum_effect
    row = im.impact_summary(impact).first()
    assert row.days == 5 and abs(row.total_effect) < 0.01
    assert row.total_effect_lower < 0 < row.total_effect_upper


def test_missing_days_widen_the_intervals():
    rng = np.random.default_rng(8)
    values = 100 + np.cumsum(rng.normal(0, 5, 35))
    rows = pd.DataFrame({"campaign_id": 1, "analysis": "a", "metric": "views", "date": pd.date_range("2024-07-01", periods=35),
                         "value": values, "is_post": np.arange(35) >= 21, "gap": 0})
    lost = rows.assign(value=np.where(np.isin(np.arange(35), (18, 19, 20)), np.nan, values))
    level = im.local_level_mle(values[:18])
    found = im.impact_group(lost)
    assert found.predicted[0] == pytest.approx(level[0])
    assert ((found.upper - found.predicted) / im.Z95)[0] ** 2 == pytest.approx(level[1] + 4 * level[2] + level[3])
    # The variance of a total over days 1, 2 and 5 after the level was last seen, from the definition.
    some = im.impact_group(rows.assign(value=np.where(np.isin(np.arange(35), (23, 24)), np.nan, values)))
    m, p, var_w, var_e = im.local_level_mle(values[:21])
    walk = sum(min(i, j) for i in (1, 2, 5) for j in (1, 2, 5))
    assert some.cum_sd[4] ** 2 == pytest.approx(9 * p + walk * var_w + 3 * var_e)
