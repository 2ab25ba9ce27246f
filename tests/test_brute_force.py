"""Jobs without reference SQL, checked against direct pandas/NumPy computations on a sample."""

import math
import os
import struct

import numpy as np
import pandas as pd
import pytest
import xxhash

from feedpulse.plans import experiments as E
from feedpulse.plans import forecasting as FC
from feedpulse.plans import reports as R


@pytest.fixture(scope="module")
def feed(sample_dir):
    return pd.read_parquet(os.path.join(sample_dir, "feed_actions.parquet"))


@pytest.fixture(scope="module")
def hourly(feed):
    h = feed.assign(hour=feed["time"].dt.floor("h")).groupby("hour").size()
    idx = pd.date_range(h.index.min(), h.index.max(), freq="h")
    return h.reindex(idx, fill_value=0).astype(float)


def _units(feed, sample_dir, experiment_id):
    exps = pd.read_parquet(os.path.join(sample_dir, "experiments.parquet")).set_index("experiment_id")
    e = exps.loc[experiment_id]
    day = feed["time"].dt.date
    rows = feed[(day >= e.start_date) & (day <= e.end_date) & feed["exp_group"].isin([e.test_group, e.control_group])]
    g = rows.groupby(["user_id", "exp_group"])["action"]
    u = pd.DataFrame({"likes": g.apply(lambda a: (a == "like").sum()), "views": g.apply(lambda a: (a == "view").sum())})
    u = u.reset_index()
    u["ctr"] = np.where(u["views"] > 0, u["likes"] / u["views"].where(u["views"] > 0), np.nan)
    return u, int(e.test_group), int(e.control_group)


def test_backtest_splits_match_direct_slicing(spark, sample_dir, hourly):
    got = {r.split_id: r for r in FC.backtest_splits(spark, sample_dir).collect()}
    n = len(hourly)
    count = (n - 336 - 720) // 24 + 1
    assert len(got) == count
    for j in range(count):
        train = hourly.iloc[: 336 + 24 * j]
        test = hourly.iloc[336 + 24 * j : 336 + 24 * j + 720]
        r = got[j]
        assert (r.train_start, r.train_end) == (train.index[0].to_pydatetime(), train.index[-1].to_pydatetime())
        assert (r.test_start, r.test_end) == (test.index[0].to_pydatetime(), test.index[-1].to_pydatetime())
        assert (r.train_hours, r.test_hours, r.test_actions) == (len(train), len(test), int(test.sum()))


def _scores(train, test, pred):
    y, yhat = test.to_numpy(), pred
    scale = np.mean(np.diff(train.to_numpy()) ** 2)
    keep = ~((y == 0) & (yhat == 0))
    smape = np.mean(2 * np.abs(y - yhat)[keep] / (np.abs(y) + np.abs(yhat))[keep])
    return math.sqrt(np.mean((y - yhat) ** 2) / scale), smape, np.mean(np.abs(y - yhat))


def test_seasonal_naive_scores(spark, sample_dir, hourly):
    cut = pd.Timestamp("2024-08-12")
    train, test = hourly[hourly.index < cut], hourly[hourly.index >= cut]
    last_day = train[train.index >= cut - pd.Timedelta(days=1)]
    pred = np.array([last_day[last_day.index.hour == t.hour].iloc[0] for t in test.index])
    rmsse, smape, mae = _scores(train, test, pred)
    r = FC.seasonal_naive_scores(spark, sample_dir).first()
    assert r.n_test == len(test)
    assert (r.rmsse, r.smape, r.mae) == pytest.approx((rmsse, smape, mae))


def test_baseline_ranking(spark, sample_dir, hourly):
    n = len(hourly)
    count = (n - 336 - 720) // 24 + 1
    pooled = {m: [] for m in FC.fc.BASELINES}
    rmsses = {m: [] for m in FC.fc.BASELINES}
    for j in range(count):
        train = hourly.iloc[: 336 + 24 * j]
        test = hourly.iloc[336 + 24 * j : 336 + 24 * j + 720]
        last = train.iloc[-1]
        preds = {
            "naive": np.full(len(test), last),
            "mean": np.full(len(test), train.mean()),
            "seasonal_naive_24": np.array([train.iloc[-24 + (i % 24)] for i in range(len(test))]),
            "seasonal_naive_168": np.array([train.iloc[-168 + (i % 168)] for i in range(len(test))]),
        }
        for model, p in preds.items():
            y = test.to_numpy()
            keep = ~((y == 0) & (p == 0))
            pooled[model] += list(2 * np.abs(y - p)[keep] / (np.abs(y) + np.abs(p))[keep])
            rmsses[model].append(math.sqrt(np.mean((y - p) ** 2) / np.mean(np.diff(train.to_numpy()) ** 2)))
    got = {r.model: r for r in FC.baseline_backtest_ranking(spark, sample_dir).collect()}
    order = sorted(pooled, key=lambda m: (np.mean(pooled[m]), np.mean(rmsses[m]), m))
    for rank, model in enumerate(order, 1):
        r = got[model]
        assert r.splits == count and r.rank == rank
        assert r.smape == pytest.approx(np.mean(pooled[model]))
        assert r.rmsse == pytest.approx(np.mean(rmsses[model]))


def test_approx_daily_metrics_within_bound(spark, sample_dir, feed):
    day = feed["time"].dt.date
    exact_users = feed.groupby(day)["user_id"].nunique()
    views = feed[feed["action"] == "view"]
    exact_posts = views.groupby(views["time"].dt.date)["post_id"].nunique()
    for r in R.approx_daily_metrics(spark, sample_dir).collect():
        for est, true in ((r.dau_approx, exact_users[r.date]), (r.viewed_posts_approx, exact_posts.get(r.date, 0))):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_bucket_numbers_follow_xxh64_seed0(spark, sample_dir, feed):
    units, _, _ = _units(feed, sample_dir, 102)
    buckets = E.bucket_ctr(spark, sample_dir).collect()
    expect = units.assign(
        bucket=[xxhash.xxh64_intdigest(struct.pack("<q", int(u)), 0) % 50 for u in units["user_id"]]
    ).groupby(["exp_group", "bucket"]).agg(users=("user_id", "size"), likes=("likes", "sum"), views=("views", "sum"))
    got = {(r.exp_group, r.bucket): (r.users, r.likes, r.views) for r in buckets}
    assert got == {k: tuple(int(x) for x in v) for k, v in expect.iterrows()}
    ctr9 = {}
    for (g, b), grp in units.assign(
        bucket=[xxhash.xxh64_intdigest(struct.pack("<q", int(u)), 0) % 50 for u in units["user_id"]]
    ).groupby(["exp_group", "bucket"]):
        vals = np.sort(grp["ctr"].dropna().to_numpy())
        ctr9[(g, b)] = vals[int(math.floor(0.9 * len(vals)))] if len(vals) else None
    for r in buckets:
        assert r.ctr9 == ctr9[(r.exp_group, r.bucket)]


def test_welch_and_levene_on_sample_match_numpy(spark, sample_dir, feed):
    units, tg, cg = _units(feed, sample_dir, 102)
    t = units[(units.exp_group == tg)]["ctr"].dropna().to_numpy()
    c = units[(units.exp_group == cg)]["ctr"].dropna().to_numpy()
    w = E.welch_ttest(spark, sample_dir).first()
    ut, uc = t.var(ddof=1) / len(t), c.var(ddof=1) / len(c)
    assert w.statistic == pytest.approx((t.mean() - c.mean()) / math.sqrt(ut + uc))
    assert w.df == pytest.approx((ut + uc) ** 2 / (ut**2 / (len(t) - 1) + uc**2 / (len(c) - 1)))
    zt, zc = np.abs(t - np.median(t)), np.abs(c - np.median(c))
    z = np.concatenate([zt, zc])
    big_n = len(z)
    between = len(zt) * (zt.mean() - z.mean()) ** 2 + len(zc) * (zc.mean() - z.mean()) ** 2
    within = ((zt - zt.mean()) ** 2).sum() + ((zc - zc.mean()) ** 2).sum()
    lv = E.levene_test(spark, sample_dir).first()
    assert lv.statistic == pytest.approx((big_n - 2) * between / within)


def test_ctr_histogram_counts(spark, sample_dir, feed):
    units, _, _ = _units(feed, sample_dir, 102)
    v = units.dropna(subset=["ctr"])
    lo, hi = v["ctr"].min(), v["ctr"].max()
    width = (hi - lo) / 50
    bins = np.minimum(np.floor((v["ctr"] - lo) / width), 49).astype(int) if width > 0 else np.zeros(len(v), int)
    expect = v.assign(bin=bins).groupby(["exp_group", "bin"]).size()
    got = E.ctr_histogram(spark, sample_dir).collect()
    assert len(got) == 50 * v["exp_group"].nunique()
    for r in got:
        assert r.users == expect.get((r.exp_group, r.bin), 0)
        assert r.bin_low == pytest.approx(lo + r.bin * width)


def test_linearized_likes_histogram(spark, sample_dir, feed):
    got = E.linearized_likes_histogram(spark, sample_dir).collect()
    for experiment_id in (103, 102):
        units, tg, cg = _units(feed, sample_dir, experiment_id)
        control = units[units.exp_group == cg]
        c = control["likes"].sum() / control["views"].sum()
        lin = units["likes"] - c * units["views"]
        lo, hi = lin.min(), lin.max()
        width = (hi - lo) / 50
        bins = np.minimum(np.floor((lin - lo) / width), 49).astype(int)
        expect = units.assign(bin=bins).groupby(["exp_group", "bin"]).size()
        rows = [r for r in got if r.experiment_id == experiment_id]
        assert len(rows) == 100
        for r in rows:
            assert r.users == expect.get((r.exp_group, r.bin), 0)
            assert r.bin_low == pytest.approx(lo + r.bin * width)


def test_poisson_bootstrap_matches_numpy_resampling(spark, sample_dir, feed):
    units, tg, cg = _units(feed, sample_dir, 102)
    t, c = units[units.exp_group == tg], units[units.exp_group == cg]
    rng = np.random.default_rng(0)
    reps = 4000
    wt = rng.poisson(1, (reps, len(t)))
    wc = rng.poisson(1, (reps, len(c)))
    diff = (wt @ t["likes"].to_numpy()) / (wt @ t["views"].to_numpy()) - (wc @ c["likes"].to_numpy()) / (
        wc @ c["views"].to_numpy()
    )
    r = E.poisson_bootstrap(spark, sample_dir).first()
    sd = diff.std()
    assert r.replicates == 2000
    assert r.diff_full == pytest.approx(t["likes"].sum() / t["views"].sum() - c["likes"].sum() / c["views"].sum())
    assert abs(r.mean_diff - diff.mean()) < 0.2 * sd
    assert abs(r.ci_low - np.percentile(diff, 2.5)) < 0.2 * sd
    assert abs(r.ci_high - np.percentile(diff, 97.5)) < 0.2 * sd
    assert abs(r.share_positive - (diff > 0).mean()) < 0.03


def test_aa_test_matches_numpy_subsampling(spark, sample_dir, feed):
    units, tg, cg = _units(feed, sample_dir, 101)
    t = units[units.exp_group == tg]["ctr"].dropna().to_numpy()
    c = units[units.exp_group == cg]["ctr"].dropna().to_numpy()
    s = 500 if min(len(t), len(c)) >= 1000 else min(len(t), len(c)) // 2
    rng = np.random.default_rng(1)
    ps = []
    for _ in range(3000):
        a, b = rng.choice(t, s, replace=False), rng.choice(c, s, replace=False)
        ua, ub = a.var(ddof=1) / s, b.var(ddof=1) / s
        z = abs(a.mean() - b.mean()) / math.sqrt(ua + ub)
        ps.append(math.erfc(z / math.sqrt(2)))  # normal tail; df is large here
    r = E.aa_test(spark, sample_dir).first()
    assert r.sample_size == s and r.replicates == 10000
    assert abs(r.share_significant - np.mean(np.array(ps) <= 0.05)) < 0.015 + 0.01
    assert abs(r.mean_p - np.mean(ps)) < 0.015 + 0.01
