"""Reports that use the week before an experiment, against plain computations on the whole log."""

import datetime as dt
import math
import os
import shutil

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import hypothesis
from feedpulse.plans import experiments
from feedpulse.sources.readers import read_experiments


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark, data_root, tmp_path_factory):
    """A sample log with its experiments and two more: one before the log begins, and one whose control arm has no users."""
    source, folder = os.path.join(data_root, request.param), tmp_path_factory.mktemp("experiments")
    for name in ("feed_actions", "message_actions"):
        shutil.copy(f"{source}/{name}.parquet", folder)
    table = read_experiments(spark, source)
    day = F.lit(dt.date(2020, 1, 1))
    quiet = table.limit(1).withColumns({"experiment_id": F.lit(1).cast("long"), "start_date": day, "end_date": day})
    alone = table.limit(1).withColumns({"experiment_id": F.lit(2).cast("long"), "control_group": F.lit(77)})
    table.union(quiet).union(alone).write.parquet(f"{folder}/experiments.parquet")
    return str(folder)


def tables(folder):
    log = duckdb.sql(f"SELECT user_id, exp_group, action, CAST(time AS DATE) AS day FROM '{folder}/feed_actions.parquet'").df()
    log["day"] = log["day"].dt.date
    tests = duckdb.sql(f"SELECT * FROM '{folder}/experiments.parquet/*.parquet'").fetchall()
    names = [c[0] for c in duckdb.sql(f"DESCRIBE SELECT * FROM '{folder}/experiments.parquet/*.parquet'").fetchall()]
    return log, [dict(zip(names, row)) for row in tests]


def counts(rows):
    grouped = rows.assign(likes=rows.action == "like", views=rows.action == "view").groupby("user_id")[["likes", "views"]].sum()
    return {user: (int(likes), int(views)) for user, likes, views in grouped.itertuples()}


def p_value(spark, test, control):
    rows = [("test", float(v)) for v in test] + [("control", float(v)) for v in control]
    found = hypothesis.welch_ttest(spark.createDataFrame(rows, "arm string, value double")).first()
    return found and found.p_value


def close(found, expected):
    return (found is None and expected is None) or found == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_adjusted_test_equals_a_plain_computation(spark, folder):
    log, tests = tables(folder)
    found = {r.experiment_id: r for r in experiments.cuped_report(spark, folder).collect()}
    assert set(found) == {t["experiment_id"] for t in tests}
    for test in tests:
        row, week = found[test["experiment_id"]], test["start_date"] - dt.timedelta(days=7)
        before = counts(log[(log.day >= week) & (log.day < test["start_date"])])
        during = log[(log.day >= test["start_date"]) & (log.day <= test["end_date"])]
        arms = [counts(during[during.exp_group == test[arm]]) for arm in ("test_group", "control_group")]
        assert (row.n_test, row.n_control) == tuple(map(len, arms))
        views = sum(v for _, v in arms[1].values())
        if not views:
            assert row[3:] == (None,) * 6
            continue
        c = sum(n for n, _ in arms[1].values()) / views
        y = [np.array([n - c * v for n, v in arm.values()]) for arm in arms]
        x = [np.array([n - c * v for n, v in (before.get(user, (0, 0)) for user in arm)]) for arm in arms]
        every_x, every_y = np.concatenate(x), np.concatenate(y)
        theta = np.cov(every_x, every_y)[0, 1] / every_x.var(ddof=1)
        adjusted = [b - theta * (a - every_x.mean()) for a, b in zip(x, y)]
        expected = [theta, 1 - np.concatenate(adjusted).var() / every_y.var()]
        for pair in (y, adjusted):
            expected += [pair[0].mean() - pair[1].mean(), p_value(spark, *pair)]
        assert all(map(close, row[3:], expected)), (row, expected)


def test_split_health_equals_a_plain_computation(spark, folder):
    log, tests = tables(folder)
    found = {r.experiment_id: r for r in experiments.split_health_report(spark, folder).collect()}
    assert set(found) == {t["experiment_id"] for t in tests}
    for test in tests:
        row, start = found[test["experiment_id"]], test["start_date"]
        during = log[(log.day >= start) & (log.day <= test["end_date"])]
        before = log[(log.day >= start - dt.timedelta(days=7)) & (log.day < start)]
        users = [set(during.user_id[during.exp_group == test[arm]]) for arm in ("test_group", "control_group")]
        ctr = [[n / v for n, v in counts(before[before.exp_group == test[arm]]).values() if v] for arm in ("test_group", "control_group")]
        a, b = map(len, users)
        size_p = math.erfc(math.sqrt((a - b) ** 2 / (a + b) / 2)) if a + b else None
        difference = np.mean(ctr[0]) - np.mean(ctr[1]) if all(ctr) else None
        assert row[1:4] == (a, b, len(users[0] & users[1]))
        assert all(map(close, row[4:], [size_p, difference, p_value(spark, *ctr) if all(ctr) else None]))
