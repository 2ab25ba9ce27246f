"""Experiment operators on small hand-built unit tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import experiments as ex

UNIT_SCHEMA = "experiment_id long, arm string, exp_group int, user_id long, likes long, views long, ctr double"


def _units(spark, rows):
    full = [(1, arm, 0 if arm == "control" else 1, uid, likes, views, likes / views if views else None)
            for arm, uid, likes, views in rows]
    return spark.createDataFrame(full, UNIT_SCHEMA)


@pytest.fixture(scope="module")
def worked(spark):
    # control (1, 10), (3, 10); test (4, 10), (0, 0)
    return _units(spark, [("control", 1, 1, 10), ("control", 2, 3, 10), ("test", 3, 4, 10), ("test", 4, 0, 0)])


def test_smoothed_ctr_worked_case(worked):
    got = {r.user_id: r.smoothed_ctr for r in ex.smoothed_ctr(worked, 5.0).collect()}
    assert got[1] == pytest.approx(0.133333, abs=1e-6)
    assert got[2] == pytest.approx(0.266667, abs=1e-6)
    assert got[3] == pytest.approx(0.4)
    assert got[4] == pytest.approx(0.4)


def test_linearized_likes_worked_case(worked):
    got = {r.user_id: r.linearized for r in ex.linearized_likes(worked).collect()}
    assert got == pytest.approx({1: -1.0, 2: 1.0, 3: 2.0, 4: 0.0})


def test_linearized_sums_to_zero_over_control(spark):
    rows = [("control", i, i % 3, 5 + i % 4) for i in range(40)] + [("test", 100 + i, i % 2, 3) for i in range(30)]
    lin = ex.linearized_likes(_units(spark, rows))
    total = lin.where(F.col("arm") == "control").agg(F.sum("linearized")).first()[0]
    assert total == pytest.approx(0.0, abs=1e-9)


def test_index_quantile_rule(spark):
    rows = [("test", i, i, 1) for i in range(1, 11)]
    r = ex.quantiles_by_index(_units(spark, rows), {"q50": 0.5, "q90": 0.9}).first()
    assert (r.n, r.q50, r.q90) == (10, 6.0, 10.0)


def test_units_follow_experiment_dates_and_arms(spark):
    feed = spark.createDataFrame(
        [
            (1, 1, "view", dt.datetime(2024, 7, 1, 10), 1),
            (1, 1, "like", dt.datetime(2024, 7, 1, 11), 1),
            (1, 2, "like ", dt.datetime(2024, 7, 2, 11), 1),  # odd spelling counts as neither
            (2, 3, "view", dt.datetime(2024, 7, 8, 0, 0), 2),  # after the end date
            (3, 3, "view", dt.datetime(2024, 7, 3), None),  # no arm
            (4, 3, "view", dt.datetime(2024, 7, 3), 2),
        ],
        "user_id long, post_id long, action string, time timestamp_ntz, exp_group int",
    )
    exps = spark.createDataFrame(
        [(7, 1, 2, dt.date(2024, 7, 1), dt.date(2024, 7, 7))],
        "experiment_id long, test_group int, control_group int, start_date date, end_date date",
    )
    units = ex.experiment_units(feed, ex.experiment_arms(exps)).collect()
    got = {(r.user_id, r.arm): (r.likes, r.views, r.ctr) for r in units}
    assert got == {(1, "test"): (1, 1, 1.0), (4, "control"): (0, 1, 0.0)}


def test_bootstrap_is_seeded_and_partition_independent(spark):
    rows = [("control", i, i % 4, 5 + i % 3) for i in range(60)] + [("test", 100 + i, i % 5, 5 + i % 2) for i in range(50)]
    units = _units(spark, rows)
    a = ex.poisson_bootstrap(units, 300, seed=9).first()
    b = ex.poisson_bootstrap(units.repartition(5), 300, seed=9).first()
    assert a == b
    pooled_t = sum(i % 5 for i in range(50)) / sum(5 + i % 2 for i in range(50))
    pooled_c = sum(i % 4 for i in range(60)) / sum(5 + i % 3 for i in range(60))
    assert a.diff_full == pytest.approx(pooled_t - pooled_c)
    assert a.ci_low < a.diff_full < a.ci_high
    assert a.replicates == 300


def test_aa_replicates_draw_distinct_units(spark):
    rows = [("control", i, i % 3, 4) for i in range(30)] + [("test", 100 + i, i % 4, 4) for i in range(26)]
    units = _units(spark, rows)
    reps = ex.aa_replicates(units, replicates=50, size=500, seed=1)
    out = reps.collect()
    assert len(out) == 50
    assert {r.sample_size for r in out} == {13}
    again = ex.aa_replicates(units.repartition(3), replicates=50, size=500, seed=1).collect()
    assert sorted((r.replicate, r.p_value) for r in out) == sorted((r.replicate, r.p_value) for r in again)


def test_message_counters_with_and_without_receivers(spark):
    from feedpulse.operators.metrics import user_message_daily

    # Made-up messages: 1 -> 2 twice, 1 -> 3, 2 -> 1, all on one day.
    t = dt.datetime(2024, 7, 14, 12)
    rows = [(1, 2, t, "iOS", 1, 30), (1, 2, t, "iOS", 1, 30), (1, 3, t, "iOS", 1, 30), (2, 1, t, "Android", 0, 25)]
    msgs = spark.createDataFrame(rows, "user_id long, receiver_id long, time timestamp_ntz, os string, gender int, age int")
    got = {r.user_id: tuple(r)[5:] for r in user_message_daily(msgs).collect()}
    assert got == {1: (3, 2, 1, 1), 2: (1, 1, 2, 1)}
    with_receivers = {r.user_id: (r.os, tuple(r)[5:]) for r in user_message_daily(msgs, keep_receivers=True).collect()}
    assert with_receivers[3] == (None, (0, 0, 1, 1))
