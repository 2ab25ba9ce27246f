"""Retention and lifecycle on small hand-built activity."""

import datetime as dt

import pytest

from feedpulse.operators import retention as r

FEED = "user_id long, time timestamp_ntz, source string"


def _feed(spark, days_by_user, source="organic", month=1):
    rows = [(u, dt.datetime(2024, month, d, 12), source) for u, days in days_by_user.items() for d in days]
    return spark.createDataFrame(rows, FEED)


def test_cohort_cells_and_weighted_retention(spark):
    # u1 active January 1-3, u2 on 1 and 3, u3 on 2 and 3, u4 on 2.
    feed = _feed(spark, {1: [1, 2, 3], 2: [1, 3], 3: [2, 3], 4: [2]})
    cells = r.cohort_retention(feed, "2024-01-05", lookback_days=30, days=(1, 2))
    got = sorted((c.start_dt.day, c.action_dt.day, c.retained_users, c.cohort_size) for c in cells.collect())
    assert got == [(1, 2, 1, 2), (1, 3, 2, 2), (2, 3, 1, 2)]
    assert r.weighted_retention(cells).first().weighted_retention == 67.0
    dense = r.cohort_retention(feed, "2024-01-05", lookback_days=30, days=(1, 2), dense=True)
    assert r.weighted_retention(dense).first().weighted_retention == 50.0


def test_cohort_rows_count_any_source_as_activity(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 9), "ads"), (1, dt.datetime(2024, 1, 2, 9), None)]
    feed = spark.createDataFrame(rows, FEED)
    cells = r.cohort_retention(feed, "2024-01-05", days=(1, 7)).collect()
    assert [(c.source, c.days, c.retained_users) for c in cells] == [("ads", 1, 1)]


def test_weekly_lifecycle_worked_case(spark):
    # One user active in the weeks of January 1, 8 and 22.
    feed = _feed(spark, {1: [2, 9, 23]})
    got = sorted((w.week_dt.day, w.status, w.cnt_users) for w in r.weekly_lifecycle(feed, "2024-01-24").collect())
    assert got == [(1, "new", 1), (8, "retained", 1), (15, "gone", -1), (22, "new", 1)]
    split = sorted((w.week_dt.day, w.status) for w in r.weekly_lifecycle(feed, "2024-01-24", True).collect())
    assert (22, "resurrected") in split and (1, "new") in split


def test_active_weeks_gap(spark):
    feed = _feed(spark, {1: [2, 3, 23], 2: [10]})
    got = {w.user_id: (w.n_weeks, w.longest_gap_weeks) for w in r.user_active_weeks(feed).collect()}
    assert got == {1: (2, 2), 2: (1, 0)}


@pytest.mark.parametrize("lookback", [None, 30])
def test_repeated_rows_change_nothing(spark, lookback):
    base = {1: [1, 2], 2: [1, 3]}
    once = r.cohort_retention(_feed(spark, base), "2024-01-05", lookback, days=(1, 7)).collect()
    doubled = _feed(spark, base).unionByName(_feed(spark, base))
    twice = r.cohort_retention(doubled, "2024-01-05", lookback, days=(1, 7)).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))
