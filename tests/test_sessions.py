"""Daily session figures on sessions made up for the tests."""

import datetime as dt

from feedpulse.operators.stretches import session_days


def _sessions(spark, rows):
    sent = spark.createDataFrame(rows, "user_id long, first string, last string, actions long")
    return sent.selectExpr("user_id", "CAST(first AS timestamp_ntz) AS first", "CAST(last AS timestamp_ntz) AS last", "actions")


def test_medians_and_peaks_across_minutes_and_midnight(spark):
    sessions = _sessions(spark, [
        (1, "2024-06-03 10:00:00", "2024-06-03 10:10:00.5", 2),
        (2, "2024-06-03 10:10:00.5", "2024-06-03 10:30:00.5", 3),
        (3, "2024-06-03 23:50:00", "2024-06-05 00:10:00", 90),
        (4, "2024-06-03 12:00:00", "2024-06-03 12:00:00", 1),
        (5, "2024-06-03 09:00:00", "2024-06-03 09:10:00.3", 2),
        (5, "2024-06-05 00:10:00.000001", "2024-06-05 00:20:00.000001", 2),
    ])
    found = {row.date.day: row[1:] for row in session_days(sessions).collect()}
    # Lengths of the first day: 10 min 0.3 s, 10 min 0.5 s, 20 min, over a day, so the middle two are 10 min 0.5 s and 20 min.
    assert found[3] == (5, 5, 98, 1, (600.5 + 1200) / 120, 2, dt.datetime(2024, 6, 3, 10, 10, 0, 500000))
    assert found[4] == (0, 0, 0, 0, None, 1, dt.datetime(2024, 6, 4))
    assert found[5] == (1, 1, 2, 0, 10.0, 1, dt.datetime(2024, 6, 5))


def test_sessions_are_read_once_for_each_figure(spark):
    """Counts, peaks, and two steps for the median; reading them more often makes large logs slow."""
    sessions = _sessions(spark, [(1, "2024-06-03 10:00:00", "2024-06-03 10:10:00", 2)])
    plan = session_days(sessions)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() <= 4
