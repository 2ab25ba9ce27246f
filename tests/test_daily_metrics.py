"""The daily feed series on rows made up for the tests."""

import datetime as dt

from feedpulse.operators.metrics import daily_metrics


def _feed(spark):
    rows = [(1, 7, "view", 3), (1, 7, "view", 3), (1, 7, "like", 3), (2, 8, "like", 3), (2, None, "view", 3), (3, 9, None, 3), (3, 9, "share", 4)]
    feed = spark.createDataFrame(rows, "user_id long, post_id long, action string, day int")
    return feed.selectExpr("user_id", "post_id", "action", "make_timestamp_ntz(2024, 6, day, 12, 0, 0) AS time")


def test_users_and_posts_count_once_a_day(spark):
    found = {row.date: row[1:] for row in daily_metrics(_feed(spark)).collect()}
    assert found == {
        dt.date(2024, 6, 3): (2, 3, 3, 2 / 3, 2.0, 1, 2),
        dt.date(2024, 6, 4): (0, 0, 1, None, 1.0, 0, 0),
    }


def test_no_row_is_copied_for_a_distinct_count(spark):
    """A copy of every row for each distinct count fills the memory of a task."""
    assert "Expand" not in daily_metrics(_feed(spark))._jdf.queryExecution().optimizedPlan().toString()
