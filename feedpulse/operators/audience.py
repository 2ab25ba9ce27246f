"""Who uses the app: rolling audiences of feed and messenger, and when users first appeared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import ratio


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``(user_id, date, previous, next, in_feed, in_messenger)``: each user's active days, with the days around them.

    Active means any feed row, or a message sent. A user's rows come down to sets of days before they
    are shuffled; a set is bounded by the days of the log.
    """
    logs = feed.select("user_id", F.to_date("time").alias("date"), F.lit(True).alias("feed")).union(
        messages.select("user_id", F.to_date("time"), F.lit(False))
    )
    users = logs.groupBy("user_id").agg(
        F.collect_set(F.when(F.col("feed"), F.col("date"))).alias("feed"),
        F.collect_set(F.when(~F.col("feed"), F.col("date"))).alias("messenger"),
    ).withColumn("days", F.sort_array(F.array_union("feed", "messenger")))
    day = F.posexplode("days").alias("at", "date")
    return users.select("user_id", "feed", "messenger", "days", day).select(
        "user_id",
        "date",
        F.get("days", F.col("at") - 1).alias("previous"),
        F.get("days", F.col("at") + 1).alias("next"),
        F.array_contains("feed", F.col("date")).alias("in_feed"),
        F.array_contains("messenger", F.col("date")).alias("in_messenger"),
    )


def app_audience(feed: DataFrame, messages: DataFrame, week: int = 7, month: int = 28) -> DataFrame:
    """Daily users of feed, messenger and both, with the users of the last ``week`` and ``month`` days.

    A user belongs to the rolling audience from an active day until ``width`` days after it. Overlapping
    stretches count as one: a user enters on a day without an active one in the ``width`` days before, and
    leaves ``width`` days after one without an active one in the ``width`` days that follow. Adding up who
    entered and who left gives each day's audience, without a copy of any row. Audiences are null until the log
    spans their width.
    """
    entered, left = F.datediff("date", "previous"), F.datediff("next", "date")
    flows = {
        f"{name}_{width}": F.count_if(days.isNull() | (days >= width))
        for width in (week, month) for name, days in (("in", entered), ("out", left))
    }
    daily = user_days(feed, messages).groupBy("date").agg(
        F.count_if(F.col("in_feed") & ~F.col("in_messenger")).alias("feed_only"),
        F.count_if(~F.col("in_feed") & F.col("in_messenger")).alias("messenger_only"),
        F.count_if(F.col("in_feed") & F.col("in_messenger")).alias("feed_and_messenger"),
        F.count("*").alias("dau"),
        *[count.alias(name) for name, count in flows.items()],
    )
    # One row per date from here on.
    number = F.unix_date("date")
    ordered, first = Window.orderBy(number), F.min("date").over(Window.partitionBy())

    def audience(width: int) -> Column:
        entries = F.sum(f"in_{width}").over(ordered.rangeBetween(Window.unboundedPreceding, 0))
        exits = F.sum(f"out_{width}").over(ordered.rangeBetween(Window.unboundedPreceding, -width))
        return F.when(F.datediff("date", first) >= width - 1, entries - F.coalesce(exits, F.lit(0)))

    return daily.withColumns({"wau": audience(week), "mau": audience(month)}).select(
        "date", "feed_only", "messenger_only", "feed_and_messenger", "dau", "wau", "mau",
        ratio(F.col("dau"), F.col("mau")).alias("stickiness"),
    )


def first_days(feed: DataFrame) -> DataFrame:
    """``(user_id, first_day)`` from a user's earliest feed row, whatever its action."""
    return feed.groupBy("user_id").agg(F.to_date(F.min("time")).alias("first_day"))


def campaign_days(campaigns: DataFrame, before: int = 21, after: int = 14) -> DataFrame:
    """``(campaign_id, start_date, end_date, date)`` for the days around every campaign that has ended."""
    days = F.explode(F.sequence(F.date_sub("start_date", before), F.date_add("end_date", after)))
    ended = campaigns.where(F.col("end_date") >= F.date_sub("start_date", before + after))
    return ended.select("campaign_id", "start_date", "end_date", days.alias("date"))


def audience_origin(feed: DataFrame, known: DataFrame, days: DataFrame) -> DataFrame:
    """Per campaign, date and origin: active users, those on their first day, and feed rows.

    ``known`` is a table of first days, ``days`` the campaign days. Users come from 'before' the campaign, from
    the 'campaign' days or from 'after' it, by their first day. Feed rows are counted per user and day before
    they meet the first days, so an account with many rows is one row a day.
    """
    active = feed.groupBy("user_id", F.to_date("time").alias("date")).agg(F.count("*").alias("rows"))
    counts = active.join(known, "user_id").groupBy("date", "first_day").agg(F.count("*").alias("users"), F.sum("rows").alias("rows"))
    origin = F.when(F.col("first_day") < F.col("start_date"), "before").when(F.col("first_day") <= F.col("end_date"), "campaign")
    return counts.join(F.broadcast(days), "date").groupBy("campaign_id", "date", origin.otherwise("after").alias("origin")).agg(
        F.sum("users").alias("users"),
        F.sum(F.when(F.col("first_day") == F.col("date"), F.col("users")).otherwise(0)).alias("new_users"),
        F.sum("rows").alias("actions"),
    )
