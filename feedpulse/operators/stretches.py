"""Stretches of uninterrupted use over both logs: daily sessions, and accounts that no person could be behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import floor_minutes
from feedpulse.operators.breakdown import arm_rows


def activity_stretches(feed: DataFrame, messages: DataFrame, pause: int) -> DataFrame:
    """``(user_id, first, last, actions, feed_rows)``: runs of a user's actions without a pause of more than ``pause`` minutes.

    Actions are feed rows and messages sent. They are first reduced to the earliest and latest of each
    ``pause``-minute slot, within which no run can end, so even the busiest account comes to the window with at most one row
    per slot of the log's time span. ``pause`` divides a day.
    """
    actions = feed.select("user_id", "time", F.lit(1).alias("feed")).union(messages.select("user_id", "time", F.lit(0)))
    slots = actions.groupBy("user_id", floor_minutes(F.col("time"), pause).alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("actions"), F.sum("feed").alias("feed_rows")
    )
    ordered = Window.partitionBy("user_id").orderBy("slot")
    ends = F.col("first") > F.lag("last").over(ordered) + F.make_dt_interval(mins=F.lit(pause))
    runs = slots.withColumn("ends", F.coalesce(ends, F.lit(False)).cast("int")).withColumn("run", F.sum("ends").over(ordered))
    return runs.groupBy("user_id", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions"), F.sum("feed_rows").alias("feed_rows")
    ).drop("run")


def median_lengths(lengths: DataFrame) -> DataFrame:
    """``(date, median)``: the exact median ``length``, in microseconds, of each date.

    Counts per second of length tell which seconds hold the middle of a date; only the lengths in these are put in order.
    """
    timed = lengths.select("date", "length", F.floor(F.col("length") / 1_000_000).alias("second"))
    day = Window.partitionBy("date")
    n, total = F.col("n"), F.sum("n").over(day)
    seconds = timed.groupBy("date", "second").agg(F.count("*").alias("n")).withColumns({
        "before": F.sum("n").over(day.orderBy("second")) - n, "low": F.floor((total - 1) / 2), "high": F.floor(total / 2)
    })
    middle = seconds.where((F.col("before") <= F.col("high")) & (F.col("before") + n > F.col("low"))).drop("n")
    ordered = Window.partitionBy("date", "second").orderBy("length")
    placed = timed.join(F.broadcast(middle), ["date", "second"]).withColumn("place", F.col("before") + F.row_number().over(ordered) - 1)
    return placed.where("place IN (low, high)").groupBy("date").agg(F.avg("length").alias("median"))


def session_days(sessions: DataFrame) -> DataFrame:
    """Daily figures of ``sessions (user_id, first, last, actions)``; a session counts on the date it begins.

    ``peak_sessions`` is the most sessions open at one moment of the date, whenever they began, and ``peak_at`` the
    earliest such moment. A session adds one when it opens, or at midnight when it began earlier, and takes one away right after
    its last action. Running sums within each minute, and over the minutes of a date, find the peak without one task for a whole date.
    """
    begun = sessions.withColumns({"date": F.to_date("first"), "length": F.timestamp_diff("MICROSECOND", F.col("first"), F.col("last"))})
    daily = begun.groupBy("date").agg(
        F.count("*").alias("sessions"), F.count_distinct("user_id").alias("users"), F.sum("actions").alias("actions"),
        F.count_if(F.col("length") == 0).alias("single"),
    )
    median = median_lengths(begun.where("length > 0")).select("date", (F.col("median") / 60_000_000).alias("median_minutes"))

    covered = sessions.withColumn("date", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))))
    midnight = F.col("date").cast("timestamp_ntz")
    opens = F.greatest(F.lit(0), F.timestamp_diff("MICROSECOND", midnight, F.col("first")))
    closes = F.timestamp_diff("MICROSECOND", midnight, F.col("last")) + 1
    moves = F.array(F.struct(opens.alias("at"), F.lit(1).alias("change")), F.struct(closes.alias("at"), F.lit(-1).alias("change")))
    changes = covered.select("date", F.inline(moves)).where(F.col("at") < 86_400_000_000)
    changes = changes.withColumn("minute", F.floor(F.col("at") / 60_000_000))
    # Changes of the same moment are added together.
    level = changes.withColumn("open", F.sum("change").over(Window.partitionBy("date", "minute").orderBy("at")))
    minutes = level.groupBy("date", "minute").agg(
        F.sum("change").alias("change"), F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("top")
    )
    earlier = Window.partitionBy("date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.withColumn("open", F.col("top.open") + F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    peaks = carried.groupBy("date").agg(F.max(F.struct("open", "top.before")).alias("top"))
    moment = F.timestamp_add("MICROSECOND", -F.col("top.before"), midnight).cast("timestamp_ntz")
    return peaks.join(daily, "date", "left").join(median, "date", "left").fillna(0, ["sessions", "users", "actions", "single"]).select(
        "date", "sessions", "users", "actions", "single", "median_minutes",
        F.col("top.open").alias("peak_sessions"), moment.alias("peak_at"),
    )


def automated_accounts(feed: DataFrame, messages: DataFrame, experiments: DataFrame, pause: int = 240, hours: int = 168) -> DataFrame:
    """Accounts active for at least ``hours`` without a pause of more than ``pause`` minutes.

    Each comes with its longest such stretch (the earliest of equally long ones), its feed rows and their share of the
    log, and the experiments whose arms and dates hold rows of it.
    """
    length = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("last"))
    longest = F.min_by(F.struct("first", "last"), F.struct((-length).alias("length"), F.col("first")))
    users = activity_stretches(feed, messages, pause).groupBy("user_id").agg(
        longest.alias("longest"), F.max(length).alias("length"), F.sum("feed_rows").alias("feed_rows")
    )
    found = users.where(F.col("length") >= hours * 3_600_000_000)
    touched = arm_rows(feed, experiments).groupBy("user_id").agg(F.sort_array(F.collect_set("experiment_id")).alias("experiment_ids"))
    return found.join(touched, "user_id", "left").select(
        "user_id", F.col("longest.first").alias("stretch_start"), F.col("longest.last").alias("stretch_end"), "feed_rows",
        (F.col("feed_rows") / F.lit(feed.count())).alias("feed_share"),
        F.coalesce("experiment_ids", F.array().cast("array<bigint>")).alias("experiment_ids"),
    )
