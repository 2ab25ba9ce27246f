"""What lies behind an experiment's result: effects within groups of users, and effects on the rest of the app.

Both reduce the logs to one row per experiment, arm and user before any test; all tests then come from one
aggregation of counts, means and variances.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_likes, count_views, ratio
from feedpulse.operators.adjustment import within
from feedpulse.operators.experiments import ARM_KEYS, experiment_arms
from feedpulse.operators.hypothesis import arm_moments, welch_from, welch_ttest
from feedpulse.operators.retention import age_band

DAYS_AFTER = 7
GUARDRAILS = ["views", "likes", "active_days", "messages_sent", "returned"]


def arm_rows(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Feed rows of each experiment's arms within its dates; ``day`` is the row's date."""
    rows = feed.withColumn("day", F.to_date("time")).join(F.broadcast(experiment_arms(experiments)), "exp_group")
    return rows.where(F.col("day").between(F.col("start_date"), F.col("end_date")))


def first_known(name: str) -> Column:
    """The column's value on the earliest row that has one; of equally early ones, the smallest."""
    return F.min(F.when(F.col(name).isNotNull(), F.struct("time", F.col(name).alias("value"))))["value"]


def effect_by_segment(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch test of user ctr between the arms, within each os, gender, age band and acquisition source.

    A user counts in the segment that their first row of the experiment reports; those who never report one are
    left out of that dimension. ``p_adjusted`` allows for the number of tests of an experiment (Bonferroni).
    """
    traits = ["os", "gender", "age", "source"]
    units = arm_rows(feed, experiments).groupBy(*ARM_KEYS, "user_id").agg(
        ratio(count_likes(), count_views()).alias("value"), *[first_known(name).alias(name) for name in traits]
    )
    segments = {"os": F.col("os"), "gender": F.col("gender").cast("string"), "age_band": age_band(F.col("age")), "source": F.col("source")}
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("dimension_value")) for name, value in segments.items()])
    by = ["experiment_id", "dimension", "dimension_value"]
    obs = units.where("value is not null").select("experiment_id", "arm", "value", F.inline(pairs)).where("dimension_value is not null")
    moments = arm_moments(obs, by).withColumns({"sd_test": F.sqrt("v_t"), "sd_control": F.sqrt("v_c")})
    tests = F.count("p_value").over(Window.partitionBy("experiment_id"))
    return welch_from(moments, [*by, "sd_test", "sd_control"]).select(
        *by, "n_test", "n_control", "mean_test", "mean_control", "sd_test", "sd_control", "p_value",
        F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), F.col("p_value") * tests)).alias("p_adjusted"),
    )


def experiment_days(experiments: DataFrame, first: Column, last: Column) -> DataFrame:
    """``(experiment_id, day)`` for every day from ``first`` to ``last``; a broadcast table of experiments x days."""
    days = experiments.where(first <= last).select("experiment_id", F.explode(F.sequence(first, last)).alias("day"))
    return F.broadcast(days)


def guardrails(feed: DataFrame, messages: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compare the arms of every experiment by feed use, messages sent and users who came back.

    One row per experiment and metric, also for empty arms. ``returned`` is the share of users with a feed row in the
    ``DAYS_AFTER`` days after the end; it has no means before the log covers those days.
    """
    first, last, latest = experiments.agg(F.min("start_date"), F.max("end_date")).crossJoin(feed.agg(F.to_date(F.max("time")))).first()
    span = None if first is None else (first, last + dt.timedelta(days=DAYS_AFTER))
    feed, messages = within(feed, span), within(messages, span)
    start, end = F.col("start_date"), F.col("end_date")
    after = experiment_days(experiments, F.date_add(end, 1), F.date_add(end, DAYS_AFTER))
    back = feed.select("user_id", F.to_date("time").alias("day")).join(after, "day")
    sent = messages.select("user_id", F.to_date("time").alias("day")).join(experiment_days(experiments, start, end), "day")
    around = (
        back.select("experiment_id", "user_id", F.lit(0).alias("sent"), F.lit(1).alias("back"))
        .union(sent.select("experiment_id", "user_id", F.lit(1), F.lit(0)))
        .groupBy("experiment_id", "user_id").agg(F.sum("sent").alias("messages_sent"), F.max("back").alias("returned"))
    )
    units = arm_rows(feed, experiments).groupBy(*ARM_KEYS, "user_id").agg(
        count_views().alias("views"), count_likes().alias("likes"), F.size(F.collect_set("day")).alias("active_days")
    )
    units = units.join(around, ["experiment_id", "user_id"], "left").fillna(0, ["messages_sent", "returned"])
    values = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value")) for name in GUARDRAILS])
    tests = welch_ttest(units.select("experiment_id", "arm", F.inline(values)), ["experiment_id", "metric"])
    wanted = experiments.select("experiment_id", "end_date", F.explode(F.array(*map(F.lit, GUARDRAILS))).alias("metric"))
    known = (F.col("metric") != "returned") | (F.date_add(end, DAYS_AFTER) <= F.lit(latest))
    lift = ratio(F.col("mean_test"), F.col("mean_control")) - 1
    return wanted.join(tests, ["experiment_id", "metric"], "left").fillna(0, ["n_test", "n_control"]).select(
        "experiment_id", "metric", "n_test", "n_control",
        *[F.when(known, value).alias(name) for name, value in {
            "mean_test": F.col("mean_test"), "mean_control": F.col("mean_control"), "lift": lift, "p_value": F.col("p_value")
        }.items()],
    )
