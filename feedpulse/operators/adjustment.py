"""What users did before an experiment: to sharpen its test, and to check its split.

Feed rows are reduced to one row per experiment and user in one pass; means, variances and covariances of the
arms then come from a single aggregation, and the adjusted values are never written out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_likes, count_views, in_days, ratio
from feedpulse.functions.distributions import normal_two_sided_p
from feedpulse.operators.experiments import arm_totals, experiment_arms
from feedpulse.operators.hypothesis import CONTROL, TEST, welch_from

DAYS_BEFORE = 7


def earlier_activity(feed: DataFrame, experiments: DataFrame, days: int = DAYS_BEFORE) -> DataFrame:
    """``(experiment_id, user_id, likes_before, views_before)`` over the ``days`` before each start, in any arm or none."""
    date = F.explode(F.sequence(F.date_sub("start_date", days), F.date_sub("start_date", 1))).alias("date")
    before = experiments.select("experiment_id", date)
    return feed.withColumn("date", F.to_date("time")).join(F.broadcast(before), "date").groupBy("experiment_id", "user_id").agg(
        count_likes().alias("likes_before"), count_views().alias("views_before")
    )


def adjusted_test(units: DataFrame, before: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch test of linearised likes as they are, and adjusted for the same users' activity before (CUPED).

    With ``y`` the linearised likes of a unit and ``x`` the same expression over the days before, the adjusted
    value is ``y - theta * (x - mean x)`` with ``theta = cov(x, y) / var(x)``. Its means and variances follow from
    those of ``x`` and ``y``. One row per experiment, also for one without units; without control views only
    the counts are known.
    """
    c = arm_totals(units).where(F.col("arm") == CONTROL).select("experiment_id", F.col("pooled_ctr").alias("c"))
    values = units.join(F.broadcast(c), "experiment_id", "left").join(before, ["experiment_id", "user_id"], "left").fillna(
        0, ["likes_before", "views_before"]
    ).select(
        "experiment_id", "arm",
        (F.col("likes") - F.col("c") * F.col("views")).alias("y"),
        (F.col("likes_before") - F.col("c") * F.col("views_before")).alias("x"),
    )

    def moments(tag: str, among: Column) -> list[Column]:
        x, y = F.when(among, F.col("x")), F.when(among, F.col("y"))
        return [
            F.count_if(among).alias(f"n_{tag}"), F.avg(x).alias(f"x_{tag}"), F.avg(y).alias(f"y_{tag}"),
            F.var_samp(x).alias(f"xx_{tag}"), F.var_samp(y).alias(f"yy_{tag}"), F.covar_samp(x, y).alias(f"xy_{tag}"),
        ]

    every = {"t": F.col("arm") == TEST, "c": F.col("arm") == CONTROL, "all": F.lit(True)}
    found = values.groupBy("experiment_id").agg(*[part for tag, among in every.items() for part in moments(tag, among)])
    found = found.withColumn("theta", F.when(F.col("xx_all") > 0, F.col("xy_all") / F.col("xx_all")).when(F.col("y_all").isNotNull(), 0.0))
    tests = []
    for name, theta in (("raw", F.lit(0.0)), ("adjusted", F.col("theta"))):
        arms = [
            part for tag in ("t", "c") for part in (
                F.col(f"n_{tag}"),
                (F.col(f"y_{tag}") - theta * (F.col(f"x_{tag}") - F.col("x_all"))).alias(f"m_{tag}"),
                F.greatest(F.col(f"yy_{tag}") - 2 * theta * F.col(f"xy_{tag}") + theta**2 * F.col(f"xx_{tag}"), F.lit(0.0)).alias(f"v_{tag}"),
            )
        ]
        tests.append(welch_from(found.select("experiment_id", *arms), ["experiment_id"]).select(
            "experiment_id", (F.col("mean_test") - F.col("mean_control")).alias(f"diff_{name}"), F.col("p_value").alias(f"p_{name}")
        ))
    explained = F.when(F.col("yy_all") > 0, 2 * F.col("theta") * F.col("xy_all") - F.col("theta") ** 2 * F.col("xx_all")) / F.col("yy_all")
    rows = found.select("experiment_id", F.col("n_t").alias("n_test"), F.col("n_c").alias("n_control"), "theta", explained.alias("variance_reduction"))
    for test in tests:  # one row per experiment
        rows = rows.join(F.broadcast(test), "experiment_id")
    return experiments.select("experiment_id").join(F.broadcast(rows), "experiment_id", "left").fillna(0, ["n_test", "n_control"]).select(
        "experiment_id", "n_test", "n_control", "theta", "variance_reduction", "diff_raw", "p_raw", "diff_adjusted", "p_adjusted"
    )


def split_health(feed: DataFrame, experiments: DataFrame, days: int = DAYS_BEFORE) -> DataFrame:
    """Per experiment: arm sizes with a chi-squared test of equality, users in both arms, and the arms' CTR before.

    Users count for an arm with any feed row under it on the experiment's days. The same arms are compared on the
    ``days`` before the start, where nothing had changed yet. One row per experiment, also for one without users.
    """
    arms = experiment_arms(experiments)
    before = arms.withColumns({"end_date": F.date_sub("start_date", 1), "start_date": F.date_sub("start_date", days)})
    spans = arms.withColumn("running", F.lit(True)).union(before.withColumn("running", F.lit(False)))
    rows = feed.join(F.broadcast(spans), "exp_group").where(F.to_date("time").between(F.col("start_date"), F.col("end_date")))
    units = rows.groupBy("experiment_id", "running", "user_id", "arm").agg(count_likes().alias("likes"), count_views().alias("views"))
    # Both rows of a user who was in two arms meet in the same task, as they share the leading keys.
    users = units.groupBy("experiment_id", "running", "user_id").agg(*[
        part for tag, arm in (("t", TEST), ("c", CONTROL)) for part in (
            F.bool_or(F.col("arm") == arm).alias(f"in_{tag}"),
            F.max(F.when(F.col("arm") == arm, ratio(F.col("likes"), F.col("views")))).alias(f"ctr_{tag}"),
        )
    ])
    running = F.col("running")
    found = users.groupBy("experiment_id").agg(
        F.count_if(running & F.col("in_t")).alias("n_test"),
        F.count_if(running & F.col("in_c")).alias("n_control"),
        F.count_if(running & F.col("in_t") & F.col("in_c")).alias("in_both"),
        *[
            part for tag in ("t", "c") for ctr in (F.when(~running, F.col(f"ctr_{tag}")),)
            for part in (F.count(ctr).alias(f"n_{tag}"), F.avg(ctr).alias(f"m_{tag}"), F.var_samp(ctr).alias(f"v_{tag}"))
        ],
    )
    tests = welch_from(found.select("experiment_id", "n_t", "m_t", "v_t", "n_c", "m_c", "v_c"), ["experiment_id"]).select(
        "experiment_id", (F.col("mean_test") - F.col("mean_control")).alias("before_diff"), F.col("p_value").alias("before_p")
    )
    sizes = found.select("experiment_id", "n_test", "n_control", "in_both").join(F.broadcast(tests), "experiment_id")
    rows = experiments.select("experiment_id").join(F.broadcast(sizes), "experiment_id", "left").fillna(0, ["n_test", "n_control", "in_both"])
    # The square root of a chi-squared value with one degree of freedom is a normal value without its sign.
    total = F.col("n_test") + F.col("n_control")
    distance = F.when(total > 0, F.abs(F.col("n_test") - F.col("n_control")) / F.sqrt(total.cast("double")))
    return rows.select("experiment_id", "n_test", "n_control", "in_both", normal_two_sided_p(distance).alias("size_p"), "before_diff", "before_p")


def span_with_days_before(experiments: DataFrame, days: int = DAYS_BEFORE) -> tuple[dt.date, dt.date] | None:
    """The first and last day that any experiment's analysis reads."""
    first, last = experiments.agg(F.date_sub(F.min("start_date"), days), F.max("end_date")).first()
    return None if first is None else (first, last)


def within(feed: DataFrame, span: tuple[dt.date, dt.date] | None) -> DataFrame:
    return feed.limit(0) if span is None else feed.where(in_days(F.col("time"), *span))
