"""Campaign periods and causal impact of campaigns on daily metrics.

The counterfactual is a local level model (Brodersen et al. 2015, without covariates) fitted by
maximum likelihood on the pre-period: ``y_t = level_t + e_t``, ``level_t = level_(t-1) + w_t``.
It predicts a flat path at the last filtered level ``m`` with variance ``P + h var_w + var_e``
``h`` days after the pre-period. When ``g`` days lie between the two periods, the running total over
``k`` days has variance ``k^2 (P + g var_w) + var_w k (k + 1) (2k + 1) / 6 + k var_e``, since all days
share the level's walk. Days without a value are stepped over: the level drifts on, and they add to neither
total. Over the days ``s`` that have one, the total's variance is
``n^2 (P + g var_w) + var_w sum(min(i, j) for i, j in s) + n var_e``, which is the same when none is missing.

Daily series are reduced by Spark (one row per day and metric); each (campaign, analysis,
metric) series is fitted in ``applyInPandas``. Groups are tiny and independent, so the fits
spread over the cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_METRICS = ["likes", "views", "dau", "ctr", "actions_per_user", "viewed_posts", "liked_posts"]

IMPACT_COLUMNS = (
    "campaign_id long, analysis string, metric string, date date, day int, actual double, predicted double, "
    "lower double, upper double, point_effect double, observed int, cum_actual double, cum_predicted double, "
    "cum_effect double, cum_lower double, cum_upper double, cum_sd double, sigma_level double, sigma_obs double"
)

Z95 = 1.959963984540054


def campaign_periods(campaigns: DataFrame, pre_days: int = 21, after_days: int = 14) -> DataFrame:
    """``(campaign_id, period, start, end)`` for 'pre', 'campaign' and 'after' of ended campaigns."""
    ended = campaigns.where(F.col("end_date").isNotNull())
    periods = F.array(
        F.struct(F.lit("pre").alias("period"), F.date_sub("start_date", pre_days).alias("start"),
                 F.date_sub("start_date", 1).alias("end")),
        F.struct(F.lit("campaign").alias("period"), F.col("start_date").alias("start"), F.col("end_date").alias("end")),
        F.struct(F.lit("after").alias("period"), F.date_add("end_date", 1).alias("start"),
                 F.date_add("end_date", after_days).alias("end")),
    )
    return ended.select("campaign_id", F.explode(periods).alias("p")).select(
        "campaign_id", "p.period", "p.start", "p.end"
    )


def daily_long(daily: DataFrame, metrics=DAILY_METRICS) -> DataFrame:
    """``(date, metric, value)`` from the wide daily series."""
    return daily.unpivot(["date"], [F.col(m).cast("double").alias(m) for m in metrics], "metric", "value")


def _period_days(periods: DataFrame) -> DataFrame:
    days = F.when(F.col("start") <= F.col("end"), F.sequence("start", "end"))
    return periods.select("*", F.explode_outer(days).alias("date"))


def period_metrics(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Per (campaign, period, metric): days with rows, mean daily value, and relative change
    against the pre-campaign and the campaign period. Periods without rows have zero days."""
    metrics = F.explode(F.array(*[F.lit(m) for m in DAILY_METRICS])).alias("metric")
    days = _period_days(periods).select("*", metrics).join(
        daily_long(daily).withColumn("_seen", F.lit(1)), ["date", "metric"], "left"
    )
    agg = days.groupBy("campaign_id", "period", "metric").agg(
        F.count("_seen").alias("days"),
        F.avg("value").alias("mean_value"),
    )
    base = agg.groupBy("campaign_id", "metric").agg(
        F.first(F.when(F.col("period") == "pre", F.col("mean_value")), ignorenulls=True).alias("_pre"),
        F.first(F.when(F.col("period") == "campaign", F.col("mean_value")), ignorenulls=True).alias("_camp"),
    )

    def change(b: str, own: str):
        return F.when((F.col("period") != own) & (F.col(b) != 0), F.col("mean_value") / F.col(b) - 1)

    return agg.join(base, ["campaign_id", "metric"]).select(
        "campaign_id", "period", "metric", "days", "mean_value",
        change("_pre", "pre").alias("change_vs_pre"),
        change("_camp", "campaign").alias("change_vs_campaign"),
    )


def impact_windows(campaigns: DataFrame, pre_days: int = 21, after_days: int = 14,
                   open_end: str | None = None) -> DataFrame:
    """Analysis windows per campaign: ``(campaign_id, analysis, pre_start, pre_end, post_start, post_end)``.

    ``campaign``: the campaign days against the ``pre_days`` before it. ``after_vs_campaign``: the
    ``after_days`` after it with the campaign itself as the baseline. ``after_vs_pre``: the same
    days against the original pre-period. A running campaign (no end date) ends at ``open_end``.
    """
    end = F.coalesce(F.col("end_date"), F.lit(open_end).cast("date")) if open_end else F.col("end_date")
    c = campaigns.select("campaign_id", "start_date", end.alias("end_date")).where(F.col("end_date").isNotNull())
    pre_start, pre_end = F.date_sub("start_date", pre_days), F.date_sub("start_date", 1)
    after_start, after_end = F.date_add("end_date", 1), F.date_add("end_date", after_days)
    win = F.array(
        F.struct(F.lit("campaign").alias("analysis"), pre_start.alias("pre_start"), pre_end.alias("pre_end"),
                 F.col("start_date").alias("post_start"), F.col("end_date").alias("post_end")),
        F.struct(F.lit("after_vs_campaign").alias("analysis"), F.col("start_date").alias("pre_start"),
                 F.col("end_date").alias("pre_end"), after_start.alias("post_start"), after_end.alias("post_end")),
        F.struct(F.lit("after_vs_pre").alias("analysis"), pre_start.alias("pre_start"), pre_end.alias("pre_end"),
                 after_start.alias("post_start"), after_end.alias("post_end")),
    )
    return c.select("campaign_id", F.explode(win).alias("w")).select("campaign_id", "w.*")


def local_level_mle(y: np.ndarray) -> tuple[float, float, float, float]:
    """Fit the local level model; returns (final level m, its variance P, var_w, var_e).

    The likelihood is concentrated over ``var_e``; the signal ratio ``q = var_w / var_e`` is
    searched on a log grid and refined by golden-section search. ``y`` has one entry per day; on a day
    without a value (NaN) the level drifts but nothing is learned about it.
    """
    y = np.asarray(y, dtype=float)
    known = np.flatnonzero(~np.isnan(y))
    if len(known) == 0:
        return math.nan, math.nan, math.nan, math.nan
    y, n = y[known[0] :], len(y) - known[0]
    if len(known) == 1:
        return float(y[0]), 0.0, 0.0, 0.0

    def filt(q: float):
        # Diffuse start: the first observation fixes the level with unit (scaled) variance.
        m, p = y[0], 1.0
        v_sum, f_log, count = 0.0, 0.0, 0
        for t in range(1, n):
            p_pred = p + q
            if math.isnan(y[t]):
                p = p_pred
                continue
            f = p_pred + 1.0
            v = y[t] - m
            v_sum += v * v / f
            f_log += math.log(f)
            count += 1
            k = p_pred / f
            m = m + k * v
            p = p_pred * (1 - k)
        sigma2 = v_sum / count if count else 0.0
        loglik = -0.5 * (count * math.log(max(sigma2, 1e-300)) + f_log + count)
        return loglik, m, p, sigma2

    grid = np.exp(np.linspace(math.log(1e-6), math.log(1e3), 40))
    scores = [filt(q)[0] for q in grid]
    i = int(np.argmax(scores))
    lo, hi = math.log(grid[max(i - 1, 0)]), math.log(grid[min(i + 1, len(grid) - 1)])
    g = (math.sqrt(5) - 1) / 2
    for _ in range(40):
        a, b = hi - g * (hi - lo), lo + g * (hi - lo)
        if filt(math.exp(a))[0] > filt(math.exp(b))[0]:
            hi = b
        else:
            lo = a
    q = math.exp((lo + hi) / 2)
    _, m, p, sigma2 = filt(q)
    if sigma2 == 0.0:
        return float(m), 0.0, 0.0, 0.0
    # p is scaled by sigma2 (the observation variance); the level's own variance is p * sigma2.
    return float(m), float(p * sigma2), float(q * sigma2), float(sigma2)


def impact_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Counterfactual and effects for one (campaign, analysis, metric) daily series.

    Input columns: ``campaign_id, analysis, metric, date, value, is_post, gap``, one row for every day of the
    two periods, null where the day has no value; ``gap`` counts the days between them, over which the level
    goes on drifting. ``observed`` counts the days with a value, which are those that the totals cover.
    """
    pdf = pdf.sort_values("date")
    pre = pdf[~pdf["is_post"]]
    post = pdf[pdf["is_post"]].reset_index(drop=True)
    m, p, var_w, var_e = local_level_mle(pre["value"].to_numpy(dtype=float))
    k = np.arange(1, len(post) + 1, dtype=float)
    actual = post["value"].to_numpy(dtype=float)
    predicted = np.full(len(post), m)
    p += float(pdf["gap"].iloc[0]) * var_w
    sd_point = np.sqrt(p + k * var_w + var_e)
    has_value = ~np.isnan(actual)
    observed, steps = np.cumsum(has_value), np.where(has_value, k, 0.0)
    cum_actual = np.nancumsum(actual)
    cum_pred = observed * m
    shared = np.cumsum(steps * has_value + 2 * has_value * (np.cumsum(steps) - steps))
    cum_sd = np.sqrt(observed**2 * p + var_w * shared + observed * var_e)
    cum_effect = cum_actual - cum_pred
    return pd.DataFrame(
        {
            "campaign_id": pdf["campaign_id"].iloc[0],
            "analysis": pdf["analysis"].iloc[0],
            "metric": pdf["metric"].iloc[0],
            "date": post["date"],
            "day": k.astype(int),
            "actual": actual,
            "predicted": predicted,
            "lower": predicted - Z95 * sd_point,
            "upper": predicted + Z95 * sd_point,
            "point_effect": actual - predicted,
            "observed": observed,
            "cum_actual": cum_actual,
            "cum_predicted": cum_pred,
            "cum_effect": cum_effect,
            "cum_lower": cum_effect - Z95 * cum_sd,
            "cum_upper": cum_effect + Z95 * cum_sd,
            "cum_sd": cum_sd,
            "sigma_level": math.sqrt(var_w) if var_w == var_w else math.nan,
            "sigma_obs": math.sqrt(var_e) if var_e == var_e else math.nan,
        }
    )


def causal_impact(daily: DataFrame, windows: DataFrame, metrics=DAILY_METRICS) -> DataFrame:
    """Pointwise and cumulative effects for every window and metric, one fit per group."""
    from feedpulse.session import ship_package

    ship_package(daily.sparkSession)
    # A calendar of every window and metric, so that days missing from the log keep their place.
    metric = F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric")
    calendar = windows.select("*", F.explode(F.sequence("pre_start", "post_end")).alias("date")).select("*", metric)
    is_post = F.col("date") >= F.col("post_start")
    # Days between the two periods (none for adjacent periods) belong to neither.
    days = calendar.where(is_post | (F.col("date") <= F.col("pre_end"))).select(
        "campaign_id", "analysis", "metric", "date", is_post.alias("is_post"), (F.datediff("post_start", "pre_end") - 1).alias("gap")
    )
    return days.join(daily_long(daily, metrics), ["date", "metric"], "left").groupBy(
        "campaign_id", "analysis", "metric"
    ).applyInPandas(impact_group, IMPACT_COLUMNS)


def impact_summary(impact: DataFrame) -> DataFrame:
    """Per (campaign, analysis, metric): average and total actual vs predicted, absolute and
    relative effect with 95% intervals, and the one-sided tail probability of the total effect.

    ``days`` counts the days with a value; all else is null without any."""
    totals = ["cum_actual", "cum_predicted", "cum_effect", "cum_sd"]
    last = impact.groupBy("campaign_id", "analysis", "metric").agg(
        F.max_by(F.struct("observed", *totals), "day").alias("s")
    ).select("campaign_id", "analysis", "metric", "s.observed", *[F.when(F.col("s.observed") > 0, F.col(f"s.{c}")).alias(c) for c in totals])
    n = F.col("observed").cast("double")
    z = F.when(F.col("cum_sd") > 0, F.abs(F.col("cum_effect")) / F.col("cum_sd"))
    tail = F.when(z.isNotNull(), F.lit(0.5) * F.try_reflect(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), z / F.lit(math.sqrt(2))
    ).cast("double"))
    rel = F.when(F.col("cum_predicted") != 0, F.col("cum_effect") / F.col("cum_predicted"))
    rel_sd = F.when(F.col("cum_predicted") != 0, F.col("cum_sd") / F.abs(F.col("cum_predicted")))
    return last.select(
        "campaign_id", "analysis", "metric",
        F.col("observed").alias("days"),
        (F.col("cum_actual") / n).alias("avg_actual"),
        (F.col("cum_predicted") / n).alias("avg_predicted"),
        (F.col("cum_effect") / n).alias("avg_effect"),
        ((F.col("cum_effect") - Z95 * F.col("cum_sd")) / n).alias("avg_effect_lower"),
        ((F.col("cum_effect") + Z95 * F.col("cum_sd")) / n).alias("avg_effect_upper"),
        F.col("cum_actual").alias("total_actual"),
        F.col("cum_predicted").alias("total_predicted"),
        F.col("cum_effect").alias("total_effect"),
        (F.col("cum_effect") - Z95 * F.col("cum_sd")).alias("total_effect_lower"),
        (F.col("cum_effect") + Z95 * F.col("cum_sd")).alias("total_effect_upper"),
        rel.alias("relative_effect"),
        (rel - Z95 * rel_sd).alias("relative_effect_lower"),
        (rel + Z95 * rel_sd).alias("relative_effect_upper"),
        tail.alias("tail_probability"),
    )
