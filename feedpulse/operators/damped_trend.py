"""Damped local trend forecasts with daily seasonality, fitted from sums.

The logarithm of an hourly series is modelled as a level per hour of the day, a linear trend and,
in some models, a multiple of the logarithm of hourly users. Older hours weigh less (half as much
every ``HALF_LIFE_DAYS``), so level and trend are local; beyond the last training hour the trend
fades by ``DAMPING`` a day. Least squares needs only sums of products per hour of the day, so
every model on every split comes from one aggregation, and no series meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import ratio

HALF_LIFE_DAYS = 14.0
DAMPING = 0.9
PRIOR_MEAN, PRIOR_SD = 0.6, 0.1

#: No regressor; users by least squares; with a normal prior and no negative coefficient; by ridge; by lasso.
MODELS = ["dlt", "dlt_users", "dlt_users_prior", "dlt_users_ridge", "dlt_users_lasso"]


def _phase_sums(series: DataFrame, splits: DataFrame) -> DataFrame:
    """Weighted sums of products of z (log actions), t (days before the forecast) and x (log users)."""
    rows = splits.select(
        "split_id", "train_hours", F.explode(F.sequence(F.lit(0), F.col("train_hours") - 1)).alias("pos")
    ).join(series, "pos")
    t = (F.col("pos") - F.col("train_hours") + 1) / F.lit(24.0)
    rows = rows.select(
        "split_id", (F.col("pos") % 24).alias("phase"), t.alias("t"), F.log1p("actions").alias("z"),
        F.log1p("users").alias("x"), F.pow(F.lit(2.0), t / HALF_LIFE_DAYS).alias("w"),
    )
    w, pairs = F.col("w"), ["zz", "tt", "xx", "tz", "xz", "tx"]
    return rows.groupBy("split_id", "phase").agg(
        F.sum("w").alias("w"),
        *[F.sum(w * F.col(a)).alias(a) for a in "ztx"],
        *[F.sum(w * F.col(p[0]) * F.col(p[1])).alias(p) for p in pairs],
    )


def _divided(a: Column, b: Column) -> Column:
    return F.coalesce(ratio(a, b), F.lit(0.0))


def fit(series: DataFrame, splits: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Per (model, split): ``slope`` a day, ``beta`` of users, ``sigma``, ``bic`` and ``levels`` by hour of the day.

    ``series`` has ``pos, actions, users``. Ridge takes its penalty from the least-squares fit
    (residual variance over squared coefficient); lasso moves the coefficient towards zero by
    ``sqrt(log n)`` standard errors. ``beta`` is null in the model without users.
    """
    # Products of deviations from the means of the same hour of the day leave seasonality out.
    within = {p: F.sum(F.col(p) - F.col(p[0]) * F.col(p[1]) / F.col("w")).alias(f"s_{p}")
              for p in ("zz", "tt", "xx", "tz", "xz", "tx")}
    sums = _phase_sums(series, splits).groupBy("split_id").agg(
        F.sum("w").alias("n"), *within.values(), F.collect_list(F.struct("phase", "w", "z", "t", "x")).alias("phases")
    )
    s = {p: F.col(f"s_{p}") for p in within}
    n, model, beta, slope = F.col("n"), F.col("model"), F.col("b"), F.col("slope")
    # What is left of users and actions once the trend is taken out.
    xx, xz = s["xx"] - _divided(s["tx"] * s["tx"], s["tt"]), s["xz"] - _divided(s["tx"] * s["tz"], s["tt"])
    zz = s["zz"] - _divided(s["tz"] * s["tz"], s["tt"])
    plain = sums.withColumns({"xx": xx, "xz": xz}).withColumn("ols", _divided(F.col("xz"), F.col("xx")))
    plain = plain.withColumn("var", F.greatest(zz - F.col("ols") * F.col("xz"), F.lit(1e-12)) / n)
    ols, var = F.col("ols"), F.col("var")
    weight = var / F.lit(PRIOR_SD**2)
    prior = (F.col("xz") + weight * PRIOR_MEAN) / (F.col("xx") + weight)
    ridge = _divided(F.col("xz"), F.col("xx") + _divided(var, ols * ols))
    step = F.sqrt(_divided(var * F.log(F.greatest(n, F.lit(1.0))), F.col("xx")))
    lasso = F.signum(ols) * F.greatest(F.abs(ols) - step, F.lit(0.0))
    chosen = (
        F.when(model == "dlt_users", ols)
        .when(model == "dlt_users_prior", F.greatest(prior, F.lit(0.0)))
        .when(model == "dlt_users_ridge", ridge)
        .when(model == "dlt_users_lasso", lasso)
        .otherwise(F.lit(0.0))
    )
    fitted = plain.withColumn("model", F.explode(F.array(*[F.lit(m) for m in models]))).withColumn("b", chosen)
    fitted = fitted.withColumn("slope", _divided(s["tz"] - beta * s["tx"], s["tt"]))
    left = zz - 2 * beta * F.col("xz") + beta * beta * F.col("xx")
    variance = F.greatest(left, F.lit(1e-12)) / n
    parameters = F.when(model == "dlt", 26).otherwise(27)  # 24 levels, trend, variance, users
    level = F.transform("phases", lambda p: F.struct(
        p["phase"].alias("phase"), ((p["z"] - slope * p["t"] - beta * p["x"]) / p["w"]).alias("level")))
    return fitted.select(
        "model", "split_id", "slope", F.when(model != "dlt", beta).alias("beta"), F.sqrt(variance).alias("sigma"),
        (n * F.log(variance) + parameters * F.log(n)).alias("bic"), F.map_from_entries(level).alias("levels"),
    )


def forecast(series: DataFrame, splits: DataFrame, fits: DataFrame) -> DataFrame:
    """Predictions for the test hours of every split, with ``lead`` (whole weeks ahead) and ``log_error``.

    Models with users read the users of the test hour itself. Hours that ``series`` lacks are left out.
    """
    hours = splits.select(
        "split_id", "train_hours",
        F.explode(F.sequence(F.col("train_hours"), F.col("train_hours") + F.col("test_hours") - 1)).alias("pos"),
    ).join(series, "pos").join(fits, "split_id")
    ahead = F.col("pos") - F.col("train_hours")
    trend = F.col("slope") * DAMPING * (1 - F.pow(F.lit(DAMPING), (ahead + 1) / F.lit(24.0))) / (1 - DAMPING)
    users = F.coalesce(F.col("beta") * F.log1p("users"), F.lit(0.0))
    log = F.greatest(F.try_element_at("levels", (F.col("pos") % 24)) + trend + users, F.lit(0.0))
    return hours.select(
        "model", "split_id", "pos", "hour_time", F.col("actions").cast("double").alias("y"),
        F.expm1(log).alias("prediction"), "slope", "beta", "sigma", "bic",
        F.floor(ahead / 168).cast("int").alias("lead"), (F.log1p("actions") - log).alias("log_error"),
    )


def with_bands(predictions: DataFrame, past: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Add ``lower`` and ``upper``: the prediction moved by quantiles of past errors.

    ``past`` holds forecasts of hours that are known; errors count for the same hour of the day, as
    quiet hours scatter more, and the same lead. Redrawing from these errors without end gives the
    same quantiles. Hours without such errors have null bands.
    """
    hour = (F.col("pos") % 24).alias("_hour")
    errors = past.groupBy("model", "lead", hour).agg(
        F.percentile("log_error", low).alias("_low"), F.percentile("log_error", high).alias("_high")
    )
    log = F.log1p("prediction")
    return predictions.withColumn("_hour", hour).join(errors, ["model", "lead", "_hour"], "left").withColumns({
        "lower": F.greatest(F.expm1(log + F.col("_low")), F.lit(0.0)),
        "upper": F.greatest(F.expm1(log + F.col("_high")), F.lit(0.0)),
    }).drop("_low", "_high", "_hour")
