"""Two-sample tests on observations ``(by..., arm, value)`` with ``arm`` in {'test', 'control'}.

Each test returns one row per ``by`` key, so many experiments and metrics run in one job.
Observations are reduced to per-arm moments (t-tests, Levene) or to counts per distinct value
(rank tests); only those small results reach the p-value projection. Differences are always
test minus control.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.distributions import f_upper_p, normal_two_sided_p, t_two_sided_p
from feedpulse.operators.ranks import position_pick, running_counts

TEST, CONTROL = "test", "control"


def _clean(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("value").isNotNull() & F.col("arm").isin(TEST, CONTROL))


def _is(arm: str) -> Column:
    return F.col("arm") == F.lit(arm)


def arm_moments(obs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per key: count, mean and sample variance of each arm (one aggregate, no pivot shuffle)."""
    v = F.col("value").cast("double")
    aggs = []
    for arm, tag in ((TEST, "t"), (CONTROL, "c")):
        x = F.when(_is(arm), v)
        aggs += [
            F.count(x).alias(f"n_{tag}"),
            F.avg(x).alias(f"m_{tag}"),
            F.var_samp(x).alias(f"v_{tag}"),
        ]
    return _clean(obs).groupBy(*by).agg(*aggs)


def welch_ttest(obs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unequal-variance t-test: n, means, statistic, Welch-Satterthwaite df and two-sided p."""
    return welch_from(arm_moments(obs, by), by)


def welch_from(mom: DataFrame, by: Sequence[str]) -> DataFrame:
    """Welch test from ``arm_moments`` rows."""
    ut, uc = F.col("v_t") / F.col("n_t"), F.col("v_c") / F.col("n_c")
    ok = (F.col("n_t") >= 2) & (F.col("n_c") >= 2) & ((F.col("v_t") > 0) | (F.col("v_c") > 0))
    stat = F.when(ok, (F.col("m_t") - F.col("m_c")) / F.sqrt(ut + uc))
    df = F.when(ok, (ut + uc) ** 2 / (ut**2 / (F.col("n_t") - 1) + uc**2 / (F.col("n_c") - 1)))
    out = mom.select(
        *by,
        F.col("n_t").alias("n_test"),
        F.col("n_c").alias("n_control"),
        F.col("m_t").alias("mean_test"),
        F.col("m_c").alias("mean_control"),
        stat.alias("statistic"),
        df.alias("df"),
    )
    return out.withColumn("p_value", t_two_sided_p(F.col("statistic"), F.col("df")))


def student_ttest(obs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pooled-variance t-test with ``df = n_t + n_c - 2``."""
    return student_from(arm_moments(obs, by), by)


def student_from(mom: DataFrame, by: Sequence[str]) -> DataFrame:
    """Student test from ``arm_moments`` rows."""
    n_t, n_c = F.col("n_t"), F.col("n_c")
    dof = (n_t + n_c - 2).cast("double")
    s2 = ((n_t - 1) * F.coalesce(F.col("v_t"), F.lit(0.0)) + (n_c - 1) * F.coalesce(F.col("v_c"), F.lit(0.0))) / dof
    ok = (n_t > 0) & (n_c > 0) & (dof >= 1)
    s2 = F.when(ok, s2)
    stat = F.when(ok & (s2 > 0), (F.col("m_t") - F.col("m_c")) / F.sqrt(s2 * (F.lit(1.0) / n_t + F.lit(1.0) / n_c)))
    out = mom.select(
        *by,
        n_t.alias("n_test"),
        n_c.alias("n_control"),
        F.col("m_t").alias("mean_test"),
        F.col("m_c").alias("mean_control"),
        stat.alias("statistic"),
        dof.alias("df"),
    )
    return out.withColumn("p_value", t_two_sided_p(F.col("statistic"), F.col("df")))


def rank_stats(obs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per key, from one pass of distributed running counts over distinct values: arm sizes,
    Mann-Whitney U of the test arm, the tie term, the count of strictly winning pairs, and exact
    arm medians (mean of the two middle values for an even count)."""
    by = list(by)
    vc = (
        _clean(obs)
        .groupBy(*by, F.col("value").cast("double").alias("value"))
        .agg(F.count_if(_is(TEST)).alias("c_t"), F.count_if(_is(CONTROL)).alias("c_c"))
    )
    rc = running_counts(vc, by, "value", ["c_t", "c_c"])
    t = (F.col("c_t") + F.col("c_c")).cast("double")
    medians = []
    for c, tag in (("c_t", "t"), ("c_c", "c")):
        n = F.col(f"{c}_total")
        lo = position_pick("value", c, f"{c}_before", F.floor((n - 1) / 2))
        hi = position_pick("value", c, f"{c}_before", F.ceil((n - 1) / 2))
        medians.append(((lo + hi) / 2).alias(f"med_{tag}"))
    return rc.groupBy(*by).agg(
        F.max("c_t_total").alias("n_t"),
        F.max("c_c_total").alias("n_c"),
        F.sum(F.col("c_t") * (F.col("c_c_before") + F.col("c_c") / 2.0)).alias("u"),
        F.sum(t * t * t - t).alias("ties"),
        F.max(F.col("c_t") + F.col("c_c")).alias("max_tie"),
        F.sum(F.col("c_t") * F.col("c_c_before")).alias("wins"),
        *medians,
    )


def levene_from(obs: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test: ANOVA F of absolute deviations from arm medians.

    ``stats`` (one row per key, from ``rank_stats``) supplies the exact medians; it is broadcast,
    its size being the number of comparisons.
    """
    by = list(by)
    clean = _clean(obs).select(*by, "arm", F.col("value").cast("double").alias("value"))
    med = stats.select(*by, "med_t", "med_c")
    median = F.when(_is(TEST), F.col("med_t")).otherwise(F.col("med_c"))
    z = clean.join(F.broadcast(med), by).select(*by, "arm", F.abs(F.col("value") - median).alias("z"))
    per_arm = z.groupBy(*by, "arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("z").alias("zbar"),
        F.sum("z").alias("zsum"),
        (F.var_pop("z") * F.count(F.lit(1))).alias("ss_within"),
    )
    agg = per_arm.groupBy(*by).agg(
        F.sum(F.when(_is(TEST), F.col("n"))).alias("n_t"),
        F.sum(F.when(_is(CONTROL), F.col("n"))).alias("n_c"),
        F.sum("n").alias("big_n"),
        (F.sum("zsum") / F.sum("n")).alias("grand"),
        F.collect_list(F.struct("n", "zbar")).alias("arms"),
        F.sum("ss_within").alias("within"),
    )
    between = F.aggregate(
        "arms",
        F.lit(0.0),
        lambda acc, a: acc + a["n"] * (a["zbar"] - F.col("grand")) * (a["zbar"] - F.col("grand")),
    )
    n_t = F.coalesce(F.col("n_t"), F.lit(0)).cast("long")
    n_c = F.coalesce(F.col("n_c"), F.lit(0)).cast("long")
    ok = (n_t > 0) & (n_c > 0) & (F.col("big_n") >= 3) & (F.col("within") > 0)
    w = F.when(ok, (F.col("big_n") - 2) * between / F.col("within"))
    out = agg.select(
        *by,
        n_t.alias("n_test"),
        n_c.alias("n_control"),
        w.alias("statistic"),
        (F.col("big_n") - 2).cast("double").alias("_d2"),
    )
    return out.withColumn("p_value", f_upper_p(F.col("statistic"), F.lit(1.0), F.col("_d2"))).drop("_d2")


def levene_test(obs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Brown-Forsythe test of equal variance between the arms, per key."""
    return levene_from(obs, rank_stats(obs, by), by)


@lru_cache(maxsize=None)
def _exact_u_upper_tails(max_n: int) -> list[tuple[int, int, int, float]]:
    """P(U >= u) under the null for both arm sizes up to ``max_n`` without ties.

    The count of arrangements with statistic ``u`` satisfies
    ``f(m, n, u) = f(m - 1, n, u - n) + f(m, n - 1, u)``.
    """
    from math import comb

    f: dict[tuple[int, int], list[int]] = {}
    for m in range(0, max_n + 1):
        for n in range(0, max_n + 1):
            if m == 0 or n == 0:
                f[(m, n)] = [1]
                continue
            a, b = f[(m - 1, n)], f[(m, n - 1)]
            dist = [0] * (m * n + 1)
            for u, c in enumerate(a):
                dist[u + n] += c
            for u, c in enumerate(b):
                dist[u] += c
            f[(m, n)] = dist
    rows = []
    for m in range(1, max_n + 1):
        for n in range(1, max_n + 1):
            dist, total = f[(m, n)], comb(m + n, m)
            tail = 0
            for u in range(m * n, -1, -1):
                tail += dist[u]
                rows.append((m, n, u, tail / total))
    return rows


def exact_u_table(spark: SparkSession, max_n: int = 8) -> DataFrame:
    return spark.createDataFrame(
        _exact_u_upper_tails(max_n), "ex_n_t long, ex_n_c long, ex_u long, ex_upper double"
    )


def mann_whitney_from(stats: DataFrame, by: Sequence[str], exact_max_n: int = 8) -> DataFrame:
    """Mann-Whitney U and two-sided p from ``rank_stats`` rows.

    Exact null distribution when both arms have at most ``exact_max_n`` values and there are no
    ties; otherwise the normal approximation with tie correction and continuity correction.
    """
    by = list(by)
    n_t = F.coalesce(F.col("n_t"), F.lit(0)).cast("long")
    n_c = F.coalesce(F.col("n_c"), F.lit(0)).cast("long")
    big_n = (n_t + n_c).cast("double")
    mu = n_t * n_c / 2.0
    var = n_t * n_c / 12.0 * (big_n + 1 - F.col("ties") / (big_n * (big_n - 1)))
    z = (F.abs(F.col("u") - mu) - 0.5) / F.sqrt(var)
    base = stats.select(
        *by,
        n_t.alias("n_test"),
        n_c.alias("n_control"),
        F.col("u").alias("statistic"),
        F.when((n_t > 0) & (n_c > 0) & (var > 0), z).alias("_z"),
        ((n_t <= exact_max_n) & (n_c <= exact_max_n) & (n_t > 0) & (n_c > 0) & (F.col("max_tie") <= 1)).alias("_exact"),
        F.greatest(F.col("u"), n_t * n_c - F.col("u")).cast("long").alias("_u_hi"),
    )
    table = exact_u_table(stats.sparkSession, exact_max_n)
    joined = base.join(
        F.broadcast(table),
        F.col("_exact") & (F.col("n_test") == F.col("ex_n_t")) & (F.col("n_control") == F.col("ex_n_c"))
        & (F.col("_u_hi") == F.col("ex_u")),
        "left",
    )
    p = F.when(F.col("_exact"), F.least(F.lit(1.0), 2 * F.col("ex_upper"))).otherwise(normal_two_sided_p(F.col("_z")))
    return joined.select(*by, "n_test", "n_control", "statistic", p.alias("p_value"))


def mann_whitney(obs: DataFrame, by: Sequence[str], exact_max_n: int = 8) -> DataFrame:
    """Mann-Whitney U of the test arm with a two-sided p-value, per key."""
    return mann_whitney_from(rank_stats(obs, by), by, exact_max_n)


def prob_superiority_from(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Share of all (test, control) pairs where the test value is strictly greater."""
    n_t = F.coalesce(F.col("n_t"), F.lit(0)).cast("long")
    n_c = F.coalesce(F.col("n_c"), F.lit(0)).cast("long")
    return stats.select(
        *by,
        n_t.alias("n_test"),
        n_c.alias("n_control"),
        F.when((n_t > 0) & (n_c > 0), F.col("wins") / (n_t * n_c).cast("double")).alias("share"),
    )


def prob_superiority(obs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact probability of superiority of the test arm, per key."""
    return prob_superiority_from(rank_stats(obs, by), list(by))


def direction(mean_test: Column, mean_control: Column) -> Column:
    """'up', 'down' or 'none' comparing arm means."""
    return (
        F.when(mean_test > mean_control, "up").when(mean_test < mean_control, "down").otherwise("none")
    )
