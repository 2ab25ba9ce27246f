"""Experiment jobs: unit tables, per-test results, bootstrap, A/A check and combined reports.

Experiment definitions (arms and dates) come from the experiments table. Its overall date span
is read once (a one-row aggregate) and applied as a literal time filter so the feed scan skips
row groups outside every experiment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import adjustment as ad
from feedpulse.operators import breakdown
from feedpulse.operators import experiments as ex
from feedpulse.operators import hypothesis as hy
from feedpulse.operators.metrics import histogram
from feedpulse.session import materialize
from feedpulse.sources.readers import read_experiments, read_feed, read_messages

AB_EXPERIMENT = 102
AA_EXPERIMENT = 101
LINEARIZATION_EXPERIMENTS = (103, 102)


def load_units(
    spark: SparkSession, data_dir: str, experiment_ids: Sequence[int] | None = None, materialize: bool = False
) -> DataFrame:
    """Unit table of the given experiments (all experiments when ``None``).

    With ``materialize`` the table is checkpointed to the shared checkpoint folder: jobs that run
    several tests on it then plan and run each test from a short lineage, and a lost executor
    does not send them back to the raw log.
    """
    experiments = read_experiments(spark, data_dir)
    if experiment_ids is not None:
        experiments = experiments.where(F.col("experiment_id").isin(list(experiment_ids)))
    span = experiments.agg(F.min("start_date"), F.max("end_date")).first()
    arms = ex.experiment_arms(experiments)
    feed = read_feed(spark, data_dir)
    if span is None or span[0] is None:
        units = ex.experiment_units(feed.limit(0), arms)
    else:
        units = ex.experiment_units(feed, arms, (span[0], span[1]))
    return _materialized(units) if materialize else units


def _materialized(df: DataFrame) -> DataFrame:
    return materialize(df, "experiments")


def user_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Per-user likes, views and ctr in both arms of one experiment."""
    return load_units(spark, data_dir, [experiment_id]).select("user_id", "exp_group", "likes", "views", "ctr")


def experiment_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, totals, pooled and mean unit ctr of both arms of every experiment, arms without units included."""
    arms = ex.experiment_arms(read_experiments(spark, data_dir)).select(*ex.ARM_KEYS).distinct()
    totals = arms.join(ex.arm_totals(load_units(spark, data_dir)), ex.ARM_KEYS, "left")
    return totals.fillna(0, ["units", "units_with_views", "likes", "views"]).select(
        "experiment_id", "arm", "exp_group", "units", "units_with_views", "likes", "views", "pooled_ctr", "mean_ctr"
    )


def _ctr_obs(spark: SparkSession, data_dir: str, experiment_id: int) -> DataFrame:
    return ex.observations(load_units(spark, data_dir, [experiment_id]), "ctr")


def _wanted(spark: SparkSession, data_dir: str, experiment_ids: Sequence[int] | None = None) -> DataFrame:
    """The given experiments (all when ``None``) that the experiments table lists."""
    experiments = read_experiments(spark, data_dir).select("experiment_id").distinct()
    return experiments if experiment_ids is None else experiments.where(F.col("experiment_id").isin(list(experiment_ids)))


def _every(rows: DataFrame, **values: Sequence[str]) -> DataFrame:
    """``rows`` for every combination of the given values."""
    for name, options in values.items():
        rows = rows.withColumn(name, F.explode(F.array(*[F.lit(option) for option in options])))
    return rows


def _filled(wanted: DataFrame, tests: DataFrame) -> DataFrame:
    """Test results for every wanted key, with zero counts where there was nothing to test."""
    rows = wanted.join(F.broadcast(tests), wanted.columns, "left")
    return rows.fillna(0, [c for c in ("n_test", "n_control") if c in rows.columns])


def _with_empty(spark: SparkSession, data_dir: str, experiment_ids: Sequence[int], tests: DataFrame) -> DataFrame:
    """Test results of the given experiments, with a row of zero counts for one without any units."""
    return _filled(_wanted(spark, data_dir, experiment_ids), tests)


def welch_ttest(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Welch t-test of per-user ctr, test minus control."""
    tests = hy.welch_ttest(_ctr_obs(spark, data_dir, experiment_id), ["experiment_id"])
    return _with_empty(spark, data_dir, [experiment_id], tests)


def student_ttest(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Pooled-variance t-test of per-user ctr."""
    tests = hy.student_ttest(_ctr_obs(spark, data_dir, experiment_id), ["experiment_id"])
    return _with_empty(spark, data_dir, [experiment_id], tests).select(
        "experiment_id", "n_test", "n_control", "statistic", "df", "p_value"
    )


def levene_test(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Brown-Forsythe test of equal ctr variance between arms."""
    tests = hy.levene_test(_ctr_obs(spark, data_dir, experiment_id), ["experiment_id"])
    return _with_empty(spark, data_dir, [experiment_id], tests)


def mann_whitney(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Mann-Whitney U of per-user ctr with a two-sided p-value."""
    tests = hy.mann_whitney(_ctr_obs(spark, data_dir, experiment_id), ["experiment_id"])
    return _with_empty(spark, data_dir, [experiment_id], tests)


def prob_superiority(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Exact share of (test, control) user pairs with higher test ctr."""
    tests = hy.prob_superiority(_ctr_obs(spark, data_dir, experiment_id), ["experiment_id"])
    return _with_empty(spark, data_dir, [experiment_id], tests)


def prob_superiority_linearized(
    spark: SparkSession, data_dir: str, experiment_ids: Sequence[int] = LINEARIZATION_EXPERIMENTS
) -> DataFrame:
    """Exact share of (test, control) user pairs with more linearised test likes, per experiment."""
    units = load_units(spark, data_dir, experiment_ids, materialize=True)
    obs = ex.scaled_linearized_likes(units)
    shares = hy.prob_superiority(obs, ["experiment_id"])
    known = obs.groupBy("experiment_id").agg(F.bool_and("has_ratio").alias("_known"))
    return _with_empty(spark, data_dir, experiment_ids, shares.join(known, "experiment_id")).select(
        "experiment_id", "n_test", "n_control", F.when(F.col("_known"), F.col("share")).alias("share")
    )


def arm_ctr_quantile(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Exact median and 90th percentile of user ctr per arm (index rule, no interpolation)."""
    units = load_units(spark, data_dir, [experiment_id])
    return ex.quantiles_by_index(units, {"q50": 0.5, "q90": 0.9}).select(
        "exp_group", "n", "q50", "q90"
    )


def approx_arm_ctr_quantiles(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Approximate deciles of user ctr per arm."""
    units = load_units(spark, data_dir, [experiment_id])
    levels = [round(0.1 * i, 1) for i in range(1, 10)]
    return ex.approx_quantiles(units, levels).select("exp_group", "level", "n", "value")


def smoothed_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, alpha: float = 5.0) -> DataFrame:
    """Per-user ctr shrunk toward the user's own arm's pooled ctr."""
    units = load_units(spark, data_dir, [experiment_id], materialize=True)
    return ex.smoothed_ctr(units, alpha).select("user_id", "exp_group", "likes", "views", "ctr", "smoothed_ctr")


def smoothed_ctr_ttest(
    spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, alpha: float = 5.0
) -> DataFrame:
    """Welch t-test of smoothed per-user ctr."""
    units = ex.smoothed_ctr(load_units(spark, data_dir, [experiment_id]), alpha)
    tests = hy.welch_ttest(ex.observations(units, "smoothed_ctr"), ["experiment_id"])
    return _with_empty(spark, data_dir, [experiment_id], tests).select(
        "experiment_id", "n_test", "n_control", "statistic", "df", "p_value"
    )


def linearized_likes(
    spark: SparkSession, data_dir: str, experiment_ids: Sequence[int] = LINEARIZATION_EXPERIMENTS
) -> DataFrame:
    """Per-user likes minus the control arm's pooled ctr times views, per experiment."""
    units = load_units(spark, data_dir, experiment_ids, materialize=True)
    return ex.linearized_likes(units).select("experiment_id", "user_id", "exp_group", "likes", "views", "linearized")


def _metric_obs(units: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Long observations ``(experiment_id, metric, arm, value)`` for several unit columns."""
    parts = [
        ex.observations(units, column).withColumn("metric", F.lit(name))
        for name, column in metrics.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("experiment_id", "metric", "arm", "value")


def linearization_report(
    spark: SparkSession, data_dir: str, experiment_ids: Sequence[int] = LINEARIZATION_EXPERIMENTS
) -> DataFrame:
    """Welch test on ctr and on linearised likes per experiment, and whether linearisation lowers p."""
    units = ex.linearized_likes(load_units(spark, data_dir, experiment_ids, materialize=True))
    obs = _metric_obs(units, {"ctr": "ctr", "linearized_likes": "linearized"})
    tests = _materialized(hy.welch_ttest(obs, ["experiment_id", "metric"]))
    ctr_p = tests.where(F.col("metric") == "ctr").select("experiment_id", F.col("p_value").alias("_ctr_p"))
    wanted = _every(_wanted(spark, data_dir, experiment_ids), metric=["ctr", "linearized_likes"])
    return _filled(wanted, tests).join(ctr_p, "experiment_id", "left").select(
        "experiment_id",
        "metric",
        "n_test",
        "n_control",
        "statistic",
        "p_value",
        F.when(F.col("metric") == "linearized_likes", F.col("p_value") < F.col("_ctr_p")).alias("p_lowered"),
    )


def bucket_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, buckets: int = 50) -> DataFrame:
    """Per arm and hash bucket of users: pooled ctr and 90th percentile of user ctr."""
    units = load_units(spark, data_dir, [experiment_id])
    return ex.bucket_metrics(units, buckets).select(
        "exp_group", "bucket", "users", "likes", "views", "bucket_ctr", "ctr9"
    )


def _bucket_obs(units: DataFrame, buckets: int) -> DataFrame:
    b = ex.bucket_metrics(units, buckets)
    return _metric_obs(b, {"bucket_ctr": "bucket_ctr", "ctr9": "ctr9"})


def bucket_ctr_tests(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, buckets: int = 50) -> DataFrame:
    """Welch and Mann-Whitney tests on bucket-level pooled ctr and 90th-percentile ctr."""
    obs = _materialized(_bucket_obs(load_units(spark, data_dir, [experiment_id], materialize=True), buckets))
    welch = hy.welch_ttest(obs, ["metric"]).select(
        "metric", F.lit("welch").alias("test"), "n_test", "n_control", "statistic", "p_value"
    )
    mw = hy.mann_whitney(obs, ["metric"]).select(
        "metric", F.lit("mann_whitney").alias("test"), "n_test", "n_control", "statistic", "p_value"
    )
    wanted = _every(spark.range(1), metric=["bucket_ctr", "ctr9"], test=["welch", "mann_whitney"]).drop("id")
    return _filled(wanted, welch.unionByName(mw))


def poisson_bootstrap(
    spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, replicates: int = 2000, seed: int = 20240701
) -> DataFrame:
    """Poisson bootstrap interval of the pooled-ctr difference."""
    found = ex.poisson_bootstrap(load_units(spark, data_dir, [experiment_id]), replicates, seed)
    return _with_empty(spark, data_dir, [experiment_id], found).fillna(0, ["replicates"])


def _aa_pvalues(spark: SparkSession, data_dir: str, experiment_id: int, replicates: int, size: int, seed: int) -> DataFrame:
    return ex.aa_replicates(load_units(spark, data_dir, [experiment_id], materialize=True), replicates, size, seed)


def aa_test(
    spark: SparkSession,
    data_dir: str,
    experiment_id: int = AA_EXPERIMENT,
    replicates: int = 10000,
    size: int = 500,
    alpha: float = 0.05,
    seed: int = 20240624,
) -> DataFrame:
    """Share of A/A subsample Welch tests with p <= alpha, and their mean p.

    Arms too small to draw from give samples of size 0, none of which is significant."""
    p = _aa_pvalues(spark, data_dir, experiment_id, replicates, size, seed)
    found = p.groupBy("experiment_id", "sample_size").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg(F.when(F.col("p_value") <= alpha, 1.0).otherwise(0.0)).alias("share_significant"),
        F.avg("p_value").alias("mean_p"),
    )
    return _with_empty(spark, data_dir, [experiment_id], found).fillna(
        {"replicates": replicates, "sample_size": 0, "share_significant": 0.0}
    ).select("experiment_id", "replicates", "sample_size", "share_significant", "mean_p")


def aa_pvalue_histogram(
    spark: SparkSession,
    data_dir: str,
    experiment_id: int = AA_EXPERIMENT,
    replicates: int = 10000,
    size: int = 500,
    bins: int = 50,
    seed: int = 20240624,
) -> DataFrame:
    """A/A replicate p-values on equal bins of [0, 1], empty bins included."""
    p = _aa_pvalues(spark, data_dir, experiment_id, replicates, size, seed).where(F.col("p_value").isNotNull())
    width = 1.0 / bins
    counts = p.groupBy(F.least(F.floor(F.col("p_value") / width), F.lit(bins - 1)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.col("bin") * width).alias("bin_low"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def _three_tests(obs: DataFrame, by: list[str]) -> DataFrame:
    """Welch, Mann-Whitney and Levene rows per key, sharing one pass of moments and of ranks,
    with the direction of change of the arm means."""
    cols = [*by, "test", "n_test", "n_control", "statistic", "p_value"]
    mom = _materialized(hy.arm_moments(obs, by))
    stats = _materialized(hy.rank_stats(obs, by))
    welch = hy.welch_from(mom, by).withColumn("test", F.lit("welch")).select(*cols)
    mw = hy.mann_whitney_from(stats, by).withColumn("test", F.lit("mann_whitney")).select(*cols)
    lev = hy.levene_from(obs, stats, by).withColumn("test", F.lit("levene")).select(*cols)
    direction = mom.select(*by, hy.direction(F.col("m_t"), F.col("m_c")).alias("direction"))
    return welch.unionByName(mw).unionByName(lev).join(direction, by, "left")


def ab_test_report(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, buckets: int = 50) -> DataFrame:
    """ctr, smoothed ctr, bucket ctr and bucket 90th percentile under Welch, Mann-Whitney and
    Levene tests, with the direction of change."""
    units = ex.smoothed_ctr(load_units(spark, data_dir, [experiment_id], materialize=True), 5.0)
    user_obs = _metric_obs(units, {"ctr": "ctr", "smoothed_ctr": "smoothed_ctr"})
    obs = _materialized(user_obs.unionByName(_bucket_obs(units, buckets)))
    metrics, tests = ["ctr", "smoothed_ctr", "bucket_ctr", "ctr9"], ["welch", "mann_whitney", "levene"]
    return _filled(_every(spark.range(1), metric=metrics, test=tests).drop("id"), _three_tests(obs, ["metric"])).select(
        "metric", "test", "n_test", "n_control", "statistic", "p_value",
        F.coalesce(F.col("direction"), F.lit("none")).alias("direction"),
    )


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment: ctr and linearised likes under Levene, a t-test chosen by Levene
    (Student when its p >= 0.05, else Welch) and Mann-Whitney, with significance and direction."""
    units = ex.linearized_likes(load_units(spark, data_dir, materialize=True))
    obs = _materialized(_metric_obs(units, {"ctr": "ctr", "linearized_likes": "linearized"}))
    by = ["experiment_id", "metric"]
    mom = _materialized(hy.arm_moments(obs, by))
    stats = _materialized(hy.rank_stats(obs, by))
    lev = hy.levene_from(obs, stats, by)
    welch = hy.welch_from(mom, by).select(*by, F.col("statistic").alias("w_stat"), F.col("p_value").alias("w_p"))
    student = hy.student_from(mom, by).select(*by, F.col("statistic").alias("s_stat"), F.col("p_value").alias("s_p"))
    use_student = F.coalesce(F.col("lev_p") >= 0.05, F.lit(False))
    t_rows = (
        lev.select(*by, F.col("p_value").alias("lev_p"))
        .join(welch, by, "full")
        .join(student, by, "full")
        .select(
            *by,
            F.lit("t_test").alias("test"),
            F.when(use_student, "student").otherwise("welch").alias("t_variant"),
            F.when(use_student, F.col("s_stat")).otherwise(F.col("w_stat")).alias("statistic"),
            F.when(use_student, F.col("s_p")).otherwise(F.col("w_p")).alias("p_value"),
        )
    )
    none = F.lit(None).cast("string").alias("t_variant")
    lev_rows = lev.select(*by, F.lit("levene").alias("test"), none, "statistic", "p_value")
    mw_rows = hy.mann_whitney_from(stats, by).select(*by, F.lit("mann_whitney").alias("test"), none, "statistic", "p_value")
    direction = mom.select(*by, hy.direction(F.col("m_t"), F.col("m_c")).alias("direction"))
    wanted = _every(_wanted(spark, data_dir), metric=["ctr", "linearized_likes"], test=["levene", "t_test", "mann_whitney"])
    rows = _filled(wanted, lev_rows.unionByName(t_rows).unionByName(mw_rows))
    return rows.join(direction, by, "left").select(
        *by,
        "test",
        F.when(F.col("test") == "t_test", F.coalesce("t_variant", F.lit("welch"))).alias("t_variant"),
        "statistic",
        "p_value",
        F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"),
        F.coalesce(F.col("direction"), F.lit("none")).alias("direction"),
    )


def ctr_histogram(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, bins: int = 50) -> DataFrame:
    """Per-user ctr of both arms on equal-width bins shared by the arms."""
    units = load_units(spark, data_dir, [experiment_id], materialize=True)
    arms = ex.experiment_arms(read_experiments(spark, data_dir).where(F.col("experiment_id") == experiment_id))
    return histogram(units.select("exp_group", "ctr"), "ctr", ["exp_group"], bins, groups=arms)


def linearized_likes_histogram(
    spark: SparkSession, data_dir: str, experiment_ids: Sequence[int] = LINEARIZATION_EXPERIMENTS, bins: int = 50
) -> DataFrame:
    """Per experiment and arm, linearised likes on equal-width bins shared by the two arms."""
    units = ex.linearized_likes(load_units(spark, data_dir, experiment_ids, materialize=True))
    return histogram(units.select("experiment_id", "exp_group", "linearized"), "linearized", ["exp_group"], bins,
                     range_by=["experiment_id"])


def experiment_mde(
    spark: SparkSession, data_dir: str, alpha: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Minimum detectable difference in mean user ctr for every experiment, at the given
    significance and power: ``(z_(1 - alpha/2) + z_power) * sqrt(v_t / n_t + v_c / n_c)``,
    also relative to the control mean."""
    from statistics import NormalDist

    z = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    mom = hy.arm_moments(ex.observations(load_units(spark, data_dir), "ctr"), ["experiment_id"])
    se = F.sqrt(F.col("v_t") / F.col("n_t") + F.col("v_c") / F.col("n_c"))
    mde = F.when((F.col("n_t") >= 2) & (F.col("n_c") >= 2), F.lit(z) * se)
    return mom.select(
        "experiment_id",
        F.col("n_t").alias("n_test"),
        F.col("n_c").alias("n_control"),
        F.col("m_c").alias("mean_control"),
        mde.alias("mde"),
        F.when(F.col("m_c") != 0, mde / F.col("m_c")).alias("mde_relative"),
    )


def cuped_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's linearised likes, tested as they are and adjusted for each user's week before it."""
    experiments = read_experiments(spark, data_dir)
    feed = ad.within(read_feed(spark, data_dir), ad.span_with_days_before(experiments))
    return ad.adjusted_test(load_units(spark, data_dir, materialize=True), ad.earlier_activity(feed, experiments), experiments)


def split_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every experiment's split can be trusted: arm sizes, users in both arms, and CTR the week before."""
    experiments = read_experiments(spark, data_dir)
    return ad.split_health(ad.within(read_feed(spark, data_dir), ad.span_with_days_before(experiments)), experiments)


def experiment_effect_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an experiment's CTR effect comes from certain users: its test by os, gender, age band and source."""
    experiments = read_experiments(spark, data_dir)
    span = ad.span_with_days_before(experiments, 0)
    return breakdown.effect_by_segment(ad.within(read_feed(spark, data_dir), span), experiments)


def experiment_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each experiment did beyond CTR: feed use, messages sent and users coming back, between its arms."""
    return breakdown.guardrails(read_feed(spark, data_dir), read_messages(spark, data_dir), read_experiments(spark, data_dir))


# Reference SQL (DuckDB dialect) for the tests.

def _units_sql(ids: str) -> str:
    return f"""
SELECT e.experiment_id, CASE WHEN f.exp_group = e.test_group THEN 'test' ELSE 'control' END AS arm,
       f.exp_group, f.user_id,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
FROM feed_actions f JOIN experiments e
  ON f.exp_group IN (e.test_group, e.control_group)
 AND CAST(f.time AS DATE) BETWEEN e.start_date AND e.end_date
WHERE e.experiment_id IN ({ids})
GROUP BY ALL
"""


USER_CTR_SQL = f"""
SELECT user_id, exp_group, likes, views, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr
FROM ({_units_sql('102')})
"""

EXPERIMENT_ARM_SUMMARY_SQL = f"""
WITH arms AS (
    SELECT experiment_id, 'test' AS arm, test_group AS exp_group FROM experiments
    UNION SELECT experiment_id, 'control', control_group FROM experiments
)
SELECT experiment_id, arm, exp_group, count(user_id) AS units, count(*) FILTER (WHERE views > 0) AS units_with_views,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes, CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes) / sum(views) END AS pooled_ctr,
       avg(CASE WHEN views = 0 THEN NULL ELSE likes / views END) AS mean_ctr
FROM arms LEFT JOIN ({_units_sql('SELECT experiment_id FROM experiments')}) USING (experiment_id, arm, exp_group)
GROUP BY ALL
"""

SMOOTHED_CTR_SQL = f"""
WITH u AS ({_units_sql('102')}), g AS (
    SELECT arm, sum(likes) / sum(views) AS g FROM u GROUP BY arm
)
SELECT user_id, exp_group, likes, views, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr,
       (likes + 5 * g) / (views + 5) AS smoothed_ctr
FROM u JOIN g USING (arm)
"""

LINEARIZED_LIKES_SQL = f"""
WITH u AS ({_units_sql('102, 103')}), c AS (
    SELECT experiment_id, sum(likes) / sum(views) AS c FROM u WHERE arm = 'control' GROUP BY ALL
)
SELECT experiment_id, user_id, exp_group, likes, views, likes - c * views AS linearized
FROM u LEFT JOIN c USING (experiment_id)
"""

ARM_CTR_QUANTILE_SQL = f"""
WITH u AS (SELECT exp_group, likes / views AS ctr FROM ({_units_sql('102')}) WHERE views > 0),
r AS (SELECT exp_group, ctr, row_number() OVER (PARTITION BY exp_group ORDER BY ctr) - 1 AS pos,
             count(*) OVER (PARTITION BY exp_group) AS n FROM u)
SELECT exp_group, n,
       max(ctr) FILTER (WHERE pos = least(floor(0.5 * n), n - 1)) AS q50,
       max(ctr) FILTER (WHERE pos = least(floor(0.9 * n), n - 1)) AS q90
FROM r GROUP BY exp_group, n
"""

EXPERIMENT_MDE_SQL = f"""
WITH u AS (
    SELECT experiment_id, arm, likes / views AS ctr
    FROM ({_units_sql('SELECT experiment_id FROM experiments')}) WHERE views > 0
), m AS (
    SELECT experiment_id,
           count(*) FILTER (WHERE arm = 'test') AS n_t, count(*) FILTER (WHERE arm = 'control') AS n_c,
           var_samp(ctr) FILTER (WHERE arm = 'test') AS v_t, var_samp(ctr) FILTER (WHERE arm = 'control') AS v_c,
           avg(ctr) FILTER (WHERE arm = 'control') AS m_c
    FROM u GROUP BY experiment_id
)
SELECT experiment_id, n_t AS n_test, n_c AS n_control, m_c AS mean_control,
       2.801585218112968 * sqrt(v_t / n_t + v_c / n_c) AS mde,
       2.801585218112968 * sqrt(v_t / n_t + v_c / n_c) / m_c AS mde_relative
FROM m
"""

PROB_SUPERIORITY_SQL = f"""
WITH u AS (SELECT arm, likes / views AS ctr FROM ({_units_sql('102')}) WHERE views > 0),
t AS (SELECT ctr FROM u WHERE arm = 'test'), c AS (SELECT ctr FROM u WHERE arm = 'control')
SELECT CAST(102 AS BIGINT) AS experiment_id, (SELECT count(*) FROM t) AS n_test, (SELECT count(*) FROM c) AS n_control,
       (SELECT count(*) FROM t JOIN c ON t.ctr > c.ctr) / ((SELECT count(*) FROM t) * (SELECT count(*) FROM c)) AS share
"""

PROB_SUPERIORITY_LINEARIZED_SQL = f"""
WITH u AS ({_units_sql('102, 103')}), c AS (
    SELECT experiment_id, sum(likes) AS l, sum(views) AS v FROM u WHERE arm = 'control' GROUP BY ALL
), s AS (
    SELECT experiment_id, arm, CAST(likes * v - l * views AS HUGEINT) AS value, count(*) AS n
    FROM u JOIN c USING (experiment_id) GROUP BY ALL
), n AS (
    SELECT experiment_id, CAST(sum(n) FILTER (WHERE arm = 'test') AS BIGINT) AS n_test,
           CAST(sum(n) FILTER (WHERE arm = 'control') AS BIGINT) AS n_control
    FROM s GROUP BY ALL
), wins AS (
    SELECT t.experiment_id, sum(t.n * c.n) FILTER (WHERE t.value > c.value) AS wins
    FROM s t JOIN s c ON t.experiment_id = c.experiment_id AND t.arm = 'test' AND c.arm = 'control' GROUP BY ALL
)
SELECT experiment_id, n_test, n_control, wins / (n_test * n_control) AS share FROM n JOIN wins USING (experiment_id)
"""
