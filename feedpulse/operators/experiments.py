"""Experiment units and the CTR metrics tested on them.

The unit table has one row per ``(experiment_id, arm, exp_group, user_id)``; every test starts
from it. Arms come from the experiments table exploded to ``(experiment_id, arm, exp_group,
dates)`` -- a table the size of the experiment list, joined by broadcast. Arm-level constants
(pooled CTRs) are small aggregates joined back by broadcast; user rows are never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_likes, count_views, in_days, ratio
from feedpulse.functions.draws import poisson_totals, sample_positions
from feedpulse.functions.hashing import hash_bucket
from feedpulse.operators.hypothesis import CONTROL, TEST, welch_ttest
from feedpulse.operators.ranks import index_quantile_position, order_statistics, running_counts
from feedpulse.session import ship_package

ARM_KEYS = ["experiment_id", "arm", "exp_group"]
UNIT_COLUMNS = [*ARM_KEYS, "user_id", "likes", "views", "ctr"]


def experiment_arms(experiments: DataFrame) -> DataFrame:
    """``(experiment_id, arm, exp_group, start_date, end_date)``, two rows per experiment."""
    arm = F.explode(
        F.array(
            F.struct(F.lit(TEST).alias("arm"), F.col("test_group").alias("exp_group")),
            F.struct(F.lit(CONTROL).alias("arm"), F.col("control_group").alias("exp_group")),
        )
    )
    return experiments.select("experiment_id", "start_date", "end_date", arm.alias("a")).select(
        "experiment_id", "a.arm", "a.exp_group", "start_date", "end_date"
    )


def experiment_units(feed: DataFrame, arms: DataFrame, span: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Per experiment, arm and user: likes, views and ctr over the experiment's dates.

    ``span`` (the earliest start and latest end of the experiments) becomes a literal time filter
    that reaches the Parquet scan; the exact per-experiment date test follows the join.
    """
    rows = feed.where(F.col("exp_group").isNotNull())
    if span is not None:
        rows = rows.where(in_days(F.col("time"), span[0], span[1]))
    day = F.to_date("time")
    joined = rows.join(F.broadcast(arms), "exp_group").where(day.between(F.col("start_date"), F.col("end_date")))
    units = joined.groupBy(*ARM_KEYS, "user_id").agg(count_likes().alias("likes"), count_views().alias("views"))
    return units.withColumn("ctr", ratio(F.col("likes"), F.col("views"))).select(*UNIT_COLUMNS)


def arm_totals(units: DataFrame) -> DataFrame:
    """Per experiment and arm: units, units with views, like and view totals, pooled and mean ctr."""
    return units.groupBy(*ARM_KEYS).agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("views") > 0).alias("units_with_views"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"),
        F.avg("ctr").alias("mean_ctr"),
    ).withColumn("pooled_ctr", ratio(F.col("likes"), F.col("views")))


def observations(units: DataFrame, value: str, by: tuple[str, ...] = ("experiment_id",)) -> DataFrame:
    """``(by..., arm, value)`` rows for the hypothesis tests, nulls left out."""
    return units.where(F.col(value).isNotNull()).select(*by, "arm", F.col(value).cast("double").alias("value"))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """CTR shrunk toward the pooled CTR ``g`` of the unit's own arm: (likes + a g) / (views + a)."""
    g = arm_totals(units).select(*ARM_KEYS, F.col("pooled_ctr").alias("_g"))
    return units.join(F.broadcast(g), ARM_KEYS).withColumn(
        "smoothed_ctr",
        (F.col("likes") + F.lit(alpha) * F.col("_g")) / (F.col("views") + F.lit(alpha)),
    ).drop("_g")


def linearized_likes(units: DataFrame) -> DataFrame:
    """``likes - c * views`` with ``c`` the pooled CTR of the experiment's control arm."""
    c = (
        arm_totals(units)
        .where(F.col("arm") == CONTROL)
        .select("experiment_id", F.col("pooled_ctr").alias("_c"))
    )
    return units.join(F.broadcast(c), "experiment_id", "left").withColumn(
        "linearized", F.col("likes") - F.col("_c") * F.col("views")
    ).drop("_c")


def scaled_linearized_likes(units: DataFrame) -> DataFrame:
    """``(experiment_id, arm, value, has_ratio)`` with linearised likes times the control arm's views.

    ``likes * V - L * views`` are whole numbers in the order of ``likes - (L / V) * views``, so equal
    units stay equal. Without control views ``value`` is zero and ``has_ratio`` false.
    """
    control = arm_totals(units).where(F.col("arm") == CONTROL).select(
        "experiment_id", F.col("likes").alias("_l"), F.col("views").alias("_v"))
    big = {c: F.col(c).cast("decimal(19,0)") for c in ("likes", "views", "_l", "_v")}
    has_ratio = F.coalesce(F.col("_v") > 0, F.lit(False))
    value = F.when(has_ratio, big["likes"] * big["_v"] - big["_l"] * big["views"]).otherwise(0)
    return units.join(F.broadcast(control), "experiment_id", "left").select(
        "experiment_id", "arm", value.cast("decimal(38,0)").alias("value"), has_ratio.alias("has_ratio"))


def bucket_metrics(units: DataFrame, buckets: int = 50, q: float = 0.9) -> DataFrame:
    """Per arm and stable hash bucket of users: users, likes, views, pooled ``bucket_ctr`` and the
    ``q`` order statistic of unit ctr (zero-based position ``floor(q * k)``), ``ctr9``."""
    ship_package(units.sparkSession)
    keyed = units.withColumn("bucket", hash_bucket("user_id", buckets))
    keys = [*ARM_KEYS, "bucket"]
    totals = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"),
    ).withColumn("bucket_ctr", ratio(F.col("likes"), F.col("views")))
    quant = order_statistics(keyed, keys, "ctr", {"ctr9": index_quantile_position(q)}).drop("group_n")
    return totals.join(quant, keys, "left")


def quantiles_by_index(units: DataFrame, levels: dict[str, float], value: str = "ctr") -> DataFrame:
    """Per arm: ``n`` and the value at zero-based position ``floor(p * n)`` for each level."""
    pos = {name: index_quantile_position(p) for name, p in levels.items()}
    return order_statistics(units, ARM_KEYS, value, pos).withColumnRenamed("group_n", "n")


def approx_quantiles(units: DataFrame, levels: list[float], value: str = "ctr", accuracy: int = 10000) -> DataFrame:
    """Per arm and level: exact ``n`` and an approximate quantile (rank error at most n / accuracy)."""
    agg = units.where(F.col(value).isNotNull()).groupBy(*ARM_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, levels, accuracy).alias("_q"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in levels]).alias("level"), F.col("_q").alias("value"))
    return agg.select(*ARM_KEYS, "n", F.explode(pairs).alias("p")).select(
        *ARM_KEYS, F.col("p.level").alias("level"), "n", F.col("p.value").alias("value")
    )


def poisson_bootstrap(units: DataFrame, replicates: int = 2000, seed: int = 20240701) -> DataFrame:
    """Poisson bootstrap of the pooled-CTR difference (test minus control) per experiment.

    Units with equal ``(likes, views)`` in an arm are merged into cells first. Cells are spread over
    tasks, and each task adds up its own cells per replicate, so what is shuffled afterwards is
    tasks x replicates rows, however many cells there are.
    """
    spark = units.sparkSession
    ship_package(spark)
    cells = units.groupBy("experiment_id", "arm", "likes", "views").agg(F.count(F.lit(1)).alias("m"))
    key = F.xxhash64(F.lit(seed), "experiment_id", "arm", "likes", "views")
    spread = cells.withColumn("key", key).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key")
    totals = spread.mapInPandas(
        lambda batches: poisson_totals(batches, replicates),
        "experiment_id long, arm string, replicate int, likes long, views long",
    )
    per_rep = totals.groupBy("experiment_id", "replicate").agg(
        *[
            F.sum(F.when(F.col("arm") == arm, F.col(c))).alias(f"{c}_{tag}")
            for arm, tag in ((TEST, "t"), (CONTROL, "c"))
            for c in ("likes", "views")
        ]
    )
    diffs = per_rep.where((F.col("views_t") > 0) & (F.col("views_c") > 0)).select(
        "experiment_id",
        (ratio(F.col("likes_t"), F.col("views_t")) - ratio(F.col("likes_c"), F.col("views_c"))).alias("diff"),
    )
    summary = diffs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg("diff").alias("mean_diff"),
        F.percentile("diff", 0.025).alias("ci_low"),
        F.percentile("diff", 0.975).alias("ci_high"),
        F.avg(F.when(F.col("diff") > 0, 1.0).otherwise(0.0)).alias("share_positive"),
    )
    full = arm_totals(units).groupBy("experiment_id").agg(
        (F.sum(F.when(F.col("arm") == TEST, F.col("pooled_ctr"))) - F.sum(F.when(F.col("arm") == CONTROL, F.col("pooled_ctr")))).alias("diff_full")
    )
    return full.join(summary, "experiment_id", "left").select(
        "experiment_id", "replicates", "diff_full", "mean_diff", "ci_low", "ci_high", "share_positive"
    )


def aa_sample_size(units: DataFrame, size: int = 500, small_arm: int = 1000) -> DataFrame:
    """Per experiment: arm sizes and the subsample size (``size``, or half the smaller arm when it
    has fewer than ``small_arm`` units)."""
    n = units.groupBy("experiment_id").agg(
        F.count_if(F.col("arm") == TEST).alias("n_test_arm"),
        F.count_if(F.col("arm") == CONTROL).alias("n_control_arm"),
    )
    smaller = F.least("n_test_arm", "n_control_arm")
    return n.withColumn(
        "sample_size", F.when(smaller < small_arm, F.floor(smaller / 2)).otherwise(F.lit(size)).cast("long")
    )


def aa_replicates(
    units: DataFrame,
    replicates: int = 10000,
    size: int = 500,
    seed: int = 20240624,
) -> DataFrame:
    """Welch p-values of ``replicates`` independent equal-size subsamples of both arms.

    Each arm's units are numbered 0..n-1 (distributed running counts). Replicate ``r`` takes
    positions ``pi(0..s-1)`` of a random permutation ``pi`` keyed by ``(seed, experiment, arm,
    r)`` -- an exact uniform draw without replacement -- generated in Python workers spread over
    replicates, then joined to the numbered units. The work is replicates x s rows whatever the
    arm size.
    """
    spark = units.sparkSession
    ship_package(spark)
    obs = units.where(F.col("ctr").isNotNull()).select(
        "experiment_id", "arm", "user_id", F.col("ctr").alias("value"), F.lit(1).alias("one")
    )
    numbered = running_counts(obs, ["experiment_id", "arm"], "user_id", ["one"]).select(
        "experiment_id", "arm", "value", F.col("one_before").alias("idx")
    )
    sizes = aa_sample_size(obs).cache()
    arms = sizes.select(
        "experiment_id",
        "sample_size",
        F.explode(
            F.array(
                F.struct(F.lit(TEST).alias("arm"), F.lit(0).alias("arm_code"), F.col("n_test_arm").alias("n_arm")),
                F.struct(F.lit(CONTROL).alias("arm"), F.lit(1).alias("arm_code"), F.col("n_control_arm").alias("n_arm")),
            )
        ).alias("a"),
    ).select("experiment_id", "sample_size", "a.arm", "a.arm_code", "a.n_arm")
    tasks = (
        arms.where(F.col("sample_size") > 0)
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
        .repartition(spark.sparkContext.defaultParallelism * 2, "replicate")
    )

    def generate(batches):
        for batch in batches:
            yield from sample_positions(batch, seed)

    draws = tasks.mapInPandas(generate, "experiment_id long, arm string, replicate int, idx long")
    keys = ["experiment_id", "arm", "idx"]
    # Draws come from a tiny table, so their size estimate is tiny while they hold
    # replicates x s rows; a sort-merge join keeps the planner from broadcasting them.
    sample = draws.hint("merge").join(numbered, keys)
    tests = welch_ttest(sample.select("experiment_id", "replicate", "arm", "value"), ["experiment_id", "replicate"])
    return tests.join(F.broadcast(sizes.select("experiment_id", "sample_size")), "experiment_id").select(
        "experiment_id", "replicate", "sample_size", "p_value"
    )
