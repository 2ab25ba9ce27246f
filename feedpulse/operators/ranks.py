"""Exact ranks and order statistics without a single-task sort.

A window over a whole group (``row_number`` over an arm, ``percentile`` of an arm) puts every
value of the group in one task. Here values are first collapsed to distinct values with counts
(ties, including a value shared by a third of all users, become one row), the distinct values
of each group are cut into ``buckets`` ranges at approximate quantiles, running sums are taken
within each range in parallel, and the per-range totals -- a table of at most groups x buckets
rows, broadcast -- supply each range's offset. The result is exact; only the range boundaries
are approximate, which affects balance, not correctness.

Each range holds about ``distinct values / buckets`` rows of a group, sorted in one task; with
the default 128 ranges a group of 10^9 distinct values gives ranges of ~8 million rows. Raise
``buckets`` for groups beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_counts(
    counts: DataFrame,
    by: Sequence[str],
    value: str,
    count_cols: Sequence[str],
    buckets: int = 128,
) -> DataFrame:
    """For one row per ``(by, value)`` with count columns, add ``<count>_before`` -- the sum of
    that count over strictly smaller values of the same group -- and ``<count>_total``, its sum
    over the whole group."""
    by = list(by)
    if not by:
        raise ValueError("running_counts needs at least one group column")
    levels = [i / buckets for i in range(1, buckets)]
    splits = counts.groupBy(*by).agg(F.percentile_approx(value, levels, 1000).alias("_splits"))
    ranged = counts.join(F.broadcast(splits), by, "left")
    ranged = ranged.withColumn(
        "_range", F.size(F.filter("_splits", lambda s: s < F.col(value)))
    ).drop("_splits")
    within = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    for c in count_cols:
        ranged = ranged.withColumn(f"_{c}_local", F.coalesce(F.sum(c).over(within), F.lit(0)))
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_{c}_range") for c in count_cols])
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_range",
        *[F.coalesce(F.sum(f"_{c}_range").over(earlier), F.lit(0)).alias(f"_{c}_offset") for c in count_cols],
        *[F.sum(f"_{c}_range").over(group).cast("long").alias(f"{c}_total") for c in count_cols],
    )
    out = ranged.join(F.broadcast(offsets), [*by, "_range"])
    for c in count_cols:
        out = out.withColumn(f"{c}_before", (F.col(f"_{c}_local") + F.col(f"_{c}_offset")).cast("long"))
    return out.drop("_range", *[f"_{c}_local" for c in count_cols], *[f"_{c}_offset" for c in count_cols])


def position_pick(value: str, count: str, before: str, pos: Column) -> Column:
    """Aggregate picking the value whose run of ``count`` copies covers sorted position ``pos``."""
    hit = (F.col(before) <= pos) & (pos < F.col(before) + F.col(count))
    return F.max(F.when(hit, F.col(value)))


def value_counts(obs: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """One row per distinct ``(by, value)`` with its multiplicity ``n``."""
    return obs.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))


def order_statistics(
    obs: DataFrame, by: Sequence[str], value: str, positions: dict[str, Column], buckets: int = 128
) -> DataFrame:
    """Values at zero-based sorted positions per group.

    ``positions`` maps an output name to an expression of ``group_n`` (the group's count of
    non-null values) giving a zero-based position. Returns one row per group with ``group_n`` and
    one column per position (null for a position outside ``[0, n)``).
    """
    by = list(by)
    ranked = running_counts(value_counts(obs, by, value), by, value, ["n"], buckets).withColumnRenamed(
        "n_total", "group_n"
    )
    picks = [position_pick(value, "n", "n_before", pos).alias(name) for name, pos in positions.items()]
    return ranked.groupBy(*by, "group_n").agg(*picks)


def index_quantile_position(p: float) -> Column:
    """Zero-based position ``floor(p * n)`` capped at ``n - 1``."""
    return F.least(F.floor(F.lit(p) * F.col("group_n")), F.col("group_n") - 1)
