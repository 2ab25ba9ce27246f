"""Feed and messenger metrics: per-user daily counters, dimension slices and time series.

Every operator is a declarative aggregate. Counters are computed with partial (map-side)
aggregation, distinct counts use Spark's expand-and-deduplicate plan, which spreads a hot key's
distinct values over tasks before the final count, and no operator collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import (
    count_likes,
    count_views,
    floor_time,
    in_days,
    is_like,
    is_view,
    ratio,
)

USER_KEYS = ["event_date", "user_id", "os", "gender", "age"]
FEED_COUNTERS = ["likes", "views"]
MESSAGE_COUNTERS = ["messages_sent", "users_sent", "messages_received", "users_received"]
DIMENSIONS = ["os", "gender", "age"]


def _with_day(df: DataFrame, name: str = "event_date") -> DataFrame:
    return df.withColumn(name, F.to_date("time"))


def user_feed_daily(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Likes and views per (event_date, user, logged os, gender, age); null keys are values."""
    rows = feed.where(in_days(F.col("time"), start, end)) if (start or end) else feed
    return (
        _with_day(rows)
        .groupBy(*USER_KEYS)
        .agg(count_likes().alias("likes"), count_views().alias("views"))
    )


def user_message_daily(messages: DataFrame, start=None, end=None, keep_receivers: bool = False) -> DataFrame:
    """Messages and distinct partners sent and received per sending user-day.

    Received counts are aggregated per (day, receiver) before they meet the sender rows, so the
    join sees at most one row per receiver-day however many messages a popular account receives.
    With ``keep_receivers`` users who only received on a day get a row with null demographics.
    """
    rows = messages.where(in_days(F.col("time"), start, end)) if (start or end) else messages
    rows = _with_day(rows)
    sent = rows.groupBy(*USER_KEYS).agg(
        F.count(F.lit(1)).alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
    )
    received = (
        rows.where(F.col("receiver_id").isNotNull())
        .groupBy("event_date", F.col("receiver_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )
    how = "full" if keep_receivers else "left"
    out = sent.join(received, ["event_date", "user_id"], how)
    return out.select(*USER_KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in MESSAGE_COUNTERS])


def user_activity_daily(feed_daily: DataFrame, message_daily: DataFrame) -> DataFrame:
    """Feed and message counters on one row per user-day key, zero-filled.

    Written as union-then-aggregate instead of a full outer join: null demographic keys match
    each other as in a grouping, and the plan needs one shuffle on the key.
    """
    zero = F.lit(0).cast("long")
    left = feed_daily.select(*USER_KEYS, *FEED_COUNTERS, *[zero.alias(c) for c in MESSAGE_COUNTERS])
    right = message_daily.select(*USER_KEYS, *[zero.alias(c) for c in FEED_COUNTERS], *MESSAGE_COUNTERS)
    counters = FEED_COUNTERS + MESSAGE_COUNTERS
    return (
        left.unionByName(right)
        .groupBy(*USER_KEYS)
        .agg(*[F.sum(c).alias(c) for c in counters])
    )


def dimension_metrics(user_daily: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The six counters summed per (event_date, dimension, dimension_value) in one grouping-sets pass.

    Null dimension values are left out, as the per-dimension sums of the daily load define.
    """
    counters = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
    sets = [[F.col("event_date"), F.col(d)] for d in dims]
    agg = user_daily.groupingSets(sets, "event_date", *dims).agg(
        *[F.sum(c).cast("long").alias(c) for c in counters],
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    parts = []
    for d in dims:
        parts.append(
            agg.where((F.col(f"_g_{d}") == 0) & F.col(d).isNotNull()).select(
                "event_date",
                F.lit(d).alias("dimension"),
                F.col(d).cast("string").alias("dimension_value"),
                *counters,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_metrics(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Per day: likes, views, dau, ctr, actions_per_user, viewed_posts, liked_posts.

    Rows come down to one per user and day, and to one per post and day, each in a pass of its own: a task then holds
    its users or its posts, not both and not a copy of every row for each distinct count.
    """
    rows = feed.where(in_days(F.col("time"), start, end)) if (start or end) else feed
    rows = _with_day(rows, "date")
    users = rows.groupBy("date", "user_id").agg(
        count_likes().alias("likes"), count_views().alias("views"), F.count(F.lit(1)).alias("actions")
    )
    posts = rows.groupBy("date", "post_id").agg(F.max(is_view()).alias("viewed"), F.max(is_like()).alias("liked"))
    known = F.col("post_id").isNotNull()
    counts = users.select("*", F.lit(1).alias("dau")).drop("user_id").unionByName(
        posts.select("date", *[(known & F.col(c)).cast("int").alias(f"{c}_posts") for c in ("viewed", "liked")]), allowMissingColumns=True
    )
    agg = counts.groupBy("date").agg(*[F.sum(c).alias(c) for c in counts.columns if c != "date"]).fillna(0, ["viewed_posts", "liked_posts"])
    return agg.select(
        "date",
        "likes",
        "views",
        "dau",
        ratio(F.col("likes"), F.col("views")).alias("ctr"),
        ratio(F.col("actions"), F.col("dau")).alias("actions_per_user"),
        "viewed_posts",
        "liked_posts",
    )


def daily_kpis(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Per day: dau, views, likes and ctr, the four figures of the morning report."""
    rows = feed.where(in_days(F.col("time"), start, end)) if (start or end) else feed
    agg = rows.groupBy(F.to_date("time").alias("date")).agg(
        F.count_distinct("user_id").alias("dau"),
        count_views().alias("views"),
        count_likes().alias("likes"),
    )
    return agg.withColumn("ctr", ratio(F.col("likes"), F.col("views")))


def daily_segment_metrics(feed: DataFrame, segments: Sequence[str] = ("os", "source")) -> DataFrame:
    """dau, views, likes and ctr per day and segment values as logged (null is its own segment)."""
    agg = feed.groupBy(F.to_date("time").alias("date"), *segments).agg(
        F.count_distinct("user_id").alias("dau"),
        count_views().alias("views"),
        count_likes().alias("likes"),
    )
    return agg.withColumn("ctr", ratio(F.col("likes"), F.col("views")))


def hourly_activity(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Per clock hour with rows: all actions and distinct users."""
    rows = feed.where(in_days(F.col("time"), start, end)) if (start or end) else feed
    return rows.groupBy(floor_time(F.col("time"), "1 hour").alias("hour_time")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("user_id").alias("users"),
    )


def hourly_feed_series(feed: DataFrame) -> DataFrame:
    """Per clock hour with rows: actions, users, views and likes."""
    return feed.groupBy(floor_time(F.col("time"), "1 hour").alias("hour_time")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("user_id").alias("users"),
        count_views().alias("views"),
        count_likes().alias("likes"),
    )


def metric_series(wide: DataFrame, time_col: str, metrics: Sequence[str], label_format: str | None = None) -> DataFrame:
    """Wide metric columns to long ``(metric, <time_col>, [label], value)`` rows, as charts draw them."""
    long = wide.unpivot(
        [time_col], [F.col(m).cast("double").alias(m) for m in metrics], "metric", "value"
    )
    cols: list[Column | str] = ["metric", time_col]
    if label_format:
        cols.append(F.date_format(time_col, label_format).alias("label"))
    return long.select(*cols, "value")


def metric_correlation(series: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of metric columns, in one aggregate.

    The correlation is null when either column has zero variance.
    """
    pairs = [(a, b) for i, a in enumerate(metrics) for b in metrics[i + 1 :]]
    aggs = []
    for a, b in pairs:
        ok = (F.stddev_pop(a) > 0) & (F.stddev_pop(b) > 0)
        aggs.append(F.when(ok, F.corr(F.col(a).cast("double"), F.col(b).cast("double"))).alias(f"{a}|{b}"))
    one = series.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.col(f"`{a}|{b}`").alias("corr")) for a, b in pairs])
    )
    return one.select(stacked.alias("p")).select("p.metric_a", "p.metric_b", "p.corr")


def approx_daily_metrics(feed: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per day: exact views, and sketch estimates of distinct users and distinct viewed posts.

    HLL sketches (Apache DataSketches) keep every hash while small, so small days are exact, and
    cost ``2^lg_k`` bytes per group once large, with relative error about ``1.04 / 2^(lg_k/2)``.
    Sketches merge, so partial aggregation ships sketches, not user ids.
    """
    agg = feed.groupBy(F.to_date("time").alias("date")).agg(
        count_views().alias("views"),
        F.hll_sketch_agg("user_id", lg_k).alias("_users"),
        F.hll_sketch_agg(F.when(is_view(), F.col("post_id")), lg_k).alias("_posts"),
    )
    return agg.select(
        "date",
        "views",
        F.hll_sketch_estimate("_users").alias("dau_approx"),
        F.hll_sketch_estimate("_posts").alias("viewed_posts_approx"),
    )


def histogram(
    values: DataFrame,
    value: str,
    by: Sequence[str],
    bins: int = 50,
    range_by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Counts in ``bins`` equal-width bins of ``value``, empty bins included.

    Bins are shared by all ``by`` groups with the same ``range_by`` key (all groups when
    ``range_by`` is empty). The bin of the maximum is capped at ``bins - 1``; when all values of
    a range are equal they fall in bin 0. Ranges come from one small aggregate (one row per
    ``range_by`` key): scalar subqueries without keys, a broadcast join with them. ``groups`` lists
    the ``by`` keys to return even if they have no values; it goes without ``range_by``.
    """
    vals = values.where(F.col(value).isNotNull())
    range_by = list(range_by)
    rng = vals.groupBy(*range_by).agg(
        F.min(value).alias("_lo"), ((F.max(value) - F.min(value)) / F.lit(float(bins))).alias("_width")
    )
    if range_by:
        vals = vals.join(F.broadcast(rng), range_by)
        lo, width = F.col("_lo"), F.col("_width")
    else:
        lo, width = rng.select("_lo").scalar(), rng.select("_width").scalar()
    keys = list(dict.fromkeys([*range_by, *by]))
    binned = (
        vals.withColumn(
            "bin",
            F.when(width > 0, F.least(F.floor((F.col(value) - lo) / width), F.lit(bins - 1))).otherwise(F.lit(0)).cast("int"),
        )
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    grid = vals.select(*keys, *(["_lo", "_width"] if range_by else [])).distinct()
    if groups is not None:
        grid = groups.select(*keys).distinct()
    grid = grid.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return grid.join(binned, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (lo + F.col("bin") * width).alias("bin_low"),
        (lo + F.col("bin") * width + width).alias("bin_high"),
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
    )


def message_daily_metrics(messages: DataFrame) -> DataFrame:
    """Per day: messages, distinct senders and receivers, messages to oneself, messages per sender."""
    agg = messages.groupBy(F.to_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("senders"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.count_if(F.coalesce(F.col("user_id") == F.col("receiver_id"), F.lit(False))).alias("self_messages"),
    )
    return agg.withColumn("messages_per_sender", ratio(F.col("messages"), F.col("senders")))
