"""Cohort retention and weekly lifecycle.

Events are first reduced to distinct user-days (or user-weeks), so joins and windows work on at
most one row per user and period: a hyperactive account contributes as many rows as it has active
days, not events. Cohort sizes are a small (source x day) table joined by broadcast; its size is
bounded by the number of days in the lookback, not by the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, in_days, ratio, week_start


def lookback_start(as_of, lookback_days: int | None) -> dt.date | None:
    return None if lookback_days is None else as_date(as_of) - dt.timedelta(days=lookback_days)


def assign_cohorts(feed: DataFrame, as_of, lookback_days: int | None = 30, by: str = "source") -> DataFrame:
    """First active day per (user, non-null ``by`` value) inside the lookback, with cohort size.

    ``lookback_days=None`` uses the whole log, i.e. true first activity.
    """
    start = lookback_start(as_of, lookback_days)
    rows = feed.where(in_days(F.col("time"), start, as_of)) if lookback_days is not None else feed
    first = (
        rows.where(F.col(by).isNotNull())
        .groupBy("user_id", by)
        .agg(F.min(F.to_date("time")).alias("start_dt"))
    )
    sizes = first.groupBy(by, "start_dt").agg(F.count(F.lit(1)).alias("cohort_size"))
    return first.join(F.broadcast(sizes), [by, "start_dt"]).select("user_id", by, "start_dt", "cohort_size")


def cohort_retention(
    feed: DataFrame,
    as_of,
    lookback_days: int | None = 30,
    cohort_range: tuple | None = None,
    days: tuple[int, int] | None = (1, 7),
    dense: bool = False,
    by: str = "source",
) -> DataFrame:
    """Retention cells ``(by, start_dt, cohort_size, action_dt, days, retained_users, retention_rate)``.

    A member is retained on ``action_dt`` when they have any feed row that day, whatever its
    source or action. Cells with nobody retained are absent unless ``dense``, which adds zero
    cells for every day in ``days`` not after ``as_of``.
    """
    if dense and not days:
        raise ValueError("dense cells need a bounded days range")
    start = lookback_start(as_of, lookback_days)
    rows = feed.where(in_days(F.col("time"), start, as_of)) if lookback_days is not None else feed
    # One row per user: first day by source, and all active days. Both lists are bounded by the days read.
    users = (
        rows.groupBy("user_id", by).agg(F.collect_set(F.to_date("time")).alias("active"))
        .groupBy("user_id").agg(
            F.collect_list(F.when(F.col(by).isNotNull(), F.struct(by, F.array_min("active").alias("start_dt")))).alias("starts"),
            F.array_distinct(F.flatten(F.collect_list("active"))).alias("active"),
        )
    )
    members = users.select("active", F.explode("starts").alias("s")).select("s.*", "active")
    if cohort_range is not None:
        lo, hi = (as_date(x) for x in cohort_range)
        members = members.where(F.col("start_dt").between(F.lit(lo), F.lit(hi)))
    counts = (
        members.select(by, "start_dt", F.explode("active").alias("day"))
        .groupBy(by, "start_dt", F.datediff("day", "start_dt").alias("days"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where("days >= 0")
    )
    # Every member is active on the first day, so that day's count is the cohort's size.
    cohorts = counts.groupBy(by, "start_dt").agg(
        F.max(F.when(F.col("days") == 0, F.col("n"))).alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("days", "n"))).alias("retained"),
    )
    if dense:
        cells = cohorts.withColumn("days", F.explode(F.sequence(F.lit(days[0]), F.lit(days[1])))).withColumn(
            "retained_users", F.coalesce(F.try_element_at("retained", F.col("days")), F.lit(0)).cast("long")
        ).where(F.date_add("start_dt", F.col("days")) <= F.lit(as_date(as_of)))
    else:
        cells = cohorts.select(by, "start_dt", "cohort_size", F.explode("retained").alias("days", "retained_users"))
        low, high = days or (1, None)
        cells = cells.where(F.col("days") >= low) if high is None else cells.where(F.col("days").between(low, high))
    return cells.select(
        by,
        "start_dt",
        "cohort_size",
        F.date_add("start_dt", F.col("days")).alias("action_dt"),
        F.col("days").cast("int").alias("days"),
        "retained_users",
        ratio(F.col("retained_users"), F.col("cohort_size")).alias("retention_rate"),
    )


def age_band(age: Column) -> Column:
    bands = F.when(age < 18, "under 18").when(age < 25, "18-24").when(age < 35, "25-34").when(age < 45, "35-44")
    return bands.when(age < 55, "45-54").when(age >= 55, "55+")


def retention_by_segment(
    feed: DataFrame, as_of, lookback_days: int, cohort_range: tuple, days: tuple[int, int] = (1, 7)
) -> DataFrame:
    """Retention cells ``(source, os, age_band, start_dt, days)``, those with nobody retained included.

    Members, cohort days and retained users are those of ``cohort_retention``. A member's ``os`` and ``age`` are the
    first ones logged for that source on the cohort day, the smallest of several at the same
    time; users without one form a segment of their own.
    """
    rows = feed.where(in_days(F.col("time"), lookback_start(as_of, lookback_days), as_of))

    def earliest(column: str) -> Column:
        return F.min(F.when(F.col(column).isNotNull(), F.struct("time", column)))[column].alias(column)

    by_day = rows.groupBy("user_id", "source", F.to_date("time").alias("day")).agg(earliest("os"), earliest("age"))
    # One row per user; the lists are bounded by the days read and the number of sources.
    users = (
        by_day.groupBy("user_id", "source")
        .agg(F.min(F.struct("day", "os", "age")).alias("start"), F.collect_list("day").alias("active"))
        .groupBy("user_id")
        .agg(
            F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "start"))).alias("members"),
            F.array_distinct(F.flatten(F.collect_list("active"))).alias("active"),
        )
    )
    members = users.select("active", F.explode("members").alias("m")).select("active", "m.source", "m.start.*")
    lo, hi = (F.lit(as_date(x)) for x in cohort_range)
    span = range(days[0], days[1] + 1)
    cohorts = (
        members.where(F.col("day").between(lo, hi))
        .groupBy("source", "os", age_band(F.col("age")).alias("age_band"), F.col("day").alias("start_dt"))
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.array(*[
                F.struct(F.lit(n).alias("days"), F.count_if(F.array_contains("active", F.date_add("day", n))).alias("retained_users"))
                for n in span
            ]).alias("cells"),
        )
    )
    cells = cohorts.select("source", "os", "age_band", "start_dt", "cohort_size", F.inline("cells"))
    return cells.where(F.date_add("start_dt", F.col("days")) <= F.lit(as_date(as_of))).select(
        "source", "os", "age_band", "start_dt", "days", "cohort_size", "retained_users",
        ratio(F.col("retained_users"), F.col("cohort_size")).alias("retention_rate"),
    )


def weighted_retention(cells: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Cell rates averaged with cohort-size weights, as a whole percent rounded half to even."""
    return cells.groupBy(*by).agg(
        F.bround(F.lit(100.0) * F.sum("retained_users") / F.sum("cohort_size"), 0).alias("weighted_retention")
    )


def active_weeks(feed: DataFrame) -> DataFrame:
    """Distinct ``(user_id, week_dt)``, weeks starting on Monday."""
    return feed.select("user_id", week_start(F.to_date("time")).alias("week_dt")).distinct()


def weekly_lifecycle(feed: DataFrame, as_of, split_resurrected: bool = False) -> DataFrame:
    """``(week_dt, status, cnt_users)``: new, retained (and resurrected), and gone as negative counts.

    ``retained``: active the week before; ``new``: not (or, with ``split_resurrected``, never
    active before; ``resurrected`` otherwise). ``gone`` in week W + 7 for users active in W but
    not in W + 7, up to the week of ``as_of``.
    """
    weeks = active_weeks(feed)
    w = Window.partitionBy("user_id").orderBy("week_dt")
    prev = F.lag("week_dt").over(w)
    nxt = F.lead("week_dt").over(w)
    first = F.min("week_dt").over(Window.partitionBy("user_id"))
    flagged = weeks.select(
        "user_id",
        "week_dt",
        F.coalesce(prev == F.date_sub("week_dt", 7), F.lit(False)).alias("had_prev"),
        (F.col("week_dt") == first).alias("is_first"),
        F.coalesce(nxt == F.date_add("week_dt", 7), F.lit(False)).alias("has_next"),
    )
    if split_resurrected:
        status = (
            F.when(F.col("had_prev"), "retained").when(F.col("is_first"), "new").otherwise("resurrected")
        )
    else:
        status = F.when(F.col("had_prev"), "retained").otherwise("new")
    present = flagged.select("week_dt", status.alias("status"), F.lit(1).alias("sign"))
    last_week = week_start(F.lit(as_date(as_of)))
    gone = flagged.where(~F.col("has_next")).select(
        F.date_add("week_dt", 7).alias("week_dt"), F.lit("gone").alias("status"), F.lit(-1).alias("sign")
    ).where(F.col("week_dt") <= last_week)
    return (
        present.unionByName(gone)
        .groupBy("week_dt", "status")
        .agg((F.count(F.lit(1)) * F.first("sign")).cast("long").alias("cnt_users"))
    )


def user_active_weeks(feed: DataFrame) -> DataFrame:
    """Per user: ascending active weeks, first week, count and longest gap in whole weeks."""
    per_user = active_weeks(feed).groupBy("user_id").agg(F.sort_array(F.collect_list("week_dt")).alias("weeks"))
    n = F.size("weeks")
    gaps = F.zip_with(
        F.slice("weeks", 2, F.greatest(n - 1, F.lit(1))),
        F.slice("weeks", 1, F.greatest(n - 1, F.lit(1))),
        lambda later, earlier: F.datediff(later, earlier) / 7 - 1,
    )
    return per_user.select(
        "user_id",
        "weeks",
        F.element_at("weeks", 1).alias("first_week"),
        n.cast("int").alias("n_weeks"),
        F.when(n > 1, F.array_max(gaps)).otherwise(F.lit(0)).cast("int").alias("longest_gap_weeks"),
    )
