"""Small column expressions: action flags, safe ratios, time buckets and period filters.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation, and
the period filters compare the raw ``time`` column with constants so Parquet can skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action values counted as feed events; anything else (other spellings, other actions, null)
# still forms groups but adds to neither counter.
VIEW = "view"
LIKE = "like"


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock time, no zone)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def in_days(time: Column, start: str | dt.date | None, end: str | dt.date | None) -> Column:
    """``start <= date(time) <= end`` written as a half-open timestamp range that reaches the scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (time >= ntz(as_date(start)))
    if end is not None:
        cond = cond & (time < ntz(as_date(end) + dt.timedelta(days=1)))
    return cond


def in_span(time: Column, start: str | dt.datetime, end: str | dt.datetime) -> Column:
    """``start <= time < end`` on wall-clock timestamps."""
    return (time >= ntz(start)) & (time < ntz(end))


def is_view(action: Column | str = "action") -> Column:
    return F.col(action) == F.lit(VIEW) if isinstance(action, str) else action == F.lit(VIEW)


def is_like(action: Column | str = "action") -> Column:
    return F.col(action) == F.lit(LIKE) if isinstance(action, str) else action == F.lit(LIKE)


def count_views(action: str = "action") -> Column:
    return F.count_if(F.coalesce(is_view(action), F.lit(False)))


def count_likes(action: str = "action") -> Column:
    return F.count_if(F.coalesce(is_like(action), F.lit(False)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, null when the denominator is zero or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def floor_time(time: Column, width: str) -> Column:
    """Start of the tumbling bucket of ``width`` (e.g. ``'15 minutes'``); keeps ``timestamp_ntz``."""
    return F.window(time, width).start


def week_start(day: Column) -> Column:
    """Monday on or before ``day``."""
    return F.trunc(day, "week")


def floor_minutes(time: Column, minutes: int) -> Column:
    """Start of the ``minutes``-wide bucket of a ``timestamp_ntz`` (``minutes`` divides a day).

    Plain arithmetic on the wall-clock fields, so it can sit next to an event-time ``window`` in
    one streaming aggregation, where only one window expression is allowed.
    """
    if 1440 % minutes:
        raise ValueError("bucket width must divide a day")
    into_day = F.hour(time) * 60 + F.minute(time)
    return time - F.make_dt_interval(
        F.lit(0), F.lit(0), into_day % F.lit(minutes), F.date_part(F.lit("SECOND"), time)
    )


def width_minutes(width: str) -> int:
    """Minutes in a width written as ``'<n> minutes'`` or ``'<n> hour(s)'``."""
    n, unit = width.split()
    return int(n) * (60 if unit.startswith("hour") else 1)
