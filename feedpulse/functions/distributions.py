"""Tail probabilities of the t, F and normal distributions as column expressions.

Spark SQL has no distribution functions, so these call the regularised incomplete beta and the
complementary error function of Apache Commons Math, which ships with Spark, through the
``try_reflect`` SQL function. ``try_reflect`` is non-deterministic in Catalyst's eyes and returns
a string, so these expressions belong in a final projection over already-aggregated rows (one
row per comparison or replicate), never inside an aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b)."""
    return _call(_BETA, "regularizedBeta", x, a, b)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T_df| >= |t|) = I_{df / (df + t^2)}(df / 2, 1 / 2); null when undefined."""
    x = df / (df + t * t)
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t)
    return F.when(ok, regularized_beta(x, df / 2.0, F.lit(0.5)))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """P(F_{d1, d2} >= f) = I_{d2 / (d2 + d1 f)}(d2 / 2, d1 / 2); null when undefined."""
    x = d2 / (d2 + d1 * f)
    ok = f.isNotNull() & (d1 > 0) & (d2 > 0) & (f >= 0)
    return F.when(ok, regularized_beta(x, d2 / 2.0, d1 / 2.0))


def normal_two_sided_p(z: Column) -> Column:
    """min(1, 2 * P(Z >= z)) = min(1, erfc(z / sqrt(2)))."""
    return F.when(z.isNotNull(), F.least(F.lit(1.0), _call(_ERF, "erfc", z / math.sqrt(2.0))))
