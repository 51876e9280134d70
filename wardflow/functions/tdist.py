"""Student's t quantiles for confidence intervals.

Spark SQL has no t distribution, so the quantile is computed in a vectorised
pandas UDF.  It is only ever applied to aggregated rows (one per calibration
bin), never to row-level data.  The CDF comes from the regularised incomplete
beta function (continued fraction, modified Lentz), and the quantile from
bisection refined by Newton steps.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    x = df / (df + t * t)
    tail = 0.5 * betainc(df / 2.0, 0.5, x)
    return 1.0 - tail if t >= 0 else tail


def t_pdf(t: float, df: float) -> float:
    lg = math.lgamma((df + 1.0) / 2.0) - math.lgamma(df / 2.0)
    return math.exp(lg - 0.5 * math.log(df * math.pi) - (df + 1.0) / 2.0 * math.log1p(t * t / df))


def t_quantile(p: float, df: float) -> float:
    """The ``p`` quantile of Student's t with ``df`` degrees of freedom."""
    if df is None or not df > 0 or not 0.0 < p < 1.0:
        return float("nan")
    if p < 0.5:
        return -t_quantile(1.0 - p, df)
    if p == 0.5:
        return 0.0
    if df == 1.0:
        return math.tan(math.pi * (p - 0.5))
    if df == 2.0:
        return (2.0 * p - 1.0) / math.sqrt(2.0 * p * (1.0 - p))
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(80):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-10:
            break
    t = 0.5 * (lo + hi)
    for _ in range(3):
        t -= (t_cdf(t, df) - p) / t_pdf(t, df)
    return t


def t_quantile_column(p: float, df: Column) -> Column:
    """Column of t quantiles at probability ``p`` for degrees of freedom ``df`` (null below 1)."""

    @pandas_udf("double")
    def _tq(dfs: pd.Series) -> pd.Series:
        out = np.full(len(dfs), np.nan)
        for i, d in enumerate(dfs.to_numpy(dtype="float64", na_value=np.nan)):
            if not np.isnan(d) and d >= 1:
                out[i] = t_quantile(p, float(d))
        return pd.Series(out).where(~np.isnan(out), None)

    return _tq(df.cast("double"))
