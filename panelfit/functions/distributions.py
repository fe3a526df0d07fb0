"""Tail probabilities and quantiles of the t, F, chi-squared and normal laws.

These run on the driver a handful of times per fitted model (once per
coefficient or per test statistic), never per row, so plain Python on
``math.lgamma`` is enough and keeps the runtime free of SciPy.
"""

from __future__ import annotations

import math
from statistics import NormalDist



def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction of the incomplete beta function (DLMF 8.17.22), worked out from its far end.

    The depth doubles until the value stays the same.
    """
    depth, last, value = 32, math.nan, 0.0
    while not math.isclose(value, last, rel_tol=1e-15) and depth < 2**20:
        last, value = value, 1.0
        for m in range(depth, -1, -1):
            odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) if m else 0.0
            value = 1.0 + even / (1.0 + odd / value) if m else 1.0 + odd / value
        depth *= 2
    return 1.0 / value


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - betainc(b, a, 1.0 - x)
    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(scale) * _beta_fraction(a, b, x) / a


def t_sf_two_sided(t: float, df: float) -> float:
    """P(|T| > |t|) for Student t with ``df`` degrees of freedom."""
    if t is None or math.isnan(t) or df is None or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * t_sf_two_sided(t, df)
    return 1.0 - tail if t >= 0 else tail


def t_ppf(q: float, df: float) -> float:
    """Quantile of Student t, by bisection on the CDF (called once per model)."""
    if df is None or df <= 0:
        return float("nan")
    if q == 0.5:
        return 0.0
    if q < 0.5:
        return -t_ppf(1.0 - q, df)
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < q:
        hi *= 2.0
        if hi > 1e12:
            return float("inf")
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-14 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F > f) of the F law with (d1, d2) degrees of freedom."""
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x: float, df: int) -> float:
    """Upper tail P(X > x) of chi-squared with a whole number of degrees of freedom.

    Starts from one or two degrees and adds the term that each two more bring (DLMF 8.8.6).
    """
    if x is None or math.isnan(x) or df <= 0:
        return math.nan
    if x <= 0 or math.isinf(x):
        return float(x <= 0)
    half, odd = x / 2.0, df % 2
    tail = math.erfc(math.sqrt(half)) if odd else math.exp(-half)
    steps = (k + odd / 2.0 for k in range(1 - odd, df // 2))
    return min(1.0, tail + sum(math.exp(s * math.log(half) - half - math.lgamma(s + 1.0)) for s in steps))


def norm_ppf(q: float) -> float:
    return NormalDist().inv_cdf(q)


def norm_sf(x: float) -> float:
    return 1.0 - NormalDist().cdf(x)
