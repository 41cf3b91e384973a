"""Distribution tails and quantiles.

Spark has no ``erf``, incomplete beta or incomplete gamma, so these are
Arrow-batched pandas UDFs. They are only ever applied to small per-group
results (one row per experiment, system or payer), never to raw facts.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularized incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in count(1):  # ends: the terms of the fraction tend to 1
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
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def gammainc_upper(s: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(s, x)."""
    if x <= 0.0:
        return 1.0
    gln = math.lgamma(s)
    if x < s + 1.0:
        ap, total = s, 1.0 / s
        delta = total
        while True:  # ends: the terms fall below any share of the sum
            ap += 1.0
            delta *= x / ap
            total += delta
            if abs(delta) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + s * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - s
    c, d = 1.0 / tiny, 1.0 / b
    h = d
    for i in count(1):
        an = -i * (i - s)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + s * math.log(x) - gln) * h


def normal_sf_value(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def normal_cdf_value(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def t_two_sided_value(t: float, df: float) -> float:
    if t is None or df is None or not np.isfinite(t) or not np.isfinite(df) or df <= 0:
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_quantile_value(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the two-sided tail."""
    if df is None or not np.isfinite(df) or df <= 0:
        return float("nan")
    target = 2.0 * (1.0 - p)
    lo, hi = 0.0, 1.0
    while t_two_sided_value(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_value(mid, df) > target:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def f_sf_value(f: float, d1: float, d2: float) -> float:
    if not (np.isfinite(f) and np.isfinite(d1) and np.isfinite(d2)) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def poisson_sf_value(k: int, lam: float) -> float:
    """P(X >= k) for X ~ Poisson(lam)."""
    if k <= 0:
        return 1.0
    return 1.0 - gammainc_upper(float(k), lam)


def poisson_threshold_value(lam: float, alpha: float) -> int:
    """Smallest k with P(X >= k) <= alpha."""
    if lam <= 0:
        return 1
    lo, hi = 0, max(1, int(lam + 10 * math.sqrt(lam) + 10))
    while poisson_sf_value(hi, lam) > alpha:
        hi *= 2
    while lo < hi:
        mid = (lo + hi) // 2
        if poisson_sf_value(mid, lam) <= alpha:
            hi = mid
        else:
            lo = mid + 1
    return lo


def normal_ppf_value(p: float) -> float:
    """Standard normal quantile (Wichura's AS 241, PPND16)."""
    if not np.isfinite(p) or p <= 0.0 or p >= 1.0:
        return float("nan")
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        num = (((((((2509.0809287301226727 * r + 33430.575583588128105) * r + 67265.770927008700853) * r
                  + 45921.953931549871457) * r + 13731.693765509461125) * r + 1971.5909503065514427) * r
                + 133.14166789178437745) * r + 3.387132872796366608)
        den = (((((((5226.495278852545925 * r + 28729.085735721942674) * r + 39307.89580009271061) * r
                  + 21213.794301586595867) * r + 5394.1960214247511077) * r + 687.1870074920579083) * r
                + 42.313330701600911252) * r + 1.0)
        return q * num / den
    r = p if q < 0 else 1.0 - p
    r = math.sqrt(-math.log(r))
    if r <= 5.0:
        r -= 1.6
        num = (((((((7.7454501427834140764e-4 * r + 0.0227238449892691845833) * r + 0.24178072517745061177) * r
                  + 1.27045825245236838258) * r + 3.64784832476320460504) * r + 5.7694972214606914055) * r
                + 4.6303378461565452959) * r + 1.42343711074968357734)
        den = (((((((1.05075007164441684324e-9 * r + 5.475938084995344946e-4) * r + 0.0151986665636164571966) * r
                  + 0.14810397642748007459) * r + 0.68976733498510000455) * r + 1.6763848301838038494) * r
                + 2.05319162663775882187) * r + 1.0)
    else:
        r -= 5.0
        num = (((((((2.01033439929228813265e-7 * r + 2.71155556874348757815e-5) * r + 0.0012426609473880784386) * r
                  + 0.026532189526576123093) * r + 0.29656057182850489123) * r + 1.7848265399172913358) * r
                + 5.4637849111641143699) * r + 6.6579046435011037772)
        den = (((((((2.04426310338993978564e-15 * r + 1.4215117583164458887e-7) * r + 1.8463183175100546818e-5) * r
                  + 7.868691311456132591e-4) * r + 0.0148753612908506148525) * r + 0.13692988092273580531) * r
                + 0.59983220655588793769) * r + 1.0)
    x = num / den
    return -x if q < 0 else x


def _vectorize(fn, *series: pd.Series) -> pd.Series:
    out = []
    for args in zip(*series):
        if any(a is None or (isinstance(a, float) and math.isnan(a)) for a in args):
            out.append(float("nan"))
        else:
            out.append(fn(*[float(a) for a in args]))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def normal_sf(z: pd.Series) -> pd.Series:
    """Upper tail of the standard normal."""
    return _vectorize(normal_sf_value, z)


@F.pandas_udf(DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    return _vectorize(normal_cdf_value, z)


@F.pandas_udf(DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t p-value."""
    return _vectorize(t_two_sided_value, t, df)


@F.pandas_udf(DoubleType())
def t_quantile(p: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorize(t_quantile_value, p, df)


@F.pandas_udf(DoubleType())
def poisson_sf(k: pd.Series, lam: pd.Series) -> pd.Series:
    return _vectorize(lambda a, b: poisson_sf_value(int(a), b), k, lam)


@F.pandas_udf(LongType())
def poisson_threshold(lam: pd.Series, alpha: pd.Series) -> pd.Series:
    vals = [poisson_threshold_value(float(a), float(b)) for a, b in zip(lam, alpha)]
    return pd.Series(vals, dtype="int64")


def below_value(family: str, a: float, b: float, x: float) -> float:
    """Chance of a value below ``x``. A count that lies on the edge of a bin belongs to the bin above it."""
    if x == math.inf or x == -math.inf:
        return float(x > 0)
    if family == "normal":
        return normal_cdf_value((x - a) / b)
    if family == "uniform":
        return min(1.0, max(0.0, (x - a) / (b - a)))
    if family == "exponential":
        return -math.expm1(-max(0.0, x) / a)
    k = math.ceil(x - 1e-9)  # counts from 0 to k - 1
    if k <= 0:
        return 0.0
    if family == "poisson":
        return 1.0 - poisson_sf_value(k, a)
    return 1.0 if k > b else 1.0 - betainc(k, b - k + 1, a)


@F.pandas_udf(DoubleType())
def family_cdf(family: pd.Series, a: pd.Series, b: pd.Series, x: pd.Series) -> pd.Series:
    """Chance of a value below ``x`` under a fitted distribution; see ``family_fits``."""
    return pd.Series([below_value(*row) for row in zip(family, a, b, x)], dtype=float)


def nan_to_null(c):
    """Map NaN produced by the UDFs to SQL NULL."""
    return F.when(~F.isnan(c), c)


def normal_ppf_col(p):
    """Standard normal quantile as a JVM-side column expression (Wichura's AS 241), valid for 0 < p < 1."""
    p = F.col(p) if isinstance(p, str) else p
    q = p - 0.5
    r1 = 0.180625 - q * q

    def poly(coefs, x):
        out = F.lit(coefs[0])
        for c in coefs[1:]:
            out = out * x + F.lit(c)
        return out

    central = q * poly([2509.0809287301226727, 33430.575583588128105, 67265.770927008700853, 45921.953931549871457,
                        13731.693765509461125, 1971.5909503065514427, 133.14166789178437745, 3.387132872796366608], r1) / \
        poly([5226.495278852545925, 28729.085735721942674, 39307.89580009271061, 21213.794301586595867,
              5394.1960214247511077, 687.1870074920579083, 42.313330701600911252, 1.0], r1)
    tail_p = F.when(q < 0, p).otherwise(1.0 - p)
    r = F.sqrt(-F.log(tail_p))
    near = poly([7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177, 1.27045825245236838258,
                 3.64784832476320460504, 5.7694972214606914055, 4.6303378461565452959, 1.42343711074968357734], r - 1.6) / \
        poly([1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966, 0.14810397642748007459,
              0.68976733498510000455, 1.6763848301838038494, 2.05319162663775882187, 1.0], r - 1.6)
    far = poly([2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386, 0.026532189526576123093,
                0.29656057182850489123, 1.7848265399172913358, 5.4637849111641143699, 6.6579046435011037772], r - 5.0) / \
        poly([2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5, 7.868691311456132591e-4,
              0.0148753612908506148525, 0.13692988092273580531, 0.59983220655588793769, 1.0], r - 5.0)
    tail = F.when(r <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None)).when(F.abs(q) <= 0.425, central).otherwise(tail)
