"""Student t and F tail probabilities and t quantiles.

Spark SQL has no t distribution, so these run inside Arrow-batched pandas UDFs
on coefficient rows only (a handful of rows per fitted model). The regularised
incomplete beta function is evaluated with the modified Lentz continued
fraction, a textbook method.
"""

from __future__ import annotations

import math

import numpy as np


def _betacf(a: float, b: float, x: float, iters: int = 300, eps: float = 1e-15) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, iters + 1):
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
        de = d * c
        h *= de
        if abs(de - 1.0) < eps:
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


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|) for Student t with ``df`` degrees of freedom."""
    if t is None or df is None or not np.isfinite(t) or df <= 0:
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or not np.isfinite(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x: float, df: int) -> float:
    """P(X > x) for chi-square with a whole number of degrees of freedom."""
    if x <= 0:
        return 1.0
    half = x / 2.0
    tail, k = (math.exp(-half), 2) if df % 2 == 0 else (math.erfc(math.sqrt(half)), 1)
    for d in range(k, df, 2):
        tail += math.exp(d / 2.0 * math.log(half) - half - math.lgamma(d / 2.0 + 1.0))
    return min(tail, 1.0)


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student t (p in (0.5, 1)), by bisection on the tail."""
    if df is None or df <= 0:
        return float("nan")
    target = 2.0 * (1.0 - p)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def t_p_values(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    return np.array([t_two_sided_p(float(a), float(b)) if np.isfinite(a) and np.isfinite(b)
                     else np.nan for a, b in zip(t, df)])


def t_quantiles(p: float, df: np.ndarray) -> np.ndarray:
    cache: dict[float, float] = {}
    out = []
    for d in df:
        d = float(d)
        if not np.isfinite(d) or d <= 0:
            out.append(np.nan)
            continue
        if d not in cache:
            cache[d] = t_quantile(p, d)
        out.append(cache[d])
    return np.array(out)
