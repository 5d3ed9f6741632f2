"""NumPy reference for Student's t, used to check the Spark expressions.

The regularized incomplete beta function is evaluated by its continued
fraction (modified Lentz method); quantiles invert it by bisection.
"""

import math

import numpy as np

_TINY = 1e-300


def _lgamma(values: np.ndarray) -> np.ndarray:
    flat = [math.lgamma(float(v)) for v in np.ravel(values)]
    return np.asarray(flat, dtype=float).reshape(np.shape(values))


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray, iterations: int = 500,
                             eps: float = 1e-16) -> np.ndarray:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iterations + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        step = d * c
        h = h * step
        if np.all(np.abs(step - 1.0) < eps):
            break
    return h


def regularized_incomplete_beta(a, b, x) -> np.ndarray:
    """I_x(a, b) for arrays of a, b > 0 and 0 <= x <= 1."""
    a, b, x = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, b, x))
    out = np.full(x.shape, np.nan)
    out[x <= 0] = 0.0
    out[x >= 1] = 1.0
    inner = (x > 0) & (x < 1)
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        log_front = (_lgamma(ai + bi) - _lgamma(ai) - _lgamma(bi)
                     + ai * np.log(xi) + bi * np.log1p(-xi))
        front = np.exp(log_front)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = front[direct] * _beta_continued_fraction(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _beta_continued_fraction(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out[inner] = res
    return out


def two_sided_p(t, dof) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    t, dof = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(t, dof))
    p = regularized_incomplete_beta(dof / 2.0, 0.5, dof / (dof + t * t))
    bad = ~np.isfinite(t) | ~np.isfinite(dof) | (dof <= 0)
    p = np.where(np.isinf(t) & (dof > 0), 0.0, p)
    return np.where(bad & ~(np.isinf(t) & (dof > 0)), np.nan, p)


def quantile(prob, dof, iterations: int = 64) -> np.ndarray:
    """The ``prob`` quantile (0.5 < prob < 1) of Student's t, by bisection."""
    prob, dof = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(prob, dof))
    target = 2.0 * (1.0 - prob)
    lo, hi = np.zeros_like(prob), np.full(prob.shape, 1.0)
    valid = np.isfinite(dof) & (dof > 0) & (prob > 0.5) & (prob < 1)
    for _ in range(200):
        grow = valid & (two_sided_p(hi, np.where(valid, dof, 1.0)) > target)
        if not grow.any():
            break
        hi = np.where(grow, hi * 2.0, hi)
    for _ in range(iterations):
        mid = (lo + hi) / 2.0
        above = two_sided_p(mid, np.where(valid, dof, 1.0)) > target
        lo = np.where(above, mid, lo)
        hi = np.where(above, hi, mid)
    return np.where(valid, (lo + hi) / 2.0, np.nan)
