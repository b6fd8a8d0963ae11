"""Tail probabilities for the experiment tests, vectorised over result rows.

Spark SQL has no incomplete beta or complementary error function, so the last step of each test
runs in NumPy inside an Arrow-batched pandas UDF. These UDFs only see one row per test result
(per experiment, per trial), never per-user data.

The two-sided Student-t tail is ``I_x(df/2, 1/2)`` with ``x = df/(df + t^2)``, evaluated with the
Lentz continued fraction in log space so that p-values far below 1e-50 keep their relative accuracy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TINY = 1e-300
#: Degrees of freedom beyond which the t distribution is taken from the normal one.
LARGE_DF = 1e5


def _lgamma(x: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(v) for v in np.ravel(x)], dtype=float).reshape(np.shape(x))


def _erfc(x: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(v) for v in np.ravel(x)], dtype=float).reshape(np.shape(x))


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray, max_iter: int = 20000) -> np.ndarray:
    qab = a + b
    qap = a + 1.0
    qam = a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    active = np.ones(x.shape, dtype=bool)
    for m in range(1, max_iter + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = np.where(active, h * d * c, h)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(active, h * delta, h)
        active &= np.abs(delta - 1.0) > 3e-16
        if not active.any():
            return h
    raise ArithmeticError("the incomplete beta function did not converge")


def student_t_two_sided(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom; NaN where undefined."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    out = np.full(t.shape, np.nan)
    known = np.isfinite(t) & np.isfinite(df) & (df > 0)
    large = known & (df > LARGE_DF)
    if large.any():
        # Wallace's normal deviate; its relative error falls with the square of df.
        v = df[large]
        z = (8 * v + 1) / (8 * v + 3) * np.sqrt(v * np.log1p(t[large] ** 2 / v))
        out[large] = _erfc(z / math.sqrt(2.0))
    ok = known & ~large
    if not ok.any():
        return out
    tt = t[ok] ** 2
    v = df[ok]
    x = v / (v + tt)
    y = tt / (v + tt)
    a = v / 2.0
    b = np.full_like(a, 0.5)
    lbeta = _lgamma(a) + _lgamma(b) - _lgamma(a + b)
    with np.errstate(divide="ignore", invalid="ignore"):
        log_front = a * np.log(x) + b * np.log(y) - lbeta
    direct = x < (a + 1.0) / (a + b + 2.0)
    res = np.empty_like(x)
    if direct.any():
        i = direct
        res[i] = np.exp(log_front[i]) * _continued_fraction(a[i], b[i], x[i]) / a[i]
    if (~direct).any():
        i = ~direct
        res[i] = 1.0 - np.exp(log_front[i]) * _continued_fraction(b[i], a[i], y[i]) / b[i]
    res = np.where(tt == 0.0, 1.0, res)
    out[ok] = np.clip(res, 0.0, 1.0)
    return out


def normal_two_sided(z: np.ndarray) -> np.ndarray:
    """min(1, erfc(z / sqrt 2)) for z >= 0, the two-sided normal tail of |z|; NaN where undefined."""
    z = np.asarray(z, dtype=float)
    out = np.full(z.shape, np.nan)
    ok = np.isfinite(z)
    out[ok] = np.minimum(1.0, _erfc(z[ok] / math.sqrt(2.0)))
    return out


@F.pandas_udf(T.DoubleType())
def _t_pvalue_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    p = student_t_two_sided(t.astype(float).to_numpy(), df.astype(float).to_numpy())
    return pd.Series(p).where(~np.isnan(p), None)


@F.pandas_udf(T.DoubleType())
def _normal_pvalue_udf(z: pd.Series) -> pd.Series:
    p = normal_two_sided(z.astype(float).to_numpy())
    return pd.Series(p).where(~np.isnan(p), None)


def t_test_pvalue(t: Column, df: Column) -> Column:
    """Two-sided Student-t p-value column; null when t or df is null."""
    return F.when(t.isNotNull() & df.isNotNull(), _t_pvalue_udf(t, df))


def normal_pvalue(z: Column) -> Column:
    """min(1, erfc(z / sqrt 2)); null when z is null."""
    return F.when(z.isNotNull(), _normal_pvalue_udf(z))
