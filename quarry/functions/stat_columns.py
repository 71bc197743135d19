"""Column-level statistical helpers: p-value UDFs over reduced rows, and a JVM-side normal quantile."""

from __future__ import annotations

import functools
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import distributions as D


def _nan_guard(fn):
    def wrapped(*args):
        if any(a is None or (isinstance(a, float) and math.isnan(a)) for a in args):
            return None
        try:
            return fn(*args)
        except (ValueError, ZeroDivisionError, OverflowError):
            return None
    return wrapped


@functools.lru_cache(maxsize=65536)
def _t_ppf_cached(p: float, df: float) -> float:
    return D.t_ppf(p, df)


@functools.lru_cache(maxsize=4096)
def _tukey_ppf_cached(p: float, k: int, df: float) -> float:
    return D.studentized_range_ppf(p, k, df)


def _series(values) -> pd.Series:
    return pd.Series([None if v is None else float(v) for v in values], dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t tail probability."""
    f = _nan_guard(D.t_sf_two_sided)
    return _series(f(a, b) for a, b in zip(t, df))


@F.pandas_udf(T.DoubleType())
def t_quantile(p: pd.Series, df: pd.Series) -> pd.Series:
    """Student t quantile."""
    f = _nan_guard(_t_ppf_cached)
    return _series(f(float(a), float(b)) if b is not None and not math.isnan(b) and b > 0 else None
                   for a, b in zip(p, df))


@F.pandas_udf(T.DoubleType())
def f_upper_p(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """Upper tail of the F distribution."""
    g = _nan_guard(D.f_sf)
    return _series(g(a, b, c) for a, b, c in zip(f, d1, d2))


@F.pandas_udf(T.DoubleType())
def chi2_upper_p(x: pd.Series, k: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution."""
    g = _nan_guard(D.chi2_sf)
    return _series(g(a, b) for a, b in zip(x, k))


@F.pandas_udf(T.DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """Two-sided standard normal tail, capped at 1."""
    g = _nan_guard(lambda v: min(1.0, 2.0 * D.norm_sf(abs(v))))
    return _series(g(a) for a in z)


@F.pandas_udf(T.DoubleType())
def tukey_upper_p(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """Upper tail of the studentized range."""
    g = _nan_guard(lambda a, b, c: D.studentized_range_sf(a, int(b), c))
    return _series(g(a, b, c) for a, b, c in zip(q, k, df))


@F.pandas_udf(T.DoubleType())
def tukey_quantile(p: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """Studentized range quantile."""
    g = _nan_guard(lambda a, b, c: _tukey_ppf_cached(float(a), int(b), float(c)))
    return _series(g(a, b, c) for a, b, c in zip(p, k, df))


@F.pandas_udf(T.DoubleType())
def shapiro_p(w: pd.Series, n: pd.Series) -> pd.Series:
    """Royston's p-value for the Shapiro-Wilk W."""
    g = _nan_guard(lambda a, b: D.shapiro_p_value(a, int(b)))
    return _series(g(a, b) for a, b in zip(w, n))


@F.pandas_udf(T.StructType([T.StructField("a_n", T.DoubleType()), T.StructField("a_n1", T.DoubleType()),
                             T.StructField("scale", T.DoubleType())]))
def shapiro_terms(n: pd.Series, m_n: pd.Series, m_n1: pd.Series, sum_m2: pd.Series) -> pd.DataFrame:
    """End coefficients and middle scale of the Shapiro-Wilk weights for each group size."""
    rows = []
    for a, b, c, d in zip(n, m_n, m_n1, sum_m2):
        if a is None or a < 3:
            rows.append((None, None, None))
        elif a == 3:
            rows.append((math.sqrt(0.5), None, 0.0))
        else:
            rows.append(D.shapiro_coefficient_terms(int(a), b, c, d))
    return pd.DataFrame(rows, columns=["a_n", "a_n1", "scale"], dtype="float64")


# Rational approximation of the standard normal quantile (Acklam), as
# coefficients a1..a6, b1..b5 (central region) and c1..c6, d1..d4 (tails).
_A = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
_B = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
      3.754408661907416e+00)
_P_LOW = 0.02425


def _horner(coefs, x: Column) -> Column:
    out = F.lit(coefs[0])
    for c in coefs[1:]:
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile as a pure expression (relative error about 1e-9)."""
    q_low = F.sqrt(F.lit(-2.0) * F.log(p))
    low = _horner(_C, q_low) / (_horner(_D, q_low) * q_low + F.lit(1.0))
    q_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -_horner(_C, q_high) / (_horner(_D, q_high) * q_high + F.lit(1.0))
    qc = p - F.lit(0.5)
    r = qc * qc
    mid = _horner(_A, r) * qc / (_horner(_B, r) * r + F.lit(1.0))
    return (F.when(p < _P_LOW, low).when(p > 1.0 - _P_LOW, high).otherwise(mid))
