"""Distribution functions for test statistics.

Spark SQL has no normal quantile, Student t or F distribution. The tails here
are evaluated on a handful of driver-side scalars (statistics already reduced
by Spark); the normal quantile is also offered as a column expression, so a
per-row quantile stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b), from the mathematics
    library that Spark brings along."""
    jvm = SparkSession.active().sparkContext._jvm
    return jvm.org.apache.commons.math3.special.Beta.regularizedBeta(float(x), float(a), float(b))


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t >= 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t, by bisection on the CDF (p in (0, 1))."""
    if p == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > p:
        lo *= 2.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_2df_upper_tail(x: float) -> float:
    """P(X > x) for chi-square with 2 degrees of freedom: exp(-x / 2)."""
    return math.exp(-x / 2.0) if x > 0 else 1.0


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the normal quantile:
# central region (A over B), intermediate tail (C over D), far tail (E over F).
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coeffs, r):
    out = coeffs[-1]
    for c in reversed(coeffs[:-1]):
        out = out * r + c
    return out


def normal_quantile(p: float) -> float:
    """Standard normal quantile (AS 241, about 1e-16 relative accuracy)."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * _poly(_A, r) / _poly(_B, r)
    r = math.sqrt(-math.log(p if q < 0 else 1.0 - p))
    if r <= 5.0:
        r -= 1.6
        x = _poly(_C, r) / _poly(_D, r)
    else:
        r -= 5.0
        x = _poly(_E, r) / _poly(_F, r)
    return -x if q < 0 else x


def normal_quantile_col(p: Column) -> Column:
    """``normal_quantile`` as a Spark column expression (p strictly in (0, 1))."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly([F.lit(c) for c in _A], r_central) / _poly([F.lit(c) for c in _B], r_central)
    r = F.sqrt(-F.log(F.when(q < 0, p).otherwise(F.lit(1.0) - p)))
    near = r - F.lit(1.6)
    far = r - F.lit(5.0)
    tail = F.when(r <= 5.0, _poly([F.lit(c) for c in _C], near) / _poly([F.lit(c) for c in _D], near)) \
        .otherwise(_poly([F.lit(c) for c in _E], far) / _poly([F.lit(c) for c in _F], far))
    return F.when(F.abs(q) <= 0.425, central).otherwise(F.when(q < 0, -tail).otherwise(tail))


def skewtest_z(skew: float, n: float) -> float:
    """Normal score of a sample skewness under normality (D'Agostino): the skewness
    over its standard error, bent by a Johnson S_U curve fitted to its kurtosis."""
    error = math.sqrt(6.0 * (n - 2) / ((n + 1) * (n + 3)))
    kurtosis = 3.0 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    squared_width = math.sqrt(2 * kurtosis - 2) - 1
    return math.asinh(skew / error * math.sqrt((squared_width - 1) / 2)) / math.sqrt(math.log(squared_width) / 2)


def kurtosistest_z(kurt: float, n: float) -> float:
    """Normal score of a sample kurtosis (3 for a normal sample) under normality
    (Anscombe and Glynn): a chi-square curve with the same skewness, made normal
    by a cube root."""
    mean = 3 * (n - 1) / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    skewness = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / skewness * (2 / skewness + math.hypot(1, 2 / skewness))
    scaled = 1 + (kurt - mean) / math.sqrt(variance) * math.sqrt(2 / (freedom - 4))
    if scaled == 0:
        return math.nan
    spread = 2 / (9 * freedom)
    return (1 - spread - math.cbrt((1 - 2 / freedom) / scaled)) / math.sqrt(spread)
