"""Least squares from moments that Spark aggregates.

A linear model needs only the counts, sums and cross products of its columns.
Spark reduces the rows to those (one ``agg`` with partial aggregation on every
task, a shuffle of a few hundred numbers); the driver solves a k x k system.
Columns are shifted by their means before the cross products are summed, so a
column such as a year near 2000 does not lose precision to cancellation.

OLS, ridge, VIF and per-fold cross-validation all read the same moments; the
per-fold version comes from one ``groupBy(fold)`` and each training set is the
total minus its held-out fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Sums of shifted columns: x is shifted by ``shift_x``, y by ``shift_y``."""

    n: float
    sx: np.ndarray      # (k,)   sum of x - shift_x
    sy: float           #        sum of y - shift_y
    sxx: np.ndarray     # (k, k) sum of (x - shift_x)(x - shift_x)'
    sxy: np.ndarray     # (k,)   sum of (x - shift_x)(y - shift_y)
    syy: float          #        sum of (y - shift_y)^2
    shift_x: np.ndarray
    shift_y: float

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.sx + other.sx, self.sy + other.sy, self.sxx + other.sxx,
                       self.sxy + other.sxy, self.syy + other.syy, self.shift_x, self.shift_y)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.n - other.n, self.sx - other.sx, self.sy - other.sy, self.sxx - other.sxx,
                       self.sxy - other.sxy, self.syy - other.syy, self.shift_x, self.shift_y)

    @property
    def k(self) -> int:
        return len(self.sx)

    @property
    def mean_x(self) -> np.ndarray:
        return self.shift_x + self.sx / self.n

    @property
    def mean_y(self) -> float:
        return self.shift_y + self.sy / self.n

    def population_std(self, rel_tol: float = 1e-12) -> np.ndarray:
        """Population standard deviation of each feature; exactly 0 for a
        column that is constant over these rows. Moments obtained by
        subtraction (a total minus a fold) leave rounding noise where the
        variance is 0, so variances below ``rel_tol`` times the column's
        squared magnitude count as 0."""
        cxx, _, _ = self.centered()
        var = np.clip(np.diag(cxx) / self.n, 0.0, None)
        ref = np.maximum(np.diag(self.sxx) / self.n, self.mean_x ** 2)
        return np.where(var > rel_tol * ref, np.sqrt(var), 0.0)

    def centered(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Centred cross products: C = X'X, c = X'y and S_yy, all about the means."""
        dx = self.sx / self.n
        dy = self.sy / self.n
        cxx = self.sxx - self.n * np.outer(dx, dx)
        cxy = self.sxy - self.n * dx * dy
        cyy = self.syy - self.n * dy * dy
        return cxx, cxy, float(cyy)


def _element(features: str, i: int) -> Column:
    return F.col(features).getItem(i).cast("double")


def _sum_exprs(features: str, label: str, k: int, shift_x, shift_y) -> list[Column]:
    xs = [_element(features, i) - F.lit(float(shift_x[i])) for i in range(k)]
    y = F.col(label).cast("double") - F.lit(float(shift_y))
    exprs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    exprs += [F.sum(xs[i]).alias(f"sx{i}") for i in range(k)]
    exprs += [F.sum(xs[i] * y).alias(f"sxy{i}") for i in range(k)]
    exprs += [F.sum(xs[i] * xs[j]).alias(f"sxx{i}_{j}") for i in range(k) for j in range(i, k)]
    return exprs


def _to_moments(row, k: int, shift_x, shift_y) -> Moments:
    sxx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            sxx[i, j] = sxx[j, i] = row[f"sxx{i}_{j}"] or 0.0
    return Moments(float(row["n"] or 0.0), np.array([row[f"sx{i}"] or 0.0 for i in range(k)]),
                   float(row["sy"] or 0.0), sxx, np.array([row[f"sxy{i}"] or 0.0 for i in range(k)]),
                   float(row["syy"] or 0.0), np.asarray(shift_x, dtype=float), float(shift_y))


def column_means(df: DataFrame, features: str, label: str, k: int) -> tuple[np.ndarray, float, int]:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("my"),
                 *[F.avg(_element(features, i)).alias(f"m{i}") for i in range(k)]).first()
    return np.array([row[f"m{i}"] or 0.0 for i in range(k)]), float(row["my"] or 0.0), int(row["n"])


def moments(df: DataFrame, features: str, label: str, k: int) -> Moments:
    """Moments of the whole frame, shifted by its own means (two passes)."""
    mx, my, _ = column_means(df, features, label, k)
    row = df.agg(*_sum_exprs(features, label, k, mx, my)).first()
    return _to_moments(row, k, mx, my)


def grouped_moments(df: DataFrame, features: str, label: str, k: int, by: str) -> dict[object, Moments]:
    """Moments per group (one pass after the means), all with the same shift so
    they can be added and subtracted."""
    mx, my, _ = column_means(df, features, label, k)
    rows = df.groupBy(by).agg(*_sum_exprs(features, label, k, mx, my)).collect()
    return {r[by]: _to_moments(r, k, mx, my) for r in rows}


@dataclass
class LinearFit:
    intercept: float
    coef: np.ndarray
    n: float
    k_terms: int                 # slopes + intercept
    sse: float
    sst: float
    full_rank: bool
    xtx_inv_diag: np.ndarray | None   # diagonal of (X'X)^-1 with the intercept first
    xtx_eigen: np.ndarray | None      # eigenvalues of X'X with the intercept column

    def params(self) -> np.ndarray:
        return np.concatenate([[self.intercept], self.coef])


def _gram_with_intercept(m: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Uncentred X'X and X'y with a leading column of ones."""
    cxx, cxy, _ = m.centered()
    mx, my, n = m.mean_x, m.mean_y, m.n
    k = m.k
    g = np.empty((k + 1, k + 1))
    g[0, 0] = n
    g[0, 1:] = g[1:, 0] = n * mx
    g[1:, 1:] = cxx + n * np.outer(mx, mx)
    h = np.concatenate([[n * my], cxy + n * mx * my])
    return g, h


def is_full_rank(cxx: np.ndarray, tol: float = 1e-10) -> bool:
    """Full column rank of the centred design (constant columns make it deficient)."""
    d = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
    if np.any(d <= tol * max(1.0, d.max(initial=0.0))):
        return False
    corr = cxx / np.outer(d, d)
    return np.linalg.matrix_rank(corr, tol=1e-10) == cxx.shape[0]


def _solve_any_rank(m: Moments) -> tuple[float, np.ndarray, bool]:
    """Intercept and slopes of the least-squares fit, and whether it is the only one.
    Of several, the one with the smallest norm (intercept included).

    The centred, scaled design shows which directions of the slopes leave every fitted
    value as it is: constant columns and collinear combinations. Moving a fit along
    them changes only its norm, so its part in their span is taken away."""
    cxx, cxy, _ = m.centered()
    std = m.population_std()
    live = np.flatnonzero(std > 0)
    scale = std[live] * np.sqrt(m.n)
    values, vectors = np.linalg.eigh(cxx[np.ix_(live, live)] / np.outer(scale, scale))
    used = values > 1e-10
    coef = np.zeros(m.k)
    coef[live] = vectors[:, used] @ ((vectors[:, used].T @ (cxy[live] / scale)) / values[used]) / scale
    params = np.concatenate([[m.mean_y - m.mean_x @ coef], coef])
    idle = np.zeros((m.k, m.k - int(used.sum())))
    idle[live, : int((~used).sum())] = vectors[:, ~used] / scale[:, None]
    for column, j in enumerate(np.flatnonzero(std == 0), start=int((~used).sum())):
        idle[j, column] = 1.0
    if idle.shape[1]:
        span, _ = np.linalg.qr(np.vstack([-m.mean_x @ idle, idle]) / np.linalg.norm(idle, axis=0))
        params = params - span @ (span.T @ params)
    return float(params[0]), params[1:], idle.shape[1] == 0


def rank(m: Moments) -> int:
    """Rank of the design, intercept included."""
    cxx, _, _ = m.centered()
    live = np.flatnonzero(m.population_std() > 0)
    scale = np.sqrt(np.diag(cxx)[live])
    return 1 + int((np.linalg.eigvalsh(cxx[np.ix_(live, live)] / np.outer(scale, scale)) > 1e-10).sum()) if len(live) else 1


def of_columns(m: Moments, columns: Sequence[int]) -> Moments:
    """The moments of some of the columns."""
    at = np.asarray(columns, dtype=int)
    return Moments(m.n, m.sx[at], m.sy, m.sxx[np.ix_(at, at)], m.sxy[at], m.syy, m.shift_x[at], m.shift_y)


def ols(m: Moments) -> LinearFit:
    """Least squares with an intercept; minimum-norm coefficients when the design
    is rank-deficient (standard errors are then not defined)."""
    cxx, cxy, cyy = m.centered()
    g, _ = _gram_with_intercept(m)
    intercept, coef, full = _solve_any_rank(m)
    diag = None
    if full:
        inv = np.linalg.inv(cxx)
        diag = np.concatenate([[1.0 / m.n + m.mean_x @ inv @ m.mean_x], np.diag(inv)])
    sse = max(float(cyy - 2 * coef @ cxy + coef @ cxx @ coef), 0.0)
    return LinearFit(intercept, coef, m.n, m.k + 1, sse, cyy, full, diag, np.linalg.eigvalsh(g))


def ridge(m: Moments, alpha: float, scale: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """Minimise squared error plus ``alpha`` times the sum of squared slopes, the
    intercept free. With ``scale``, features are standardised as (x - mean) /
    scale first; the coefficients are returned in original units."""
    cxx, cxy, _ = m.centered()
    s = np.ones(m.k) if scale is None else np.asarray(scale, dtype=float)
    zz = cxx / np.outer(s, s)
    zy = cxy / s
    w_scaled = np.linalg.solve(zz + alpha * np.eye(m.k), zy)
    coef = w_scaled / s
    return float(m.mean_y - m.mean_x @ coef), coef


def sse_of(m: Moments, intercept: float, coef: np.ndarray) -> float:
    """Sum of squared errors of ``intercept + x . coef`` over the rows behind ``m``."""
    # y - b0 - x.w with x = x~ + shift_x, y = y~ + shift_y: residual = y~ - x~.w - c0
    c0 = intercept - m.shift_y + m.shift_x @ coef
    val = (m.syy - 2 * coef @ m.sxy - 2 * c0 * m.sy + coef @ m.sxx @ coef
           + 2 * c0 * (coef @ m.sx) + m.n * c0 * c0)
    return max(float(val), 0.0)


def sst_of(m: Moments) -> float:
    return max(m.syy - m.sy * m.sy / m.n, 0.0)


def predict(df: DataFrame, features: str, intercept: float, coef: np.ndarray, out: str = "prediction") -> DataFrame:
    """Add ``intercept + features . coef`` as a column (JVM-side arithmetic)."""
    expr = F.lit(float(intercept))
    for i, w in enumerate(coef):
        expr = expr + _element(features, i) * F.lit(float(w))
    return df.withColumn(out, expr)


def vif(m: Moments) -> list[float | None]:
    """Variance inflation of the constant and of each feature (all rows).

    Feature j: 1 / (1 - R^2) of regressing it on the others with an intercept,
    which is C_jj (C^-1)_jj for the centred cross products C. Constant:
    n / SSE of regressing the ones column on the features without intercept.
    NULL where R^2 is 1 or the column is constant.
    """
    cxx, _, _ = m.centered()
    k = m.k
    out: list[float | None] = []
    g, _ = _gram_with_intercept(m)
    xtx = g[1:, 1:]
    xt1 = g[1:, 0]
    try:
        if np.linalg.matrix_rank(xtx) < k:
            raise np.linalg.LinAlgError
        sse_const = m.n - xt1 @ np.linalg.solve(xtx, xt1)
        out.append(float(m.n / sse_const) if sse_const > 1e-12 * m.n else None)
    except np.linalg.LinAlgError:
        out.append(None)
    d = np.diag(cxx)
    for j in range(k):
        if d[j] <= 1e-12 * max(1.0, abs(m.sxx[j, j])):
            out.append(None)
            continue
        others = [i for i in range(k) if i != j and d[i] > 1e-12 * max(1.0, abs(m.sxx[i, i]))]
        if not others:
            out.append(1.0)
            continue
        sub = cxx[np.ix_(others, others)]
        if not is_full_rank(sub):
            sub_inv = np.linalg.pinv(sub)
        else:
            sub_inv = np.linalg.inv(sub)
        b = cxx[others, j]
        explained = b @ sub_inv @ b
        resid = d[j] - explained
        out.append(float(d[j] / resid) if resid > 1e-12 * d[j] else None)
    return out
