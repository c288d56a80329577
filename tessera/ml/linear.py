"""Penalised linear regression from sufficient statistics, for grid search over many points.

A linear model's fit and its squared error depend on the data only through
the moments n, sum x, sum y, sum x x^T, sum x y and sum y^2.  One distributed
aggregate computes them per fold (a few numbers per feature pair), so a grid
search with k folds reads the data once instead of once per (point, fold):
the training moments of fold f are the totals minus fold f's moments, and
fold f's held-out error follows from its own moments.

The objective, with intercept b unpenalised, is

    1/(2n) * sum (y - b - x.beta)^2 + reg * (mix * |beta|_1 + (1 - mix)/(2 sd(y)) * sum var(x_j) beta_j^2)

for features scaled to unit variance, which is what MLlib's LinearRegression minimises,
solved by cyclic coordinate descent on the centred moments; ``iterations``
is the number of full sweeps over the coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.sxx + o.sxx, self.sxy + o.sxy,
                       self.syy + o.syy)

    def __sub__(self, o: "Moments") -> "Moments":
        return Moments(self.n - o.n, self.sx - o.sx, self.sy - o.sy, self.sxx - o.sxx, self.sxy - o.sxy,
                       self.syy - o.syy)


def moments_by(df: DataFrame, features: Sequence[str], label: str, by: str) -> dict:
    """Moments per value of ``by`` in one aggregate (d(d+3)/2 + 3 sums per group)."""
    d = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(d)]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(d)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}") for i in range(d) for j in range(i, d)]
    out = {}
    for r in df.groupBy(by).agg(*aggs).collect():
        sxx = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"]
        out[r[by]] = Moments(float(r["n"]), np.array([r[f"sx{i}"] for i in range(d)], dtype=float), r["sy"],
                             sxx, np.array([r[f"sxy{i}"] for i in range(d)], dtype=float), r["syy"])
    return out


def fit_from_moments(m: Moments, reg: float, mix: float, iterations: int,
                     tol: float = 1e-12) -> tuple[float, np.ndarray]:
    """Intercept and coefficients minimising the penalised objective.

    Without an L1 part the minimiser is closed-form; otherwise coordinate
    descent runs at most ``iterations`` sweeps, stopping early once a sweep
    moves no coefficient by more than ``tol``.
    """
    mx, my = m.sx / m.n, m.sy / m.n
    cov = m.sxx / m.n - np.outer(mx, mx)
    cxy = m.sxy / m.n - mx * my
    d = len(mx)
    beta = np.zeros(d)
    sd = np.sqrt(max(m.syy / m.n - my * my, 0.0))
    l1, l2 = reg * mix, reg * (1.0 - mix) / sd * np.diag(cov) if sd else np.zeros(d)
    if l1 == 0.0:
        beta = np.linalg.lstsq(cov + np.diag(l2), cxy, rcond=None)[0]
    else:
        for _ in range(max(1, iterations)):
            moved = 0.0
            for j in range(d):
                rho = cxy[j] - cov[j] @ beta + cov[j, j] * beta[j]
                denom = cov[j, j] + l2[j]
                new = 0.0 if denom <= 0 else np.sign(rho) * max(abs(rho) - l1, 0.0) / denom
                moved = max(moved, abs(new - beta[j]))
                beta[j] = new
            if moved <= tol:
                break
    return float(my - mx @ beta), beta


def sse_from_moments(m: Moments, b: float, beta: np.ndarray) -> float:
    """Sum of squared errors of y against b + x.beta over the rows the moments describe."""
    return float(m.syy - 2 * b * m.sy - 2 * beta @ m.sxy + m.n * b * b + 2 * b * beta @ m.sx + beta @ m.sxx @ beta)


def cross_validate_from_moments(folds: dict, points: Sequence[tuple[float, float, int]]) -> list[float]:
    """Mean held-out RMSE over folds for each (reg, mix, iterations) point."""
    total = None
    for m in folds.values():
        total = m if total is None else total + m
    scores = []
    for reg, mix, it in points:
        rmses = []
        for m in folds.values():
            b, beta = fit_from_moments(total - m, reg, mix, it)
            rmses.append(np.sqrt(max(sse_from_moments(m, b, beta), 0.0) / m.n))
        scores.append(float(np.mean(rmses)))
    return scores


def prediction(features: Sequence[str], b: float, beta: np.ndarray) -> "F.Column":
    """Column expression b + x.beta."""
    expr = F.lit(float(b))
    for c, w in zip(features, beta):
        expr = expr + F.col(c).cast("double") * F.lit(float(w))
    return expr
