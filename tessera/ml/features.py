"""Feature preparation: imputation, reproducible splits, scaling, banding, category indices, PCA.

Fitted statistics (means, standard deviations, band edges, category values)
are a handful of numbers per feature.  They are computed with one
distributed aggregate, brought to the driver as plain floats and applied as
literals, so the transform is a single projection inside whole-stage code
generation.  Test rows never influence a statistic fitted on training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import split_label, unit_hash
from tessera.operators.profile import exact_quantiles, unpivot_columns


def _dbl(c: str) -> Column:
    return F.col(c).cast("double")


def impute_mean(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Replace NULL (and NaN) by the column mean as a double, keeping names.

    The mean is taken over ``fit_on`` (default: ``df``) in full double
    precision, so integer columns are not truncated.  An all-NULL column stays NULL.
    """
    src = fit_on if fit_on is not None else df
    row = src.agg(*[F.avg(F.when(~F.isnan(_dbl(c)), _dbl(c))).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.when(~F.isnan(_dbl(c)), _dbl(c)), F.lit(row[c]).cast("double"))
                           for c in cols})


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULL (and NaN) by the column's median as a double, keeping names.

    Of an even number of values the lower middle one counts, so only values
    that occur are filled in.  An all-NULL column stays NULL.
    """
    medians = exact_quantiles(unpivot_columns(df, cols), "value", [0.5], by=["column_name"], interpolate=False)
    found = {r.column_name: r.q for r in medians.collect()}  # one row per column
    return df.withColumns({c: F.coalesce(F.when(~F.isnan(_dbl(c)), _dbl(c)), F.lit(found.get(c)).cast("double"))
                           for c in cols})


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Ordered numeric columns into one vector column; a NULL is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def hash_split(df: DataFrame, key: Column, seed: int, bounds: list[tuple[str, float]], last: str,
               out: str = "split") -> DataFrame:
    """Tag rows with a split name from the key hash against cumulative bounds."""
    return df.withColumn(out, split_label(unit_hash(seed, key), bounds, last))


@dataclass
class Scaling:
    """Per-feature centre and scale; ``apply`` maps x to (x - centre) / scale, 0 for a zero scale."""

    cols: tuple[str, ...]
    centre: dict[str, float]
    scale: dict[str, float]

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        exprs = {}
        for c in self.cols:
            s = self.scale[c]
            centred = _dbl(c) - F.lit(self.centre[c])
            exprs[c + suffix] = F.lit(0.0) if not s else centred / F.lit(s)
        return df.withColumns(exprs)


def fit_unit_variance(train: DataFrame, cols: Sequence[str]) -> Scaling:
    """Scale by the training sample sd (divisor n-1) without centring."""
    row = train.agg(*[F.stddev_samp(_dbl(c)).alias(c) for c in cols]).first()
    return Scaling(tuple(cols), {c: 0.0 for c in cols}, {c: row[c] or 0.0 for c in cols})


def fit_zscore(train: DataFrame, cols: Sequence[str]) -> Scaling:
    """Centre by the training mean and scale by the training population sd (divisor n)."""
    aggs = [F.avg(_dbl(c)).alias(f"m_{c}") for c in cols] + [F.stddev_pop(_dbl(c)).alias(f"s_{c}") for c in cols]
    row = train.agg(*aggs).first()
    return Scaling(tuple(cols), {c: row[f"m_{c}"] or 0.0 for c in cols}, {c: row[f"s_{c}"] or 0.0 for c in cols})


def equal_width_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Inner edges lo + i*w, i = 1..bins-1, with w = (hi - lo) / bins."""
    w = (hi - lo) / bins
    return [lo + i * w for i in range(1, bins)]


def band_of(col: Column, edges: Sequence[float]) -> Column:
    """Number of edges strictly below the value: right-closed bands, the minimum in band 0; NULL stays NULL."""
    total = F.lit(0)
    for e in edges:
        total = total + F.when(col > F.lit(e), 1).otherwise(0)
    return F.when(col.isNotNull(), total.cast("int"))


def equal_width_labels(df: DataFrame, col: str, bins: int = 5, out: str = "band",
                       fit_on: DataFrame | None = None) -> DataFrame:
    """Label rows 0..bins-1 by equal-width bands of ``col`` over its min..max (right-closed).

    A constant column puts every row in band 0.
    """
    src = fit_on if fit_on is not None else df
    row = src.agg(F.min(_dbl(col)).alias("lo"), F.max(_dbl(col)).alias("hi")).first()
    if row["lo"] is None or row["lo"] == row["hi"]:
        return df.withColumn(out, F.when(_dbl(col).isNotNull(), F.lit(0)))
    return df.withColumn(out, band_of(_dbl(col), equal_width_edges(row["lo"], row["hi"], bins)))


def category_values(train: DataFrame, cols: Sequence[str], max_categories: int = 4) -> dict[str, list[float]]:
    """For each column with at most ``max_categories`` distinct training values, its sorted values.

    One aggregate counts the distinct values of every column; the values
    themselves reach the driver only for columns with at most
    ``max_categories`` of them.
    """
    counts = train.agg(*[F.count_distinct(_dbl(c)).alias(c) for c in cols]).first()
    out: dict[str, list[float]] = {}
    for c in cols:
        if counts[c] <= max_categories:
            vals = [r[0] for r in train.select(_dbl(c).alias("v")).where(F.col("v").isNotNull()).distinct().collect()]
            out[c] = sorted(vals)
    return out


def category_index(col: Column, values: Sequence[float]) -> Column:
    """0-based position of the value among ``values``; unseen values get len(values)."""
    expr = None
    for i, v in enumerate(values):
        cond = col == F.lit(v)
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return (expr.otherwise(len(values)) if expr is not None else F.lit(0)).cast("int")


def pca_components(train: DataFrame, cols: Sequence[str], k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Training mean and the top-k unit eigenvectors of the sample covariance (d x k).

    The d x d covariance is one distributed aggregate (d = number of
    features, here 9); the eigen-decomposition of that small matrix runs on
    the driver.  Each component is signed so its largest-magnitude entry is
    positive.
    """
    d = len(cols)
    aggs = [F.avg(_dbl(c)).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_samp(_dbl(a), _dbl(b)).alias(f"c{i}_{j}") for i, a in enumerate(cols)
             for j, b in enumerate(cols) if j >= i]
    row = train.agg(*aggs).first()
    mean = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order]
    for j in range(comps.shape[1]):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] = -comps[:, j]
    return mean, comps


def project(df: DataFrame, cols: Sequence[str], mean: np.ndarray, comps: np.ndarray,
            names: Sequence[str] = ("pc1", "pc2")) -> DataFrame:
    """Projections of the centred rows on the components, as plain double columns."""
    exprs = {}
    for j, name in enumerate(names):
        total = F.lit(0.0)
        for i, c in enumerate(cols):
            total = total + (_dbl(c) - F.lit(float(mean[i]))) * F.lit(float(comps[i, j]))
        exprs[name] = total
    return df.withColumns(exprs)
