"""Evaluation metrics over tables of predictions: regression error, classification quality,
log loss, within-cluster error and silhouettes.

All are aggregates over the prediction table; none collects rows.  Class
grids (k x k confusion cells) and cluster summaries (k rows) are bounded by
the number of classes or clusters, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Probability clipping used by the log loss.
EPS = 1e-7


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, rmse and r2 = 1 - SSE/SST (NULL when SST = 0)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("sse"),
                   F.var_pop(y).alias("vy"))
    return stats.select("n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("vy") * F.col("n"))).alias("r2"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, correct and accuracy = correct / n."""
    ok = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("int")
    return df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(ok), F.lit(0)).cast("long").alias("correct")).select(
        "n", "correct", F.try_divide(F.col("correct"), F.col("n")).alias("accuracy"))


def confusion_matrix(df: DataFrame, classes: Sequence[int], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Counts for every (label, prediction) pair of ``classes``, zero cells included."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "label int, prediction int")
    return (grid.join(F.broadcast(counts.where(F.col("label").isin(*classes) & F.col("prediction").isin(*classes))),
                      ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted means; 0/0 is 0.

    Works on the k x k confusion table, so it never touches the rows again.
    """
    tp = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0))
    by_label = confusion.groupBy(F.col("label").alias("c")).agg(F.sum("count").alias("support"), tp.alias("tp"))
    by_pred = confusion.groupBy(F.col("prediction").alias("c")).agg(F.sum("count").alias("predicted"))
    per = by_label.join(by_pred, "c")
    z = F.lit(0.0)
    per = per.select(
        F.col("c").cast("string").alias("label"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), z).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), z).alias("recall"),
        F.col("support").cast("long").alias("support"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), z))
    macro = per.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                    F.sum("support").cast("long").alias("support"))
    w = F.col("support")
    weighted = per.agg(F.lit("weighted avg").alias("label"),
                       F.coalesce(F.try_divide(F.sum(F.col("precision") * w), F.sum(w)), z).alias("precision"),
                       F.coalesce(F.try_divide(F.sum(F.col("recall") * w), F.sum(w)), z).alias("recall"),
                       F.coalesce(F.try_divide(F.sum(F.col("f1") * w), F.sum(w)), z).alias("f1"),
                       F.sum("support").cast("long").alias("support"))
    cols = ["label", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))


def clipped(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS))


def binary_log_loss(df: DataFrame, label: str = "label", probability: str = "p") -> DataFrame:
    """One row: n and the mean binary cross-entropy with probabilities clipped to [1e-7, 1-1e-7]."""
    y, p = F.col(label).cast("double"), clipped(F.col(probability).cast("double"))
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def squared_distance(cols: Sequence[str], centre: Sequence[float]) -> Column:
    total = F.lit(0.0)
    for c, v in zip(cols, centre):
        d = F.col(c).cast("double") - F.lit(float(v))
        total = total + d * d
    return total


def nearest_centre_distance(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Squared Euclidean distance to the nearest of the given centres (k is small and fixed)."""
    return F.least(*[squared_distance(cols, c) for c in centres]) if len(centres) > 1 else squared_distance(cols, centres[0])


def wsse_by_split(df: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]],
                  split: str = "split") -> DataFrame:
    """Rows and within-cluster sum of squared errors per split against fixed centres."""
    return df.groupBy(split).agg(F.count(F.lit(1)).alias("rows"),
                                 F.sum(nearest_centre_distance(cols, centres)).alias("wsse"))


def silhouette_squared(df: DataFrame, cols: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """Mean silhouette with squared Euclidean distance, without comparing pairs of rows.

    For squared distances the mean distance from x to the members of C is
    |x|^2 - 2 x.S_C / n_C + Q_C / n_C, where S_C is the sum of C's vectors
    and Q_C the sum of their squared norms.  One aggregate gives (n_C, S_C,
    Q_C) per cluster (k rows); every row then gets its a and b from those,
    in O(n k) work.  The own-cluster mean excludes the row itself (divisor
    n_C - 1) and a singleton cluster scores 0.

    Returns one row: n, clusters (non-empty) and silhouette.
    """
    x = [F.col(c).cast("double") for c in cols]
    norm2 = sum((v * v for v in x[1:]), x[0] * x[0])
    stats = df.groupBy(F.col(cluster).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(norm2).alias("_q"),
        *[F.sum(v).alias(f"_s{i}") for i, v in enumerate(x)]).collect()
    if not stats:
        return df.sparkSession.createDataFrame([(0, 0, None)], "n long, clusters int, silhouette double")
    mean_dist = {}
    for r in stats:
        dot = F.lit(0.0)
        for i, v in enumerate(x):
            dot = dot + v * F.lit(float(r[f"_s{i}"]))
        total = norm2 * F.lit(float(r["_n"])) - 2 * dot + F.lit(float(r["_q"]))
        mean_dist[r["_k"]] = (total, int(r["_n"]))
    own = None
    other = None
    for k, (total, n) in mean_dist.items():
        is_own = F.col(cluster) == F.lit(k)
        a_k = F.lit(None).cast("double") if n <= 1 else total / F.lit(float(n - 1))
        own = F.when(is_own, a_k) if own is None else own.when(is_own, a_k)
        b_k = F.when(~is_own, total / F.lit(float(n)))
        other = [b_k] if other is None else other + [b_k]
    a = own
    b = F.least(*other) if len(other) > 1 else other[0]
    s = (F.when(a.isNull() | b.isNull(), F.lit(0.0))
         .when((a == 0) & (b == 0), F.lit(0.0))
         .otherwise((b - a) / F.greatest(a, b)))
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(s).alias("silhouette")).select(
        "n", F.lit(len(stats)).cast("int").alias("clusters"), "silhouette")
