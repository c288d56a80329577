"""k-means for several numbers of clusters at once: every pass over the rows serves all models.

To choose a number of clusters, one model is fitted and scored for each.  Fitted one by one, each reads all rows in
each of its rounds.  Here a round moves the centres of all models that haven't settled yet.  The rows stay
in NumPy blocks on the executors; only sums per cluster reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tessera
from tessera.session import ship_package

# A partition has at least so many rows, as small tasks cost more than they save, and at most so many.
ROWS_PER_PARTITION = (5_000, 500_000)
# Rows whose distances to all centres are held at a time, so that they fit a core's cache.
ROWS_AT_A_TIME = 2_000


def row_blocks(rows: DataFrame, cols: Sequence[str]) -> RDD:
    """The columns as arrays (features, rows) of some thousand rows each, kept for many passes; unpersist them afterwards."""
    ship_package(rows.sparkSession, tessera)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns], np.float64)
            for start in range(0, values.shape[1], ROWS_AT_A_TIME):
                yield pa.record_batch([pa.array([values[:, start:start + ROWS_AT_A_TIME].tobytes()])], ["rows"])

    n, (least, most) = rows.count(), ROWS_PER_PARTITION
    partitions = max(1, math.ceil(n / most), min(rows.sparkSession.sparkContext.defaultParallelism, n // least))
    features = len(cols)
    packed = rows.select(*[F.col(c).cast("double").alias(c) for c in cols]).repartition(partitions).mapInArrow(pack, "rows binary")
    return packed.rdd.map(lambda row: np.frombuffer(row["rows"]).reshape(features, -1)).persist(StorageLevel.MEMORY_AND_DISK)


def _members(rows: np.ndarray, models: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Per model, which cluster (first axis) each row (second axis) belongs to: that of the nearest centre, the first of equals."""
    every = np.vstack(list(models.values()))
    distances = (every ** 2).sum(axis=1)[:, None] - 2 * every @ rows  # less the row's own square, which is the same for all centres
    start = 0
    for i, centres in models.items():
        own = distances[start:start + len(centres)]
        start += len(centres)
        member = own == own.min(axis=0)
        if np.count_nonzero(member) != rows.shape[1]:
            member = np.arange(len(centres))[:, None] == own.argmin(axis=0)
        yield i, member.astype(np.float64)


def _cluster_sums(models: dict[int, np.ndarray], blocks: Iterator[np.ndarray]) -> Iterator[dict[int, np.ndarray]]:
    """Per model and cluster: the sum of each feature, the sum of squares over all features, and the number of rows."""
    total = {i: np.zeros((len(centres), centres.shape[1] + 2)) for i, centres in models.items()}
    for rows in blocks:
        summed = np.vstack([rows, (rows ** 2).sum(axis=0), np.ones(rows.shape[1])]).T
        for i, member in _members(rows, models):
            total[i] += member @ summed
    yield total


def _scores(models: dict[int, np.ndarray], sums: dict[int, np.ndarray], blocks: Iterator[np.ndarray]) -> Iterator[dict[int, np.ndarray]]:
    """Per model: the sum of the rows' silhouettes, and the number of rows."""
    total = {i: np.zeros(2) for i in models}
    for rows in blocks:
        squares = (rows ** 2).sum(axis=0)
        for i, member in _members(rows, models):
            filled = sums[i][:, -1] > 0
            member, size = member[filled] > 0, sums[i][filled, -1:]
            distance = size * squares - 2 * sums[i][filled, :-2] @ rows + sums[i][filled, -2:-1]  # summed over the cluster
            total[i] += (0.0, rows.shape[1])
            if len(size) > 1:
                own = np.where(member, distance / np.maximum(size - 1, 1), 0.0).sum(axis=0)
                other = np.where(member, np.inf, distance / size).min(axis=0)
                larger = np.maximum(own, other)
                alone = np.where(member, size, 0).sum(axis=0) == 1
                total[i][0] += np.where(alone | (larger == 0), 0.0, (other - own) / np.where(larger == 0, 1.0, larger)).sum()
    yield total


def _added(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {i: a[i] + b[i] for i in a}


def settle_centres(blocks: RDD, starts: Sequence[np.ndarray], max_iter: int = 300, tol: float = 1e-4) -> list[np.ndarray]:
    """Move each model's centres (clusters, features) to the means of their rows until none moves by more than ``tol``.

    Raises if that takes more than ``max_iter`` rounds, rather than return centres that still move.
    """
    centres = list(starts)
    moving = dict(enumerate(centres))
    for _ in range(max_iter):
        for i, sums in blocks.mapPartitions(partial(_cluster_sums, moving)).reduce(_added).items():
            rows = sums[:, -1:]
            centres[i] = np.where(rows > 0, sums[:, :-2] / np.maximum(rows, 1), moving[i])
            if ((centres[i] - moving[i]) ** 2).sum(axis=1).max() <= tol ** 2:
                del moving[i]
            else:
                moving[i] = centres[i]
        if not moving:
            return centres
    raise RuntimeError(f"k-means still moving after {max_iter} rounds")


def silhouettes(blocks: RDD, models: Sequence[np.ndarray]) -> list[float | None]:
    """Mean silhouette with squared Euclidean distance of the rows under each model's centres; None without rows.

    As in ``metrics.silhouette_squared``, distances to a cluster follow from its sums, so no rows are compared.
    """
    if blocks.isEmpty():
        return [None] * len(models)
    numbered = dict(enumerate(models))
    sums = blocks.mapPartitions(partial(_cluster_sums, numbered)).reduce(_added)
    found = blocks.mapPartitions(partial(_scores, numbered, sums)).reduce(_added)
    return [float(total / rows) for total, rows in found.values()]
