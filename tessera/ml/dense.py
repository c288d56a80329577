"""Train MLlib's two-class network with one hidden layer by NumPy passes over the rows.

MLlib's own training multiplies matrices in the JVM, which takes most of the time with hundreds of features.
Here each task sums loss and gradient over its blocks of rows in single precision, and the driver, which
sees only those sums, moves the weights by L-BFGS.  Start, loss, and the fitted model are MLlib's.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tessera
from tessera.session import ship_package

# A partition has at least so many rows, as small tasks cost more than they save, and at most so many.
ROWS_PER_PARTITION = (500, 100_000)
ROWS_AT_A_TIME = 1_000
# Steps that L-BFGS remembers.
MEMORY = 10


def _blocks(rows: DataFrame, features: str, label: str) -> RDD:
    """Arrays (rows, features + 1) with the label last."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
                for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                    part = values[start:start + ROWS_AT_A_TIME]
                    yield pa.record_batch([pa.array([part.tobytes()], pa.binary()), pa.array([len(part)], pa.int32())], ["x", "rows"])

    n, (least, most) = rows.count(), ROWS_PER_PARTITION
    partitions = max(1, math.ceil(n / most), min(rows.sparkSession.sparkContext.defaultParallelism, n // least))
    values = F.concat(vector_to_array(features, "float32"), F.array(F.col(label).cast("float"))).alias("x")
    packed = rows.select(values).repartition(partitions).mapInArrow(pack, "x binary, rows int")
    return packed.rdd.map(lambda row: np.frombuffer(row["x"], np.float32).reshape(row["rows"], -1)).persist(StorageLevel.MEMORY_AND_DISK)


def _layers(weights: np.ndarray, inputs: int, hidden: int) -> list[np.ndarray]:
    """Views of MLlib's flat weights: (inputs, hidden), hidden, (hidden, 2), 2."""
    first, bias, second, last = np.split(weights, np.cumsum([inputs * hidden, hidden, hidden * 2]))
    return [first.reshape(inputs, hidden), bias, second.reshape(hidden, 2), last]


def loss_sums(weights: np.ndarray, hidden: int, rows: np.ndarray) -> np.ndarray:
    """Number of rows, cross-entropy and its gradient, summed over the rows."""
    x, label = rows[:, :-1], rows[:, -1].astype(np.intp)
    first, bias, second, last = _layers(weights.astype(rows.dtype), x.shape[1], hidden)
    with np.errstate(over="ignore"):
        active = 1 / (1 + np.exp(-(x @ first + bias)))
    out = active @ second + last
    out -= out.max(axis=1, keepdims=True)
    total = np.log(np.exp(out).sum(axis=1, keepdims=True))
    error = np.exp(out - total)
    at = np.arange(len(x)), label
    loss = (total[:, 0] - out[at]).sum(dtype=np.float64)
    error[at] -= 1
    back = (error @ second.T) * active * (1 - active)
    return np.concatenate([[len(x), loss], (x.T @ back).ravel(), back.sum(axis=0), (active.T @ error).ravel(), error.sum(axis=0)], dtype=np.float64)


def _task_sums(weights: Broadcast, hidden: int, blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    total = np.zeros(len(weights.value) + 2)
    for rows in blocks:
        total += loss_sums(weights.value, hidden, rows)
    yield total


def minimise(mean_loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int, tol: float = 1e-6) -> np.ndarray:
    """L-BFGS: up to so many steps, or until one lowers the loss by less than its ``tol``-th part."""
    at, (loss, slope) = start, mean_loss(start)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, shares = -slope, []
        for moved, turned in reversed(past):
            shares.append(moved @ way / (moved @ turned))
            way = way - shares[-1] * turned
        if past:
            way = way * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]))
        for (moved, turned), share in zip(past, reversed(shares)):
            way = way + (share - turned @ way / (moved @ turned)) * moved
        length = 1.0 if past else 1 / max(np.linalg.norm(slope), 1e-12)
        for _ in range(20):
            then = at + length * way
            new_loss, new_slope = mean_loss(then)
            if new_loss <= loss + 1e-4 * length * (slope @ way):
                break
            length /= 4
        else:
            return at
        if (then - at) @ (new_slope - slope) > 0:
            past = [*past, (then - at, new_slope - slope)][-MEMORY:]
        gain, at, loss, slope = loss - new_loss, then, new_loss, new_slope
        if gain <= tol * max(abs(loss), tol):
            break
    return at


def fit_dense_in_blocks(train: DataFrame, hidden: int, passes: int, seed: int, features: str = "features",
                        label: str = "label") -> MultilayerPerceptronClassificationModel:
    """Two-class network with one hidden layer, learned in up to ``passes`` steps; labels are 0 and 1."""
    spark = train.sparkSession
    ship_package(spark, tessera)
    one = spark.createDataFrame([train.select(features, F.col(label).cast("double").alias(label)).first()])
    inputs = len(one.first()[features])
    network = MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=[inputs, hidden, 2], maxIter=0, seed=seed)
    blocks = _blocks(train, features, label)

    def mean_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sent = spark.sparkContext.broadcast(weights)
        sums = blocks.mapPartitions(lambda part: _task_sums(sent, hidden, part)).reduce(np.add)
        sent.unpersist()
        return sums[1] / sums[0], sums[2:] / sums[0]

    # Without steps, MLlib's training returns the weights that it starts from.
    weights = minimise(mean_loss, network.fit(one).weights.toArray(), passes)
    blocks.unpersist()
    return network.setInitialWeights(Vectors.dense(weights)).fit(one)
