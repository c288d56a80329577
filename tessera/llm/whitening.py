"""Whiten embedding vectors: project them on their principal components and scale each to unit variance.

Vectors are put on an integer grid first. Equal ones then become one vector with a
multiplicity, which is its weight in the fit, so that copies are multiplied and projected once.
The covariance is a weighted matrix product of centred vectors, summed over
all tasks; only it and its eigenvectors reach the driver. The whitened vectors are joined
back to the rows. A vector that a large part of all rows share is a hot key of that join and is dealt to many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import Scratch, map_arrow, matrix, summed
from tessera.operators.joins import join_hot

STEPS = 1024
ZERO = 100_000
COMPONENTS = 8
# A component with a smaller part of the variance is rounding noise.
LEAST_VARIANCE = 1e-12
LARGEST_LONG = 2.0**63


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    def finite(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))

    return vector.isNotNull() & F.forall(vector, finite)


def on_grid(vector: Column, steps: int, zero: int = 0) -> Column:
    """Every entry as a whole number of steps, rounded down, counted from ``zero``."""
    return F.transform(vector, lambda entry: (F.floor(entry.cast("double") * steps) + zero).cast("long"))


def weighted_covariance(vectors: DataFrame, column: str, weight: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and covariance of equally long vectors, centred before they are multiplied."""
    whole = "long" if vectors.schema[column].dataType.elementType.typeName() == "long" else "double"

    def add_up(batch: pa.RecordBatch) -> np.ndarray:
        weights = batch.column(weight).to_numpy()
        return np.concatenate([[weights.sum()], weights @ matrix(batch, column)])

    n, *sums = summed(vectors.select(column, weight), add_up, whole).tolist()
    sums = np.array(sums)
    centre = sums / n

    def multiply(batch: pa.RecordBatch) -> np.ndarray:
        centred = matrix(batch, column) - centre
        return centred.T @ (centred * batch.column(weight).to_numpy()[:, None])

    return int(n), sums, summed(vectors.select(column, weight), multiply).reshape(len(sums), -1) / n


def whiten(vectors: DataFrame, components: int = COMPONENTS, by_count: bool = True) -> DataFrame:
    """Whitened coordinates of every vector on the components with the largest variance.

    Needs vec_id and embedding, ignores other columns. Rows whose vector is null, or
    holds a null or an entry that isn't finite, are left out, and so are vectors of another
    length than most have. ``by_count`` weighs a vector by its copies, else each distinct one counts once.

    Returns one row per remaining row and component: vec_id, component (from 1), n (weight of the fit),
    deviation (the exact squared distance from the mean on the grid, times n squared;
    null where that exceeds a long), whitened, explained (the component's part of the
    variance) and identity_error (how far the covariance of all whitened vectors is from the identity). Repeated rows
    stay repeated. A component without variance has a null coordinate. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    keep = Scratch(spark, "whitening").keep
    rows = vectors.where(is_complete(F.col("embedding"))).select("vec_id", on_grid(F.col("embedding"), STEPS, ZERO).alias("x"))
    rows = rows.withColumn("_key", F.unhex(F.md5(F.array_join(F.col("x").cast("array<string>"), ","))))
    distinct = keep(rows.groupBy("_key").agg(F.first("x").alias("x"), F.count(F.lit(1)).alias("copies")), "distinct")
    length = distinct.where(F.size("x") > 0).groupBy(F.size("x").alias("d")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    if length is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    distinct = distinct.where(F.size("x") == length["d"]).withColumn("weight", F.col("copies") if by_count else F.lit(1).cast("long"))

    n, sums, covariance = weighted_covariance(distinct, "x", "weight")
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    trace = np.trace(covariance)
    real = variances > LEAST_VARIANCE * trace
    projection = directions[:, real] / np.sqrt(variances[real])
    centre = sums / n

    def project(batches):
        for batch in batches:
            x = matrix(batch, "x")
            moved = n * x - sums
            squares = (moved.astype(float) ** 2).sum(axis=1)
            deviation = pa.array((moved * moved).sum(axis=1), mask=squares > LARGEST_LONG * (1 - 1e-9))
            whitened = (x - centre) @ projection
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), batch.column("copies"), batch.column("weight"), deviation, pa.array(whitened.tolist(), pa.list_(pa.float64()))],
                ["_key", "copies", "weight", "deviation", "coordinates"])

    whitened = keep(map_arrow(distinct, project, "_key binary, copies long, weight long, deviation long, coordinates array<double>"), "whitened")
    error = 0.0
    if real.any():
        error = float(np.abs(weighted_covariance(whitened, "coordinates", "weight")[2] - np.eye(real.sum())).max())
    explained = F.array(*[F.lit(float(share)) for share in variances / trace]) if trace else F.array_repeat(F.lit(0.0), len(variances))
    joined = join_hot(rows.select("vec_id", "_key"), whitened, ["_key"], "copies", F.xxhash64("vec_id"))
    return joined.withColumn("component", F.explode(F.sequence(F.lit(1), F.lit(len(variances))))).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", F.get("coordinates", F.col("component") - 1).alias("whitened"),
        F.element_at(explained, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``embeddings`` table on its eight largest components."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
