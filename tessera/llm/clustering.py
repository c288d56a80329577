"""Exact k-means over vectors of whole numbers, with few distances computed for each.

A vector remembers its nearest and second-nearest centroid and a lower bound on
its distance to all but the nearest. While the bound exceeds the distance to the nearest,
nothing is searched. Otherwise the search starts at the closer of the two and visits the
other centroids by their distance from it. It ends at the first that lies outside a ball
around the start, and the ball shrinks whenever a closer second-nearest is found. Distances that decide are
compared as whole numbers, so that ties always go to the smaller centroid number.

The vectors' state is a table that every round writes anew; a lost executor costs its tasks only.
The driver holds the centroids and their sums, nothing else.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import Scratch, map_arrow, matrix, summed
from tessera.llm.whitening import is_complete, on_grid

LENGTH = 64
STEPS = 64
CENTROIDS = 16
ROUNDS = 3
SEED = 1
# Bounds are rounded numbers; this part of them is never relied on.
SLACK = 1e-9

STATE = "vec_id long, x array<long>, cluster int, second int, distance long, bound double"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    moved = x - centroids
    return np.einsum("ij,ij->i", moved, moved)


class Centroids:
    """Centroids with each one's neighbours in order of distance, and how far the farthest-moving one moved."""

    def __init__(self, places: np.ndarray, before: np.ndarray | None = None):
        self.places = places
        apart = places[:, None, :] - places[None, :, :]
        gaps = np.sqrt((apart * apart).sum(axis=2).astype(float))
        np.fill_diagonal(gaps, -1)  # each centroid comes first among its own neighbours
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)
        self.moved = 0.0 if before is None else float(np.sqrt(((places - before) ** 2).sum(axis=1).max()))

    def assign(self, x: np.ndarray, nearest: np.ndarray, second: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroid, squared distance to the nearest and bound on all others."""
        nearest, second = nearest.copy(), second.copy()
        bound = bound - self.moved
        distance = squared_distances(x, self.places[nearest])
        if len(self.places) == 1:
            return nearest, second, distance, bound
        half_gap = self.gaps[nearest, 1] / 2
        open_ = np.flatnonzero(np.sqrt(distance) >= np.maximum(bound, half_gap) * (1 - SLACK))
        if len(open_):
            found = self._search(x[open_], nearest[open_], second[open_], distance[open_])
            for all_, some in zip((nearest, second, distance, bound), found):
                all_[open_] = some
        return nearest, second, distance, bound

    def _search(self, x: np.ndarray, first: np.ndarray, other: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, ...]:
        far = squared_distances(x, self.places[other])
        swap = (far < near) | ((far == near) & (other < first))
        first, other = np.where(swap, other, first), np.where(swap, first, other)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        start, known, to_start = first.copy(), other.copy(), np.sqrt(near)
        inside = np.arange(len(x))
        for rank in range(1, len(self.places)):
            ball = (to_start[inside] + np.sqrt(far[inside])) * (1 + SLACK)
            inside = inside[self.gaps[start[inside], rank] <= ball]
            if not len(inside):
                break
            number = self.neighbours[start[inside], rank]
            new = number != known[inside]
            rows, number = inside[new], number[new]
            reach = squared_distances(x[rows], self.places[number])
            best = (reach < near[rows]) | ((reach == near[rows]) & (number < first[rows]))
            better = ~best & (reach < far[rows])
            far[rows[best]], other[rows[best]] = near[rows[best]], first[rows[best]]
            near[rows[best]], first[rows[best]] = reach[best], number[best]
            far[rows[better]], other[rows[better]] = reach[better], number[better]
        return first, other, near, np.sqrt(far) * (1 - SLACK)


def _assigned(state: DataFrame, centroids: Centroids) -> DataFrame:
    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            cluster, second, distance, bound = centroids.assign(
                matrix(batch, "x"), *(batch.column(name).to_numpy() for name in ("cluster", "second", "bound")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), pa.array(cluster, pa.int32()), pa.array(second, pa.int32()), pa.array(distance), pa.array(bound)],
                ["vec_id", "x", "cluster", "second", "distance", "bound"])

    return map_arrow(state, assign, STATE)


def _moved(state: DataFrame, places: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    k = len(places)

    def add_up(batch: pa.RecordBatch) -> np.ndarray:
        member = np.equal.outer(np.arange(k), batch.column("cluster").to_numpy()).astype(np.int64)
        return np.column_stack([member.sum(axis=1), member @ matrix(batch, "x")])

    sums = summed(state.select("x", "cluster"), add_up, "long").reshape(k, -1)
    return np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), places)


def cluster(vectors: DataFrame, length: int = LENGTH, steps: int = STEPS, k: int = CENTROIDS, rounds: int = ROUNDS) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after so many rounds of k-means.

    Needs vec_id and embedding, ignores other columns. Entries are rounded down to ``steps`` per unit.
    Rows whose vector is null, of another length, or holds a null or an entry that isn't finite are left out.
    The first centroids are rows that a hash of vec_id picks, so every run has the same ones; there are fewer if
    the table has fewer rows. Repeated rows count as often as they occur. An empty table gives an empty result.

    Returns one row per remaining row: vec_id, cluster, distance (squared, to its centroid), cluster_inertia
    and inertia (distances summed over the cluster and over all rows) and a hash of the centroid.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "clustering")
    kept = vectors.where((F.size("embedding") == length) & is_complete(F.col("embedding")))
    rows = kept.select(F.col("vec_id").cast("long").alias("vec_id"), on_grid(F.col("embedding"), steps).alias("x"))
    picked = rows.orderBy(F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256), "x").limit(k).collect()
    if not picked:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    places = np.array([row["x"] for row in picked])
    state = rows.select("*", F.lit(0).alias("cluster"), F.lit(min(1, len(places) - 1)).alias("second"),
                        F.lit(0).cast("long").alias("distance"), F.lit(0.0).alias("bound"))
    centroids = Centroids(places)
    for turn in range(rounds + 1):
        state = scratch.keep(_assigned(state, centroids), f"round_{turn}")
        if turn:
            scratch.drop(f"round_{turn - 1}")
        if turn < rounds:
            places = _moved(state, centroids.places)
            centroids = Centroids(places, centroids.places)

    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    # One row per centroid.
    summary = spark.createDataFrame(
        [(number, inertia[number], sum(inertia.values()), hashlib.sha256(",".join(map(str, place)).encode()).hexdigest())
         for number, place in enumerate(places.tolist()) if number in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``embeddings`` table in 16 clusters."""
    return cluster(spark.read.parquet(f"{root}/embeddings.parquet"))
