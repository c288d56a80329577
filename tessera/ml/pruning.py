"""Score a whole grid of tree limits from one deep tree.

A tree grows from the top, so a lower depth or a larger minimum of rows to split a node gives the
same tree, cut off earlier. One fit therefore serves every point of such a grid: a row's path
through the deep tree ends where the limits of the point say.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tessera
from tessera.session import scratch_path, ship_package


@dataclass(frozen=True)
class DeepTree:
    """A fitted tree on number features as arrays with a place for each node; ``left`` is -1 at a leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    prediction: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, model: DecisionTreeClassificationModel, df: DataFrame) -> DeepTree:
        """The nodes as MLlib saves them, with the number of training rows in each."""
        path = scratch_path(df.sparkSession, "tree")
        model.write().save(path)
        nodes = df.sparkSession.read.parquet(f"{path}/data").orderBy("id").select(
            "split.featureIndex", F.get("split.leftCategoriesOrThreshold", F.lit(0)), "leftChild", "rightChild", "prediction", "rawCount").collect()
        feature, threshold, left, right, prediction, rows = (np.array([np.nan if v is None else v for v in column], float) for column in zip(*nodes))
        return cls(feature.astype(int), threshold, left.astype(int), right.astype(int), prediction, rows)

    def predict(self, x: np.ndarray, depth: int, min_split: int) -> np.ndarray:
        """Predictions of the tree of at most this depth that splits no node with fewer rows."""
        node = np.zeros(len(x), int)
        for _ in range(depth):
            go_on = np.flatnonzero((self.left[node] >= 0) & (self.rows[node] >= min_split))
            if not len(go_on):
                break
            at = node[go_on]
            low = x[go_on, self.feature[at]] <= self.threshold[at]
            node[go_on] = np.where(low, self.left[at], self.right[at])
        return self.prediction[node]


def right_predictions(df: DataFrame, tree: DeepTree, points: Sequence[tuple[int, int]], features: str = "features", label: str = "label") -> tuple[int, list[int]]:
    """Number of rows, and for every (depth, minimum split) how many of them the tree gets right."""
    ship_package(df.sparkSession, tessera)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, y = np.stack(batch["x"]), batch["y"].to_numpy()
                yield pd.DataFrame({"point": range(-1, len(points)), "right": [len(y), *[int((tree.predict(x, *p) == y).sum()) for p in points]]})

    rows = df.select(vector_to_array(features).alias("x"), F.col(label).alias("y"))
    sums = dict(rows.mapInPandas(count, "point int, right long").groupBy("point").agg(F.sum("right")).collect())
    return sums.get(-1, 0), [sums.get(i, 0) for i in range(len(points))]
