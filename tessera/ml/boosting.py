"""Boosted trees for many settings at once: every pass over the rows serves all models.

A search over tree settings fits one binary model per setting and class.  Fitted one by
one, each needs several small Spark jobs per tree.  Here the trees of all models grow side by
side, so a round takes as many jobs as the deepest tree has levels, whatever
the number of models.  Only sums per node, feature and bin reach the driver.

The method is that of MLlib's ``GBTClassifier``: log loss, regression trees on its gradient
over at most 32 bins per feature, the first tree at full weight and later ones at a tenth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tessera
from tessera.ml.features import category_values
from tessera.ml.models import rounds_before_stale
from tessera.session import checkpoint_root, ship_package

BINS = 32
STEP = 0.1
# A partition has at least so many rows, as small tasks cost more than they save, and at most so many.
ROWS_PER_PARTITION = (20_000, 500_000)
# The rows' margins follow from those of the round before; every so many rounds they are stored.
ROUNDS_PER_CHECKPOINT = 20


@dataclass
class Tree:
    """A full binary tree: rows above ``cut`` in ``feature`` go right.  A node that isn't split sends all rows left."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def leaves(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """The node of each row at a depth, counted from the left."""
        rows = np.arange(bins.shape[1])
        node = np.zeros(len(rows), np.intp)
        for _ in range(depth):
            node = 2 * node + 1 + (bins[self.feature[node], rows] > self.cut[node])
        return node - (2 ** depth - 1)


@dataclass
class BoostedClass:
    """Trees that tell one class from all others."""

    label: int
    depth: int
    min_instances: int
    trees: list[Tree] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)

    def margins(self, bins: np.ndarray) -> np.ndarray:
        total = np.zeros(bins.shape[1])
        for i, tree in enumerate(self.trees):
            total += (STEP if i else 1.0) * tree.value[tree.leaves(bins, self.depth)]
        return total


@dataclass
class Block:
    """Some rows: bins (features, rows), labels and margins (models, rows); rows to learn from come first."""

    bins: np.ndarray
    labels: np.ndarray
    learned: int
    margins: np.ndarray


def feature_cuts(train: DataFrame, cols: Sequence[str]) -> list[np.ndarray]:
    """Where each feature is cut: between all its values if they are few, else at its quantiles."""
    few = category_values(train, cols, BINS)
    many = [c for c in cols if c not in few]
    shares = [i / BINS for i in range(1, BINS)]
    quantiles = dict(zip(many, train.approxQuantile(many, shares, 0.001))) if many else {}
    return [np.unique(quantiles[c]) if c in quantiles else (np.array(few[c][1:]) + np.array(few[c][:-1])) / 2 for c in cols]


def _binned(batch: pa.RecordBatch, cols: Sequence[str], cuts: Sequence[np.ndarray]) -> np.ndarray:
    return np.array([np.searchsorted(cut, batch[c].to_numpy(zero_copy_only=False)) for c, cut in zip(cols, cuts)], np.uint8)


def _blocks(data: DataFrame, cols: Sequence[str], cuts: Sequence[np.ndarray], label: str, validation: str, models: int) -> RDD:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held_out = batch["_held_out"].to_numpy(zero_copy_only=False)
            order = np.argsort(held_out, kind="stable")
            rows = np.vstack([_binned(batch, cols, cuts), batch["_label"].to_numpy(zero_copy_only=False).astype(np.uint8)])[:, order]
            yield pa.record_batch([pa.array([rows.tobytes()]), pa.array([int((~held_out).sum())])], ["rows", "learned"])

    def block(row) -> Block:
        rows = np.frombuffer(row["rows"], np.uint8).reshape(len(cols) + 1, -1)
        return Block(rows[:-1], rows[-1], row["learned"], np.zeros((models, rows.shape[1]), np.float32))

    numbers = data.select(*[F.col(c).cast("double").alias(c) for c in cols], F.col(label).cast("int").alias("_label"),
                          F.col(validation).alias("_held_out"))
    rows, (least, most) = data.count(), ROWS_PER_PARTITION
    partitions = max(1, math.ceil(rows / most), min(data.sparkSession.sparkContext.defaultParallelism, rows // least))
    return numbers.repartition(partitions).mapInArrow(pack, "rows binary, learned long").rdd.map(block)


def _signs(block: Block, label: int) -> np.ndarray:
    return np.where(block.labels == label, np.float32(1), np.float32(-1))


def _node_sums(growing: dict[int, tuple[int, Tree]], first: bool, level: int, blocks: Iterator[Block]) -> Iterator[dict[int, np.ndarray]]:
    """Per model: rows and sum of the loss's gradient by node, feature and bin."""
    total: dict[int, np.ndarray] = {}
    for block in blocks:
        bins = block.bins[:, :block.learned]
        for i, (label, tree) in growing.items():
            sign, margin = _signs(block, label)[:block.learned], block.margins[i, :block.learned]
            wanted = sign if first else 4 * sign / (1 + np.exp(2 * sign * margin))
            start, size = tree.leaves(bins, level) * BINS, 2 ** level * BINS
            sums = np.array([[np.bincount(start + one, minlength=size), np.bincount(start + one, wanted, size)] for one in bins])
            total[i] = total[i] + sums if i in total else sums
    yield total


def _losses(labels: dict[int, int], blocks: Iterator[Block]) -> Iterator[dict[int, np.ndarray]]:
    """Per model: rows that aren't learned from and the sum of their losses."""
    total = {i: np.zeros(2) for i in labels}
    for block in blocks:
        for i, label in labels.items():
            loss = 2 * np.logaddexp(0, -2.0 * (_signs(block, label) * block.margins[i])[block.learned:])
            total[i] += (len(loss), loss.sum())
    yield total


def _with_trees(grown: dict[int, tuple[int, float, Tree]], block: Block) -> Block:
    margins = block.margins.copy()
    for i, (depth, weight, tree) in grown.items():
        margins[i] += weight * tree.value[tree.leaves(block.bins, depth)]
    return Block(block.bins, block.labels, block.learned, margins)


def _added(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {i: a[i] + b[i] if i in a and i in b else a.get(i, b.get(i)) for i in a.keys() | b.keys()}


def _split(model: BoostedClass, tree: Tree, level: int, sums: np.ndarray) -> None:
    """Split each node of a level where that lowers the squared error most; sums are (features, 2, nodes * bins)."""
    left = sums.reshape(len(sums), 2, -1, BINS).cumsum(axis=3).transpose(2, 1, 0, 3)
    every = left[..., -1:]
    right = every - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[:, 1] ** 2 / left[:, 0] + right[:, 1] ** 2 / right[:, 0] - every[:, 1] ** 2 / every[:, 0]
    gain = np.where((left[:, 0] >= model.min_instances) & (right[:, 0] >= model.min_instances), gain, 0.0)
    for node, gains in enumerate(gain):
        feature, cut = np.unravel_index(gains.argmax(), gains.shape)
        splits = gains[feature, cut] > 1e-9 * max(1.0, every[node, 0, 0, 0])
        at = 2 ** level - 1 + node
        if splits:
            tree.feature[at], tree.cut[at] = feature, cut
        if level == model.depth - 1:
            sides = (left[node, :, feature, cut], right[node, :, feature, cut]) if splits else (every[node, :, 0, 0], (0, 0))
            tree.value[2 * node:2 * node + 2] = [total / rows if rows else 0.0 for rows, total in sides]


def fit_boosted_settings(data: DataFrame, cols: Sequence[str], label: str, classes: Sequence[int], settings: Sequence[tuple[int, int]],
                         validation: str, rounds: int = 100, patience: int = 5) -> BoostedSettings:
    """One-vs-rest boosted trees for each (depth, minimum rows per node), all fitted in the same passes.

    Rows where ``validation`` is true aren't learned from.  Each binary model ends with its best round before
    ``patience`` rounds without gain on them; without such rows all rounds stay.
    """
    spark = data.sparkSession
    ship_package(spark, tessera)
    checkpoint_root(spark)
    cuts = feature_cuts(data.where(~F.col(validation)), cols)
    models = [BoostedClass(c, depth, least) for depth, least in settings for c in classes]
    active = dict(enumerate(models))
    state = _blocks(data, cols, cuts, label, validation, len(models)).persist()
    for number in range(1, rounds + 1):
        growing = {i: (m, Tree(np.zeros(2 ** m.depth - 1, np.intp), np.full(2 ** m.depth - 1, 255, np.uint8), np.zeros(2 ** m.depth)))
                   for i, m in active.items()}
        for level in range(max(m.depth for m in active.values())):
            deeper = {i: (m.label, tree) for i, (m, tree) in growing.items() if m.depth > level}
            for i, sums in state.mapPartitions(partial(_node_sums, deeper, number == 1, level)).reduce(_added).items():
                _split(*growing[i], level, sums)
        before, grown = state, {i: (m.depth, 1.0 if number == 1 else STEP, tree) for i, (m, tree) in growing.items()}
        state = before.map(partial(_with_trees, grown)).persist()
        if number % ROUNDS_PER_CHECKPOINT == 0:
            state.checkpoint()
        losses = state.mapPartitions(partial(_losses, {i: m.label for i, m in active.items()})).reduce(_added)
        before.unpersist()
        for i, (model, tree) in growing.items():
            model.trees.append(tree)
            held_out, loss = losses[i]
            if held_out:
                model.losses.append(loss / held_out)
                keep, stale = rounds_before_stale(model.losses, patience)
                if stale or number == rounds:
                    del model.trees[keep:], active[i]
        if not active:
            break
    state.unpersist()
    return BoostedSettings(list(cols), cuts, [models[i:i + len(classes)] for i in range(0, len(models), len(classes))])


@dataclass
class BoostedSettings:
    """The fitted models of every setting, one per class."""

    cols: list[str]
    cuts: list[np.ndarray]
    models: list[list[BoostedClass]]

    def transform(self, rows: DataFrame, label: str) -> DataFrame:
        """Each row's label and, per setting, the class with the largest margin."""
        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins = _binned(batch, self.cols, self.cuts)
                found = [np.array([m.label for m in each], np.int32)[np.argmax([m.margins(bins) for m in each], axis=0)] for each in self.models]
                yield pa.record_batch([batch["label"], *map(pa.array, found)], ["label", *names])

        names = [f"prediction_{i}" for i in range(len(self.models))]
        numbers = rows.select(*[F.col(c).cast("double").alias(c) for c in self.cols], F.col(label).cast("int").alias("label"))
        return numbers.mapInArrow(predict, ", ".join(f"{name} int" for name in ["label", *names]))
