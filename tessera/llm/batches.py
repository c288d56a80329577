"""Arrow batches inside Spark tasks: bounded pieces of long texts, whole groups of sorted rows, sums of arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import tessera
from tessera.session import scratch_path, ship_package

PIECE_BYTES = 8 << 20


def map_arrow(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession, tessera)
    return df.mapInArrow(function, schema)


class Scratch:
    """Tables of one run in the shared scratch folder: no later step depends on an executor's own disk."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, scratch_path(spark, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table that this run has kept and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long lists as a matrix with a row for each of them."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(df: DataFrame, function: Callable[[pa.RecordBatch], np.ndarray], element: str = "double") -> np.ndarray | None:
    """The sum of the equally large arrays that ``function`` makes of all batches, flat; None without rows.

    Every task adds up its own batches, and Spark adds up the tasks' sums place by place,
    so the driver gets one array however many rows there are.
    """
    def add(batches):
        done = None
        for batch in batches:
            if batch.num_rows:
                part = function(batch).ravel()
                done = part if done is None else done + part
        if done is not None:
            yield pa.RecordBatch.from_arrays([pa.array([done.tolist()])], ["parts"])

    sums = map_arrow(df, add, f"parts array<{element}>").select(F.posexplode("parts")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    return np.array([row["sum"] for row in sorted(sums)]) if sums else None


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``most`` bytes of ``column``; one longer value stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_string() if pa.types.is_string(batch.column(column).type)
                                          else batch.column(column).type)
        lengths = np.array(pa.compute.binary_length(sizes).fill_null(0))
        part = np.cumsum(lengths) // most
        starts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
        for a, b in zip(starts[:-1], starts[1:]):
            yield batch.slice(a, b - a)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from rows sorted by the integer column ``key``, with the groups' row bounds."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not table.num_rows:
            continue
        keys = table.column(key).to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        if len(starts) > 1:
            yield table.slice(0, starts[-1]).combine_chunks(), starts
        rest = table.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), np.array([0, rest.num_rows])


def in_tiles(rows: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deal the rows of each group to tiles so that any two of them meet in one tile.

    ``blocks`` is an aggregate that says into how many blocks a group is cut.
    A tile holds one or two blocks, so no task needs a whole group, however
    large. Adds the column ``tile``; rows come sorted by it and by ``member``.
    """
    cut = rows.groupBy(group).agg(F.greatest(F.lit(1), blocks.cast("int")).alias("_blocks"))
    own = F.pmod(F.xxhash64(member, F.lit(7)), F.col("_blocks")).cast("int")
    dealt = (rows.join(cut, group).withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("tile", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))))
    return dealt.drop("_blocks", "_own", "_other").repartition("tile").sortWithinPartitions("tile", member)


def star_links(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest row number that each row can reach."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels[None, :], len(linked)).min(axis=1))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower
