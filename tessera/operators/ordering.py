"""Sorts, limits and top-k, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of salt buckets used to split one group's candidates across tasks.
TOP_K_SALT_BUCKETS = 64


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Global sort (range-partitioned across tasks)."""
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first n rows under ``order``; Spark runs it as a per-task top-n and a merge."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, by: str, k: int, tie: Sequence[Column | str] = ()) -> DataFrame:
    """The k rows with the largest ``by``, ties broken by ``tie`` ascending."""
    return df.orderBy(F.col(by).desc(), *tie).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_on: str | None = None) -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k in ``rank_col``.

    A single window per group would put a whole group in one task, and one group
    may hold a large share of the rows.  With ``salt_on`` the group is first cut
    into ``TOP_K_SALT_BUCKETS`` slices by a hash of that column; each slice keeps
    its own top k in parallel, and the final window only sees at most
    k * buckets candidates per group.  The result is exact: a row in the
    group's top k is in its slice's top k.
    """
    if salt_on is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_on)), F.lit(TOP_K_SALT_BUCKETS))
        w1 = Window.partitionBy(*group, salt).orderBy(*order)
        df = df.withColumn("_rn", F.row_number().over(w1)).where(F.col("_rn") <= k).drop("_rn")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def number_in_groups(df: DataFrame, group: str, order: Column, out: str = "position", slices: int = 256) -> DataFrame:
    """Number the rows of each group from 0, in a reproducible but arbitrary order.

    A group is dealt to slices by the hash of ``order``, which also orders the rows of a
    slice. Only the slice sizes are summed up per group, so a group of any size is numbered in parallel.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
               .select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(order)) - 1
    return (sliced.withColumn("_inside", inside).join(offsets, [group, "_slice"])
            .withColumn(out, F.col("_before") + F.col("_inside")).drop("_slice", "_before", "_inside"))
