"""Joins that stay balanced when one key, or one group, holds a large part of all rows.

Ordinary joins are written as plain ``DataFrame.join``: Spark broadcasts a side whose measured size allows it,
and adaptive execution splits skewed partitions. The functions here are for what that can't split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 1000


def join_hot(rows: DataFrame, side: DataFrame, keys: Sequence[str], size: str, deal: Column, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a side that has one row for each key, and keep every task small.

    ``size`` is the side's column with the number of rows that have the key, and
    ``deal`` a hash that differs between those rows. A key with over a
    thousandth of all rows is cut into slices, and its row of the side is
    repeated for each. Fewer than a thousand keys can be that large, so the list of them is
    broadcast whatever the input. ``how`` is inner or left. Null keys find no partner.
    """
    keys = list(keys)
    total = side.agg(F.sum(size)).first()[0] or 0
    slices = F.ceil(F.col(size) * SLICES / F.lit(max(total, 1))).cast("int")
    hot = side.where(F.col(size) * SLICES > total).select(*keys, slices.alias("_slices"))
    dealt = (rows.join(F.broadcast(hot), keys, "left")
             .withColumn("_slice", F.pmod(deal, F.coalesce("_slices", F.lit(1))).cast("int")).drop("_slices"))
    repeated = side.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.greatest(slices, F.lit(1)) - 1)))
    return dealt.join(repeated, [*keys, "_slice"], how).drop("_slice")


def pairs_within(members: DataFrame, group: str, member: str, size: str, tile: int = 500) -> DataFrame:
    """Every unordered pair of different members of each group, as (group, first, second) with first < second.

    ``members`` holds each (group, member) once, and in ``size`` the number of its group's members. A group is cut into blocks of
    about ``tile`` members, and each two blocks meet under a key of their own. So a task gets
    at most ``tile`` squared pairs at a time, and no task a whole large group.
    """
    rows = members.where(F.col(size) > 1).withColumn("_blocks", F.ceil(F.col(size) / tile).cast("int"))
    rows = rows.withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    left = rows.select(group, F.col(member).alias("_left"), F.col("_own").alias("_low"), F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_high"))
    right = rows.select(group, F.col(member).alias("_right"), F.explode(F.sequence(F.lit(0), "_own")).alias("_low"), F.col("_own").alias("_high"))
    met = left.join(right, [group, "_low", "_high"]).where((F.col("_low") < F.col("_high")) | (F.col("_left") < F.col("_right")))
    return met.select(group, F.least("_left", "_right").alias("first"), F.greatest("_left", "_right").alias("second"))
