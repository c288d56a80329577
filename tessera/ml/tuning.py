"""Partitions of a small table that many fits read again."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows per partition when a tuning table is cached.
ROWS_PER_PARTITION = 200_000


def sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Cache ``df`` in ceil(rows / rows_per_partition) partitions, so that a small table isn't scattered over many tiny tasks."""
    n = df.count()
    return df.repartition(max(1, math.ceil(n / rows_per_partition))).cache()
