"""Sinks: ordered single-file CSV, partitioned training-set exports and typed tables.

All writers use ``mode('overwrite')``: a rerun replaces, never doubles, earlier
output. Spark deletes the earlier output before it writes, so keep a copy, or
write to a new folder, where a failed run must not cost the last good table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_sorted_csv(df: DataFrame, path: str, order: Sequence[Column | str], n: int | None = None) -> str:
    """Write ``df`` in ``order`` as CSV with a header, replacing ``path``.

    With ``n`` only the first n rows are written, as one file.  Without it every
    task writes its range of the order, and the files' names follow that order.
    """
    ordered = df.orderBy(*order)
    if n is not None:
        ordered = ordered.limit(n).coalesce(1)
    ordered.write.mode("overwrite").option("header", True).csv(path)
    return path


def export_training_sets(df: DataFrame, label: str, features: Sequence[str], path: str,
                         split_col: str = "split", scoring_split: str | None = "test") -> dict[str, str]:
    """Write one headerless CSV folder per split with the label first.

    The splits go out in one job, partitioned by the split column
    (``<path>/labelled/split=<name>``).  When ``scoring_split`` is given, that
    split's features are also written without the label as scoring input
    (``<path>/scoring``).
    """
    labelled = f"{path.rstrip('/')}/labelled"
    (df.select(F.col(label), *[F.col(c) for c in features], F.col(split_col))
       .write.mode("overwrite").partitionBy(split_col).option("header", False).csv(labelled))
    out = {"labelled": labelled}
    if scoring_split is not None:
        scoring = f"{path.rstrip('/')}/scoring"
        (df.where(F.col(split_col) == scoring_split).select(*[F.col(c) for c in features])
           .write.mode("overwrite").option("header", False).csv(scoring))
        out["scoring"] = scoring
    return out


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a typed Parquet table, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
