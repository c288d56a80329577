"""Reproducible per-key randomness.

Spark's ``randomSplit``, ``sample`` and generated ids depend on partitioning, so
splits, samples and random picks here use a hash of the key instead: the first
eight hex digits of the MD5 of ``'<seed>:' || key``, read as an unsigned 32-bit
integer.  The value of a row never depends on other rows, partitions or runs,
and any SQL engine with ``md5`` computes the same number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def key_text(*parts: Column | str, sep: str = ":") -> Column:
    """Join key columns into one text key with ``sep``."""
    return F.concat_ws(sep, *[_text(p) for p in parts]) if len(parts) > 1 else _text(parts[0])


def hash32(seed: int | str, key: Column) -> Column:
    """Unsigned integer of the first 8 hex digits of md5('<seed>:' || key), as a long."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def unit_hash(seed: int | str, key: Column) -> Column:
    """``hash32`` scaled into [0, 1)."""
    return hash32(seed, key) / F.lit(TWO_POW_32)


def split_label(u: Column, bounds: list[tuple[str, float]], last: str) -> Column:
    """Name of the first split whose upper bound exceeds ``u``; ``last`` otherwise.

    ``bounds`` holds cumulative upper bounds in increasing order, e.g.
    ``[('train', 0.6), ('validation', 0.7)]`` with ``last='test'``.
    """
    expr = None
    for name, hi in bounds:
        expr = F.when(u < hi, F.lit(name)) if expr is None else expr.when(u < hi, F.lit(name))
    return expr.otherwise(F.lit(last))
