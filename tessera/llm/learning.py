"""Which labelled rows a model may learn from, and how many of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_hash


def is_held_out(key: Column) -> Column:
    """A quarter of all rows, by a hash of their key, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(4)) == 2, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label value, or all of a rarer one, chosen by a hash of the key."""
    share = {r[0]: most / r[1] for r in rows.groupBy(label).count().collect()}
    if not share:
        return rows
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    return rows.where(unit_hash("sample", F.col(key)) < F.element_at(wanted, F.col(label)))
