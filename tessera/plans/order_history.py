"""A history of orders that keeps every earlier version of an order which a later export changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import MARKETPLACE_SCHEMAS
from tessera.sources.versions import VersionedTable

ORDER_COLUMNS = MARKETPLACE_SCHEMAS["shop_orders"].names


def _content(columns: list[str]) -> Column:
    """All fields as one value; unlike a plain comparison, this treats two missing fields as equal."""
    return F.struct(*columns)


def merged_history(history: DataFrame | None, export: DataFrame) -> DataFrame:
    """The history with one more version of each order that is new or differs from its newest version.

    Orders that the export doesn't hold stay as they are. Repeated rows of the
    export count once. Returns the order's columns, ``version`` (from 1) and ``current``.
    """
    export = export.select(ORDER_COLUMNS).dropDuplicates(["order_id"])
    if history is None:
        return export.withColumn("version", F.lit(1)).withColumn("current", F.lit(True))
    newest = history.where("current").select(F.col("order_id"), _content(ORDER_COLUMNS).alias("_known"), F.col("version").alias("_last"))
    changed = (export.join(newest, "order_id", "left").where(~_content(ORDER_COLUMNS).eqNullSafe(F.col("_known")))
               .select(*ORDER_COLUMNS, (F.coalesce("_last", F.lit(0)) + 1).alias("version")))
    latest = F.max("version").over(Window.partitionBy("order_id"))
    return history.drop("current").unionByName(changed).withColumn("current", F.col("version") == latest)


def merge_export(table: VersionedTable, export: DataFrame) -> DataFrame:
    """Merge an export into the stored history and return it.

    A merge that fails leaves the history as it was; one that is repeated adds nothing.
    """
    table.write(merged_history(table.read(), export))
    return table.read()
