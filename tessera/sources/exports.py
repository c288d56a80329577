"""CSV exports of the marketplace tables that can be loaded again without losing or changing a value.

Quotes are doubled inside quoted fields, so backslashes, commas and line breaks stay plain text. A
missing value is written as nothing and an empty text as two quotes. A field may span lines, so a task reads
whole files; the writer therefore starts a new file after so many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalar import TS_FORMAT
from tessera.sources.files import scan_csv_raw
from tessera.sources.sinks import write_table
from tessera.sources.tables import MARKETPLACE_SCHEMAS

ROWS_PER_FILE = 1_000_000
# Time texts of the marketplace tables.
TIME_COLUMNS = frozenset({
    "order_purchase_timestamp", "order_approved_at", "order_carrier_delivery_date", "order_customer_delivery_date",
    "order_estimated_delivery_date", "shipping_limit_date", "survey_send_date", "survey_completion_date",
})
LOSSLESS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "encoding": "UTF-8", "lineSep": "\n"}
# What the reader takes an unquoted nothing for. An empty value would turn empty texts into missing ones.
MISSING = "\x00missing\x00"


def export_csv(df: DataFrame, path: str) -> str:
    """Write a table as CSV files with a header, replacing ``path``."""
    df.write.mode("overwrite").options(header=True, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE, **LOSSLESS).csv(path)
    return path


def typed(df: DataFrame) -> DataFrame:
    """Time texts as zone-less timestamps; a text that isn't a time fails the job rather than vanish."""
    return df.select(*[F.to_timestamp_ntz(c, F.lit(TS_FORMAT)).alias(c) if c in TIME_COLUMNS else F.col(c) for c in df.columns])


def load_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of an export, typed as the table they come from and with times as timestamps."""
    return typed(scan_csv_raw(spark, path, multi_line=True, schema=schema, options=LOSSLESS | {
        "nullValue": MISSING, "emptyValue": "", "mode": "FAILFAST", "enforceSchema": False}))


def fingerprint(df: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes: equal for the same rows in any order, repeated ones included."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def load_exported_tables(spark: SparkSession, exports: str, out_dir: str, sources: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Load the export ``<exports>/<table>`` of all nine marketplace tables and store each as typed Parquet in ``out_dir``.

    With ``sources``, the tables that were exported, a stored table that differs from its source raises.
    """
    loaded = {}
    for name, schema in MARKETPLACE_SCHEMAS.items():
        path = write_table(load_export(spark, f"{exports}/{name}", schema), f"{out_dir}/{name}")
        loaded[name] = spark.read.parquet(path)
        if sources and fingerprint(loaded[name]) != fingerprint(typed(sources[name])):
            raise ValueError(f"{name} differs from the table that was exported")
    return loaded
