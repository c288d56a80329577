"""Generic file sources: text lines, CSV, JSON lines, literal rows and delimited text.

These are thin by design: Spark's readers already split files across tasks and
push column pruning down.  The functions fix the options that the rest of the
library relies on (blank lines kept, header handling, NULL for a missing field).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in column ``value``; blank lines are kept.  Local, HDFS or S3 URIs."""
    return spark.read.text(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row and inferred column types (one extra pass over the input)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def scan_csv_raw(spark: SparkSession, path: str, header: bool = True, multi_line: bool = False,
                 escape: str = '"', schema: T.StructType | None = None, options: dict | None = None) -> DataFrame:
    """CSV read as strings (or with a declared schema), optionally headerless or multi-line; ``options`` are Spark's."""
    reader = spark.read.option("header", header).option("multiLine", multi_line).option("escape", escape).options(**options or {})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; a field missing from a record is NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def table_from_rows(spark: SparkSession, rows: Iterable[Sequence], names: Sequence[str] | str) -> DataFrame:
    """Literal rows as a table; types are reflected from the values unless a DDL schema is given."""
    return spark.createDataFrame(list(rows), names)


def parse_delimited(lines: DataFrame, sep: str, schema: T.StructType, col: str = "value") -> DataFrame:
    """Split delimited lines into typed fields.

    Field i is the i-th piece (NULL when the line is short), trimmed and cast with
    ``try_cast`` so malformed text becomes NULL instead of failing the job.
    """
    parts = F.split(F.col(col), sep)
    fields: list[Column] = []
    for i, field in enumerate(schema.fields):
        raw = F.trim(F.get(parts, i))
        value = raw if isinstance(field.dataType, T.StringType) else raw.try_cast(field.dataType)
        fields.append(value.alias(field.name))
    return lines.select(*fields)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view under its name and run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
