"""Load person records that arrive as files of two kinds into one typed table, and query it by SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import parse_delimited, scan_json, scan_text, sql_over_views
from tessera.sources.tables import OTHER_SCHEMAS

PERSON = OTHER_SCHEMAS["person_records"]


def load_person_files(spark: SparkSession, json_path: str, text_path: str) -> DataFrame:
    """One row per person of both inputs, with ``source`` naming the kind of file.

    JSON lines hold one object per person; text lines hold the fields in table
    order, separated by commas. A missing or empty field is NULL.
    """
    from_json = scan_json(spark, json_path, PERSON)
    from_text = parse_delimited(scan_text(spark, text_path), ",", PERSON)
    return (from_json.select(F.lit("json").alias("source"), "*")
            .unionByName(from_text.select(F.lit("text").alias("source"), "*")))


def persons_aged(spark: SparkSession, people: DataFrame, youngest: int, oldest: int) -> DataFrame:
    """Persons of an age range, both ends included; the table stays available to SQL as ``persons``."""
    return sql_over_views(spark, f"SELECT * FROM persons WHERE AGEP BETWEEN {int(youngest)} AND {int(oldest)}",
                          persons=people)
