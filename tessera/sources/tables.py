"""Readers for the marketplace, text, sensor and census tables.

Every table lives as ``<root>/<name>.parquet``.  The marketplace tables are read
with declared schemas so that a file with drifted types fails at the scan,
not deep inside a join.  Reads are lazy; Catalyst prunes columns and pushes
filters into the Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the raw marketplace exports (column names as in the source,
# including its two misspelt product columns).
MARKETPLACE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_carrier_delivery_date", S), ("order_customer_delivery_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("survey_score", S),
        ("survey_review_title", S), ("survey_review_content", S),
        ("survey_send_date", S), ("survey_completion_date", S),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "buyers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S),
    ),
    "zip_locations": _schema(
        ("geo_zip_code_prefix", I), ("geo_lat", D), ("geo_lng", D), ("geo_city", S),
        ("geo_state", S),
    ),
}

# The nine marketplace tables in their conventional order.
MARKETPLACE_TABLES: tuple[str, ...] = tuple(MARKETPLACE_SCHEMAS)

# The eleven one-minute weather readings, in stored order.
WEATHER_READINGS: tuple[str, ...] = (
    "air_pressure", "air_temp", "avg_wind_direction", "avg_wind_speed",
    "max_wind_direction", "max_wind_speed", "min_wind_direction", "min_wind_speed",
    "rain_accumulation", "rain_duration", "relative_humidity",
)

OTHER_SCHEMAS: dict[str, T.StructType] = {
    "review_lines": _schema(("value", S)),
    "weather_minutes": _schema(("rowID", L), ("hpwren_timestamp", S), *[(c, D) for c in WEATHER_READINGS]),
    "person_records": _schema(
        ("person_id", L), ("AGEP", I), ("COW", I), ("WAGP", D), ("JWMNP", I), ("JWTR", I),
        ("MAR", I), ("PERNP", D), ("NWAV", I), ("NWLA", I), ("NWLK", I), ("NWAB", I),
        ("SCHL", I), ("WKW", I),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; known tables are read with their declared schema."""
    schema = MARKETPLACE_SCHEMAS.get(name) or OTHER_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
