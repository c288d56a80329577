"""One trusted location for every postcode, so that distances lose no buyer or seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.profile import exact_quantiles
from tessera.sources.tables import read_table

# The country's bounds in degrees; geocodes outside are mistakes.
LATITUDES, LONGITUDES = (-34.0, 6.0), (-74.0, -32.0)


def postcode_locations(spark: SparkSession, root: str) -> DataFrame:
    """Median latitude and longitude of the distinct points of each postcode.

    A postcode without a point inside the country takes the location of the geocoded one with the
    nearest number, ties to the smaller number, and says so in ``geocoded``.
    """
    geo = read_table(spark, root, "zip_locations").select(F.col("geo_zip_code_prefix").alias("zip_code_prefix"), "geo_lat", "geo_lng")
    inside = F.col("geo_lat").between(*LATITUDES) & F.col("geo_lng").between(*LONGITUDES)
    points = geo.where(inside).distinct().select("zip_code_prefix", F.posexplode(F.array("geo_lat", "geo_lng")).alias("axis", "degrees"))
    medians = exact_quantiles(points, "degrees", [0.5], by=["zip_code_prefix", "axis"]).groupBy("zip_code_prefix").agg(
        F.max(F.when(F.col("axis") == 0, F.col("q"))).alias("lat"), F.max(F.when(F.col("axis") == 1, F.col("q"))).alias("lng"))
    known = geo.select("zip_code_prefix")
    for table, column in (("buyers", "customer_zip_code_prefix"), ("sellers", "seller_zip_code_prefix")):
        known = known.union(read_table(spark, root, table).select(column))
    # From here on there is one row per postcode, at most 100,000 of them.
    rows = known.distinct().join(medians, "zip_code_prefix", "left").withColumn(
        "own", F.when(F.col("lat").isNotNull(), F.struct("zip_code_prefix", "lat", "lng")))
    order = Window.orderBy("zip_code_prefix")
    below = F.last("own", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first("own", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.select("zip_code_prefix", F.col("own").isNotNull().alias("geocoded"), below.alias("below"), above.alias("above"))
    nearer = F.when(F.col("above.zip_code_prefix") - F.col("zip_code_prefix") < F.col("zip_code_prefix") - F.col("below.zip_code_prefix"), F.col("above"))
    chosen = F.coalesce(nearer, "below", "above")
    return rows.select("zip_code_prefix", chosen["lat"].alias("lat"), chosen["lng"].alias("lng"), "geocoded")


POSTCODE_LOCATIONS_SQL = """
WITH p AS (SELECT DISTINCT geo_zip_code_prefix AS z, geo_lat, geo_lng FROM zip_locations
           WHERE geo_lat BETWEEN -34 AND 6 AND geo_lng BETWEEN -74 AND -32),
m AS (SELECT z, median(geo_lat) AS lat, median(geo_lng) AS lng FROM p GROUP BY z),
k AS (SELECT geo_zip_code_prefix AS z FROM zip_locations UNION SELECT customer_zip_code_prefix FROM buyers
      UNION SELECT seller_zip_code_prefix FROM sellers),
n AS (SELECT k.z, (SELECT arg_min(m.z, (abs(m.z - k.z), m.z)) FROM m) AS near FROM k)
SELECT n.z::INTEGER AS zip_code_prefix, m.lat, m.lng, n.z = n.near AS geocoded FROM n LEFT JOIN m ON m.z = n.near
"""
