"""Spells of rain in the sensor readings.

Readings of one hour always belong to the same event, so they are summed up first. Only the
rainy hours are then put in order and compared with the one before. An event may last for any time, and no task needs to
see all readings in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import parse_ts
from tessera.sources.tables import read_table

LONGEST_PAUSE_HOURS = 6
MOST_RAIN = 50.0  # a higher reading is a fault


def find_rain_events(readings: DataFrame) -> DataFrame:
    """Start, end, readings, amount and peak of every event; a pause of over six hours begins a new one."""
    rain = (readings.where((F.col("rain_accumulation") > 0) & (F.col("rain_accumulation") <= MOST_RAIN)).dropDuplicates(["rowID"])
            .select("rowID", parse_ts("hpwren_timestamp").alias("time"), F.substring("hpwren_timestamp", 1, 13).alias("hour"), "rain_accumulation"))
    pause = F.expr(f"INTERVAL {LONGEST_PAUSE_HOURS} HOURS")
    hours = rain.groupBy("hour").agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("readings"),
                                     F.sum("rain_accumulation").alias("rain"), F.max("rain_accumulation").alias("peak"))
    order = Window.orderBy("hour")
    begins = F.coalesce(F.col("first") - pause > F.lag("last").over(order), F.lit(True)).cast("long")
    numbered = hours.withColumn("begins", begins).withColumn("event", F.sum("begins").over(order))
    return numbered.groupBy("event").agg(
        F.min("first").alias("event_start"), F.max("last").alias("event_end"), F.sum("readings").alias("readings"),
        F.sum("rain").alias("rain"), F.max("peak").alias("peak")).drop("event")


def rain_events(spark: SparkSession, root: str) -> DataFrame:
    """Rain events in all weather readings."""
    return find_rain_events(read_table(spark, root, "weather_minutes"))


RAIN_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT rowID, strptime(hpwren_timestamp, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS t, rain_accumulation AS rain
           FROM weather_minutes WHERE rain_accumulation > 0 AND rain_accumulation <= 50),
b AS (SELECT *, coalesce(t - lag(t) OVER (ORDER BY t) > INTERVAL 6 HOUR, true)::INT AS begins FROM r),
e AS (SELECT *, sum(begins) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS event FROM b)
SELECT min(t) AS event_start, max(t) AS event_end, count(*)::BIGINT AS readings, sum(rain) AS rain, max(rain) AS peak FROM e GROUP BY event
"""
