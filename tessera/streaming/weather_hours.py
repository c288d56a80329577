"""Hourly weather figures that follow a stream of sensor readings, late and repeated ones included.

The query's state holds the ids of all readings, so that each counts once however late its
copies come, and one set of totals per hour. After each batch the hours that changed are merged
into the result table. Totals are decimals: they add up to the same figures in any order, so the
result doesn't depend on how readings fall into batches. The state grows with the number of readings; on a
cluster, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.tables import OTHER_SCHEMAS
from tessera.sources.versions import VersionedTable
from tessera.streaming.jobs import job_folders, stream_table

HOURS = "hour timestamp_ntz, readings long, mean_temp double, max_wind double, rain double"
EXACT = "decimal(28,12)"


def _exact(reading: str) -> Column:
    """A reading as a decimal; one that isn't a number, or is absurdly large, counts as missing."""
    return F.col(reading).try_cast(EXACT)


def hourly_figures(readings: DataFrame) -> DataFrame:
    """Figures of every hour with a reading, from a table or a stream of readings."""
    hour = F.to_timestamp_ntz(F.concat(F.substring("hpwren_timestamp", 1, 13), F.lit(":00:00")))
    totals = readings.dropDuplicates(["rowID"]).groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(_exact("air_temp")).alias("temp"), F.count(_exact("air_temp")).alias("temps"),
        F.max("max_wind_speed").alias("max_wind"), F.sum(_exact("rain_accumulation")).alias("rain"))
    return totals.select("hour", "readings", F.try_divide(F.col("temp").cast("double"), F.col("temps")).alias("mean_temp"),
                         "max_wind", F.col("rain").cast("double").alias("rain"))


def follow_weather_hours(readings: DataFrame, table: VersionedTable, checkpoint_dir: str, every: str = "1 second") -> StreamingQuery:
    """Keep ``table`` up to date until the returned query is stopped, in batches that far apart.

    Progress and state lie in ``checkpoint_dir``. A restarted query repeats at most the batch
    that was interrupted, and that batch writes the same version again.
    """
    def merge(changed: DataFrame, batch_id: int) -> None:
        before = table.read(before=batch_id)
        if before is not None:
            changed = before.join(changed.select("hour"), "hour", "left_anti").unionByName(changed)
        table.write(changed, batch_id)

    return (hourly_figures(readings).writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint_dir).trigger(processingTime=every).start())


def stream_weather_hours(spark: SparkSession, root: str, every: str = "1 second") -> DataFrame:
    """Follow the ``weather_minutes`` table until all its readings are in, and return the hourly figures.

    Called again, it goes on where it stopped and reads only files that are new.
    """
    folder, checkpoint = job_folders(spark, "stream_weather_hours", root)
    table = VersionedTable(spark, folder)
    query = follow_weather_hours(stream_table(spark, root, "weather_minutes", OTHER_SCHEMAS["weather_minutes"]), table, checkpoint, every)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    hours = table.read()
    return hours if hours is not None else spark.createDataFrame([], HOURS)


STREAM_WEATHER_HOURS_SQL = """
SELECT date_trunc('hour', strptime(hpwren_timestamp, '%Y-%m-%d %H:%M:%S'))::TIMESTAMP AS hour, count(*)::BIGINT AS readings,
       avg(air_temp) AS mean_temp, max(max_wind_speed) AS max_wind, sum(rain_accumulation) AS rain
FROM (SELECT DISTINCT rowID, hpwren_timestamp, air_temp, max_wind_speed, rain_accumulation FROM weather_minutes) GROUP BY 1
"""
