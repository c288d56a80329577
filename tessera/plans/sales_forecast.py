"""Daily sales of each product category, four weeks ahead.

A forecast is the category's recent daily level times the weight of the weekday. How many days
count as recent, and how much the weekdays of the category itself weigh against those of the whole shop, is
chosen by forecasting the four weeks before the held-out ones. No held-out day is ever read for a forecast.
The work on items is one aggregate; what follows has one row per category and date.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import date_of_text
from tessera.session import scratch_path
from tessera.sources.tables import read_table

HELD_OUT_DAYS = 28
LEVEL_DAYS = (28, 56, 112, 224)
# Weeks of the whole shop that each category's weekday pattern is mixed with; with more it counts for less.
SHOP_WEEKS = (8, 104)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales of every category on every date from its first item to the last purchase of all, zeros included.

    Repeated rows count once. Items of products that are unknown or have no category form one group.
    """
    orders = read_table(spark, root, "shop_orders").select("order_id", date_of_text("order_purchase_timestamp").alias("sale_date"))
    items = read_table(spark, root, "order_items").dropDuplicates(["order_id", "order_item_id"]).select("order_id", "product_id", "price")
    categories = read_table(spark, root, "products").select("product_id", F.col("product_category_name").alias("category"))
    # Items are summed up per product and date first, so that a popular product is no hot key of the second join.
    sold = (items.join(orders.dropDuplicates(["order_id"]), "order_id").where(F.col("sale_date").isNotNull())
            .groupBy("product_id", "sale_date").agg(F.sum("price").alias("sales"))
            .join(categories, "product_id", "left").groupBy("category", "sale_date").agg(F.sum("sales").alias("sales")))
    return without_gaps(sold)


def without_gaps(sold: DataFrame) -> DataFrame:
    """Add the dates without sales, from each category's first sale (or the start of the last four weeks) to the last of all."""
    last = sold.agg(F.max("sale_date")).first()[0]
    begin = F.least(F.min("sale_date"), F.date_sub(F.lit(last), HELD_OUT_DAYS - 1))
    dates = sold.groupBy("category").agg(begin.alias("begin")).where(F.lit(last).isNotNull()).select(
        "category", F.explode(F.sequence("begin", F.lit(last))).alias("sale_date"))
    sold = sold.withColumnRenamed("category", "_category").withColumnRenamed("sale_date", "_date")
    known = F.col("category").eqNullSafe(F.col("_category")) & (F.col("sale_date") == F.col("_date"))
    return dates.join(sold, known, "left").select("category", "sale_date", F.coalesce("sales", F.lit(0.0)).alias("sales"))


def _share(weekday_sales: Column, shop_sales: Column, total: Column, shop_total: Column, weight: Column) -> Column:
    """A weekday's part of a week's sales, the shop's pattern counting like ``weight`` of the category's own sales."""
    shop = F.coalesce(F.try_divide(shop_sales, shop_total), F.lit(1 / 7))
    return F.coalesce(F.try_divide(weekday_sales + weight * shop, total + weight), shop)


def forecast(daily: DataFrame, first_day, days: int, level_days: int, shop_weeks: int) -> DataFrame:
    """Forecasts for so many days from ``first_day`` on, from earlier days only: category, sale_date, forecast."""
    before = daily.where(F.col("sale_date") < F.lit(first_day))
    recent = F.when(F.col("sale_date") >= F.date_sub(F.lit(first_day), level_days), F.col("sales"))
    begin = F.greatest(F.min("sale_date"), F.date_sub(F.lit(first_day), level_days))
    levels = before.groupBy("category").agg(
        (F.coalesce(F.sum(recent), F.lit(0.0)) / F.greatest(F.datediff(F.lit(first_day), begin), F.lit(1))).alias("level"),
        F.sum("sales").alias("total"), F.avg("sales").alias("mean"))
    weekday = F.dayofweek("sale_date").alias("weekday")
    shop = before.groupBy(weekday).agg(F.sum("sales").alias("shop_sales"))
    shop_total = before.agg(F.sum("sales")).first()[0] or 0.0
    own = before.groupBy(F.col("category").alias("_category"), weekday).agg(F.sum("sales").alias("weekday_sales"))
    dates = F.explode(F.sequence(F.lit(first_day), F.date_add(F.lit(first_day), days - 1)))
    wanted = daily.select("category").distinct().withColumn("sale_date", dates).withColumn("weekday", weekday)
    levels = levels.withColumnRenamed("category", "_known")
    rows = (wanted.join(levels, F.col("category").eqNullSafe(F.col("_known")), "left").join(shop, "weekday", "left")
            .join(own.withColumnRenamed("weekday", "_weekday"), F.col("category").eqNullSafe(F.col("_category")) & (F.col("weekday") == F.col("_weekday")), "left"))
    zero = F.lit(0.0)
    share = _share(F.coalesce("weekday_sales", zero), F.coalesce("shop_sales", zero), F.coalesce("total", zero), F.lit(shop_total), F.coalesce("mean", zero) * 7 * shop_weeks)
    return rows.select("category", "sale_date", F.greatest(F.coalesce("level", zero) * 7 * share, zero).alias("forecast"))


def _squared_error(daily: DataFrame, forecasts: DataFrame) -> float:
    real = daily.withColumnRenamed("category", "_category").withColumnRenamed("sale_date", "_date")
    both = forecasts.join(real, F.col("category").eqNullSafe(F.col("_category")) & (F.col("sale_date") == F.col("_date")))
    return both.agg(F.sum(F.pow(F.col("sales") - F.col("forecast"), F.lit(2)))).first()[0] or 0.0


def category_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Sales and forecast of every category for the 28 dates that end with the last purchase."""
    folder = scratch_path(spark, "daily-sales")
    daily_sales(spark, root).write.parquet(folder)  # every trial reads it again
    daily = spark.read.parquet(folder)
    last = daily.agg(F.max("sale_date"), F.date_sub(F.max("sale_date"), HELD_OUT_DAYS - 1), F.date_sub(F.max("sale_date"), 2 * HELD_OUT_DAYS - 1)).first()
    if last[0] is None:
        return daily.withColumn("forecast", F.lit(0.0))
    _, first_day, trial_day = last
    past = daily.where(F.col("sale_date") < F.lit(first_day))
    settings = min(product(LEVEL_DAYS, SHOP_WEEKS), key=lambda s: _squared_error(past, forecast(past, trial_day, HELD_OUT_DAYS, *s)))
    ahead = forecast(daily, first_day, HELD_OUT_DAYS, *settings).withColumnRenamed("category", "_category").withColumnRenamed("sale_date", "_date")
    held_out = daily.where(F.col("sale_date") >= F.lit(first_day))
    return held_out.join(ahead, F.col("category").eqNullSafe(F.col("_category")) & (F.col("sale_date") == F.col("_date"))).select(
        "category", "sale_date", "sales", "forecast")
