"""Forecasts and predictions never use what isn't known yet, and beat a constant guess."""

import os

import pytest
from conftest import assert_same_rows, data_dir, duck
from pyspark.sql import functions as F

from tessera.plans import companions, late_delivery, sales_forecast
from tessera.sources.tables import read_table


def changed_root(spark, root, folder, table, change):
    """A folder with the tables of ``root``, one of them changed."""
    os.makedirs(folder)
    for name in os.listdir(root):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(root, name), os.path.join(folder, name))
    change(read_table(spark, root, table)).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_companions(spark, scale):
    root = os.path.join(data_dir(), scale)
    assert_same_rows(companions.products_bought_together(spark, root), duck(root, companions.PRODUCTS_BOUGHT_TOGETHER_SQL))


def test_companions_of_a_very_large_order(spark):
    items = spark.range(1300).select(F.lit("o").alias("order_id"), F.col("id").cast("string").alias("product_id"))
    pairs = companions.companion_pairs(items.union(items))
    assert pairs.agg(F.count(F.lit(1)), F.max("orders"), F.min("lift"), F.max("lift")).first()[:] == (1300 * 1299 // 2, 1, 1.0, 1.0)


SALES_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT product_category_name AS category, order_purchase_timestamp::TIMESTAMP::DATE AS sale_date, sum(price) AS sales
FROM i JOIN o USING (order_id) LEFT JOIN products USING (product_id) GROUP BY ALL
"""


def test_sales_forecast_reads_no_held_out_day(spark, sf001, tmp_path):
    rows = sales_forecast.category_sales_forecast(spark, sf001).collect()
    real = {(c, d): s for c, d, s in duck(sf001, SALES_SQL)}
    last = max(d for _, d in real)
    dates = {r.sale_date for r in rows}
    assert len(dates) == 28 and max(dates) == last and len(rows) == 28 * len({c for c, _ in real})
    assert all(r.forecast >= 0 and r.sales == pytest.approx(real.get((r.category, r.sale_date), 0)) for r in rows)
    held_out = read_table(spark, sf001, "shop_orders").where(F.col("order_purchase_timestamp") >= str(min(dates))).select("order_id").distinct()

    def dearer(items):
        items = items.join(held_out.withColumn("new", F.lit(True)), "order_id", "left")
        return items.withColumn("price", F.when(F.col("new"), F.col("price") * 100).otherwise(F.col("price"))).drop("new")

    other = changed_root(spark, sf001, str(tmp_path / "dearer"), "order_items", dearer)
    again = sales_forecast.category_sales_forecast(spark, other).collect()
    known = {(r.category, r.sale_date): r.forecast for r in rows}
    assert all(r.forecast == pytest.approx(known[r.category, r.sale_date]) for r in again) and sum(r.sales for r in again) > 50 * sum(r.sales for r in rows)


def test_lateness_uses_what_is_known_at_purchase(spark, tmp_path):
    root = os.path.join(data_dir(), "odd")
    rows = late_delivery.late_delivery_prediction(spark, root, str(tmp_path / "out")).toPandas()
    assert rows.order_id.is_unique and rows.probability.between(0, 1).all()
    assert rows[rows.late].probability.mean() > rows[~rows.late].probability.mean()
    losses = {r.split: r.log_loss for r in spark.read.parquet(str(tmp_path / "out" / "log_loss")).collect()}
    assert set(losses) == {"train", "test"} and losses["test"] < 0.6
    tests = spark.createDataFrame([(i,) for i in rows.order_id], "order_id string").withColumn("new", F.lit(True))

    def later(orders):
        orders = orders.join(tests, "order_id", "left")
        return orders.withColumns({c: F.when(F.col("new"), v).otherwise(F.col(c)) for c, v in (
            ("order_status", F.lit("canceled")), ("order_approved_at", F.lit(None)), ("order_carrier_delivery_date", F.lit(None)),
            ("order_customer_delivery_date", F.lit("2030-01-01 00:00:00")))}).drop("new")

    other = changed_root(spark, root, str(tmp_path / "later"), "shop_orders", later)
    again = late_delivery.late_delivery_prediction(spark, other, str(tmp_path / "again")).toPandas()
    both = rows.merge(again, on="order_id")
    assert again.late.all() and len(both) == len(rows) and (both.probability_x - both.probability_y).abs().max() < 1e-9
