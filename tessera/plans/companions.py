"""Products that are bought together, to recommend companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import join_hot, pairs_within
from tessera.sources.tables import read_table


def companion_pairs(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the number of such orders and the lift over chance.

    Lift is how many times more orders hold both products than if they were bought
    independently. Repeated rows and several units of a product in an order count once.
    """
    baskets = items.select("order_id", "product_id").distinct()
    orders = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products"))
    several = orders.where("products > 1")
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    members = join_hot(baskets, several, ["order_id"], "products", F.xxhash64("product_id"))
    pairs = pairs_within(members, "order_id", "product_id", "products").groupBy("first", "second").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("first", "second"):
        pairs = pairs.join(bought.select(F.col("product_id").alias(side), F.col("n").alias(f"n_{side}")), side)
    lift = F.col("orders").cast("double") * F.lit(orders.count()) / (F.col("n_first").cast("double") * F.col("n_second"))
    return pairs.select(F.col("first").alias("product_a"), F.col("second").alias("product_b"), "orders", lift.alias("lift"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Companion pairs over all order items."""
    return companion_pairs(read_table(spark, root, "order_items"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*)::BIGINT AS orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(cx.n)::DOUBLE * any_value(cy.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN c cx ON cx.product_id = x.product_id JOIN c cy ON cy.product_id = y.product_id GROUP BY 1, 2
"""
