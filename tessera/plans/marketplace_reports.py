"""Marketplace reports: trade between states, the value of buyers, and a description of every stored column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import date_of_text, parse_ts
from tessera.operators.profile import describe_all_columns, exact_quantiles, unpivot_columns
from tessera.session import stored
from tessera.sources.files import sql_over_views
from tessera.sources.tables import MARKETPLACE_SCHEMAS, MARKETPLACE_TABLES, read_table

# An order is summed up per route first, so that its delivery time counts once.
_ROUTES_QUERY = """
WITH route_orders AS (
  SELECT s.seller_state, b.customer_state AS buyer_state, i.order_id, count(*) AS items, sum(i.price) AS revenue,
         sum(i.freight_value) AS freight, max(o.delivery_days) AS delivery_days
  FROM trade_items i JOIN trade_orders o ON i.order_id = o.order_id
  JOIN trade_buyers b ON o.customer_id = b.customer_id JOIN trade_sellers s ON i.seller_id = s.seller_id
  GROUP BY ALL)
SELECT seller_state, buyer_state, sum(items) AS items, count(*) AS orders, sum(revenue) AS revenue,
       sum(freight) AS freight, avg(delivery_days) AS mean_delivery_days
FROM route_orders GROUP BY ALL
"""


def state_trade_routes(spark: SparkSession, root: str) -> DataFrame:
    """Items, orders, revenue, freight and mean delivery days per seller state and buyer state."""
    items, orders, buyers, sellers = (read_table(spark, root, name).distinct()
                                      for name in ("order_items", "shop_orders", "buyers", "sellers"))
    took = parse_ts("order_customer_delivery_date") - parse_ts("order_purchase_timestamp")
    orders = orders.select("order_id", "customer_id",
                           (took.cast("interval second").cast("decimal(20,6)").cast("double") / 86400).alias("delivery_days"))
    return sql_over_views(spark, _ROUTES_QUERY, trade_items=items, trade_orders=orders, trade_buyers=buyers,
                          trade_sellers=sellers)


STATE_TRADE_ROUTES_SQL = """
WITH r AS (
  SELECT seller_state, customer_state AS buyer_state, order_id, price, freight_value,
         epoch(order_customer_delivery_date::TIMESTAMP - order_purchase_timestamp::TIMESTAMP) / 86400 AS days
  FROM (SELECT DISTINCT * FROM order_items) JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
  JOIN (SELECT DISTINCT * FROM buyers) USING (customer_id) JOIN (SELECT DISTINCT * FROM sellers) USING (seller_id)),
d AS (SELECT seller_state, buyer_state, avg(days) AS mean_delivery_days
      FROM (SELECT DISTINCT seller_state, buyer_state, order_id, days FROM r) GROUP BY ALL)
SELECT r.seller_state, r.buyer_state, count(*) AS items, count(DISTINCT order_id) AS orders, sum(price) AS revenue,
       sum(freight_value) AS freight, any_value(mean_delivery_days) AS mean_delivery_days
FROM r JOIN d ON r.seller_state IS NOT DISTINCT FROM d.seller_state AND r.buyer_state IS NOT DISTINCT FROM d.buyer_state
GROUP BY ALL
"""


def buyer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each person from 1 to 5 by how recently, how often and for how much they bought.

    A score counts the fifths of all persons that are worse; equal values get
    equal scores. Only the four values that part the fifths are looked up, so
    no ranking of all persons is needed. The figures of each person are stored
    first, as that search reads them several times. A person without a readable purchase
    time counts as the least recent.
    """
    orders = read_table(spark, root, "shop_orders").dropDuplicates(["order_id"])
    persons = read_table(spark, root, "buyers").select("customer_id", "customer_unique_id").distinct()
    paid = read_table(spark, root, "order_payments").groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    totals = stored(orders.join(persons, "customer_id").join(paid, "order_id", "left").groupBy("customer_unique_id")
                    .agg(F.max(date_of_text("order_purchase_timestamp")).alias("last_purchase"),
                         F.count_distinct("order_id").alias("orders"),
                         F.round(F.coalesce(F.sum("paid"), F.lit(0.0)), 2).alias("spend")), "persons")
    day = F.coalesce(F.unix_date("last_purchase"), F.unix_date(F.lit("0001-01-01").cast("date")))
    measures = {"recency": day, "frequency": F.col("orders"), "spend": F.col("spend")}
    long = unpivot_columns(totals.select(*[value.alias(name) for name, value in measures.items()]), list(measures))
    cuts = exact_quantiles(long, "value", [0.2, 0.4, 0.6, 0.8], by=["column_name"], interpolate=False).collect()  # 12 rows

    def score(name: str):
        passed = [(measures[name] > F.lit(r.q)).cast("int") for r in cuts if r.column_name == name]
        return reduce(lambda a, b: a + b, passed, F.lit(1)).alias(f"{name}_score")

    return totals.select("*", *map(score, measures))


BUYER_VALUE_SCORES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
t AS (SELECT customer_unique_id, max(order_purchase_timestamp::TIMESTAMP)::DATE AS last_purchase,
             count(DISTINCT order_id) AS orders, round(coalesce(sum(paid), 0), 2) AS spend
      FROM o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM buyers) USING (customer_id)
      LEFT JOIN p USING (order_id) GROUP BY customer_unique_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM t
"""


def describe_marketplace_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, spread and bounds of every column of the nine marketplace tables, texts included."""
    parts = [describe_all_columns(read_table(spark, root, name)).select(F.lit(name).alias("table_name"), "*")
             for name in MARKETPLACE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _describe_sql(table: str, column: str, kind: str) -> str:
    numbers = f"avg({column}), stddev_samp({column}), min({column})::DOUBLE, max({column})::DOUBLE"
    figures = f"NULL, NULL, NULL, NULL, min({column}), max({column})" if kind == "string" else f"{numbers}, NULL, NULL"
    return f"SELECT '{table}', '{column}', count({column}), {figures} FROM {table}"


DESCRIBE_MARKETPLACE_COLUMNS_SQL = """
SELECT * FROM ({}) AS t(table_name, column_name, count, mean, stddev, min_number, max_number, min_text, max_text)
""".format("\nUNION ALL\n".join(_describe_sql(table, field.name, field.dataType.simpleString())
                               for table, schema in MARKETPLACE_SCHEMAS.items() for field in schema.fields))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What each order was billed and paid, the difference, and whether it is settled, underpaid or overpaid.

    Orders known only from their items or payments are included. Each
    table is one part of a union that is summed up once, so nothing fans out.
    """
    items = read_table(spark, root, "order_items").dropDuplicates(["order_id", "order_item_id"])
    payments = read_table(spark, root, "order_payments").dropDuplicates(["order_id", "payment_sequential"])
    none = F.lit(0.0)
    entries = (read_table(spark, root, "shop_orders").select("order_id", none.alias("billed"), none.alias("paid"))
               .unionByName(items.select("order_id", (F.col("price") + F.col("freight_value")).alias("billed"), none.alias("paid")))
               .unionByName(payments.select("order_id", none.alias("billed"), F.col("payment_value").alias("paid"))))
    sums = entries.groupBy("order_id").agg(F.round(F.sum("billed"), 2).alias("billed"), F.round(F.sum("paid"), 2).alias("paid"))
    difference = F.round(F.col("paid") - F.col("billed"), 2) + 0.0  # a negative zero becomes a plain one
    return sums.withColumn("difference", difference).withColumn(
        "state", F.when(F.col("difference") < 0, "underpaid").when(F.col("difference") > 0, "overpaid").otherwise("settled"))


PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, sum(price + freight_value) AS billed FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
o AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM i UNION SELECT order_id FROM p),
s AS (SELECT order_id, round(coalesce(billed, 0), 2) AS billed, round(coalesce(paid, 0), 2) AS paid FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id))
SELECT *, round(paid - billed, 2) AS difference,
       CASE WHEN round(paid - billed, 2) < 0 THEN 'underpaid' WHEN round(paid - billed, 2) > 0 THEN 'overpaid' ELSE 'settled' END AS state FROM s
"""
