"""Exploratory profiles of the marketplace tables: moments, quantiles, histograms and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import date_of_text, parse_ts
from tessera.ml.features import impute_mean
from tessera.operators.profile import (approx_distinct_by_group, approx_quantiles, box_stats, correlation_pairs,
                                       describe_columns, histogram, pair_density, quartile_summary)
from tessera.plans.marketplace_tables import DUCK_TS, distinct_orders
from tessera.sources.tables import read_table

# Numeric product measures, in stored order.
PRODUCT_MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)


def describe_product_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample sd, min and max of each numeric product column, in one pass."""
    return describe_columns(read_table(spark, root, "products"), PRODUCT_MEASURES)


DESCRIBE_PRODUCT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM products"
    for c in PRODUCT_MEASURES)


def item_quartile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary with interpolated quartiles of item price and freight value."""
    return quartile_summary(read_table(spark, root, "order_items"), ["price", "freight_value"])


ITEM_QUARTILE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM order_items"
    for c in ("price", "freight_value"))


def payment_value_histogram(spark: SparkSession, root: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram of payment values, empty bins kept."""
    return histogram(read_table(spark, root, "order_payments"), "payment_value", bins)


PAYMENT_VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT payment_value AS v FROM order_payments WHERE payment_value IS NOT NULL),
b0 AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
w AS (SELECT lo, (hi - lo) / 100 AS w FROM b),
c AS (SELECT least(floor((v - lo) / w), 99)::INTEGER AS bin, count(*) AS n FROM v, w GROUP BY 1),
g AS (SELECT range::INTEGER AS bin FROM range(100))
SELECT g.bin, lo + g.bin * w AS bin_lo, lo + (g.bin + 1) * w AS bin_hi, coalesce(c.n, 0)::BIGINT AS count
FROM g CROSS JOIN w LEFT JOIN c ON g.bin = c.bin
"""


def payment_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of payment value per payment type."""
    return box_stats(read_table(spark, root, "order_payments"), "payment_value", "payment_type")


PAYMENT_BOX_STATS_SQL = """
WITH v AS (SELECT payment_type, payment_value AS v FROM order_payments WHERE payment_value IS NOT NULL),
q AS (SELECT payment_type, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.payment_type, f.n::BIGINT AS n, q1, median, q3,
       min(CASE WHEN v >= lo THEN v END) AS lower_whisker, max(CASE WHEN v <= hi THEN v END) AS upper_whisker,
       count(CASE WHEN v < lo OR v > hi THEN 1 END)::BIGINT AS outliers
FROM f JOIN v USING (payment_type) GROUP BY f.payment_type, f.n, q1, median, q3
"""


def product_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of numeric product columns on pairwise complete rows."""
    return correlation_pairs(read_table(spark, root, "products"), PRODUCT_MEASURES)


def duck_pearson(a: str, b: str) -> str:
    """DuckDB expression equal to ``pearson`` (NULL for a constant side)."""
    return (f"CASE WHEN regr_sxx({b}::DOUBLE, {a}::DOUBLE) * regr_syy({b}::DOUBLE, {a}::DOUBLE) > 0 "
            f"THEN regr_sxy({b}::DOUBLE, {a}::DOUBLE) / sqrt(regr_sxx({b}::DOUBLE, {a}::DOUBLE) * "
            f"regr_syy({b}::DOUBLE, {a}::DOUBLE)) END")


PRODUCT_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, count(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 1 END)::BIGINT AS n, "
    f"{duck_pearson(a, b)} AS r FROM products"
    for i, a in enumerate(PRODUCT_MEASURES) for b in PRODUCT_MEASURES[i + 1:])


def daily_payment_measures(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase date: orders, payment rows and the sum, mean, min and max payment value.

    Orders are reduced to (order_id, date) and de-duplicated on order_id, which
    leaves them hash-partitioned by the join key, so the join with payments
    adds no exchange on that side.
    """
    orders = distinct_orders(read_table(spark, root, "shop_orders").select(
        "order_id", date_of_text("order_purchase_timestamp").alias("purchase_date")))
    payments = read_table(spark, root, "order_payments").select("order_id", "payment_value")
    joined = orders.join(payments, "order_id")
    return joined.groupBy("purchase_date").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").alias("total"), F.avg("payment_value").alias("mean"),
        F.min("payment_value").alias("min"), F.max("payment_value").alias("max"))


DAILY_PAYMENT_MEASURES_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, CAST({DUCK_TS.format(c='order_purchase_timestamp')} AS DATE) AS purchase_date
           FROM shop_orders)
SELECT purchase_date, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS payments,
       sum(payment_value) AS total, avg(payment_value) AS mean, min(payment_value) AS min, max(payment_value) AS max
FROM o JOIN order_payments p USING (order_id) GROUP BY purchase_date
"""


def price_freight_density(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Joint counts of item price and freight over a bins x bins grid; non-empty cells only."""
    return pair_density(read_table(spark, root, "order_items"), "price", "freight_value", bins,
                        "price_bin", "freight_bin")


PRICE_FREIGHT_DENSITY_SQL = """
WITH b0 AS (SELECT min(price) AS plo, max(price) AS phi, min(freight_value) AS flo, max(freight_value) AS fhi
            FROM order_items),
b AS (SELECT CASE WHEN plo = phi THEN plo - 0.5 ELSE plo END AS plo, CASE WHEN plo = phi THEN phi + 0.5 ELSE phi END AS phi,
             CASE WHEN flo = fhi THEN flo - 0.5 ELSE flo END AS flo, CASE WHEN flo = fhi THEN fhi + 0.5 ELSE fhi END AS fhi
      FROM b0)
SELECT least(floor((price - plo) / ((phi - plo) / 20)), 19)::INTEGER AS price_bin,
       least(floor((freight_value - flo) / ((fhi - flo) / 20)), 19)::INTEGER AS freight_bin,
       count(*)::BIGINT AS count
FROM order_items, b GROUP BY 1, 2
"""


def approx_item_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of item price and freight (rank error <= 0.01 n)."""
    return approx_quantiles(read_table(spark, root, "order_items"), ["price", "freight_value"],
                            [0.01, 0.25, 0.5, 0.75, 0.99], accuracy=1000)


def approx_distinct_buyers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buying persons per year and month from HLL sketches; exact for small months."""
    orders = read_table(spark, root, "shop_orders").select("customer_id", "order_purchase_timestamp")
    buyers = read_table(spark, root, "buyers").select("customer_id", "customer_unique_id")
    ts = parse_ts("order_purchase_timestamp")
    joined = (orders.join(buyers, "customer_id")
              .select(F.year(ts).alias("year"), F.month(ts).alias("month"), "customer_unique_id")
              .where(F.col("year").isNotNull()))
    return approx_distinct_by_group(joined, ["year", "month"], "customer_unique_id", "buyers")


def item_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order items with exact repeats counted once (copies share order_id and order_item_id)."""
    return read_table(spark, root, "order_items").dropDuplicates(["order_id", "order_item_id"])


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Items, mean price and revenue per English category; unknown categories form one NULL row.

    Items are pre-aggregated per product before the joins, so a hot product is
    summed map-side and the joins see at most one row per product.
    """
    per_product = item_rows(spark, root).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price_sum"),
        F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    products = read_table(spark, root, "products").select("product_id", "product_category_name")
    cats = read_table(spark, root, "category_names")
    joined = per_product.join(products, "product_id", "left").join(cats, "product_category_name", "left")
    return joined.groupBy(F.col("product_category_name_english").alias("category")).agg(
        F.sum("items").alias("items"), (F.sum("price_sum") / F.sum("items")).alias("mean_price"),
        F.sum("revenue").alias("revenue"))


REVENUE_BY_CATEGORY_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT c.product_category_name_english AS category, count(*)::BIGINT AS items, avg(i.price) AS mean_price,
       sum(i.price + i.freight_value) AS revenue
FROM i LEFT JOIN products p USING (product_id) LEFT JOIN category_names c USING (product_category_name)
GROUP BY 1
"""


def top_sellers_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k sellers with the highest item revenue, ties to the smaller seller_id."""
    per_seller = item_rows(spark, root).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    top = per_seller.orderBy(F.col("revenue").desc(), F.col("seller_id")).limit(k)
    # At most k rows: ranking them in one window is bounded.
    w = Window.orderBy(F.col("revenue").desc(), F.col("seller_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


TOP_SELLERS_BY_REVENUE_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT seller_id, count(*)::BIGINT AS items, sum(price + freight_value) AS revenue FROM i GROUP BY 1)
SELECT seller_id, items, revenue, rank FROM (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, seller_id)::INTEGER AS rank FROM s) WHERE rank <= 10
"""


def impute_product_measures(spark: SparkSession, root: str) -> DataFrame:
    """Numeric product measures as doubles with NULLs replaced by the column mean (not truncated)."""
    products = read_table(spark, root, "products").select("product_id", *PRODUCT_MEASURES)
    return impute_mean(products, PRODUCT_MEASURES)


IMPUTE_PRODUCT_MEASURES_SQL = "SELECT product_id, " + ", ".join(
    f"coalesce({c}::DOUBLE, avg({c}::DOUBLE) OVER ()) AS {c}" for c in PRODUCT_MEASURES) + " FROM products"


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: orders, delivered orders, share delivered after the estimate and mean delay in days.

    An order counts for every seller with an item in it.  Delivered means both
    the customer delivery and the estimated date parse; the delay is delivery
    minus estimate in days (negative when early).  Pairs (seller, order) are
    de-duplicated before the join, so a seller's many items in one order
    count once and the join sees one row per pair.
    """
    pairs = read_table(spark, root, "order_items").select("seller_id", "order_id").dropDuplicates()
    orders = distinct_orders(read_table(spark, root, "shop_orders").select(
        "order_id", parse_ts("order_customer_delivery_date").alias("d"),
        parse_ts("order_estimated_delivery_date").alias("e")))
    joined = pairs.join(orders, "order_id")
    delivered = F.col("d").isNotNull() & F.col("e").isNotNull()
    delay = F.timestamp_diff("SECOND", F.col("e"), F.col("d")) / F.lit(86400.0)
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(delivered, 1)).alias("delivered"),
        F.try_divide(F.count(F.when(delivered & (F.col("d") > F.col("e")), 1)).cast("double"),
                     F.count(F.when(delivered, 1))).alias("late_share"),
        F.avg(F.when(delivered, delay)).alias("mean_delay_days"))


SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH p AS (SELECT DISTINCT seller_id, order_id FROM order_items),
o AS (SELECT DISTINCT order_id, {DUCK_TS.format(c='order_customer_delivery_date')} AS d,
             {DUCK_TS.format(c='order_estimated_delivery_date')} AS e FROM shop_orders)
SELECT seller_id, count(*)::BIGINT AS orders,
       count(CASE WHEN d IS NOT NULL AND e IS NOT NULL THEN 1 END)::BIGINT AS delivered,
       count(CASE WHEN d IS NOT NULL AND e IS NOT NULL AND d > e THEN 1 END)::DOUBLE
         / nullif(count(CASE WHEN d IS NOT NULL AND e IS NOT NULL THEN 1 END), 0) AS late_share,
       avg(CASE WHEN d IS NOT NULL AND e IS NOT NULL THEN date_diff('second', e, d) / 86400.0 END) AS mean_delay_days
FROM p JOIN o USING (order_id) GROUP BY seller_id
"""


def repeat_buyer_share(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase year and month: buyers, first-time buyers and repeat buyers.

    A buyer is a person (customer_unique_id).  A buyer is a repeat buyer in a
    month if they had bought in an earlier month.  The work is two
    aggregates and one join, all keyed by person: distinct (person, month)
    pairs, each person's first month, and the pairs joined to it.
    """
    orders = read_table(spark, root, "shop_orders").select("customer_id", "order_purchase_timestamp")
    buyers = read_table(spark, root, "buyers").select("customer_id", "customer_unique_id")
    ts = parse_ts("order_purchase_timestamp")
    pairs = (orders.join(buyers, "customer_id")
             .select("customer_unique_id", (F.year(ts) * 100 + F.month(ts)).alias("ym"))
             .where(F.col("ym").isNotNull()).dropDuplicates())
    first = pairs.groupBy("customer_unique_id").agg(F.min("ym").alias("first_ym"))
    tagged = pairs.join(first, "customer_unique_id")
    return tagged.groupBy((F.col("ym") / 100).cast("int").alias("year"), (F.col("ym") % 100).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("ym") == F.col("first_ym"), 1)).alias("first_time"),
        F.count(F.when(F.col("ym") > F.col("first_ym"), 1)).alias("repeat"))


REPEAT_BUYER_SHARE_SQL = f"""
WITH p AS (SELECT DISTINCT b.customer_unique_id AS u,
                  year({DUCK_TS.format(c='o.order_purchase_timestamp')}) * 100
                  + month({DUCK_TS.format(c='o.order_purchase_timestamp')}) AS ym
           FROM shop_orders o JOIN buyers b USING (customer_id)
           WHERE {DUCK_TS.format(c='o.order_purchase_timestamp')} IS NOT NULL),
f AS (SELECT u, min(ym) AS first_ym FROM p GROUP BY u)
SELECT (ym // 100)::INTEGER AS year, (ym % 100)::INTEGER AS month, count(*)::BIGINT AS buyers,
       count(CASE WHEN ym = first_ym THEN 1 END)::BIGINT AS first_time,
       count(CASE WHEN ym > first_ym THEN 1 END)::BIGINT AS repeat
FROM p JOIN f USING (u) GROUP BY 1, 2
"""
