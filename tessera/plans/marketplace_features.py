"""Feature tables built from the marketplace: joins, first-row picks and derived measures.

A notebook would join orders, payments, items and reviews on order_id (an
order with 2 payments and 3 items fans out to 6 rows) and then keep one row
per order.  Keeping "the row with the smallest payment_sequential, then the
smallest order_item_id, ..." is the same as joining each order's first
payment to its first item, so each table is first reduced to one row per
order with ``min_by``-style struct aggregates (hash aggregates with a map-side
combine, no sort) and only then joined.  The fan-out never materialises, and
every join input is already partitioned by order_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import key_text, split_label, unit_hash
from tessera.functions.scalar import box_volume, haversine_miles, lenient_number, parse_ts
from tessera.operators.cleaning import assign_ids
from tessera.operators.profile import row_counts
from tessera.plans.marketplace_tables import DUCK_TS, distinct_orders, duck_unit_hash, valid_reviews
from tessera.sources.tables import read_table


def first_per_key(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """One row per ``key``: the row smallest in ``order`` (lexicographically), with ``cols``.

    ``min`` over a struct whose leading fields are the order columns; rows that
    tie on all order columns are identical copies by the tables' promise.
    """
    picked = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols if c not in order])).alias("_m")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_m.{c}").alias(c) for c in list(dict.fromkeys(order + cols))])


def _orders(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return distinct_orders(read_table(spark, root, "shop_orders").select("order_id", *cols))


# ---------------------------------------------------------------- order_product_table

def order_product_table(spark: SparkSession, root: str) -> DataFrame:
    """One payment-item row per order joined to complete, translated products."""
    products = (read_table(spark, root, "products")
                .join(read_table(spark, root, "category_names"), "product_category_name")
                .dropna(how="any"))
    orders = _orders(spark, root, ["order_purchase_timestamp"])
    pay = first_per_key(read_table(spark, root, "order_payments"), "order_id", ["payment_sequential"], ["payment_value"])
    item = first_per_key(read_table(spark, root, "order_items"), "order_id", ["order_item_id"],
                         ["product_id", "price", "freight_value"])
    joined = orders.join(pay, "order_id").join(item, "order_id").join(products, "product_id")
    return joined.select(
        "order_id", "product_id", "price", "freight_value", "payment_value", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm", "product_category_name_english",
        parse_ts("order_purchase_timestamp").alias("order_purchase_timestamp"))


ORDER_PRODUCT_TABLE_SQL = f"""
WITH p AS (SELECT * FROM (SELECT DISTINCT * FROM products) JOIN (SELECT DISTINCT * FROM category_names)
           USING (product_category_name)),
pc AS (SELECT * FROM p WHERE COLUMNS(*) IS NOT NULL),
j AS (SELECT o.order_id, o.order_purchase_timestamp, py.payment_sequential, py.payment_value, i.order_item_id,
             i.product_id, i.price, i.freight_value,
             row_number() OVER (PARTITION BY o.order_id ORDER BY py.payment_sequential, i.order_item_id) AS rn
      FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_payments) py USING (order_id)
      JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id))
SELECT j.order_id, j.product_id, j.price, j.freight_value, j.payment_value, pc.product_name_lenght,
       pc.product_description_lenght, pc.product_photos_qty, pc.product_weight_g, pc.product_length_cm,
       pc.product_height_cm, pc.product_width_cm, pc.product_category_name_english,
       {DUCK_TS.format(c='j.order_purchase_timestamp')} AS order_purchase_timestamp
FROM j JOIN pc USING (product_id) WHERE j.rn = 1
"""


# ---------------------------------------------------------------- payment_features

def payment_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per order present in all four tables: the first payment, item and review, unfiltered.

    Columns: order_id, purchase timestamp text, price, freight_value,
    payment_value and the raw score text.
    """
    orders = _orders(spark, root, ["order_purchase_timestamp"])
    pay = first_per_key(read_table(spark, root, "order_payments"), "order_id", ["payment_sequential"], ["payment_value"])
    item = first_per_key(read_table(spark, root, "order_items"), "order_id", ["order_item_id"], ["price", "freight_value"])
    review = first_per_key(read_table(spark, root, "order_reviews"), "order_id", ["review_id"], ["survey_score"])
    return (orders.join(pay, "order_id").join(item, "order_id").join(review, "order_id")
            .select("order_id", "order_purchase_timestamp", "price", "freight_value", "payment_value",
                    "survey_score"))


def payment_feature_rows(candidates: DataFrame, keep_missing_score: bool = False) -> DataFrame:
    """Typed features of the candidates; orders with a NULL field are dropped.

    With ``keep_missing_score`` an order whose score text is NULL or does not
    read as a number is kept with a NULL score, for later imputation.
    """
    ts = parse_ts("order_purchase_timestamp")
    score = lenient_number("survey_score")
    base = candidates.where(ts.isNotNull() & F.col("price").isNotNull() & F.col("freight_value").isNotNull()
                            & F.col("payment_value").isNotNull())
    if not keep_missing_score:
        base = base.where(score.isNotNull())
    return base.select("order_id", F.quarter(ts).alias("quarter"), "price", "freight_value",
                       score.alias("survey_score"), F.col("payment_value").cast("double").alias("payment_value"))


def payment_features(spark: SparkSession, root: str) -> DataFrame:
    """One complete row per order: quarter, price, freight and review score as features, payment value as label."""
    return payment_feature_rows(payment_candidates(spark, root))


_PAYMENT_JOIN_SQL = """
SELECT o.order_id, o.order_purchase_timestamp, py.payment_sequential, py.payment_value, i.order_item_id,
       i.price, i.freight_value, r.review_id, r.survey_score,
       row_number() OVER (PARTITION BY o.order_id ORDER BY py.payment_sequential, i.order_item_id, r.review_id) AS rn
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_payments) py USING (order_id)
JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id) JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id)
"""

PAYMENT_FEATURES_SQL = f"""
WITH j AS ({_PAYMENT_JOIN_SQL}),
f AS (SELECT order_id, {DUCK_TS.format(c='order_purchase_timestamp')} AS ts, price, freight_value, payment_value,
             TRY_CAST(trim(survey_score) AS DOUBLE) AS score, survey_score FROM j WHERE rn = 1)
SELECT order_id, quarter(ts)::INTEGER AS quarter, price, freight_value, score AS survey_score,
       payment_value::DOUBLE AS payment_value
FROM f WHERE ts IS NOT NULL AND price IS NOT NULL AND freight_value IS NOT NULL AND payment_value IS NOT NULL
  AND score IS NOT NULL
"""


def payment_feature_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows after each stage of the payment feature build: joined, one per order, complete.

    The joined row count is the sum over orders of the product of each table's
    rows for that order, computed from per-order counts, so the fan-out join
    is never materialised.
    """
    def per_order(name: str, alias: str) -> DataFrame:
        return read_table(spark, root, name).groupBy("order_id").agg(F.count(F.lit(1)).alias(alias))

    counts = (per_order("shop_orders", "a").join(per_order("order_payments", "b"), "order_id")
              .join(per_order("order_items", "c"), "order_id").join(per_order("order_reviews", "d"), "order_id"))
    joined = counts.agg(F.coalesce(F.sum(F.col("a") * F.col("b") * F.col("c") * F.col("d")), F.lit(0)).alias("rows"),
                        F.count(F.lit(1)).alias("orders"))
    stage12 = joined.select(F.inline(F.array(
        F.struct(F.lit(1).alias("stage_no"), F.lit("joined").alias("stage"), F.col("rows").cast("long").alias("rows")),
        F.struct(F.lit(2).alias("stage_no"), F.lit("one_per_order").alias("stage"), F.col("orders").cast("long").alias("rows")))))
    stage3 = row_counts([("complete", payment_features(spark, root))]).withColumn("stage_no", F.lit(3))
    return stage12.unionByName(stage3.select("stage_no", "stage", "rows")).select(
        F.col("stage_no").cast("int"), "stage", "rows")


PAYMENT_FEATURE_STAGE_COUNTS_SQL = f"""
SELECT 1::INTEGER AS stage_no, 'joined' AS stage, count(*)::BIGINT AS rows
FROM shop_orders JOIN order_payments USING (order_id) JOIN order_items USING (order_id) JOIN order_reviews USING (order_id)
UNION ALL
SELECT 2, 'one_per_order', count(DISTINCT order_id)::BIGINT
FROM shop_orders JOIN order_payments USING (order_id) JOIN order_items USING (order_id) JOIN order_reviews USING (order_id)
UNION ALL
SELECT 3, 'complete', count(*)::BIGINT FROM ({PAYMENT_FEATURES_SQL})
"""


def with_payment_split(features: DataFrame, train: float = 0.7, seed: int = 42) -> DataFrame:
    """Tag each order 'train' when its key hash is below ``train``, else 'test'."""
    return features.withColumn("split", split_label(unit_hash(seed, F.col("order_id")), [("train", train)], "test"))


def payment_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 70/30 training/test split of the payment-feature orders by key hash."""
    return with_payment_split(payment_features(spark, root)).select("order_id", "split")


PAYMENT_SPLIT_SQL = f"""
SELECT order_id, CASE WHEN {duck_unit_hash(42, 'order_id')} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM ({PAYMENT_FEATURES_SQL})
"""


# ---------------------------------------------------------------- locations and purchases

def zip_points(spark: SparkSession, root: str) -> DataFrame:
    """One point per zip prefix: the row with the smallest latitude, then longitude."""
    geo = read_table(spark, root, "zip_locations")
    return geo.groupBy("geo_zip_code_prefix").agg(F.min(F.struct("geo_lat", "geo_lng")).alias("p")).select(
        F.col("geo_zip_code_prefix").alias("zip"), F.col("p.geo_lat").alias("lat"), F.col("p.geo_lng").alias("lng"))


def _located(df: DataFrame, points: DataFrame, zip_col: str, prefix: str) -> DataFrame:
    pts = points.select(F.col("zip").alias(f"_{prefix}zip"), F.col("lat").alias(f"{prefix}_lat"),
                        F.col("lng").alias(f"{prefix}_lng"))
    return df.join(pts, df[zip_col] == pts[f"_{prefix}zip"]).drop(f"_{prefix}zip")


def seller_buyer_locations(spark: SparkSession, root: str) -> DataFrame:
    """Seller and buyer coordinates and their distance for each order item.

    The geolocation dimension is joined under two roles: to sellers (a
    dimension-sized join) and to each order's buyer, before either meets the
    items.  Items then join the located orders on order_id and the located
    sellers on seller_id.
    """
    points = zip_points(spark, root)
    items = read_table(spark, root, "order_items").select("order_id", "order_item_id", "seller_id").dropDuplicates(
        ["order_id", "order_item_id"])
    orders = _orders(spark, root, ["customer_id"])
    buyers = read_table(spark, root, "buyers").select("customer_id", "customer_unique_id", "customer_zip_code_prefix")
    located_orders = _located(orders.join(buyers, "customer_id"), points, "customer_zip_code_prefix", "customer")
    sellers = read_table(spark, root, "sellers").select("seller_id", "seller_zip_code_prefix")
    located_sellers = _located(sellers, points, "seller_zip_code_prefix", "seller")
    joined = items.join(located_orders, "order_id").join(located_sellers, "seller_id")
    return joined.select(
        "order_id", "order_item_id", "seller_id", "customer_unique_id", "seller_lat", "seller_lng",
        "customer_lat", "customer_lng",
        haversine_miles("seller_lat", "seller_lng", "customer_lat", "customer_lng").alias("distance_miles"))


def duck_haversine(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    h = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * "
         f"pow(sin((radians({lng2}) - radians({lng1})) / 2), 2)")
    return f"(7912.0 * asin(CASE WHEN sqrt({h}) > 1 THEN 1.0 ELSE sqrt({h}) END))"


_POINTS_SQL = """
SELECT geo_zip_code_prefix AS zip, lat, lng FROM (
  SELECT geo_zip_code_prefix, geo_lat AS lat, geo_lng AS lng,
         row_number() OVER (PARTITION BY geo_zip_code_prefix ORDER BY geo_lat, geo_lng) AS rn FROM zip_locations)
WHERE rn = 1
"""

SELLER_BUYER_LOCATIONS_SQL = f"""
WITH pts AS ({_POINTS_SQL}),
i AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT i.order_id, i.order_item_id, i.seller_id, b.customer_unique_id, sp.lat AS seller_lat, sp.lng AS seller_lng,
       cp.lat AS customer_lat, cp.lng AS customer_lng,
       {duck_haversine('sp.lat', 'sp.lng', 'cp.lat', 'cp.lng')} AS distance_miles
FROM i JOIN o USING (order_id) JOIN sellers s ON s.seller_id = i.seller_id
JOIN buyers b ON b.customer_id = o.customer_id
JOIN pts sp ON sp.zip = s.seller_zip_code_prefix JOIN pts cp ON cp.zip = b.customer_zip_code_prefix
"""

PURCHASE_FEATURE_COLUMNS = (
    "distance", "survey_score", "month", "price", "freight_value", "product_dim_cm", "product_weight_g",
    "product_photos_qty", "cat_id",
)


def purchase_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per purchased item and valid review with distance, product measures, month and category id."""
    return purchase_rows(spark, root).drop("product_id")


def purchase_rows(spark: SparkSession, root: str) -> DataFrame:
    """Purchase features plus the purchased product_id.

    The "drop rows with any NULL" steps of the original pipeline are applied to
    each input before its join (equivalent for inner joins), so the filters
    reach the scans and the joins see fewer rows.
    """
    items = read_table(spark, root, "order_items").dropDuplicates(["order_id", "order_item_id"]).dropna(how="any")
    products = read_table(spark, root, "products").dropna(how="any")
    orders = distinct_orders(read_table(spark, root, "shop_orders")).dropna(how="any")
    reviews = valid_reviews(read_table(spark, root, "order_reviews").select("review_id", "order_id", "survey_score"))
    cats = assign_ids(read_table(spark, root, "category_names").select("product_category_name"),
                      [F.col("product_category_name")], out="cat_id")
    points = zip_points(spark, root)
    buyers = read_table(spark, root, "buyers").select("customer_id", "customer_zip_code_prefix")
    sellers = read_table(spark, root, "sellers").select("seller_id", "seller_zip_code_prefix")

    located_orders = _located(orders.select("order_id", "customer_id", "order_purchase_timestamp")
                              .join(buyers, "customer_id"), points, "customer_zip_code_prefix", "customer")
    located_sellers = _located(sellers, points, "seller_zip_code_prefix", "seller")
    product_rows = products.join(cats, "product_category_name").select(
        "product_id", "cat_id", "product_weight_g", "product_photos_qty",
        box_volume("product_length_cm", "product_height_cm", "product_width_cm").alias("product_dim_cm"))
    joined = (items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
              .join(product_rows, "product_id")
              .join(located_orders, "order_id")
              .join(located_sellers, "seller_id")
              .join(reviews, "order_id"))
    return joined.select(
        "order_id", "order_item_id", "review_id", "product_id",
        haversine_miles("seller_lat", "seller_lng", "customer_lat", "customer_lng").alias("distance"),
        "survey_score", F.month(parse_ts("order_purchase_timestamp")).alias("month"), "price", "freight_value",
        "product_dim_cm", "product_weight_g", "product_photos_qty", "cat_id")


PURCHASE_ROWS_SQL = f"""
WITH pts AS ({_POINTS_SQL}),
i AS (SELECT * FROM (SELECT DISTINCT * FROM order_items) WHERE COLUMNS(*) IS NOT NULL),
p AS (SELECT * FROM (SELECT DISTINCT * FROM products) WHERE COLUMNS(*) IS NOT NULL),
o AS (SELECT * FROM (SELECT DISTINCT * FROM shop_orders) WHERE COLUMNS(*) IS NOT NULL),
r AS (SELECT DISTINCT review_id, order_id, CAST(survey_score AS INTEGER) AS survey_score FROM order_reviews
      WHERE survey_score IN ('0','1','2','3','4','5')),
c AS (SELECT product_category_name, (row_number() OVER (ORDER BY product_category_name) - 1)::INTEGER AS cat_id
      FROM category_names)
SELECT i.order_id, i.order_item_id, r.review_id, i.product_id,
       {duck_haversine('sp.lat', 'sp.lng', 'cp.lat', 'cp.lng')} AS distance,
       r.survey_score, month({DUCK_TS.format(c='o.order_purchase_timestamp')})::INTEGER AS month, i.price,
       i.freight_value, (p.product_length_cm::BIGINT * p.product_height_cm::BIGINT * p.product_width_cm::BIGINT)
         AS product_dim_cm, p.product_weight_g, p.product_photos_qty, c.cat_id
FROM i JOIN p USING (product_id) JOIN o USING (order_id) JOIN sellers s ON s.seller_id = i.seller_id
JOIN buyers b ON b.customer_id = o.customer_id
JOIN pts sp ON sp.zip = s.seller_zip_code_prefix JOIN pts cp ON cp.zip = b.customer_zip_code_prefix
JOIN r ON r.order_id = i.order_id JOIN c ON c.product_category_name = p.product_category_name
"""


PURCHASE_FEATURES_SQL = f"SELECT * EXCLUDE (product_id) FROM ({PURCHASE_ROWS_SQL})"


def purchase_key(*cols: Column | str) -> Column:
    """Text key order_id:order_item_id:review_id of a purchase row."""
    return key_text(*(cols or ("order_id", "order_item_id", "review_id")))
