"""Marketplace ingest and cleaning jobs: typing, de-duplication, validation and simple views.

Repeated rows in the raw exports are exact copies, and the tables promise that
rows sharing their natural key are copies.  So de-duplication by key (one
shuffle of the key's rows) is the same as dropping exact repeats, and where a
later step keeps only the first row per key anyway, the de-duplication is
skipped altogether.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_hash
from tessera.functions.scalar import VALID_SCORES, month_of, parse_ts
from tessera.operators.cleaning import assign_ids, dedupe_by_key, drop_nulls, filter_range
from tessera.operators.profile import catalog_table, distinct_by_group
from tessera.session import output_path
from tessera.sources.sinks import write_table
from tessera.sources.tables import MARKETPLACE_SCHEMAS, MARKETPLACE_TABLES, read_table

# Timestamp-text columns of each marketplace table, typed as zone-less timestamps on ingest.
TIMESTAMP_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_purchase_timestamp", "order_approved_at", "order_carrier_delivery_date",
                    "order_customer_delivery_date", "order_estimated_delivery_date"),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("survey_send_date", "survey_completion_date"),
}

ORDER_COLUMNS = list(MARKETPLACE_SCHEMAS["shop_orders"].fieldNames())

# DuckDB expression equal to ``parse_ts`` (zone-less timestamp or NULL).
DUCK_TS = "try_strptime({c}, '%Y-%m-%d %H:%M:%S')"


def typed_table(name: str, df: DataFrame) -> DataFrame:
    """Source columns and names kept; timestamp text parsed, review score cast to int."""
    changes = {c: parse_ts(c) for c in TIMESTAMP_COLUMNS.get(name, ())}
    if name == "order_reviews":
        changes["survey_score"] = F.col("survey_score").cast("int")
    return df.withColumns(changes) if changes else df


def ingest_commerce_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load, type, de-duplicate and publish the nine marketplace tables.

    Per table: count the rows read, drop exact repeats, type the columns and
    write ``<out_dir>/<table>`` as Parquet, replacing earlier output.  Reviews
    whose score text is not exactly '0'..'5' go to
    ``<out_dir>/order_reviews_quarantine`` with a reason instead.  Counts of
    written rows are read back from the published files, so the report
    describes what was actually committed.  Reruns give the same tables.
    """
    out_dir = out_dir or output_path(spark, "commerce_clean")
    report = []
    for name in MARKETPLACE_TABLES:
        raw = read_table(spark, root, name)
        rows_read = raw.count()
        distinct = raw.dropDuplicates()
        quarantined = 0
        target = f"{out_dir}/{name}"
        if name == "order_reviews":
            distinct = distinct.persist(StorageLevel.DISK_ONLY)
            valid = F.col("survey_score").isin(*VALID_SCORES)
            reason = F.when(F.col("survey_score").isNull(), "score missing").otherwise("score not a digit 0-5")
            write_table(distinct.where(~F.coalesce(valid, F.lit(False))).withColumn("reason", reason),
                        f"{out_dir}/order_reviews_quarantine")
            write_table(typed_table(name, distinct.where(valid)), target)
            distinct.unpersist()
            quarantined = spark.read.parquet(f"{out_dir}/order_reviews_quarantine").count()
        else:
            write_table(typed_table(name, distinct), target)
        written = spark.read.parquet(target).count()
        report.append((name, rows_read, written + quarantined, quarantined, written))
    return spark.createDataFrame(
        report, "table_name string, rows_read long, rows_distinct long, rows_quarantined long, rows_written long")


def _ingest_sql() -> str:
    parts = []
    for name in MARKETPLACE_TABLES:
        q = ("(SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews) "
             "WHERE survey_score IS NULL OR survey_score NOT IN ('0','1','2','3','4','5'))"
             if name == "order_reviews" else "0")
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS rows_read, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))::BIGINT AS rows_distinct, "
            f"{q}::BIGINT AS rows_quarantined, "
            f"((SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) - {q})::BIGINT AS rows_written")
    return "\nUNION ALL\n".join(parts)


INGEST_COMMERCE_TABLES_SQL = _ingest_sql()


def table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the nine marketplace tables with type, position, non-NULL count and row count."""
    parts = [catalog_table(n, read_table(spark, root, n)) for n in MARKETPLACE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _catalog_sql() -> str:
    parts = []
    for name, schema in MARKETPLACE_SCHEMAS.items():
        for i, f in enumerate(schema.fields):
            parts.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, {i + 1}::INTEGER AS position, "
                f"'{f.dataType.simpleString()}' AS data_type, count({f.name})::BIGINT AS non_null, "
                f"count(*)::BIGINT AS row_count FROM {name}")
    return "\nUNION ALL\n".join(parts)


TABLE_CATALOG_SQL = _catalog_sql()


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a score text of exactly '0'..'5', score as int.

    The review table holds no repeated rows and (review_id, order_id)
    identifies a row, so no de-duplication (and no shuffle) is needed.
    """
    return (reviews.where(F.col("survey_score").isin(*VALID_SCORES))
            .withColumn("survey_score", F.col("survey_score").cast("int")))


def valid_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose score is a valid digit 0 to 5, with the score as an integer."""
    return valid_reviews(read_table(spark, root, "order_reviews").select("review_id", "order_id", "survey_score"))


VALID_REVIEW_SCORES_SQL = """
SELECT DISTINCT review_id, order_id, CAST(survey_score AS INTEGER) AS survey_score FROM order_reviews
WHERE survey_score IN ('0','1','2','3','4','5')
"""


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id; copies of an order are identical, so any copy is kept."""
    return dedupe_by_key(orders, ["order_id"])


def dedupe_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order id from the raw orders, all columns unchanged."""
    return distinct_orders(read_table(spark, root, "shop_orders"))


DEDUPE_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"


def orders_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per calendar month of purchase (1-12), all years pooled."""
    orders = read_table(spark, root, "shop_orders").select(
        "order_id", month_of("order_purchase_timestamp").alias("month"))
    return distinct_by_group(orders.where(F.col("month").isNotNull()), ["month"], "order_id", "orders")


ORDERS_PER_MONTH_SQL = f"""
SELECT month({DUCK_TS.format(c='order_purchase_timestamp')})::INTEGER AS month, count(DISTINCT order_id)::BIGINT AS orders
FROM shop_orders WHERE {DUCK_TS.format(c='order_purchase_timestamp')} IS NOT NULL GROUP BY 1
"""


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per order status, status text as stored."""
    orders = read_table(spark, root, "shop_orders").select("order_id", "order_status")
    return distinct_by_group(orders, ["order_status"], "order_id", "orders")


ORDERS_BY_STATUS_SQL = """
SELECT order_status, count(DISTINCT order_id)::BIGINT AS orders FROM shop_orders GROUP BY 1
"""


def complete_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with every column present."""
    return drop_nulls(read_table(spark, root, "products"))


COMPLETE_PRODUCTS_SQL = "SELECT * FROM products WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in MARKETPLACE_SCHEMAS["products"].fieldNames())


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per order, the review completed last; ties go to the larger review_id.

    ``max`` over a struct (time, review_id, ...) is a hash aggregate with a
    map-side combine: no sort and no window.
    """
    pick = F.max(F.struct(parse_ts("survey_completion_date").alias("t"), F.col("review_id"),
                          F.col("survey_score"), F.col("survey_completion_date"))).alias("r")
    return reviews.groupBy("order_id").agg(pick).select(
        "order_id", "r.review_id", "r.survey_score", "r.survey_completion_date")


def latest_review_per_order(spark: SparkSession, root: str) -> DataFrame:
    """One review per order: the one completed last."""
    return latest_reviews(read_table(spark, root, "order_reviews"))


LATEST_REVIEW_PER_ORDER_SQL = f"""
SELECT order_id, review_id, survey_score, survey_completion_date FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY {DUCK_TS.format(c='survey_completion_date')} DESC NULLS LAST, review_id DESC) AS rn
  FROM order_reviews) WHERE rn = 1
"""


def payments_in_value_range(spark: SparkSession, root: str, lo: float = 100.0, hi: float = 200.0) -> DataFrame:
    """Payments with lo <= payment_value <= hi (both ends included)."""
    payments = read_table(spark, root, "order_payments").select(
        "order_id", "payment_sequential", "payment_type", "payment_value")
    return filter_range(payments, "payment_value", lo, hi)


PAYMENTS_IN_VALUE_RANGE_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_value FROM order_payments
WHERE payment_value BETWEEN 100 AND 200
"""


def clean_city(sellers: DataFrame) -> DataFrame:
    """Split city text at the first '/' into a city and an optional state suffix, trimmed and lower-cased."""
    city = F.col("seller_city")
    has_suffix = F.instr(city, "/") > 0
    before = F.substring_index(city, "/", 1)
    after = F.when(has_suffix, F.expr("substr(seller_city, instr(seller_city, '/') + 1)"))
    return sellers.select("seller_id", F.lower(F.trim(before)).alias("city"),
                          F.lower(F.trim(after)).alias("state_suffix"), "seller_state")


def seller_city_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Clean seller city names and split off a trailing state code."""
    return clean_city(read_table(spark, root, "sellers"))


SELLER_CITY_CLEANUP_SQL = """
SELECT seller_id,
       lower(trim(CASE WHEN instr(seller_city, '/') > 0 THEN substr(seller_city, 1, instr(seller_city, '/') - 1)
                       ELSE seller_city END)) AS city,
       CASE WHEN instr(seller_city, '/') > 0 THEN lower(trim(substr(seller_city, instr(seller_city, '/') + 1))) END
         AS state_suffix,
       seller_state
FROM sellers
"""


def party_locations(spark: SparkSession, root: str) -> DataFrame:
    """Buyer and seller postal locations as one bag union, tagged by role."""
    buyers = read_table(spark, root, "buyers").select(
        F.lit("buyer").alias("role"), F.col("customer_id").alias("party_id"),
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"), F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"))
    sellers = read_table(spark, root, "sellers").select(
        F.lit("seller").alias("role"), F.col("seller_id").alias("party_id"),
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"), F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"))
    return buyers.unionByName(sellers)


PARTY_LOCATIONS_SQL = """
SELECT 'buyer' AS role, customer_id AS party_id, customer_zip_code_prefix AS zip_code_prefix,
       customer_city AS city, customer_state AS state FROM buyers
UNION ALL
SELECT 'seller', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
"""


def sample_orders(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Reproducible Bernoulli sample of orders by key hash.

    The hash depends on the order id alone, so the filter runs before the
    de-duplication and only sampled rows are shuffled.
    """
    orders = read_table(spark, root, "shop_orders")
    kept = orders.where(unit_hash(seed, F.col("order_id")) < fraction)
    return distinct_orders(kept)


def duck_unit_hash(seed: int | str, key_sql: str) -> str:
    """DuckDB expression equal to ``unit_hash``."""
    return f"(('0x' || substr(md5('{seed}:' || {key_sql}), 1, 8))::UBIGINT / 4294967296.0)"


SAMPLE_ORDERS_SQL = f"SELECT DISTINCT * FROM shop_orders WHERE {duck_unit_hash(7, 'order_id')} < 0.1"


def category_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based id per product category, by name in byte order.

    The category table is a small, fixed dimension, so one ordered window is fine.
    """
    cats = read_table(spark, root, "category_names")
    return assign_ids(cats, [F.col("product_category_name")], out="cat_id")


CATEGORY_IDS_SQL = """
SELECT product_category_name, product_category_name_english,
       (row_number() OVER (ORDER BY product_category_name) - 1)::INTEGER AS cat_id
FROM category_names
"""
