"""How likely an order is to arrive after its promised date, judged at the time of purchase.

Only what the shop knows at that time is used: the promised date, the basket, the way of
payment, and where seller and buyer are. Categories get their codes from training orders alone. The
saved model is a whole pipeline, so new orders are scored by loading it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import split_label, unit_hash
from tessera.functions.scalar import box_volume, haversine_miles, parse_ts
from tessera.ml.metrics import binary_log_loss
from tessera.ml.models import positive_probability
from tessera.plans.marketplace_features import zip_points
from tessera.session import output_path, scratch_path
from tessera.sources.tables import read_table

NUMBERS = ("promised_days", "items", "price", "freight", "weight", "volume", "installments", "distance", "no_distance", "same_state", "hour")
CATEGORIES = ("buyer_state", "seller_state", "payment_type", "month", "weekday")


def known_at_purchase(spark: SparkSession, root: str, orders: DataFrame) -> DataFrame:
    """The given orders (one row each) with features for the model; an order without items, payments or places keeps its row."""
    products = read_table(spark, root, "products").select("product_id", "product_weight_g", box_volume(
        "product_length_cm", "product_height_cm", "product_width_cm").alias("volume"))
    items = read_table(spark, root, "order_items").dropDuplicates(["order_id", "order_item_id"]).join(products, "product_id", "left")
    baskets = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("weight"), F.max("volume").alias("volume"), F.min_by("seller_id", "order_item_id").alias("seller_id"))
    payments = read_table(spark, root, "order_payments").groupBy("order_id").agg(
        F.max("payment_installments").alias("installments"), F.min_by("payment_type", "payment_sequential").alias("payment_type"))
    places = zip_points(spark, root)

    def located(table: str, party: str, role: str) -> DataFrame:
        key = f"{party}_id"
        people = read_table(spark, root, table).select(key, F.col(f"{party}_zip_code_prefix").alias("zip"), F.col(f"{party}_state").alias(f"{role}_state"))
        return people.join(places, "zip", "left").select(key, f"{role}_state", F.col("lat").alias(f"{role}_lat"), F.col("lng").alias(f"{role}_lng"))

    bought = parse_ts("order_purchase_timestamp")
    rows = (orders.join(baskets, "order_id", "left").join(payments, "order_id", "left")
            .join(located("buyers", "customer", "buyer"), "customer_id", "left").join(located("sellers", "seller", "seller"), "seller_id", "left"))
    distance = haversine_miles("seller_lat", "seller_lng", "buyer_lat", "buyer_lng")
    rows = rows.select(
        *orders.columns, F.datediff(parse_ts("order_estimated_delivery_date"), bought).alias("promised_days"),
        *["items", "price", "freight", "weight", "volume", "installments"], distance.alias("distance"), distance.isNull().alias("no_distance"),
        (F.col("seller_state") == F.col("buyer_state")).alias("same_state"), F.hour(bought).alias("hour"),
        *["buyer_state", "seller_state", "payment_type"], F.month(bought).alias("month"), F.dayofweek(bought).alias("weekday"))
    return rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMBERS}
                            | {c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in CATEGORIES})


def fit_lateness(train: DataFrame) -> PipelineModel:
    """Logistic regression on the features of training orders with a 0/1 ``label``."""
    codes = [f"{c}_code" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORIES), outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=codes, outputCols=[f"{c}_flags" for c in CATEGORIES], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, *[f"{c}_flags" for c in CATEGORIES]], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=1e-3)]).fit(train)


def late_delivery_prediction(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Probability of lateness for every test order whose delivery is known.

    The model and the log loss on training and test orders are saved below ``out_dir``.
    """
    path = out_dir or output_path(spark, "late_delivery")
    delivered, promised = parse_ts("order_customer_delivery_date"), parse_ts("order_estimated_delivery_date")
    orders = (read_table(spark, root, "shop_orders").dropDuplicates(["order_id"]).where(delivered.isNotNull() & promised.isNotNull())
              .select("order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date", (delivered > promised).alias("late"),
                      split_label(unit_hash(42, F.col("order_id")), [("train", 0.7)], "test").alias("split")))
    folder = scratch_path(spark, "late-delivery")
    known_at_purchase(spark, root, orders).withColumn("label", F.col("late").cast("double")).write.parquet(f"{folder}/features")
    rows = spark.read.parquet(f"{folder}/features")
    train = rows.where("split = 'train'")
    if train.isEmpty():
        return rows.where("split = 'test'").select("order_id", "late", F.lit(0.5).alias("probability"))
    fit_lateness(train).write().overwrite().save(f"{path}/model")
    scored = positive_probability(PipelineModel.load(f"{path}/model").transform(rows), out="probability")
    scored.select("order_id", "split", "late", "label", "probability").write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    losses = [binary_log_loss(scored.where(F.col("split") == split), probability="probability").withColumn("split", F.lit(split)) for split in ("train", "test")]
    losses[0].unionByName(losses[1]).write.mode("overwrite").parquet(f"{path}/log_loss")
    return scored.where("split = 'test'").select("order_id", "late", "probability")
