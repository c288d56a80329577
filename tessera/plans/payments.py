"""Payment-value regression: baselines, feature scaling and indexing, linear models with
penalties and cross-validation, and a comparison of six regressors.

The label is an order's first payment and the features its purchase quarter,
first item's price and freight, and review score (see ``payment_features``).
This is a per-order regression, not a time-series forecast.
"""

from __future__ import annotations

import numpy as np

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import hash32, split_label, unit_hash
from tessera.functions.scalar import VALID_SCORES, parse_ts
from tessera.ml.features import assemble, category_index, category_values, fit_unit_variance, impute_mean
from tessera.ml.metrics import binary_log_loss, regression_metrics
from tessera.ml.linear import (cross_validate_from_moments, fit_from_moments, moments_by, prediction,
                               sse_from_moments)
from tessera.operators.ordering import top_k_per_group
from tessera.plans.marketplace_features import (PAYMENT_FEATURES_SQL, payment_candidates, payment_feature_rows,
                                                payment_features, with_payment_split)
from tessera.plans.marketplace_tables import DUCK_TS, distinct_orders, duck_unit_hash
from tessera.session import output_path
from tessera.sources.tables import read_table

FEATURES = ("price", "freight_value", "survey_score", "quarter")
# Penalty grids: strengths, mixes (0 = L2, 1 = L1) and iteration counts.
STRENGTHS = (0.0, 0.001, 0.01, 0.1, 0.5, 1.0, 2.0)
MIXES = (0.0, 0.25, 0.5, 0.75, 1.0)
ITERATIONS = (1, 5, 10, 20, 50, 100, 200)


def payment_rule_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and R^2 of predicting payment value as price plus freight."""
    rows = payment_features(spark, root).select(
        F.col("payment_value").alias("label"), (F.col("price") + F.col("freight_value")).alias("prediction"))
    return regression_metrics(rows)


PAYMENT_RULE_METRICS_SQL = f"""
SELECT count(*)::BIGINT AS n, sqrt(avg(pow(payment_value - (price + freight_value), 2))) AS rmse,
       1 - sum(pow(payment_value - (price + freight_value), 2)) / nullif(var_pop(payment_value) * count(*), 0) AS r2
FROM ({PAYMENT_FEATURES_SQL})
"""


def split_payment_features(spark: SparkSession, root: str, train: float = 0.7) -> DataFrame:
    return with_payment_split(payment_features(spark, root), train)


def scale_payment_features(spark: SparkSession, root: str) -> DataFrame:
    """Features divided by their training sample sd, without centring, for training and test rows."""
    rows = split_payment_features(spark, root)
    scaling = fit_unit_variance(rows.where(F.col("split") == "train"), FEATURES)
    return scaling.apply(rows, suffix="_s").select("order_id", "split", *[f"{c}_s" for c in FEATURES])


_SPLIT_SQL = f"""
WITH f AS ({PAYMENT_FEATURES_SQL}),
s AS (SELECT *, CASE WHEN {duck_unit_hash(42, 'order_id')} < 0.7 THEN 'train' ELSE 'test' END AS split FROM f)
"""

SCALE_PAYMENT_FEATURES_SQL = _SPLIT_SQL + f"""
, d AS (SELECT {', '.join(f'stddev_samp({c}) AS s_{c}' for c in FEATURES)} FROM s WHERE split = 'train')
SELECT order_id, split, {', '.join(f'CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE {c} / s_{c} END AS {c}_s' for c in FEATURES)}
FROM s, d
"""


def index_quarter_category(spark: SparkSession, root: str, max_categories: int = 4) -> DataFrame:
    """Category indices of the low-cardinality payment features, fitted on training rows.

    A feature is categorical when it has at most ``max_categories`` distinct
    training values; its index is the value's position among them, and an
    unseen value gets the number of training values.
    """
    rows = split_payment_features(spark, root)
    cats = category_values(rows.where(F.col("split") == "train"), FEATURES, max_categories)
    if not cats:
        return spark.createDataFrame([], "order_id string, feature string, value double, index int")
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"),
                        category_index(F.col(c).cast("double"), vals).alias("index")) for c, vals in cats.items()]
    return rows.select("order_id", F.inline(F.array(*structs)))


INDEX_QUARTER_CATEGORY_SQL = _SPLIT_SQL + "\nUNION ALL\n".join(f"""
SELECT order_id, '{c}' AS feature, {c}::DOUBLE AS value,
       (CASE WHEN (SELECT count(DISTINCT {c}) FROM s WHERE split = 'train') > 4 THEN NULL
             WHEN {c} IN (SELECT {c} FROM s WHERE split = 'train')
             THEN (SELECT count(DISTINCT t.{c}) FROM s t WHERE t.split = 'train' AND t.{c} < s.{c})
             ELSE (SELECT count(DISTINCT {c}) FROM s WHERE split = 'train') END)::INTEGER AS index
FROM s WHERE (SELECT count(DISTINCT {c}) FROM s WHERE split = 'train') <= 4""" for c in FEATURES)


# ---------------------------------------------------------------- linear models

def imputed_split(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows (also those without a readable score), split 75/25, scores imputed with the training mean."""
    rows = payment_feature_rows(payment_candidates(spark, root), keep_missing_score=True)
    rows = rows.withColumn("split", split_label(unit_hash(42, F.col("order_id")), [("train", 0.75)], "test"))
    return impute_mean(rows, ["survey_score"], fit_on=rows.where(F.col("split") == "train"))


def _vectors(rows: DataFrame, scaled: bool) -> DataFrame:
    if scaled:
        rows = fit_unit_variance(rows.where(F.col("split") == "train"), FEATURES).apply(rows)
    return assemble(rows, FEATURES).withColumn("label", F.col("payment_value"))


def payment_ols(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients in original units, with training and test RMSE and R^2."""
    data = _vectors(imputed_split(spark, root), scaled=False).cache()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    model = LinearRegression(regParam=0.0, solver="normal").fit(train)
    tr = regression_metrics(model.transform(train)).first()
    te = regression_metrics(model.transform(test)).first()
    coefs = [("intercept", float(model.intercept))] + [(c, float(v)) for c, v in zip(FEATURES, model.coefficients)]
    rows = coefs + [("train_rmse", tr["rmse"]), ("train_r2", tr["r2"]), ("test_rmse", te["rmse"]),
                    ("test_r2", te["r2"])]
    data.unpersist()
    return spark.createDataFrame(rows, "name string, value double")


def payment_regularization_sweep(spark: SparkSession, root: str, iterations: int = 100) -> DataFrame:
    """Training RMSE and R^2 for seven L2 strengths, then five mixes at strength 0.5.

    All eleven fits come from one aggregate of the training moments.
    """
    data = _vectors(imputed_split(spark, root), scaled=True)
    train = data.where(F.col("split") == "train").withColumn("_all", F.lit(0))
    mom = moments_by(train, FEATURES, "label", "_all").get(0)
    points = [(s, 0.0) for s in STRENGTHS] + [(0.5, m) for m in MIXES if m != 0.0]
    rows = []
    for s, m in points:
        if mom is None:
            rows.append((s, m, None, None))
            continue
        b, beta = fit_from_moments(mom, s, m, iterations)
        sse = max(sse_from_moments(mom, b, beta), 0.0)
        sst = mom.syy - mom.sy * mom.sy / mom.n
        rows.append((s, m, float(np.sqrt(sse / mom.n)), None if sst <= 0 else float(1.0 - sse / sst)))
    return spark.createDataFrame(rows, "strength double, mix double, train_rmse double, train_r2 double")


def with_folds(df: DataFrame, folds: int, seed: int = 5, key: str = "order_id") -> DataFrame:
    """Fold 0..folds-1 by key hash, independent of partitioning."""
    return df.withColumn("fold", (hash32(seed, F.col(key)) % folds).cast("int"))


def cross_validate_linear(train: DataFrame, folds: int = 5):
    """Best (strength, mix, iterations) by mean held-out RMSE over folds of the training rows.

    One aggregate computes the normal-equation moments of each fold; every
    grid point is then fitted and scored from those moments, so the data is
    read once for all 245 x ``folds`` fits.  Ties go to the earlier grid
    point.  Returns (strength, mix, iterations, cv_rmse, intercept, coefficients)
    of the point refitted on all training rows.
    """
    points = [(s, m, it) for s in STRENGTHS for m in MIXES for it in ITERATIONS]
    per_fold = moments_by(with_folds(train, folds), FEATURES, "label", "fold")
    metrics = cross_validate_from_moments(per_fold, points)
    best = min(range(len(points)), key=lambda i: (metrics[i], i))
    s, m, it = points[best]
    total = None
    for mom in per_fold.values():
        total = mom if total is None else total + mom
    b, beta = fit_from_moments(total, s, m, it)
    return s, m, it, float(metrics[best]), b, beta


def payment_linear_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Penalty strength, mix and iterations chosen by 5-fold CV on training rows; test RMSE of the refit."""
    data = _vectors(imputed_split(spark, root), scaled=True).cache()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    s, m, it, cv_rmse, b, beta = cross_validate_linear(train)
    test_rmse = regression_metrics(test.withColumn("prediction", prediction(FEATURES, b, beta))).first()["rmse"]
    data.unpersist()
    return spark.createDataFrame([(s, m, it, cv_rmse, test_rmse)],
                                 "strength double, mix double, iterations int, cv_rmse double, test_rmse double")


def payment_forecast(spark: SparkSession, root: str, out_dir: str | None = None,
                     sample_rows: int = 200) -> DataFrame:
    """Test RMSE of ridge, lasso, CV-tuned linear, tree, forest and boosted regressors.

    Trees see quarter as categorical (an indexer fitted on training rows).
    Side outputs below ``out_dir``: the tuned linear point, and a bounded,
    reproducible sample of label against prediction per model (the
    ``sample_rows`` test orders with the smallest key hash).
    """
    path = out_dir or output_path(spark, "payment_forecast")
    rows = split_payment_features(spark, root)
    data = _vectors(rows, scaled=True).cache()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    s, m, it, cv_rmse, b, beta = cross_validate_linear(train)
    spark.createDataFrame([(s, m, it, cv_rmse)], "strength double, mix double, iterations int, cv_rmse double") \
        .write.mode("overwrite").parquet(f"{path}/tuned_linear")
    indexer = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=4, handleInvalid="keep")
    models = {
        "ridge": LinearRegression(regParam=1.0, elasticNetParam=0.0, maxIter=5, solver="l-bfgs").fit(train),
        "lasso": LinearRegression(regParam=0.3, elasticNetParam=1.0, maxIter=5, solver="l-bfgs").fit(train),
        "tree": Pipeline(stages=[indexer, DecisionTreeRegressor(featuresCol="indexed", maxDepth=5, seed=42)]).fit(train),
        "forest": Pipeline(stages=[indexer, RandomForestRegressor(featuresCol="indexed", numTrees=20, seed=42)]).fit(train),
        "boosted": Pipeline(stages=[indexer, GBTRegressor(featuresCol="indexed", maxIter=10, seed=42)]).fit(train),
    }
    preds = test.select(F.lit("tuned_linear").alias("model"), "order_id", "label",
                        prediction(FEATURES, b, beta).alias("prediction"))
    for name, model in models.items():
        p = model.transform(test).select(F.lit(name).alias("model"), "order_id", "label", "prediction")
        preds = preds.unionByName(p)
    preds = preds.cache()
    keyed = preds.withColumn("_h", hash32(1, F.col("order_id")))
    sample = top_k_per_group(keyed, ["model"], [F.col("_h"), F.col("order_id")], sample_rows,
                             rank_col="_r", salt_on="order_id").drop("_h", "_r")
    sample.write.mode("overwrite").parquet(f"{path}/label_vs_prediction_sample")
    err = F.col("label") - F.col("prediction")
    out = preds.groupBy("model").agg(F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(err * err)).alias("rmse"))
    result = spark.createDataFrame(out.collect(), "model string, n_test long, rmse double")
    preds.unpersist()
    data.unpersist()
    return result


# ---------------------------------------------------------------- lateness rule

def late_delivery_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Log loss of the rule "late delivery means an unhappy review" (p = 0.8 if late, else 0.15).

    One example per review row: the review table holds no repeated rows.
    """
    orders = distinct_orders(read_table(spark, root, "shop_orders").select(
        "order_id", "order_customer_delivery_date", "order_estimated_delivery_date")).where(
        F.col("order_customer_delivery_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
    reviews = (read_table(spark, root, "order_reviews").select("review_id", "order_id", "survey_score")
               .where(F.col("survey_score").isin(*VALID_SCORES)))
    joined = orders.join(reviews, "order_id")
    late = parse_ts("order_customer_delivery_date") > parse_ts("order_estimated_delivery_date")
    rows = joined.select((F.col("survey_score").cast("int") <= 2).cast("double").alias("label"),
                         F.when(late, 0.8).otherwise(0.15).alias("p"))
    return binary_log_loss(rows)


LATE_DELIVERY_LOG_LOSS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_customer_delivery_date AS d, order_estimated_delivery_date AS e
           FROM shop_orders WHERE order_customer_delivery_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
r AS (SELECT DISTINCT review_id, order_id, survey_score FROM order_reviews WHERE survey_score IN ('0','1','2','3','4','5')),
x AS (SELECT CASE WHEN CAST(survey_score AS INTEGER) <= 2 THEN 1.0 ELSE 0.0 END AS y,
             CASE WHEN {DUCK_TS.format(c='d')} > {DUCK_TS.format(c='e')} THEN 0.8 ELSE 0.15 END AS p
      FROM o JOIN r USING (order_id))
SELECT count(*)::BIGINT AS n, -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS log_loss FROM x
"""
