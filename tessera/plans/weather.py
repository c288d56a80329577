"""Weather-sensor jobs: reproducible splits, z-scoring, regime clustering and a rain-tomorrow tree."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import split_label, unit_hash
from tessera.functions.scalar import parse_ts
from tessera.ml.features import assemble, fit_zscore, impute_median
from tessera.ml.metrics import wsse_by_split
from tessera.ml.models import fit_kmeans, fit_tree_classifier
from tessera.ml.pruning import DeepTree, right_predictions
from tessera.operators.profile import split_moments
from tessera.plans.marketplace_tables import duck_unit_hash
from tessera.session import output_path
from tessera.sources.tables import WEATHER_READINGS, read_table

READINGS = list(WEATHER_READINGS)
# Daily means used by the rain-tomorrow tree.
DAILY_MEANS = ("air_pressure", "air_temp", "avg_wind_direction", "avg_wind_speed", "max_wind_speed",
               "relative_humidity")


def split_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings once per rowID, complete rows only, split 80/20 by the '30:' key hash."""
    rows = read_table(spark, root, "weather_minutes").dropDuplicates(["rowID"]).dropna(how="any", subset=READINGS)
    u = unit_hash(30, F.col("rowID").cast("string"))
    return rows.withColumn("split", split_label(u, [("train", 0.8)], "test"))


_SPLIT_SQL = f"""
WITH w AS (SELECT * FROM (SELECT DISTINCT * FROM weather_minutes)
           WHERE {' AND '.join(f'{c} IS NOT NULL' for c in READINGS)}),
s AS (SELECT *, CASE WHEN {duck_unit_hash(30, 'rowID::VARCHAR')} < 0.8 THEN 'train' ELSE 'test' END AS split FROM w)
"""


def weather_split_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample sd of each reading in the training and test splits (unscaled)."""
    return split_moments(split_readings(spark, root), "split", READINGS)


WEATHER_SPLIT_MOMENTS_SQL = _SPLIT_SQL + "\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS feature, count({c})::BIGINT AS n, avg({c}) AS mean, stddev_samp({c}) AS sd FROM s GROUP BY split"
    for c in READINGS)


def complete_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every minute once, with missing readings filled by the column's median, so that clustering loses none."""
    return impute_median(read_table(spark, root, "weather_minutes").dropDuplicates(["rowID"]), READINGS)


COMPLETE_WEATHER_READINGS_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM weather_minutes),
m AS (SELECT {', '.join(f'quantile_disc({c}, 0.5) FILTER (NOT isnan({c})) AS m_{c}' for c in READINGS)} FROM w)
SELECT rowID, hpwren_timestamp, {', '.join(f'CASE WHEN {c} IS NULL OR isnan({c}) THEN m_{c} ELSE {c} END AS {c}' for c in READINGS)}
FROM w, m
"""


def zscored(spark: SparkSession, root: str) -> DataFrame:
    rows = split_readings(spark, root)
    scaling = fit_zscore(rows.where(F.col("split") == "train"), READINGS)
    return scaling.apply(rows).select("rowID", "split", *READINGS)


def zscore_weather(spark: SparkSession, root: str) -> DataFrame:
    """Readings centred and scaled by the training mean and population sd."""
    return zscored(spark, root)


ZSCORE_WEATHER_SQL = _SPLIT_SQL + f"""
, m AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in READINGS)} FROM s WHERE split = 'train')
SELECT rowID, split, {', '.join(f'CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}' for c in READINGS)}
FROM s, m
"""


def weather_wsse_fixed_centres(spark: SparkSession, root: str) -> DataFrame:
    """WSSE per split of z-scored rows against nine stand-in centres (training means per rowID mod 9)."""
    z = zscored(spark, root).cache()
    centres = (z.where(F.col("split") == "train").groupBy((F.col("rowID") % 9).alias("g"))
               .agg(*[F.avg(c).alias(c) for c in READINGS]).orderBy("g").collect())
    out = wsse_by_split(z, READINGS, [[r[c] for c in READINGS] for r in centres])
    return out


def sensor_clustering(spark: SparkSession, root: str, k: int = 9, seed: int = 30,
                      out_dir: str | None = None) -> DataFrame:
    """Cluster z-scored readings into k regimes; WSSE per split against the fitted centres.

    Side outputs below ``out_dir``: mean and sample sd per reading and split,
    and the k centres in scaled units.
    """
    path = out_dir or output_path(spark, "sensor_clustering")
    rows = split_readings(spark, root)
    split_moments(rows, "split", READINGS).write.mode("overwrite").parquet(f"{path}/split_moments")
    z = zscored(spark, root)
    vectors = assemble(z, READINGS).cache()
    model = fit_kmeans(vectors.where(F.col("split") == "train"), k, seed)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster int, centre array<double>") \
        .write.mode("overwrite").parquet(f"{path}/centres")
    result = wsse_by_split(vectors, READINGS, centres)
    vectors.unpersist()
    return result


# ---------------------------------------------------------------- rain tomorrow

def daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """One row per date with the next date's rain (the leak) and the rain-tomorrow label.

    Daily aggregates first, then one self-join of the (small) daily table on
    date = previous date + 1; dates without a next date drop out.
    """
    rows = read_table(spark, root, "weather_minutes").dropDuplicates(["rowID"])
    day = F.to_date(parse_ts("hpwren_timestamp")).alias("date")
    daily = rows.groupBy(day).agg(*[F.avg(c).alias(c) for c in DAILY_MEANS],
                                  F.sum("rain_accumulation").alias("rain_total")).where(F.col("date").isNotNull())
    nxt = daily.select(F.date_sub("date", 1).alias("date"), F.col("rain_total").alias("risk_mm"))
    joined = daily.join(nxt, "date")
    return joined.select(
        "date", *DAILY_MEANS,
        F.when(F.col("rain_total") > 0, 1.0).otherwise(0.0).alias("rain_today"),
        "risk_mm",
        F.when(F.col("risk_mm") > 0, 1.0).otherwise(0.0).alias("label"),
    ).withColumn("split", split_label(unit_hash(123, F.date_format("date", "yyyy-MM-dd")), [("train", 0.6)], "test"))


RAIN_FEATURES = (*DAILY_MEANS, "rain_today")


def _rain_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Feature vectors of all dates; a missing daily mean is filled with the mean over the training dates."""
    daily = daily_weather(spark, root).drop("risk_mm")
    means = daily.where(F.col("split") == "train").agg(*[F.avg(c).alias(c) for c in DAILY_MEANS]).first().asDict()
    return assemble(daily.fillna({c: m if m is not None else 0.0 for c, m in means.items()}), RAIN_FEATURES)


def rain_tomorrow_tree(spark: SparkSession, root: str) -> DataFrame:
    """Unpruned gini tree predicting rain tomorrow, the leaking next-day amount removed."""
    data = _rain_vectors(spark, root).cache()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    model = fit_tree_classifier(train)
    ev = MulticlassClassificationEvaluator(metricName="accuracy")
    n_train, n_test = train.count(), test.count()
    acc_train = ev.evaluate(model.transform(train)) if n_train else None
    acc_test = ev.evaluate(model.transform(test)) if n_test else None
    data.unpersist()
    return spark.createDataFrame([(n_train, n_test, acc_train, acc_test, model.depth)],
                                 "n_train long, n_test long, train_accuracy double, test_accuracy double, depth int")


def stratified_folds(df: DataFrame, label: str, folds: int, seed: int, key: str) -> DataFrame:
    """Fold number per row: within each label, rows ordered by key hash are dealt round-robin.

    The window is partitioned by the label of a daily table (one row per
    date), so its size is bounded by the number of dates.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(label).orderBy(unit_hash(seed, F.col(key).cast("string")), F.col(key))
    return df.withColumn("fold", ((F.row_number().over(w) - 1) % folds).cast("int"))


def rain_tomorrow_tree_tuning(spark: SparkSession, root: str, folds: int = 10) -> DataFrame:
    """Grid search over depth 1-9, minimum rows to split a node 2-9 and impurity with stratified 10-fold CV.

    One tree of the largest depth is fitted per fold and impurity, and every other point is
    that tree cut back. The best point has the highest mean accuracy over the folds, ties to the smaller depth, then
    the smaller split size, then gini; it is refitted on all training rows.
    """
    data = _rain_vectors(spark, root).cache()
    train = stratified_folds(data.where(F.col("split") == "train"), "label", folds, 7, "date").cache()
    limits = [(depth, min_split) for depth in range(1, 10) for min_split in range(2, 10)]

    def deep_tree(rows: DataFrame, impurity: str) -> DeepTree:
        return DeepTree.of(fit_tree_classifier(rows, depth=9, impurity=impurity), rows)

    def shares(task: tuple[int, str]) -> tuple[str, list[float]] | None:
        fold, impurity = task
        rest, held_out = train.where(F.col("fold") != fold), train.where(F.col("fold") == fold)
        if rest.isEmpty() or held_out.isEmpty():
            return None
        n, right = right_predictions(held_out, deep_tree(rest, impurity), limits)
        return impurity, [r / n for r in right]

    with ThreadPoolExecutor(max_workers=8) as pool:
        scores = [score for score in pool.map(shares, [(fold, impurity) for fold in range(folds) for impurity in ("gini", "entropy")]) if score]
    points = {(*limit, impurity): fmean(row[i] for name, row in scores if name == impurity)
              for i, limit in enumerate(limits) for impurity in ("gini", "entropy")} if scores else {}
    result = []
    if points:
        best = max(points, key=points.get)  # the first of equal ones
        depth, min_split, impurity = best
        n, right = right_predictions(data.where(F.col("split") == "test"), deep_tree(train, impurity), [(depth, min_split)])
        result = [(*best, points[best], right[0] / n if n else None)]
    train.unpersist()
    data.unpersist()
    return spark.createDataFrame(result, "best_depth int, best_min_split int, best_impurity string, cv_accuracy double, test_accuracy double")


WEATHER_WSSE_FIXED_CENTRES_SQL = ZSCORE_WEATHER_SQL.replace("SELECT rowID, split,", "SELECT rowID, split, rowID % 9 AS g,", 1)
WEATHER_WSSE_FIXED_CENTRES_SQL = f"""
WITH z AS ({WEATHER_WSSE_FIXED_CENTRES_SQL}),
c AS (SELECT g, {', '.join(f'avg({c}) AS c_{c}' for c in READINGS)} FROM z WHERE split = 'train' GROUP BY g),
d AS (SELECT z.rowID, z.split, min({' + '.join(f'(z.{c} - c.c_{c}) * (z.{c} - c.c_{c})' for c in READINGS)}) AS dist
      FROM z CROSS JOIN c GROUP BY z.rowID, z.split)
SELECT split, count(*)::BIGINT AS rows, sum(dist) AS wsse FROM d GROUP BY split
"""
