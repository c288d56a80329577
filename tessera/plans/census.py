"""Census wage jobs: outlier trimming, wage bands, leak detection, rule baselines and a
boosted wage-band classifier with export, tuning, scoring and model persistence.
"""

from __future__ import annotations

import random

from pyspark.ml.classification import OneVsRestModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import split_label, unit_hash
from tessera.ml.boosting import fit_boosted_settings
from tessera.ml.features import assemble, band_of, equal_width_edges, equal_width_labels
from tessera.ml.metrics import accuracy, classification_report, confusion_matrix
from tessera.ml.models import fit_boosted_one_vs_rest
from tessera.operators.cleaning import trim_outliers
from tessera.operators.profile import target_correlation
from tessera.plans.marketplace_tables import duck_unit_hash
from tessera.session import output_path
from tessera.sources.sinks import export_training_sets
from tessera.sources.tables import read_table

# Census features used to predict the wage band (total earnings PERNP is left out: it copies the target).
WAGE_FEATURES = ("AGEP", "COW", "JWMNP", "JWTR", "MAR", "NWAV", "NWLA", "NWLK", "NWAB", "SCHL", "WKW")
# Features screened for correlation with wages, total earnings included.
SCREENED_FEATURES = ("AGEP", "COW", "JWMNP", "JWTR", "MAR", "PERNP", "NWAV", "NWLA", "NWLK", "NWAB", "SCHL", "WKW")
BANDS = (0, 1, 2, 3, 4)


def trim_wage_outliers(spark: SparkSession, root: str) -> DataFrame:
    """People whose wage lies strictly below mean + 3 sample sd (upper side only; NULL wages dropped)."""
    people = read_table(spark, root, "person_records").select("person_id", "WAGP")
    return trim_outliers(people, "WAGP", 3.0)


TRIM_WAGE_OUTLIERS_SQL = """
SELECT person_id, WAGP FROM person_records
WHERE WAGP < (SELECT avg(WAGP) + 3 * stddev_samp(WAGP) FROM person_records)
"""


def wage_bands(spark: SparkSession, root: str) -> DataFrame:
    """Five equal-width wage bands over min..max, right-closed with the minimum in band 0."""
    people = read_table(spark, root, "person_records").select("person_id", "WAGP").where(F.col("WAGP").isNotNull())
    return equal_width_labels(people, "WAGP", 5, out="band")


def _duck_band(x: str, lo: str, w: str) -> str:
    return " + ".join(f"CASE WHEN {x} > {lo} + {i} * {w} THEN 1 ELSE 0 END" for i in range(1, 5))


WAGE_BANDS_SQL = f"""
WITH p AS (SELECT person_id, WAGP FROM person_records WHERE WAGP IS NOT NULL),
b AS (SELECT min(WAGP) AS lo, max(WAGP) AS hi, (max(WAGP) - min(WAGP)) / 5 AS w FROM p)
SELECT person_id, WAGP, (CASE WHEN lo = hi THEN 0 ELSE {_duck_band('WAGP', 'lo', 'w')} END)::INTEGER AS band
FROM p, b
"""


def wage_target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of each census feature with wages; |r| >= 0.9 flags a leaking feature."""
    return target_correlation(read_table(spark, root, "person_records"), "WAGP", SCREENED_FEATURES, 0.9)


def _corr_sql() -> str:
    from tessera.plans.marketplace_profiles import duck_pearson
    parts = [f"SELECT '{c}' AS feature, count(CASE WHEN {c} IS NOT NULL AND WAGP IS NOT NULL THEN 1 END)::BIGINT AS n, "
             f"{duck_pearson(c, 'WAGP')} AS r FROM person_records" for c in SCREENED_FEATURES]
    return f"SELECT feature, n, r, coalesce(abs(r) >= 0.9, false) AS leaks FROM ({' UNION ALL '.join(parts)})"


WAGE_TARGET_CORRELATION_SQL = _corr_sql()


# ---------------------------------------------------------------- fixed earnings rule

def earnings_rule(spark: SparkSession, root: str) -> DataFrame:
    """Label = wage band, prediction = band of total earnings, with edges from the wages' range."""
    people = read_table(spark, root, "person_records").select("person_id", "WAGP", "PERNP").where(
        F.col("WAGP").isNotNull() & F.col("PERNP").isNotNull())
    row = people.agg(F.min("WAGP").alias("lo"), F.max("WAGP").alias("hi")).first()
    if row["lo"] is None:
        return people.select("person_id", F.lit(0).alias("label"), F.lit(0).alias("prediction"))
    edges = equal_width_edges(row["lo"], row["hi"], 5)
    return people.select("person_id", band_of(F.col("WAGP"), edges).alias("label"),
                         band_of(F.col("PERNP"), edges).alias("prediction"))


def wage_rule_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of predicting the wage band from the band of total earnings."""
    return accuracy(earnings_rule(spark, root))


def wage_rule_confusion(spark: SparkSession, root: str) -> DataFrame:
    """5 x 5 confusion matrix of the earnings rule, zero cells included."""
    return confusion_matrix(earnings_rule(spark, root), BANDS)


def wage_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-band precision, recall, F1 and support of the earnings rule, with macro and weighted means."""
    return classification_report(confusion_matrix(earnings_rule(spark, root), BANDS))


_RULE_SQL = f"""
WITH p AS (SELECT person_id, WAGP, PERNP FROM person_records WHERE WAGP IS NOT NULL AND PERNP IS NOT NULL),
b AS (SELECT min(WAGP) AS lo, (max(WAGP) - min(WAGP)) / 5 AS w FROM p),
r AS (SELECT ({_duck_band('WAGP', 'lo', 'w')})::INTEGER AS label, ({_duck_band('PERNP', 'lo', 'w')})::INTEGER AS prediction
      FROM p, b)
"""

WAGE_RULE_ACCURACY_SQL = _RULE_SQL + """
SELECT count(*)::BIGINT AS n, count(CASE WHEN label = prediction THEN 1 END)::BIGINT AS correct,
       count(CASE WHEN label = prediction THEN 1 END) / count(*) AS accuracy FROM r
"""

WAGE_RULE_CONFUSION_SQL = _RULE_SQL + """
, g AS (SELECT a.range::INTEGER AS label, b.range::INTEGER AS prediction FROM range(5) a, range(5) b)
SELECT g.label, g.prediction, count(r.label)::BIGINT AS count
FROM g LEFT JOIN r ON g.label = r.label AND g.prediction = r.prediction GROUP BY 1, 2
"""

WAGE_RULE_REPORT_SQL = _RULE_SQL + """
, c AS (SELECT range::INTEGER AS c FROM range(5)),
s AS (SELECT c.c, (SELECT count(*) FROM r WHERE r.label = c.c) AS support,
             (SELECT count(*) FROM r WHERE r.prediction = c.c) AS predicted,
             (SELECT count(*) FROM r WHERE r.label = c.c AND r.prediction = c.c) AS tp FROM c),
m AS (SELECT c, support, coalesce(tp / nullif(predicted, 0), 0) AS precision,
             coalesce(tp / nullif(support, 0), 0) AS recall FROM s),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m)
SELECT c::VARCHAR AS label, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0),
                 coalesce(sum(recall * support) / nullif(sum(support), 0), 0),
                 coalesce(sum(f1 * support) / nullif(sum(support), 0), 0), sum(support)::BIGINT FROM f
"""


# ---------------------------------------------------------------- boosted wage-band classifier

def prepared_people(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, labelled and split census rows.

    In order: drop PERNP; keep WAGP < mean + 3 sd; drop rows with any NULL;
    band = 5 equal-width right-closed bands of WAGP; split by the key hash:
    validation below 0.2, test below 0.28, train otherwise.
    """
    people = read_table(spark, root, "person_records").drop("PERNP")
    trimmed = trim_outliers(people, "WAGP", 3.0).dropna(how="any")
    labelled = equal_width_labels(trimmed, "WAGP", 5, out="band")
    u = unit_hash(42, F.col("person_id").cast("string"))
    return labelled.withColumn("split", split_label(u, [("validation", 0.2), ("test", 0.28)], "train"))


_PREPARED_SQL = f"""
WITH t AS (SELECT * EXCLUDE (PERNP) FROM person_records
           WHERE WAGP < (SELECT avg(WAGP) + 3 * stddev_samp(WAGP) FROM person_records)),
c AS (SELECT * FROM t WHERE COLUMNS(*) IS NOT NULL),
b AS (SELECT min(WAGP) AS lo, max(WAGP) AS hi, (max(WAGP) - min(WAGP)) / 5 AS w FROM c),
prepared AS (SELECT c.*, (CASE WHEN lo = hi THEN 0 ELSE {_duck_band('WAGP', 'lo', 'w')} END)::INTEGER AS band,
                    CASE WHEN {duck_unit_hash(42, 'person_id::VARCHAR')} < 0.2 THEN 'validation'
                         WHEN {duck_unit_hash(42, 'person_id::VARCHAR')} < 0.28 THEN 'test' ELSE 'train' END AS split
             FROM c, b)
"""


def export_wage_training_sets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the train, validation and test sets as headerless CSV, band first, plus unlabelled scoring input.

    Returns rows and columns per split, read back from the written files.
    """
    path = out_dir or output_path(spark, "wage_training_sets")
    prepared = prepared_people(spark, root)
    written = export_training_sets(prepared, "band", WAGE_FEATURES, path, split_col="split", scoring_split="test")
    back = spark.read.csv(written["labelled"], header=False, inferSchema=False)
    n_cols = len([c for c in back.columns if c != "split"])
    return back.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).select(
        "split", "rows", F.lit(n_cols).cast("int").alias("columns"))


EXPORT_WAGE_TRAINING_SETS_SQL = _PREPARED_SQL + """
SELECT split, count(*)::BIGINT AS rows, 12::INTEGER AS columns FROM prepared GROUP BY split
"""


def _labelled_vectors(spark: SparkSession, root: str) -> DataFrame:
    prepared = prepared_people(spark, root)
    return assemble(prepared, WAGE_FEATURES).withColumn("label", F.col("band").cast("double")).withColumn(
        "is_validation", F.col("split") == "validation")


def fit_wage_model(data: DataFrame, depth: int = 2, min_child_weight: int = 1, rounds: int = 100) -> OneVsRestModel:
    """Boosted one-vs-rest wage-band model on training rows, monitored on validation rows."""
    fit_rows = data.where(F.col("split").isin("train", "validation"))
    return fit_boosted_one_vs_rest(fit_rows, BANDS, depth=depth, rounds=rounds, min_instances=min_child_weight,
                                   validation="is_validation")


def score_people(model: OneVsRestModel, rows: DataFrame, out: str = "prediction") -> DataFrame:
    """Predict bands, keeping each person's key (never matching by position)."""
    return model.transform(rows).select("person_id", F.col("band"), F.col("prediction").cast("int").alias(out))


def wage_band_classification(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean, band, split, export, train, save, score and report the wage-band classifier.

    Side outputs below ``out_dir``: the exported CSV sets, the saved model,
    the scored test rows, the test accuracy and confusion matrix.  Returns
    the per-band report on test rows.
    """
    path = out_dir or output_path(spark, "wage_band_classification")
    data = _labelled_vectors(spark, root).cache()
    export_training_sets(data, "band", WAGE_FEATURES, f"{path}/sets", split_col="split", scoring_split="test")
    model = fit_wage_model(data)
    model.write().overwrite().save(f"{path}/model")
    scored = score_people(model, data.where(F.col("split") == "test"))
    scored.write.mode("overwrite").parquet(f"{path}/scored_test")
    scored = spark.read.parquet(f"{path}/scored_test")
    pairs = scored.select(F.col("band").alias("label"), "prediction")
    accuracy(pairs).write.mode("overwrite").parquet(f"{path}/test_accuracy")
    conf = confusion_matrix(pairs, BANDS)
    conf.write.mode("overwrite").parquet(f"{path}/test_confusion")
    report = classification_report(spark.read.parquet(f"{path}/test_confusion"))
    data.unpersist()
    return report


def wage_band_random_search(spark: SparkSession, root: str, trials: int = 5, seed: int = 42) -> DataFrame:
    """Seeded random search over tree depth and minimum child weight (each 1..10).

    Each trial fits the boosted wage-band model on training rows with early
    stopping on validation rows and scores the validation error; the best
    trial has the smallest error, ties to the earlier trial.  All trials are
    fitted in the same passes over the rows.
    """
    rng = random.Random(seed)
    draws = [(rng.randint(1, 10), rng.randint(1, 10)) for _ in range(trials)]
    data = prepared_people(spark, root).where(F.col("split").isin("train", "validation")).select(
        *WAGE_FEATURES, "band", (F.col("split") == "validation").alias("is_validation")).cache()
    models = fit_boosted_settings(data, WAGE_FEATURES, "band", BANDS, draws, validation="is_validation")
    scored = models.transform(data.where("is_validation"), "band").cache()
    results = []
    for i, (depth, mcw) in enumerate(draws):
        acc = accuracy(scored, prediction=f"prediction_{i}").first()["accuracy"]
        results.append((i + 1, depth, mcw, None if acc is None else 1.0 - acc))
    scored.unpersist()
    data.unpersist()
    finite = [(e, t) for t, _, _, e in results if e is not None]
    best = min(finite)[1] if finite else None
    rows = [(t, d, m, e, t == best) for t, d, m, e in results]
    return spark.createDataFrame(rows, "trial int, max_depth int, min_child_weight int, validation_error double, "
                                       "best boolean")


def score_wage_bands(spark: SparkSession, root: str) -> DataFrame:
    """Score held-out census records with the trained wage-band model: person_id, band, prediction."""
    data = _labelled_vectors(spark, root)
    model = fit_wage_model(data)
    return score_people(model, data.where(F.col("split") == "test"))


def reload_wage_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score test rows with the model in memory and after a save/load round trip: person_id, before, after."""
    path = out_dir or output_path(spark, "wage_model")
    data = _labelled_vectors(spark, root)
    model = fit_wage_model(data)
    test = data.where(F.col("split") == "test")
    before = score_people(model, test, "before").drop("band")
    model.write().overwrite().save(path)
    loaded = OneVsRestModel.load(path)
    after = score_people(loaded, test, "after").drop("band")
    return before.join(after, "person_id")
