"""Classifiers on feature vectors: a dense network on extracted image-like features and a
three-class boosted-tree model on short vectors, each reporting quality per split.

The stored ``label`` of the embeddings carries no signal, so both jobs derive
their labels from the vectors themselves (see each function).
"""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import split_label, unit_hash
from tessera.ml.metrics import clipped
from tessera.ml.models import fit_boosted_one_vs_rest, fit_dense_classifier, positive_probability
from tessera.session import output_path
from tessera.sources.tables import read_table

SPLITS = [("train", 0.6), ("validation", 0.8)]


def complete_vectors(emb: DataFrame, width: int) -> DataFrame:
    """Rows whose embedding holds at least ``width`` values, none of them NULL or NaN."""
    e = F.col("embedding")
    return emb.where(e.isNotNull() & (F.size(e) >= width)
                     & F.forall(F.slice(e, 1, width), lambda x: x.isNotNull() & ~F.isnan(x)))


def _split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_label(unit_hash(42, F.col("vec_id").cast("string")), SPLITS, "test"))


def dense_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """All 64 embedding values as features; label 1 when value 0 exceeds value 1; split 60/20/20.

    Rows without a complete vector are left out.
    """
    emb = complete_vectors(read_table(spark, root, "embeddings"), 64)
    e = F.col("embedding")
    rows = emb.select("vec_id", array_to_vector(F.transform(e, lambda x: x.cast("double"))).alias("features"),
                      F.when(F.get(e, 0) > F.get(e, 1), 1.0).otherwise(0.0).alias("label"))
    return _split(rows)


def split_quality(scored: DataFrame) -> DataFrame:
    """Per split: n, mean binary log loss (probabilities clipped to [1e-7, 1-1e-7]) and accuracy."""
    with_p = positive_probability(scored)
    y, p = F.col("label"), clipped(F.col("p"))
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return with_p.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def extracted_feature_classifier(spark: SparkSession, root: str, epochs: int = 50, hidden: int = 256,
                                 out_dir: str | None = None, resume_from: str | None = None) -> DataFrame:
    """Dense network (one hidden layer) on the feature vectors; log loss and accuracy per split.

    With ``resume_from`` (a saved model folder) training starts from those
    weights and continues for ``epochs`` more passes.  The fitted model is
    saved below ``out_dir`` so a later run can resume from it.
    """
    path = out_dir or output_path(spark, "extracted_feature_classifier")
    data = dense_feature_rows(spark, root).cache()
    init = None
    if resume_from:
        init = MultilayerPerceptronClassificationModel.load(resume_from).weights
    model = fit_dense_classifier(data.where(F.col("split") == "train"), 64, hidden, epochs, initial_weights=init)
    model.write().overwrite().save(f"{path}/model")
    result = spark.createDataFrame(split_quality(model.transform(data)).collect(),
                                   "split string, n long, log_loss double, accuracy double")
    data.unpersist()
    return result


def short_vector_rows(spark: SparkSession, root: str) -> DataFrame:
    """First 8 embedding values as features; label = position of the largest of the first three.

    Rows without 8 complete values are left out.
    """
    emb = complete_vectors(read_table(spark, root, "embeddings"), 8)
    e = F.col("embedding")
    a, b, c = F.get(e, 0), F.get(e, 1), F.get(e, 2)
    label = F.when((a >= b) & (a >= c), 0.0).when(b >= c, 1.0).otherwise(2.0)
    rows = emb.select("vec_id", array_to_vector(F.transform(F.slice(e, 1, 8), lambda x: x.cast("double"))).alias(
        "features"), label.alias("label"))
    return _split(rows).withColumn("is_validation", F.col("split") == "validation")


def embedding_class_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Three-class boosted trees (depth 10, 10 rounds); accuracy per split.

    All rounds are kept: the validation rows are only reported on.
    """
    data = short_vector_rows(spark, root).cache()
    model = fit_boosted_one_vs_rest(data.where(F.col("split") == "train"), (0, 1, 2), depth=10, rounds=10)
    scored = model.transform(data)
    out = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    result = spark.createDataFrame(out.collect(), "split string, n long, accuracy double")
    data.unpersist()
    return result
