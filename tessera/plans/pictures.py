"""Jobs over the ``images`` table: PNG files with a ``split/class/file`` path.

Pictures stay in tables from end to end; no task reads or writes a file of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.images import pipeline
from tessera.images.png import decode_pngs
from tessera.ml.dense import fit_dense_in_blocks
from tessera.ml.metrics import binary_log_loss
from tessera.ml.models import positive_probability
from tessera.session import output_path

SIDE = 150


def decoded_images(spark: SparkSession, root: str) -> DataFrame:
    """The images table, decoded."""
    return decoded(spark.read.parquet(f"{root}/images.parquet"))


def decoded(files: DataFrame) -> DataFrame:
    """Picture files (path, content) in the form of ``scan_labelled_images``: labels from the path, pixels as BGR bytes.

    Content that is no readable PNG is left out.
    """

    def decode(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for path, pixels in zip(chunk["path"].to_pylist(), decode_pngs(chunk["content"].to_pylist())):
            if pixels is not None:
                colour = pixels[:, :, :3] if pixels.shape[2] >= 3 else pixels[:, :, :1]
                rows.append((path, *colour.shape, colour[:, :, ::-1].tobytes()))
        columns = zip(*rows) if rows else [()] * 5
        yield pa.record_batch([pa.array(list(c), kind) for c, kind in zip(columns, (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
                              ["path", "height", "width", "channels", "data"])

    pixels = pipeline.map_chunks(files.select("path", "content"), decode, "path string, height int, width int, channels int, data binary")
    return pixels.select(
        "path", F.split_part("path", F.lit("/"), F.lit(1)).alias("split"), F.split_part("path", F.lit("/"), F.lit(2)).alias("label"),
        "height", "width", "channels", "data")


def labelled_images(spark: SparkSession, root: str) -> DataFrame:
    """Split, class and size of every picture."""
    return decoded_images(spark, root).withColumn("bytes", F.length("data")).drop("data")


def _summary(prepared: DataFrame) -> DataFrame:
    return prepared.select("path", "split", "label", "copy", "height", "width", "channels", F.size("pixels").alias("values"),
                           F.aggregate("pixels", F.lit(0.0), lambda total, value: total + value).alias("pixel_sum"))


def prepared_images(spark: SparkSession, root: str) -> DataFrame:
    """Every picture at 150 by 150 with pixels from 0 to 1, summed up per picture."""
    return _summary(pipeline.prepare_images(decoded_images(spark, root), (SIDE, SIDE)))


def augmented_images(spark: SparkSession, root: str) -> DataFrame:
    """Two randomly sheared, zoomed and flipped copies of every training picture, summed up per copy."""
    return _summary(pipeline.augment_images(pipeline.prepare_images(decoded_images(spark, root), (SIDE, SIDE)), copies=2, seed=42))


def fit_picture_classifier(features: DataFrame, hidden: int = 256, passes: int = 50, seed: int = 42) -> PipelineModel:
    """Scale the features, then a classifier with one hidden layer; needs features (array) and a 0/1 label."""
    rows = with_vector(features)
    scaler = StandardScaler(inputCol="vector", outputCol="scaled", withMean=True).fit(rows)
    return PipelineModel([scaler, fit_dense_in_blocks(scaler.transform(rows), hidden, passes, seed, features="scaled")])


def with_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("vector", array_to_vector("features"))


def picture_classification(spark: SparkSession, root: str, out_dir: str | None = None, copies: int = 2) -> DataFrame:
    """The class of every test picture, from a classifier on the features of a frozen network.

    It learns from the training pictures and changed copies of them. Features, model, and log loss and accuracy on training and
    validation pictures are saved below ``out_dir``. A test picture that can't be decoded gets
    the training pictures' share of the positive class, which is the last class name.
    """
    path = out_dir or output_path(spark, "picture_classification")
    files = spark.read.parquet(f"{root}/images.parquet").withColumns(
        {"split": F.split_part("path", F.lit("/"), F.lit(1)), "class": F.split_part("path", F.lit("/"), F.lit(2))})
    classes = sorted(row["class"] for row in files.select("class").distinct().collect())  # two names
    negative, positive = classes[0], classes[-1]
    # The file's name gives way to the id, which no two pictures share.
    pictures = pipeline.prepare_images(decoded(files.withColumn("path", F.concat_ws("/", "split", "class", "image_id"))), (SIDE, SIDE))
    every = pipeline.augment_images(pictures, copies=copies, seed=42, keep=True)
    features = pipeline.extract_features(every, pipeline.convolution_model(SIDE, SIDE), SIDE * SIDE * 3, pipeline.CONVOLUTION_FEATURES)
    stored = spark.read.parquet(pipeline.store_features(features, f"{path}/features"))
    rows = with_vector(stored.withColumn("image_id", F.element_at(F.split("path", "/"), -1).cast("long"))
                       .withColumn("label", (F.col("label") == positive).cast("double")))
    train, test = rows.where("split = 'train'"), files.where("split = 'test'")
    share = train.agg(F.avg("label")).first()[0]
    if share is None:
        return test.select("image_id", "class", F.lit(0.5).alias("probability"), F.lit(negative).alias("prediction"))
    fit_picture_classifier(train).write().overwrite().save(f"{path}/model")
    scored = positive_probability(PipelineModel.load(f"{path}/model").transform(rows.where("copy = 0")), out="p")
    scored.select("image_id", "split", "label", "p").write.mode("overwrite").parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    right = F.avg(((F.col("p") > 0.5).cast("double") == F.col("label")).cast("double")).alias("accuracy")
    for split in ("train", "validation"):
        part = scored.where(F.col("split") == split)
        binary_log_loss(part).crossJoin(part.agg(right)).write.mode("overwrite").parquet(f"{path}/report/split={split}")
    probability = F.coalesce("p", F.lit(float(share)))
    return test.select("image_id", "class").join(scored.select("image_id", "p"), "image_id", "left").select(
        "image_id", "class", probability.alias("probability"), F.when(probability > 0.5, positive).otherwise(negative).alias("prediction"))


def image_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of every picture from a frozen network, stored by split."""
    prepared = pipeline.prepare_images(decoded_images(spark, root), (SIDE, SIDE))
    features = pipeline.extract_features(prepared, pipeline.convolution_model(), SIDE * SIDE * 3, pipeline.CONVOLUTION_FEATURES)
    return spark.read.parquet(pipeline.store_features(features, output_path(spark, "image_features"))).select(
        "path", "split", "label", "features")
