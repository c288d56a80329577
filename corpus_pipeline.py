"""Turn raw documents into a training corpus, one stage after the other.

Each stage takes the documents that the stage before it kept, with all their
columns, and the folder of the tables. ``run`` applies all stages; a job that
writes each stage's result and reads it again can use ``STAGES`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import find_benchmark_items
from tessera.llm.languages import keep_identified, train
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.personal_data import redact


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_identified(docs, train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one of each repeated row."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind; n_chars follows the new text."""
    redacted = redact(docs)
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose the documents of the final mix; ``copies`` says how often to read each one."""
    mix = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    mix = mix.withColumnRenamed("doc_id", "_doc_id")
    docs = docs.drop("copies")  # of an earlier mix
    return docs.join(mix, docs["doc_id"].eqNullSafe(mix["_doc_id"])).select(*docs.columns, "copies")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("personal_data", redact_personal_data),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, root)
    return docs
