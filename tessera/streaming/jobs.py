"""Structured Streaming jobs: per-batch raw word counts, batch previews, order ingest, daily order counts.

Sources are files (Parquet or text) read with a declared schema; a micro-batch
takes up to 1 GB of new files, or a set number of files.  Every
query keeps its progress (source offsets, state and sink commits) in its
checkpoint folder, so a restarted query resumes after the last completed
batch: nothing is read twice and nothing is skipped.

* Word counts are computed inside ``foreachBatch``, so they never carry over
  between batches; each batch is written to its own ``batch_id=<n>``
  partition with overwrite, which makes a re-run of the same batch
  idempotent.
* Order ingest drops order ids already seen with streaming
  ``dropDuplicates`` (the seen ids are the query's state) and appends to a
  Parquet sink, whose commit log makes the append exactly-once.
* Daily distinct orders is a streaming aggregate over de-duplicated orders;
  each batch rewrites the whole (date-sized) result table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.scalar import date_of_text
from tessera.session import output_path
from tessera.sources.tables import MARKETPLACE_SCHEMAS


def stream_files(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                 files_per_batch: int | None = None, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Unbounded frame over the files of ``source``, a folder or a glob, read in micro-batches of bounded size."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).load(source)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).load(source)


def stream_table(spark: SparkSession, root: str, table: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream ``<root>/<table>.parquet``, whether that is one file or a folder of part files.

    A streaming source refuses the path of a single file but takes a glob,
    and the bracket makes this path one without matching anything else.
    """
    return stream_files(spark, f"{root.rstrip('/')}/{table}.parque[t]", schema, files_per_batch=files_per_batch)


LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def stream_lines(spark: SparkSession, source: str, fmt: str = "text", files_per_batch: int | None = None) -> DataFrame:
    """Lines as an unbounded frame with one column ``value`` (text files or Parquet with ``value``)."""
    return stream_files(spark, source, LINE_SCHEMA, fmt, files_per_batch)


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket as an unbounded frame with one column ``value``.

    The socket source keeps no replayable offsets, so it suits interactive
    use; restartable jobs read files.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def _run(query_builder, every: str | None = None) -> StreamingQuery:
    """Process every file available now, then stop; with ``every`` (such as ``"1 second"``) keep running at that pace."""
    if every:
        return query_builder.trigger(processingTime=every).start()
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def raw_word_counts(batch: DataFrame) -> DataFrame:
    """Raw tokens of one batch: split on the single space, nothing normalised, empty tokens kept."""
    return (batch.select(F.explode(F.split(F.col("value"), " ")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def run_batch_word_count(lines: DataFrame, sink_dir: str, checkpoint_dir: str, every: str | None = None) -> StreamingQuery:
    """Count raw words per micro-batch and write each batch to ``<sink_dir>/batch_id=<n>``.

    Runs until the source has no new files (``availableNow``); a later run
    picks up files that arrived since. With ``every`` the query keeps running
    and is returned for the caller to stop.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        raw_word_counts(batch).write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    return _run(lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), every)


def batch_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The per-batch counts written by ``run_batch_word_count``: batch_id, word, count."""
    return spark.read.schema("word string, count long, batch_id long").parquet(sink_dir)


def word_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Sum of the per-batch counts per word."""
    return batch_counts(spark, sink_dir).groupBy("word").agg(F.sum("count").cast("long").alias("count"))


def run_batch_preview(lines: DataFrame, sink_dir: str, checkpoint_dir: str, k: int = 10,
                      console: bool = False) -> StreamingQuery:
    """Write the k most frequent raw words of each micro-batch as it completes (optionally also print them)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        top = (raw_word_counts(batch).orderBy(F.col("count").desc(), F.col("word")).limit(k)
               .withColumn("rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word")))))
        top.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")
        if console:
            top.show(k, truncate=False)

    return _run(lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))


def run_order_ingest(orders: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append orders whose id was never written before to a Parquet table."""
    deduped = orders.dropDuplicates(["order_id"])
    return _run(deduped.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint_dir).option("path", table_dir))


def run_orders_per_day(orders: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Running distinct orders per purchase date; each batch rewrites the result table."""
    counts = (orders.dropDuplicates(["order_id"])
              .select(date_of_text("order_purchase_timestamp").alias("purchase_date"))
              .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("orders")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(write_batch)
                .option("checkpointLocation", checkpoint_dir))


# ---------------------------------------------------------------- jobs over a table folder

def job_folders(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    """Stable sink and checkpoint folders for a job over one source folder (so reruns resume)."""
    tag = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12]
    base = output_path(spark, f"{name}/{tag}")
    return f"{base}/sink", f"{base}/checkpoint"


def stream_word_count(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw word counts per micro-batch over the review lines; returns the totals over all batches."""
    sink, ckpt = job_folders(spark, "stream_word_count", root)
    lines = stream_table(spark, root, "review_lines", LINE_SCHEMA, files_per_batch)
    run_batch_word_count(lines, sink, ckpt)
    return word_totals(spark, sink)


STREAM_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM review_lines)
GROUP BY word
"""


def stream_batch_preview(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k raw words of each micro-batch of the review lines: batch_id, rank, word, count."""
    sink, ckpt = job_folders(spark, "stream_batch_preview", root)
    lines = stream_table(spark, root, "review_lines", LINE_SCHEMA)
    run_batch_preview(lines, sink, ckpt, k)
    return spark.read.schema("word string, count long, rank int, batch_id long").parquet(sink).select(
        "batch_id", "rank", "word", "count")


def _orders_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "shop_orders", MARKETPLACE_SCHEMAS["shop_orders"])


def stream_ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the orders as a stream into an append-only table without repeated order ids."""
    table, ckpt = job_folders(spark, "stream_ingest_orders", root)
    run_order_ingest(_orders_stream(spark, root), table, ckpt)
    return spark.read.schema(MARKETPLACE_SCHEMAS["shop_orders"]).parquet(table)


STREAM_INGEST_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"


def stream_orders_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct orders per purchase date over the order stream (late rows included)."""
    table, ckpt = job_folders(spark, "stream_orders_per_day", root)
    run_orders_per_day(_orders_stream(spark, root), table, ckpt)
    return spark.read.schema("purchase_date date, orders long").parquet(table)


STREAM_ORDERS_PER_DAY_SQL = """
SELECT CAST(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date,
       count(DISTINCT order_id)::BIGINT AS orders
FROM shop_orders GROUP BY 1
"""
