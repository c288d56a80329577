"""Streaming jobs: per-batch counts, restarts without repeats or gaps, ingest de-duplication."""

import glob
import os
import shutil

from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from tessera.sources.tables import MARKETPLACE_SCHEMAS, OTHER_SCHEMAS
from tessera.sources.versions import VersionedTable
from tessera.streaming import jobs, weather_hours


def _stage(spark, root, table, folder, parts):
    """Copy a table into several files (one micro-batch each); return them in row order."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    df.withColumn("_n", F.monotonically_increasing_id()).repartitionByRange(parts, "_n").drop("_n") \
        .write.mode("overwrite").parquet(folder + "_staged")
    return sorted(glob.glob(folder + "_staged/part-*.parquet"))


def _deliver(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def test_word_count_batches_and_restart(spark, sf001, tmp_path):
    src = str(tmp_path / "lines")
    files = _stage(spark, sf001, "review_lines", src, 4)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # The first file arrives and is processed; the job then stops.
    _deliver(files[:1], src)
    jobs.run_batch_word_count(jobs.stream_lines(spark, src, fmt="parquet", files_per_batch=1), sink, ckpt)
    assert jobs.batch_counts(spark, sink).select("batch_id").distinct().count() == 1
    # The rest arrive; the restarted job resumes after the committed batch, one file per batch.
    _deliver(files[1:], src)
    jobs.run_batch_word_count(jobs.stream_lines(spark, src, fmt="parquet", files_per_batch=1), sink, ckpt)
    per_batch = jobs.batch_counts(spark, sink)
    assert per_batch.select("batch_id").distinct().count() == len(files)
    assert_same_rows(jobs.word_totals(spark, sink), duck(sf001, jobs.STREAM_WORD_COUNT_SQL))
    # A word's batches never carry over: each batch's counts are that batch's own.
    assert per_batch.groupBy("batch_id", "word").count().where("count > 1").count() == 0


def test_raw_tokens_keep_case_and_empty(spark):
    # Made-up lines: leading, trailing and double spaces produce empty tokens.
    df = spark.createDataFrame([(" The the  end ",), ("",)], "value string")
    got = dict(jobs.raw_word_counts(df).collect())
    assert got == {"": 4, "The": 1, "the": 1, "end": 1}


def test_ingest_drops_seen_ids_across_restarts(spark, sf001, tmp_path):
    src = str(tmp_path / "orders")
    files = _stage(spark, sf001, "shop_orders", src, 3)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    schema = MARKETPLACE_SCHEMAS["shop_orders"]
    _deliver(files[:1], src)
    jobs.run_order_ingest(jobs.stream_files(spark, src, schema, files_per_batch=1), table, ckpt)
    _deliver(files[1:], src)
    jobs.run_order_ingest(jobs.stream_files(spark, src, schema, files_per_batch=1), table, ckpt)
    jobs.run_order_ingest(jobs.stream_files(spark, src, schema, files_per_batch=1), table, ckpt)
    out = spark.read.schema(schema).parquet(table)
    assert_same_rows(out, duck(sf001, jobs.STREAM_INGEST_ORDERS_SQL))


def test_orders_per_day_running_counts(spark, sf001, tmp_path):
    src = str(tmp_path / "orders")
    files = _stage(spark, sf001, "shop_orders", src, 3)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    schema = MARKETPLACE_SCHEMAS["shop_orders"]
    _deliver(files[:2], src)
    jobs.run_orders_per_day(jobs.stream_files(spark, src, schema, files_per_batch=1), table, ckpt)
    _deliver(files[2:], src)
    jobs.run_orders_per_day(jobs.stream_files(spark, src, schema, files_per_batch=1), table, ckpt)
    got = spark.read.schema("purchase_date date, orders long").parquet(table)
    assert_same_rows(got, duck(sf001, jobs.STREAM_ORDERS_PER_DAY_SQL))


def test_table_jobs_match_sql(spark, sf001):
    assert_same_rows(jobs.stream_word_count(spark, sf001), duck(sf001, jobs.STREAM_WORD_COUNT_SQL))
    assert_same_rows(jobs.stream_ingest_orders(spark, sf001), duck(sf001, jobs.STREAM_INGEST_ORDERS_SQL))
    assert_same_rows(jobs.stream_orders_per_day(spark, sf001), duck(sf001, jobs.STREAM_ORDERS_PER_DAY_SQL))
    assert jobs.stream_batch_preview(spark, sf001).count() <= 10


def test_normalised_counts_on_a_stream(spark, sf001, tmp_path):
    from tessera.plans import text
    src = str(tmp_path / "lines")
    _deliver(_stage(spark, sf001, "review_lines", src, 2), src)
    counts = text.count_words(jobs.stream_lines(spark, src, fmt="parquet", files_per_batch=1))
    query = (counts.writeStream.outputMode("complete").format("memory").queryName("stream_norm_counts")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert_same_rows(spark.sql("SELECT * FROM stream_norm_counts"), duck(sf001, text.WORD_COUNTS_SQL))


def test_table_jobs_read_folders_of_part_files(spark, sf001, tmp_path):
    root = str(tmp_path / "root")
    for table in ("review_lines", "shop_orders"):
        spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).repartition(3).write.parquet(f"{root}/{table}.parquet")
    assert_same_rows(jobs.stream_word_count(spark, root, files_per_batch=1), duck(sf001, jobs.STREAM_WORD_COUNT_SQL))
    assert_same_rows(jobs.stream_ingest_orders(spark, root), duck(sf001, jobs.STREAM_INGEST_ORDERS_SQL))
    assert_same_rows(jobs.stream_orders_per_day(spark, root), duck(sf001, jobs.STREAM_ORDERS_PER_DAY_SQL))
    assert jobs.stream_batch_preview(spark, root).count() == 10


def test_timed_stream_keeps_running(spark, sf001, tmp_path):
    sink = str(tmp_path / "sink")
    lines = jobs.stream_table(spark, sf001, "review_lines", jobs.LINE_SCHEMA)
    query = jobs.run_batch_word_count(lines, sink, str(tmp_path / "ckpt"), every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(jobs.word_totals(spark, sink), duck(sf001, jobs.STREAM_WORD_COUNT_SQL))


def test_weather_hours_follow_late_and_repeated_readings(spark, sf001, tmp_path):
    """Any split into batches, a restart and readings that come again give the same figures."""
    files = _stage(spark, sf001, "weather_minutes", str(tmp_path / "w"), 5)
    want = duck(sf001, weather_hours.STREAM_WEATHER_HOURS_SQL)
    exact = []
    for name, order, cut in (("late", files[::-1], 2), ("once", files, 5)):
        source, table = str(tmp_path / name), VersionedTable(spark, str(tmp_path / f"{name}-hours"))
        for part in (order[:cut], order[cut:]):
            _deliver(part, source)
            readings = jobs.stream_files(spark, source, OTHER_SCHEMAS["weather_minutes"], files_per_batch=1 if name == "late" else None)
            query = weather_hours.follow_weather_hours(readings, table, str(tmp_path / f"{name}-checkpoint"), "0 seconds")
            query.processAllAvailable()
            assert query.isActive
            query.stop()
        assert_same_rows(table.read(), want)
        exact.append(sorted(map(tuple, table.read().collect())))
        assert len(table.versions()) <= 4
    assert exact[0] == exact[1]
