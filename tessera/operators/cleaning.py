"""Projection, filtering and cleaning operators.

Each takes and returns a DataFrame, so they chain with ``df.transform``.  None
of them leaves the JVM: predicates and projections stay visible to Catalyst,
which pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.hashing import key_text, unit_hash


def project(df: DataFrame, exprs: Sequence[Column | str]) -> DataFrame:
    """Choose, reorder, alias or derive columns; strings are SQL expressions."""
    return df.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Bulk cast with ``try_cast``: malformed text becomes NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def select_by_type(df: DataFrame, types: Sequence[type[T.DataType]]) -> DataFrame:
    """Keep the columns whose type is one of ``types`` (e.g. ``[T.IntegerType, T.DoubleType]``)."""
    keep = [f.name for f in df.schema.fields if isinstance(f.dataType, tuple(types))]
    return df.select(*keep)


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows satisfying a Column predicate or SQL text."""
    return df.where(predicate)


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with lo <= col <= hi; NULL never matches."""
    return df.where(F.col(col).between(lo, hi))


def filter_domain(df: DataFrame, col: str, allowed: Sequence) -> DataFrame:
    """Rows whose value is exactly one of ``allowed``; NULL is dropped."""
    return df.where(F.col(col).isin(*allowed))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN) in any column, or in the listed ones."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each exact repeated row (hash aggregate with map-side combine)."""
    return df.dropDuplicates()


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per key.

    Without ``order`` any copy is kept, which is right when rows sharing the key
    are identical: ``dropDuplicates(keys)`` aggregates with a map-side combine.
    With ``order`` the first row under that order is kept, reproducibly; the
    window is partitioned by the key, so only rows of one key meet in a task.
    """
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def assign_ids(df: DataFrame, order: Sequence[Column | str], out: str = "id") -> DataFrame:
    """Dense 0-based ids by rank under ``order`` for a dimension table.

    The window has no partition, so all rows meet in one task: use it only on
    bounded dimensions (categories, classes), never on a fact table.
    """
    w = Window.orderBy(*order)
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("int"))


def assign_fact_ids(df: DataFrame, order: Sequence[Column | str], out: str = "id") -> DataFrame:
    """Consecutive 0-based ids by rank under ``order`` for a table of any size.

    The rows are range-partitioned by ``order`` (a distributed sort); one small
    job counts rows per partition, and each row's id is its partition's offset
    plus its position inside the partition.  No step sees more than one
    partition's rows, unlike a single ordered window.  Ties under ``order`` get
    distinct ids in an unspecified order, so include a unique key for
    reproducible ids.
    """
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    sorted_df = sorted_df.persist()
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for r in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((r["_part"], running))
        running += r["_n"]
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(*order)
    return (sorted_df.join(F.broadcast(offset_df), "_part")
            .withColumn(out, F.col("_offset") + F.row_number().over(w) - 1)
            .drop("_part", "_offset"))


def trim_outliers(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Keep rows with col < mean + k * sample sd, strictly; NULL values are dropped.

    The limit is one number: a first job computes it with a distributed
    aggregate, and the filter then carries it as a literal, which Spark pushes
    into the Parquet scan.  With fewer than two values the sd is NULL, and as
    ``x < NULL`` is never true no row passes.
    """
    limit = df.agg((F.avg(col) + F.lit(k) * F.stddev_samp(col)).alias("limit")).first()["limit"]
    return df.where(F.col(col) < F.lit(limit))


def sample_rows(df: DataFrame, fraction: float, key: Sequence[str] | None = None, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement.

    With ``key`` a row is kept when the hash of ``'<seed>:' || key`` falls below
    ``fraction``, so the sample is reproducible and a smaller input's sample is
    the larger one's restricted to it.  Without ``key`` Spark's ``sample`` is used.
    """
    if key:
        return df.where(unit_hash(seed, key_text(*key)) < fraction)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input has fewer partitions.

    A small file holding a lot of CPU-heavy work (long texts) is read by one
    task; spreading it first lets every core tokenise.  A large input already
    has at least as many partitions as cores and is returned unchanged, so no
    shuffle is added at scale.  Streaming frames are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
