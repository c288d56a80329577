"""Profiling aggregates: counts, moments, quantiles, histograms, box plots and correlations.

Where a notebook would pull a table into pandas to draw a chart, these compute
the chart's numbers on Spark and return them as a small table.  Everything is
a distributed aggregate; bounded statistics (one row of bounds, a few
quantiles) are the only values that reach the driver, and only to be used as
literals in the next stage of the plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_hot
from pyspark.sql import types as T

# Buckets into which each group's value range is cut for exact quantiles, and each bucket again.
QUANTILE_BUCKETS = 1024


def _dbl(c: str) -> Column:
    return F.col(c).cast("double")


def row_counts(stages: Mapping[str, DataFrame] | Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows per named stage, numbered 1..n in the given order: ``stage_no, stage, rows``."""
    items = list(stages.items()) if isinstance(stages, Mapping) else list(stages)
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(i + 1).cast("int").alias("stage_no"), F.lit(name).alias("stage"), "rows")
             for i, (name, df) in enumerate(items)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_count(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def group_mean(df: DataFrame, keys: Sequence[str], col: str, out: str | None = None) -> DataFrame:
    """Mean per group; NULLs are ignored."""
    return df.groupBy(*keys).agg(F.avg(col).alias(out or f"avg({col})"))


def distinct_by_group(df: DataFrame, keys: Sequence[str], key: str, out: str) -> DataFrame:
    """Exact distinct count of ``key`` per group, as two aggregates.

    The first groups by (keys, key), so each distinct pair crosses the network
    once after a map-side combine; the second counts pairs per group.
    """
    return (df.where(F.col(key).isNotNull()).select(*keys, key).dropDuplicates()
              .groupBy(*keys).agg(F.count(F.lit(1)).alias(out)))


def unpivot_columns(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (),
                    name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form ``(ids..., column_name, value)`` of the given columns as doubles."""
    casted = df.select(*ids, *[_dbl(c).alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), name, value)


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample sd, min and max per column, one row per column.

    One pass: each column becomes a block of aggregates in a single ``agg``; the
    one-row result is then stacked into one row per column.  An all-NULL column
    has count 0 and NULL statistics; the sd is NULL below two values.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = _dbl(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                              F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                              F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def describe_all_columns(df: DataFrame) -> DataFrame:
    """Every column of a table by its kind, in one pass and one row per column.

    Numbers have a mean, a sample sd and their bounds as doubles; texts have
    their smallest and largest value in byte order, unchanged. Figures of the
    other kind are NULL, and so are all but the count of an all-NULL column.
    """
    aggs, rows = [], []
    for i, field in enumerate(df.schema.fields):
        v, number = F.col(f"`{field.name}`"), isinstance(field.dataType, T.NumericType)
        x, text = (_dbl(f"`{field.name}`"), F.lit(None)) if number else (F.lit(None).cast("double"), v)
        figures = {"count": F.count(v), "mean": F.avg(x), "stddev": F.stddev_samp(x), "min_number": F.min(x),
                   "max_number": F.max(x), "min_text": F.min(text.cast("string")), "max_text": F.max(text.cast("string"))}
        aggs += [value.alias(f"{name}{i}") for name, value in figures.items()]
        rows.append(F.struct(F.lit(field.name).alias("column_name"), *[F.col(f"{name}{i}").alias(name) for name in figures]))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    buckets: int = QUANTILE_BUCKETS, interpolate: bool = True) -> DataFrame:
    """Exact quantiles per group: ``(by..., p, q)``.

    The quantile at p interpolates between the sorted values at 0-based
    positions floor((n-1)p) and the next one, as pandas does.  Without
    ``interpolate`` it is the value at 1-based position ceil(np), so always one
    that occurs.  NULL and NaN values are ignored.

    Distributed in four steps, none of which puts a whole group in one task:
    1. count each distinct value per group (map-side combined), so a value
       repeated a billion times is one row;
    2. cut each group's value range into ``buckets`` equal-width buckets, and
       each bucket into as many sub-buckets over its own range, since one far
       outlier can squeeze most values into one bucket;
    3. take running counts over the (sub-)bucket totals per group, find the
       (sub-)buckets that hold a target position, and rank the distinct values
       of those alone, giving each value its range of 0-based positions;
    4. pick the values holding the target positions and interpolate.
    """
    keys = list(by) or ["_g"]
    v = _dbl(value)
    base = df.select(*([F.col(k) for k in by] or [F.lit(0).alias("_g")]), v.alias("_v"))
    base = base.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = base.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranges = counts.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                                       F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_values"))

    def bucket_of(lo: Column, hi: Column) -> Column:
        width = hi - lo
        return F.when(width > 0, F.least(F.floor((F.col("_v") - lo) / width * buckets),
                                         F.lit(buckets - 1))).otherwise(F.lit(0)).cast("long")

    bounded = join_hot(counts, ranges.select(*keys, "_lo", "_hi", "_values"), keys, "_values", F.xxhash64("_v"))
    first = bounded.withColumn("_b1", bucket_of(F.col("_lo"), F.col("_hi")))
    spans = first.groupBy(*keys, "_b1").agg(F.min("_v").alias("_blo"), F.max("_v").alias("_bhi"))
    sub = bucket_of(F.col("_blo"), F.col("_bhi"))
    counted = (first.join(spans, keys + ["_b1"])
               .withColumn("_b", F.col("_b1") * buckets + sub)
               .select(*keys, "_v", "_c", "_b"))
    per_bucket = counted.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
    targets = ranges.select(*keys, F.col("_n"), F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    # Rounding keeps 0.6 * 5 from counting as a little more than 3.
    pos = (F.col("_n") - 1) * F.col("p") if interpolate else F.greatest(
        F.ceil(F.round(F.col("_n") * F.col("p"), 3)) - 1, F.lit(0)).cast("double")
    targets = (targets.withColumn("_k0", F.floor(pos).cast("long"))
                      .withColumn("_k1", F.least(F.col("_k0") + 1, F.col("_n") - 1))
                      .withColumn("_frac", pos - F.col("_k0")))
    # Each target asks for two positions; at most 2 * len(probs) rows per group.
    wanted = targets.select(*keys, "p", F.explode(F.array(
        F.struct(F.lit(0).alias("_which"), F.col("_k0").alias("_k")),
        F.struct(F.lit(1).alias("_which"), F.col("_k1").alias("_k")))).alias("_t")).select(
        *keys, "p", "_t._which", "_t._k")
    # Only buckets that hold a wanted position are ranked, so no task needs a whole group.
    located = (wanted.join(per_bucket, keys).where((F.col("_before") <= F.col("_k")) & (F.col("_k") < F.col("_before") + F.col("_bc")))
               .select(*keys, "_b", "_before", "p", "_which", "_k"))
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counted.join(located.select(*keys, "_b", "_before").distinct(), keys + ["_b"])
              .withColumn("_end", F.col("_before") + F.sum("_c").over(within))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    hits = (ranked.select(*keys, "_b", "_v", "_start", "_end").join(located.drop("_before"), keys + ["_b"])
            .where((F.col("_start") <= F.col("_k")) & (F.col("_k") < F.col("_end"))))
    picked = hits.groupBy(*keys, "p").agg(
        F.max(F.when(F.col("_which") == 0, F.col("_v"))).alias("_v0"),
        F.max(F.when(F.col("_which") == 1, F.col("_v"))).alias("_v1"))
    out = (targets.join(picked, keys + ["p"])
           .select(*keys, "p", (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))).alias("q")))
    return out.drop("_g") if not by else out


def quartile_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample sd, min, quartiles (interpolated) and max per column."""
    long = unpivot_columns(df, cols).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"])
    wide = qs.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return (moments.join(wide, "column_name", "left")
            .select("column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with rank error at most n/accuracy: ``(column_name, p, n, value)``.

    ``percentile_approx`` keeps a bounded sketch per task and merges sketches,
    so memory does not grow with the data; each value is an element of the column.
    """
    long = unpivot_columns(df, cols).where(F.col("value").isNotNull() & ~F.isnan("value"))
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("_qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_qs").alias("value"))
    return agg.select("column_name", "n", F.explode(pairs).alias("_z")).select(
        "column_name", F.col("_z.p").alias("p"), "n", F.col("_z.value").alias("value"))


def bounds(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Minimum and maximum of a column (a one-row statistic)."""
    row = df.agg(F.min(_dbl(col)).alias("lo"), F.max(_dbl(col)).alias("hi")).first()
    return row["lo"], row["hi"]


def _widen(lo: float, hi: float) -> tuple[float, float]:
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def equal_width_bin(col: Column, lo: float, hi: float, bins: int) -> Column:
    """Left-closed equal-width bin 0..bins-1 of ``col`` over [lo, hi]; the maximum falls in the last bin.

    NULL and NaN get no bin (``least`` alone would put a NULL in the last bin).
    """
    w = (hi - lo) / bins
    binned = F.least(F.floor((col - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
    return F.when(col.isNotNull() & ~F.isnan(col), binned)


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over min..max with empty bins kept: ``bin, bin_lo, bin_hi, count``.

    The bounds are computed first; a constant column is widened by 0.5 each
    way.  The bin grid (``bins`` rows, built with ``range``) is left-joined to
    the per-bin counts so empty bins appear with 0.
    """
    vals = df.select(_dbl(col).alias("v")).where(F.col("v").isNotNull())
    lo, hi = bounds(vals, "v")
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, count long")
    lo, hi = _widen(lo, hi)
    w = (hi - lo) / bins
    counts = vals.groupBy(equal_width_bin(F.col("v"), lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def pair_density(df: DataFrame, a: str, b: str, bins: int, out_a: str, out_b: str) -> DataFrame:
    """Joint counts of two columns over a bins x bins grid of equal-width bins; non-empty cells only.

    Rows where either value is NULL are left out.
    """
    vals = df.select(_dbl(a).alias("a"), _dbl(b).alias("b"))
    row = vals.agg(F.min("a"), F.max("a"), F.min("b"), F.max("b")).first()
    if row[0] is None or row[2] is None:
        return df.sparkSession.createDataFrame([], f"{out_a} int, {out_b} int, count long")
    alo, ahi = _widen(row[0], row[1])
    blo, bhi = _widen(row[2], row[3])
    return (vals.where(F.col("a").isNotNull() & F.col("b").isNotNull())
            .groupBy(equal_width_bin(F.col("a"), alo, ahi, bins).alias(out_a),
                     equal_width_bin(F.col("b"), blo, bhi, bins).alias(out_b))
            .agg(F.count(F.lit(1)).alias("count")))


def pair_density_matrix(df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """Joint counts of every column pair over a bins x bins grid: the scatter matrix as a table.

    Each column is binned once (one bounds aggregate for all columns); the
    pairs are then exploded per row and counted in one aggregate:
    ``a, b, a_bin, b_bin, count`` for non-empty cells of rows where both are non-NULL.
    """
    row = df.agg(*[F.min(_dbl(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(_dbl(c)).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    binned = []
    for i, c in enumerate(cols):
        if row[f"lo{i}"] is None:
            binned.append(F.lit(None).cast("int").alias(f"_b{i}"))
            continue
        lo, hi = _widen(row[f"lo{i}"], row[f"hi{i}"])
        binned.append(equal_width_bin(_dbl(c), lo, hi, bins).alias(f"_b{i}"))
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"_b{i}").alias("a_bin"),
                               F.col(f"_b{j}").alias("b_bin"))
                      for i, a in enumerate(cols) for j, b in enumerate(cols) if j > i])
    return (df.select(*binned).select(F.inline(pairs))
            .where(F.col("a_bin").isNotNull() & F.col("b_bin").isNotNull())
            .groupBy("a", "b", "a_bin", "b_bin").agg(F.count(F.lit(1)).alias("count")))


def box_stats(df: DataFrame, col: str, by: str | None = None) -> DataFrame:
    """Box-plot numbers per group: n, q1, median, q3, whiskers and outlier count.

    Whiskers are the most extreme values within 1.5 IQR of the quartiles.  The
    quartiles come from ``exact_quantiles``; the whiskers and outliers are one
    more aggregate over the distinct values with their multiplicity, joined to
    the per-group fences (one row per group).  Without ``by`` the whole column
    is one group, labelled ``all``.
    """
    if by is None:
        df, by = df.withColumn("group", F.lit("all")), "group"
    vals = df.select(F.col(by), _dbl(col).alias("v")).where(F.col("v").isNotNull())
    counts = vals.groupBy(by, "v").agg(F.count(F.lit(1)).alias("c"))
    qs = exact_quantiles(vals, "v", [0.25, 0.5, 0.75], by=[by]).groupBy(by).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    fences = qs.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumns({
        "_lo": F.col("q1") - 1.5 * F.col("_iqr"), "_hi": F.col("q3") + 1.5 * F.col("_iqr")})
    joined = counts.join(fences, by)
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    return joined.groupBy(by).agg(
        F.sum("c").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("c"))), F.lit(0)).cast("long").alias("outliers"),
    ).select(by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def pearson(a: Column, b: Column) -> Column:
    """Pearson r on pairwise complete rows; NULL when either side is constant or n < 2.

    ``corr`` raises on a constant column under ANSI mode, so r is built from the
    regression sums with ``try_divide``.
    """
    return F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))


def pair_count(a: Column, b: Column) -> Column:
    return F.count(F.when(a.isNotNull() & b.isNotNull(), 1))


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every unordered pair (a before b in ``cols``): ``a, b, n, r``, in one pass."""
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i + 1:]]
    aggs = []
    for i, (x, y) in enumerate(pairs):
        aggs += [pair_count(_dbl(x), _dbl(y)).alias(f"n{i}"), pearson(_dbl(x), _dbl(y)).alias(f"r{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(x).alias("a"), F.lit(y).alias("b"), F.col(f"n{i}").alias("n"),
                              F.col(f"r{i}").alias("r")) for i, (x, y) in enumerate(pairs)])
    return wide.select(F.inline(rows))


def target_correlation(df: DataFrame, target: str, cols: Sequence[str], leak_at: float = 0.9) -> DataFrame:
    """Pearson r of each feature with the target and a leak flag (|r| >= leak_at): ``feature, n, r, leaks``."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [pair_count(_dbl(c), _dbl(target)).alias(f"n{i}"), pearson(_dbl(c), _dbl(target)).alias(f"r{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
                     for i, c in enumerate(cols)])
    out = wide.select(F.inline(rows))
    return out.withColumn("leaks", F.coalesce(F.abs(F.col("r")) >= leak_at, F.lit(False)))


def split_moments(df: DataFrame, split: str, cols: Sequence[str]) -> DataFrame:
    """Mean and sample sd of each feature per split: ``split, feature, n, mean, sd``."""
    long = unpivot_columns(df, cols, ids=[split], name="feature", value="value")
    return long.groupBy(split, "feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))


def catalog_table(name: str, df: DataFrame) -> DataFrame:
    """Columns of one table with type, position, non-NULL count and row count, in one aggregate."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                              F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"))
                     for i, f in enumerate(fields)])
    return wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(rows)).select(
        "table_name", "column_name", F.col("position").cast("int"), "data_type", "non_null", "row_count")


def table_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Catalog of several named tables, one row per (table, column)."""
    parts = [catalog_table(n, df) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_by_group(df: DataFrame, keys: Sequence[str], key: str, out: str,
                             lg_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """Distinct count of ``key`` per group from mergeable HLL sketches, exact for small groups.

    Each task builds one small sketch per group and the sketches merge, so
    memory per group is fixed (2^lg_k registers) however many rows it has.
    Groups whose estimate is below ``exact_below`` are recounted exactly from
    their distinct pairs, which are few by construction, so small counts carry
    no estimation error.
    """
    est = df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_k)).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*keys)
    exact = distinct_by_group(df.join(small, list(keys), "left_semi"), keys, key, "_exact")
    return (est.join(exact, list(keys), "left")
            .select(*keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias(out)))
