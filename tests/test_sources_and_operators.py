"""Generic sources, sinks and operators on small tables the tests build, odd rows included."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import cleaning, joins, ordering, profile
from tessera.sources import files, sinks


def test_text_csv_json_round_trips(spark, tmp_path):
    # Made-up lines, including a blank one, which must survive the round trip.
    text = tmp_path / "lines.txt"
    text.write_text("first line\n\nthird, with comma\n")
    assert [r.value for r in files.scan_text(spark, str(text)).collect()] == ["first line", "", "third, with comma"]

    df = spark.createDataFrame([(1, "a b", 2.5), (2, None, None)], "id int, name string, score double")
    out = str(tmp_path / "csv")
    df.write.mode("overwrite").option("header", True).csv(out)
    back = files.scan_csv_inferred(spark, out)
    assert dict(back.dtypes) == {"id": "int", "name": "string", "score": "double"}
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a b", 2.5), (2, None, None)]
    raw = files.scan_csv_raw(spark, out)
    assert set(dict(raw.dtypes).values()) == {"string"}

    # Made-up people records for the test; the second one lacks a field.
    js = tmp_path / "people.json"
    js.write_text('{"name": "Ana"}\n{"name": "Bo", "age": 30}\n')
    people = files.scan_json(spark, str(js)).orderBy("name").collect()
    assert people[0].age is None and people[1].age == 30


def test_parse_delimited_dirty_fields(spark):
    # Made-up "name, age" lines: a padded number, a decimal, a short line and a non-number.
    lines = spark.createDataFrame([("Ana, 29",), ("Bo,4.0",), ("Cy",), ("Di, n/a",)], "value string")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    got = [tuple(r) for r in files.parse_delimited(lines, ",", schema).collect()]
    assert got == [("Ana", 29), ("Bo", None), ("Cy", None), ("Di", None)]


def test_sql_over_views(spark):
    # Made-up employees for the test.
    emp = spark.createDataFrame([("a", "Sales", 100), ("b", "Sales", 160), ("c", "Finance", 120)],
                                "name string, dept string, salary long")
    got = files.sql_over_views(spark, "SELECT dept, avg(salary) AS m FROM emp GROUP BY dept", emp=emp)
    assert dict((r.dept, r.m) for r in got.collect()) == {"Sales": 130.0, "Finance": 120.0}
    assert dict(tuple(r) for r in profile.group_mean(emp, ["dept"], "salary", "m").collect()) == {
        "Sales": 130.0, "Finance": 120.0}


def test_write_sorted_csv_single_file(spark, tmp_path):
    df = spark.range(50).select((F.col("id") % 7).alias("k"), F.col("id"))
    out = str(tmp_path / "sorted")
    sinks.write_sorted_csv(df, out, [F.col("k").desc(), F.col("id")], n=10)
    sinks.write_sorted_csv(df, out, [F.col("k").desc(), F.col("id")], n=10)
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "k,id" and len(lines) == 11 and lines[1] == "6,6"


def test_write_sorted_csv_without_limit_keeps_order(spark, tmp_path):
    out = str(tmp_path / "all")
    sinks.write_sorted_csv(spark.range(0, 5000, 1, 4), out, [F.col("id").desc()])
    lines = [line for p in sorted(glob.glob(out + "/part-*.csv")) for line in open(p).read().splitlines() if line != "id"]
    assert lines == [str(i) for i in range(4999, -1, -1)]


def test_export_training_sets(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.5, 2.0, "train"), (0, 1.5, 3.0, "test")], "y int, a double, b double, split string")
    out = sinks.export_training_sets(df, "y", ["a", "b"], str(tmp_path / "sets"))

    def lines(folder):
        return [line.strip() for p in sorted(glob.glob(folder + "/part-*.csv")) for line in open(p) if line.strip()]

    assert lines(out["labelled"] + "/split=train") == ["1,0.5,2.0"]
    assert lines(out["scoring"]) == ["1.5,3.0"]


def test_cleaning_operators(spark):
    df = spark.createDataFrame([("1", " 2", None), ("x", "3", 4.0), ("1", " 2", None)], "a string, b string, c double")
    cast = cleaning.cast_columns(df, {"a": "int", "b": "int"})
    assert [tuple(r) for r in cast.collect()] == [(1, 2, None), (None, 3, 4.0), (1, 2, None)]
    assert cleaning.dedupe_rows(df).count() == 2
    assert cleaning.drop_nulls(df).count() == 1 and cleaning.drop_nulls(df, ["a"]).count() == 3
    assert cleaning.filter_domain(df, "a", ["1"]).count() == 2
    assert cleaning.select_by_type(df, [T.DoubleType]).columns == ["c"]
    assert cleaning.rename_columns(df, {"a": "z"}).columns == ["z", "b", "c"]
    assert cleaning.drop_columns(df, ["b", "nope"]).columns == ["a", "c"]
    picked = cleaning.dedupe_by_key(spark.createDataFrame([("k", 2), ("k", 1), ("j", 5)], "k string, v int"),
                                    ["k"], [F.col("v")])
    assert sorted(tuple(r) for r in picked.collect()) == [("j", 5), ("k", 1)]


def test_trim_outliers_limit_is_strict(spark):
    vals = [0.0] * 9 + [None]
    df = spark.createDataFrame([(v,) for v in vals] + [(10.0,)], "x double")
    # mean 1, sample sd sqrt(10): the limit is 1 + 3*sqrt(10) > 10, so 10 is kept; NULL is dropped.
    assert cleaning.trim_outliers(df, "x", 3).count() == 10
    assert cleaning.trim_outliers(df, "x", 0).count() == 9


def test_sample_rows_restricts(spark):
    big = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    small = big.where(F.col("key").cast("int") < 2000)
    a = {r.key for r in cleaning.sample_rows(big, 0.1, ["key"], seed=7).collect()}
    b = {r.key for r in cleaning.sample_rows(small, 0.1, ["key"], seed=7).collect()}
    assert b == {k for k in a if int(k) < 2000} and 350 < len(a) < 650


def test_join_of_a_hot_key_loses_nothing(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("key"))
    side = rows.groupBy("key").count().where("key != '1'")
    joined = joins.join_hot(rows, side, ["key"], "count", F.xxhash64("id"))
    assert joined.count() == 4999 and joined.where("key = 'hot' and count = 1667").count() == 1667
    assert joins.join_hot(rows, side, ["key"], "count", F.xxhash64("id"), "left").where("count is null").count() == 1


def test_pairs_of_large_groups_come_once(spark):
    rows = [(g, f"m{m}") for g, size in (("one", 1), ("two", 2), ("large", 57)) for m in range(size)]
    members = spark.createDataFrame([(g, m, sum(x == g for x, _ in rows)) for g, m in rows], "g string, m string, n long")
    got = sorted(map(tuple, joins.pairs_within(members, "g", "m", "n", tile=5).collect()))
    assert got == sorted((g, a, b) for g, a in rows for h, b in rows if g == h and a < b)


def test_union_and_ordering(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 1)], "s string, n int")
    assert cleaning.union_all(a, b, a).count() == 3
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "w string, n int")
    assert [r.w for r in ordering.top_k(df, "n", 2, [F.col("w")]).collect()] == ["a", "b"]
    assert [r.w for r in ordering.limit_rows(df, 1, [F.col("w").desc()]).collect()] == ["c"]


def test_catalog_and_describe_on_empty_and_all_null(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 1.0)], "a double, b double")
    rows = {r.column_name: r for r in profile.describe_columns(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"].mean is None and rows["b"].stddev == 0.0
    cat = {r.column_name: r for r in profile.catalog_table("t", df).collect()}
    assert cat["a"].non_null == 0 and cat["b"].row_count == 2 and cat["b"].data_type == "double"
    corr = profile.correlation_pairs(df, ["a", "b"]).first()
    assert corr.n == 0 and corr.r is None


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    from tessera.plans import text
    lines = spark.read.parquet(os.path.join(sf001, "review_lines.parquet")).repartition(parts)
    got = sorted(tuple(r) for r in text.count_words(lines).collect())
    base = sorted(tuple(r) for r in text.word_counts(spark, sf001).collect())
    assert got == base


def test_fact_ids_are_consecutive(spark):
    df = spark.range(0, 3000, 1, 7).select(((F.col("id") * 7919) % 3001).alias("k"))
    got = cleaning.assign_fact_ids(df, [F.col("k")], out="rid").collect()
    ordered = sorted(got, key=lambda r: r.rid)
    assert [r.rid for r in ordered] == list(range(3000))
    assert [r.k for r in ordered] == sorted(r.k for r in got)
