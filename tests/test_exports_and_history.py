"""Nothing is lost on the way through CSV, and a history keeps every version exactly once."""

from tessera.plans.order_history import ORDER_COLUMNS, merge_export
from tessera.sources.exports import export_csv, fingerprint, load_export
from tessera.sources.versions import VersionedTable

# Deliberately awkward texts, made up for the test.
TEXTS = ["", " ", "\n", "\r", "\r\n", "a\r\nb", '"', '""', "\\", '\\"', ",", 'a"b', "\\N", "null", " x ", "\t", "#c", "é\U0001f600", "'", '","', "x\\", "\x00"]


def test_csv_round_trip_keeps_awkward_texts(spark, tmp_path):
    rows = [("k", t, i, i / 7) for i, t in enumerate(TEXTS)] + [("k", TEXTS[3], 3, 3 / 7), (None, None, None, None), (None, "", None, None)]
    df = spark.createDataFrame(rows, "k string, t string, i int, d double")
    export_csv(df, str(tmp_path / "csv"))
    back = load_export(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert fingerprint(back) == fingerprint(df) != fingerprint(df.distinct())


def order(key, status, approved=None):
    return tuple({"order_id": key, "order_status": status, "order_approved_at": approved}.get(c) for c in ORDER_COLUMNS)


def test_history_keeps_versions_and_survives_a_failed_merge(spark, tmp_path):
    def export(*rows):
        return spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in ORDER_COLUMNS))

    def state(df):
        return sorted((r.order_id, r.version, r.order_status, r.current) for r in df.collect())

    table = VersionedTable(spark, str(tmp_path / "history"))
    merge_export(table, export(order("a", "created"), order("b", "created"), order("b", "created")))
    second = export(order("a", "shipped", "2018-01-01 00:00:00"), order("b", "created"), order("c", "created"))
    # A write that broke off leaves files but no mark of completion.
    second.write.parquet(str(tmp_path / "history" / "version=1"))
    (tmp_path / "history" / "version=1" / "_SUCCESS").unlink()
    want = [("a", 1, "created", False), ("a", 2, "shipped", True), ("b", 1, "created", True), ("c", 1, "created", True)]
    assert state(merge_export(table, second)) == want
    assert state(merge_export(table, second)) == want
    assert state(merge_export(VersionedTable(spark, str(tmp_path / "history")), export(order("a", "shipped")))) == sorted(
        [*want[2:], ("a", 1, "created", False), ("a", 2, "shipped", False), ("a", 3, "shipped", True)])
