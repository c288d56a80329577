"""Reconciliation, postcode locations and rain events against SQL, and where their rules meet an edge."""

import os

import pytest
from conftest import assert_same_rows, data_dir, duck

from tessera.plans import marketplace_reports, postcodes, rain_events


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (marketplace_reports.payment_reconciliation, marketplace_reports.PAYMENT_RECONCILIATION_SQL),
    (postcodes.postcode_locations, postcodes.POSTCODE_LOCATIONS_SQL),
    (rain_events.rain_events, rain_events.RAIN_EVENTS_SQL),
])
def test_jobs_match_sql(spark, scale, job, sql):
    root = os.path.join(data_dir(), scale)
    assert_same_rows(job(spark, root), duck(root, sql))


def test_pauses_between_rain(spark):
    times = [("05:59:00", 1.0), ("11:59:00", 2.0), ("12:00:00", 0.0), ("17:59:01", 3.0), ("17:59:30", 51.0), ("18:30:00", float("nan")), ("23:59:00", 50.0)]
    rows = [(i, f"2020-01-01 {t}", r) for i, (t, r) in enumerate(times)] + [(9, "2020-01-02 03:00:00", 4.0), (9, "2020-01-02 03:00:00", 4.0), (10, "2020-01-01 08:00:00", None)]
    events = rain_events.find_rain_events(spark.createDataFrame(rows, "rowID long, hpwren_timestamp string, rain_accumulation double")).orderBy("event_start").collect()
    assert [(str(e.event_start)[11:], str(e.event_end)[11:], e.readings, e.rain, e.peak) for e in events] == [
        ("05:59:00", "11:59:00", 2, 3.0, 2.0), ("17:59:01", "03:00:00", 3, 57.0, 50.0)]


def test_postcodes_without_a_point_take_the_nearest(spark, tmp_path):
    zips = [(10, 1.0, -50.0), (10, 1.0, -50.0), (10, 3.0, -40.0), (20, 5.0, -60.0), (15, 50.0, -50.0), (17, float("nan"), -50.0)]
    spark.createDataFrame([(*z, "c", "s") for z in zips], "geo_zip_code_prefix int, geo_lat double, geo_lng double, geo_city string, geo_state string") \
        .write.parquet(str(tmp_path / "zip_locations.parquet"))
    spark.createDataFrame([("c", "u", 3, "x", "y")], "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string") \
        .write.parquet(str(tmp_path / "buyers.parquet"))
    spark.createDataFrame([("s", 99, "x", "y")], "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string") \
        .write.parquet(str(tmp_path / "sellers.parquet"))
    got = {tuple(r) for r in postcodes.postcode_locations(spark, str(tmp_path)).collect()}
    first, second = (2.0, -45.0), (5.0, -60.0)
    assert got == {(3, *first, False), (10, *first, True), (15, *first, False), (17, *second, False), (20, *second, True), (99, *second, False)}
