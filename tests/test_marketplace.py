"""Marketplace cleaning, profiling and feature jobs against DuckDB SQL on the same tables."""

import os

import pytest
from conftest import assert_same_rows, data_dir, duck

from tessera.plans import marketplace_features as mf
from tessera.plans import marketplace_profiles as mp
from tessera.plans import marketplace_tables as mt

CASES = [
    (mt.table_catalog, mt.TABLE_CATALOG_SQL),
    (mt.valid_review_scores, mt.VALID_REVIEW_SCORES_SQL),
    (mt.dedupe_orders, mt.DEDUPE_ORDERS_SQL),
    (mt.orders_per_month, mt.ORDERS_PER_MONTH_SQL),
    (mt.orders_by_status, mt.ORDERS_BY_STATUS_SQL),
    (mt.complete_products, mt.COMPLETE_PRODUCTS_SQL),
    (mt.latest_review_per_order, mt.LATEST_REVIEW_PER_ORDER_SQL),
    (mt.payments_in_value_range, mt.PAYMENTS_IN_VALUE_RANGE_SQL),
    (mt.seller_city_cleanup, mt.SELLER_CITY_CLEANUP_SQL),
    (mt.party_locations, mt.PARTY_LOCATIONS_SQL),
    (mt.sample_orders, mt.SAMPLE_ORDERS_SQL),
    (mt.category_ids, mt.CATEGORY_IDS_SQL),
    (mp.describe_product_columns, mp.DESCRIBE_PRODUCT_COLUMNS_SQL),
    (mp.impute_product_measures, mp.IMPUTE_PRODUCT_MEASURES_SQL),
    (mp.item_quartile_summary, mp.ITEM_QUARTILE_SUMMARY_SQL),
    (mp.payment_value_histogram, mp.PAYMENT_VALUE_HISTOGRAM_SQL),
    (mp.payment_box_stats, mp.PAYMENT_BOX_STATS_SQL),
    (mp.product_correlation_matrix, mp.PRODUCT_CORRELATION_MATRIX_SQL),
    (mp.daily_payment_measures, mp.DAILY_PAYMENT_MEASURES_SQL),
    (mp.price_freight_density, mp.PRICE_FREIGHT_DENSITY_SQL),
    (mp.revenue_by_category, mp.REVENUE_BY_CATEGORY_SQL),
    (mp.top_sellers_by_revenue, mp.TOP_SELLERS_BY_REVENUE_SQL),
    (mp.seller_delivery_performance, mp.SELLER_DELIVERY_PERFORMANCE_SQL),
    (mp.repeat_buyer_share, mp.REPEAT_BUYER_SHARE_SQL),
    (mf.order_product_table, mf.ORDER_PRODUCT_TABLE_SQL),
    (mf.payment_features, mf.PAYMENT_FEATURES_SQL),
    (mf.payment_feature_stage_counts, mf.PAYMENT_FEATURE_STAGE_COUNTS_SQL),
    (mf.payment_split, mf.PAYMENT_SPLIT_SQL),
    (mf.seller_buyer_locations, mf.SELLER_BUYER_LOCATIONS_SQL),
    (mf.purchase_features, mf.PURCHASE_FEATURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, fn, sql, scale):
    root = os.path.join(data_dir(), scale)
    assert_same_rows(fn(spark, root), duck(root, sql), digits=5)


def test_ingest_writes_typed_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "clean")
    report = mt.ingest_commerce_tables(spark, sf001, out_dir=out)
    assert_same_rows(report, duck(sf001, mt.INGEST_COMMERCE_TABLES_SQL))
    reviews = spark.read.parquet(out + "/order_reviews")
    assert dict(reviews.dtypes)["survey_score"] == "int"
    assert dict(reviews.dtypes)["survey_completion_date"] == "timestamp_ntz"
    n_reviews = reviews.count()
    # A second run replaces the output instead of adding to it.
    again = mt.ingest_commerce_tables(spark, sf001, out_dir=out)
    assert sorted(again.collect()) == sorted(report.collect())
    assert spark.read.parquet(out + "/order_reviews").count() == n_reviews


def test_approx_quantile_rank_bound(spark, sf01):
    import duckdb
    got = mp.approx_item_price_quantiles(spark, sf01).collect()
    con = duckdb.connect()
    for r in got:
        vals = sorted(x[0] for x in con.execute(
            f"SELECT {r.column_name} FROM read_parquet('{sf01}/order_items.parquet') "
            f"WHERE {r.column_name} IS NOT NULL").fetchall())
        n = len(vals)
        assert r.n == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks, "value must be an element of the column"
        assert min(abs(k - r.p * n) for k in ranks) <= 0.01 * n


def test_approx_distinct_buyers_within_five_percent(spark, sf01):
    got = {(r.year, r.month): r.buyers for r in mp.approx_distinct_buyers_per_month(spark, sf01).collect()}
    exact = dict(((y, m), c) for y, m, c in duck(sf01, """
        SELECT year(t)::INT, month(t)::INT, count(DISTINCT customer_unique_id)
        FROM (SELECT try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS t, customer_id FROM shop_orders)
        JOIN buyers USING (customer_id) WHERE t IS NOT NULL GROUP BY 1, 2"""))
    assert got.keys() == exact.keys()
    for k, c in exact.items():
        if c < 100:
            assert got[k] == c
        else:
            assert abs(got[k] - c) <= 0.05 * c


def test_sketch_estimate_large_groups(spark):
    from pyspark.sql import functions as F
    from tessera.operators.profile import approx_distinct_by_group
    df = spark.range(200000).select((F.col("id") % 3).alias("g"), (F.col("id") % 50000).alias("k"))
    got = {r.g: r.n for r in approx_distinct_by_group(df, ["g"], "k", "n").collect()}
    for g in range(3):
        assert abs(got[g] - 50000) <= 0.05 * 50000
