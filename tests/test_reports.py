"""Marketplace reports and filled weather readings against DuckDB, and the observed-value quantiles they use."""

import os

import pytest
from conftest import assert_same_rows, data_dir, duck

from tessera.operators.profile import exact_quantiles
from tessera.plans import marketplace_reports as mr
from tessera.plans import weather

CASES = [
    (mr.state_trade_routes, mr.STATE_TRADE_ROUTES_SQL),
    (mr.buyer_value_scores, mr.BUYER_VALUE_SCORES_SQL),
    (mr.describe_marketplace_columns, mr.DESCRIBE_MARKETPLACE_COLUMNS_SQL),
    (weather.complete_weather_readings, weather.COMPLETE_WEATHER_READINGS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, fn, sql, scale):
    root = os.path.join(data_dir(), scale)
    assert_same_rows(fn(spark, root), duck(root, sql), digits=5)


def test_quantiles_of_observed_values(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 1e9)] + [(None,), (float("nan"),)], "v double")
    got = {r.p: r.q for r in exact_quantiles(df, "v", [0.0, 0.2, 0.5, 0.6, 1.0], interpolate=False).collect()}
    assert got == {0.0: 1.0, 0.2: 1.0, 0.5: 3.0, 0.6: 3.0, 1.0: 1e9}


def test_buyer_values_are_computed_once(spark):
    """The scores read the stored figures of each person instead of joining the tables again."""
    plan = mr.buyer_value_scores(spark, os.path.join(data_dir(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
