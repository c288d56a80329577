"""Physical-plan properties of the fact-table jobs: no Cartesian product, no Python evaluation,
nothing funnelled into a single partition, and column pruning down to the Parquet scan."""

import contextlib
import io

import pytest

from tessera.plans import marketplace_features as mf
from tessera.plans import marketplace_graph as mg
from tessera.plans import marketplace_profiles as mp
from tessera.plans import marketplace_tables as mt
from tessera.plans import text

JOBS = [text.word_counts, text.comment_top_words_by_score, mt.orders_per_month, mt.latest_review_per_order,
        mp.revenue_by_category, mp.daily_payment_measures, mp.payment_box_stats, mp.item_quartile_summary,
        mf.payment_features, mf.order_product_table, mf.purchase_features, mf.seller_buyer_locations,
        mg.buyer_seller_edges, mg.marketplace_in_degrees]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Nothing grows into a single partition.  Category ids rank the fixed-size category
    # dimension in one ordered window, which is the one single-partition step allowed.
    if job is not mf.purchase_features:
        assert "SinglePartition" not in plan
    else:
        assert plan.count("SinglePartition") == 1


def test_word_count_reads_one_column(spark, sf001):
    plan = plan_of(text.word_counts(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: ") and "partitioning" in line.lower()]
    # One hash shuffle on the word, after the map-side partial count; a one-split input is
    # also spread round-robin over the cores first.
    assert sum("hashpartitioning(word" in line for line in exchanges) == 1
    assert all("hashpartitioning(word" in line or "RoundRobinPartitioning" in line for line in exchanges)


def test_payment_features_prunes_columns(spark, sf001):
    plan = plan_of(mf.payment_features(spark, sf001))
    assert "survey_review_content" not in plan and "payment_installments" not in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
