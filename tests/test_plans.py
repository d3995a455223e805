"""Physical plans of the models: no Python evaluation and no cartesian products; dedup limits before the shuffle."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tidemart import jobs
from tidemart.plans import marts
from tidemart.plans.models import MART_MODELS, PREP_MODELS, STAR_MODELS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PREP_MODELS[:8] + STAR_MODELS + MART_MODELS)
def test_models_stay_in_the_jvm(spark, name):
    df = getattr(jobs.warehouse(spark, data_dir("sf0.001")), name)
    p = plan(df)
    assert "Python" not in p and "ArrowEval" not in p
    assert "Cartesian" not in p and "BroadcastNestedLoopJoin" not in p


def test_latest_version_collapse_limits_before_the_shuffle(spark):
    p = plan(jobs.prep_orderitems(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scan_reads_only_needed_columns(spark):
    df = jobs.present_campaign_effectiveness(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "description" not in text and "review" not in text


def test_sales_overview_shuffles_no_calendar_texts(spark):
    plan = jobs.warehouse(spark, data_dir("odd")).present_sales_overview._jdf.queryExecution().optimizedPlan().toString()
    on = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "order_date" in on[0] and [k for line in on for k in ("p_product_id", "c_customer_id") if k in line] == ["c_customer_id", "p_product_id"]


def test_customer_totals_read_the_fact_once(spark):
    fact = spark.range(1, 7).selectExpr(
        "id AS orderitem_id", "id div 2 AS order_id", "if(id < 6, 1 + id div 4, null) AS customer_id",
        "cast(10 AS decimal(16,2)) AS subtotal", "cast(9 AS decimal(16,2)) AS discounted_subtotal",
    )
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id bigint").selectExpr(
        "customer_id", "'n' AS full_name", "'e' AS email", "'c' AS country", "'s' AS sub_region", "'r' AS region"
    )
    returns = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 99), (5, None)], "return_id bigint, order_id bigint").selectExpr("*", "cast(2 AS decimal(16,2)) AS amount_refunded")
    ratings = spark.createDataFrame([], "customerproductrating_id bigint, customer_id bigint, ratings int")
    mart = marts.present_customer_360(customers, fact, returns, ratings)
    got = {r["customer_id"]: (r["total_orders"], r["total_items"], r["total_returns"], r["total_refunded"], r["return_rate"] is None) for r in mart.collect()}
    assert got == {1: (2, 3, 3, 6, False), 2: (1, 2, 0, 0, True), 3: (0, 0, 0, 0, True)}
    assert mart._jdf.queryExecution().optimizedPlan().toString().count("Range (1, 7") == 1
