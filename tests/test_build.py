"""Layered builds: marts add up to the fact, a failing layer stops the build, a refresh can be rerun."""

from __future__ import annotations

import datetime as dt
import posixpath

from tests.conftest import data_dir
from tidemart import jobs


def test_mart_revenue_adds_up(spark):
    r = jobs.mart_revenue_reconciliation(spark, data_dir("odd")).first()
    assert r["overview_revenue"] == r["fact_revenue"]
    assert r["customer_mart_revenue"] + r["unmatched_customer_revenue"] == r["fact_revenue"]
    assert r["product_mart_revenue"] + r["unmatched_product_revenue"] == r["fact_revenue"]
    assert jobs.present_sales_overview(spark, data_dir("odd")).count() == jobs.fct_order_items(spark, data_dir("odd")).count()


def test_checked_build_stops_after_a_failing_layer(spark):
    rows = {r["layer"]: r for r in jobs.checked_build(spark, data_dir("odd")).collect()}
    assert rows["base"]["status"] == "failed" and rows["base"]["checks_failed"] > 0
    assert rows["base"]["checks_run"] == 86
    assert [rows[x]["status"] for x in ("prep", "star", "marts")] == ["skipped"] * 3


def test_quality_report_runs_every_rule(spark):
    report = jobs.quality_report(spark, data_dir("sf0.001"))
    assert report.count() == 318
    assert report.where("failures > 0").count() > 0
