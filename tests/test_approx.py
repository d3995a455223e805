"""Approximate aggregates against exact answers, and the classifier on held-out rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemart import jobs


def test_distinct_customers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    fact = jobs.fct_order_items(spark, folder).where("order_date IS NOT NULL AND customer_id IS NOT NULL")
    exact = {
        r["m"]: r["n"]
        for r in fact.groupBy(F.trunc("order_date", "month").alias("m")).agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    got = {r["order_month"]: r["customers_estimate"] for r in jobs.approx_distinct_customers_per_month(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    fact = jobs.fct_order_items(spark, folder).where("order_date IS NOT NULL")
    values = (
        fact.groupBy("order_id").agg(F.max("order_date").alias("d"), F.sum("discounted_subtotal").alias("v"))
        .where("v IS NOT NULL").select(F.year("d").alias("y"), F.col("v").cast("double").alias("v")).collect()
    )
    by_year: dict[int, list[float]] = {}
    for r in values:
        by_year.setdefault(r["y"], []).append(r["v"])
    for r in jobs.approx_order_value_quantiles(spark, folder).collect():
        xs = sorted(by_year[r["year"]])
        n = len(xs)
        assert r["orders"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= got <= xs[hi - 1]


def test_heavy_hitters(spark):
    folder = data_dir("sf0.01")
    fact = jobs.fct_order_items(spark, folder)
    n = fact.count()
    exact = {r["product_id"]: r["c"] for r in fact.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["product_id"]: r["items_estimate"] for r in jobs.approx_top_products(spark, folder).collect()}
    assert {p for p, c in exact.items() if c > 0.01 * n} <= set(got)
    assert all(exact[p] > 0.005 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)
    assert max(exact, key=exact.get) in got


def test_sentiment_classifier_on_held_out_rows(spark):
    folder = data_dir("sf0.01")
    scored = jobs.review_sentiment_classifier(spark, folder).cache()
    ratings = jobs.fct_ratings(spark, folder)
    assert scored.count() == ratings.where(F.col("customerproductrating_id") % 5 == 0).count()
    assert scored.where("predicted IS NULL OR predicted NOT IN ('good', 'bad')").count() == 0
    labelled = scored.where("label IS NOT NULL")
    accuracy = labelled.where("predicted = label").count() / labelled.count()
    assert accuracy >= 0.85
