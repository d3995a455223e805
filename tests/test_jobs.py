"""Write jobs report what they wrote; the preview is a true sample of the fact."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from tests.conftest import data_dir
from tidemart import jobs
from tidemart.plans import reports
from tidemart.plans.models import MART_MODELS, PREP_MODELS, STAR_MODELS


def test_build_jobs_count_the_tables_they_write(spark):
    folder = data_dir("odd")
    w = jobs.warehouse(spark, folder)
    for job, names in ((jobs.build_staging_layer, PREP_MODELS), (jobs.build_star_schema, STAR_MODELS), (jobs.build_marts, MART_MODELS)):
        got = {r["table_name"]: r["rows"] for r in job(spark, folder).collect()}
        assert got == {n: w.model(n).count() for n in names}
    ingest = {r["table_name"]: (r["rows_read"], r["rows_kept"]) for r in jobs.ingest_raw_sources(spark, folder).collect()}
    assert ingest["orderitems"][1] == w.prep_orderitems.count() <= ingest["orderitems"][0]


def test_preview_rows_come_from_the_fact(spark):
    folder = data_dir("odd")
    preview = jobs.preview_sales_fact(spark, folder).collect()
    fact = {tuple(r) for r in jobs.fct_order_items(spark, folder).collect()}
    assert len(preview) == min(20, len(fact))
    assert len({r["orderitem_id"] for r in preview}) == len(preview)
    assert all(tuple(r) in fact for r in preview)


def test_pairs_of_a_cut_basket_come_once(spark, monkeypatch):
    monkeypatch.setattr(reports, "BASKET_PIECE", 4)
    baskets = {1: range(30), 2: range(4), 3: [7]}
    rows = spark.createDataFrame([(order, p) for order, products in baskets.items() for p in products], "order_id long, product_id long")
    got = Counter(map(tuple, reports.basket_pairs(rows).collect()))
    assert got == Counter(pair for products in baskets.values() for pair in combinations(products, 2))
