"""Declared schemas are enforced: nothing is rounded, cut, skipped or filled in silently."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tidemart import jobs
from tidemart.sources.raw import SchemaMismatch, Sources, enforce_schema, read_country_lookup
from tidemart.sources.schemas import RAW_TABLES


def test_missing_columns_and_values_that_do_not_fit_fail(spark):
    products = Sources(spark, data_dir("sf0.001")).raw("products")
    with pytest.raises(SchemaMismatch):
        enforce_schema(products.drop("price"), RAW_TABLES["products"])
    for column, value in (("product_id", "1.9D"), ("price", "1.239BD")):
        with pytest.raises(Exception, match="does not fit"):
            enforce_schema(products.selectExpr("* EXCEPT ({0})".format(column), f"{value} AS {column}"), RAW_TABLES["products"]).collect()
    kept = enforce_schema(products.selectExpr("* EXCEPT (product_id)", "CAST(product_id AS DOUBLE) AS product_id", "1 AS extra"), RAW_TABLES["products"])
    assert "extra" in kept.columns and kept.select(products.columns).exceptAll(products).count() == 0


def test_country_lookup_from_csv_keeps_values_and_refuses_malformed_lines(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    head = "country,region,sub_region,iso_code\n"
    path.write_text(head + 'NA,"a ""b"", c"," x\ny",""\n', encoding="utf-8")
    assert [tuple(r) for r in read_country_lookup(spark, str(path)).collect()] == [("NA", 'a "b", c', " x\ny", "")]
    for bad in (head + "A,B,C\n", head + "A,B,C,D,E\n", "country,region,sub_region\nA,B,C\n"):
        other = tmp_path / f"bad{len(bad)}.csv"
        other.write_text(bad, encoding="utf-8")
        with pytest.raises(Exception):
            read_country_lookup(spark, str(other)).collect()


def test_products_bought_together_match_counted_baskets(spark):
    folder = data_dir("sf0.001")
    baskets = {}
    for order, product in jobs.warehouse(spark, folder).prep_orderitems.select("order_id", "product_id").collect():
        baskets.setdefault(order, set()).add(product)
    counts, orders = {}, {}
    for products in baskets.values():
        for a in products:
            orders[a] = orders.get(a, 0) + 1
            for b in products - {a}:
                counts.setdefault(a, {}).setdefault(b, 0)
                counts[a][b] += 1
    expected = {
        (a, rank, b, n, n / orders[a])
        for a, near in counts.items() for rank, (b, n) in enumerate(sorted(near.items(), key=lambda x: (-x[1], x[0]))[:5], 1)
    }
    assert {tuple(r) for r in jobs.products_bought_together(spark, folder).collect()} == expected
