"""Data checks: each check fails on bad rows and passes on good ones; the rule set is complete."""

from __future__ import annotations

from tests.conftest import data_dir
from tidemart import jobs
from tidemart.operators import quality as q
from tidemart.plans import checks


def test_rule_set_has_every_declared_check():
    rules = q.MODEL_RULES.values()
    assert len(q.MODEL_RULES) == 39
    assert sum(len(r.not_null) for r in rules) == 223
    assert sum(len(r.unique) for r in rules) == 50
    assert sum(len(r.relationships) for r in rules) == 37
    assert sum(len(r.accepted) for r in rules) == 8


def test_each_check_sees_failures_and_passes(spark):
    df = spark.createDataFrame([(1, "cash", 10), (2, None, 11), (2, "Cash ", 99)], "id bigint, method string, parent bigint")
    parent = spark.createDataFrame([(10,), (11,)], "parent bigint")
    assert q.check_not_null(df, "method").count() == 1
    assert q.check_not_null(df, "id").count() == 0
    assert [tuple(r) for r in q.check_unique(df, "id").collect()] == [(2, 2)]
    assert q.check_unique(df, "parent").count() == 0
    assert [r["parent"] for r in q.check_relationships(df, "parent", parent, "parent").collect()] == [99]
    assert [r["method"] for r in q.check_accepted_values(df, "method", q.PAYMENT_METHODS).collect()] == ["Cash "]
    rules = q.Rules(("id", "method"), ("id",), (("parent", "p", "parent"),), {"method": q.PAYMENT_METHODS})
    report = q.model_report("m", df, rules, {"p": parent})
    got = {(r["column_name"], r["check"]): r["failures"] for r in report.collect()}
    assert got == {("id", "not_null"): 0, ("method", "not_null"): 1, ("method", "accepted_values"): 1,
                   ("id", "unique"): 1, ("parent", "relationships"): 1}


def test_unique_values_are_grouped_by_their_own_type(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (2, None), (3, None)], "id bigint, name string")
    report = q.model_report("m", df, q.Rules(unique=("id", "name")))
    assert {r["column_name"]: r["failures"] for r in report.collect()} == {"id": 2, "name": 1}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan and "cast(id" not in plan


def test_source_reports_on_odd_rows(spark):
    folder = data_dir("odd")
    nulls = {(r["table_name"], r["column_name"]): r for r in jobs.null_required_columns(spark, folder).collect()}
    assert ("shop_orders", "campaign_id") not in nulls
    assert all(r["passed"] == (r["null_rows"] == 0) for r in nulls.values())
    dups = jobs.duplicate_key_values(spark, folder).collect()
    assert all(r["occurrences"] > 1 and r["value"] is not None for r in dups)
    orphans = jobs.orphan_foreign_keys(spark, folder).collect()
    assert all(r["value"] is not None and r["rows"] >= 1 for r in orphans)
    bad = {(r["table_name"], r["value"]) for r in jobs.unaccepted_values(spark, folder).collect()}
    assert all(v not in q.PAYMENT_METHODS + q.SENTIMENTS for _, v in bad)


def test_quarantine_lists_every_reason_in_order(spark):
    items = spark.createDataFrame(
        [(1, 10, 5, 1, 7, "1.00", "0.1"), (2, 99, 5, 0, 7, "1.00", "1.5"), (3, None, 6, 1, 8, "1.00", "0.0"),
         (4, 10, 6, -1, 9, "1.00", "-0.1")],
        "orderitem_id bigint, order_id bigint, product_id bigint, quantity int, supplier_id bigint, subtotal string, discount string",
    ).selectExpr("orderitem_id", "order_id", "product_id", "quantity", "supplier_id",
                 "cast(subtotal as decimal(16,2)) subtotal", "cast(discount as decimal(5,4)) discount")
    orders = spark.createDataFrame([(10,)], "order_id bigint")
    products = spark.createDataFrame([(5,)], "product_id bigint")
    suppliers = spark.createDataFrame([(7,), (8,)], "supplier_id bigint")
    flagged = checks.item_failures(items, orders, products, suppliers)
    valid, quarantine = checks.split_items(flagged, items.columns)
    assert [r["orderitem_id"] for r in valid.collect()] == [1]
    got = {r["orderitem_id"]: r["reasons"] for r in quarantine.collect()}
    assert got == {
        2: "bad_quantity,bad_discount,unknown_order",
        3: "null_field,unknown_product",
        4: "bad_quantity,bad_discount,unknown_product,unknown_supplier",
    }
    counts = {r["reason"]: r["items"] for r in checks.reason_counts(flagged).collect()}
    assert counts == {"null_field": 1, "bad_quantity": 2, "bad_discount": 2, "unknown_order": 1,
                      "unknown_product": 2, "unknown_supplier": 1}


def test_two_pass_report_equals_each_check_run_alone(spark):
    from tidemart.plans.models import Warehouse
    from tidemart.sources.raw import Sources

    w = Warehouse(Sources(spark, data_dir("odd")))
    models = {n: w.checked_model(n) for n in q.MODEL_RULES}
    report = {(r["model"], r["column_name"], r["check"]): r["failures"] for r in q.quality_report(models).collect()}
    alone = {}
    for name, df in models.items():
        rules = q.MODEL_RULES[name]
        for c in rules.not_null:
            alone[(name, c, "not_null")] = q.check_not_null(df, c).count()
        for c in rules.unique:
            alone[(name, c, "unique")] = q.check_unique(df, c).count()
        for c, parent, pc in rules.relationships:
            alone[(name, c, "relationships")] = q.check_relationships(df, c, models[parent], pc).count()
        for c, values in rules.accepted.items():
            alone[(name, c, "accepted_values")] = q.check_accepted_values(df, c, values).count()
    assert report == alone
