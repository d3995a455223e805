"""Incremental loads: high-water semantics, merges, and the one-pass replay of a daily schedule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalized
from tidemart import jobs
from tidemart.operators.replay import NO_END, order_item_states, replayed_order_items, stale_or_missing
from tidemart.plans import staging, star

ITEMS = "orderitem_id bigint, order_id bigint, product_id bigint, quantity int, supplier_id bigint, subtotal decimal(16,2), discount decimal(5,4), ingested_at timestamp_ntz"
ORDERS = "order_id_surrogate bigint, order_id bigint, customer_id bigint, order_date date, campaign_id bigint, amount bigint, payment_method_id bigint, ingested_at timestamp_ntz"


def t(s):
    return dt.datetime.fromisoformat(s)


def d(s):
    return dt.date.fromisoformat(s)


def item(i, order, qty, at):
    return (i, order, 100, qty, 7001, Decimal("10.10") * qty, Decimal("0.0500"), t(at))


def order(sur, oid, date, at, campaign=None):
    return (sur, oid, 10001, d(date) if date else None, campaign, 1000, 1, t(at))


# Made-up feeds covering early rows, an item landing before its order, a late
# row, item and order corrections, a NULL date, a missing order and a row
# landing after the schedule ends.
ITEM_ROWS = [
    item(1, 100, 1, "2019-12-31 08:00"),
    item(2, 101, 1, "2020-01-02 09:00"),
    item(3, 102, 1, "2020-01-06 10:00"),
    item(4, 103, 1, "2020-01-03 11:00"),
    item(4, 103, 2, "2020-01-08 11:00"),
    item(5, 104, 1, "2020-01-02 12:00"),
    item(6, 105, 1, "2020-01-10 13:00"),
    item(6, 105, 3, "2020-01-10 14:00"),
    item(7, 106, 1, "2020-01-05 15:00"),
    item(8, 999, 1, "2020-01-07 16:00"),
    item(9, 105, 1, "2020-02-01 00:00"),
]
ORDER_ROWS = [
    order(1, 100, "2019-12-30", "2019-12-31 07:00"),
    order(2, 101, "2020-01-03", "2020-01-04 09:00"),
    order(3, 102, "2020-01-01", "2020-01-01 10:00"),
    order(4, 103, "2020-01-05", "2020-01-03 10:00"),
    order(5, 104, "2020-01-02", "2020-01-02 11:00"),
    order(5, 104, "2020-01-09", "2020-01-09 11:00", campaign=201),
    order(6, 105, "2020-01-10", "2020-01-10 12:00"),
    order(7, 106, None, "2020-01-05 12:00"),
]


def latest(df, key, *order_cols):
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order_cols])
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def test_items_missed_by_daily_loads_come_from_one_shuffle_by_item(spark, tmp_path):
    items, orders = spark.createDataFrame(ITEM_ROWS, ITEMS), spark.createDataFrame(ORDER_ROWS, ORDERS)
    first = d("2020-01-01")
    order_item_states(items, orders, first, NO_END).write.parquet(str(tmp_path / "states"))
    states = spark.read.parquet(str(tmp_path / "states"))
    current = latest(items, "orderitem_id", "ingested_at"), latest(orders, "order_id", "ingested_at", "order_id_surrogate")
    full = {r["orderitem_id"]: r for r in star.fct_order_items(staging.prep_orderitems(current[0]), staging.prep_orders(current[1])).collect()}
    stamps = {r["orderitem_id"]: r["ingested_at"] for r in current[0].collect()}
    for last in (d("2020-01-03"), d("2020-01-08"), d("2020-01-15")):  # rows that land later count in the full fact only
        target = {r["orderitem_id"]: r for r in replayed_order_items(items, orders, first, last).collect()}
        expected = [(i, "stale" if i in target else "missing", r["order_date"], stamps[i]) for i, r in full.items() if target.get(i) != r]
        found = stale_or_missing(states, last)
        assert expected and normalized(found.collect()) == normalized(expected)
    assert stale_or_missing(states, last)._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(orderitem_id") == 1


def test_two_run_load_keeps_late_rows_out(spark):
    folder = data_dir("sf0.001")
    loaded = jobs.incremental_order_items_load(spark, folder)
    full = jobs.fct_order_items(spark, folder)
    assert loaded.columns == full.columns
    assert loaded.count() == loaded.select("orderitem_id").distinct().count()
    assert loaded.count() <= full.count()
    missed = jobs.late_rows_missed_by_incremental(spark, folder)
    replayed = jobs.order_items_after_daily_loads(spark, folder)
    stale = missed.where("status = 'stale'").count()
    assert full.count() - missed.where("status = 'missing'").count() == replayed.count()
    assert stale >= 0
