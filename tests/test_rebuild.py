"""Clean builds, refreshes, comparisons, erasure and named schemas on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalized
from tidemart import jobs
from tidemart.operators import erase
from tidemart.operators.erase import PERSONAL_COLUMNS, erase_customers
from tidemart.plans import clean
from tidemart.session import new_run_dir
from tidemart.sources.catalog import NamedSchemas
from tidemart.sources.raw import Sources
from tidemart.sources.store import TableStore


def new_store(spark, name):
    return TableStore(spark, new_run_dir(spark, name))


def test_rows_set_aside_carry_their_reasons_and_no_orphan_stays(spark):
    rows = new_store(spark, "clean-test")
    kept = clean.set_aside(Sources(spark, data_dir("odd")), rows)
    for name in clean.CHECKED_TABLES:
        assert rows.read(name).where("(outcome = 'kept') <> (size(reasons) = 0)").isEmpty()
    for child, column, parent in clean.RELATIONSHIPS:
        assert kept.current(child).where(f"{column} is not null").join(kept.current(parent), column, "left_anti").isEmpty()
    order = clean.parents_first()
    assert all(order.index(parent) < order.index(child) for child, _, parent in clean.RELATIONSHIPS)


def test_few_failing_values_are_broadcast_to_the_full_rows(spark):
    # Names and addresses are made up for the test.
    people = [(1, "Ann", "Ash", "a@mail.example", "France"), (2, "Bob", "Birch", "a@mail.example", "Spain"), (2, None, "Elm", None, "Spain"), (3, "Eve", "Fir", "e@mail.example", "Peru")]
    df = spark.createDataFrame(people, "customer_id long, first_name string, last_name string, email string, country string").withColumn("updated_at", F.to_timestamp_ntz(F.lit("2020-01-01 00:00:00")))
    judged = clean.own_failures("shoppers", df, new_store(spark, "clean-test"))
    assert "hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["last_name"], *r["reasons"]) for r in judged.collect()) == [
        ("Ash", "email is repeated"), ("Birch", "customer_id is repeated", "email is repeated"),
        ("Elm", "first_name is missing", "email is missing", "customer_id is repeated"), ("Fir",),
    ]


def test_erasure_clears_personal_data_only_and_goes_on_after_a_stop(spark):
    # Names and addresses are made up for the test.
    store = new_store(spark, "erase-test")
    store.write("people", spark.createDataFrame([(1, "Ann", "ann@mail.example", 5), (2, "Bob", None, 6), (2, None, None, 7), (None, "Eve", "e@mail.example", 8)], "customer_id long, first_name string, email string, v int"))
    store.write("reviews", spark.createDataFrame([(2, "nice", 3)], "customer_id long, review string, stars int"))
    requests = spark.createDataFrame([(2,), (2,), (None,), (9,)], "customer_id long")
    erase_customers(store, ("people",), requests)  # stopped before the second table
    for _ in range(2):
        counts = sorted(map(tuple, erase_customers(store, ("people", "reviews"), requests).collect()))
        assert counts == [("people", 4, 2), ("reviews", 1, 1)]
        assert normalized(store.read("people").collect()) == normalized([(1, "Ann", "ann@mail.example", 5), (2, None, None, 6), (2, None, None, 7), (None, "Eve", "e@mail.example", 8)])
        assert (store.latest_version("people"), store.latest_version("reviews")) == (2, 2)
    assert not set(PERSONAL_COLUMNS) & {"customer_id", "country", "ratings"}


@pytest.mark.parametrize("most", [0, erase.BROADCAST_REQUESTS])
def test_erasure_shuffles_no_table_for_few_requests(spark, monkeypatch, most):
    # Names are made up for the test.
    monkeypatch.setattr(erase, "BROADCAST_REQUESTS", most)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        store = new_store(spark, "erase-test")
        store.write("people", spark.createDataFrame([(1, "Ann"), (2, "Bob")], "customer_id long, first_name string"))
        requests = spark.createDataFrame([(2,), (2,)], "customer_id long")
        plan = erase._requested(store.read("people"), erase._stored_requests(store, requests))._jdf.queryExecution().executedPlan().toString()
        assert ("hashpartitioning" in plan) == (most == 0)
        assert list(map(tuple, erase_customers(store, ("people",), requests).collect())) == [("people", 2, 1)]
        assert normalized(store.read("people").collect()) == normalized([(1, "Ann"), (2, None)])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_published_tables_answer_sql_and_join_without_a_shuffle(spark):
    w = jobs.warehouse(spark, data_dir("odd"))
    history = jobs.customer_history(spark, data_dir("odd"))
    schemas = NamedSchemas(spark, new_run_dir(spark, "publish-test"))
    for _ in range(2):
        rows = {(r["schema_name"], r["table_name"]): (r["kind"], r["rows"]) for r in jobs.publish_warehouse(w, history, schemas).tables().collect()}
        assert len(rows) == 12 + 12 + 10 + 5 + 1 + 1
    assert rows["BASE", "base_orders"] == ("view", w.prep_orders.count())
    assert rows["SNAPSHOTS", "snapshot_customer"] == ("table", history.count())
    join = spark.sql("SELECT * FROM Dimensional.FCT_ORDER_ITEMS f JOIN prep.prep_orders o ON f.order_id = o.order_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "Exchange" not in join._jdf.queryExecution().sparkPlan().toString() and "Exchange" not in join._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    other = NamedSchemas(spark, new_run_dir(spark, "publish-test"), "trial")
    assert other.publish_table("prep", "numbers", spark.range(3)) == "trial.numbers" and spark.sql("SELECT sum(id) FROM TRIAL.numbers").first()[0] == 3
