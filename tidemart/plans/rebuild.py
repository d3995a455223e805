"""Two states of the marts side by side, and a refresh of facts and marts from newly landed rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.compare import changed_rows, column_changes, differences, matched_rows, row_digests
from tidemart.operators.incremental import merge_upsert
from tidemart.plans import staging, star
from tidemart.plans.build import write_models
from tidemart.plans.models import MART_MODELS, Warehouse
from tidemart.sources.dated import DatedTable
from tidemart.sources.raw import FilteredSources, latest_versions
from tidemart.sources.schemas import RAW_TABLES
from tidemart.sources.store import TableStore

MART_KEYS = {
    "present_sales_overview": ["orderitem_id"],
    "present_customer_360": ["customer_id"],
    "present_product_performance": ["product_id"],
    "present_campaign_effectiveness": ["campaign_id"],
    "present_campaign_subcategory_performance": ["campaign_id", "subcategory_id", "campaign_discount_rate"],
}
FACT_KEYS = {"fct_order_items": ["orderitem_id"], "fct_returns": ["return_id"], "fct_ratings": ["customerproductrating_id"]}
MART_INPUTS = ("dim_customer", "dim_product", *FACT_KEYS)


def build_marts_from(w: Warehouse, store: TableStore) -> None:
    """Write the facts and growing dimensions of ``w``, then its marts."""
    write_models(w, store, tuple(m for m in MART_INPUTS if not store.exists(m)), count=False)
    write_models(w, store, MART_MODELS, count=False)


def compare_marts(old: TableStore, new: TableStore) -> DataFrame:
    """For every column of every mart that is no key: rows added, rows removed, and rows whose value changed."""
    parts = [
        column_changes(old.read(mart), new.read(mart), keys).select(F.lit(mart).alias("table_name"), "*") for mart, keys in MART_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def row_changes(name: str, old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a table that a refresh added, replaced and left as they were."""
    old, new = row_digests(old.select(*new.columns), keys), row_digests(new, keys)
    differ = reduce(lambda a, b: a | b, differences(old, new, keys).values())
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return matched_rows(old, new, keys).agg(
        F.lit(name).alias("table_name"), F.count_if(F.col("old").isNull()).alias("added_rows"),
        F.count_if(both & differ).alias("replaced_rows"), F.count_if(both & ~differ).alias("unchanged_rows"),
    )


def _landed_since(w: Warehouse, name: str, since: str) -> DataFrame:
    """Latest versions among the rows of a raw table that landed from ``since`` on."""
    stamp = F.col(FilteredSources.STAMP[name])
    return latest_versions(w.sources.raw(name).where(stamp >= F.lit(since).cast("timestamp_ntz")), RAW_TABLES[name])


def refreshed_sales(w: Warehouse, fact: DataFrame, since: str) -> DataFrame:
    """Sales rows that rows landed from ``since`` on add to ``fact`` or change there.

    New item versions count, and stored items of orders with new versions. Only
    the orders of these items are looked up.
    """
    items = staging.prep_orderitems(_landed_since(w, "orderitems", since))
    orders = _landed_since(w, "shop_orders", since).select("order_id")
    of_orders = fact.join(orders, "order_id", "left_semi").join(items.select("orderitem_id"), "orderitem_id", "left_anti").select(*items.columns)
    affected = items.unionByName(of_orders)
    headers = w.sources.raw("shop_orders").join(affected.select("order_id").distinct(), "order_id", "left_semi")
    current = staging.prep_orders(latest_versions(headers, RAW_TABLES["shop_orders"]))
    return changed_rows(fact.join(affected.select("orderitem_id"), "orderitem_id", "left_semi"), star.fct_order_items(affected, current), FACT_KEYS["fct_order_items"])


def refresh(w: Warehouse, sales: DatedTable, before: TableStore, after: TableStore, since: str) -> None:
    """Bring the stored facts and marts of ``before`` up to date with all rows of ``w``, writing them to ``after``.

    The sales fact is stored by month and gets only the months with added or
    changed rows written. Returns also follow corrected order dates. The marts
    are totals, so they are computed from the refreshed facts.
    """
    first = sales.last_load() if not after.exists("sales_load") else after.read("sales_load").first()[0]
    if not after.exists("sales_load"):
        after.write("sales_load", w.spark.createDataFrame([(first,)], "load int"))
    after.write("changed_sales", refreshed_sales(w, sales.read(first), since))
    sales.upsert(after.read("changed_sales").drop("is_added"), before=first)
    w.use("fct_order_items", sales.read())

    old = before.read("fct_returns")
    orders = _landed_since(w, "shop_orders", since).select("order_id")
    landed = _landed_since(w, "product_returns", since)
    again = w.sources.raw("product_returns").join(old.join(orders, "order_id", "left_semi").select("return_id"), "return_id", "left_semi")
    returns = latest_versions(landed.unionByName(again), RAW_TABLES["product_returns"])
    after.write("changed_returns", star.fct_returns(staging.prep_returns(returns, w.prep_orders)))
    after.write("fct_returns", merge_upsert(old, after.read("changed_returns"), "return_id"))
    after.write("changed_ratings", star.fct_ratings(staging.prep_customer_product_ratings(_landed_since(w, "product_ratings", since))))
    after.write("fct_ratings", merge_upsert(before.read("fct_ratings"), after.read("changed_ratings"), "customerproductrating_id"))
    for fact in ("fct_returns", "fct_ratings"):
        w.use(fact, after.read(fact))
    write_models(w, after, ("dim_customer", "dim_product"), count=False)
    write_models(w, after, MART_MODELS, count=False)


def refresh_report(sales: DatedTable, before: TableStore, after: TableStore) -> DataFrame:
    """Rows added, replaced and unchanged by a refresh, for each fact and mart."""
    first = after.read("sales_load").first()[0]
    parts = [row_changes("fct_order_items", sales.read(first), sales.read(), FACT_KEYS["fct_order_items"])]
    parts += [row_changes(n, before.read(n), after.read(n), keys) for n, keys in (FACT_KEYS | MART_KEYS).items() if n != "fct_order_items"]
    return reduce(DataFrame.unionByName, parts)
