"""Star schema: five dimensions, the calendar, the campaign bridge and three facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _run_at(run_date: dt.date | None):
    return (F.lit(run_date) if run_date is not None else F.current_date()).alias("run_at")


def dim_customer(customers: DataFrame, countries: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Customers with region and sub-region looked up by exact country name.

    The lookup has one row per country, so the left join never repeats a
    customer; Spark broadcasts it when its measured size allows.
    """
    geo = countries.select("country", "sub_region", "region")
    return customers.join(geo, "country", "left").select(
        "customer_id", "first_name", "last_name", "full_name", "email", "country",
        "sub_region", "region", _run_at(run_date),
    )


def dim_product(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame, run_date: dt.date | None = None
) -> DataFrame:
    """Each product flattened with its subcategory and category names.

    subcategory_id is taken from the subcategory side, so it is NULL for a
    product whose subcategory is unknown.
    """
    p = products.alias("p")
    s = subcategories.alias("s")
    c = categories.alias("c")
    return (
        p.join(s, F.col("p.subcategory_id") == F.col("s.subcategory_id"), "left")
        .join(c, F.col("s.category_id") == F.col("c.category_id"), "left")
        .select(
            F.col("p.product_id").alias("product_id"),
            F.col("p.name").alias("product_name"),
            F.col("p.price").alias("product_price"),
            F.col("p.description").alias("product_description"),
            F.col("s.subcategory_id").alias("subcategory_id"),
            F.col("s.subcategory_name").alias("subcategory"),
            F.col("c.category_name").alias("category"),
            _run_at(run_date),
        )
    )


def dim_supplier(suppliers: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    return suppliers.select(
        "supplier_id", "supplier_name", F.col("email").alias("supplier_email"), _run_at(run_date)
    )


def dim_payment_method(methods: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    return methods.select("payment_method_id", "payment_method", _run_at(run_date))


def dim_marketing_campaign(campaigns: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    return campaigns.select("campaign_id", "campaign_name", "offer_week", _run_at(run_date))


def bridge_campaign_subcategory(bridge: DataFrame) -> DataFrame:
    """Campaign to subcategory, many to many, with the campaign's discount; rows unchanged."""
    return bridge.select("campaign_product_subcategory_id", "campaign_id", "subcategory_id", "discount")


FACT_ORDER_ITEMS_COLUMNS = [
    "order_date", "orderitem_id", "order_id", "customer_id", "product_id", "supplier_id",
    "payment_method_id", "campaign_id", "is_campaign_order", "quantity", "subtotal",
    "discount", "discounted_subtotal",
]

FACT_RETURNS_COLUMNS = [
    "return_id", "order_id", "product_id", "return_date", "reason", "amount_refunded", "days_to_return",
]


def fct_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales fact: every line item with its order's date, customer, payment method and campaign.

    Items without a matching order keep their order_id and get NULL in all
    order columns, the campaign flag included. Both inputs are shuffled on
    order_id; the orders side is already partitioned on it by its dedup.
    """
    o = orders.select("order_id", "order_date", "customer_id", "payment_method_id", "campaign_id", "is_campaign_order")
    return items.join(o, "order_id", "left").select(*FACT_ORDER_ITEMS_COLUMNS)


def fct_returns(returns: DataFrame) -> DataFrame:
    return returns.select(*FACT_RETURNS_COLUMNS)


def fct_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        "customerproductrating_id", "customer_id", "product_id", "ratings", "rating_tier", "review", "sentiment"
    )
