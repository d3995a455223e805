"""Prep layer: projections of the current base tables with derived columns.

No prep model filters rows or removes duplicates beyond the latest-version
rule already applied by the base layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import apply_discount, classify_rating, full_name


def prep_orders(orders: DataFrame) -> DataFrame:
    """Order headers with ``is_campaign_order`` (campaign_id present); amount stays in cents."""
    return orders.select(
        "order_id_surrogate", "order_id", "customer_id", "order_date", "campaign_id",
        F.col("campaign_id").isNotNull().alias("is_campaign_order"),
        "amount", "payment_method_id",
    )


def prep_orderitems(items: DataFrame) -> DataFrame:
    """Line items with ``discounted_subtotal`` = subtotal × (1 − discount), rounded per row."""
    return items.select(
        "orderitem_id", "order_id", "product_id", "quantity", "supplier_id", "subtotal", "discount",
        apply_discount("subtotal", "discount").alias("discounted_subtotal"),
    )


def prep_customer(shoppers: DataFrame) -> DataFrame:
    """Shopper records with ``full_name`` (last name, space, first name, as stored)."""
    return shoppers.select(
        "customer_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "email", "country",
    )


def prep_product(products: DataFrame) -> DataFrame:
    return products.select("product_id", "name", "price", "description", "subcategory_id")


def prep_category(subcategories: DataFrame) -> DataFrame:
    """Categories recovered from the category columns carried on subcategory rows.

    One row per non-NULL category_id; its name is the non-NULL name seen on
    most rows of that id (exact comparison), ties to the smallest by code point,
    NULL when every row of the id has a NULL name. Two aggregations: name
    counts per id, then the winning name per id (``min_by`` ignores NULL names).
    """
    votes = (
        subcategories.where(F.col("category_id").isNotNull())
        .groupBy("category_id", "category_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = F.when(F.col("category_name").isNotNull(), F.struct((-F.col("n")).alias("m"), F.col("category_name")))
    return votes.groupBy("category_id").agg(F.min_by("category_name", rank).alias("category_name"))


def prep_subcategory(subcategories: DataFrame) -> DataFrame:
    return subcategories.select("subcategory_id", "subcategory_name", "category_id")


def prep_supplier(suppliers: DataFrame) -> DataFrame:
    return suppliers.select("supplier_id", "supplier_name", "email")


def prep_payment_method(methods: DataFrame) -> DataFrame:
    return methods.select("payment_method_id", "payment_method")


def prep_marketing_campaigns(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign_id", "campaign_name", "offer_week")


def prep_campaign_product_subcategory(bridge: DataFrame) -> DataFrame:
    return bridge.select("campaign_product_subcategory_id", "campaign_id", "subcategory_id", "discount")


def prep_returns(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Returns with ``days_to_return`` = return_date − the order's order_date.

    NULL when no current order has the order_id or either date is NULL;
    negative values are kept.
    """
    o = orders.select("order_id", "order_date")
    return returns.join(o, "order_id", "left").select(
        "return_id", "order_id", "product_id", "return_date", "reason", "amount_refunded",
        F.datediff("return_date", "order_date").alias("days_to_return"),
    )


def prep_customer_product_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with ``rating_tier`` (high from 4, medium from 3, else low)."""
    return ratings.select(
        "customerproductrating_id", "customer_id", "product_id", "ratings",
        classify_rating("ratings").alias("rating_tier"),
        "review", "sentiment",
    )
