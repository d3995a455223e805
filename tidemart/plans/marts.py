"""Reporting marts built from the star schema.

Aggregates are always computed before they meet a dimension, so a left join
to a dimension never multiplies fact rows, and each aggregate is partitioned
on the key it is then joined on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import rounded_mean_rating, safe_divide

REVENUE = "decimal(26,2)"
DISCOUNT = "decimal(27,2)"


def _zero(name: str, dtype: str = "bigint"):
    return F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name)


def present_sales_overview(
    fact: DataFrame,
    calendar: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    methods: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Every line item with calendar, customer, product, supplier, payment and campaign attributes.

    Each lookup is a left join on a key that is unique in the dimension, so the
    mart has exactly the fact's rows. The calendar has one row per day of a
    fixed range and is broadcast; the other dimensions are broadcast by Spark
    only when their measured size is under the threshold. Products come first:
    their join leaves the rows in product order, in which the texts it adds
    compress well in the shuffle to the customers. What is broadcast comes last
    and is in no shuffle.
    """
    cal = F.broadcast(
        calendar.select(
            F.col("date_day").alias("order_date"), "day_of_week_name", "is_weekend",
            "week_start_date", "month_name", "quarter_name", "year",
        )
    )
    cust = customers.select(
        F.col("customer_id").alias("c_customer_id"),
        F.col("full_name").alias("customer_name"),
        F.col("country").alias("customer_country"),
        "sub_region", "region",
    )
    prod = products.select(
        F.col("product_id").alias("p_product_id"), "product_name", "category", "subcategory", "product_price"
    )
    sup = suppliers.select(F.col("supplier_id").alias("s_supplier_id"), "supplier_name")
    pay = methods.select(F.col("payment_method_id").alias("m_payment_method_id"), "payment_method")
    camp = campaigns.select(F.col("campaign_id").alias("k_campaign_id"), "campaign_name", "offer_week")
    joined = (
        fact.join(prod, F.col("product_id") == F.col("p_product_id"), "left")
        .join(cust, F.col("customer_id") == F.col("c_customer_id"), "left")
        .join(sup, F.col("supplier_id") == F.col("s_supplier_id"), "left")
        .join(pay, F.col("payment_method_id") == F.col("m_payment_method_id"), "left")
        .join(camp, F.col("campaign_id") == F.col("k_campaign_id"), "left")
        .join(cal, "order_date", "left")
    )
    return joined.select(
        "order_date", "day_of_week_name", "is_weekend", "week_start_date", "month_name", "quarter_name", "year",
        "orderitem_id", "order_id", "quantity", "subtotal", "discount", "discounted_subtotal", "is_campaign_order",
        F.col("c_customer_id").alias("customer_id"), "customer_name", "customer_country", "sub_region", "region",
        "product_name", "category", "subcategory", "product_price", "supplier_name", "payment_method",
        "campaign_name", "offer_week",
    )


def order_level_sales(fact: DataFrame) -> DataFrame:
    """Fact rolled up to one row per order_id, keeping the order's customer.

    All items of an order carry the same order columns, so ``max`` of
    customer_id is that customer (NULL for items without an order). Grouping
    by order_id alone keeps the result partitioned for the join to returns.
    """
    return fact.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.count("orderitem_id").alias("items"),
        F.sum("discounted_subtotal").alias("revenue"),
        F.sum(F.col("subtotal") - F.col("discounted_subtotal")).alias("discount_given"),
    )


def present_customer_360(
    customers: DataFrame, fact: DataFrame, returns: DataFrame, ratings: DataFrame
) -> DataFrame:
    """One row per customer with lifetime orders, revenue, discounts, returns, refunds and ratings.

    Sales are rolled up per order first (map-side combined), then per customer,
    which replaces a distinct count and keeps a hot customer's rows spread over
    its orders. Returns are summed per order and join the same orders, so the fact is
    read and shuffled once.
    """
    returned = returns.groupBy("order_id").agg(F.count("return_id").alias("returns"), F.sum("amount_refunded").alias("refunded"))
    sales = order_level_sales(fact).join(returned, "order_id", "left").groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("items").alias("total_items"),
        F.sum("revenue").cast(REVENUE).alias("total_revenue"),
        F.sum("discount_given").cast(DISCOUNT).alias("total_discount_given"),
        F.sum("returns").alias("total_returns"),
        F.sum("refunded").alias("total_refunded"),
    )
    reviews = ratings.groupBy("customer_id").agg(
        rounded_mean_rating("ratings").alias("avg_rating_given"),
        F.count("customerproductrating_id").alias("total_reviews"),
    )
    j = (
        customers.select("customer_id", "full_name", "email", "country", "sub_region", "region")
        .join(sales, "customer_id", "left")
        .join(reviews, "customer_id", "left")
    )
    return j.select(
        "customer_id", "full_name", "email", "country", "sub_region", "region",
        _zero("total_orders"), _zero("total_items"),
        _zero("total_revenue", REVENUE), _zero("total_discount_given", DISCOUNT),
        safe_divide("total_revenue", "total_orders").alias("avg_order_value"),
        _zero("total_returns"), _zero("total_refunded", REVENUE),
        safe_divide("total_returns", "total_items").alias("return_rate"),
        "avg_rating_given",
        _zero("total_reviews"),
    )


def present_product_performance(
    products: DataFrame, fact: DataFrame, returns: DataFrame, ratings: DataFrame
) -> DataFrame:
    """One row per product with line items, units, revenue, returns, refunds and ratings.

    Partial aggregation collapses the best seller's rows on each task before the
    shuffle, so a product on a tenth of all items costs one row per task.
    """
    sales = fact.groupBy("product_id").agg(
        F.count("orderitem_id").alias("total_orders"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("discounted_subtotal").cast(REVENUE).alias("total_revenue"),
    )
    refunds = returns.groupBy("product_id").agg(
        F.count("return_id").alias("total_returns"),
        F.sum("amount_refunded").alias("total_refunded"),
    )
    reviews = ratings.groupBy("product_id").agg(
        rounded_mean_rating("ratings").alias("avg_rating"),
        F.count("customerproductrating_id").alias("total_reviews"),
    )
    j = (
        products.select("product_id", "product_name", "category", "subcategory", "product_price")
        .join(sales, "product_id", "left")
        .join(refunds, "product_id", "left")
        .join(reviews, "product_id", "left")
    )
    return j.select(
        "product_id", "product_name", "category", "subcategory", "product_price",
        _zero("total_orders"), _zero("total_units_sold"), _zero("total_revenue", REVENUE),
        _zero("total_returns"), _zero("total_refunded", REVENUE),
        safe_divide("total_returns", "total_units_sold").alias("return_rate"),
        "avg_rating",
        _zero("total_reviews"),
    )


def _campaign_sales(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("orderitem_id").alias("total_items"),
        F.sum("discounted_subtotal").cast(REVENUE).alias("total_revenue"),
        F.sum(F.col("subtotal") - F.col("discounted_subtotal")).cast(DISCOUNT).alias("total_discounts_given"),
    )


def present_campaign_effectiveness(campaigns: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per campaign with orders, items, revenue and discounts of the sales that carried it."""
    tagged = fact.where(F.col("campaign_id").isNotNull())
    sales = tagged.groupBy("campaign_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("orderitem_id").alias("total_items"),
        F.sum("discounted_subtotal").cast(REVENUE).alias("total_revenue"),
        F.sum(F.col("subtotal") - F.col("discounted_subtotal")).cast(DISCOUNT).alias("total_discounts_given"),
        F.sum(F.when(F.col("is_campaign_order"), F.col("discounted_subtotal")).otherwise(F.lit(0)))
        .cast(REVENUE)
        .alias("campaign_driven_revenue"),
    )
    j = campaigns.select("campaign_id", "campaign_name", "offer_week").join(sales, "campaign_id", "left")
    return j.select(
        "campaign_id", "campaign_name", "offer_week",
        _zero("total_orders"), _zero("total_items"),
        _zero("total_revenue", REVENUE), _zero("total_discounts_given", DISCOUNT),
        _zero("campaign_driven_revenue", REVENUE),
        safe_divide("campaign_driven_revenue", "total_revenue").alias("campaign_revenue_rate"),
    )


def present_campaign_subcategory_performance(
    campaigns: DataFrame, bridge: DataFrame, products: DataFrame, fact: DataFrame
) -> DataFrame:
    """Sales per targeted (campaign, subcategory) pair beside the campaign's discount there.

    Sales are aggregated to the pair before they meet the bridge, so the bridge
    never fans out fact rows. Pairs without sales keep zeros; sales in
    untargeted pairs are dropped.
    """
    subcats = (
        products.where(F.col("subcategory_id").isNotNull())
        .select("subcategory_id", "subcategory", "category")
        .distinct()
    )
    product_sub = products.where(F.col("subcategory_id").isNotNull()).select("product_id", "subcategory_id")
    sales = _campaign_sales(
        fact.where(F.col("campaign_id").isNotNull())
        .select("campaign_id", "product_id", "order_id", "orderitem_id", "discounted_subtotal", "subtotal")
        .join(product_sub, "product_id", "inner"),
        ["campaign_id", "subcategory_id"],
    )
    pairs = (
        bridge.select("campaign_id", "subcategory_id", F.col("discount").alias("campaign_discount_rate"))
        .join(campaigns.select("campaign_id", "campaign_name", "offer_week"), "campaign_id", "inner")
        .join(subcats, "subcategory_id", "inner")
    )
    j = pairs.join(sales, ["campaign_id", "subcategory_id"], "left")
    return j.select(
        "campaign_id", "campaign_name", "offer_week", "subcategory_id", "subcategory", "category",
        "campaign_discount_rate",
        _zero("total_orders"), _zero("total_items"),
        _zero("total_revenue", REVENUE), _zero("total_discounts_given", DISCOUNT),
        safe_divide("total_revenue", "total_items").alias("avg_revenue_per_item"),
        safe_divide("total_discounts_given", "total_revenue").alias("discount_to_revenue_ratio"),
    )
