"""Wiring of every model from one set of sources.

``Warehouse`` exposes each base, prep, star and mart model as a lazily built
DataFrame plan. Nothing is computed until a job writes or collects a result,
so a query only pays for the models it reads, and Catalyst prunes the columns
it does not use down to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from tidemart.functions import dates
from tidemart.plans import marts, staging, star
from tidemart.sources.raw import Sources

RUN_DATE = dt.date(2024, 6, 1)


class Warehouse:
    """All models over one ``Sources``; ``run_date`` fills every ``run_at`` column."""

    def __init__(self, sources: Sources, run_date: dt.date | None = RUN_DATE):
        self.sources = sources
        self.spark = sources.spark
        self.run_date = run_date

    # base layer: each source at its latest version per record
    def base(self, name: str) -> DataFrame:
        return self.sources.current(name)

    # prep layer
    @cached_property
    def prep_orders(self) -> DataFrame:
        return staging.prep_orders(self.base("shop_orders"))

    @cached_property
    def prep_orderitems(self) -> DataFrame:
        return staging.prep_orderitems(self.base("orderitems"))

    @cached_property
    def prep_customer(self) -> DataFrame:
        return staging.prep_customer(self.base("shoppers"))

    @cached_property
    def prep_product(self) -> DataFrame:
        return staging.prep_product(self.base("products"))

    @cached_property
    def prep_category(self) -> DataFrame:
        return staging.prep_category(self.base("product_subcategories"))

    @cached_property
    def prep_subcategory(self) -> DataFrame:
        return staging.prep_subcategory(self.base("product_subcategories"))

    @cached_property
    def prep_supplier(self) -> DataFrame:
        return staging.prep_supplier(self.base("product_suppliers"))

    @cached_property
    def prep_payment_method(self) -> DataFrame:
        return staging.prep_payment_method(self.base("payment_methods"))

    @cached_property
    def prep_marketing_campaigns(self) -> DataFrame:
        return staging.prep_marketing_campaigns(self.base("marketing_campaigns"))

    @cached_property
    def prep_campaign_product_subcategory(self) -> DataFrame:
        return staging.prep_campaign_product_subcategory(self.base("campaign_subcategories"))

    @cached_property
    def prep_returns(self) -> DataFrame:
        return staging.prep_returns(self.base("product_returns"), self.prep_orders)

    @cached_property
    def prep_customer_product_ratings(self) -> DataFrame:
        return staging.prep_customer_product_ratings(self.base("product_ratings"))

    @cached_property
    def country_lookup(self) -> DataFrame:
        return self.sources.raw("country_regions")

    # star schema
    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.prep_customer, self.country_lookup, self.run_date)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.prep_product, self.prep_subcategory, self.prep_category, self.run_date)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return star.dim_supplier(self.prep_supplier, self.run_date)

    @cached_property
    def dim_payment_method(self) -> DataFrame:
        return star.dim_payment_method(self.prep_payment_method, self.run_date)

    @cached_property
    def dim_marketing_campaign(self) -> DataFrame:
        return star.dim_marketing_campaign(self.prep_marketing_campaigns, self.run_date)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dates.dim_date(self.spark)

    @cached_property
    def bridge_campaign_subcategory(self) -> DataFrame:
        return star.bridge_campaign_subcategory(self.prep_campaign_product_subcategory)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return star.fct_order_items(self.prep_orderitems, self.prep_orders)

    @cached_property
    def fct_returns(self) -> DataFrame:
        return star.fct_returns(self.prep_returns)

    @cached_property
    def fct_ratings(self) -> DataFrame:
        return star.fct_ratings(self.prep_customer_product_ratings)

    # marts
    @cached_property
    def present_sales_overview(self) -> DataFrame:
        return marts.present_sales_overview(
            self.fct_order_items, self.dim_date, self.dim_customer, self.dim_product,
            self.dim_supplier, self.dim_payment_method, self.dim_marketing_campaign,
        )

    @cached_property
    def present_customer_360(self) -> DataFrame:
        return marts.present_customer_360(self.dim_customer, self.fct_order_items, self.fct_returns, self.fct_ratings)

    @cached_property
    def present_product_performance(self) -> DataFrame:
        return marts.present_product_performance(
            self.dim_product, self.fct_order_items, self.fct_returns, self.fct_ratings
        )

    @cached_property
    def present_campaign_effectiveness(self) -> DataFrame:
        return marts.present_campaign_effectiveness(self.dim_marketing_campaign, self.fct_order_items)

    @cached_property
    def present_campaign_subcategory_performance(self) -> DataFrame:
        return marts.present_campaign_subcategory_performance(
            self.dim_marketing_campaign, self.bridge_campaign_subcategory, self.dim_product, self.fct_order_items
        )

    def model(self, name: str) -> DataFrame:
        """Any model by name (base models by their source name, prefixed ``base_``)."""
        if name.startswith("base_"):
            return self.base(name[len("base_"):])
        return getattr(self, name)

    def use(self, name: str, df: DataFrame) -> "Warehouse":
        """Read model ``name`` from ``df`` (a stored table) from now on."""
        self.__dict__[name] = df
        return self

    # Models named as in the declared checks, mapped onto the base layer.
    def checked_model(self, name: str) -> DataFrame:
        if name in CHECKED_BASE:
            source = CHECKED_BASE[name]
            if source is None:
                subcats = self.base("product_subcategories")
                return subcats.select("category_id", "category_name").distinct()
            return self.base(source)
        return getattr(self, name)


PREP_MODELS = (
    "prep_orders", "prep_orderitems", "prep_customer", "prep_product", "prep_category", "prep_subcategory",
    "prep_returns", "prep_customer_product_ratings", "prep_supplier", "prep_payment_method",
    "prep_marketing_campaigns", "prep_campaign_product_subcategory",
)
STAR_MODELS = (
    "dim_customer", "dim_product", "dim_supplier", "dim_payment_method", "dim_marketing_campaign", "dim_date",
    "bridge_campaign_subcategory", "fct_order_items", "fct_returns", "fct_ratings",
)
MART_MODELS = (
    "present_sales_overview", "present_customer_360", "present_product_performance",
    "present_campaign_effectiveness", "present_campaign_subcategory_performance",
)

# Base models of the declared checks and the source each one reads; the category
# model has no source of its own and is the distinct category pairs of subcategories.
CHECKED_BASE: dict[str, str | None] = {
    "base_orders": "shop_orders",
    "base_orderitems": "orderitems",
    "base_customer": "shoppers",
    "base_product": "products",
    "base_category": None,
    "base_subcategory": "product_subcategories",
    "base_supplier": "product_suppliers",
    "base_payment_method": "payment_methods",
    "base_marketing_campaigns": "marketing_campaigns",
    "base_campaign_product_subcategory": "campaign_subcategories",
    "base_returns": "product_returns",
    "base_customer_product_ratings": "product_ratings",
}
