"""Declared schemas of the raw extracts and the rule that picks each record's latest version."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(16, 2)
RATE = T.DecimalType(5, 4)
STARS = T.DecimalType(2, 1)


@dataclass(frozen=True)
class RawTable:
    """One raw extract: its declared columns and how versions of a record collapse.

    ``key`` names the record id. ``latest_by`` lists the columns that order the
    versions of one record, greatest first wins; an empty list means repeats are
    exact copies and any one row is kept. ``key`` of None keeps every row.
    """

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str | None = None
    latest_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


RAW_TABLES: dict[str, RawTable] = {
    t.name: t
    for t in [
        RawTable(
            "shop_orders",
            (
                ("order_id_surrogate", LONG), ("order_id", LONG), ("customer_id", LONG),
                ("order_date", DATE), ("campaign_id", LONG), ("amount", LONG),
                ("payment_method_id", LONG), ("ingested_at", TS),
            ),
            key="order_id",
            latest_by=("ingested_at", "order_id_surrogate"),
        ),
        RawTable(
            "orderitems",
            (
                ("orderitem_id", LONG), ("order_id", LONG), ("product_id", LONG),
                ("quantity", INT), ("supplier_id", LONG), ("subtotal", MONEY),
                ("discount", RATE), ("ingested_at", TS),
            ),
            key="orderitem_id",
            latest_by=("ingested_at",),
        ),
        RawTable(
            "shoppers",
            (
                ("customer_id", LONG), ("first_name", STR), ("last_name", STR),
                ("email", STR), ("country", STR), ("updated_at", TS),
            ),
            key="customer_id",
            latest_by=("updated_at",),
        ),
        RawTable(
            "products",
            (
                ("product_id", LONG), ("name", STR), ("price", MONEY),
                ("description", STR), ("subcategory_id", LONG),
            ),
            key="product_id",
        ),
        RawTable(
            "product_subcategories",
            (
                ("subcategory_id", LONG), ("subcategory_name", STR),
                ("category_id", LONG), ("category_name", STR),
            ),
        ),
        RawTable(
            "product_suppliers",
            (("supplier_id", LONG), ("supplier_name", STR), ("email", STR)),
        ),
        RawTable(
            "payment_methods",
            (("payment_method_id", LONG), ("payment_method", STR)),
        ),
        RawTable(
            "marketing_campaigns",
            (("campaign_id", LONG), ("campaign_name", STR), ("offer_week", INT)),
        ),
        RawTable(
            "campaign_subcategories",
            (
                ("campaign_product_subcategory_id", LONG), ("campaign_id", LONG),
                ("subcategory_id", LONG), ("discount", RATE),
            ),
        ),
        RawTable(
            "product_returns",
            (
                ("return_id", LONG), ("order_id", LONG), ("product_id", LONG),
                ("return_date", DATE), ("reason", STR), ("amount_refunded", MONEY),
                ("ingested_at", TS),
            ),
            key="return_id",
        ),
        RawTable(
            "product_ratings",
            (
                ("customerproductrating_id", LONG), ("customer_id", LONG),
                ("product_id", LONG), ("ratings", STARS), ("review", STR),
                ("sentiment", STR), ("ingested_at", TS),
            ),
            key="customerproductrating_id",
        ),
        RawTable(
            "country_regions",
            (("country", STR), ("region", STR), ("sub_region", STR), ("iso_code", STR)),
        ),
    ]
}

# The raw tables in the order reports list them.
RAW_ORDER: tuple[str, ...] = tuple(RAW_TABLES)
