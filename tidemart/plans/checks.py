"""Source-level data checks: required columns, unique keys, foreign keys, accepted values, quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.quality import PAYMENT_METHODS, SENTIMENTS, check_relationships, key_cardinality
from tidemart.sources.schemas import RAW_ORDER, RAW_TABLES

# Columns declared unique on the sources, per table.
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id_surrogate", "order_id"),
    "orderitems": ("orderitem_id",),
    "shoppers": ("customer_id", "email"),
    "products": ("product_id",),
    "product_subcategories": ("subcategory_id",),
    "product_suppliers": ("supplier_id", "email"),
    "payment_methods": ("payment_method_id", "payment_method"),
    "marketing_campaigns": ("campaign_id", "campaign_name"),
    "campaign_subcategories": ("campaign_product_subcategory_id",),
    "product_returns": ("return_id",),
    "product_ratings": ("customerproductrating_id",),
}

# Declared relationships of the sources: (child table, column, parent table); the parent column has the same name.
RELATIONSHIPS: tuple[tuple[str, str, str], ...] = (
    ("shop_orders", "customer_id", "shoppers"),
    ("shop_orders", "campaign_id", "marketing_campaigns"),
    ("shop_orders", "payment_method_id", "payment_methods"),
    ("orderitems", "order_id", "shop_orders"),
    ("orderitems", "product_id", "products"),
    ("orderitems", "supplier_id", "product_suppliers"),
    ("products", "subcategory_id", "product_subcategories"),
    ("product_returns", "order_id", "shop_orders"),
    ("product_returns", "product_id", "products"),
    ("product_ratings", "customer_id", "shoppers"),
    ("product_ratings", "product_id", "products"),
    ("campaign_subcategories", "campaign_id", "marketing_campaigns"),
    ("campaign_subcategories", "subcategory_id", "product_subcategories"),
)

ACCEPTED: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("payment_methods", "payment_method", PAYMENT_METHODS),
    ("product_ratings", "sentiment", SENTIMENTS),
)

# The one source column that may be NULL.
OPTIONAL_COLUMNS = {("shop_orders", "campaign_id")}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def null_required_columns(base: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column of the base tables, one scan per table."""
    parts = []
    for name in RAW_ORDER:
        cols = [c for c in RAW_TABLES[name].names if (name, c) not in OPTIONAL_COLUMNS]
        wide = base[name].agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
        parts.append(
            wide.select(F.expr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)")).select(
                F.lit(name).alias("table_name"), "column_name",
                F.col("null_rows").cast("bigint").alias("null_rows"),
                (F.col("null_rows") == 0).alias("passed"),
            )
        )
    return _union(parts)


def duplicate_key_values(base: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL values repeated in columns declared unique, with their occurrences."""
    parts = []
    for name, cols in UNIQUE_COLUMNS.items():
        for c in cols:
            parts.append(
                base[name].where(F.col(c).isNotNull())
                .groupBy(F.col(c).cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
            )
    return _union(parts)


def orphan_foreign_keys(base: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key values with no parent row, with the child rows carrying each."""
    parts = []
    for child, col, parent in RELATIONSHIPS:
        parts.append(
            check_relationships(key_cardinality(base[child], col), col, base[parent], col)
            .withColumn("value", F.col(col).cast("bigint"))
            .select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), "value", "rows")
        )
    return _union(parts)


def unaccepted_values(base: dict[str, DataFrame]) -> DataFrame:
    """Values outside the accepted lists (exact comparison), with the rows carrying each."""
    parts = []
    for table, col, values in ACCEPTED:
        parts.append(
            base[table].where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows")
        )
    return _union(parts)


QUARANTINE_REASONS = ("null_field", "bad_quantity", "bad_discount", "unknown_order", "unknown_product", "unknown_supplier")


def item_failures(items: DataFrame, orders: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every current line item with one boolean column per failure reason.

    Parent lookups are left semi-style existence flags from left joins to the
    distinct parent keys, so an item is never repeated.
    """
    def keys(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.where(F.col(col).isNotNull()).select(col).distinct().withColumn(flag, F.lit(True))

    j = (
        items.join(keys(orders, "order_id", "_has_order"), "order_id", "left")
        .join(keys(products, "product_id", "_has_product"), "product_id", "left")
        .join(keys(suppliers, "supplier_id", "_has_supplier"), "supplier_id", "left")
    )
    required = ["order_id", "product_id", "quantity", "supplier_id", "subtotal", "discount"]
    null_field = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return j.select(
        *items.columns,
        null_field.alias("null_field"),
        F.coalesce(F.col("quantity") < 1, F.lit(False)).alias("bad_quantity"),
        F.coalesce((F.col("discount") < 0) | (F.col("discount") > 1), F.lit(False)).alias("bad_discount"),
        (F.col("order_id").isNotNull() & F.col("_has_order").isNull()).alias("unknown_order"),
        (F.col("product_id").isNotNull() & F.col("_has_product").isNull()).alias("unknown_product"),
        (F.col("supplier_id").isNotNull() & F.col("_has_supplier").isNull()).alias("unknown_supplier"),
    )


def reasons_column() -> F.Column:
    return F.concat_ws(",", *[F.when(F.col(r), F.lit(r)) for r in QUARANTINE_REASONS])


def split_items(flagged: DataFrame, item_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid items unchanged, quarantined items with their reasons)."""
    any_fail = reduce(lambda a, b: a | b, [F.col(r) for r in QUARANTINE_REASONS])
    valid = flagged.where(~any_fail).select(*item_columns)
    quarantine = flagged.where(any_fail).select(*item_columns, reasons_column().alias("reasons"))
    return valid, quarantine


def reason_counts(flagged: DataFrame) -> DataFrame:
    """Items failing each reason, all six reasons listed."""
    wide = flagged.agg(*[F.count_if(F.col(r)).alias(r) for r in QUARANTINE_REASONS])
    stack = ", ".join(f"'{r}', {r}" for r in QUARANTINE_REASONS)
    return wide.select(F.expr(f"stack({len(QUARANTINE_REASONS)}, {stack}) as (reason, items)")).select(
        "reason", F.col("items").cast("bigint")
    )
