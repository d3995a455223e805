"""Declarative data checks and the report that runs them.

Each check returns its violations; a check passes when there are none. The
report runs every rule of every model and gives one row per (model, column,
check) with the number of failures, counted as the violation rows the check
returns: NULL rows for not_null, repeated values for unique, orphan child rows
for relationships and distinct unaccepted values for accepted_values.

The report counts the NULLs of all columns of a model in one aggregation. Every
other rule reads only its own column and groups it by value. It is generated as
one SQL statement over session views.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYMENT_METHODS = ("cash", "credit card", "debit card", "net banking", "upi")
SENTIMENTS = ("good", "bad")
RATING_TIERS = ("high", "medium", "low")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key is missing from the parent (an anti join)."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: tuple[str, ...]) -> DataFrame:
    """Non-NULL values outside the list, with the rows carrying each."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


@dataclass(frozen=True)
class Rules:
    """The checks declared on one model."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    relationships: tuple[tuple[str, str, str], ...] = ()  # (column, parent model, parent column)
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def count(self) -> int:
        return len(self.not_null) + len(self.unique) + len(self.relationships) + len(self.accepted)


def _rel(*pairs: str) -> tuple[tuple[str, str, str], ...]:
    """Relationships written as 'column>parent_model'; the parent column has the child column's name."""
    out = []
    for p in pairs:
        col, parent = p.split(">")
        out.append((col, parent, col))
    return tuple(out)


# The declared checks of every model: 223 not_null, 50 unique, 37 relationships, 8 accepted_values.
MODEL_RULES: dict[str, Rules] = {
    "base_campaign_product_subcategory": Rules(
        ("campaign_product_subcategory_id", "campaign_id", "subcategory_id", "discount"),
        ("campaign_product_subcategory_id",),
        _rel("campaign_id>base_marketing_campaigns", "subcategory_id>base_subcategory"),
    ),
    "base_category": Rules(("category_id", "category_name"), ("category_id", "category_name")),
    "base_customer": Rules(
        ("customer_id", "first_name", "last_name", "email", "country"), ("customer_id", "email")
    ),
    "base_customer_product_ratings": Rules(
        ("customerproductrating_id", "customer_id", "product_id", "ratings", "review", "sentiment"),
        ("customerproductrating_id",),
        _rel("customer_id>base_customer", "product_id>base_product"),
        {"sentiment": SENTIMENTS},
    ),
    "base_marketing_campaigns": Rules(("campaign_id", "campaign_name", "offer_week"), ("campaign_id", "campaign_name")),
    "base_orderitems": Rules(
        ("orderitem_id", "order_id", "product_id", "quantity", "supplier_id", "subtotal", "discount"),
        ("orderitem_id",),
        _rel("order_id>base_orders", "product_id>base_product", "supplier_id>base_supplier"),
    ),
    "base_orders": Rules(
        ("order_id_surrogate", "order_id", "customer_id", "order_date", "amount", "payment_method_id"),
        ("order_id_surrogate", "order_id"),
        _rel("customer_id>base_customer", "campaign_id>base_marketing_campaigns", "payment_method_id>base_payment_method"),
    ),
    "base_payment_method": Rules(
        ("payment_method_id", "payment_method"), ("payment_method_id", "payment_method"), (),
        {"payment_method": PAYMENT_METHODS},
    ),
    "base_product": Rules(
        ("product_id", "name", "price", "description", "subcategory_id"), ("product_id",),
        _rel("subcategory_id>base_subcategory"),
    ),
    "base_returns": Rules(
        ("return_id", "order_id", "product_id", "return_date", "reason", "amount_refunded"), ("return_id",),
        _rel("order_id>base_orders", "product_id>base_product"),
    ),
    "base_subcategory": Rules(
        ("subcategory_id", "subcategory_name", "category_id"), ("subcategory_id",), _rel("category_id>base_category")
    ),
    "base_supplier": Rules(("supplier_id", "supplier_name", "email"), ("supplier_id", "email")),
    "prep_campaign_product_subcategory": Rules(
        ("campaign_product_subcategory_id", "campaign_id", "subcategory_id", "discount"),
        ("campaign_product_subcategory_id",),
        _rel("campaign_id>prep_marketing_campaigns", "subcategory_id>prep_subcategory"),
    ),
    "prep_category": Rules(("category_id", "category_name"), ("category_id",)),
    "prep_customer": Rules(
        ("customer_id", "first_name", "last_name", "full_name", "email", "country"), ("customer_id", "email")
    ),
    "prep_customer_product_ratings": Rules(
        ("customerproductrating_id", "customer_id", "product_id", "ratings", "rating_tier", "review", "sentiment"),
        ("customerproductrating_id",),
        _rel("customer_id>prep_customer", "product_id>prep_product"),
        {"rating_tier": RATING_TIERS, "sentiment": SENTIMENTS},
    ),
    "prep_marketing_campaigns": Rules(("campaign_id", "campaign_name", "offer_week"), ("campaign_id",)),
    "prep_orderitems": Rules(
        ("orderitem_id", "order_id", "product_id", "quantity", "supplier_id", "subtotal", "discount", "discounted_subtotal"),
        ("orderitem_id",),
        _rel("order_id>prep_orders", "product_id>prep_product", "supplier_id>prep_supplier"),
    ),
    "prep_orders": Rules(
        ("order_id_surrogate", "order_id", "customer_id", "order_date", "is_campaign_order", "amount", "payment_method_id"),
        ("order_id_surrogate", "order_id"),
        _rel("customer_id>prep_customer", "campaign_id>prep_marketing_campaigns", "payment_method_id>prep_payment_method"),
    ),
    "prep_payment_method": Rules(
        ("payment_method_id", "payment_method"), ("payment_method_id", "payment_method"), (),
        {"payment_method": PAYMENT_METHODS},
    ),
    "prep_product": Rules(
        ("product_id", "name", "price", "subcategory_id"), ("product_id",), _rel("subcategory_id>prep_subcategory")
    ),
    "prep_returns": Rules(
        ("return_id", "order_id", "product_id", "return_date", "reason", "amount_refunded"), ("return_id",),
        _rel("order_id>prep_orders", "product_id>prep_product"),
    ),
    "prep_subcategory": Rules(
        ("subcategory_id", "subcategory_name", "category_id"), ("subcategory_id",), _rel("category_id>prep_category")
    ),
    "prep_supplier": Rules(("supplier_id", "supplier_name", "email"), ("supplier_id",)),
    "bridge_campaign_subcategory": Rules(
        ("campaign_product_subcategory_id", "campaign_id", "subcategory_id", "discount"),
        ("campaign_product_subcategory_id",),
        _rel("campaign_id>dim_marketing_campaign"),
    ),
    "dim_customer": Rules(
        ("customer_id", "first_name", "last_name", "full_name", "email", "country", "run_at"), ("customer_id", "email")
    ),
    "dim_date": Rules(
        (
            "date_day", "day_of_week_number", "day_of_week_name", "day_of_month", "is_weekend", "week_start_date",
            "week_of_year", "month_number", "month_name", "quarter_number", "quarter_name", "year",
        ),
        ("date_day",),
    ),
    "dim_marketing_campaign": Rules(("campaign_id", "campaign_name", "offer_week", "run_at"), ("campaign_id",)),
    "dim_payment_method": Rules(
        ("payment_method_id", "payment_method", "run_at"), ("payment_method_id", "payment_method"), (),
        {"payment_method": PAYMENT_METHODS},
    ),
    "dim_product": Rules(
        ("product_id", "product_name", "product_price", "subcategory_id", "subcategory", "category", "run_at"),
        ("product_id",),
    ),
    "dim_supplier": Rules(("supplier_id", "supplier_name", "supplier_email", "run_at"), ("supplier_id",)),
    "fct_order_items": Rules(
        (
            "orderitem_id", "order_id", "order_date", "customer_id", "product_id", "supplier_id", "payment_method_id",
            "is_campaign_order", "quantity", "subtotal", "discount", "discounted_subtotal",
        ),
        ("orderitem_id",),
        _rel(
            "customer_id>dim_customer", "product_id>dim_product", "supplier_id>dim_supplier",
            "payment_method_id>dim_payment_method", "campaign_id>dim_marketing_campaign",
        ),
    ),
    "fct_ratings": Rules(
        ("customerproductrating_id", "customer_id", "product_id", "ratings", "rating_tier", "review", "sentiment"),
        ("customerproductrating_id",),
        _rel("customer_id>dim_customer", "product_id>dim_product"),
        {"rating_tier": RATING_TIERS, "sentiment": SENTIMENTS},
    ),
    "fct_returns": Rules(
        ("return_id", "order_id", "product_id", "return_date", "reason", "amount_refunded"), ("return_id",),
        _rel("product_id>dim_product"),
    ),
    "present_campaign_effectiveness": Rules(
        (
            "campaign_id", "campaign_name", "offer_week", "total_orders", "total_items", "total_revenue",
            "total_discounts_given", "campaign_driven_revenue",
        ),
        ("campaign_id",),
    ),
    "present_campaign_subcategory_performance": Rules(
        (
            "campaign_id", "campaign_name", "offer_week", "subcategory_id", "subcategory", "category",
            "campaign_discount_rate", "total_orders", "total_items", "total_revenue", "total_discounts_given",
        ),
    ),
    "present_customer_360": Rules(
        (
            "customer_id", "full_name", "email", "country", "total_orders", "total_items", "total_revenue",
            "total_discount_given", "total_returns", "total_refunded", "total_reviews",
        ),
        ("customer_id", "email"),
    ),
    "present_product_performance": Rules(
        (
            "product_id", "product_name", "category", "subcategory", "product_price", "total_orders",
            "total_units_sold", "total_revenue", "total_returns", "total_refunded", "total_reviews",
        ),
        ("product_id",),
    ),
    "present_sales_overview": Rules(
        (
            "orderitem_id", "order_id", "order_date", "quantity", "subtotal", "discount", "discounted_subtotal",
            "is_campaign_order", "customer_id",
        ),
        ("orderitem_id",),
    ),
}

LAYERS: dict[str, tuple[str, ...]] = {
    "base": tuple(m for m in MODEL_RULES if m.startswith("base_")),
    "prep": tuple(m for m in MODEL_RULES if m.startswith("prep_")),
    "star": tuple(m for m in MODEL_RULES if m.startswith(("dim_", "fct_", "bridge_"))),
    "marts": tuple(m for m in MODEL_RULES if m.startswith("present_")),
}


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _s(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def model_report_sql(name: str, view: str, rules: Rules, view_of) -> str:
    """SQL for the failures of every rule of one model.

    A single aggregation counts NULLs. Each relationship counts
    the model's rows per key first and then looks for the few distinct keys in
    the parent, so no join meets every row or a frequent key. Unique columns are
    grouped to count repeated values, accepted-value columns to count distinct
    unaccepted ones. ``view_of(model_name)`` names a parent's view.
    """
    parts = []
    counts, labels = [], []
    for col, parent, pcol in rules.relationships:
        parts.append(
            f"SELECT {_s(name)} AS model, {_s(col)} AS column_name, 'relationships' AS check, coalesce(sum(n), 0) AS failures "
            f"FROM (SELECT {_q(col)} AS k, count(*) AS n FROM {view} WHERE {_q(col)} IS NOT NULL GROUP BY {_q(col)}) c "
            f"LEFT ANTI JOIN {view_of(parent)} p ON c.k = p.{_q(pcol)}"
        )
    for c in rules.not_null:
        counts.append(f"count_if(t.{_q(c)} IS NULL)")
        labels.append((c, "not_null"))
    if counts:
        aggs = ", ".join(f"{x} AS n{i}" for i, x in enumerate(counts))
        stack = ", ".join(f"{_s(c)}, {_s(k)}, CAST(n{i} AS BIGINT)" for i, (c, k) in enumerate(labels))
        parts.append(
            f"SELECT {_s(name)} AS model, stack({len(labels)}, {stack}) AS (column_name, check, failures) "
            f"FROM (SELECT {aggs} FROM {view} t)"
        )
    for c in rules.unique:
        # Grouped as the column's own type: nearly every value is a group, so the width of a group is what the shuffle carries.
        parts.append(
            f"SELECT {_s(name)} AS model, {_s(c)} AS column_name, 'unique' AS check, count_if(n > 1) AS failures "
            f"FROM (SELECT count(*) AS n FROM {view} WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)})"
        )
    for c, values in rules.accepted.items():
        parts.append(
            f"SELECT {_s(name)} AS model, {_s(c)} AS column_name, 'accepted_values' AS check, count(*) AS failures "
            f"FROM (SELECT DISTINCT {_q(c)} FROM {view} WHERE {_q(c)} IS NOT NULL AND {_q(c)} NOT IN ({', '.join(_s(v) for v in values)}))"
        )
    return "\nUNION ALL\n".join(parts)


REPORT_COLUMNS = ("model", "column_name", "check", "failures", "passed")


def quality_report(models: dict[str, DataFrame], rules: dict[str, Rules] = MODEL_RULES) -> DataFrame:
    """Run every rule of the given models; one row per (model, column, check) with its failures.

    The models are exposed as session views with names unique to this call and
    the whole report is one SQL statement, analysed once. The views are dropped
    once the statement is analysed; the returned DataFrame keeps their plans.
    """
    first = next(iter(models.values()))
    spark = first.sparkSession
    token = uuid.uuid4().hex[:10]
    views = {name: f"_check_{token}_{i}" for i, name in enumerate(models)}
    for name, df in models.items():
        df.createOrReplaceTempView(views[name])
    try:
        parts = [
            model_report_sql(name, views[name], rules[name], views.__getitem__)
            for name in models
            if name in rules and rules[name].count
        ]
        sql = f"SELECT *, failures = 0 AS passed FROM ({' UNION ALL '.join(f'({p})' for p in parts)})"
        return spark.sql(sql)
    finally:
        for v in views.values():
            spark.catalog.dropTempView(v)


def model_report(name: str, df: DataFrame, rules: Rules, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """The report of one model; ``parents`` holds the models its relationships point to."""
    models = {name: df, **(parents or {})}
    return quality_report(models, {name: rules}).where(F.col("model") == name)


def key_cardinality(df: DataFrame, *key: str) -> DataFrame:
    """Rows per key, of one or more columns, to see fan-out before a table is joined. NULL is a value of its own."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
