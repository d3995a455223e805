"""Streaming jobs over landing folders of the raw feeds.

Each feed lands as Parquet files in its own folder. The feeds of one job are
read as one stream (tagged by feed) and grouped by order, so line items and
returns meet their order whichever lands first. Only the orders touched by a
micro-batch are computed anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.columns import apply_discount
from tidemart.operators import history as hist
from tidemart.plans import checks, star
from tidemart.sources.raw import latest_versions
from tidemart.sources.schemas import RAW_TABLES
from tidemart.streaming.results import newest, run

REVENUE = "decimal(26,2)"
SHOPPER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "country"]
ORDER_COLUMNS = ["order_date", "customer_id", "payment_method_id", "campaign_id"]


def feed_stream(spark: SparkSession, landing: dict[str, str]) -> DataFrame:
    """One stream of all feeds: a ``_feed`` tag plus every feed's columns (absent ones NULL)."""
    parts = [
        spark.readStream.schema(RAW_TABLES[name].schema).parquet(folder).withColumn("_feed", F.lit(name))
        for name, folder in landing.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _of_feed(name: str, value: Column) -> Column:
    return F.when(F.col("_feed") == name, value)


def with_order(feeds: DataFrame, child: str) -> DataFrame:
    """Rows of the feed ``child`` with the latest version of their order as the struct ``order`` (NULL until it lands).

    The state holds an order's latest version and the different rows that name
    it, repeats once. Both are as small as an order.
    """
    newest_order = F.max_by(
        _of_feed("shop_orders", F.struct(*ORDER_COLUMNS)), _of_feed("shop_orders", F.struct("ingested_at", "order_id_surrogate"))
    )
    children = F.collect_set(_of_feed(child, F.struct(*[c for c in RAW_TABLES[child].names if c != "order_id"])))
    return feeds.groupBy("order_id").agg(newest_order.alias("order"), children.alias("children")).select("order_id", "order", F.inline_outer("children"))


def _latest(spark: SparkSession, results: str, child: str) -> DataFrame:
    """The latest version of each record, which may have moved from one order to another."""
    rows = newest(spark, results, "order_id", once=False)
    return latest_versions(rows.where(F.col(RAW_TABLES[child].key).isNotNull()), RAW_TABLES[child])


def _sales(rows: DataFrame) -> DataFrame:
    order = F.col("order")
    return rows.withColumns({c: order[c] for c in ORDER_COLUMNS}).withColumns({
        "is_campaign_order": F.when(order.isNotNull(), order["campaign_id"].isNotNull()),
        "discounted_subtotal": apply_discount("subtotal", "discount"),
    }).select(*star.FACT_ORDER_ITEMS_COLUMNS, "ingested_at")


def stream_order_items_fact(spark: SparkSession, landing: dict[str, str], root: str) -> DataFrame:
    """Keep the sales fact current from the line-item and order feeds; returns the fact."""
    results = run(with_order(feed_stream(spark, landing), "orderitems"), root, _sales)
    return _latest(spark, results, "orderitems").select(*star.FACT_ORDER_ITEMS_COLUMNS)


def _returns(rows: DataFrame) -> DataFrame:
    days = F.datediff("return_date", F.col("order")["order_date"])
    return rows.withColumn("days_to_return", days).select(*star.FACT_RETURNS_COLUMNS)


def stream_returns_fact(spark: SparkSession, landing: dict[str, str], root: str) -> DataFrame:
    """Keep the returns fact current from the returns and order feeds; returns the fact."""
    results = run(with_order(feed_stream(spark, landing), "product_returns"), root, _returns)
    return _latest(spark, results, "product_returns")


def stream_daily_revenue(spark: SparkSession, landing: dict[str, str], root: str) -> DataFrame:
    """Revenue and items per order date from the streamed fact, in which a change has replaced what it corrects."""
    return stream_order_items_fact(spark, landing, root).groupBy("order_date").agg(
        F.count("*").alias("items"), F.sum("discounted_subtotal").cast(REVENUE).alias("revenue")
    )


def stream_quality_violation_counts(
    spark: SparkSession, landing: dict[str, str], lookups: dict[str, DataFrame], root: str
) -> DataFrame:
    """Current items failing each check, judged again when they or their order land; all six reasons reported."""

    no_orders = spark.createDataFrame([], "order_id long")

    def flags(rows: DataFrame) -> DataFrame:
        judged = checks.item_failures(rows, no_orders, lookups["products"], lookups["product_suppliers"])
        return judged.withColumn("unknown_order", F.col("order_id").isNotNull() & F.col("order").isNull()).drop("order")

    results = run(with_order(feed_stream(spark, landing), "orderitems"), root, flags)
    return checks.reason_counts(_latest(spark, results, "orderitems"))


def stream_customer_history(spark: SparkSession, landing: dict[str, str], root: str) -> DataFrame:
    """Event-time type-2 history of email and country from the shopper change feed.

    The state holds every version of a customer, so one that lands out of order
    rebuilds that customer's history in stamp order.
    """
    versions = F.collect_set(F.struct(*SHOPPER_COLUMNS[1:], "updated_at"))
    customers = feed_stream(spark, landing).groupBy("customer_id").agg(versions.alias("versions")).select("customer_id", F.inline("versions"))
    results = run(customers, root, lambda rows: hist.event_time_history(rows, "customer_id", "updated_at", ["email", "country"]))
    return newest(spark, results, "customer_id")
