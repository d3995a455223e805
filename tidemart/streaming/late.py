"""Daily order counts with a lateness cutoff on order date.

Before each row (in ``ingested_at`` order) the watermark is the greatest
order_date of rows with a strictly earlier ``ingested_at``, minus the allowed
lateness. A row dated before the watermark is dropped and counted as such;
NULL dates are dropped without being reported. Kept orders are counted once
per date however often they are repeated or corrected.

The streaming job carries the greatest date seen and the kept (date, order)
pairs that can still grow: pairs of dates already below the watermark are
final and leave the state, so state stays within the lateness window.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.sources.store import TableStore
from tidemart.streaming.jobs import feed_stream

LATENESS_DAYS = 7
STATE = "order_date date, order_id long, kept_orders long, dropped_rows long, newest_date date"


def mark_late_rows(orders: DataFrame, carried_mark: dt.date | None = None, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Each row with ``dropped``: true when its date precedes the watermark in force before it.

    A date closes when the first row of a date more than ``lateness_days`` later
    arrives; rows that arrive after that are late.
    """
    orders = orders.where(F.col("order_date").isNotNull())
    later = Window.orderBy(F.unix_date("order_date")).rangeBetween(lateness_days + 1, Window.unboundedFollowing)
    # One row per calendar date, so the window and the broadcast stay small.
    dates = orders.groupBy("order_date").agg(F.min("ingested_at").alias("_first"))
    dates = dates.select("order_date", F.min("_first").over(later).alias("_closed"))
    dropped = F.coalesce(F.col("ingested_at") > F.col("_closed"), F.lit(False))
    if carried_mark is not None:
        dropped = dropped | (F.col("order_date") < F.lit(carried_mark - dt.timedelta(days=lateness_days)))
    return orders.join(F.broadcast(dates), "order_date").select("order_id", "order_date", dropped.alias("dropped"))


def order_counts_with_late_cutoff(orders: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """The counts over one complete feed, in one pass."""
    marked = mark_late_rows(orders, None, lateness_days)
    return marked.groupBy("order_date").agg(
        F.count_distinct(F.when(~F.col("dropped"), F.col("order_id"))).alias("kept_orders"),
        F.count_if("dropped").alias("dropped_rows"),
    )


def _landed(state: DataFrame | None, rows: DataFrame, lateness_days: int) -> DataFrame:
    """The state after ``rows``: a count row for each date, and the kept orders of dates that can still grow."""
    spark = rows.sparkSession
    state = state if state is not None else spark.createDataFrame([], STATE)
    carried = state.agg(F.max("newest_date")).first()[0]
    marked = mark_late_rows(rows, carried, lateness_days)
    known = state.where(F.col("order_id").isNotNull()).select("order_date", "order_id")
    kept = marked.where(~F.col("dropped")).select("order_date", "order_id").distinct().join(known, ["order_date", "order_id"], "left_anti")
    zero = F.lit(0).cast("bigint")
    counts = kept.select("order_date", F.lit(1).cast("bigint").alias("kept_orders"), zero.alias("dropped_rows")).unionByName(
        marked.where("dropped").select("order_date", zero.alias("kept_orders"), F.lit(1).cast("bigint").alias("dropped_rows"))
    ).unionByName(state.where("order_id is null and order_date is not null").select("order_date", "kept_orders", "dropped_rows"))
    counts = counts.groupBy("order_date").agg(F.sum("kept_orders").alias("kept_orders"), F.sum("dropped_rows").alias("dropped_rows"))
    dates = [d for d in (carried, rows.agg(F.max("order_date")).first()[0]) if d]
    pairs = known.unionByName(kept)
    if dates:
        pairs = pairs.where(F.col("order_date") >= F.lit(max(dates) - dt.timedelta(days=lateness_days)))
    mark = spark.createDataFrame([(max(dates, default=None),)], "newest_date date")
    return counts.unionByName(pairs, allowMissingColumns=True).unionByName(mark, allowMissingColumns=True)


def stream_order_counts_with_late_cutoff(
    spark: SparkSession, landing: dict[str, str], root: str, lateness_days: int = LATENESS_DAYS
) -> DataFrame:
    """Run the order feed as a stream and return the per-date kept and dropped counts.

    Spark's own watermark moves once per micro-batch, this cutoff with every row,
    so the job carries one small table from batch to batch. The table names the
    micro-batch that wrote it, and one that Spark repeats is skipped.
    """
    store = TableStore(spark, root)

    def write(batch: DataFrame, number: int) -> None:
        state = store.read("order_counts") if store.exists("order_counts") else None
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        done = state.select("query", "batch").first() if state is not None else None
        if done is not None and done["query"] != query:
            state = done = None  # a new checkpoint reads the feed from the start
        if done is None or done["batch"] < number:
            rows = batch.select("order_id", "order_date", "ingested_at")
            store.write("order_counts", _landed(state.drop("query", "batch") if state is not None else None, rows, lateness_days).withColumns({"query": F.lit(query), "batch": F.lit(number)}))

    writer = feed_stream(spark, landing).writeStream.foreachBatch(write).option("checkpointLocation", posixpath.join(root, "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    return store.read("order_counts").where("order_id is null and order_date is not null").select("order_date", "kept_orders", "dropped_rows")
