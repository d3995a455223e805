"""What a report showed at earlier times, from the landing times of the record versions.

Two time axes: the month that a sale belongs to, and the month start at which it
was looked at. Nothing is computed once per month start. Each version of a line
item, joined to each version of its order, counts from the first month start
that knew both to the one that knew a newer version. So it adds its revenue at
one month start and withdraws it at another, and running sums over these changes
give every month start in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.columns import apply_discount


def _known_versions(versions: DataFrame, key: str, newest: list[Column], first: dt.date, last: dt.date) -> DataFrame:
    """Versions that some month start saw as the latest of their key, with the first that did (``since``) and the next that did not (``until``)."""
    since = F.greatest(F.add_months(F.trunc("ingested_at", "month"), 1), F.lit(first))
    seen = versions.withColumn("since", since).where(F.col("since") <= F.lit(last))
    latest = Window.partitionBy(key, "since").orderBy(*newest)
    seen = seen.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n", "ingested_at")
    return seen.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))


def revenue_restatements(items: DataFrame, orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Items and revenue of each order month as known at every month start from ``first`` to ``last``.

    ``items`` and ``orders`` are the raw feeds with ``ingested_at``; a month
    start knows the rows that landed before it. One row per order_month and
    known_at with known items; ``revenue_change`` is the change since the month
    start before.
    """
    i = _known_versions(items.select("orderitem_id", "order_id", "subtotal", "discount", "ingested_at"), "orderitem_id", [F.col("ingested_at").desc()], first, last)
    o = _known_versions(
        orders.select("order_id", "order_id_surrogate", "order_date", "ingested_at"), "order_id",
        [F.col("ingested_at").desc(), F.col("order_id_surrogate").desc()], first, last,
    ).where(F.col("order_date").isNotNull())
    i = i.select("order_id", F.coalesce(apply_discount("subtotal", "discount"), F.lit(0)).alias("revenue"), F.col("since").alias("i_since"), F.col("until").alias("i_until"))
    o = o.select("order_id", F.trunc("order_date", "month").alias("order_month"), F.col("since").alias("o_since"), F.col("until").alias("o_until"))
    since, until = F.greatest("i_since", "o_since"), F.least("i_until", "o_until")  # least skips NULL, a version without end
    counted = i.join(o, "order_id").where(until.isNull() | (since < until))
    change = lambda at, sign: F.struct(at.alias("known_at"), F.lit(sign).alias("items"), (F.col("revenue") * sign).cast("decimal(18,2)").alias("revenue"))
    changes = counted.select("order_month", F.inline(F.array(change(since, 1), change(until, -1)))).where(F.col("known_at").isNotNull())
    changes = changes.groupBy("order_month", "known_at").agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))

    # From here on there is at most a row for each order month and month start.
    starts = changes.groupBy("order_month").agg(F.min("known_at").alias("_first"))
    grid = starts.select("order_month", F.explode(F.sequence("_first", F.lit(last), F.expr("interval 1 month"))).alias("known_at"))
    so_far = Window.partitionBy("order_month").orderBy("known_at").rowsBetween(Window.unboundedPreceding, 0)
    known = grid.join(changes, ["order_month", "known_at"], "left").select(
        "order_month", "known_at", F.sum("items").over(so_far).alias("items"),
        F.sum("revenue").over(so_far).cast("decimal(26,2)").alias("revenue"),
    )
    before = F.coalesce(F.lag("revenue").over(Window.partitionBy("order_month").orderBy("known_at")), F.lit(0))
    return known.withColumn("revenue_change", (F.col("revenue") - before).cast("decimal(27,2)")).where("items > 0").select(
        "order_month", F.col("known_at").cast("timestamp_ntz").alias("known_at"), "items", "revenue", "revenue_change"
    )
