"""The state a daily incremental schedule leaves behind, computed without running every day.

A schedule runs at midnight on each day of [first_run, last_run]. The run at
midnight R sees the rows ingested before R (each record at its latest version
among them), computes the sales fact from them, and merges into the target
the fact rows whose order_date is strictly later than the target's greatest
order_date before the run. The first run that sees any item creates the
target with everything it sees.

Running that loop costs one Spark job chain per day. Instead, every line
item's fact row is expressed as a sequence of *states*, each constant over a
range of runs [a, b] (it changes only when a new version of the item or of
its order becomes visible). Then:

* The target's mark before run R is the greatest order_date of any state that
  started before R: a state starting at a is part of the fact at run a, so its
  date reached the target's maximum by then, and the maximum never falls.
* A state is merged by some run of its range exactly when its date beats the
  mark before its first run (the mark only rises), or it starts at the
  creating run.
* An item ends as its latest merged state.

The per-day marks form a table with one row per run day, bounded by the
schedule's length, so it is broadcast to the state rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.columns import apply_discount
from tidemart.plans.star import FACT_ORDER_ITEMS_COLUMNS

NO_END = dt.date(9999, 12, 31)


def _first_seen(stamp: Column, first_run: dt.date) -> Column:
    """Run day (as a date) of the first midnight strictly after ``stamp``, not before the first run."""
    return F.greatest(F.date_add(F.to_date(stamp), 1), F.lit(first_run))


def _states(versions: DataFrame, key: str, order: list[str], first_run: dt.date, last_run: dt.date) -> DataFrame:
    """One row per (key, run day on which a newer version became visible), with its run range.

    ``order`` starts with ``ingested_at``, so versions in that order become
    visible in it, too, and one window finds the last of each day.
    """
    v = versions.withColumn("_a", _first_seen(F.col("ingested_at"), first_run)).where(F.col("_a") <= F.lit(last_run))
    following = v.withColumn("_next", F.lead("_a").over(Window.partitionBy(key).orderBy(*order)))
    last_of_day = following.where(F.col("_next").isNull() | (F.col("_next") > F.col("_a")))
    return last_of_day.withColumn("_b", F.coalesce(F.date_sub("_next", 1), F.lit(last_run))).drop("_next")


def order_item_states(items: DataFrame, orders: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Every state of each item's fact row that runs in [first_run, last_run] see, with ``a``, the first run that does.

    ``items`` and ``orders`` are the raw feeds with their ``ingested_at``; a
    state keeps that of its item version.
    """
    it = _states(
        items.select("orderitem_id", "order_id", "product_id", "quantity", "supplier_id", "subtotal", "discount", "ingested_at"),
        "orderitem_id", ["ingested_at"], first_run, last_run,
    ).select(
        "orderitem_id", "order_id", "product_id", "quantity", "supplier_id", "subtotal", "discount",
        apply_discount("subtotal", "discount").alias("discounted_subtotal"),
        "ingested_at", F.col("_a").alias("ia"), F.col("_b").alias("ib"),
    )
    od = _states(
        orders.select("order_id", "order_id_surrogate", "order_date", "customer_id", "payment_method_id", "campaign_id", "ingested_at"),
        "order_id", ["ingested_at", "order_id_surrogate"], first_run, last_run,
    )
    # Before an order's first version is visible its items carry NULL order columns.
    gaps = (
        od.groupBy("order_id")
        .agg(F.min("_a").alias("_first"))
        .where(F.col("_first") > F.lit(first_run))
        .select(
            F.col("order_id").alias("o_order_id"),
            F.lit(None).cast("date").alias("order_date"),
            F.lit(None).cast("bigint").alias("customer_id"),
            F.lit(None).cast("bigint").alias("payment_method_id"),
            F.lit(None).cast("bigint").alias("campaign_id"),
            F.lit(None).cast("boolean").alias("is_campaign_order"),
            F.lit(first_run).alias("oa"),
            F.date_sub("_first", 1).alias("ob"),
        )
    )
    order_states = od.select(
        F.col("order_id").alias("o_order_id"), "order_date", "customer_id", "payment_method_id", "campaign_id",
        F.col("campaign_id").isNotNull().alias("is_campaign_order"),
        F.col("_a").alias("oa"), F.col("_b").alias("ob"),
    ).unionByName(gaps)

    overlap = (
        (F.col("order_id") == F.col("o_order_id"))
        & (F.col("oa") <= F.col("ib"))
        & (F.col("ia") <= F.col("ob"))
    )
    return it.join(order_states, overlap, "left").select(
        *FACT_ORDER_ITEMS_COLUMNS, "ingested_at",
        F.when(F.col("oa").isNull(), F.col("ia")).otherwise(F.greatest("ia", "oa")).alias("a"),
    )


def _with_marks(states: DataFrame) -> tuple[DataFrame, Column]:
    """The marks of the schedule's days, and whether a state of a day is loaded given that day's marks."""
    # Mark before each start day: greatest order_date over states that started earlier.
    # One row per run day of the schedule, so the window and the broadcast are bounded.
    by_day = states.groupBy("a").agg(F.max("order_date").alias("day_max"))
    ordered = Window.orderBy("a")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A first run without any date leaves the target's greatest date NULL, and nothing is later than that.
    marks = by_day.select(
        "a",
        F.max("day_max").over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("mark"),
        F.min("a").over(whole).alias("created"),
        F.first("day_max").over(whole).alias("first_mark"),
    )
    loaded = (F.col("a") == F.col("created")) | (F.col("first_mark").isNotNull() & (F.col("order_date") > F.col("mark")))
    return F.broadcast(marks), loaded


def replayed_order_items(
    items: DataFrame,
    orders: DataFrame,
    first_run: dt.date,
    last_run: dt.date,
) -> DataFrame:
    """Final target of a daily incremental line-item load over [first_run, last_run].

    ``items`` and ``orders`` are the raw feeds with their ``ingested_at``.
    Returns the target with the sales fact's columns, one row per loaded item.
    """
    return loaded_items(order_item_states(items, orders, first_run, last_run))


def loaded_items(states: DataFrame) -> DataFrame:
    """What a schedule that saw ``states`` leaves in its target. They are read twice, so stored ones save work."""
    marks, is_loaded = _with_marks(states)
    loaded = states.join(marks, "a", "inner").where(is_loaded)
    last = Window.partitionBy("orderitem_id").orderBy(F.col("a").desc())
    return (
        loaded.withColumn("_r", F.row_number().over(last))
        .where("_r = 1")
        .select(*FACT_ORDER_ITEMS_COLUMNS)
    )


def stale_or_missing(states: DataFrame, last_run: dt.date) -> DataFrame:
    """Items of the full fact that the schedule's target lacks ('missing') or holds at other values ('stale').

    ``states`` are those of a schedule without end, stored, as they are read
    twice. An item's last state is its row in the full fact, and the last one
    loaded up to ``last_run`` is its row in the target, so both come from one
    shuffle by item.
    """
    marks, is_loaded = _with_marks(states.where(F.col("a") <= F.lit(last_run)))
    # Dealt out by hand, because the window would shuffle the values twice: as columns and as the struct.
    by_item = states.join(marks, "a", "left").select(*states.columns, is_loaded.alias("_loaded")).repartition("orderitem_id")
    values = F.struct(*FACT_ORDER_ITEMS_COLUMNS)
    in_order = Window.partitionBy("orderitem_id").orderBy("a")
    target = F.last(F.when(F.col("_loaded"), values), ignorenulls=True).over(in_order)
    last = by_item.withColumns({"_target": target, "_next": F.lead("a").over(in_order)}).where("_next IS NULL")
    status = F.when(F.col("_target").isNull(), "missing").when(~F.col("_target").eqNullSafe(values), "stale")
    return last.select("orderitem_id", status.alias("status"), "order_date", "ingested_at").where(F.col("status").isNotNull())
