"""Find the accounts of one person: customers connected through shared email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.text import loose_key
from tidemart.sources.store import TableStore


def email_links(shoppers: DataFrame) -> DataFrame:
    """Each customer linked to the smallest customer_id that ever had one of the same addresses.

    An address links all its customers to one of them and not to each other, so
    the links grow with the rows, also for an address that very many share.
    """
    held = shoppers.select("customer_id", loose_key(F.col("email")).alias("email")).where("email <> ''").distinct()
    smallest = held.groupBy("email").agg(F.min("customer_id").alias("other"))
    return held.join(smallest, "email").select("customer_id", "other").where("customer_id <> other").distinct()


def connected(links: DataFrame, store: TableStore) -> DataFrame:
    """``customer_id`` and ``person_id``, the smallest id within reach over any number of ``links``; linked customers only.

    Every step hands each customer's links to the smallest customer it is linked
    to, which shortens long chains by about half. All steps are written tables,
    so a lost executor never repeats earlier ones.
    """
    def stored(df: DataFrame) -> DataFrame:
        return store.read("account_links", store.write("account_links", df))

    links = stored(links.select(F.greatest("customer_id", "other").alias("a"), F.least("customer_id", "other").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("least"))
        # Larger neighbours move to the smallest one, then all but the smallest of the rest do.
        moved = stored(both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = moved.groupBy("a").agg(F.min("b").alias("least"))
        rest = moved.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = stored(rest.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("customer_id"), F.col("b").alias("person_id"))
        links = after


def person_of_customer(shoppers: DataFrame, store: TableStore) -> DataFrame:
    """Write and return the table ``persons``: every customer_id of ``shoppers`` with its person_id."""
    found = connected(email_links(shoppers), store)
    everyone = shoppers.select("customer_id").distinct().join(found, "customer_id", "left")
    store.write("persons", everyone.select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id")))
    return store.read("persons")


def totals_per_person(persons: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer mart summed over the accounts of each person."""
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(36,2)").alias(c)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return persons.join(customers, "customer_id", "left").groupBy("person_id").agg(
        F.count("*").alias("accounts"), count("total_orders"), count("total_items"), money("total_revenue"), money("total_refunded"), count("total_reviews")
    )
