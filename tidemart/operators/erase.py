"""Erase the personal data of customers from stored tables without changing any figure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.sources.store import TableStore

PERSONAL_COLUMNS = ("first_name", "last_name", "full_name", "customer_name", "email", "review")


BROADCAST_REQUESTS = 1_000_000  # ids that every task can hold at once, about 50 MB
REQUESTS = "erasure_requests"


def _stored_requests(store: TableStore, requests: DataFrame) -> DataFrame:
    """The customers to erase, each once, written to ``store``. Up to a million are broadcast, so no table is shuffled to find their rows."""
    store.write(REQUESTS, requests.select(F.col("customer_id").alias("_asked")).where("_asked is not null").distinct())
    asked = store.read(REQUESTS)
    return F.broadcast(asked) if asked.count() <= BROADCAST_REQUESTS else asked


def _requested(df: DataFrame, asked: DataFrame) -> DataFrame:
    """The table with ``_erase``, true on rows of requested customers."""
    return df.join(asked, F.col("customer_id") == F.col("_asked"), "left").withColumn("_erase", F.col("_asked").isNotNull()).drop("_asked")


def _any_left(df: DataFrame) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in PERSONAL_COLUMNS if c in df.columns])


def _counts(df: DataFrame, asked: DataFrame) -> tuple[int, int, int]:
    """Rows of a table, those of requested customers, and those of them that still hold a personal value."""
    return tuple(_requested(df, asked).agg(F.count("*"), F.count_if("_erase"), F.count_if(F.col("_erase") & _any_left(df))).first())


def erase_customers(store: TableStore, tables: tuple[str, ...], requests: DataFrame) -> DataFrame:
    """Set the personal columns of requested customers to NULL in every table; table_name, rows and erased_rows of each.

    Rows, ids, countries, ratings and amounts stay, so counts and sums do too.
    Only tables with something to erase get a new version: a run that was
    stopped goes on with the rest, and another run changes nothing. Versions
    that this run's store wrote before are removed; those of earlier runs are
    left to whoever keeps the folder, as are backups.
    """
    counts, asked = [], _stored_requests(store, requests)
    for name in tables:
        df = store.read(name)
        rows, erased, left = _counts(df, asked)
        if left:
            clear = lambda c: F.when(~F.col("_erase"), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c)
            store.write(name, _requested(df, asked).select(*[clear(c) for c in df.columns]))
            store.remove_own_superseded(name)
            rows, erased, left = _counts(store.read(name), asked)
        if left:
            raise ValueError(f"{name} still holds personal data of requested customers")
        counts.append((name, rows, erased))
    return store.spark.createDataFrame(counts, "table_name string, rows long, erased_rows long")
