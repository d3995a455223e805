"""Split the source tables into rows that pass every declared check and rows set aside, with the reasons.

A row fails on its own if a required column is NULL, it shares a value of a
unique column, a value is outside its accepted list, or its category name
disagrees with its category. What refers to a missing row is an orphan and is
removed as well. Relationships never form a circle, so tables are taken parents
first, and one pass leaves no orphan behind, however long the chain.

The values that break a rule are found and stored first, from their own column
alone. They are few as a rule, so Spark broadcasts them to the full rows and
shuffles those only where very many values fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.operators.quality import check_relationships, check_unique
from tidemart.plans.build import write_all
from tidemart.plans.checks import ACCEPTED, OPTIONAL_COLUMNS, RELATIONSHIPS, UNIQUE_COLUMNS
from tidemart.plans.staging import prep_category
from tidemart.sources.raw import Sources
from tidemart.sources.schemas import RAW_TABLES
from tidemart.sources.store import TableStore

KEPT, FAILED, ORPHANED = "kept", "failed", "orphaned"
CHECKED_TABLES = tuple(UNIQUE_COLUMNS)


def parents_first(tables: tuple[str, ...] = CHECKED_TABLES) -> list[str]:
    """The tables in an order in which every parent precedes its children."""
    out: list[str] = []
    while len(out) < len(tables):
        ready = [t for t in tables if t not in out and all(p in out for child, _, p in RELATIONSHIPS if child == t)]
        if not ready:
            raise ValueError("the declared relationships form a circle")
        out += ready
    return out


def _flagged(df: DataFrame, column: str, values: DataFrame, reason: str, judged: Column) -> DataFrame:
    """Add ``reason`` to the ``judged`` rows whose value of ``column`` is among ``values``, which holds each value once."""
    side = values.select(F.col(column).alias("_value"), F.lit(True).alias("_among"))
    joined = df.join(side, F.col(column) == F.col("_value"), "left")
    reasons = F.when(judged & F.col("_among"), F.array_append("reasons", F.lit(reason))).otherwise(F.col("reasons"))
    return joined.withColumn("reasons", reasons).drop("_value", "_among")


def own_failures(name: str, df: DataFrame, values: TableStore) -> DataFrame:
    """The table with ``reasons``: every rule that a row breaks by itself, judged on the full table.

    Repeated values of unique columns are stored in ``values``.
    """
    rules = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in RAW_TABLES[name].names if (name, c) not in OPTIONAL_COLUMNS]
    rules += [
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.lit(f"{c} is not accepted")) for table, c, values in ACCEPTED if table == name
    ]
    out = df.withColumn("reasons", F.array_compact(F.array(*rules)))
    repeated = {column: check_unique(df, column).select(column) for column in UNIQUE_COLUMNS[name]}
    stored = write_all(values, {f"{name}_{column}_repeated": found for column, found in repeated.items()}, count=False)
    for column in repeated:
        out = _flagged(out, column, stored[f"{name}_{column}_repeated"][0], f"{column} is repeated", F.lit(True))
    if name == "product_subcategories":
        names = prep_category(df)
        shared = names.groupBy("category_name").count().where("count > 1").select(F.col("category_name").alias("_shared"))
        names = names.join(shared, F.col("category_name") == F.col("_shared"), "left_anti")
        names = names.select(F.col("category_id").alias("_id"), F.col("category_name").alias("_name"))
        agrees = F.col("_name").isNotNull() & F.col("_name").eqNullSafe(F.col("category_name"))
        out = out.join(names, F.col("category_id") == F.col("_id"), "left").withColumn(
            "reasons", F.when(agrees, F.col("reasons")).otherwise(F.array_append("reasons", F.lit("category_name disagrees")))
        ).drop("_id", "_name")
    return out


class CleanSources(Sources):
    """Sources reduced to the rows that ``set_aside`` kept; the country lookup stays whole."""

    stored = True

    def __init__(self, sources: Sources, rows: TableStore):
        super().__init__(sources.spark, sources.folder, lookup_path=sources.lookup_path)
        self.rows = rows

    def current(self, name: str) -> DataFrame:
        if name not in CHECKED_TABLES:
            return self.raw(name)
        return self.rows.read(name).where(F.col("outcome") == KEPT).drop("outcome", "reasons")


def set_aside(sources: Sources, rows: TableStore) -> CleanSources:
    """Write every table with the ``outcome`` of each row (kept, failed or orphaned) and its ``reasons``; return the kept rows.

    Tables are stored in one folder for each outcome, so reading the clean rows
    doesn't touch the others.
    """
    clean, values = CleanSources(sources, rows), TableStore(sources.spark, rows.root + "/failing_values")
    for name in parents_first():
        df = sources.current(name)
        out = own_failures(name, df, values).withColumn("outcome", F.when(F.size("reasons") > 0, FAILED))
        parents = {column: parent for child, column, parent in RELATIONSHIPS if child == name}
        orphans = {
            f"{name}_{column}_orphans": check_relationships(df.select(column).distinct(), column, clean.current(parent), column)
            for column, parent in parents.items()
        }
        stored = write_all(values, orphans, count=False)
        for column, parent in parents.items():
            out = _flagged(out, column, stored[f"{name}_{column}_orphans"][0], f"{column} has no row in {parent}", F.col("outcome").isNull())
        outcome = F.coalesce("outcome", F.when(F.size("reasons") > 0, ORPHANED), F.lit(KEPT))
        rows.write(name, out.withColumn("outcome", outcome), partition_by=("outcome",))
    return clean


def outcomes(rows: TableStore) -> DataFrame:
    """Rows of each table: current_rows = failed_rows + orphaned_rows + kept_rows."""
    counted = None
    for name in CHECKED_TABLES:
        n = lambda outcome: F.count_if(F.col("outcome") == outcome)
        one = rows.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("current_rows"),
            n(FAILED).alias("failed_rows"), n(ORPHANED).alias("orphaned_rows"), n(KEPT).alias("kept_rows"),
        )
        counted = one if counted is None else counted.unionByName(one)
    return counted
