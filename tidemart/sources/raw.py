"""Reading the raw extracts with their declared schemas, and the country lookup."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.session import configure, size_shuffles
from tidemart.sources.schemas import RAW_TABLES, RawTable
from tidemart.sources.store import stored_bytes


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or holds a column of an unusable type."""


def table_path(folder: str, name: str) -> str:
    """Location of one raw table under a source folder (``name.parquet``)."""
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def enforce_schema(df: DataFrame, table: RawTable) -> DataFrame:
    """Cast the declared columns to their declared types, keep extra columns.

    A missing declared column raises ``SchemaMismatch``. A value that its
    declared type cannot hold exactly fails the job.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [n for n in table.names if n not in present]
    if missing:
        raise SchemaMismatch(f"{table.name}: missing declared columns {missing}")
    cols: list[Column] = []
    for name, dtype in table.columns:
        col = F.col(name)
        cols.append(col if present[name] == dtype else _fitting(col, name, dtype))
    extra = [F.col(n) for n in df.columns if n not in table.names]
    return df.select(*cols, *extra)


def _fitting(col: Column, name: str, dtype: T.DataType) -> Column:
    """``col`` cast to ``dtype``; a value that the cast would round or cut raises an error."""
    cast = col.cast(dtype)
    changed = col.isNotNull() & ~cast.eqNullSafe(col)
    return F.when(changed, F.raise_error(F.lit(f"{name}: a value does not fit {dtype.simpleString()}")).cast(dtype)).otherwise(cast).alias(name)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema enforced."""
    df = spark.read.parquet(table_path(folder, name))
    return enforce_schema(df, RAW_TABLES[name])


COUNTRY_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("sub_region", T.StringType(), True),
        T.StructField("iso_code", T.StringType(), True),
    ]
)


def read_country_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Load the country-to-region lookup as four text columns, values unchanged.

    Accepts a CSV file with a header or a Parquet table. Values are not trimmed
    or case-folded: the customer dimension matches country names exactly.
    """
    if path.endswith(".csv"):
        df = (
            spark.read.schema(COUNTRY_LOOKUP_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .csv(path)
        )
    else:
        df = spark.read.parquet(path)
    present = set(df.columns)
    missing = [f.name for f in COUNTRY_LOOKUP_SCHEMA.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"country lookup: missing columns {missing}")
    extra = [name for name in df.columns if name not in COUNTRY_LOOKUP_SCHEMA.names]
    return df.select(*[F.col(f.name).cast(T.StringType()).alias(f.name) for f in COUNTRY_LOOKUP_SCHEMA.fields], *extra)


def latest_versions(df: DataFrame, table: RawTable) -> DataFrame:
    """Collapse repeats and corrections to one row per record id.

    Versions of a record are ordered by ``table.latest_by`` (greatest wins);
    rows equal in all of those are copies, so any one of them is kept. The
    ``row_number() == 1`` filter lets Spark insert a per-partition group limit
    before the shuffle, so a record with many copies ships one row per task.
    """
    if table.key is None:
        return df
    if not table.latest_by:
        return df.dropDuplicates([table.key])
    order = [F.col(c).desc_nulls_last() for c in table.latest_by]
    w = Window.partitionBy(table.key).orderBy(*order)
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


class Sources:
    """The twelve raw tables of one source folder, read lazily.

    ``raw(name)`` is the table as delivered; ``current(name)`` is the base-layer
    view of it, one row per record at its latest version. Only plans are held
    here, never rows.
    """

    stored = False  # whether ``current`` reads written tables

    def __init__(self, spark: SparkSession, folder: str, *, lookup_path: str | None = None):
        self.spark = configure(spark)
        size_shuffles(spark, sum(stored_bytes(spark, table_path(folder, name)) for name in RAW_TABLES))
        self.folder = folder
        self.lookup_path = lookup_path or table_path(folder, "country_regions")
        self._raw: dict[str, DataFrame] = {}
        self._current: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if name == "country_regions":
                self._raw[name] = read_country_lookup(self.spark, self.lookup_path)
            else:
                self._raw[name] = read_raw(self.spark, self.folder, name)
        return self._raw[name]

    def current(self, name: str) -> DataFrame:
        return self._current[name] if name in self._current else latest_versions(self.raw(name), RAW_TABLES[name])

    def keep(self, name: str, stored: DataFrame) -> None:
        """Read the current rows of ``name`` from a written table from now on."""
        self._current[name] = stored

    def restricted(self, before: str) -> "Sources":
        """The same sources as they stood before a timestamp (rows landed earlier)."""
        return FilteredSources(self, before)


class FilteredSources(Sources):
    """Sources limited to rows whose ``ingested_at`` (``updated_at`` for shoppers) precedes a time."""

    STAMP = {
        "shop_orders": "ingested_at",
        "orderitems": "ingested_at",
        "product_returns": "ingested_at",
        "product_ratings": "ingested_at",
        "shoppers": "updated_at",
    }

    def __init__(self, base: Sources, before: str):
        super().__init__(base.spark, base.folder, lookup_path=base.lookup_path)
        self._base = base
        self.before = before

    def raw(self, name: str) -> DataFrame:
        df = self._base.raw(name)
        stamp = self.STAMP.get(name)
        if stamp is None:
            return df
        return df.where(F.col(stamp) < F.lit(self.before).cast("timestamp_ntz"))
