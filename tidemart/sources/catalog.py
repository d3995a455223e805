"""Exposing models to SQL users: session views, ad hoc SQL, and named schemas in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.sources.store import TableStore, all_versions, version_path


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model under ``name`` without storing rows (a session view)."""
    df.createOrReplaceTempView(name)
    return df


def adhoc_query(spark: SparkSession, sql: str, models: dict[str, DataFrame]) -> DataFrame:
    """Run SQL over the given models, each exposed as a view under its name."""
    for name, df in models.items():
        materialize_view(df, name)
    return spark.sql(sql)


def schema_name(layer: str, target: str = "prod") -> str:
    """The schema of a layer's tables: its own in production, the ``target``'s anywhere else."""
    return layer.strip().upper() if target == "prod" and layer.strip() else target


class NamedSchemas:
    """Schemas of the session's catalog whose tables lie in one folder, a new version for each publication.

    A table that is published again points to its new version from then on.
    Earlier files stay, so running queries end as they began.
    """

    def __init__(self, spark: SparkSession, root: str, target: str = "prod"):
        self.spark, self.root, self.target = spark, root.rstrip("/"), target
        self.published: dict[tuple[str, str], str] = {}

    def _schema(self, layer: str) -> tuple[str, TableStore]:
        schema = schema_name(layer, self.target)
        store = TableStore(self.spark, f"{self.root}/{schema}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{store.root}'")
        return schema, store

    def _free(self, name: str) -> None:
        """Forget what the catalog holds under ``name``; tables are external, so their files stay."""
        if self.spark.catalog.tableExists(name):
            kind = self.spark.catalog.getTable(name).tableType
            self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")

    def publish_view(self, layer: str, name: str, folder: str) -> str:
        """A view on the Parquet table in ``folder``."""
        schema, _ = self._schema(layer)
        self._free(f"`{schema}`.`{name}`")
        self.spark.sql(f"CREATE VIEW `{schema}`.`{name}` AS SELECT * FROM parquet.`{folder}`")
        self.published[schema, name] = "view"
        return f"{schema}.{name}"

    def publish_table(self, layer: str, name: str, df: DataFrame, bucket_by: str | None = None) -> str:
        """Store ``df`` as a table. Tables bucketed by one key join on it without a shuffle."""
        schema, store = self._schema(layer)
        versions = all_versions(self.spark, store.table_dir(name))
        folder = version_path(store.table_dir(name), versions[-1] + 1 if versions else 1)
        if bucket_by:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            # Rows are dealt as the buckets are, so each bucket is one file.
            writer = df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
        else:
            writer = df.write
        self._free(f"`{schema}`.`{name}`")
        writer.format("parquet").option("path", folder).saveAsTable(f"`{schema}`.`{name}`")
        self.published[schema, name] = "table"
        return f"{schema}.{name}"

    def tables(self) -> DataFrame:
        """Every published table with its kind and the rows that SQL users get: schema_name, table_name, kind and rows."""
        count = lambda schema, name: self.spark.sql(f"SELECT count(*) FROM `{schema}`.`{name}`").first()[0]
        rows = [(schema.upper(), name.lower(), kind, count(schema, name)) for (schema, name), kind in self.published.items()]
        return self.spark.createDataFrame(rows, "schema_name string, table_name string, kind string, rows long")
