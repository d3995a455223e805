"""Versioned Parquet tables in a shared folder.

A table is a folder of numbered versions (``v000001`` …). A version counts
once Spark has committed it (its ``_SUCCESS`` marker exists); readers take the
newest committed version. Nothing is ever overwritten, and nothing deleted that
an earlier run wrote: every write
goes to a number above every existing folder, committed or not, so a job
stopped part-way leaves earlier versions intact and a rerun simply writes a
newer, equal version.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or of all files in a folder; 0 when there is none."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def is_committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, posixpath.join(folder, "_SUCCESS"))


def all_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Every version number with a folder, finished or not, ascending."""
    return sorted(int(n[1:]) for n in list_dirs(spark, table_dir) if n.startswith("v") and n[1:].isdigit())


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of a table whose write completed, ascending."""
    return [v for v in all_versions(spark, table_dir) if is_committed(spark, version_path(table_dir, v))]


def version_path(table_dir: str, version: int) -> str:
    return posixpath.join(table_dir, f"v{version:06d}")


class TableStore:
    """Named versioned tables under one root folder (one folder per table)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[int]] = {}

    def table_dir(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def latest_version(self, name: str) -> int | None:
        versions = committed_versions(self.spark, self.table_dir(name))
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        v = self.latest_version(name) if version is None else version
        if v is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(version_path(self.table_dir(name), v))

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Write ``df`` as a new version above every existing folder and return its number."""
        existing = all_versions(self.spark, self.table_dir(name))
        version = existing[-1] + 1 if existing else 1
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(version_path(self.table_dir(name), version))
        self._written.setdefault(name, []).append(version)
        return version

    def remove_own_superseded(self, name: str) -> None:
        """Delete the versions before the newest that this object wrote itself, for data that must not stay."""
        *old, newest = self._written.get(name) or [None]
        for version in old:
            fs, path = _fs(self.spark, version_path(self.table_dir(name), version))
            fs.delete(path, True)
        self._written[name] = [newest] if newest else []

    def row_count(self, name: str) -> int:
        return self.read(name).count()


def publish_layer(store_root: str, layer: str, target: str = "dev") -> str:
    """Namespace folder a layer's tables are written to.

    For the ``prod`` target each layer gets its own namespace, the layer name
    trimmed and upper-cased; any other target puts every layer in the target's
    own namespace.
    """
    namespace = layer.strip().upper() if target == "prod" and layer.strip() else target
    return posixpath.join(store_root.rstrip("/"), namespace)
