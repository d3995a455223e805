"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.session import new_run_dir


ROWS_PER_BATCH = 2_000


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python in smaller batches than Spark's default, as documents are long rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    This cuts the lineage, survives lost executors, and lets Spark split skewed
    partitions of a join that reads the table.
    """
    limit_batches(df.sparkSession)
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
