"""Run a streaming query whose state Spark keeps, and read the newest result of each key.

The query aggregates its feeds by key; Spark's state store holds what has landed
and its checkpoint commits, recovers and compacts that state. Each micro-batch
hands over the keys that changed, and their new result rows are appended. So a
reader takes, for each key, the rows of the last micro-batch that wrote it. A
micro-batch that Spark repeats after a stop writes equal rows again, which
changes nothing.

Results belong to a checkpoint: with a new one the query reads its feeds from
the start and writes new results.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH = "batch_number"
PARTITIONS = "spark.sql.shuffle.partitions"


def run(stream: DataFrame, root: str, results_of: Callable[[DataFrame], DataFrame], every: str | None = None, timeout_seconds: float | None = None) -> str:
    """Feed what has landed to the query and append ``results_of`` the changed keys; returns the folder of results.

    By default the query takes all that has landed and stops, which suits
    scheduled runs. With ``every`` (for example ``"1 minute"``) it goes on until
    it is stopped or ``timeout_seconds`` have passed.

    A micro-batch opens and commits a state store for each partition, however
    few rows have landed, so a new query gets two partitions a core instead of
    all that Spark would shuffle to. They stay for the life of the checkpoint.
    """
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)  # state may outgrow memory

    def write(batch: DataFrame, number: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        rows = results_of(batch).withColumn(BATCH, F.lit(number).cast("long"))
        rows.write.mode("append").parquet(posixpath.join(root, "results", query))

    writer = stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", posixpath.join(root, "checkpoint"))
    partitions = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(partitions), 2 * spark.sparkContext.defaultParallelism))
    try:
        query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    finally:
        spark.conf.set(PARTITIONS, partitions)  # a started query keeps its own copy of the settings
    if every and timeout_seconds is not None:
        query.awaitTermination(timeout_seconds)
        query.stop()
    else:
        query.awaitTermination()
    return posixpath.join(root, "results", query.id)


def newest(spark: SparkSession, results: str, key: str, once: bool = True) -> DataFrame:
    """The rows that the last micro-batch to write each key wrote for it, repeated ones once.

    Without ``once``, rows of a repeated micro-batch stay, for readers that keep one row of each record anyway.
    """
    last = Window.partitionBy(key).orderBy(F.col(BATCH).desc())
    rows = spark.read.parquet(results).withColumn("_rank", F.rank().over(last)).where("_rank = 1").drop("_rank", BATCH)
    return rows.distinct() if once else rows  # repeats lie together by now, so this shuffles nothing
