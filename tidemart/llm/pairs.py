"""Comparing all rows of groups of any size, and joining the links to components.

A group larger than a block is cut into chunks, and every two chunks meet in a
task of their own. Tasks return, per row, the number of its links and one row
that it hangs together with, so their output grows with the rows and not with
the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.tables import stored

LINKS = "node long, links long, other long"
LINKS_ARROW = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("other", pa.int64())])


def in_blocks(rows: DataFrame, keys: list[str], node: str, size: int) -> DataFrame:
    """Deal the rows of each group (equal ``keys``, more than one row) to pairs of chunks.

    Adds chunk (the row's own), low and high (the two chunks that meet).
    """
    counts = stored(rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1"), "group-sizes")
    chunks = F.ceil(F.col("_rows") / size).cast("int")
    rows = rows.join(counts, keys).withColumn("_chunks", chunks).withColumn("chunk", F.pmod(F.xxhash64(node), "_chunks").cast("int"))
    rows = rows.withColumn("_met", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    return rows.withColumns({"low": F.least("chunk", "_met"), "high": F.greatest("chunk", "_met")}).drop("_rows", "_chunks", "_met")


def together(rows: DataFrame, keys: list[str], then: list[str] | None = None) -> DataFrame:
    """Bring rows with equal ``keys`` next to each other in one partition, as ``grouped`` needs them, in the order of ``then``.

    The number of partitions is fixed: comparing takes far longer than the
    rows' size tells, so Spark must not merge small partitions.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys, *(then or []))


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys; the keys are integers without nulls."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[key].to_numpy(zero_copy_only=False) for key in keys])
        edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        if held and tuple(values[:, 0]) != last:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(edges[:-2], edges[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(edges[-2]))
        last = tuple(values[:, -1])
    if held:
        yield pa.Table.from_batches(held)


def link_rows(linked: np.ndarray, nodes: np.ndarray, weights: np.ndarray) -> pa.RecordBatch | None:
    """LINKS rows of a symmetric boolean matrix; ``weights`` are the documents that each row stands for."""
    np.fill_diagonal(linked, False)
    rows = np.flatnonzero(linked.any(axis=1))
    if not len(rows):
        return None
    linked, nodes, weights = linked[np.ix_(rows, rows)], nodes[rows], weights[rows]
    links = linked.astype(np.float64) @ weights
    order = np.argsort(nodes)
    label = np.empty(len(rows), np.int64)
    label[order] = np.arange(len(rows))
    while True:
        best = np.minimum(label, np.where(linked, label, len(rows)).min(axis=1))
        best = best[order[best]]  # jump to what the best row itself hangs on
        if (best == label).all():
            break
        label = best
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links.astype(np.int64)), pa.array(nodes[order[label]])], schema=LINKS_ARROW)


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node on an edge (node, other).

    Alternates two steps until nothing changes: nodes hand their larger
    neighbours, then their smaller ones, to the smallest neighbour.
    """
    edges = edges.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("other", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = both.where("other > node").join(stored(least, "least-neighbours"), "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = stored(larger.distinct(), "links")
        least = stored(larger.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
        smaller = larger.join(least, "node").where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = stored(smaller.union(least.select("node", F.col("least").alias("other"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select("node", F.col("other").alias("component"))
        before = now
