"""Link vectors of one label whose cosine similarity is 0.98 or more.

A subspace pigeonhole join. Unit vectors with cosine c are sqrt(2 - 2c) apart.
After a random rotation the coordinates are split into ``SUBSPACES`` blocks; if
two vectors are close, then in at least one block their squared distance stays
within the block's share of the budget. So each block is range-joined alone: a
grid over its first two coordinates brings together what may be in range.
Candidates are verified by the cosine of the original vectors in double
precision, and each pair counts only in the first block that finds it.

Equal vectors are one row from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.pairs import LINKS, components, grouped, in_blocks, link_rows, together
from tidemart.llm.tables import stored

LEAST_COSINE = 0.98
SUBSPACES = 8
BLOCK_ROWS = 1_500
PAIRS_AT_ONCE = 50_000
_SLACK = 1e-9
CELLS = "node long, copies long, embedding array<double>, label long, size int, part int, x int, y int, home_x int, home_y int"


@cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]


def _parts(size: int) -> list[np.ndarray]:
    """The coordinates of each subspace; vectors with few coordinates have fewer subspaces."""
    return np.array_split(np.arange(size), min(SUBSPACES, max(1, size // 2)))


def _rotated(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ _rotation(vectors.shape[1])


def _budget(part: np.ndarray, size: int, cosine: float) -> float:
    return (2 - 2 * cosine) * len(part) / size + _SLACK


def _cells(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector in its own grid cell of every subspace, and in the next ones if it is near their border."""
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                some = batch.take(pa.array(rows))
                vectors = np.array(some["embedding"].to_pylist(), np.float64)
                rotated = _rotated(vectors)
                for k, part in enumerate(_parts(size)):
                    reach = np.sqrt(_budget(part, size, cosine))
                    place = rotated[:, part[[0, min(1, len(part) - 1)]]] / (3 * reach)
                    home = np.floor(place).astype(np.int32)
                    near = place - home > 1 - 1 / 3 - _SLACK
                    for step in ((0, 0), (1, 0), (0, 1), (1, 1)):
                        at = np.flatnonzero((near | ~np.array(step, bool)).all(axis=1))
                        out = some.take(pa.array(at))
                        fixed = [np.full(len(at), v, np.int32) for v in (size, k)]
                        columns = [*fixed, *(home[at] + np.array(step, np.int32)).T, *home[at].T]
                        yield pa.RecordBatch.from_arrays(
                            [out[name] for name in ("node", "copies", "embedding", "label")] + [pa.array(np.ascontiguousarray(c)) for c in columns],
                            ["node", "copies", "embedding", "label", "size", "part", "x", "y", "home_x", "home_y"],
                        )

    return run


_KEYS = ["label", "size", "part", "x", "y"]


def _belongs_here(group: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether pairs count in this group: it is the larger of their home cells, and the meeting of their chunks."""
    here = np.ones(len(a), bool)
    for axis in "x", "y":
        home = group[f"home_{axis}"].to_numpy()
        here &= np.maximum(home[a], home[b]) == group[axis][0].as_py()
    if group["low"][0] != group["high"][0]:
        chunk = group["chunk"].to_numpy()
        here &= chunk[a] != chunk[b]
    return here


def _links(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, [*_KEYS, "low", "high"]):
            size, part = group["size"][0].as_py(), group["part"][0].as_py()
            vectors = np.array(group["embedding"].to_pylist(), np.float64)
            rotated = _rotated(vectors)
            found = np.zeros((len(vectors), len(vectors)), bool)
            own, budget = rotated[:, _parts(size)[part]], _budget(_parts(size)[part], size, cosine)
            squares = (own**2).sum(axis=1)
            distance = own @ own.T
            distance *= -2
            distance += squares[:, None]
            distance += squares[None, :]
            left, right = np.nonzero(np.triu(distance <= budget, 1))
            for k in range(0, len(left), PAIRS_AT_ONCE):
                a, b = left[k : k + PAIRS_AT_ONCE], right[k : k + PAIRS_AT_ONCE]
                keep = _belongs_here(group, a, b)
                for earlier in _parts(size)[:part]:
                    gap = ((rotated[a][:, earlier] - rotated[b][:, earlier]) ** 2).sum(axis=1)
                    keep &= gap > _budget(earlier, size, cosine)
                a, b = a[keep], b[keep]
                norms = np.linalg.norm(vectors[a], axis=1) * np.linalg.norm(vectors[b], axis=1)
                keep = (vectors[a] * vectors[b]).sum(axis=1) / norms >= cosine
                found[a[keep], b[keep]] = found[b[keep], a[keep]] = True
            out = link_rows(found, group["node"].to_numpy(), group["copies"].to_numpy())
            if out:
                yield out

    return run


def duplicates(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Links and component of each vector: vec_id, n_links, component_id and kept.

    ``vectors`` has vec_id, embedding and label. Only vectors with equal,
    non-null labels and equally many coordinates are compared. A vector that is
    null, empty, zero or has null or non-finite components links with nothing,
    as does one without an id. ``component_id`` is the smallest vec_id reachable
    by links; ``kept`` marks it. Rows that share a vec_id count as one vector.
    """
    vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.xxhash64("label").alias("hash"), "label"
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    content = F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")), 256))
    vectors = stored(vectors.withColumn("content", content), "vectors")
    same = vectors.where("content is not null").groupBy("content").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.first("hash").alias("label")
    )
    same = stored(same, "distinct-vectors")
    cells = same.select("node", "copies", "embedding", "label").mapInArrow(_cells(cosine), CELLS)
    dealt = together(in_blocks(stored(cells, "vector-cells"), _KEYS, "node", BLOCK_ROWS), [*_KEYS, "low", "high"])
    links = stored(dealt.mapInArrow(_links(cosine), LINKS), "vector-links")
    found = links.groupBy("node").agg(F.sum("links").alias("links")).join(components(links.select("node", "other")), "node", "left")
    found = same.join(found, "node", "left").select(
        "content", F.coalesce("component", "node").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    out = vectors.select("vec_id", "content").join(stored(found, "vector-classes"), "content", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
