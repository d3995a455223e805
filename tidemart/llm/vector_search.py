"""Exact top-k search by integer inner product over an impact-ordered index.

Vectors are indexed in blocks. A block lists its postings (vector, component)
by descending impact, the size of the component in coarse steps, so that equal
impacts of one component form a segment. A batch of queries is scored a segment
at a time. What a vector can still gain is at most the length of its unread
rest times the length of the query, which gives every score a lower and an
upper bound. Reading stops once few vectors can still be among the best k, and
the possible members are scored again with the exact components.

Every batch of queries is sent to every block. Blocks are far larger, so each
goes to one task, once, and its batches follow it there in a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.pairs import grouped, together
from tidemart.llm.tables import stored

SCALE = 256
MOST_IMPACT = 1 << 26
BLOCK_ROWS = 4_096
CHUNK_ROWS = 1_024
QUERIES_AT_ONCE = 128
IMPACT_STEPS = 48
READS = 8
MEMBERS_SHARE = 1 / 8
BLOCK = -1  # in place of a chunk's number; sorts a block before the queries sent to it

PACKED = "size int, part int, ids binary, components binary, postings binary"
PACKED_ARROW = pa.schema([("size", pa.int32()), ("part", pa.int32()), *((name, pa.binary()) for name in ("ids", "components", "postings"))])
FOUND = "query_id long, vec_id long, score long"


def _coarse(components: np.ndarray) -> np.ndarray:
    """Components rounded towards zero to IMPACT_STEPS sizes."""
    step = max(1, int(np.abs(components).max(initial=0)) // IMPACT_STEPS)
    return np.sign(components) * (np.abs(components) // step * step)


def _by_impact(components: np.ndarray) -> np.ndarray:
    """Positions (vector * size + component) of all postings, greatest impact first, segment by segment."""
    coarse = _coarse(components)
    column = np.broadcast_to(np.arange(components.shape[1]), components.shape)
    return np.lexsort((coarse.ravel(), column.ravel(), -np.abs(coarse).ravel())).astype(np.int32)


def _packed(with_postings: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["size", "part"]):
            size = group["size"][0].as_py()
            values = group["components"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            postings = _by_impact(values.astype(np.int64)).tobytes() if with_postings else b""
            row = [size], [group["part"][0].as_py()], [group["vec_id"].to_numpy().tobytes()], [values.tobytes()], [postings]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, PACKED_ARROW)], schema=PACKED_ARROW)

    return pack


def _parts(vectors: DataFrame, rows: int, with_postings: bool, name: str) -> tuple[DataFrame, int]:
    """The vectors packed into parts of about ``rows`` vectors of one size, one row each; and the number of parts."""
    n = vectors.count() // rows + 1
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
    return stored(together(dealt, ["size", "part"]).mapInArrow(_packed(with_postings), PACKED), name), n


class Block:
    """One block of the index, read from its packed row."""

    def __init__(self, ids: bytes, components: bytes, postings: bytes, size: int):
        self.ids = np.frombuffer(ids, np.int64)
        self.exact = np.frombuffer(components, np.int32).reshape(-1, size).astype(np.int64)
        coarse = _coarse(self.exact)
        order = np.frombuffer(postings, np.int32)
        self.rows, columns, impacts = order // size, order % size, coarse.ravel()[order]
        fresh = np.flatnonzero((np.diff(impacts, prepend=impacts[:1] - 1) != 0) | (np.diff(columns, prepend=-1) != 0))
        self.edges = np.append(fresh, len(order))
        self.columns, self.impacts = columns[fresh], impacts[fresh]
        # Segments up to which is read before the bounds are looked at, and the lengths of the rests left unread by then.
        targets = np.linspace(0.5, 1, READS) * len(order)
        self.stops = np.unique(np.searchsorted(self.edges, targets))
        self.rests = []
        unread = np.ones(self.exact.size, bool)
        for k, stop in enumerate(self.stops):
            unread[order[self.edges[self.stops[k - 1]] if k else 0 : self.edges[stop]]] = False
            rest = self.exact - np.where(unread.reshape(self.exact.shape), 0, coarse)
            self.rests.append(np.sqrt((rest.astype(np.float64) ** 2).sum(axis=1)))

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``k`` vectors of the block for each query: position of the query, of the vector, and score."""
        own = self.ids[:, None] == query_ids
        weights = queries.T.astype(np.float64)
        lengths = np.sqrt((weights**2).sum(axis=0))
        scores = np.zeros(own.shape)
        at = 0
        for stop, rest in zip(self.stops, self.rests):
            for s in range(at, stop):
                if self.impacts[s]:
                    scores[self.rows[self.edges[s] : self.edges[s + 1]]] += self.impacts[s] * weights[self.columns[s]]
            at = stop
            gain = rest[:, None] * lengths * (1 + 1e-9) + 1
            low = np.where(own, -np.inf, scores - gain)
            weakest = np.partition(low, -k, axis=0)[-k] if len(low) > k else np.full(len(query_ids), -np.inf)
            possible = (scores + gain >= weakest) & ~own
            if possible.mean() <= MEMBERS_SHARE:
                break
        query, member = np.nonzero(possible.T)
        exact = np.concatenate(
            [(queries[query[a : a + 65_536]] * self.exact[member[a : a + 65_536]]).sum(axis=1) for a in range(0, len(query), 65_536)] or [query]
        )
        order = np.lexsort((self.ids[member], -exact, query))
        query, member, exact = query[order], member[order], exact[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[kept], member[kept], exact[kept]


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, at = None, None
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if row["chunk"] == BLOCK:
                    block, at = Block(row["ids"], row["components"], row["postings"], row["size"]), (row["size"], row["part"])
                    continue
                if at != (row["size"], row["part"]):  # no vector of the queries' size in this part
                    continue
                ids = np.frombuffer(row["ids"], np.int64)
                queries = np.frombuffer(row["components"], np.int32).reshape(-1, row["size"]).astype(np.int64)
                for a in range(0, len(ids), QUERIES_AT_ONCE):
                    some = ids[a : a + QUERIES_AT_ONCE]
                    query, member, score = block.best(some, queries[a : a + QUERIES_AT_ONCE], k)
                    yield pa.RecordBatch.from_arrays([pa.array(some[query]), pa.array(block.ids[member]), pa.array(score)], ["query_id", "vec_id", "score"])

    return search


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, size and components: each component x as floor(256 * x), x as double.

    Leaves out vectors that are null, empty, or hold null or non-finite
    components, and rows without a vec_id. Components beyond 2**26 count as
    2**26, so that no score overflows.
    """
    x = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
    usable = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    most = float(MOST_IMPACT)
    whole = F.transform("x", lambda v: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), v * SCALE))).cast("int"))
    return x.where(usable & (F.size("x") > 0) & F.col("vec_id").isNotNull()).select("vec_id", F.size("x").alias("size"), whole.alias("components"))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query: query_id, rank (from 1), vec_id and score.

    Both tables have vec_id and embedding; see ``integer_vectors`` for what
    takes part. A query is not compared with the vector of its own id, nor with
    vectors of another size. Equal scores go by ascending vec_id. A query gets
    fewer rows if fewer vectors can be compared, and none if there are none.
    Repeated rows of one vec_id are ranked each on their own.
    """
    blocks, n_blocks = _parts(stored(integer_vectors(vectors), "search-vectors"), BLOCK_ROWS, True, "search-index")
    chunks, _ = _parts(integer_vectors(queries).dropDuplicates(["vec_id"]), CHUNK_ROWS, False, "search-queries")
    sent = chunks.withColumnRenamed("part", "chunk").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    # Not a join: Spark would judge the queries by their size before they are sent to all blocks, and broadcast them.
    met = together(blocks.withColumn("chunk", F.lit(BLOCK)).unionByName(sent), ["size", "part"], ["chunk"])
    found = stored(met.mapInArrow(_searcher(k), FOUND), "search-found")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
