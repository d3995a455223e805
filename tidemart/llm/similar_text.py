"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

A chosen-path join. In every run a document follows a few of its own shingles:
shared random hashes choose them, about 1.25 a step, and each continues the
path. Similar documents choose the same shingles and meet at the end of a path;
documents that only share a passage mostly part on the way. Runs are repeated
until a pair at the threshold meets with probability ``RECALL``.

Rows that meet are compared by small sketches, which leaves groups of likely
duplicates. Within these all sets are compared exactly. Documents with equal
sets are one row from the start.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.pairs import LINKS, components, grouped, in_blocks, link_rows, together
from tidemart.llm.shingles import mix, shingle_set
from tidemart.llm.tables import stored

SIMILARITY = 0.8
RECALL = 0.999
STEPS = 2
BINS = 64
BLOCK_ROWS = 700
SHINGLES_AT_ONCE = 1 << 18
_BRANCHES = 1 / SIMILARITY


def runs_needed(recall: float = RECALL, steps: int = STEPS) -> int:
    """Runs after which two sets at the threshold have met with probability ``recall``.

    Of the shingles that the larger set chooses in a step, one on average is
    also chosen by the other, so a run fails like a branching process that dies out.
    """
    miss = 0.0
    for _ in range(steps):
        miss = math.exp(miss - 1)
    return math.ceil(math.log(1 - recall) / math.log(miss))


@cache
def _seeds(runs: int, steps: int) -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 63, (steps, runs), np.uint64)


def paths(shingles: np.ndarray, runs: int, steps: int = STEPS) -> np.ndarray:
    """Ends of the paths that a set follows in all runs."""
    if not len(shingles):
        return shingles
    limit = np.uint64(min(_BRANCHES / len(shingles), 1 - 1e-9) * 2.0**64)
    path = _seeds(runs, steps)[0]
    for _ in range(steps):
        factor, longer = mix(path) | np.uint64(1), []
        for start in range(0, len(shingles), SHINGLES_AT_ONCE):
            some = shingles[start : start + SHINGLES_AT_ONCE]
            chosen = some[None, :] * factor[:, None]
            chosen = (chosen ^ (chosen >> np.uint64(32))) * factor[:, None]
            run, at = np.nonzero(chosen < limit)
            longer.append(mix(path[run] ^ (some[at] * np.uint64(3))))
        path = np.concatenate(longer)
    return np.unique(path)


def sketch(shingles: np.ndarray) -> bytes:
    """One byte for each of BINS ranges of hashes, from the smallest hash in it; 0 if there is none."""
    out = np.zeros(BINS, np.uint8)
    bins = (shingles >> np.uint64(58)).astype(np.int64)
    first = np.concatenate([[True], bins[1:] != bins[:-1]])
    out[bins[first]] = 1 + mix(shingles[first]) % np.uint64(255)
    return out.tobytes()


def _signed(docs: DataFrame, runs: int) -> DataFrame:
    """doc_id, set_id (null without words), paths and sketch of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                shingles = shingle_set(text.as_py())
                full = len(shingles) > 0
                set_id = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if full else None
                rows.append((doc_id, set_id, paths(shingles, runs).view(np.int64), sketch(shingles) if full else None))
            kinds = pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "paths", "sketch"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, set_id binary, paths array<long>, sketch binary")


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows that met, those whose sketches allow the wanted similarity."""
    for group in grouped(batches, ["path", "low", "high"]):
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(-1, BINS)
        n = len(sketches)
        same, either = np.zeros((n, n), np.int16), np.zeros((n, n), np.int16)
        width = max(1, min(BINS, 1_000_000 // n**2))
        for start in range(0, BINS, width):
            part = sketches[:, start : start + width]
            equal = part[:, None] == part[None, :]
            empty = (equal & (part == 0)[:, None]).sum(axis=2, dtype=np.int16)
            same += equal.sum(axis=2, dtype=np.int16) - empty
            either += part.shape[1] - empty
        # Four standard deviations below the threshold.
        least = SIMILARITY - 4 * np.sqrt(SIMILARITY * (1 - SIMILARITY) / np.maximum(either, 1))
        found = link_rows(same >= least * either, group["node"].to_numpy(), np.ones(n))
        if found:
            yield found


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all shingle sets of a group (of two chunks: across them)."""
    for group in grouped(batches, ["component", "low", "high"]):
        nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
        texts = group["text"].take(pa.array(first))
        chunk, copies = group["chunk"].to_numpy()[first], group["copies"].to_numpy()[first]
        sets = [shingle_set(text.as_py()) for text in texts]
        sizes = np.array([len(s) for s in sets])
        common = _intersections(sets)
        linked = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-9
        if group["low"][0] != group["high"][0]:
            linked &= chunk[:, None] != chunk[None, :]
        found = link_rows(linked, nodes, copies)
        if found:
            yield found


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    shared = np.bincount(column)
    out = np.zeros((n, n), np.float32)
    keep = shared[column] > 1  # a value of one set only is in no intersection
    column, owner = column[keep], owner[keep]
    if not len(column):
        return out
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))
    width = max(64, 5_000_000 // n)
    for start in range(0, column[-1] + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        slab = np.zeros((n, min(width, column[-1] + 1 - start)), np.float32)
        slab[owner[a:b], column[a:b] - start] = 1
        out += slab @ slab.T
    return out


def classes(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """Near-duplicate class and links of each document: doc_id, class_id and n_links.

    ``class_id`` is the smallest doc_id reachable by links; ``n_links`` counts
    the other documents linked directly, copies included. One row per row of
    ``docs``. A document without words has no links. Rows that share a doc_id
    count as one document; rows without one are not compared and get a null class.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(_signed(docs, runs_needed(recall)), "signed-documents")
    sets = signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("paths").alias("paths"), F.first("sketch").alias("sketch")
    )
    sets = stored(sets, "shingle-sets")
    met = in_blocks(sets.select("node", "sketch", F.explode("paths").alias("path")), ["path"], "node", BLOCK_ROWS)
    met = together(met.select("path", "low", "high", "node", "sketch"), ["path", "low", "high"])
    groups = components(met.mapInArrow(_likely, LINKS).select("node", "other"))
    members = groups.union(groups.select("component", "component").distinct()).join(sets.select("node", "copies"), "node")
    members = stored(members, "likely-duplicates")
    blocks = in_blocks(members, ["component"], "node", BLOCK_ROWS)
    texts = blocks.join(docs.withColumnRenamed("doc_id", "node"), "node")
    texts = together(texts, ["component", "low", "high"])
    links = stored(texts.mapInArrow(_exact, LINKS), "similar-documents")
    found = links.groupBy("node").agg(F.sum("links").alias("links")).join(components(links.select("node", "other")), "node", "left")
    found = stored(
        sets.join(found, "node", "left").select(
            "set_id", F.coalesce("component", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        ),
        "document-classes",
    )
    return signed.select("doc_id", "set_id").join(found, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
