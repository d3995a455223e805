"""Remove every byte of a corpus that lies in a 100-byte string seen before.

A suffix sort, cut at 100 bytes and spread over a cluster. Suffixes are compared
by polynomial hashes that prefix sums give in constant time.

1. *Owners.* Each 100-byte window is owned by the smallest of its 32-byte
   grams, by hash (the leftmost of equals). Equal windows have equal owners, so
   windows with different grams need no comparison, and neighbouring windows
   mostly share one: about one row for 35 bytes is shuffled.
2. *Equal surroundings.* Rows of one gram are sorted by the hash of all bytes
   that their windows cover. After the first of equals, all windows are repeats.
3. *Different surroundings.* What is left differs somewhere near the ends of a
   repeated passage. There the single windows are sorted by hash, and equal
   neighbours are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.memo import by_size
from tidemart.llm.pairs import grouped, together
from tidemart.llm.shingles import ByteHashes, mix
from tidemart.llm.tables import stored

WINDOW = 100
GRAM = 32
SLICE_BYTES = 1_500_000
EDGES_PER_GROUP = 12_000

OWNERS = "gram long, surroundings long, doc_id long, first int, windows int, again boolean"
SPAN = "doc_id long, first int, last int"


def _leftmost_least(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the smallest of each ``size`` consecutive values, the leftmost of equals."""
    least, at, width = values, np.arange(len(values), dtype=np.int32), 1
    while width < size:
        step = min(width, size - width)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    return at


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, and where each starts (one more for the end)."""
    edges = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), edges


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_size(batch, "text", SLICE_BYTES):
            data, edges = _joined(part["text"].cast(pa.binary()).to_pylist())
            if len(data) < WINDOW:
                continue
            hashes = ByteHashes(data)
            grams = hashes.sliding(GRAM)
            owner = _leftmost_least(grams, WINDOW - GRAM + 1)
            doc = np.repeat(np.arange(part.num_rows, dtype=np.int32), np.diff(edges))[: len(owner)]
            inside = np.arange(len(owner)) + WINDOW <= edges[doc + 1]
            # A run: neighbouring windows of one document with one owner.
            fresh = np.concatenate([[True], (owner[1:] != owner[:-1]) | (doc[1:] != doc[:-1])])
            starts = np.flatnonzero(fresh & inside)
            stops = np.concatenate([np.flatnonzero(fresh | ~inside), [len(owner)]])
            stops = stops[np.searchsorted(stops, starts, "right")]
            own = owner[starts]
            covered = hashes.between(starts, stops - 1 + WINDOW)
            shape = (own - starts) * WINDOW + stops - starts
            surroundings = mix(covered ^ shape.astype(np.uint64))
            doc_id, first = part["doc_id"].to_numpy(zero_copy_only=False)[doc[starts]], starts - edges[doc[starts]]
            again = _again(surroundings, doc_id, first)
            # Known repeats need no partner; a key of their own keeps them from piling up with frequent grams.
            gram = np.where(again, mix(surroundings + covered + first.astype(np.uint64) * np.uint64(WINDOW) + doc_id.astype(np.uint64)), grams[own])
            columns = gram.view(np.int64), surroundings.view(np.int64), doc_id, first.astype(np.int32), (stops - starts).astype(np.int32), again
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], ["gram", "surroundings", "doc_id", "first", "windows", "again"]
            )


def _again(keys: np.ndarray, doc_id: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows whose key also occurs at an earlier place (document, offset) among them."""
    order = np.lexsort((first, doc_id, keys))
    fresh = np.diff(keys[order], prepend=keys[order][:1] + np.uint64(1)) != 0
    earliest = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    out = np.zeros(len(keys), bool)
    out[order] = (doc_id[order] != doc_id[earliest]) | (first[order] != first[earliest])
    return out


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the windows of each listed run cover, with the run's gram."""
    for batch in batches:
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"].to_pylist()):
            data = text.as_py().encode()
            n = len(runs)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["group"] for r in runs], pa.int32()), pa.array([doc_id.as_py()] * n, pa.int64()),
                 pa.array([r["first"] for r in runs], pa.int32()),
                 pa.array([data[r["first"] : r["first"] + r["windows"] - 1 + WINDOW] for r in runs], pa.binary())],
                ["group", "doc_id", "first", "covered"],
            )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that equal one of an earlier place in the same group."""
    for group in grouped(batches, ["group"]):
        group = group.sort_by([("doc_id", "ascending"), ("first", "ascending")])
        data, edges = _joined(group["covered"].to_pylist())
        counts = np.diff(edges) - WINDOW + 1
        row = np.repeat(np.arange(group.num_rows), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = edges[row] + within
        place = group["first"].to_numpy()[row] + within
        doc = group["doc_id"].to_numpy()[row]
        repeated = repeats(data, starts, np.stack([doc, place]))
        at = np.flatnonzero(repeated)
        if len(at):
            cut = (np.diff(at) != 1) | (np.diff(row[at]) != 0)
            first, last = at[np.concatenate([[True], cut])], at[np.concatenate([cut, [True]])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[first]), pa.array(place[first].astype(np.int32)), pa.array((place[last] + WINDOW).astype(np.int32))],
                ["doc_id", "first", "last"],
            )


def repeats(data: np.ndarray, starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the suffixes at ``starts``, cut at WINDOW bytes, equal one of an earlier place.

    ``places`` (document, offset) ascend with the suffixes; equal places are the same text twice.
    """
    hashes = ByteHashes(data).between(starts, starts + WINDOW)
    order = np.argsort(hashes, kind="stable")  # a merge sort: equals stay in the order of their places
    ordered = hashes[order]
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    out = np.zeros(len(starts), bool)
    rest = np.flatnonzero(~fresh)
    strings = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
    for k in range(0, len(rest), 100_000):
        own, other = order[rest[k : k + 100_000]], first[rest[k : k + 100_000]]
        if not (strings[starts[own]] == strings[starts[other]]).all():
            raise ArithmeticError("two different strings have one hash; change the seed of the byte values")
        out[own] = (places[:, own] != places[:, other]).any(axis=0)
    return out


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        spans, edges = batch["spans"].flatten(), np.cumsum([0, *(n or 0 for n in batch["spans"].value_lengths().to_pylist())])
        firsts, lasts = (spans.field(name).to_numpy(zero_copy_only=False) for name in ("first", "last"))
        for k, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"])):
            own = slice(edges[k], edges[k + 1])
            data = (text.as_py() or "").encode()
            digest, at, removed, count = hashlib.sha256(), 0, 0, 0
            for first, last in sorted(zip(firsts[own].tolist(), lasts[own].tolist())):
                if first > at or not count:
                    digest.update(data[at:first])
                    count += 1
                    at = first
                removed += max(last - at, 0)
                at = max(at, last)
            digest.update(data[at:])
            rows.append((doc_id, len(data), removed, count, digest.hexdigest()))
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans (doc_id, first, last; end exclusive, may overlap) covered by strings that also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one. Rows that share a doc_id must be copies. ``docs`` holds doc_id and text, no nulls.
    """
    owners = docs.mapInArrow(_owners, OWNERS)
    place = F.struct("doc_id", "first")
    ordered = Window.partitionBy("gram", "surroundings").orderBy("doc_id", "first")
    all_of_gram = Window.partitionBy("gram")
    owners = owners.withColumn("earlier", F.col("again") | (F.first(place).over(ordered) < place)).withColumn(
        "varied", F.min("surroundings").over(all_of_gram) < F.max("surroundings").over(all_of_gram)
    )
    owners = stored(owners.where("earlier or varied").drop("surroundings", "varied", "again"), "repeated-grams")
    whole = owners.where("earlier").select("doc_id", "first", (F.col("first") + F.col("windows") - 1 + WINDOW).cast("int").alias("last"))
    edges = owners.where("not earlier")
    groups = edges.count() // EDGES_PER_GROUP + 1
    run = F.struct(F.pmod(F.xxhash64("gram"), F.lit(groups)).cast("int").alias("group"), "first", "windows")
    runs = edges.groupBy("doc_id").agg(F.collect_list(run).alias("runs"))
    covered = docs.join(runs, "doc_id").mapInArrow(_surroundings, "group int, doc_id long, first int, covered binary")
    return whole.union(together(covered, ["group"]).mapInArrow(_repeats, SPAN))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What stays of each text: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256.

    Bytes are those of the text in UTF-8; a null text counts as empty. A row
    without an id is neither searched nor compared and stays whole.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    usable = docs.where("doc_id is not null and text is not null").repartition("doc_id")
    spans = repeated_spans(usable).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    rest = docs.where("doc_id is null or text is null").withColumn("spans", F.lit(None).cast("array<struct<first:int,last:int>>"))
    return usable.join(spans, "doc_id", "left").unionByName(rest).mapInArrow(_kept, result)
