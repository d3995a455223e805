"""Find evaluation items that leaked into a corpus.

A prefix-filtered set join. Each item is cut into windows of consecutive
words. A window can only occur in a document that holds the window's rarest
word, so only that one word is looked up (the prefix of a containment join).
A hit fixes where the window would have to start; windows that would cross
the document's ends are dropped and the others are compared word by word.

Words are 64-bit hashes in flat arrays, about 5 bytes of index for each
character. The items are indexed in blocks of a bounded number of characters,
and every block is held against all documents, so the broadcast index never
grows with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.memo import stretches
from tidemart.llm.shingles import run_hashes, word_hashes
from tidemart.session import ensure_checkpoint_dir

WINDOW_WORDS = 13
BLOCK_CHARS = 32_000_000


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin in a sorted array, and its length."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, np.int64)


class WindowIndex:
    """Item windows under their rarest word.

    ``keys`` are those words; under each, ``shapes`` lists where it stands in its windows and how long they are.
    ``windows`` are the hashes of all windows; each has the place of one occurrence in ``words`` and its items.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.names = [name for name, _ in items]
        texts = [word_hashes(text or "") for _, text in items]
        self.words = np.concatenate([np.zeros(0, np.uint64), *texts])
        distinct, index, counts = np.unique(self.words, return_inverse=True, return_counts=True)
        rarity = np.empty(len(distinct), np.int32)
        rarity[np.lexsort((distinct, counts))] = np.arange(len(distinct))
        rarity = rarity[index]
        shapes, found = [np.zeros((0, 2), np.int32)], [np.zeros((0, 3), np.int64)]
        first = 0
        for item, text in enumerate(texts):
            size = min(window, len(text))
            if size:
                offsets = np.lib.stride_tricks.sliding_window_view(rarity[first : first + len(text)], size).argmin(axis=1)
                places = np.arange(first, first + len(offsets))
                shapes.append(np.stack([offsets, np.full(len(offsets), size)], axis=1).astype(np.int32))
                found.append(np.stack([places, np.full(len(offsets), item), run_hashes(self.words, places, size).view(np.int64)], axis=1))
            first += len(text)
        shapes, (places, owners, hashes) = np.concatenate(shapes), np.concatenate(found).T
        keys = self.words[places + shapes[:, 0]]
        order = np.lexsort((shapes[:, 1], shapes[:, 0], keys))
        keys, shapes = keys[order], shapes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (shapes[1:] != shapes[:-1]).any(axis=1)
        keys, self.shapes = keys[new], shapes[new]
        self.key_starts = _runs(keys)
        self.keys = keys[self.key_starts[:-1]]
        order = np.argsort(hashes.view(np.uint64), kind="stable")
        hashes, self.owners = hashes[order].view(np.uint64), owners[order].astype(np.int32)
        self.window_starts = _runs(hashes)
        self.windows, self.places = hashes[self.window_starts[:-1]], places[order][self.window_starts[:-1]]

    def search(self, document: np.ndarray) -> tuple[list[tuple[int, int]], set]:
        """Word ranges (end exclusive, merged) of a document's word hashes covered by windows, and the items they belong to."""
        if not len(self.keys) or not len(document):
            return [], set()
        slots = np.minimum(np.searchsorted(self.keys, document), len(self.keys) - 1)
        at = np.flatnonzero(self.keys[slots] == document)
        if not len(at):
            return [], set()
        first = self.key_starts[slots[at]]
        n_shapes = self.key_starts[slots[at] + 1] - first
        offsets, sizes = self.shapes[stretches(first, n_shapes)].T
        starts = np.repeat(at, n_shapes) - offsets
        inside = (starts >= 0) & (starts + sizes <= len(document))
        found, items = [], set()
        for size in np.unique(sizes[inside]).tolist():
            here = starts[inside & (sizes == size)]
            hashes = run_hashes(document, here, size)
            slots = np.minimum(np.searchsorted(self.windows, hashes), len(self.windows) - 1)
            same = self.windows[slots] == hashes
            here, slots = here[same], slots[same]
            steps = np.arange(size)
            same = (document[here[:, None] + steps] == self.words[np.minimum(self.places[slots][:, None] + steps, len(self.words) - 1)]).all(axis=1)
            found += [(start, start + size) for start in here[same].tolist()]
            for slot in np.unique(slots[same]).tolist():
                items.update(self.names[k] for k in self.owners[self.window_starts[slot] : self.window_starts[slot + 1]])
        return merged(found), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open ranges as sorted, disjoint ranges."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of about ``block_chars`` characters, dealt by hash; one empty block if no item has text."""
    items = items.select(F.col("item_id").cast("string").alias("item"), "text").where(F.length("text") > 0)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(1, -(-total // block_chars))
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()]


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where item windows occur in each document.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns
    are ignored. Returns one row per row of ``docs``: doc_id, hits (word ranges,
    end exclusive), item_ids (those with occurring windows, no order) and
    n_words. A null or empty text has no words and no hits. An item shorter than
    a window is one window; one without words matches nothing. Repeated items
    count once; an item without an id still marks words but is not listed.
    """
    spark = docs.sparkSession
    found = docs.select(
        "doc_id",
        "text",
        F.array().cast("array<struct<first:int,last:int>>").alias("hits"),
        F.array().cast("array<string>").alias("item_ids"),
        F.lit(0).cast("long").alias("n_words"),
    )
    schema = found.schema
    for k, block in enumerate(_blocks(items, block_chars)):
        if k:
            ensure_checkpoint_dir(spark)
            found = found.checkpoint()
        index = spark.sparkContext.broadcast(WindowIndex(block, window))
        found = found.mapInArrow(_searcher(index), schema)
    return found.drop("text")


def _searcher(index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, ids, counts = [], [], []
            for text, old_hits, old_ids in zip(batch["text"], batch["hits"].to_pylist(), batch["item_ids"].to_pylist()):
                document = word_hashes(text.as_py() or "")
                found, items = index.value.search(document)
                known = [(hit["first"], hit["last"]) for hit in old_hits]
                hits.append([{"first": a, "last": b} for a, b in merged(known + found)])
                ids.append(sorted({*old_ids, *items} - {None}))
                counts.append(len(document))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], *(pa.array(v, batch.schema.field(c).type) for c, v in
                                                    (("hits", hits), ("item_ids", ids), ("n_words", counts)))],
                schema=batch.schema,
            )

    return search


def contamination(docs: DataFrame, items: DataFrame, share: int = 20) -> DataFrame:
    """Per document: how many words lie in item windows, which items, and the verdict.

    A document is contaminated when at least one in ``share`` of its words is hit.
    ``items_sha256`` is the digest of the sorted item ids joined by commas.
    """
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["last"] - hit["first"])
    return (
        find_items(docs, items)
        .withColumn("n_hit", n_hit)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join(F.sort_array("item_ids"), ","), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        )
    )
