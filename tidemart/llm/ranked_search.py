"""Exact ranked lexical search by a dual-tree search.

Every item (a text) asks for the documents that score best on its terms. Items
and documents are both points with one coordinate per term, and a score is
their product. Both sides form small trees whose nodes hold the greatest value
of each coordinate below them, so the product of two nodes bounds every score
between them. A pair of nodes is dropped, with all that hangs below, when its
bound stays under the weakest score still ranked for each of the node's items.

Documents are reduced to their counts of item terms first. Those rows are small
and never shuffled; only the best of each task are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.shingles import words
from tidemart.llm.tables import stored

BLOCK_CHARS = 4_000_000
ITEMS_PER_TREE = 512
ITEMS_PER_NODE = 8
DOCS_PER_TREE = 512
FANOUT = 32
FIRST_LOOK = 32
COUNTS = "doc_id long, n_words long, terms array<int>, counts array<int>"
FOUND = "item int, doc_id long, score long"
MOST_EXACT_TERMS = 100_000


def _counter(known):
    """Counts the block's terms in each document; n_words counts all terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = known.value
        for batch in batches:
            sizes, terms, counts, edges = [], [], [], [0]
            for text in batch["text"]:
                document = words(text.as_py())
                found = Counter(k for k in map(ids.get, document) if k is not None)
                sizes.append(len(document))
                terms.extend(found)
                counts.extend(found.values())
                edges.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_words", "terms", "counts"])

    return count


@dataclass(frozen=True)
class ItemTree:
    """Items as weights per term (``leaves``), under ``nodes`` that hold the greatest weight of each term."""

    items: np.ndarray
    terms: np.ndarray
    leaves: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, items: range, item_terms: list[list[int]], weights: np.ndarray) -> ItemTree:
        # Items that share their weightiest term become neighbours, which keeps the nodes' bounds low.
        order = sorted(items, key=lambda k: max(((weights[t], t) for t in item_terms[k]), default=(0, 0)))
        terms = np.unique(np.array([t for k in order for t in item_terms[k]], np.int64))
        leaves = np.zeros((len(order), len(terms)))
        for row, k in enumerate(order):
            leaves[row, np.searchsorted(terms, item_terms[k])] = weights[item_terms[k]]
        return cls(np.array(order), terms, leaves, np.maximum.reduceat(leaves, np.arange(0, len(order), ITEMS_PER_NODE), axis=0))

    def only(self, columns: np.ndarray) -> ItemTree:
        """The same tree without terms that no document at hand has."""
        return replace(self, terms=self.terms[columns], leaves=self.leaves[:, columns], nodes=self.nodes[:, columns])


class Ranking:
    """The best ``k`` documents of each item so far, and the score that a document must reach to matter."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.weakest = k, least.copy()
        self.scores: list[np.ndarray] = [np.zeros(0, np.int64)] * len(least)
        self.docs: list[np.ndarray] = [np.zeros(0, np.int64)] * len(least)

    def add(self, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores[item], scores]), np.concatenate([self.docs[item], docs])
        best = np.lexsort((docs, -scores))[: self.k]
        self.scores[item], self.docs[item] = scores[best], docs[best]
        if len(best) == self.k:
            self.weakest[item] = max(self.weakest[item], scores[best[-1]])


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products of rows: doubles hold whole numbers up to 2**53, which MOST_EXACT_TERMS terms can't pass."""
    out = np.zeros((len(left), len(right)), np.int64)
    for a in range(0, left.shape[1], MOST_EXACT_TERMS):
        out += (left[:, a : a + MOST_EXACT_TERMS] @ right[:, a : a + MOST_EXACT_TERMS].T).astype(np.int64)
    return out


def _search_trees(items: ItemTree, docs: np.ndarray, values: np.ndarray, ranking: Ranking) -> None:
    """Rank ``docs`` (rows of ``values``) for all items of the tree, the most promising documents first."""
    levels = [values]
    while len(levels) == 1 or len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT), axis=0))
    starts = np.arange(0, len(items.items), ITEMS_PER_NODE)
    # Pairs of a document node and the item nodes that may want a document below it.
    pairs = [(len(levels) - 1, 0, np.arange(len(items.nodes)))]
    while pairs:
        level, node, alive = pairs.pop()
        below = slice(node * FANOUT, (node + 1) * FANOUT)
        held = np.flatnonzero(levels[level][node])
        most = levels[level][node : node + 1, held]
        weakest = np.minimum.reduceat(ranking.weakest[items.items], starts)
        alive = alive[_products(most, items.nodes[np.ix_(alive, held)])[0] >= weakest[alive]]
        if level > 1:
            bounds = _products(levels[level - 1][below, held], items.nodes[np.ix_(alive, held)])
            for child in np.argsort(bounds.max(axis=1, initial=0), kind="stable").tolist():
                wanted = alive[bounds[child] >= weakest[alive]]
                if len(wanted):
                    pairs.append((level - 1, node * FANOUT + child, wanted))
            continue
        rows = (alive[:, None] * ITEMS_PER_NODE + np.arange(ITEMS_PER_NODE)).ravel()
        rows = rows[rows < len(items.items)]
        leaves = items.leaves[np.ix_(rows, held)]
        wanted = _products(most, leaves)[0] >= ranking.weakest[items.items[rows]]
        rows = rows[wanted]
        scores = _products(leaves[wanted], values[below, held])
        good = scores >= ranking.weakest[items.items[rows]][:, None]
        for row in np.flatnonzero(good.any(axis=1)).tolist():
            ranking.add(int(items.items[rows[row]]), docs[below][good[row]], scores[row][good[row]])


def _searcher(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_terms, weights, least, n_docs, n_terms = shared.value
        ranking = Ranking(least, k)
        groups = range(0, len(item_terms), ITEMS_PER_TREE)
        trees = [ItemTree.build(range(a, min(a + ITEMS_PER_TREE, len(item_terms))), item_terms, weights) for a in groups]
        for batch in batches:
            for a in range(0, batch.num_rows, DOCS_PER_TREE):
                _rank(trees, batch.slice(a, DOCS_PER_TREE), weights, n_docs, n_terms, ranking)
        sizes = [len(docs) for docs in ranking.docs]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)), pa.array(np.concatenate(ranking.docs)), pa.array(np.concatenate(ranking.scores))],
                ["item", "doc_id", "score"],
            )

    return search


def _rank(trees: list[ItemTree], batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int, ranking: Ranking) -> None:
    row = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
    terms, tf = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
    length = 100 - 50 + (50 * batch["n_words"].to_numpy() * n_docs) // n_terms
    impact = (1_000_000_000 * tf) // (1000 * tf + 20 * length[row])
    # Documents that share their weightiest term become neighbours.
    top = np.zeros(batch.num_rows, np.int64)
    np.maximum.at(top, row, weights[terms] * len(weights) + terms)
    order = np.argsort(top, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    docs = batch["doc_id"].to_numpy()[order]
    for tree in trees:
        at = np.minimum(np.searchsorted(tree.terms, terms), max(len(tree.terms) - 1, 0))
        own = tree.terms[at] == terms if len(tree.terms) else np.zeros(len(terms), bool)
        used, column = np.unique(at[own], return_inverse=True)
        if len(used):
            values = np.zeros((batch.num_rows, len(used)))
            values[place[row[own]], column] = impact[own]
            _search_trees(tree.only(used), docs, values, ranking)


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int | None, str]]]:
    """Items in blocks of about ``block_chars`` characters; the texts of one item_id are joined."""
    items = items.where(F.length("text") > 0).groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-total // block_chars)
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).collect()]


def _best(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def ranked(docs: DataFrame, items: DataFrame, k: int = 50, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` has item_id and text. A term's
    weight falls with the number of documents that hold it; its share in a score
    grows with its count in the document and falls with the document's length.
    Only scores above 0 are ranked; equal scores go by ascending doc_id. An item
    without terms, or whose terms occur nowhere, has no rows. Repeated rows of
    one item_id are one item with all their terms. A document without text has
    no terms; one without a doc_id counts in the statistics but is not ranked.
    Repeated documents are ranked each on their own.

    Items are held against the documents in blocks of bounded size, so what is
    broadcast doesn't grow with the tables.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    item_type = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in _blocks(items, block_chars):
        texts = [sorted(set(words(text))) for _, text in block]
        vocabulary = {term: k for k, term in enumerate(sorted({t for text in texts for t in text}))}
        item_terms = [[vocabulary[t] for t in text] for text in texts]
        counts = stored(docs.mapInArrow(_counter(spark.sparkContext.broadcast(vocabulary)), COUNTS), "term-counts")
        n_docs, n_terms = counts.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
        if not n_docs:
            break
        held = np.zeros(len(vocabulary), np.int64)
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term of the block
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        known = counts.where("doc_id is not null and size(terms) > 0")
        least = np.ones(len(block), np.int64)
        # A first look at a few documents gives scores that the best ones reach anyhow; then all are searched.
        for docs_seen in known.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0), known:
            shared = spark.sparkContext.broadcast((item_terms, weights, least.copy(), n_docs, n_terms))
            found = stored(_best(docs_seen.mapInArrow(_searcher(shared, k), FOUND), k), "ranked-documents")
            for item, score in found.where(F.col("rank") == k).select("item", "score").collect():  # a row for each item of the block
                least[item] = score
        names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(block)], f"item int, item_id {item_type}")
        result = result.unionByName(found.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return result
