"""Token-id files, compressed by grammar (Re-Pair) and readable from any document.

Documents are dealt to partitions by ranges of doc_id, tokenized, and packed
into shards of about ``SHARD_IDS`` ids. In each shard, frequent pairs of
neighbouring ids are replaced by new symbols, until none is left. A shard keeps
its rules and how many ids each rule stands for, so a reader can find any
document's first symbol without expanding what comes before it.

A file set is a Parquet folder with one row a shard, so Spark's commit
protocol guards it against lost executors:

===========  ================================================================
part, shard  order of the shards: part, then shard
start        ids of the same part before this shard
doc_ids      documents of the shard, ascending
n_tokens     ids of each document, its end id included
rules        pairs of symbols, little-endian; rule k defines symbol base + k
lengths      ids that each rule stands for, little-endian 32 bit
base, wide   first rule's symbol; whether symbols take 32 bits instead of 16
symbols      the compressed sequence, little-endian; base - 1 ends a document
===========  ================================================================
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemart.llm.memo import WordMemo, by_size, stretches

SHARD_IDS = 4_000_000
SLICE_BYTES = 8_000_000
RULES_PER_ROUND = 2_000
LEAST_COUNT = 16
KNOWN_CHUNKS = 900_000
BLOCK_PAIRS = 1 << 15
# A letter and the punctuation between it and the next blank; an apostrophe may belong to the letters after it.
LAST_PUNCTUATION = r"([a-zß-öø-ÿ])([!-&(-/:-@\[-`{-~]+)( |$)"

SHARDS = (
    "part int, shard int, start long, doc_ids array<long>, n_tokens array<long>, "
    "rules binary, lengths binary, base int, wide boolean, symbols binary"
)


class ChunkEncoder:
    """Encodes texts by their blank-separated chunks and remembers the chunks.

    Only for tokenizers that lower the case, drop blanks, never join letters and
    punctuation in a token, and hand runs of the letters a to z to their model as they are.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.memo = WordMemo(self._encode_chunks, KNOWN_CHUNKS)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Nothing is to be normalized or split in a plain word, so its model alone gives its ids, in a quarter of the time.
        plain = [c.isascii() and c.isalpha() and c.islower() for c in chunks]
        others = [c for c, alone in zip(chunks, plain) if not alone]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        tokenize = self.tokenizer.model.tokenize
        found = [[t.id for t in tokenize(c)] if alone else next(encoded).ids for c, alone in zip(chunks, plain)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each; null counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        # In lower case and without the punctuation after them more chunks are alike. A text that may name special tokens keeps its spelling.
        alike = pc.replace_substring_regex(pc.ascii_lower(texts), LAST_PUNCTUATION, r"\1 \2\3")
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, alike)
        return self.memo.gather(pc.split_pattern(texts, " "))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder a worker process, so its memory of chunks outlives a task."""
    return ChunkEncoder(tokenizer_json)


def compress(sequence: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: rules (k x 2), ids that each rule stands for, and the shortened sequence.

    ``end`` parts documents and is above every id; no rule contains it. Rounds
    go on until no pair occurs ``LEAST_COUNT`` times, or until 16 bits hold no
    more symbols: a wider symbol costs more than further rules save.
    """
    rules, lengths = [np.zeros((0, 2), np.int64)], np.ones(end + 1, np.int64)
    while True:
        room = RULES_PER_ROUND if end >= 1 << 16 else min(RULES_PER_ROUND, (1 << 16) - len(lengths))
        kind, bits = (np.uint32, 16) if len(lengths) + room <= 1 << 16 else (np.uint64, 32)
        if room <= 0 or len(sequence) < 2:
            break
        pairs = (sequence[:-1].astype(kind) << kind(bits)) | sequence[1:].astype(kind)
        ordered = np.sort(pairs)
        first = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(ordered)]])
        counts = np.diff(first)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        values = ordered[first[often]]
        free = (values >> kind(bits) != end) & (values & kind((1 << bits) - 1) != end)
        best = np.argsort(-counts[often[free]], kind="stable")[:room]
        chosen = np.sort(values[free][best])
        if not len(chosen):
            break
        at, rank = _places(pairs, chosen)
        # Of overlapping pairs, every other one is replaced, from the left.
        index = np.arange(len(at))
        place = index - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, index, 0))
        at, rank = at[place % 2 == 0], rank[place % 2 == 0]
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence = sequence[keep]
        sequence[at - np.arange(len(at))] = len(lengths) + rank
        new = np.stack([chosen >> kind(bits), chosen & kind((1 << bits) - 1)], axis=1).astype(np.int64)
        rules.append(new)
        lengths = np.concatenate([lengths, lengths[new].sum(axis=1)])
    return np.concatenate(rules), lengths[end + 1 :], sequence


def _places(pairs: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chosen pairs stand, and which; of chosen pairs that share a slot of the hash table, one waits for the next round."""
    table = np.full(1 << 20, -1, np.int16)
    table[_slot(chosen)] = np.arange(len(chosen))
    places, ranks = [], []
    # Blocks stay in the processor's cache.
    for start in range(0, len(pairs), BLOCK_PAIRS):
        block = pairs[start : start + BLOCK_PAIRS]
        rank = table.take(_slot(block), mode="clip")
        at = np.flatnonzero(rank >= 0)
        rank = rank[at]
        hit = chosen[rank] == block[at]
        places.append(at[hit] + start)
        ranks.append(rank[hit].astype(np.int32))
    return np.concatenate(places), np.concatenate(ranks)


def _slot(pairs: np.ndarray) -> np.ndarray:
    mixed = pairs * pairs.dtype.type(0x9E3779B1)
    return (mixed ^ (mixed >> pairs.dtype.type(15))) & pairs.dtype.type((1 << 20) - 1)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    if not len(rules):
        return symbols
    size = np.concatenate([np.ones(base, np.int64), lengths])
    # Rules only use earlier symbols, so one pass upwards writes every expansion.
    starts = np.concatenate([np.arange(base), base + np.cumsum(lengths) - lengths])
    flat = np.concatenate([np.arange(base), np.zeros(int(lengths.sum()), np.int64)])
    for k, (a, b) in enumerate(rules):
        to = starts[base + k]
        flat[to : to + size[a]] = flat[starts[a] : starts[a] + size[a]]
        flat[to + size[a] : to + size[a] + size[b]] = flat[starts[b] : starts[b] + size[b]]
    return flat[stretches(starts[symbols], size[symbols])]


def _packed(part: int, shard: int, start: int, doc_ids: list, sizes: list[np.ndarray], ids: list[np.ndarray], end: int) -> dict:
    n_tokens = np.concatenate(sizes) + 1
    sequence = np.full(int(n_tokens.sum()), end, np.int32)
    ends = np.cumsum(n_tokens) - 1
    inner = np.ones(len(sequence), bool)
    inner[ends] = False
    sequence[inner] = np.concatenate(ids)
    rules, lengths, symbols = compress(sequence, end)
    wide = end + 1 + len(rules) > 1 << 16
    kind = "<u4" if wide else "<u2"
    return {
        "part": part, "shard": shard, "start": start, "doc_ids": list(doc_ids), "n_tokens": n_tokens.tolist(),
        "rules": rules.astype(kind).tobytes(), "lengths": lengths.astype("<u4").tobytes(),
        "base": end + 1, "wide": wide, "symbols": symbols.astype(kind).tobytes(),
    }


def write(docs: DataFrame, tokenizer_json: str, folder: str, shard_ids: int = SHARD_IDS) -> None:
    """Tokenize doc_id and text and write the shards to ``folder``, in ascending doc_id order.

    A null text counts as empty; every document gets one more id, its end.
    Documents without an id come first. A document is never split, so a shard
    holds at least one whole document.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = to_arrow_schema(StructType.fromDDL(SHARDS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        part, shard, start, held = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, sizes, ids = [], [], []

        def flush():
            nonlocal shard, start, held
            row = _packed(part, shard, start, doc_ids, sizes, ids, encoder.size)
            shard, start, held = shard + 1, start + held, 0
            for kept in (doc_ids, sizes, ids):
                kept.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for piece in by_size(batch, "text", SLICE_BYTES):
                found, counts = encoder.encode(piece["text"])
                doc_ids += piece["doc_id"].to_pylist()
                ids.append(found)
                sizes.append(counts)
                held += len(found) + len(counts)
                if held >= shard_ids:
                    yield flush()
        if doc_ids:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(pack, SHARDS).write.parquet(folder)


def read_document(shard: dict, k: int, end_id: int) -> np.ndarray:
    """The ids of the k-th document of a shard (a row of the files), expanding only its own symbols."""
    rules, lengths, symbols = _unpacked(shard)
    base = shard["base"]
    sizes = np.concatenate([np.ones(base, np.int64), lengths])[symbols]
    first = sum(shard["n_tokens"][:k])
    lo, hi = np.searchsorted(np.cumsum(sizes), [first + 1, first + shard["n_tokens"][k]])
    ids = expand(symbols[lo : hi + 1], rules, lengths, base)
    return np.where(ids == base - 1, end_id, ids)


def _unpacked(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind = "<u4" if shard["wide"] else "<u2"
    rules = np.frombuffer(shard["rules"], kind).astype(np.int64).reshape(-1, 2)
    return rules, np.frombuffer(shard["lengths"], "<u4").astype(np.int64), np.frombuffer(shard["symbols"], kind).astype(np.int64)


def read(spark: SparkSession, folder: str, end_id: int) -> DataFrame:
    """Documents of a file set: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum covers the document's ids, the end id ``end_id`` included, as
    little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard = batch.slice(k, 1).to_pylist()[0]
                rules, lengths, symbols = _unpacked(shard)
                ids = expand(symbols, rules, lengths, shard["base"])
                ids = memoryview(np.where(ids == shard["base"] - 1, end_id, ids).astype("<u4").tobytes())
                edges = np.concatenate([[0], np.cumsum(shard["n_tokens"])])
                checks = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                n = len(checks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard["part"]] * n, pa.int32()), pa.array(shard["doc_ids"], pa.int64()),
                     pa.array(shard["start"] + edges[:-1]), pa.array(shard["n_tokens"], pa.int64()), pa.array(checks, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = spark.read.schema(SHARDS).parquet(folder)
    # One row a part: few enough to number and broadcast, however large the files are.
    sizes = shards.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    docs = shards.mapInArrow(unpack, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
