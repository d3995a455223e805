"""Find stretches of a text that repeat the same words over and over.

A run is a maximal stretch of words with period p: words p apart are equal. A
square is two equal stretches side by side. The end of every run is a square
that can't move right, and in the suffix order its two halves part at an LCP
interval whose depth is their own length. So each interval looks, from the
suffixes of its smaller child, for members of the larger child that lie exactly
its depth away. The squares found are moved left as far as they go, which
merges those of one run.

A run that repeats three times holds some 16 words that occur twice in the text.
Only passages covered by such strings are sorted; runs lie nowhere else.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.memo import by_size, stretches
from tidemart.llm.shingles import mix

LEAST_WORDS = 24
LEAST_PERIODS = 3
# A run of least length and period p leaves at least so many words that recur p words on.
REPEATED_WORDS = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS
# A run reaches at least so many words to the left of its last square.
LEAST_LEFT = LEAST_WORDS // LEAST_PERIODS
SLICE_BYTES = 2_000_000
PAIRS_AT_ONCE = 2_000_000
FOUND = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the place of each suffix in it. Prefixes of doubled length are compared in each step."""
    n = len(symbols)
    place, size = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - size] = place[size:] + 1
        keys = place * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        place[order] = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
        if place[order[-1]] == n - 1:
            return order, place
        size *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray, place: np.ndarray) -> list[int]:
    """Length of the common prefix of each suffix and the one before it in order; -1 for the first."""
    text, suffixes, places = symbols.tolist(), order.tolist(), place.tolist()
    n, same = len(text), 0
    out = [-1] * n
    for i, at in enumerate(places):
        if not at:
            same = 0
            continue
        j = suffixes[at - 1]
        most = n - max(i, j)
        while same < most and text[i + same] == text[j + same]:
            same += 1
        out[at] = same
        same = max(same - 1, 0)
    return out


def _children(depths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place k, where its interval starts and ends: the suffixes before k and from k on part at depth ``depths[k]``."""
    first, last, open_ = [0] * len(depths), [len(depths)] * len(depths), [0]
    for k in range(1, len(depths)):
        depth = depths[k]
        while depths[open_[-1]] > depth:
            last[open_.pop()] = k
        first[k] = open_[-1]
        open_.append(k)
    return np.array(first), np.array(last)


def last_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that can't move right and could end a run of the least length."""
    order, place = suffix_order(symbols)
    depths = common_prefixes(symbols, order, place)
    first, last = _children(depths)
    split, depth = np.arange(len(depths)), np.array(depths)
    left = split - first <= last - split
    inner = np.flatnonzero((depth > 0) & (depth * 2 <= len(symbols)))
    low, high = np.where(left, first, split), np.where(left, split, last)
    other_low, other_high = np.where(left, split, first), np.where(left, last, split)
    edges = np.cumsum(high[inner] - low[inner])
    starts, periods = [], []
    for part in np.split(inner, np.searchsorted(edges, np.arange(PAIRS_AT_ONCE, edges[-1] if len(edges) else 0, PAIRS_AT_ONCE))):
        node = np.repeat(part, high[part] - low[part])
        suffix = order[stretches(low[part], high[part] - low[part])] if len(part) else part
        for square, partner in ((suffix, suffix + depth[node]), (suffix - depth[node], suffix - depth[node])):
            inside = np.flatnonzero((partner >= 0) & (partner < len(symbols)))
            at = place[partner[inside]]
            found = inside[(at >= other_low[node[inside]]) & (at < other_high[node[inside]])]
            start, period = square[found], depth[node[found]]
            for step in range(1, LEAST_LEFT + 1):
                same = (start >= step) & (symbols[start - step] == symbols[start - step + period])
                start, period = start[same], period[same]
            starts.append(start)
            periods.append(period)
    return np.concatenate(starts), np.concatenate(periods)


def _moved_left(symbols: np.ndarray, start: int, period: int) -> int:
    """Where the run begins whose last square is given."""
    step = 64
    while start:
        low = max(start - step, 0)
        differ = np.flatnonzero(symbols[low:start] != symbols[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, step * 2
    return start


def runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least LEAST_WORDS symbols and LEAST_PERIODS periods."""
    if len(symbols) < LEAST_WORDS:
        return []
    starts, periods = last_squares(symbols)
    ends = starts + 2 * periods
    out, end_before, length = [], -1, 0
    for k in np.lexsort((periods, ends)).tolist():
        start, period, end = int(starts[k]), int(periods[k]), int(ends[k])
        if end != end_before:
            end_before, length = end, 0
        if 2 * period <= length:  # lies inside a run that ends here, so its period is a multiple of that run's
            continue
        begin = _moved_left(symbols, start, period)
        if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * period):
            length = end - begin
            out.append((begin, length, period))
    return sorted(out)


def _passages(symbols: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) places of passages covered by strings of REPEATED_WORDS that occur twice in one text."""
    grams, size = mix(symbols.astype(np.uint64) + np.uint64(1)), 1
    while size < REPEATED_WORDS:
        step = min(size, REPEATED_WORDS - size)
        grams, size = mix(grams[: len(grams) - step] * np.uint64(3) + grams[step:]), size + step
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    inside = np.flatnonzero(np.arange(len(grams)) + REPEATED_WORDS <= edges[text[: len(grams)] + 1])
    keys = grams[inside] ^ mix(text[inside].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    starts = inside[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
    if not len(starts):
        return starts, starts
    fresh = np.concatenate([[True], (np.diff(starts) > REPEATED_WORDS) | (np.diff(text[starts]) != 0)])
    return starts[fresh], starts[np.append(np.flatnonzero(fresh)[1:] - 1, len(starts) - 1)] + REPEATED_WORDS


def runs_of_texts(symbols: np.ndarray, edges: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The runs of each text; text k is ``symbols[edges[k] : edges[k + 1]]``, whole numbers from 0."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in edges[1:]]
    if len(symbols) < LEAST_WORDS:
        return out
    firsts, lasts = _passages(symbols, edges)
    if not len(firsts):
        return out
    # The passages in a row, each closed by a symbol of its own.
    sizes = lasts - firsts + 1
    places = stretches(firsts, sizes)
    closing = np.cumsum(sizes) - 1
    joined = symbols[np.minimum(places, len(symbols) - 1)].astype(np.int64)
    joined[closing] = int(symbols.max()) + 1 + np.arange(len(closing))
    for start, length, period in runs(joined):
        at = int(places[start])
        text = int(np.searchsorted(edges, at, "right")) - 1
        out[text].append((at - int(edges[text]), length, period))
    return out


def _collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats, joined by single spaces."""
    kept = np.ones(len(words), bool)
    for start, length, period in found:
        kept[start + period : start + length] = False
    return b" ".join(words if not found else [words[k] for k in np.flatnonzero(kept)])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        for part in by_size(batch, "text", SLICE_BYTES):
            codes = defaultdict(count().__next__)
            texts = [(text.as_py() or "").encode().split() for text in part["text"]]
            edges = np.cumsum([0, *map(len, texts)])
            symbols = np.fromiter((codes[word] for text in texts for word in text), np.int64, int(edges[-1]))
            found = runs_of_texts(symbols, edges)
            rows = [[{"start": a, "length": b, "period": c} for a, b, c in text] for text in found]
            collapsed = [_collapsed(text, own).decode() for text, own in zip(texts, found)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rows, kind), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every run of each text (in words, by start, then period) and the text with each run cut to its first period.

    Words are parted by white space (ASCII) and compared exactly. Returns one row
    per row of ``docs`` (doc_id, text; other columns are ignored), whatever its
    id: doc_id, runs and collapsed, the kept words joined by one space. A null
    or empty text has no words, no runs and an empty collapsed text.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_search, FOUND)


def report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Of equally many periods the earliest run counts, then the one of the shortest period.
    """
    before = lambda a, b: F.when(a < b, -1).when(a > b, 1).otherwise(0)
    periods = lambda a, b: before(b["length"] * a["period"], a["length"] * b["period"])  # without rounding
    order = lambda a, b: F.coalesce(*[F.nullif(x, F.lit(0)) for x in (periods(a, b), before(a["start"], b["start"]), before(a["period"], b["period"]))], F.lit(0))
    most = F.array_sort("runs", order)
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string"))), "\n")
    top = F.col("top")
    return periodic_runs(docs).withColumn("top", F.get(most, F.lit(0))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[top[name].alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
