"""A memory of encoded words that gathers whole texts from flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordMemo:
    """Ids of the words seen so far; unseen words are encoded together by ``encode_words``.

    That function returns the ids of all its words in a row, and the number of ids of each.

    Once it holds ``most_words`` words it learns no more: the frequent ones are
    in by then. This bounds its memory and changes no result.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most_words: int):
        self.encode_words, self.most_words = encode_words, most_words
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def gather(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each; a text is its list of words."""
        coded = texts.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        all_ids, all_ends = self.ids, self.ends
        index = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(index < 0)
        if len(missing):
            new = [words[k] for k in missing]
            ids, sizes = self.encode_words(new)
            index[missing] = np.arange(len(self.known), len(self.known) + len(new))
            all_ids = np.concatenate([self.ids, ids.astype(np.int32)])
            all_ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            if len(self.known) < self.most_words:
                self.known.update(zip(new, index[missing].tolist()))
                self.ids, self.ends = all_ids, all_ends
        at = index[coded.indices.to_numpy()]
        first = all_ends[at]
        totals = np.concatenate([[0], np.cumsum(all_ends[at + 1] - first)])
        out = all_ids[stretches(first, np.diff(totals))]
        edges = np.concatenate([[0], np.cumsum(texts.value_lengths().to_numpy())])
        return out, np.diff(totals[edges])


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of stretches of an array, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def by_size(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``most_bytes`` of text in ``column``, to bound memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
