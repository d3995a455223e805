"""Word and shingle hashes of whole texts, computed over flat byte arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 22
# ASCII letters (lowered) and digits stay; other ASCII bytes part words; bytes of non-ASCII characters stay.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words(text: str | None) -> list[bytes]:
    """Lower-case words of a text as UTF-8; a missing text has none."""
    return text.encode().translate(WORD_BYTES).split() if text else []


@lru_cache(maxsize=4)
def _table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return _table(int(base), 1 << max(n, 1 << 16).bit_length())[:n]


class ByteHashes:
    """Polynomial hashes of any stretch of a byte array in constant time, from prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _powers(_ODD, len(data)), out=self.sums[1:])
        self.shift = _powers(_INVERSE, len(data) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def sliding(self, size: int) -> np.ndarray:
        """Hashes of all stretches of ``size`` bytes."""
        n = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:n]) * self.shift[:n])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each lower-case word, in order; equal words have equal hashes everywhere.

    Long texts are worked on in pieces that end between words, to bound memory.
    """
    data = text.encode().translate(WORD_BYTES) + b" "
    found, start = [], 0
    while start < len(data):
        end = data.index(b" ", min(start + PIECE_BYTES, len(data) - 1)) + 1
        found.append(_word_hashes(np.frombuffer(data, np.uint8, end - start, start)))
        start = end
    return found[0] if len(found) == 1 else np.concatenate(found)


def _word_hashes(data: np.ndarray) -> np.ndarray:
    inside = np.concatenate([[False], data != 32])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(~inside[1:] & inside[:-1])
    return ByteHashes(data).between(starts, ends)


def run_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start on."""
    runs = np.full(len(starts), size, np.uint64)
    for k in range(size):
        runs = runs * _ODD + words[starts + k]
    return mix(runs)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words; a shorter text is one run, an empty one none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * _ODD + words[k : len(words) - size + 1 + k]
    return np.unique(mix(runs))
