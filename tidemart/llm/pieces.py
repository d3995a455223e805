"""SentencePiece encoding and decoding as a batched Viterbi search in numpy.

Distinct words of equal length advance together, one character at a time. All
substrings that may be pieces are found first: polynomial hashes of the
substrings are looked up among the sorted hashes of the pieces. Every word then
keeps, for each position, the best piece that ends there, as a backpointer.

What "best" means depends on the model file:

* a unigram model wants the highest sum of piece scores;
* a BPE model has one valid path: each two neighbouring pieces must be what its
  merges leave when the two are encoded alone. Among the candidates for a
  position exactly one fits the piece before it, so the search takes the
  longest that fits, and the result equals the model's own merging.

Words part before a blank that follows another character, which no piece spans.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tidemart.llm.memo import WordMemo, by_size, stretches

BLANK = "▁"
NORMAL, BYTE = 1, 6
UNIGRAM = 1
GROUP_CHARS = 100_000
SLICE_BYTES = 2_000_000
KNOWN_WORDS = 250_000
_PRIME = np.uint64(0x9E3779B97F4A7C15 | 1)


class PieceModel:
    """A SentencePiece model's pieces as sorted arrays, and the memory of words seen."""

    def __init__(self, model_bytes: bytes):
        model = model_pb2.ModelProto.FromString(model_bytes)
        if model.normalizer_spec.name != "identity" or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models with identity normalization that keep white space are supported")
        self.unigram = model.trainer_spec.model_type == UNIGRAM
        self.dummy_prefix = model.normalizer_spec.add_dummy_prefix
        self.byte_ids = {int(p.piece[3:5], 16): k for k, p in enumerate(model.pieces) if p.type == BYTE}
        pieces = [(k, p.piece, p.score) for k, p in enumerate(model.pieces) if p.type == NORMAL]
        if any(BLANK in piece.lstrip(BLANK) for _, piece, _ in pieces):
            raise ValueError("pieces with a blank after another character are not supported")
        # Single characters come first, then merges from best to worst score: the order in which BPE builds them.
        pieces.sort(key=lambda p: (len(p[1]) > 1, -p[2], p[0]))
        self.rank = {piece: k for k, (_, piece, _) in enumerate(pieces)}
        self.text = [piece for _, piece, _ in pieces]
        self.unknown = len(pieces)
        self.ids = np.array([k for k, _, _ in pieces] + [model.trainer_spec.unk_id])
        worst = min((score for _, _, score in pieces), default=0.0)
        self.score = np.array([score for _, _, score in pieces] + [worst - 10])
        self.longest = max(map(len, self.text), default=1)
        self.power = _PRIME ** np.arange(self.longest + 1, dtype=np.uint64)
        self.size = np.array([len(t) for t in self.text] + [1])
        self.hash = np.array([self._hash(t) for t in self.text] + [0], np.uint64)
        order = np.argsort(self.hash[:-1])
        self.keys, self.key_rank = self.hash[:-1][order], order
        self.maybe = np.zeros(1 << 22, bool)  # rules out most substrings before the exact search
        self.maybe[self.keys >> np.uint64(42)] = True
        self.usable = np.ones(self.unknown + 1, bool)
        self.left = np.arange(self.unknown + 1)
        self.right = np.arange(self.unknown + 1)
        if not self.unigram:
            for k, piece in enumerate(self.text):
                parts, last = self.merge(piece)
                self.usable[k] = len(parts) == 1
                if len(parts) == 1 and last:
                    self.left[k], self.right[k] = last
        self.fits = (np.full(1 << 22, -1), np.zeros(1 << 22, bool))
        written = [p.piece.replace(BLANK, " ").encode() if p.type == NORMAL else b"" for p in model.pieces]
        for byte, k in self.byte_ids.items():
            written[k] = bytes([byte])
        self.id_bytes = np.frombuffer(b"".join(written), np.uint8), np.concatenate([[0], np.cumsum([len(w) for w in written])])
        self.memo = WordMemo(self._encode_words, KNOWN_WORDS)

    def _hash(self, text: str) -> np.uint64:
        codes = np.array([ord(c) for c in text], np.uint64) + np.uint64(1)
        return (codes * self.power[: len(text)][::-1]).sum(dtype=np.uint64)

    def merge(self, text: str) -> tuple[list[int], tuple[int, int] | None]:
        """BPE by its definition: join the best-scored neighbours, leftmost first. Also the last two joined."""
        parts = [self.rank.get(c, self.unknown) for c in text]
        strings = list(text)
        before, after = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(text) and (k := self.rank.get(strings[a] + strings[b])) is not None:
                heapq.heappush(queue, (-self.score[k], a, b, strings[a] + strings[b]))

        for k in range(len(text) - 1):
            offer(k, k + 1)
        last = None
        while queue:
            _, a, b, joined = heapq.heappop(queue)
            if after[a] != b or not strings[b] or strings[a] + strings[b] != joined:
                continue
            last = parts[a], parts[b]
            parts[a], strings[a], strings[b] = self.rank[joined], joined, ""
            after[a] = after[b]
            if after[b] < len(text):
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [p for p, s in zip(parts, strings) if s], last

    def _joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the piece that two pieces make, or a rank above all."""
        wanted = self.hash[a] * self.power[np.minimum(self.size[b], self.longest)] + self.hash[b]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        ok = (self.keys[at] == wanted) & (self.size[a] + self.size[b] <= self.longest)
        return np.where(ok & (a < self.unknown) & (b < self.unknown), self.key_rank[at], 1 << 42)

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE would leave the border between pieces a and b, found by undoing their merges, latest first."""
        out = np.ones(len(a), bool)
        live, limit = np.arange(len(a)), np.full(len(a), 1 << 41)
        a, b = a.copy(), b.copy()
        while len(live):
            fails = self._joined(a, b) < limit
            out[live[fails]] = False
            undo_a = (a > b) & (self.right[a] != a)
            undo_a |= (self.left[b] == b) & (self.right[a] != a)
            undo_b = ~undo_a & (self.left[b] != b)
            limit = np.where(undo_a, a, np.where(undo_b, b + 1, limit))
            going = ~fails & (undo_a | undo_b)
            a, b = np.where(undo_a, self.right[a], a)[going], np.where(undo_b, self.left[b], b)[going]
            live, limit = live[going], limit[going]
        return out

    def _fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_compatible`` with a memory of recent pairs."""
        keys, answers = self.fits
        pair = a * (self.unknown + 1) + b
        slot = (pair * 0x9E3779B1 >> 7) & (len(keys) - 1)
        missing = np.flatnonzero(keys[slot] != pair)
        out = answers[slot]
        if len(missing):
            new, back = np.unique(pair[missing], return_inverse=True)
            found = self._compatible(new // (self.unknown + 1), new % (self.unknown + 1))
            out[missing] = found[back]
            to = (new * 0x9E3779B1 >> 7) & (len(keys) - 1)
            keys[to] = new
            answers[to] = found[: len(new)]
            keys[to[keys[to] != new]] = -1
            again = keys[to] == new
            answers[to[again]] = found[again]
        return out

    def viterbi(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best pieces of rows of code points that have one length: row, rank and start of each piece, in order."""
        n, length = codes.shape
        value = codes.astype(np.uint64) + np.uint64(1)
        matches, window = [], np.zeros((n, length), np.uint64)
        for size in range(1, min(self.longest, length) + 1):
            window = (window[:, : length - size + 1] if size > 1 else window) * _PRIME + value[:, size - 1 :]
            rank = np.full(window.shape, -1)
            some = np.nonzero(self.maybe[window >> np.uint64(42)])
            wanted = window[some]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.key_rank[at]
            rank[some] = np.where((self.keys[at] == wanted) & (self.size[found] == size) & self.usable[found], found, -1)
            matches.append(np.where(rank < 0, self.unknown, rank) if size == 1 else rank)
        last = np.full((n, length + 1), -1)
        total = np.zeros((n, length + 1)) if self.unigram else None
        for end in range(1, length + 1):
            if self.unigram:
                sizes = range(min(end, len(matches)), 0, -1)  # of equal sums the longest last piece wins
                options = [matches[s - 1][:, end - s] for s in sizes]
                sums = np.stack([np.where(o >= 0, total[:, end - s] + self.score[o], -np.inf) for s, o in zip(sizes, options)])
                best = sums.argmax(axis=0)
                last[:, end], total[:, end] = np.stack(options)[best, np.arange(n)], sums.max(axis=0)
                continue
            open_rows = np.arange(n)
            for size in range(min(end, len(matches)), 0, -1):
                rank = matches[size - 1][open_rows, end - size]
                some = np.flatnonzero(rank >= 0)
                if end > size:
                    some = some[self._fits(last[open_rows[some], end - size], rank[some])]
                last[open_rows[some], end] = rank[some]
                open_rows = np.delete(open_rows, some)
                if not len(open_rows):
                    break
        at, rows, steps = np.full(n, length), np.arange(n), []
        while len(rows):
            piece = last[rows, at[rows]]
            at[rows] -= self.size[piece]
            steps.append((rows, piece, at[rows]))
            rows = rows[at[rows] > 0]
        rows, piece, start = (np.concatenate(column[::-1]) for column in zip(*steps))
        order = np.argsort(rows, kind="stable")
        return rows[order], piece[order], start[order]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and the number of ids of each. Words are taken by length and put back in order."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        ids, sizes = [np.zeros(0, np.int64)], [np.zeros(int((lengths == 0).sum()), np.int64)]
        for length, group in groupby(order[len(sizes[0]) :].tolist(), lengths.__getitem__):
            for same in batched(group, max(1, GROUP_CHARS // int(length))):
                codes = np.frombuffer("".join(words[k] for k in same).encode("utf-32-le"), np.uint32).reshape(len(same), -1)
                found, counts = self._to_ids(codes, *self.viterbi(codes))
                ids.append(found)
                sizes.append(counts)
        ids, sizes, back = np.concatenate(ids), np.concatenate(sizes), np.argsort(order)
        return ids[stretches((np.cumsum(sizes) - sizes)[back], sizes[back])], sizes[back]

    def _to_ids(self, codes: np.ndarray, rows: np.ndarray, ranks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids and their number in each row; characters without a piece become their bytes, if the model has them."""
        ids, unknown = self.ids[ranks], np.flatnonzero(ranks == self.unknown)
        if len(unknown) and self.byte_ids:
            characters = codes[rows[unknown], starts[unknown]]
            data = np.frombuffer(characters.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] += (characters[:, None] >= np.array([0x80, 0x800, 0x10000])).sum(axis=1)
            first = np.cumsum(sizes) - sizes
            ids, rows = np.repeat(ids, sizes), np.repeat(rows, sizes)
            ids[stretches(first[unknown], sizes[unknown])] = np.array([self.byte_ids[b] for b in range(256)])[data]
        return ids, np.bincount(rows, minlength=len(codes))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the number of ids of each; null counts as empty."""
        texts = pc.fill_null(texts, "")
        filled = pc.not_equal(texts, "")
        border = next(c for c in map(chr, range(0xF0000, 0x110000)) if not pc.any(pc.match_substring(texts, c)).as_py())
        texts = pc.replace_substring(texts, " ", BLANK)
        if self.dummy_prefix:
            texts = pc.if_else(filled, pc.binary_join_element_wise(BLANK, texts, ""), texts)
        texts = pc.replace_substring(texts, BLANK, border + BLANK)
        within = BLANK + border + BLANK  # blanks in a row stay together
        while pc.any(pc.match_substring(texts, within)).as_py():
            texts = pc.replace_substring(texts, within, BLANK * 2)
        return self.memo.gather(pc.split_pattern(texts, border))

    def decode(self, rows: pa.ListArray) -> pa.StringArray:
        """The texts of lists of piece ids, without the blank that encoding puts first; null counts as empty."""
        ids = rows.flatten().to_numpy(zero_copy_only=False)
        data, starts = self.id_bytes
        sizes = np.diff(starts)[ids]
        totals = np.concatenate([[0], np.cumsum(sizes)])
        edges = np.concatenate([[0], np.cumsum(pc.fill_null(rows.value_lengths(), 0).to_numpy())])
        buffers = [None, pa.py_buffer(totals[edges].astype(np.int32)), pa.py_buffer(data[stretches(starts[ids], sizes)])]
        texts = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:  # lists that no text encodes to
            texts = pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())
        return pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1) if self.dummy_prefix else texts


@lru_cache(maxsize=1)
def _model(model_bytes: bytes) -> PieceModel:
    return PieceModel(model_bytes)


def _mapped(docs: DataFrame, column: str, model_bytes: bytes, outputs: dict[str, str], convert) -> DataFrame:
    """doc_id and what ``convert`` makes of a column: one array for each of ``outputs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model_bytes)
    schema = ", ".join(f"{k} {v}" for k, v in ({"doc_id": docs.schema["doc_id"].dataType.simpleString()} | outputs).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            for part in by_size(batch, "text", SLICE_BYTES) if column == "text" else [batch]:
                yield pa.RecordBatch.from_arrays([part["doc_id"], *convert(model, part[column])], ["doc_id", *outputs])

    return docs.select("doc_id", column).mapInArrow(run, schema)


def _ids(model: PieceModel, texts: pa.StringArray) -> pa.ListArray:
    ids, counts = model.encode(texts)
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), ids)


def encode(docs: DataFrame, model_bytes: bytes) -> DataFrame:
    """doc_id and piece_ids of each text; a null or empty text has no pieces."""
    return _mapped(docs, "text", model_bytes, {"piece_ids": "array<int>"}, lambda model, texts: [_ids(model, texts)])


def decode(encoded: DataFrame, model_bytes: bytes) -> DataFrame:
    """doc_id and the text of each row of piece_ids; null and empty lists give an empty text."""
    return _mapped(encoded, "piece_ids", model_bytes, {"text": "string"}, lambda model, rows: [model.decode(rows)])


def round_trip(docs: DataFrame, model_bytes: bytes) -> DataFrame:
    """doc_id, piece_ids and the text decoded from them, in one pass."""

    def convert(model: PieceModel, texts: pa.StringArray) -> list[pa.Array]:
        ids = _ids(model, texts)
        return [ids, model.decode(ids)]

    return _mapped(docs, "text", model_bytes, {"piece_ids": "array<int>", "text": "string"}, convert)
