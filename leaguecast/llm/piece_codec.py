"""SentencePiece encoding and decoding in numpy, a batch of distinct words at a time.

Words of equal length advance together through a Viterbi search. At every
position the hashes of all substrings that end there probe the sorted keys of
the model's pieces, and the best predecessor is kept as a backpointer.

- In a unigram model a path scores the sum of its pieces' scores.
- In a BPE model exactly one last piece of every prefix is what the merges would
  leave. It is the piece that merges would not have joined differently with the
  piece before it, so a path scores 0 if all its neighbours are such pairs and
  minus infinity otherwise. The ids equal those of the merges.

Characters without a piece become byte pieces, so decoding gives back the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm.documents import read_table
from leaguecast.llm.token_counts import SPACE, model_path, split_parts
from leaguecast.llm.words import row_slices, text_bytes

UNIGRAM = 1
ROWS_AT_ONCE = 50_000
#: Bytes of text encoded and decoded together; larger slices repeat fewer words and take more memory.
SLICE = 3 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


class PieceModel:
    """The pieces of a SentencePiece model file, as sorted arrays."""

    def __init__(self, path: str, kind: int | None = None):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            self.kind = kind or _model_kind(file.read())
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        own = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.scores = np.array([model.get_score(i) for i in ids])
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.longest = max(len(self.texts[i]) for i in own)
        keys = np.array([_text_key(self.texts[i]) for i in own], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(own)[order]
        raw = [self.texts[i].replace(SPACE, " ").encode() for i in ids]
        for b, i in enumerate(self.byte_ids):
            raw[i] = bytes([b])
        for i in ids:
            if model.is_control(i):
                raw[i] = b""
        self.lengths = np.array([len(r) for r in raw])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        if self.kind != UNIGRAM:
            self._learn_merges(own)

    def _learn_merges(self, own: list[int]) -> None:
        """All pairs that join into a piece, and the last pair that each piece was joined from."""
        id_of = {self.texts[i]: i for i in own}
        #: Pieces are joined in this order: by score, equal scores as they stand.
        self.rank = np.empty(len(self.texts), np.int64)
        self.rank[np.argsort(-self.scores, kind="stable")] = np.arange(len(self.texts))
        pairs = {(id_of[t[:k]], id_of[t[k:]]): i for t, i in id_of.items() for k in range(1, len(t)) if t[:k] in id_of and t[k:] in id_of}
        keys = np.array([a << 32 | b for a, b in pairs], np.uint64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ids = keys[order], np.array(list(pairs.values()))[order]
        self.left, self.right = np.arange(len(self.texts)), np.arange(len(self.texts))
        for i in own:
            parts = [id_of.get(c, -1) for c in self.texts[i]]
            while len(parts) > 2:
                score, k = max((self.scores[pairs[p]], -k) if (p := (parts[k], parts[k + 1])) in pairs else (-np.inf, -k) for k in range(len(parts) - 1))
                if score == -np.inf:
                    break
                parts[-k : 2 - k] = [pairs[parts[-k], parts[1 - k]]]
            if len(parts) == 2 and tuple(parts) in pairs:
                self.left[i], self.right[i] = parts

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these keys, -1 where there is none."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ids[at], -1)

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the merges leave ``a`` and ``b`` apart when one stands before the other.

        Both are taken apart again, the later join first. If at any time the two
        pieces at their border would have joined before that, they don't stay apart.
        """
        fine = np.ones(len(a), bool)
        live = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[live], b[live]
        limit = np.full(len(a), np.iinfo(np.int64).max)
        while len(live):
            key = a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joined = (self.pair_keys[at] == key) & (self.rank[self.pair_ids[at]] < limit)
            fine[live[joined]] = False
            rank_a = np.where(self.left[a] == a, -1, self.rank[a])
            rank_b = np.where(self.left[b] == b, -1, self.rank[b])
            on = ~joined & ((rank_a >= 0) | (rank_b >= 0))
            first = rank_a > rank_b
            # Of joins of one rank the left one comes first, so a join on the right lets an equal one at the border pass before it.
            limit = np.where(first, rank_a, rank_b + 1)[on]
            a, b, live = np.where(first, self.right[a], a)[on], np.where(first, b, self.left[b])[on], live[on]
        return fine

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in a row, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.zeros(len(words), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            step = max(1, ROWS_AT_ONCE * 16 // int(size + 1))
            for rows in (same[k : k + step] for k in range(0, len(same), step)):
                if size:
                    letters = np.frombuffer("".join(words[r] for r in rows).encode("utf-32-le"), np.uint32).reshape(len(rows), size)
                    row, place, ids = self._search(letters)
                    counts[rows] = np.bincount(row, minlength=len(rows))
                    parts.append((rows[row], place, ids))
        if not parts:
            return np.zeros(0, np.int32), counts
        row, place, ids = (np.concatenate(x) for x in zip(*parts))
        return ids[np.lexsort((place, row))].astype(np.int32), counts

    def _search(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, order within the row and id of every piece on the best paths of equally long words."""
        n, size = letters.shape
        best = np.full((size + 1, n), -np.inf)
        best[0] = 0
        last, came = np.full((size + 1, n), -1), np.zeros((size + 1, n), np.int64)
        worst = self.scores.min() - 10
        for end in range(1, size + 1):
            # An unknown character stands alone and joins with nothing.
            best[end], came[end] = best[end - 1] + worst, end - 1
            key, power = np.zeros(n, np.uint64), np.uint64(1)
            open_rows = np.arange(n)
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                with np.errstate(over="ignore"):
                    key = key + (letters[:, start].astype(np.uint64) + np.uint64(1)) * power
                    power = power * _BASE
                found = self.find(key[open_rows])
                rows, ids = open_rows[found >= 0], found[found >= 0]
                if self.kind == UNIGRAM:
                    score = best[start, rows] + self.scores[ids]
                    better = score > best[end, rows]
                else:
                    better = self.may_follow(last[start, rows], ids)
                    score = np.zeros(len(rows))
                rows, ids = rows[better], ids[better]
                best[end, rows], last[end, rows], came[end, rows] = score[better], ids, start
                if self.kind != UNIGRAM and len(rows):
                    taken = np.zeros(n, bool)
                    taken[rows] = True
                    open_rows = open_rows[~taken[open_rows]]
        return self._trace(letters, last, came)

    def _trace(self, letters: np.ndarray, last: np.ndarray, came: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        out, rows = [], np.arange(letters.shape[0])
        at = np.full(len(rows), letters.shape[1])
        while len(rows):
            ids, start = last[at, rows], came[at, rows]
            known = ids >= 0
            out.append((rows[known], start[known] * 4, ids[known]))
            for row, place in zip(rows[~known], start[~known]):
                raw = np.frombuffer(chr(letters[row, place]).encode(), np.uint8)
                out.append((np.full(len(raw), row), place * 4 + np.arange(len(raw)), self.byte_ids[raw]))
            rows, at = rows[start > 0], start[start > 0]
        row, place, ids = (np.concatenate(x) for x in zip(*out))
        return row, place, ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the bounds of each text's ids."""
        parts = [split_parts(text) for text in texts]
        distinct: dict[str, int] = {}
        words = np.array([distinct.setdefault(w, len(distinct)) for p in parts for w in p], np.int64)
        ids, counts = self.encode_words([SPACE + w.replace(" ", SPACE) for w in distinct])
        starts, sizes = (np.cumsum(counts) - counts)[words], counts[words]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids[_ranges(starts, sizes)], ends[np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of which ``ids[bounds[k]:bounds[k + 1]]`` are the pieces."""
        sizes = self.lengths[ids]
        raw = self.bytes[_ranges(self.starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        return [raw[a + 1 : b].decode("utf-8", "replace") if b > a else "" for a, b in zip(ends[:-1], ends[1:])]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _text_key(text: str) -> int:
    """The same sum over characters from the last to the first that the search builds up."""
    return sum((ord(c) + 1) * pow(int(_BASE), k, 1 << 64) for k, c in enumerate(reversed(text))) & (1 << 64) - 1


def _model_kind(raw: bytes) -> int:
    """The model type from the file's trainer settings (1 unigram, 2 BPE)."""

    def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
        at = 0

        def number() -> int:
            nonlocal at
            value = shift = 0
            while True:
                byte = data[at]
                at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
                if byte < 128:
                    return value

        while at < len(data):
            tag = number()
            if tag & 7 == 0:
                yield tag >> 3, number()
            else:
                size = {1: 8, 5: 4}.get(tag & 7) or number()
                at += size
                yield tag >> 3, data[at - size : at]

    trainer = next((v for k, v in fields(raw) if k == 2), b"")
    return next((v for k, v in fields(trainer) if k == 3), UNIGRAM)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``pieces`` (ids) and ``decoded`` (the text that the ids give) of every document.

    Null and empty texts have no pieces and decode to the empty text. The
    character U+2581, by which models write a space, decodes to a space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(path)
        for batch in batches:
            for row, end in row_slices(text_bytes(batch["text"])[1], SLICE):
                ids, bounds = model.encode(batch["text"].slice(row, end - row).to_pylist())
                pieces = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                texts = pa.array(model.decode(ids, bounds), pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, end - row), pieces, texts], ["doc_id", "pieces", "decoded"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, pieces array<int>, decoded string")


def piece_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents under the 32k-piece model, and the texts decoded from them."""
    return round_trip(read_table(spark, data_dir, "documents"), model_path())
