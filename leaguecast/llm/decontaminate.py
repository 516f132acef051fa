"""Benchmark passages inside documents, also with words changed, added or left out.

A document holds an item if some passage is within an edit distance, in words,
of a fifth of the item's length. The search has three steps:

1. Windows. Of any ``k + 1`` words of an item, one survives ``k`` edits. So
   windows as long as the item are laid only where one of its longest words
   stands, with that word in place. No passage within the distance is missed.
2. Buckets. A CGK walk turns window and item into strings of equal places, in
   which few edits become few differences: it copies the word at hand to the next
   place and moves on or stays by a random bit of that word and place. Window
   and item go on if they agree in all places of any one of the random samples.
   The number of samples follows from the wanted recall.
3. The edit distance of the item to the best passage about the window, exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm.documents import read_table
from leaguecast.llm.words import hashed_words, mixed, packed_texts

SIMILARITY = 0.8
RECALL = 0.99
#: Share of places that a window at the largest distance still has in common with its item after the walk.
AGREEMENT = 0.25
SAMPLED_PLACES = 2
WALKS = 9
#: Items searched for in one pass over the documents; larger benchmarks take several.
ITEMS_AT_ONCE = 20_000
_PAD = np.uint64(0)


class BenchmarkItems:
    """Items as padded rows of word hashes, with the words that windows are laid on."""

    def __init__(self, ids: list, texts: list[str], similarity: float = SIMILARITY, seed: int = 11):
        words = [part.hashes[a:b] for part in hashed_words(pa.array(texts, pa.string())) for a, b in zip(part.bounds[:-1], part.bounds[1:])]
        held = [k for k, w in enumerate(words) if len(w)]
        self.ids = [ids[k] for k in held]
        self.sizes = np.array([len(words[k]) for k in held], np.int64)
        self.edits = np.floor((1 - similarity) * self.sizes + 1e-9).astype(np.int64)
        self.width = int(self.sizes.max(initial=0))
        self.words = np.zeros((len(held), self.width), np.uint64)
        anchors = []
        for row, k in enumerate(held):
            self.words[row, : len(words[k])] = words[k]
            lengths = [len(w) for w in _plain_words(texts[k])]
            longest = np.argsort([-n for n in lengths], kind="stable")[: self.edits[row] + 1]
            anchors += [(words[k][at], row, at) for at in longest]
        anchors.sort(key=lambda x: x[0])
        self.anchor_words = np.array([x[0] for x in anchors], np.uint64)
        self.anchor_rows = np.array([x[1] for x in anchors], np.int64)
        self.anchor_places = np.array([x[2] for x in anchors], np.int64)
        rng = np.random.default_rng(seed)
        samples = math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEMENT**SAMPLED_PLACES))
        self.walk_seeds = rng.integers(1, 2**63, WALKS, dtype=np.uint64)
        self.samples = rng.random((WALKS, math.ceil(samples / WALKS), SAMPLED_PLACES))
        self.codes = [self._walk(self.words, self.sizes, seed) for seed in self.walk_seeds]

    def _walk(self, rows: np.ndarray, sizes: np.ndarray, seed: np.uint64) -> np.ndarray:
        """The CGK embedding of each row: three places for each word of the longest item, padded at its end."""
        at, all_rows = np.zeros(len(rows), np.int64), np.arange(len(rows))
        padded = np.concatenate([rows, np.full((len(rows), 1), _PAD)], 1)
        out = np.empty((3 * self.width, len(rows)), np.uint64)
        for place in range(3 * self.width):
            out[place] = np.where(at < sizes, padded[all_rows, np.minimum(at, self.width)], _PAD)
            at += (mixed(out[place] + seed + np.uint64(place)) >> np.uint64(63)).astype(np.int64)
        return out

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document row, item row, first word of the window and edit distance of every match among some documents' words."""
        low = np.searchsorted(self.anchor_words, words, "left")
        count = np.searchsorted(self.anchor_words, words, "right") - low
        at = np.repeat(np.flatnonzero(count), count[count > 0])
        hit = np.repeat(low[count > 0], count[count > 0])
        hit += np.arange(len(hit)) - np.repeat(np.cumsum(count[count > 0]) - count[count > 0], count[count > 0])
        item = self.anchor_rows[hit]
        doc = np.searchsorted(bounds, at, "right") - 1
        windows = np.unique(np.stack([doc, item, at - self.anchor_places[hit]]), axis=1)
        found = [self._match(words, bounds, *windows[:, k : k + 20_000]) for k in range(0, windows.shape[1], 20_000)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4

    def _match(self, words, bounds, doc, item, start):
        size, edits = self.sizes[item], self.edits[item]
        window = _cut(words, bounds, doc, start, size, self.width)
        near = np.zeros(len(doc), bool)
        for seed, codes, samples in zip(self.walk_seeds, self.codes, self.samples):
            code = self._walk(window, size, seed)
            for sample in samples:
                places = (sample[:, None] * (2 * size)).astype(np.int64)
                near |= (code[places, np.arange(len(doc))] == codes[places, item]).all(0)
        doc, item, start, size, edits = (x[near] for x in (doc, item, start, size, edits))
        if not len(doc):
            return doc, item, start, edits
        slack = int(edits.max())
        passage = _cut(words, bounds, doc, start - edits, size + 2 * edits, self.width + 2 * slack)
        distance = passage_distance(self.words[item], size, passage)
        fine = distance <= edits
        return doc[fine], item[fine], start[fine], distance[fine]


def _plain_words(text: str) -> list[bytes]:
    return bytes(b if chr(b).isalnum() or b > 127 else 32 for b in text.encode()).split()


def _cut(words, bounds, doc, start, size, width) -> np.ndarray:
    """Words ``start`` to ``start + size`` of each document, padded on the right; outside the document there are none."""
    place = start[:, None] + np.arange(width)
    inside = (place >= bounds[doc][:, None]) & (place < bounds[doc + 1][:, None]) & (np.arange(width) < size[:, None])
    return np.where(inside, words[np.clip(place, 0, len(words) - 1)], _PAD)


def passage_distance(items: np.ndarray, sizes: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Edit distance of each item to the closest part of its passage, all rows at once."""
    columns = np.arange(passages.shape[1] + 1)
    row = np.zeros((len(items), len(columns)), np.int64)
    out = np.where(sizes == 0, 0, -1)
    for k in range(items.shape[1]):
        other = np.where(passages == items[:, k : k + 1], 0, 1)
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + other)
        row = np.minimum.accumulate(new - columns, axis=1) + columns
        done = sizes == k + 1
        out[done] = row[done].min(1)
    return out


def benchmark_blocks(benchmark: DataFrame, similarity: float = SIMILARITY) -> Iterator[BenchmarkItems]:
    """The benchmark in blocks of a bounded number of items; null texts and texts without words are left out."""
    rows = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    ids, texts = [], []
    for row in rows.toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        if len(ids) == ITEMS_AT_ONCE:
            yield BenchmarkItems(ids, texts, similarity)
            ids, texts = [], []
    yield BenchmarkItems(ids, texts, similarity)


def _matches(texts: pa.Array, items: BenchmarkItems) -> Iterator[tuple[np.ndarray, ...]]:
    for part in hashed_words(texts):
        doc, item, start, distance = items.search(part.hashes, part.bounds)
        yield doc + part.first_row, item, start - part.bounds[doc], distance


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item it holds: ``doc_id``, ``item_id``, ``first_word``, ``edits`` and ``similarity``.

    ``first_word`` counts from 0 and is that of the closest window. Documents
    without a passage have no row. Null texts hold none.
    """
    id_type, item_type = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = f"doc_id {id_type}, item_id {item_type}, first_word long, edits long, similarity double"
    found = None
    for items in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            names = pa.array(known.ids)
            for batch in batches:
                for doc, item, start, distance in _matches(batch["text"], known):
                    order = np.lexsort((start, distance, item, doc))
                    doc, item, start, distance = (x[order] for x in (doc, item, start, distance))
                    first = np.flatnonzero(np.diff(doc * len(known.ids) + item, prepend=-1))
                    doc, item, start, distance = (x[first] for x in (doc, item, start, distance))
                    columns = [batch["doc_id"].take(pa.array(doc)), names.take(pa.array(item)) if len(item) else names[:0]]
                    columns += [pa.array(start), pa.array(distance), pa.array(1 - distance / known.sizes[item])]
                    if len(item):
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "edits", "similarity"])

        block = rows.mapInArrow(run, schema)
        found = block if found is None else found.unionByName(block)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, all columns unchanged."""
    for items in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)
        packed = docs.select(F.struct("*").alias("doc"))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for doc, *_ in _matches(packed_texts(batch), shared.value):
                    clean[doc] = False
                yield batch.filter(pa.array(clean))

        docs = packed.mapInArrow(run, packed.schema).select("doc.*")
    return docs


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
