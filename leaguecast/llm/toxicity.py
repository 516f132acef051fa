"""A toxicity classifier: a factorization machine over hashed terms.

The terms of a document are its words and the first characters of its words,
which also catch inflected insults. Each term has a linear weight and a short
vector; products of vectors score pairs of terms, such as an insult beside the
name of a group, that single weights miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm.documents import read_table
from leaguecast.llm.words import hashed_words, packed_texts

#: Training uses at most this many labelled documents, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
TERM_BITS = 20
TERMS = 1024
FACTORS = 4
PREFIX_BYTES = (4, 5, 6)
THRESHOLD = 0.5


class FactorizationMachine(NamedTuple):
    """``slots`` gives each hashed term its row in the weights, the last row (all zero) if it has none."""

    slots: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray, terms: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability of label 1 for each row, from its (row, term) pairs in any order and number."""
        slots = self.slots[terms]
        held = slots < len(self.linear) - 1
        pairs = np.unique(rows[held] * len(self.linear) + slots[held])
        row, slot = pairs // len(self.linear), pairs % len(self.linear)
        total = np.bincount(row, self.linear[slot], n_rows) + self.bias
        for f in self.factors.T:
            total += 0.5 * (np.bincount(row, f[slot], n_rows) ** 2 - np.bincount(row, f[slot] ** 2, n_rows))
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, and the (row, hashed term) pairs of successive parts of a text column."""
    for part in hashed_words(texts, PREFIX_BYTES):
        rows = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
        kinds = (part.hashes, *part.prefixes)
        terms = np.concatenate([(k >> np.uint64(64 - TERM_BITS)).astype(np.int64) for k in kinds])
        yield part.first_row, len(part.bounds) - 1, np.tile(rows, len(kinds)), terms


def fit_toxicity(labelled: DataFrame) -> FactorizationMachine:
    """Learn from ``labelled`` (``text``, ``toxic``), a bounded sample as ``labelled_documents`` takes it.

    Its hashed terms are collected. Without any label every score is 0.5.
    """

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, rows, terms in text_terms(batch["text"]):
                pairs = np.unique(rows << TERM_BITS | terms)
                bounds = np.searchsorted(pairs >> TERM_BITS, np.arange(n + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pairs & (1 << TERM_BITS) - 1, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(first, n), lists], ["toxic", "terms"])

    sample = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
    rows = sample.mapInArrow(distinct_terms, "toxic int, terms array<int>").toArrow()
    toxic = rows["toxic"].to_numpy().astype(np.float64)
    lists = rows["terms"].combine_chunks()
    return _fit(lists.value_lengths().to_numpy(), lists.flatten().to_numpy(), toxic)


def _fit(n_terms: np.ndarray, terms: np.ndarray, toxic: np.ndarray) -> FactorizationMachine:
    """Choose the terms that tell most about the label, and fit their weights with Adam."""
    size = 1 << TERM_BITS
    seen, hits = np.bincount(terms, minlength=size), np.bincount(terms[np.repeat(toxic > 0, n_terms)], minlength=size)
    share = toxic.mean() if len(toxic) else 0.5
    telling = (hits - seen * share) ** 2 / np.maximum(seen, 1)
    telling[seen < 3] = 0
    chosen = np.argsort(-telling, kind="stable")[:TERMS]
    slots = np.full(size, TERMS, np.int64)
    slots[chosen] = np.arange(TERMS)

    x = np.zeros((len(toxic), TERMS + 1), np.float32)
    used = np.flatnonzero(slots[terms] < TERMS)
    x[np.searchsorted(np.cumsum(n_terms), used, "right"), slots[terms[used]]] = 1
    rng = np.random.default_rng(5)
    share = np.clip(share, 0.001, 0.999)
    weights = [np.array([np.log(share / (1 - share))]), np.zeros(TERMS + 1), rng.normal(0, 0.01, (TERMS + 1, FACTORS))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for _ in range(30 if len(toxic) else 0):
        for batch in np.array_split(rng.permutation(len(toxic)), max(1, len(toxic) // 512)):
            step += 1
            xb = x[batch]
            summed = xb @ weights[2]
            logit = weights[0] + xb @ weights[1] + 0.5 * (summed**2 - xb @ weights[2] ** 2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - toxic[batch]) / len(batch)
            slopes = [error.sum(keepdims=True), xb.T @ error + 1e-4 * weights[1]]
            slopes.append(xb.T @ (error[:, None] * summed) - (xb.T @ error)[:, None] * weights[2] + 1e-4 * weights[2])
            for w, slope, (mean, square) in zip(weights, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[1][TERMS] = weights[2][TERMS] = 0
    return FactorizationMachine(slots, float(weights[0][0]), weights[1], weights[2])


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` packed in column ``doc``, with the ``score`` of each whole text. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    packed = docs.select(F.struct("*").alias("doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(rows, terms, n) for _, n, rows, terms in text_terms(packed_texts(batch))]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(np.concatenate(scores or [[]]), pa.float64())], ["doc", "score"])

    return packed.mapInArrow(run, packed.select("doc", F.lit(0.0).alias("score")).schema)


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The texts and labels of at most ``limit`` documents that may be learnt from.

    The sample of labels is bounded, so it is broadcast and texts stay in place.
    """
    usable = labels.select("doc_id", "toxic").where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~is_held_out())
    sample = usable.orderBy(F.xxhash64("doc_id"), "toxic").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a model learnt from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc.doc_id", is_held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents whose score reaches ``threshold``."""
    model = fit_toxicity(labelled_documents(docs, labels))
    return score_toxicity(docs, model).where(F.col("score") < threshold).select("doc.*")
