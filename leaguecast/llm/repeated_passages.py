"""Removal of every passage of 400 bytes or more that also stands somewhere else.

The method is prefix-free parsing, cut off at 400 bytes. Windows of 400 bytes are
the suffixes to compare, and only their equality matters, not their full order:

1. Parse. A rolling hash of 8 bytes cuts texts into phrases: each window belongs
   to the phrase that begins at the smallest hash among its first 128 places.
   Equal windows choose the same place, wherever they stand.
2. Dictionary. All windows of a phrase share the 273 bytes from its beginning.
   Phrases whose 273 bytes stand only once in the corpus are settled.
3. Order of the parse. Phrases with equal surroundings are one entry, all windows
   of which repeat if the entry occurs twice. Highly repetitive text, such as
   whole copies, is settled here without looking at single windows.
4. Suffixes inside phrases. Where one beginning has several surroundings, one copy
   of each entry is compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm.documents import read_table
from leaguecast.llm.words import mixed, row_slices, text_bytes
from leaguecast.session import cut_lineage

SPAN = 400
REACH = 128
CORE = SPAN - REACH + 1
_PLACE_BITS = np.uint64(31)
_LAST_PLACE = np.uint64((1 << 31) - 1)
_SIGN = 1 << 63


def phrases(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Beginning, first and last window of every phrase; ``bounds`` are those of the documents in ``data``."""
    starts = np.arange(max(0, len(data) - SPAN + 1))
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(starts)]
    starts = starts[starts + SPAN <= ends]
    if not len(starts):
        return starts, starts, starts
    grams = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    keys = mixed(grams) >> _PLACE_BITS << _PLACE_BITS | (_LAST_PLACE - np.arange(len(grams), dtype=np.uint64))
    blocks = np.full((len(keys) // REACH + 2) * REACH, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, REACH)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[starts], ahead[starts + REACH - 1])
    begins = (_LAST_PLACE - (least & _LAST_PLACE)).astype(np.int64)
    new = np.flatnonzero((np.diff(begins, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    return begins[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch["text"])
        docs = batch["doc"].to_numpy()
        for row, end in row_slices(bounds):
            part, own = data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
            begins, first, last = phrases(part, own)
            raw, doc = part.tobytes(), np.searchsorted(own, first, "right") - 1
            core = [xxhash.xxh3_64_intdigest(raw[b : b + CORE]) - _SIGN for b in begins.tolist()]
            whole = [xxhash.xxh3_64_intdigest(raw[f : l + SPAN], b - f) - _SIGN for b, f, l in zip(begins.tolist(), first.tolist(), last.tolist())]
            columns = [docs[row:end][doc], core, whole, first - own[doc], last - first + 1]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "core", "whole", "first", "n"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash for every window of the phrases listed in ``parts``."""
    for batch in batches:
        for doc, text, parts in zip(*(batch[c] for c in ("doc", "text", "parts"))):
            raw = text.as_buffer().to_pybytes()
            at = [i for part in parts.as_py() for i in range(part["first"], part["first"] + part["n"])]
            hashes = [xxhash.xxh3_64_intdigest(raw[i : i + SPAN]) - _SIGN for i in at]
            yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()] * len(at), pa.int64()), pa.array(hashes, pa.int64()), pa.array(at, pa.int64())], ["doc", "window", "first"])


def removed_runs(ranges: np.ndarray) -> np.ndarray:
    """The maximal runs that (start, end) ranges cover, in order."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    ends = np.maximum.accumulate(ranges[:, 1])
    new = np.flatnonzero(np.append(True, ranges[1:, 0] > ends[:-1]))
    return np.stack([ranges[new, 0], ends[np.append(new[1:], len(ranges)) - 1]], 1)


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, runs_of = [], []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            raw = text.as_buffer().to_pybytes()
            if ranges.is_valid:
                flat = ranges.values.flatten()
                runs = removed_runs(np.stack([x.to_numpy() for x in flat], 1))
                edges = [0, *runs.ravel().tolist(), len(raw)]
                raw = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                runs_of.append([{"start": a, "end": b} for a, b in runs.tolist()])
            else:
                runs_of.append([])
            kept.append(raw)
        run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], pa.array(runs_of, run), pa.array(kept, pa.binary())], ["doc_id", "text", "runs", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, the removed ``runs`` (byte ``start`` and ``end``) and the ``kept`` bytes of every document.

    A byte goes if it lies in a string of 400 bytes that also starts at another
    place, in the same or another document. All copies go, so a text of 400
    bytes or more that occurs twice leaves nothing. Null texts are empty;
    shorter texts stay whole. Kept bytes may end inside a character.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.xxhash64("doc_id", text).alias("doc"), "doc_id", text.alias("text"))
    parsed = texts.select("doc", "text").mapInArrow(_parse, "doc long, core long, whole long, first long, n long")
    twice = parsed.groupBy("core").count().where("count > 1")
    open_phrases = cut_lineage(parsed.join(twice, "core", "left_semi"))

    entries = open_phrases.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "first", "n")).alias("at"))
    entries = cut_lineage(entries)
    settled = open_phrases.join(entries.where("copies > 1"), ["core", "whole"], "left_semi")
    unlike = entries.groupBy("core").count().where("count > 1")
    parts = entries.join(unlike, "core", "left_semi").groupBy("at.doc").agg(F.collect_list(F.struct("at.first", "at.n")).alias("parts"))

    # Both joins ask for the same columns of the texts, so the texts are shuffled once.
    listed = texts.join(parts.hint("shuffle_hash"), "doc").select("doc", "doc_id", "text", "parts")
    windows = listed.mapInArrow(_windows, "doc long, window long, first long")
    again = windows.join(windows.groupBy("window").count().where("count > 1"), "window", "left_semi")
    covered = settled.select("doc", "first", "n").unionByName(again.select("doc", "first", F.lit(1).cast("long").alias("n")))
    ranges = covered.groupBy("doc").agg(F.collect_set(F.struct(F.col("first").alias("start"), (F.col("first") + F.col("n") + SPAN - 1).alias("end"))).alias("ranges"))
    id_type = dict(docs.dtypes)["doc_id"]
    joined = texts.join(ranges.hint("shuffle_hash"), "doc", "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(_without_runs, f"doc_id {id_type}, text string, runs array<struct<start:long,end:long>>, kept binary")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal takes from every document."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cleaned.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("runs").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
