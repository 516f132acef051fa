"""Near duplicates by Order MinHash, verified by alignment.

Shingles of five words are labelled with their occurrence in the document. Each
sketch takes the few labelled shingles with the smallest hashes and keeps them
in text order, so documents share a sketch if they share text in one order, not
just a set of words. Documents are compared by aligning their shingles: first
those that share a sketch, or a pair of sketches, with the most and the least
central one among them, then all that share a sketch and are still unlinked.

Similarity is the number of shingles aligned in order, divided by the number of
different ones in both; 0.8 and more makes a link, and linked documents form a
group. Documents of fewer than five words are one shingle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm.components import connected_components
from leaguecast.llm.documents import identified, keep_documents, read_table
from leaguecast.llm.words import hashed_words, mixed
from leaguecast.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two documents of similarity 0.8 share a sketch of 4 shingles with probability 0.41, so fewer than 2 of 20 with 0.0004.
SKETCHES = 20
SKETCH_SHINGLES = 4
SHARED_SKETCHES = 2
#: In short texts a few other words change most sketches of 4 shingles, so texts of at most so many shingles have further sketches of 2.
SHORT_SHINGLES = 40
SHORT_SKETCHES = 8
SHORT_SKETCH_SHINGLES = 2
#: Sketches are also taken in pairs this far apart, which parts large groups into smaller ones of more alike documents.
JOINT_STEPS = (1, 7)
#: Unlinked sharers of a sketch are compared in blocks of about so many bytes of shingles.
BLOCK_BYTES = 1 << 20
_SEEDS = np.random.default_rng(7).integers(1, 2**63, SKETCHES + SHORT_SKETCHES, dtype=np.uint64) | np.uint64(1)


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all shingles in text order, each mixed with how often it occurred before."""
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        shingles = mixed(shingles + words[k : k + len(shingles)])
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    seen = np.empty(len(order), np.uint64)
    seen[order] = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return np.where(seen > 0, mixed(shingles + seen), shingles)


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """One hash for each sketch: its smallest shingles in text order."""
    out = np.empty(SKETCHES + (SHORT_SKETCHES if len(shingles) <= SHORT_SHINGLES else 0), np.int64)
    for k, seed in enumerate(_SEEDS[: len(out)]):
        size = SKETCH_SHINGLES if k < SKETCHES else SHORT_SKETCH_SHINGLES
        hashes = (shingles ^ (shingles >> np.uint64(31))) * seed
        hashes ^= hashes >> np.uint64(32)
        if len(hashes) > size:
            chosen = np.sort(np.argpartition(hashes, size)[:size])
        else:
            chosen = np.arange(len(hashes))
        out[k] = xxhash.xxh3_64_intdigest(shingles[chosen].tobytes(), k) - (1 << 63)
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of labelled shingles of both documents that can be aligned in order; 0 if below ``least``.

    Two documents at ``least`` differ by a known number of shingles at most, so
    only pairs of places within that band can be part of the alignment.
    """
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    both = len(a) + len(b)
    if not len(at_a) or len(at_a) / (both - len(at_a)) < least:
        return 0.0
    band = both - 2 * int(np.ceil(least * both / (1 + least) - 1e-6))
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    if len(places) > 1 and (np.diff(places) < 0).any():
        tails: list[int] = []
        for place in places.tolist():
            k = bisect_left(tails, place)
            tails[k : k + 1] = [place]
        aligned = len(tails)
    else:
        aligned = len(places)
    similarity = aligned / (both - aligned)
    return similarity if similarity >= least else 0.0


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for part in hashed_words(batch["text"]):
        for row, (start, end) in enumerate(zip(part.bounds[:-1], part.bounds[1:])):
            yield part.first_row + row, part.hashes[start:end]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node (a digest of the words, or of the text if it has none), and the sketches if there are words."""
    for batch in batches:
        nodes, sketches = [], []
        for row, words in _documents(batch):
            if len(words):
                nodes.append(xxhash.xxh3_128_digest(words.tobytes()))
                sketches.append(order_sketches(labelled_shingles(words)))
            else:
                nodes.append(xxhash.xxh3_128_digest(batch["text"][row].as_py().encode()))
                sketches.append([])
        columns = [batch["doc_id"], batch["text_key"], pa.array(nodes, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "node", "sketches"])


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.array([labelled_shingles(words).astype(np.uint32).tobytes() for _, words in _documents(batch)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["node"], words], ["node", "shingles"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["a_hashes"], batch["b_hashes"])
        fine = [aligned_similarity(*(np.frombuffer(x.as_buffer(), np.uint32) for x in pair)) > 0 for pair in pairs]
        yield batch.select(["a", "b"]).filter(pa.array(fine, pa.bool_()))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document with its group of near duplicates.

    Returns ``doc_id``, ``text_key``, ``group_id`` (smallest ``doc_id`` of the
    group), ``group_size`` and ``kept`` (true for the document that names the
    group). Texts with the same words are always in one group. A text without
    words is only grouped with equal texts; null counts as empty. A null id
    names a group only if all its ids are null.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    marks = cut_lineage(identified(docs).mapInArrow(_sketch, f"doc_id {id_type}, text_key long, node binary, sketches array<long>"))

    # One row for each different text that shares a sketch with another one.
    texts = marks.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("at"), F.min("sketches").alias("sketches"))
    joint = lambda step: F.transform(F.slice("sketches", 1, SKETCHES), lambda x, k: F.xxhash64(x, F.element_at("sketches", (k + step) % SKETCHES + 1), k, F.lit(step)))
    bands = texts.select("node", F.explode(F.concat("sketches", *map(joint, JOINT_STEPS))).alias("sketch"))
    shared = bands.groupBy("sketch").agg(F.count("*").alias("members")).where("members > 1")
    shared = cut_lineage(bands.join(shared, "sketch"))
    central = shared.groupBy("node").agg(F.sum("members").alias("weight"), F.count("*").alias("n")).where(F.col("n") >= SHARED_SKETCHES)
    members = cut_lineage(shared.select("sketch", "node").join(central.select("node", "weight"), "node"))
    central = cut_lineage(texts.join(central.select("node"), "node", "left_semi"))

    packed = identified(docs)
    same = packed["doc_id"].eqNullSafe(central["at.doc_id"]) & (packed["text_key"] == central["at.text_key"])
    found = packed.join(central.hint("shuffle_hash"), same).select("node", "text")
    shingles = cut_lineage(found.mapInArrow(_word_lists, "node binary, shingles binary"))

    linked = connected_components(_links(members, central, shingles))
    late = _late_links(central, shingles, linked)
    linked = connected_components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(late))
    named = marks.join(linked, "node", "left").withColumn("class", F.coalesce("component", "node"))
    named = named.withColumn("rank", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    groups = named.groupBy("class").agg(F.min("rank").alias("best"), F.count("*").alias("group_size"))
    kept = (F.col("rank") == F.col("best")).alias("kept")
    return named.join(groups, "class").select("doc_id", "text_key", F.col("best.doc_id").alias("group_id"), "group_size", kept)


def _links(members: DataFrame, sketches: DataFrame, shingles: DataFrame) -> DataFrame:
    """Verified links (``a``, ``b``) of documents to the most and the least central sharer of each sketch or pair of sketches.

    They hold most groups together, so that few pairs are left for ``_late_links``.
    """
    listed = lambda table, name: table.select(F.col("node").alias(name), F.col(table.columns[-1]).alias(f"{name}_hashes"))
    rank = F.struct("weight", "node")
    ends = members.groupBy("sketch").agg(F.array(F.max(rank), F.min(rank)).alias("ends"))
    pairs = members.join(ends, "sketch").select(F.col("node").alias("a"), F.explode("ends.node").alias("b")).where("a <> b")
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    both = pairs.join(listed(sketches, "a"), "a").join(listed(sketches, "b"), "b")
    alike = F.filter(F.zip_with("a_hashes", "b_hashes", lambda x, y: x == y), lambda same: same)
    pairs = cut_lineage(both.where(F.size(alike) >= SHARED_SKETCHES).select("a", "b"))
    return cut_lineage(pairs.join(listed(shingles, "a"), "a").join(listed(shingles, "b"), "b").mapInArrow(_aligned, "a binary, b binary"))


def _late_links(sketches: DataFrame, shingles: DataFrame, linked: DataFrame) -> DataFrame:
    """Links that join the components of ``linked``, from all pairs across them that share a sketch.

    The sharers of a sketch are dealt into blocks, and blocks meet in pairs.
    Blocks of the largest component do not meet each other, so a large group
    costs no more than its size for each block of other sharers.
    """
    nodes = shingles.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("side"), F.octet_length("shingles").alias("size"))
    members = sketches.select("node", F.explode("sketches").alias("sketch")).join(nodes, "node")
    marks = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"mark_{k}") for k in range(2)]
    sides = members.groupBy("sketch", "side").agg(F.count("*").alias("n"), F.sum("size").alias("size"), *marks)
    whole = sides.groupBy("sketch").agg(
        F.sum("n").alias("n"), F.count("*").alias("sides"), F.sum("size").alias("all"), F.max(F.struct("size", "side")).alias("main"), *(F.bit_xor(f"mark_{k}").alias(f"mark_{k}") for k in range(2))
    )
    # Of up to three sharers, all were compared with the two central ones. Sketches with the same sharers are searched once.
    blocks = lambda size: F.ceil(size / BLOCK_BYTES).cast("int")
    plan = F.struct("sketch", F.col("main.side").alias("main"), blocks(F.col("all") - F.col("main.size")).alias("others"), blocks(F.col("main.size")).alias("mains"))
    plan = whole.where("sides > 1 AND n > 3").groupBy("mark_0", "mark_1").agg(F.min(plan).alias("plan")).select("plan.*")

    dealt = members.join(plan, "sketch").withColumn("is_main", F.col("side") == F.col("main"))
    spread = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    dealt = dealt.withColumn("block", F.when(F.col("is_main"), F.col("others") + spread("mains")).otherwise(spread("others")))
    last = F.when(F.col("is_main"), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    dealt = dealt.select("sketch", "node", "side", "block", F.explode(F.sequence(F.lit(0), last)).alias("other")).where("block <> other")
    cells = dealt.select("sketch", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "side")
    return cut_lineage(cells.join(shingles, "node").groupBy("sketch", "low", "high").applyInArrow(_joining_links, "a binary, b binary"))


def _joining_links(cell: pa.Table) -> pa.Table:
    """Links that join the sides of one cell, from all pairs across sides."""
    side = cell["side"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    texts = [np.frombuffer(x.as_buffer(), np.uint32) for x in cell["shingles"]]
    sizes = np.array([len(x) for x in texts])
    starts = np.cumsum(sizes) - sizes
    found, ids = np.unique(np.concatenate(texts), return_inverse=True)
    own, links = np.zeros(len(found), np.uint8), []
    for x in np.flatnonzero(side != np.bincount(side).argmax()):
        mine = ids[starts[x] : starts[x] + sizes[x]]
        own[mine] = 1
        common = np.add.reduceat(own[ids], starts, dtype=np.int64)
        own[mine] = 0
        for y in np.flatnonzero((common >= SIMILARITY * (sizes + sizes[x] - common) - 1e-6) & (side != side[x])):
            if side[y] != side[x] and aligned_similarity(texts[x], texts[y]):
                links.append((x, y))
                side[side == side[y]] = side[x]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({name: cell["node"].take(pa.array(rows)) for name, rows in zip("ab", ends.T)})


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, all columns unchanged."""
    return keep_documents(docs, near_duplicate_groups(docs).where("kept").select("doc_id", "text_key"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their group of near duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).drop("text_key")
