"""Exact centroid clustering of vectors of small whole numbers.

Vectors are stored once in chunks. Each chunk cuts the components into pairs and
keeps, for every pair of places, a dictionary of the distinct subvectors there and
one code for each vector, which loses nothing. A round computes the distance of
each distinct subvector to all centroids once, and sums these partial distances by
code. As in column files, each chunk has dictionaries of its own, so none grows
with the data. Only centroids and sums for each cluster reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm.documents import read_table
from leaguecast.session import cut_lineage

COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
CHUNK_ROWS = 1 << 16
LIMIT = 2**27  # of a scaled component's size, so that squared distances fit in 64 bits
CHUNK = "ids array<long>, codes array<binary>, subvectors array<binary>"
TOTALS = "cluster int, place int, members long, total long, distance long"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """The cluster of each vector after ``rounds`` updates of the centroids, its squared distance and sums of distances.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors with other than 64
    components, or with a null, infinite or undefined one, or one of 2**21 and more,
    have no row in the result. Components become ``floor(64 * x)``. The first
    centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``; fewer
    vectors give fewer clusters. Repeated rows count as often as they occur.
    """
    value = F.col("embedding")
    whole = (F.size(value) == COMPONENTS) & F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT / SCALE, F.lit(False)))
    scaled = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, COMPONENTS)

    chunks = cut_lineage(kept.mapInArrow(encoded_chunks, CHUNK))
    for _ in range(rounds):
        for cluster, (members, total, _) in cluster_totals(chunks, centroids).items():
            centroids[cluster] = [value // members for value in total]
    inertia = {cluster: distance for cluster, (_, _, distance) in cluster_totals(chunks, centroids).items()}
    return chunks.mapInArrow(described(centroids, inertia), RESULT)


def encoded_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of up to ``CHUNK_ROWS`` vectors: their ids, and for each pair of places the codes and the distinct subvectors."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= CHUNK_ROWS:
            yield encoded(held)
            held, rows = [], 0
    if rows:
        yield encoded(held)


def encoded(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    vectors = pc.list_flatten(table["vector"]).to_numpy().astype(np.int32).reshape(-1, COMPONENTS)
    codes, subvectors = [], []
    for pair in vectors.view(np.int64).T:
        distinct, code = np.unique(pair, return_inverse=True)
        codes.append(code.astype(np.int32).tobytes())
        subvectors.append(distinct.tobytes())
    columns = [pa.array([table["vec_id"].to_pylist()], pa.list_(pa.int64())), pa.array([codes], pa.list_(pa.binary())), pa.array([subvectors], pa.list_(pa.binary()))]
    return pa.RecordBatch.from_arrays(columns, ["ids", "codes", "subvectors"])


def decoded(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each chunk its ids, and for each pair of places the codes of the vectors and the subvectors that they stand for."""
    for row in range(len(batch)):
        pairs = zip(batch["codes"][row], batch["subvectors"][row])
        yield batch["ids"][row].values, [
            (np.frombuffer(code.as_py(), np.int32), np.frombuffer(words.as_py(), np.int32).reshape(-1, 2).astype(np.int64)) for code, words in pairs
        ]


def nearest(pairs: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    distances = np.zeros((len(pairs[0][0]), len(centroids)), np.int64)
    for k, (codes, words) in enumerate(pairs):
        partial = ((words[:, None] - centroids[None, :, 2 * k : 2 * k + 2]) ** 2).sum(axis=2)
        distances += partial[codes]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def cluster_totals(chunks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int], int]]:
    """For each cluster that has members their number, the sum of each component and the sum of distances."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, pairs in decoded(batch):
                cluster, distance = nearest(pairs, centroids)
                members = np.bincount(cluster, minlength=len(centroids))
                inertia = np.zeros(len(centroids), np.int64)
                np.add.at(inertia, cluster, distance)
                sums = [
                    np.bincount(cluster * len(words) + codes, minlength=len(centroids) * len(words)).reshape(len(centroids), -1) @ words
                    for codes, words in pairs
                ]
                n, places = np.repeat(np.arange(len(centroids)), COMPONENTS), np.tile(np.arange(COMPONENTS), len(centroids))
                found = {"cluster": n.astype(np.int32), "place": places.astype(np.int32), "members": members[n], "total": np.concatenate(sums, axis=1).ravel(), "distance": inertia[n]}
                yield pa.RecordBatch.from_pydict(found)

    exact = [F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in ("members", "total", "distance")]
    found: dict[int, tuple[int, list[int], int]] = {}
    for row in chunks.mapInArrow(totals, TOTALS).groupBy("cluster", "place").agg(*exact).where("members > 0").orderBy("cluster", "place").collect():
        found.setdefault(row["cluster"], (int(row["members"]), [], int(row["distance"])))[1].append(int(row["total"]))
    return found


def described(centroids: np.ndarray, inertia: dict[int, int]):
    """A function from chunks to one row for each of their vectors."""
    names = np.array([hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()])
    sums = np.array([inertia.get(cluster, 0) for cluster in range(len(centroids))], np.int64)
    whole = sum(inertia.values())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, pairs in decoded(batch):
                cluster, distance = nearest(pairs, centroids)
                columns = [ids, cluster.astype(np.int32), distance, sums[cluster], np.full(len(cluster), whole, np.int64), names[cluster]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in RESULT.split(", ")])

    return rows


def vector_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their clusters."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
