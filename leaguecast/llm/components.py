"""Connected components of a graph given as a table of edges, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguecast.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge to another.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; order,
    repeats, loops and nulls do not matter. Each round first links every larger
    neighbour of a node to its smallest neighbour, then every smaller one; the
    number of rounds grows with the logarithm of the longest chain. A node with
    very many edges is pre-aggregated and its join can be split, so no task
    holds a whole neighbourhood.
    """
    now = cut_lineage(_descending(edges.select("a", "b")))
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        now = _descending(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        linked = now.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = cut_lineage(_descending(linked.unionByName(least.select("a", F.col("m").alias("b")))))
        before, state = state, _state(now)
        if state == before:
            roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _descending(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
