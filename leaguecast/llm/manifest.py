"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Every source is a tree whose leaves are its documents in ascending order of ids.
Runs of three nodes have one parent, up to one root for each source; these roots
are the leaves of a last tree. Only every third level is stored. The levels between
are built again from the stored nodes below them when proofs are taken, one
subtree of at most 27 nodes at a time, and are not kept.

A document whose text changed no longer folds to the root of the manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguecast.session import cut_lineage

ARITY = 3
STORED_EVERY = 3
SUBTREE = ARITY**STORED_EVERY
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts: Column) -> Column:
    """Hexadecimal SHA-256 of an array of strings joined together."""
    return F.sha2(F.array_join(parts, ""), 256)


def sized(value: Column) -> Column:
    """A value as its number of bytes, a colon and itself; null is a dash, which no value can be."""
    plain = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(plain).cast("string"), F.lit(":"), plain), F.lit("-"))


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document row; ``changed`` gives expressions for columns to take instead of the stored ones."""
    return digest(F.array(*[sized(changed.get(name, F.col(name))) for name in FIELDS]))


def build_manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``path``, ``subroot`` (of the row's source) and ``root``.

    ``leaves`` has the columns ``source``, ``doc_id`` and ``leaf``, and any others.
    ``path`` lists for each level, from the leaf up, the joined digests ``left`` and
    ``right`` of the node's siblings. Null sources are one source, the first one.
    Rows with equal ids are ordered by their leaves, and null ids come first; equal
    rows are leaves of their own. An empty table gives an empty manifest.
    """
    source = sized(F.col("source"))
    rows = leaves.select(source.alias("tree"), F.struct("doc_id", "leaf").alias("order"), F.col("leaf").alias("node"), F.struct("*").alias("row"))
    levels = stored_levels(numbered(rows))
    tops = levels[-1].select(F.struct(F.col("row.source").alias("source")).alias("order"), "node", F.struct("tree", F.col("node").alias("subroot")).alias("row"))
    top_levels = stored_levels(numbered(tops.withColumn("tree", F.lit(""))))

    no_path = F.array().cast("array<struct<left:string,right:string>>")
    root = top_levels[-1].select("tree", "place", no_path.alias("path"), F.struct(F.col("node").alias("root")).alias("above"))
    sources = descend(top_levels, root)
    start = sources.select("row.tree", F.lit(0).cast("long").alias("place"), "path", F.struct("row.subroot", "above.root").alias("above"))
    return descend(levels, start).select("row.*", "path", "above.subroot", "above.root")


def numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, by ``order``, from 0, and the number of nodes of the tree as ``width``.

    The rows are cut into ranges, so that a tree that holds most rows is numbered by many tasks.
    """
    ranges = cut_lineage(nodes.repartitionByRange("tree", "order").withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("tree", "range").count().select(
        "tree",
        "range",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
        F.sum("count").over(Window.partitionBy("tree")).alias("width"),
    )
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy("order"))
    placed = ranges.withColumn("within", within).join(sizes, ["tree", "range"])
    return placed.select("tree", (F.col("start") + F.col("within") - 1).alias("place"), "width", "node", "row")


def stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves to one root each; every level has one node for ``SUBTREE`` below it.

    A root also carries the ``row`` of its tree's first leaf.
    """
    levels = [cut_lineage(nodes)]
    while not levels[-1].where("width > 1").isEmpty():
        top = F.element_at(F.element_at("levels", -1), 1)
        above = subtrees(levels[-1]).select("tree", "place", F.ceil(F.col("width") / SUBTREE).alias("width"), top.alias("node"), F.get("members", F.lit(0))["row"].alias("row"))
        levels.append(cut_lineage(above))
    return levels


def subtrees(level: DataFrame) -> DataFrame:
    """The subtrees above the nodes of a stored level: their ``members`` in order, and all ``levels`` of digests up to the next stored one."""
    members = F.array_sort(F.collect_list(F.struct("place", "node", "row")))
    groups = level.groupBy("tree", "width", F.floor(F.col("place") / SUBTREE).alias("part")).agg(members.alias("members"))
    height = sum(((F.col("width") > ARITY**k).cast("int") for k in range(STORED_EVERY)), F.lit(0))
    steps = F.filter(F.array(*[F.lit(k) for k in range(STORED_EVERY)]), lambda k: k < height)
    levels = F.aggregate(steps, F.array(F.col("members.node")), lambda found, _: F.concat(found, F.array(parents(F.element_at(found, -1)))))
    return groups.select("tree", F.col("part").alias("place"), "width", "members", levels.alias("levels"))


def parents(nodes: Column) -> Column:
    """The digests of all runs of ``ARITY`` nodes; the last run may be shorter."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(ARITY))
    return F.transform(starts, lambda start: digest(F.slice(nodes, start, F.lit(ARITY))))


def descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The first of ``levels`` with ``path`` and ``above`` of every node, given those of the last one's nodes as ``paths``."""
    for k in range(len(levels) - 2, -1, -1):
        joined = subtrees(levels[k]).join(paths, ["tree", "place"])
        member = joined.select("tree", "levels", "path", "above", F.posexplode("members").alias("at", "member"))
        below = F.slice("levels", F.lit(1), F.size("levels") - 1)
        own = F.transform(below, lambda nodes, height: siblings(nodes, F.floor(F.col("at") / F.pow(F.lit(ARITY), height)).cast("int")))
        paths = member.select("tree", "member.place", F.concat(own, "path").alias("path"), "above", "member.row")
    if len(levels) == 1:
        paths = levels[0].join(paths, ["tree", "place"])
    return paths


def siblings(nodes: Column, at: Column) -> Column:
    """The joined digests left and right of the node at index ``at`` in its run."""
    start = at - at % ARITY
    left = F.slice(nodes, start + 1, at - start)
    right = F.slice(nodes, at + 2, start + ARITY - 1 - at)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on a path."""
    return digest(F.transform(path, lambda run: F.concat(run["left"], run["right"])))
