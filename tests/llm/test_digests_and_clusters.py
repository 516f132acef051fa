"""Fingerprints, manifests and clusters against brute-force versions on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from leaguecast.llm import clusters, fingerprints, manifest


@pytest.fixture(scope="module", autouse=True)
def _workers_find_the_library():
    os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])


def _counts(text):
    return collections.Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))


def test_fingerprints_estimate_the_similarity_of_word_counts(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(120)]
    texts = [" ".join(rng.choices(words, [1 / (1 + k) for k in range(120)], k=rng.choice([5, 60, 400]))) for _ in range(60)]
    texts += ["Same  words", "same, WORDS!", None, "", " .. ", "é" * 50_000, "one " * 50_000]
    rows = spark.createDataFrame([(k, "x", t) for k, t in enumerate(texts)], "word long, total string, text string")
    found = {r["word"]: r["fingerprint"] for r in fingerprints.fingerprints(rows, samples=128).collect()}
    assert len(found) == len(texts)
    assert found[60] == found[61] and found[62] == found[63] == found[64]

    size = fingerprints.DIGITS
    errors = []
    for a in range(len(texts)):
        for b in range(a):
            left, right = _counts(texts[a]), _counts(texts[b])
            most = sum((left | right).values())
            want = sum((left & right).values()) / most if most else 1.0
            got = sum(found[a][k : k + size] == found[b][k : k + size] for k in range(0, 128 * size, size)) / 128
            errors.append(got - want)
    assert abs(sum(errors) / len(errors)) < 0.02
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) < 0.06

    pair = spark.createDataFrame([(found[0], found[1])], "a string, b string")
    share = pair.select(fingerprints.likeness(F.col("a"), F.col("b"), 128)).first()[0]
    assert share == sum(found[0][k : k + size] == found[1][k : k + size] for k in range(0, 128 * size, size)) / 128


def test_fingerprints_of_no_rows(spark):
    assert fingerprints.fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _fold(nodes):
    while len(nodes) > 1:
        nodes = [_digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def test_manifest_has_the_roots_of_plain_folding_and_proofs_that_lead_to_them(spark):
    sizes = {None: 2, "": 1, "b": 28, "a": 90, "ä": 3, "hot": 800}
    rows = [(k * 7 % 1009, source, "en", None if k % 5 else k, f"text\n{k}") for source, n in sizes.items() for k in range(n)]
    rows += [(None, "b", None, None, None), (5, "b", "en", 1, "same"), (5, "b", "en", 1, "same")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    leaves = docs.select("*", manifest.leaf_digest().alias("leaf"), F.lit(1).alias("place"), F.lit("own").alias("tree"))
    path = F.col("path")
    found = manifest.build_manifest(leaves).withColumns({"folded": manifest.folded_root(F.col("leaf"), path), "changed": manifest.folded_root(manifest.leaf_digest(text=F.lit("other")), path)}).collect()
    assert len(found) == len(rows) and {(r["place"], r["tree"]) for r in found} == {(1, "own")}

    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    roots = {}
    for source in sizes:
        own = sorted((r[0] if r[0] is not None else -1, _digest(*map(part, r))) for r in rows if r[1] == source)
        roots[source] = _fold([leaf for _, leaf in own])
    ordered = sorted(roots, key=lambda s: (s is not None, (s or "").encode()))
    root = _fold([roots[s] for s in ordered])
    assert all(r["subroot"] == roots[r["source"]] and r["root"] == root == r["folded"] != r["changed"] for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a", "leaf")], "doc_id long, source string, leaf string")
    only = manifest.build_manifest(docs).first()
    assert only["root"] == only["subroot"] == "leaf" and only["path"] == []
    assert manifest.build_manifest(docs.limit(0)).count() == 0


def test_clusters_match_plain_k_means(spark):
    rng = random.Random(9)
    rows = [(k, [rng.choice([-0.5, 0.0, 0.3]) + rng.choice([0, 0.02]) for _ in range(64)], "x") for k in range(300)]
    rows += [(7, rows[7][1], "x"), (None, rows[8][1], "x"), (400, None, "x"), (401, [0.1] * 63, "x"), (402, [0.1] * 63 + [None], "x")]
    rows += [(403, [0.1] * 63 + [float("nan")], "x"), (404, [0.1] * 63 + [float("inf")], "x"), (405, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")

    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows[:302]]
    kept.sort(key=lambda r: "~" if r[0] is None else _digest(f"1:{r[0]}"))
    centroids = [v for _, v in kept[:16]]
    for step in range(4):
        near = [min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]
        for k in range(16) if step < 3 else ():
            own = [v for (_, v), (_, cluster) in zip(kept, near) if cluster == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    sums = collections.Counter()
    for distance, cluster in near:
        sums[cluster] += distance
    want = [(i, k, d, sums[k], sum(sums.values()), _digest(",".join(map(str, centroids[k])))) for (i, _), (d, k) in zip(kept, near)]
    got = [tuple(r) for r in clusters.cluster_vectors(table).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def test_clusters_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (2, [0.25] * 64)], "vec_id long, embedding array<float>")
    assert {(r["vec_id"], r["distance"]) for r in clusters.cluster_vectors(table).collect()} == {(1, 0), (2, 0)}
    assert clusters.cluster_vectors(table.limit(0)).count() == 0
