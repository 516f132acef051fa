"""Exact duplicates: texts that are equal once white space is deleted.

Copies of the most frequent texts are resolved without moving their rows: a
Misra-Gries summary of every partition names the digests that may be frequent,
their winners are counted exactly and broadcast. All other digests take an
ordinary shuffle of digests; texts are never shuffled to find duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm.documents import identified, keep_documents, read_table
from leaguecast.session import cut_lineage

HEAVY_HITTERS = 1024
SPACES = r"[\x20\x09-\x0D]+"


def mark_exact_duplicates(docs: DataFrame, heavy_hitters: int = HEAVY_HITTERS) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Returns ``doc_id``, ``text_key``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space). The longest original
    text stays, then the smallest ``doc_id``; a null id loses against any other.
    Null texts are empty texts and form one group with blank ones. Any digest
    held by more than one row in ``heavy_hitters`` + 1 is resolved by broadcast.
    """
    bare = F.regexp_replace("text", SPACES, "")
    rank = F.struct(F.char_length("text").alias("n_points"), F.bitwise_not("doc_id").alias("id"), "text_key")
    rows = cut_lineage(identified(docs).select("doc_id", "text_key", F.unhex(F.sha2(bare, 256)).alias("digest"), rank.alias("rank")))

    frequent = frequent_values(rows.select("digest"), heavy_hitters)
    winners = [F.max("rank").alias("best"), F.count("*").alias("group_size")]
    heavy = cut_lineage(rows.join(F.broadcast(frequent), "digest").groupBy("digest").agg(*winners))
    light = rows.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
    resolved = rows.join(F.broadcast(heavy), "digest").unionByName(light.join(light.groupBy("digest").agg(*winners), "digest"))
    return resolved.select(
        "doc_id",
        "text_key",
        F.bitwise_not("best.id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("best")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def frequent_values(column: DataFrame, k: int) -> DataFrame:
    """At most ``k`` values, among them each that more than one row in ``k`` + 1 holds."""
    name = column.columns[0]

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = held.add(batch.column(0).to_pandas().value_counts(), fill_value=0).astype("int64")
            if len(held) > k:
                top = held.nlargest(k + 1)
                held = top[top > top.iloc[k]] - top.iloc[k]
        yield pa.RecordBatch.from_arrays([pa.array(held.index, pa.binary()), pa.array(held.values, pa.int64())], [name, "held"])

    counts = column.mapInArrow(summary, f"{name} binary, held long").groupBy(name).agg(F.sum("held").alias("held"))
    return counts.orderBy(F.desc("held"), name).limit(k).select(name)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns unchanged."""
    return keep_documents(docs, mark_exact_duplicates(docs).where("kept").select("doc_id", "text_key"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the copy that stays of each."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


EXACT_DUPLICATES_SQL = r"""
WITH rows AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_points,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER same AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER same AS kept,
       text_sha256
FROM rows
WINDOW same AS (PARTITION BY text_sha256 ORDER BY n_points DESC, doc_id)
"""
