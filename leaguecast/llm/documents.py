"""How the corpus jobs read, identify and keep documents.

A document row is identified by its ``doc_id`` together with its text, so null
or repeated ids do not confuse rows of different texts. A null text counts as
empty everywhere.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without nulls and ``text_key``, whatever other columns ``docs`` has."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))


def keep_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``chosen`` (``doc_id``, ``text_key``), each once.

    Only the ids are held in memory for the join. Rows that repeat both id and
    text are reduced to one, in a step that runs only if there are any.
    """
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    same = packed["doc.doc_id"].eqNullSafe(chosen["doc_id"]) & (packed["key"] == chosen["text_key"])
    kept = packed.join(chosen.hint("shuffle_hash"), same, "left_semi")
    twice = identified(docs).groupBy("doc_id", "text_key").count().where("count > 1")
    if not twice.isEmpty():
        repeated = packed["doc.doc_id"].eqNullSafe(twice["doc_id"]) & (packed["key"] == twice["text_key"])
        first = kept.join(twice, repeated, "left_semi").groupBy("doc.doc_id", "key").agg(F.first("doc").alias("doc"))
        kept = kept.join(twice, repeated, "left_anti").select("doc").unionByName(first.select("doc"))
    return kept.select("doc.*")
