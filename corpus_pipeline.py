"""From raw documents to token ids: the corpus pipeline in stages.

Each stage takes what the one before kept, is written as Parquet and read again.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")

The folder holds ``documents``, ``labels`` and ``benchmark`` as Parquet. The
folder of tokenizer files is named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from leaguecast.llm.decontaminate import drop_contaminated
from leaguecast.llm.documents import read_table
from leaguecast.llm.exact_dedup import drop_exact_duplicates
from leaguecast.llm.near_dedup import drop_near_duplicates
from leaguecast.llm.piece_codec import round_trip
from leaguecast.llm.token_counts import model_path
from leaguecast.llm.toxicity import drop_toxic
from leaguecast.session import checkpoint_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learnt from the labels does not call toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    return round_trip(docs, model_path())


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages on the folder's documents."""
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{k}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
