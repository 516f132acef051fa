"""Token counts of whole texts under a SentencePiece model, mostly without tokenising.

No piece of the model has a space after another character, so a text splits
before each run of spaces into parts that are tokenised independently. Which
pieces stand alone as one token is worked out once per worker by encoding every
piece; parts that equal such a piece count as one, and only the others go
through the merges, once for each distinct part.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm.documents import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CACHED_PARTS = 400_000
SPACE = "▁"
_PART = re.compile(r" +[^ ]*")


def model_path(file: str = MODEL_FILE) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def split_parts(text: str) -> list[str]:
    """Independent parts of a text, each without the one space that the encoder puts before it."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [part[1:] for part in _PART.findall(" " + text)]
    return text.split(" ")


def token_counter(path: str) -> Callable[[str], int]:
    """A function that counts the tokens of a text as the library's encoder gives them."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        return lambda text: len(model.encode(text))
    words = [piece[1:].replace(SPACE, " ") for piece in pieces if piece.startswith(SPACE)]
    whole = {word: 1 for word, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1}
    whole[""] = 1  # what is left of a space at a text's end
    known = dict(whole)

    def count(text: str) -> int:
        parts = split_parts(text)
        new = [part for part in set(parts) if part not in known]
        if new:
            if len(known) > CACHED_PARTS:
                known.clear()
                known.update(whole)
                new = [part for part in set(parts) if part not in known]
            known.update(zip(new, map(len, model.encode(new, num_threads=1))))
        return sum(map(known.__getitem__, parts))

    return count


def count_tokens(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every document.

    Null and empty texts have no tokens. Texts that look like special tokens
    are ordinary text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(path)
        for batch in batches:
            tokens = pa.array((count(text.as_py()) for text in batch["text"]), pa.int64(), size=len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k-piece model."""
    return count_tokens(read_table(spark, data_dir, "documents"), model_path())
