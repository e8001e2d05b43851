"""Training sequences of fixed length: all documents' tokens end to end, cut at every window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import new_folder, stage
from pricelake.llm.tokenizing import WORD_CHUNKS, tokenize, with_global_start


def pack_documents(documents: DataFrame, tokenizer_path: str, chunks: str = WORD_CHUNKS, end_id: int = 2, window: int = 4096) -> DataFrame:
    """The pieces of all documents in sequences of ``window`` tokens.

    Returns per piece ``doc_id, start`` (its document's ids before it),
    ``length, doc_tokens, sequence_id, offset`` (its place in the sequence) and
    ``ids`` (little-endian unsigned 32-bit integers).  Each document is its ids
    followed by ``end_id``.  Every sequence is full except the last, so padding
    never exceeds one window.

    Tokens are written once with each task's running total.  The tasks' totals
    then place every document in the global token line without moving any text.

    A null or empty text is a piece of just ``end_id``.  Repeated rows are
    packed each; a null ``doc_id`` stays null.  Other columns are ignored and an
    empty table gives no rows.
    """
    tokens = stage(tokenize(documents, tokenizer_path, chunks, end_id), new_folder(documents.sparkSession, "packing"), "tokens")
    first, size = F.col("global_start"), F.lit(window)
    cut = with_global_start(tokens).withColumn("sequence_id", F.explode(F.sequence(F.floor(first / size), F.floor((first + F.col("n_tokens") - 1) / size))))
    begin = F.greatest(F.col("sequence_id") * size, first)
    end = F.least((F.col("sequence_id") + 1) * size, first + F.col("n_tokens"))
    return cut.select(
        "doc_id",
        (begin - first).alias("start"),
        (end - begin).alias("length"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (begin - F.col("sequence_id") * size).alias("offset"),
        F.substring("ids", (4 * (begin - first) + 1).cast("int"), (4 * (end - begin)).cast("int")).alias("ids"),
    )
