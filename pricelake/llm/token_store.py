"""A compact store of all documents' token ids: Huffman-coded blocks in Parquet files."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.huffman import canonical_code, code_lengths, pack, unpack
from pricelake.llm.staging import new_folder, stage
from pricelake.llm.tokenizing import SPACED_CHUNKS, tokenize, with_global_start

BLOCK = 256
SEGMENT_TOKENS = 1 << 18
SEGMENTS = "part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, offsets binary, payload binary"
SEGMENT_SCHEMA = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("offsets", pa.binary()), ("payload", pa.binary())])
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _count_ids(id_type: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), id_type), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    return count


def _encode_segments(symbols: np.ndarray, lengths: np.ndarray, id_type: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = canonical_code(symbols, lengths), TaskContext.get().partitionId(), 0
        doc_ids, texts, size, id_size = [], [], 0, np.dtype(id_type).itemsize

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), id_type)
            payload, offsets = pack(ids, code, BLOCK)
            row = [part, before, len(ids), doc_ids, [len(x) // id_size for x in texts], offsets, payload]
            return pa.RecordBatch.from_arrays([pa.array([x], field.type) for x, field in zip(row, SEGMENT_SCHEMA, strict=True)], schema=SEGMENT_SCHEMA)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // id_size
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    before, doc_ids, texts, size = before + size, [], [], 0
        if texts:
            yield segment()

    return encode


def write_token_store(documents: DataFrame, tokenizer_path: str, path: str, chunks: str = SPACED_CHUNKS, end_id: int = 0, max_bits: int = 16) -> None:
    """Encode every whole text and write the ids, each document's followed by ``end_id``, to ``path``.

    ``path`` gets two Parquet tables.  ``code`` holds the bits per token id, made
    from the counts of the whole corpus.  ``segments`` holds runs of documents in
    ascending ``doc_id`` order: ids, token counts, coded tokens, and the bit
    offset of every 256th token, from which reading can start.

    Null texts are empty.  Documents with null ``doc_id`` come first; repeated
    ids keep a document per row.  ``max_bits`` grows to what the number of
    different ids needs.  Other columns are ignored.
    """
    short = Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16
    id_type = "<u2" if short else "<u4"
    tokens = stage(tokenize(documents, tokenizer_path, chunks, end_id, short), new_folder(documents.sparkSession, "token-store"), "tokens")
    counts = tokens.select("ids").mapInArrow(_count_ids(id_type), "id long, n long").groupBy("id").agg(F.sum("n")).toPandas().to_numpy(np.int64)
    lengths = code_lengths(counts[:, 1], max(max_bits, len(counts).bit_length()))
    documents.sparkSession.createDataFrame([(int(i), int(n)) for i, n in zip(counts[:, 0], lengths, strict=True)], "id long, bits int").coalesce(1).write.parquet(f"{path}/code")
    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id", F.xxhash64("ids")).sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(_encode_segments(counts[:, 0], lengths, id_type), SEGMENTS).write.option("compression", "none").parquet(f"{path}/segments")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start`` (ids of all documents before it), ``n_tokens, ids`` per stored document."""
    code_table = spark.read.parquet(f"{path}/code").toPandas().to_numpy(np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = canonical_code(code_table[:, 0], code_table[:, 1])
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"], row["offsets"], row["n_tokens"], code, BLOCK).astype("<u4").tobytes()
                ends = list(accumulate(row["lengths"], initial=0))
                texts = [ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:], strict=False)]
                starts = [row["before"] + x for x in ends[:-1]]
                yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip((row["doc_ids"], [row["part"]] * len(texts), starts, row["lengths"], texts), DOCUMENTS, strict=True)], schema=DOCUMENTS)

    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    placed = with_global_start(segments).withColumn("before", F.col("global_start")).drop("global_start")
    return placed.mapInArrow(decode, "doc_id long, part int, before long, n_tokens long, ids binary").select("doc_id", F.col("before").alias("start"), "n_tokens", "ids")
